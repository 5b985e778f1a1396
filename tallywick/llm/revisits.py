"""Reconstruct pages that a crawl recorded only as "not modified"."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    isnotnull,
    isnull,
    last,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    spark_partition_id,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from tallywick.llm.scratch import ScratchDirectory, broadcast_if_small, stored
from tallywick.llm.warc import canonical_url, get_header
from tallywick.plans.evaluation import with_columns_no_pushdown
from tallywick.plans.side_tables import create_local_df

# The headers that a 304 response may refresh (RFC 9110, section 15.4.5). Other headers describe
# the stored payload or are connection-specific.
REFRESHABLE_HEADERS = (
    "Cache-Control",
    "Content-Location",
    "Date",
    "ETag",
    "Expires",
    "Last-Modified",
    "Vary",
)

# Revisits sort before responses with the same timestamp, so only strictly earlier responses match.
_TIMELINE_SORT_KEY = ["canonical_url", "micros", "is_response", "record_id", "row_hash"]


def resolve_revisits(
    records: DataFrame, refreshable: Sequence[str] = REFRESHABLE_HEADERS
) -> DataFrame:
    """Join each not-modified record to the latest earlier full response for its canonical URL.

    ``records`` has the columns of :func:`~tallywick.llm.warc.parse_records`; others are ignored.
    A not-modified record is a revisit with the profile ``server-not-modified``, or a revisit or
    response with status 304. A full response has status 200 and a payload that isn't truncated.
    Timestamp ties are broken by the greatest ``record_id``.

    Each not-modified row, including duplicates, yields one row with its ``record_id``, ``url``,
    ``canonical_url`` and ``captured_at``, the response's ``original_id`` and ``original_at``, and
    an ``outcome``:

    - ``no_earlier_response``: no response matches, or the record has no URL or no timestamp.
    - ``validator_mismatch``: the payload digests differ, or the ETags differ under weak comparison
      (falling back to ``Last-Modified`` if an ETag is missing). Older responses are not tried.
    - ``no_validator``: none of these validators is present on both records.
    - ``resolved``: the only outcome that populates ``payload`` and ``headers``. Both come from the
      response, with the record's ``refreshable`` headers overriding those of the same name.

    The as-of join sorts only keys and validators. It uses range partitioning, so a hot URL may span
    several partitions.
    """
    captures = _filter_captures(records)
    with ScratchDirectory(records.sparkSession) as scratch:
        timeline = scratch.store(_build_timeline(captures))
        matched = stored(
            _with_outcome(_with_latest_response(timeline, scratch)), "revisits"
        )

    # Shuffle each payload once per range partition that needs it, rather than once per revisit.
    is_resolved = col("outcome") == "resolved"
    join_key = struct("original.micros", "original.record_id", "original.row_hash")
    resolved = matched.filter(is_resolved).withColumn("link", join_key)
    referenced_keys = stored(
        resolved.select("link", "range_no").distinct(), "revisited"
    )
    originals = (
        captures.filter("is_response")
        .select(
            struct("micros", "record_id", "row_hash").alias("link"),
            "headers",
            "payload",
        )
        .join(broadcast_if_small(referenced_keys), "link")
        .dropDuplicates(["link", "range_no"])
    )
    reconstructed = resolved.join(originals, ["link", "range_no"]).withColumn(
        "headers", _merge_headers(col("headers"), col("sent_headers"), refreshable)
    )
    return reconstructed.unionByName(
        matched.filter(~is_resolved), allowMissingColumns=True
    ).select(
        "record_id",
        "url",
        "canonical_url",
        timestamp_micros("micros").alias("captured_at"),
        col("original.record_id").alias("original_id"),
        timestamp_micros("original.micros").alias("original_at"),
        "outcome",
        "headers",
        "payload",
    )


def _filter_captures(records: DataFrame) -> DataFrame:
    """Select the full responses and not-modified records."""
    warc_type = col("warc_type")
    status = col("status")
    has_full_payload = isnotnull("payload") & ~coalesce("is_truncated", lit(False))
    is_response = coalesce(
        (warc_type == "response") & (status == 200) & has_full_payload, lit(False)
    )
    is_not_modified = (warc_type.isin("revisit", "response") & (status == 304)) | (
        (warc_type == "revisit")
        & col("profile").contains("/revisit/server-not-modified")
    )
    return records.filter(is_response | is_not_modified).select(
        "record_id",
        "url",
        unix_micros(col("captured_at").cast("timestamp")).alias("micros"),
        is_response.alias("is_response"),
        xxhash64("url", "payload_digest", "headers", "payload").alias("row_hash"),
        "payload_digest",
        coalesce("headers", array()).alias("headers"),
        "payload",
    )


def _build_timeline(captures: DataFrame) -> DataFrame:
    headers = col("headers")
    is_revisit = ~col("is_response")
    validators = struct(
        lower("payload_digest").alias("digest"),
        regexp_replace(get_header(headers, "ETag"), "^W/", "").alias("etag"),
        get_header(headers, "Last-Modified").alias("last_modified"),
    )
    return with_columns_no_pushdown(
        captures, {"canonical_url": canonical_url(col("url"))}
    ).select(
        *_TIMELINE_SORT_KEY,
        validators.alias("validators"),
        when(is_revisit, col("url")).alias("url"),
        when(is_revisit, headers).alias("sent_headers"),
        monotonically_increasing_id().alias("row_no"),
    )


def _with_latest_response(timeline: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return each revisit with its latest earlier response, if any, as ``original``.

    Responses are forward-filled within each range partition. Each partition is seeded with the last
    response from the preceding partitions, which requires collecting one row per partition.
    """
    is_matchable = col("is_response") & isnotnull("canonical_url") & isnotnull("micros")
    response = when(is_matchable, struct(*_TIMELINE_SORT_KEY, "validators"))
    ordered = timeline.orderBy(*_TIMELINE_SORT_KEY, "row_no")
    partitioned = scratch.store(
        ordered.withColumn("range_no", spark_partition_id()).drop("row_no")
    )
    last_responses = partitioned.groupBy("range_no").agg(
        F.max(response).alias("carried")
    )
    seed_rows, latest = [], None
    for partition_id, last_response in sorted(last_responses.collect()):
        seed_rows.append((partition_id, latest))
        latest = last_response.asDict(recursive=True) if last_response else latest
    seeds_df = create_local_df(timeline.sparkSession, seed_rows, last_responses.schema)

    window = Window.partitionBy("range_no", "canonical_url").orderBy(
        *_TIMELINE_SORT_KEY[1:]
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seed_response = when(
        col("carried.canonical_url") == col("canonical_url"), col("carried")
    )
    return (
        partitioned.withColumn(
            "original", last(response, ignorenulls=True).over(window)
        )
        .filter(~col("is_response"))
        .join(broadcast(seeds_df), "range_no")
        .withColumn("original", coalesce("original", seed_response))
        .drop("carried")
    )


def _with_outcome(revisits: DataFrame) -> DataFrame:
    digest_matches, etag_matches, last_modified_matches = (
        nullif(col(f"validators.{name}"), lit(""))
        == nullif(col(f"original.validators.{name}"), lit(""))
        for name in ("digest", "etag", "last_modified")
    )
    headers_match = coalesce(etag_matches, last_modified_matches)
    outcome = (
        when(isnull("original"), "no_earlier_response")
        .when(~digest_matches | ~headers_match, "validator_mismatch")
        .when(digest_matches | headers_match, "resolved")
        .otherwise("no_validator")
    )
    return revisits.withColumn("outcome", outcome)


def _merge_headers(
    stored_headers: Column, sent_headers: Column, refreshable: Sequence[str]
) -> Column:
    refreshable_names = [name.lower() for name in refreshable]

    def upsert_headers(updates: Column) -> Column:
        def is_stale(old: Column) -> Column:
            name = lower(old["name"])
            return exists(updates, lambda new: lower(new["name"]).eqNullSafe(name))

        return concat(F.filter(stored_headers, lambda old: ~is_stale(old)), updates)

    # Bind the updates to a lambda argument so they are evaluated once, not once per stored header.
    updates = F.filter(
        sent_headers, lambda header: lower(header["name"]).isin(refreshable_names)
    )
    return transform(array(updates), upsert_headers)[0]
