"""Column expressions for WARC records (ISO 28500), their HTTP headers and their URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    col,
    concat,
    decode,
    get,
    isnotnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    upper,
    when,
)

from tallywick.plans.evaluation import with_columns_no_pushdown

# Query parameters that track the traffic source and don't affect page content.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_UNRESERVED_ESCAPE = "2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E"
_URL_PATTERN = (
    r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?)?([^/?#]*)([^?#]*)\??([^#]*)"
)


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse a ``record`` column of whole, uncompressed WARC records into their fields.

    The result has ``record_id``, ``warc_type``, ``url``, ``captured_at``, ``profile``,
    ``payload_digest`` and ``is_truncated``. HTTP responses also have a ``status``, ``headers`` as
    ``name``/``value`` structs, and a binary ``payload``. Missing or malformed fields are null, and
    a record shorter than its declared length is marked as truncated.
    """
    record = col("record").cast("binary")
    fields = col("fields")
    df = with_columns_no_pushdown(
        raw_df.select(record.alias("record")), {"head": _head(record)}
    )
    header_text = make_valid_utf8(col("head").cast("string"))
    df = with_columns_no_pushdown(df, {"fields": _parse_headers(header_text)})
    content_length = get_header(fields, "Content-Length").try_cast("int")
    block = substr("record", length("head") + 5, content_length)
    df = df.select("fields", block.alias("block")).withColumn(
        "head", _head(col("block"))
    )
    df = with_columns_no_pushdown(df, {"http_head": decode("head", "ISO-8859-1")})
    status = regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    df = with_columns_no_pushdown(df, {"status": status})

    is_http = isnotnull("status")
    is_complete = length("block") == content_length
    is_marked_truncated = isnotnull(get_header(fields, "WARC-Truncated"))
    output_cols = {
        "record_id": get_header(fields, "WARC-Record-ID"),
        "warc_type": lower(get_header(fields, "WARC-Type")),
        "url": get_header(fields, "WARC-Target-URI"),
        "captured_at": get_header(fields, "WARC-Date").try_cast("timestamp"),
        "profile": get_header(fields, "WARC-Profile"),
        "payload_digest": get_header(fields, "WARC-Payload-Digest"),
        "is_truncated": is_marked_truncated | ~is_complete.eqNullSafe(True),
        "status": col("status"),
        "headers": when(is_http, _parse_headers(col("http_head"))),
        "payload": when(is_http, substr("block", length("head") + 5)),
    }
    return with_columns_no_pushdown(df, output_cols).select(*output_cols)


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the header ``name`` (case-insensitive), or null if absent."""

    def matches_name(header: Column) -> Column:
        return (octet_length(header["name"]) == len(name)) & (
            lower(header["name"]) == name.lower()
        )

    return get(F.filter(headers, matches_name), 0)["value"]


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL following web archive conventions, returning null if it is blank.

    Removes the ``http`` or ``https`` scheme, user info, a leading ``www.``, a default port, the
    fragment and tracking parameters. Lowercases the host, decodes percent-encoded unreserved
    characters, uppercases other escapes, resolves dot segments and sorts the query parameters.
    """
    trimmed = btrim(url, lit(" \t\r\n<>"))
    scheme, host, path, query = (
        regexp_extract(trimmed, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = lower(concat(scheme, lit("://"), host))
    defaults_pattern = r"^(?:(?:http)?://(.*?)(?::80)?|https://(.*?)(?::443)?):?$"
    origin = regexp_replace(origin, defaults_pattern, "$1$2")
    origin = regexp_replace(origin, r"^www\.|\.(?=(:\d+)?$)", "")
    query_params = F.filter(
        split(_normalize_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    base_url = concat(origin, _remove_dot_segments(_normalize_percent_encoding(path)))
    full_url = concat(base_url, lit("?"), array_join(sort_array(query_params), "&"))
    return when(trimmed != "", regexp_replace(full_url, r"^([^?]*)\?$", "$1"))


def _head(message: Column) -> Column:
    """Return the bytes before the first blank line. Neither cast validates or alters them."""
    return substring_index(message.cast("string"), "\r\n\r\n", 1).cast("binary")


def _parse_headers(header_text: Column) -> Column:
    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(name.alias("name"), value.alias("value"))

    lines = split(regexp_replace(header_text, r"\r\n[ \t]+", " "), "\r\n")
    return transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_line,
    )


def _normalize_percent_encoding(component: Column) -> Column:
    def normalize_escape(piece: Column) -> Column:
        digits = upper(piece.substr(2, 2))
        rest = substr(piece, lit(4))
        return (
            when(~piece.rlike("^%[0-9A-Fa-f]{2}"), piece)
            .when(
                digits.rlike(_UNRESERVED_ESCAPE),
                concat(unhex(digits).cast("string"), rest),
            )
            .otherwise(concat(lit("%"), digits, rest))
        )

    return array_join(transform(split(component, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(concat(acc, segment))
        )

    normalized_path = regexp_replace(path, r"(^|/\.\.?)$", "$1/")
    return aggregate(split(normalized_path, "(?=/)"), lit(""), resolve_segment)
