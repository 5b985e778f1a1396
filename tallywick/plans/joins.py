"""Many-to-one joins where the large table may be heavily skewed on the join key.

Adaptive query execution cannot split a skewed join whose other side is an aggregate on the join
key. That applies to every join here, so hot keys are handled explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallywick.plans.partitioning import get_salt_bucket_count

# A key with at least this many rows is hot. Only the most frequent are broadcast, which bounds the
# broadcast size and leaves no other key with more than 1 / MAX_HOT_KEYS of the table.
HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 10_000

# Maximum key counts for an IN filter that can be pushed down, and for a broadcast of key hashes.
MAX_LISTED_KEYS = 100
MAX_BROADCAST_KEYS = 2_000_000


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``other_df``, which should be cheap to rescan.

    Unless there are too many keys to broadcast, rows are filtered without a shuffle. Hash
    collisions may then cause false positives, but never false negatives.
    """
    keys = other_df.select(key)
    n_keys = keys.count()
    if n_keys <= MAX_LISTED_KEYS:
        return df.filter(col(key).isin([value for (value,) in keys.collect()]))
    if n_keys > MAX_BROADCAST_KEYS:
        return df.join(keys, key, "semi")
    hashes = broadcast(keys.select(xxhash64(key).alias("_key_hash")))
    return df.join(hashes, xxhash64(key) == col("_key_hash"), "semi")


def get_hot_keys(lookup: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` hot-key rows of ``lookup``, by descending ``count_col``."""
    hot_keys = lookup.filter(col(count_col) >= HOT_KEY_ROWS)
    return hot_keys.orderBy(desc(count_col), key).limit(MAX_HOT_KEYS)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner join on a string or integer ``key``, which must be unique in ``lookup``.

    ``count_col`` is the column of ``lookup`` holding each key's row count. Rows with a hot key get
    their values from a broadcast join and are shuffled on a synthetic key, a hash of their input
    partition id and the ``spread_by`` columns. Any match on the synthetic key is ignored.
    """
    values = struct(*(name for name in lookup.columns if name != key))
    hot_lookup = get_hot_keys(lookup, key, count_col).select(key, values.alias("_hot"))
    full_lookup = lookup.select(col(key).alias("_route"), values.alias("_routed"))
    synthetic_key = F.hash(spark_partition_id(), *spread_by).cast(
        df.schema[key].dataType
    )
    return (
        df.filter(isnotnull(key))
        .join(broadcast(hot_lookup), key, "left")
        .withColumn("_route", when(isnull("_hot"), col(key)).otherwise(synthetic_key))
        .join(full_lookup, "_route", "left")
        .withColumn("_values", coalesce("_hot", "_routed"))
        .filter(isnotnull("_values"))
        .select(*df.columns, "_values.*")
    )


def with_salt(
    df: DataFrame, key: str, salt_col: str, spread_by: Column | str
) -> DataFrame:
    """Add a salt column that splits each hot key into buckets, using more for more frequent keys.

    Other keys get salt 0. An iterative job partitions its large table by key and salt once, and
    then shuffles only the small side, using :func:`join_salted`.
    """
    key_counts = df.groupBy(key).agg(count("*").alias("_n_rows"))
    desired_buckets = coalesce(ceil(col("_n_rows") / HOT_KEY_ROWS), lit(1))
    n_buckets = least(desired_buckets, lit(get_salt_bucket_count(df)))
    return (
        df.join(broadcast(get_hot_keys(key_counts, key, "_n_rows")), key, "left")
        .withColumn(salt_col, pmod(xxhash64(spread_by), n_buckets).cast("int"))
        .drop("_n_rows")
    )


def join_salted(df: DataFrame, lookup: DataFrame, key: str, salt_col: str) -> DataFrame:
    """Inner join salted rows with a ``lookup`` whose ``salt_col`` holds each key's maximum salt.

    If ``df`` is partitioned and sorted by key and salt, only the lookup is shuffled.
    """
    replicated_lookup = lookup.withColumn(salt_col, explode(sequence(lit(0), salt_col)))
    return df.join(replicated_lookup.hint("merge"), [key, salt_col])
