"""Deterministic pseudo-random values derived from a row's key.

Unlike ``rand()``, they are stable across task retries and repartitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42


def hashed_draw(key: Column | str, seed: int) -> Column:
    """Hash each key to a uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def portable_draw(key: Column | str, seed: int) -> Column:
    """Hash each key to a uniform value in [0, 1) that any system with MD5 can reproduce.

    The value is the first 8 hex digits of ``md5('<seed>:<key>')``, divided by 2**32.
    """
    digest = md5(concat_ws(":", lit(seed), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def hash_bucket(n_buckets: int, seed: int, *keys: Column | str) -> Column:
    """Hash each combination of keys to a uniformly distributed bucket in [0, n_buckets)."""
    return pmod(xxhash64(lit(seed), *keys), lit(n_buckets)).cast("int")
