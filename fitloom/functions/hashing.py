"""Pseudorandom values from hashed row keys, deterministic across retries, reruns and partitionings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_key(seed: int, *key_cols: Column) -> Column:
    """Return the MD5 hex digest of `<seed>:<key>:...`, a random sort key that other tools can reproduce."""
    return F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), *[key_col.cast("string") for key_col in key_cols]
        )
    )


def hex_position(digest: Column) -> Column:
    """Convert a hex digest's prefix to a double that is non-decreasing in the digest's sort order."""
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")


def uniform(salt: str, *key_cols: Column) -> Column:
    """Return a uniform sample from [0, 1) for each key. Different salts give independent samples."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *key_cols), 11) / float(1 << 53)
