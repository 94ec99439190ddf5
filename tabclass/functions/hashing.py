"""Deterministic hash bucketing: the same key and seed map to the same bucket on any engine."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring


def key_bucket(key: Column, seed: str | int, n_buckets: int) -> Column:
    """Return the first 8 hex digits of MD5(`seed:key`) as an integer, modulo `n_buckets`.

    A null key is hashed as an empty string, so every row is assigned a bucket.
    """
    seeded_key = concat_ws("", lit(f"{seed}:"), key.cast("string"))
    return conv(substring(md5(seeded_key), 1, 8), 16, 10).cast("bigint") % n_buckets
