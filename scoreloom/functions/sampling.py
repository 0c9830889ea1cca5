"""Deterministic sampling based on a hash of the row key, so retries and restarts select the same rows."""

from pyspark.sql import Column
from pyspark.sql.functions import conv, md5, substring


def hash_fraction(key: Column) -> Column:
    """Hash a key to [0, 1): the first four hex digits of the MD5 of its string form, divided by 65536."""
    return (
        conv(substring(md5(key.cast("string")), 1, 4), 16, 10).cast("double") / 65_536
    )
