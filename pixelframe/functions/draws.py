"""Deterministic pseudorandom values derived from a seed and a row key.

Values are stable across row ordering, partitioning and task retries, and are reproducible in any
engine that supports MD5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = 13


def uniform_draw(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    digest = F.md5(F.concat_ws(":", F.lit(f"{salt}:{seed}"), *key_cols))
    return (
        F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")
        / 16**_HEX_DIGITS
    )
