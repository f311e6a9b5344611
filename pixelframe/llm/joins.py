"""Skew-aware joins against per-key lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000
ROWS_PER_SALT = 100_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys``, using a broadcast or salted join to handle skew.

    ``lookup`` must be materialised, with one fixed-width row per key. Its ``n_rows`` column holds
    the number of rows in ``df`` with that key and is dropped from the result. A lookup with a small
    row count is broadcast. Otherwise, hot keys are salted by hashing the ``salt_by`` columns, and
    their lookup rows are replicated once per salt.
    """
    keys = list(keys)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup.drop("n_rows")), keys, how)
    total_rows = lookup.agg(F.sum("n_rows")).first()[0]
    # At most MAX_BROADCAST_ROWS keys can exceed this row count.
    rows_per_salt = max(ROWS_PER_SALT, total_rows / max(MAX_BROADCAST_ROWS, 1))
    hot_keys = lookup.filter(F.col("n_rows") > rows_per_salt)
    salt_counts = F.broadcast(
        hot_keys.select(*keys, F.ceil(F.col("n_rows") / rows_per_salt).alias("n_salts"))
    )
    salt = F.pmod(F.xxhash64(*salt_by), F.coalesce("n_salts", F.lit(1)))
    salted = df.join(salt_counts, keys, "left").withColumn("salt", salt).drop("n_salts")
    max_salt = F.greatest(F.ceil(F.col("n_rows") / rows_per_salt) - 1, F.lit(0))
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), max_salt))
    ).drop("n_rows")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
