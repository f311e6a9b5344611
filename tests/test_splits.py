"""Tests for train/test splits, ID range splits and stratified sampling."""

import math
from collections import Counter
from fractions import Fraction
from hashlib import md5

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pixelframe.functions.draws import uniform_draw
from pixelframe.operators.sampling import stratified_sample
from pixelframe.operators.split import (
    assign_folds,
    assign_splits,
    assign_splits_without_key,
    split_by_id_range,
)
from pixelframe.plans.preparation.features import split_keyless_table
from pixelframe.sources.tables import literal_table
from tests.support.compare import assert_rows_equal, get_query_plan
from tests.support.made_up import HIGHEST, LOWEST


def test_split_assignment_depends_only_on_seed_and_key(spark):
    split_by_id = dict(assign_splits(spark.range(2000), ["id"]).collect())
    subset_df = spark.range(500, 1500).repartition(5).withColumn("more", F.rand())
    assert all(
        split_by_id[row.id] == row.side
        for row in assign_splits(subset_df, ["id"]).collect()
    )
    assert (
        dict(assign_splits(spark.range(2000), ["id"], seed=1).collect()) != split_by_id
    )
    assert "Exchange" not in get_query_plan(assign_splits(spark.range(2000), ["id"]))


def test_splits_match_weights_and_are_independent_of_folds(spark):
    n = 50_000
    weights = {"a": 6, "never": 0, "b": 3, "c": 1}
    assigned_df = assign_folds(
        assign_splits(spark.range(n), ["id"], weights), ["id"], 5
    )
    counts = Counter(
        {
            row[:2]: row[2]
            for row in assigned_df.groupBy("side", "fold").count().collect()
        }
    )
    assert counts.total() == n
    for split, weight in weights.items():
        expected = n * weight / 10 / 5
        assert all(
            abs(counts[split, fold] - expected) <= 4 * expected**0.5
            for fold in range(5)
        )


def test_keyless_split_assigns_duplicates_independently_regardless_of_partitioning(
    spark,
):
    pairs_df = spark.range(20_000).selectExpr("id DIV 2 AS count", "'pair' AS `a.b`")
    input_df = pairs_df.union(spark.range(120_001).selectExpr("NULL", "NULL"))
    split_df, shuffled_df = (
        assign_splits_without_key(df) for df in (input_df, input_df.repartition(7))
    )
    assert split_df.columns == ["count", "a.b", "side"]
    counts = Counter(map(tuple, split_df.collect()))
    assert counts == Counter(map(tuple, shuffled_df.collect()))
    assert all(
        counts[n, "pair", "train"] + counts[n, "pair", "test"] == 2
        for n in range(10_000)
    )
    assert abs(sum(counts[n, "pair", "test"] == 1 for n in range(10_000)) - 3200) <= 200
    assert counts.total() == 140_001 and abs(counts[None, None, "test"] - 24_000) <= 600


def test_split_keyless_table(spark, data, output):
    result = split_keyless_table(spark, data.path, output).collect()
    input_rows = [(row.image_data, row.label) for row in data.table("png_images")]
    digests = [
        (None if content is None else md5(content).hexdigest(), label)
        for content, label in input_rows
    ]
    assert_rows_equal([row[:2] for row in result], digests)
    n_test = sum(row.side == "test" for row in result)
    assert abs(n_test - len(input_rows) / 5) <= 2 * math.sqrt(len(input_rows))
    split_dfs = [
        spark.read.parquet(f"{output}/side={split}")
        for split in {row.side for row in result}
    ]
    assert_rows_equal([row for df in split_dfs for row in df.collect()], input_rows)


@pytest.mark.parametrize("shares", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_rejects_invalid_split_weights(spark, shares):
    with pytest.raises(ValueError, match="shares"):
        assign_splits(spark.range(1), ["id"], shares)


@pytest.mark.parametrize(
    "ids", [[], [5], [5, 6], [LOWEST, -1, 0, 0, HIGHEST - 1, HIGHEST]]
)
def test_id_ranges_are_ascending_and_cover_all_rows(spark, ids):
    batches = split_by_id_range(
        literal_table(spark, [(n,) for n in ids], "id bigint"), "id", 3
    )
    assert [row.id for batch in batches for row in batch.collect()] == ids
    assert len(batches) == min(3, len(ids))


@pytest.mark.parametrize("share", [Fraction(1, 10), Fraction(1)])
def test_stratified_sample_selects_lowest_random_values_per_class(spark, share):
    # Class 0 is large enough to put several rows into each bucket of random values.
    label = F.when(F.col("id") < 1, 7).when(F.col("id") < 31, 3).otherwise(0)
    df = spark.range(300_032).withColumn("label", label)
    quotas = {0: math.ceil(300_001 * share), 3: math.ceil(30 * share), 7: 1}
    random_value = uniform_draw(["id"], 42, "sample")
    rank = F.row_number().over(Window.partitionBy("label").orderBy(random_value))
    quota = F.lit([quotas.get(label, 0) for label in range(10)])[F.col("label")]
    expected_df = df.withColumn("place", rank).filter(F.col("place") <= quota)

    def compute_checksums(sample_df):
        return (
            sample_df.groupBy("label")
            .agg(F.count("*"), F.bit_xor(F.xxhash64("id")))
            .collect()
        )

    actual = compute_checksums(stratified_sample(df, ["id"], share))
    assert {row[0]: row[1] for row in actual} == quotas
    assert_rows_equal(actual, compute_checksums(expected_df))
