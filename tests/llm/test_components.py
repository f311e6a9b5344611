"""Test connected components, bucket tiling and salted joins against local brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from pixelframe.llm.buckets import find_bucket_components
from pixelframe.llm.components import LINK_SCHEMA, connected_components
from pixelframe.llm.joins import join_lookup
from pixelframe.llm.staging import staging
from pixelframe.sources.filesystem import glob
from pixelframe.sources.tables import literal_table
from pixelframe.sources.workspace import shared_folder
from tests.llm.plain import lowest_reachable
from tests.support.compare import assert_rows_equal, get_query_plan


@pytest.fixture
def many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def expected_non_root_nodes(edges):
    return [
        (node, root) for node, root in lowest_reachable(edges).items() if node != root
    ]


def test_finds_path_and_star_components_across_partitions(spark, many_tasks):
    nodes = random.Random(1).sample(range(-500, 500), 120)
    edges = [
        *pairwise(nodes[:80]),
        *((900, node) for node in nodes[80:]),
        (2**63 - 1, -(2**63)),
    ]
    rows = [(max(edge), min(edge)) for edge in edges * 2]
    with staging(spark, "test") as stage:
        actual = connected_components(literal_table(spark, rows, LINK_SCHEMA), stage)
        assert_rows_equal(actual, expected_non_root_nodes(edges))


def test_skewed_bucket_is_tiled_without_losing_edges(spark):
    nodes = [*range(0, 120, 2), *random.Random(2).sample(range(200, 600), 90)]
    members = [(1, node) for node in nodes] + [(2, 1000), (2, 1001), (3, 1002)]

    def find_close_pairs(rows, offsets):
        if np.diff(offsets).max() > 60:
            raise MemoryError("a tile holds too much of its bucket")
        values = rows["node"].to_numpy()
        for start, end in zip(offsets, offsets[1:]):
            left, right = np.nonzero(
                abs(values[start:end, None] - values[start:end]) <= 4
            )
            yield left + start, right + start

    edges = [
        (a, b)
        for (x, a), (y, b) in combinations(members, 2)
        if x == y and abs(a - b) <= 4
    ]
    with staging(spark, "test") as stage:
        df = literal_table(spark, members, "bucket bigint, node bigint")
        assert_rows_equal(
            find_bucket_components(df, find_close_pairs, stage, 16),
            expected_non_root_nodes(edges),
        )


def test_large_lookup_join_salts_hot_key(spark, without_broadcasts):
    keys = [0] * 40 + [*range(1, 12), None]
    df = literal_table(spark, list(zip(keys, range(99))), "key int, id int")
    lookup_rows = [(key, key * 10, n) for key, n in Counter(keys[:-3]).items()]
    lookup = literal_table(spark, lookup_rows, "key int, value int, n_rows bigint")
    joined = join_lookup(df, lookup, ["key"], salt_by=["id"], how="left")
    value_by_key = {key: value for key, value, _ in lookup_rows}
    assert_rows_equal(
        joined, [(key, n, value_by_key.get(key)) for n, key in enumerate(keys)]
    )
    assert "salt" in get_query_plan(joined)


def test_staged_tables_are_cleaned_up_on_error(spark):
    pattern = f"{shared_folder(spark)}/pixelframe/short-lived-*"
    with pytest.raises(KeyError), staging(spark, "short-lived") as stage:
        assert stage(spark.range(3)).count() == 3 and glob(spark, pattern)
        raise KeyError
    assert not glob(spark, pattern)
