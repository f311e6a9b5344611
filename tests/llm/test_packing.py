"""Test that sequence packing places each token once, keeps padding low, and is reversible."""

import random

import pytest

from pixelframe.llm import packing
from pixelframe.llm.queries import pack_documents
from pixelframe.sources.tables import literal_table
from tests.llm import made_up
from tests.support.compare import assert_rows_equal, group_rows

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"
# Sequence length 16 has the lowest cost per token.
COSTS = {8: 10.0, 16: 17.0, 32: 40.0}


def assert_valid_packing(placements, costs):
    non_empty = [row for row in placements if row.n_tokens]
    for chunks in group_rows(non_empty, lambda row: row.sequence_id).values():
        end = 0
        for chunk in sorted(chunks, key=lambda row: row.position):
            assert chunk.position == end
            end += chunk.n_tokens
        cheapest_capacity = min((n for n in costs if n >= end), key=costs.get)
        assert {(c.sequence_tokens, c.capacity) for c in chunks} == {
            (end, cheapest_capacity)
        }


def test_matches_hand_computed_packing(spark):
    lengths_df = literal_table(spark, enumerate([20, 13, 13, 9, 5, 3]), LENGTHS_SCHEMA)
    result_df = packing.pack(lengths_df, COSTS).select(
        "doc_id", "sequence_id", "position", "capacity"
    )
    # Sizes 20, 13, 13 and 5 start sequences of capacity 32, 16, 16 and 8. Size 9 is packed after
    # size 20, and size 3 goes in the first sequence with exactly 3 free slots.
    expected = [(0, 0, 0, 32), (3, 0, 20, 32), (5, 0, 29, 32)]
    expected += [(1, 1, 0, 16), (2, 2, 0, 16), (4, 3, 0, 8)]
    assert_rows_equal(result_df, expected)


def test_sequence_capacity_shrinks_to_fit(spark):
    lengths_df = literal_table(spark, enumerate([9, 9, 9]), LENGTHS_SCHEMA)
    assert [
        row.capacity for row in packing.pack(lengths_df, {10: 14, 16: 16}).collect()
    ] == [10] * 3


def test_best_fit_matches_linear_scan():
    sizes = sorted(random.Random(1).choices(range(1, 33), k=500), reverse=True)
    free_slots, expected = [], []
    for n, size in enumerate(sizes):
        if not any(free >= size for free in free_slots):
            candidates = [length for length in COSTS if length >= size]
            free_slots.append(
                min(candidates, key=lambda c: COSTS[c] / min(c, sum(sizes[n:])))
            )
        expected.append(
            free_slots.index(min(free for free in free_slots if free >= size))
        )
        free_slots[expected[-1]] -= size
    assert packing.best_fit_decreasing(sizes, COSTS)[0] == expected


def test_packing_round_trips_and_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    sizes = rng.choices([0, 3, 7, 12, 32, 33, 100], k=150)
    tokens = {n: rng.choices(range(999), k=size) for n, size in enumerate(sizes)}
    encoded_df = literal_table(
        spark, tokens.items(), "doc_id bigint, token_ids array<int>"
    )
    lengths_df = encoded_df.selectExpr("doc_id", "size(token_ids) AS n_tokens")
    placements_df = packing.pack(lengths_df, COSTS, pieces_per_shard=40)
    placements = placements_df.collect()
    assert_valid_packing(placements, COSTS)
    assert_rows_equal(
        packing.pack(lengths_df.repartition(5), COSTS, pieces_per_shard=40), placements
    )

    sequences = dict(
        row[:2]
        for row in packing.build_sequences(placements_df, encoded_df, -1).collect()
    )
    restored = {n: [] for n in tokens}
    for p in sorted((p for p in placements if p.n_tokens), key=lambda p: p.token_start):
        restored[p.doc_id] += sequences[p.sequence_id][
            p.position : p.position + p.n_tokens
        ]
        padding = sequences[p.sequence_id][p.sequence_tokens :]
        assert padding == [-1] * (p.capacity - p.sequence_tokens)
    assert restored == tokens


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 5), (None, None), (5, 3200)] + [
        (4, 6)
    ] * 90
    lengths_df = made_up.with_clashing_columns(
        literal_table(spark, rows, LENGTHS_SCHEMA)
    )
    placements = packing.pack(lengths_df, COSTS, pieces_per_shard=20).collect()
    assert_valid_packing(placements, COSTS)
    assert sum(row.n_tokens for row in placements) == 5 + 3200 + 540
    assert {row.doc_id for row in placements if row.sequence_id is None} == {
        1,
        2,
        3,
        None,
    }
    assert len({row.sequence_id >> 32 for row in placements if row.doc_id == 4}) > 5


def test_null_ids_and_duplicate_rows_do_not_skew_shards(spark):
    rows = [(None, size) for size in range(1, 601)] + [(1, 7)] * 400
    placements = packing.pack(
        literal_table(spark, rows, LENGTHS_SCHEMA), pieces_per_shard=100
    ).collect()
    assert_valid_packing(placements, packing.DEFAULT_COSTS)
    assert_rows_equal([(row.doc_id, row.n_tokens) for row in placements], rows)
    shards = group_rows(placements, lambda row: row.sequence_id >> 32).values()
    assert [sum(row.doc_id == 1 for row in shard) for shard in shards] == [40] * 10
    assert max(map(len, shards)) < 130


def test_handles_only_empty_documents(spark):
    placements_df = packing.pack(
        literal_table(spark, [(1, 0), (1, 0), (2, None)], LENGTHS_SCHEMA)
    )
    assert_rows_equal(
        placements_df, [(n, 0, 0, None, None, None, None) for n in (1, 1, 2)]
    )


def test_handles_empty_input_and_rejects_empty_costs(spark):
    empty_df = literal_table(spark, [], LENGTHS_SCHEMA)
    assert packing.pack(empty_df).collect() == []
    with pytest.raises(ValueError, match="length"):
        packing.pack(empty_df, {})


def test_packs_corpus_into_multiple_lengths_with_high_utilization(spark, corpus):
    placements = pack_documents(spark, corpus).collect()
    assert_valid_packing(placements, packing.DEFAULT_COSTS)
    capacities = {row.sequence_id: row.capacity for row in placements}
    assert (
        len({row.doc_id for row in placements}) == 1000
        and len(set(capacities.values())) >= 3
    )
    assert sum(row.n_tokens for row in placements) / sum(capacities.values()) > 0.99
