"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pixelframe.llm.queries import group_near_duplicates
from pixelframe.llm.simhash import (
    Pigeonring,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pixelframe.llm.tables import read_text_table
from tests.llm import made_up
from tests.llm.plain import lowest_reachable, words_of
from tests.support.compare import assert_rows_equal


def fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(rows):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = lowest_reachable(edges)
    return [(n, f"{fingerprints[n]:016x}", component_ids.get(n, n)) for n, _ in rows]


def test_corpus_matches_brute_force(spark, corpus):
    rows = (
        read_text_table(spark, corpus, "documents").select("doc_id", "text").collect()
    )
    assert_rows_equal(group_near_duplicates(spark, corpus), brute_force_groups(rows))


def test_large_cluster_with_small_blocks_matches_brute_force(spark, without_broadcasts):
    original = made_up.make_text(1, 300)
    texts = [made_up.replace_words(original, n, n % 6) for n in range(200)]
    texts += [made_up.make_text(n, 40) for n in range(2, 30)]
    groups_df = find_near_duplicate_groups(
        made_up.make_documents(spark, texts), block_size=8
    )
    expected = [
        (n, group) for n, _, group in brute_force_groups(list(enumerate(texts)))
    ]
    assert 30 < len({group for _, group in expected}) < 200
    assert_rows_equal(groups_df.select("doc_id", "component_id"), expected)


@pytest.mark.parametrize(
    "ring", [Pigeonring(), Pigeonring(3, 4, 2), Pigeonring(2, 16, 12)]
)
def test_pigeonring_finds_all_pairs_within_max_hamming_distance(ring):
    bit_flips = [
        c for n in range(ring.max_distance + 1) for c in combinations(range(64), n)
    ]
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    matched = set()
    for start, mask in ring.key_masks():
        candidates = differences[differences & np.uint64(mask) == 0]
        nodes = np.c_[candidates, np.zeros_like(candidates)].ravel()
        members = pa.table(
            {"node": nodes.view(np.int64), "start": np.full(len(nodes), start)}
        )
        for left, _ in ring.links(members, np.arange(0, len(nodes) + 1, 2)):
            matched.update(nodes[left].tolist())
    assert matched == set(differences.tolist())


def test_pigeonring_rejects_pairs_one_bit_over_max_hamming_distance():
    rng = random.Random(3)
    differences = np.array(
        [sum(1 << b for b in rng.sample(range(64), 4)) for _ in range(5000)], np.uint64
    )
    nodes = np.c_[differences, np.zeros_like(differences)].ravel().view(np.int64)
    members = pa.table({"node": nodes, "start": np.arange(len(nodes)) // 2 % 8})
    edges = Pigeonring().links(members, np.arange(0, len(nodes) + 1, 2))
    assert not any(len(left) for left, _ in edges)


def test_handles_edge_case_rows(odd_documents):
    groups = find_near_duplicate_groups(odd_documents).collect()
    expected = [
        (n, fingerprint(t), n if words_of(t) else 1) for n, t in made_up.EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        [(g.doc_id, g.fingerprint % 2**64, g.component_id) for g in groups], expected
    )


def test_keeps_one_complete_row_per_group(odd_documents):
    rows = odd_documents.collect()
    assert_rows_equal(
        drop_near_duplicates(odd_documents),
        [rows[n] for n in (0, 3, 4, 5, 6, 8, 10, 11)],
    )


def test_keeps_one_row_when_ids_tie(spark):
    texts = [made_up.make_text(n, 40) for n in range(2)]
    rows = [
        (n, case_fn(text))
        for n, text in zip([5, None], texts)
        for case_fn in (str, str.upper)
    ]
    deduplicated_df = drop_near_duplicates(
        made_up.make_documents(spark, [*rows, (None, texts[0])])
    )
    assert_rows_equal(
        [(row.doc_id, row.text.lower()) for row in deduplicated_df.collect()], rows[::2]
    )


def test_handles_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
