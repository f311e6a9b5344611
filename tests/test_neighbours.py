"""Check nearest-neighbour search against brute-force distances between uploads and examples."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from pixelframe.operators.image_tables import select_labelled_images
from pixelframe.operators.neighbours import _exact_knn, find_nearest_neighbours
from pixelframe.plans.modelling.experiments import nearest_neighbour_classifier
from pixelframe.sources.tables import read_table
from tests.support import made_up, plain
from tests.support.compare import assert_rows_equal, group_rows
from tests.support.data_set import DataSet


def compute_neighbour_recall(result, data):
    matrix, labels = data.gray_examples
    index_by_id = {row.image_id: i for i, row in enumerate(data.examples)}
    neighbours_by_id = group_rows(result, lambda row: row.image_id)
    hits = []
    uploads = [
        r for r in data.distinct_uploads if plain.shape(r.picture)[:2] == (32, 32)
    ]
    assert neighbours_by_id.keys() == {row.image_id for row in uploads}
    for upload in uploads:
        distances = np.linalg.norm(
            matrix - plain.extract_model_features(upload.picture, "gray"), axis=1
        )
        rows = sorted(
            neighbours_by_id[upload.image_id], key=lambda row: row.neighbour_rank
        )
        indices = [index_by_id[row.neighbour_id] for row in rows]
        votes = Counter(labels[indices].tolist())
        assert [row.neighbour_rank for row in rows] == [1, 2, 3, 4, 5][: len(matrix)]
        assert [row.neighbour_label for row in rows] == labels[indices].tolist()
        assert [row.distance for row in rows] == pytest.approx(distances[indices])
        assert sorted(rows, key=lambda row: row.distance) == rows and len(
            set(indices)
        ) == len(rows)
        majority_label = max(sorted(votes), key=votes.get)
        assert {(row.label, row.prediction) for row in rows} == {
            (upload.label, majority_label)
        }
        hits += list(distances[indices] <= np.sort(distances)[len(rows) - 1] + 1e-9)
    return np.mean(hits)


@pytest.mark.parametrize("name", ["awkward", "sf0.01"])
def test_nearest_neighbour_classifier(spark, data_set, name):
    result = nearest_neighbour_classifier(spark, data_set(name).path).collect()
    assert compute_neighbour_recall(result, data_set(name)) >= 0.95
    assert (
        np.mean([r.prediction == r.label for r in result if r.label in range(10)])
        >= 0.3
    )


def test_neighbours_are_independent_of_tile_size(spark, awkward):
    queries = read_table(spark, awkward.path, "png_images").withColumnRenamed(
        "image_data", "image"
    )
    examples = select_labelled_images(read_table(spark, awkward.path, "planar_images"))
    expected = find_nearest_neighbours(queries, examples).collect()
    assert_rows_equal(
        find_nearest_neighbours(queries, examples, tile_rows=2), expected, tolerance=0
    )


@pytest.mark.parametrize("n_copies", [0, 3, 40])
def test_handles_empty_small_and_duplicate_training_sets(spark, tmp_path, n_copies):
    duplicates = [(n, None, 32, 32, 3, bytes(3072), 9 - n % 3) for n in range(n_copies)]
    data_dir = made_up.write_tables(
        tmp_path, made_up.awkward_tables() | {"planar_images": duplicates}
    )
    result = nearest_neighbour_classifier(spark, data_dir).collect()
    assert (
        compute_neighbour_recall(result, DataSet(data_dir)) == 1
        if duplicates
        else result == []
    )


def test_exact_knn_matches_brute_force_without_upcasting_to_float64():
    candidates = np.random.default_rng(0).integers(0, 256, (2000, 1024), np.uint8)
    candidates[:6], candidates[6:12] = 0, 255
    candidates[1, -1], candidates[7, -1] = 1, 254
    queries = candidates[:20]
    tracemalloc.start()
    indices, squared_distances = _exact_knn(queries, candidates, 8)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = np.array(
        [
            np.square(candidates - query.astype(np.int32)).sum(axis=1)
            for query in queries
        ]
    )
    assert (indices == expected.argsort(kind="stable")[:, :8]).all()
    assert (squared_distances == np.sort(expected)[:, :8]).all()
    assert (
        _exact_knn(queries, candidates[:12], 12)[1] == np.sort(expected[:, :12])
    ).all()
    assert peak_bytes < 8 * candidates.size
