"""Approximate nearest neighbour search on grayscale images, using an inverted file (IVF) index.

Each example is assigned to the cell of its nearest k-means centroid, and each query probes its
nearest few cells. The number of probes is calibrated by brute-force search on a sample of the
queries. Within a cell, queries and examples are cogrouped into tiles of bounded size, where exact
distances are computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.functions.images import with_pushdown_barrier, to_model_image
from pixelframe.functions.stacks import list_array
from pixelframe.schema import GRAY, MAX_SAMPLE, NUM_FEATURES
from pixelframe.sources.tables import literal_table
from pixelframe.sources.workspace import materialize

MAX_CELLS = 4096
TILE_ROWS = 16_384

_SAMPLES_PER_CELL = 16
_KMEANS_ITERATIONS = 5
_CALIBRATION_QUERIES = 500
_MATMUL_BATCH_ROWS = 512
_QUERY_COLUMNS = ["image_id", "label"]
_PAIRS_SCHEMA = "image_id long, label long, neighbour_id long, neighbour_label long, distance double"


def find_nearest_neighbours(
    queries: DataFrame,
    examples: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest examples, ranked, for each distinct readable 32 x 32 query.

    Both inputs have ``image_id``, ``label`` and ``image``. ``recall`` is the approximate fraction
    of true neighbours found. Ties rank the lower id first. Returns no rows if there are no examples.
    """
    queries = materialize(_gray_pixels(queries).dropDuplicates(["image_id"]), "queries")
    # Only the first k copies of a duplicated image can appear in any query's top k.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("pixels").orderBy("image_id")
    )
    examples = (
        _gray_pixels(examples)
        .withColumn("copy_no", duplicate_rank)
        .filter(F.col("copy_no") <= k)
    )
    examples = materialize(examples.drop("copy_no"), "examples")
    n_queries = queries.count()
    n_examples = examples.count()
    if not (n_queries and n_examples):
        return _top_k_neighbours(
            literal_table(queries.sparkSession, [], _PAIRS_SCHEMA), k
        )

    n_cells = min(MAX_CELLS, math.ceil(math.sqrt(n_examples) / 4))
    kmeans_sample = _sample(examples, n_cells * max(_SAMPLES_PER_CELL, k), n_examples)
    centroids = _fit_centroids(kmeans_sample, n_cells, k)
    calibration_queries = _sample(queries, _CALIBRATION_QUERIES, n_queries)
    n_probes = _estimate_n_probes(calibration_queries, examples, centroids, k, recall)
    index_df = examples.withColumn("cell", _nearest_cells(centroids, 1))
    probe_df = queries.withColumn("cell", _nearest_cells(centroids, n_probes))
    query_blocks, example_blocks = (
        _blocks_per_cell(df, tile_rows) for df in (probe_df, index_df)
    )
    probe_df = _replicate_to_tiles(
        probe_df, "query_block", query_blocks, "example_block", example_blocks
    )
    index_df = _replicate_to_tiles(
        index_df, "example_block", example_blocks, "query_block", query_blocks
    )
    tile_keys = ["cell", "query_block", "example_block"]
    tiles = probe_df.groupBy(tile_keys).cogroup(index_df.groupBy(tile_keys))
    return _top_k_neighbours(
        tiles.applyInArrow(
            lambda left, right: _search_tile(left, right, k), _PAIRS_SCHEMA
        ),
        k,
    )


def with_majority_label(neighbours: DataFrame) -> DataFrame:
    """Add ``prediction``, the most frequent neighbour label per query. Ties go to the lowest."""
    votes = F.count("*").over(Window.partitionBy("image_id", "neighbour_label"))
    majority_label = F.min_by(
        "neighbour_label", F.struct(-F.col("votes"), "neighbour_label")
    )
    prediction = majority_label.over(Window.partitionBy("image_id")).cast("double")
    return (
        neighbours.withColumn("votes", votes)
        .withColumn("prediction", prediction)
        .drop("votes")
    )


def _gray_pixels(images: DataFrame) -> DataFrame:
    pixels = with_pushdown_barrier(to_model_image("image", GRAY)["pixels"]).alias(
        "pixels"
    )
    return images.select(*_QUERY_COLUMNS, pixels).filter(F.col("pixels").isNotNull())


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("image_id").orderBy("distance", "neighbour_id")
    )
    ranked_df = pairs.select(
        *_QUERY_COLUMNS,
        rank.alias("neighbour_rank"),
        *pairs.drop(*_QUERY_COLUMNS).columns,
    )
    return ranked_df.filter(F.col("neighbour_rank") <= k)


def _sample(df: DataFrame, size: int, n_rows: int) -> np.ndarray:
    """Collect a deterministic sample of up to ``size`` images by hashing ``image_id``."""
    hash_bucket = F.pmod(F.xxhash64("image_id"), F.lit(n_rows))
    sampled_df = (
        df.filter(hash_bucket < 2 * size).orderBy(hash_bucket, "image_id").limit(size)
    )
    return _to_pixel_matrix(sampled_df.toArrow()["pixels"])


def _fit_centroids(sample: np.ndarray, n_cells: int, k: int) -> np.ndarray:
    """Fit k-means centroids with Lloyd's algorithm.

    Cells with fewer than ``k`` examples are dropped. If no cell has that many, the largest are kept.
    """
    centroids = sample[:n_cells].astype(np.float64)
    for iteration in range(_KMEANS_ITERATIONS + 1):
        cells = _exact_knn(sample, centroids, 1)[0][:, 0]
        sizes = np.bincount(cells)
        retained_cells = np.flatnonzero(sizes >= min(k, sizes.max()))
        means = np.rint([sample[cells == cell].mean(axis=0) for cell in retained_cells])
        centroids = (
            means if iteration < _KMEANS_ITERATIONS else centroids[retained_cells]
        )
    return centroids.astype(np.uint8)


def _estimate_n_probes(
    queries: np.ndarray,
    examples: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells each query must probe to reach the target ``recall``."""
    probe_ranks = np.argsort(_exact_knn(queries, centroids, len(centroids))[0], axis=1)

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pixels = _to_pixel_matrix(batch["pixels"])
            indices, sq_distances = _exact_knn(queries, pixels, k)
            cells = _exact_knn(pixels, centroids, 1)[0][indices.ravel(), 0]
            query_indices = np.repeat(np.arange(len(queries)), indices.shape[1])
            columns = {
                "query": query_indices,
                "square": sq_distances.ravel(),
                "visit": probe_ranks[query_indices, cells],
            }
            yield pa.record_batch(columns)

    output_schema = "query long, square double, visit long"
    pairs = examples.select("pixels").mapInArrow(find_exact_neighbours, output_schema)
    rank = F.row_number().over(Window.partitionBy("query").orderBy("square", "visit"))
    top_k_probe_ranks = (
        pairs.withColumn("rank", rank).filter(F.col("rank") <= k).toArrow()["visit"]
    )
    return 1 + int(np.quantile(top_k_probe_ranks, recall, method="higher"))


def _nearest_cells(centroids: np.ndarray, n_cells: int) -> Column:
    def assign_cells(pixels: pa.Array) -> pa.Array:
        return list_array(
            _exact_knn(_to_pixel_matrix(pixels), centroids, n_cells)[0].astype(np.int32)
        )

    return F.explode_outer(F.arrow_udf(assign_cells, "array<int>")("pixels"))


def _blocks_per_cell(df: DataFrame, tile_rows: int) -> Column:
    block_counts = np.zeros(MAX_CELLS, np.int32)
    for cell, size in df.groupBy("cell").count().collect():
        block_counts[cell] = math.ceil(size / tile_rows)
    return F.zeroifnull(F.get(F.lit(np.trim_zeros(block_counts, "b")), F.col("cell")))


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    n_blocks: Column,
    other_block_col: str,
    n_other_blocks: Column,
) -> DataFrame:
    """Hash each row into one block, then replicate it for every block on the other cogroup side."""
    salted_df = df.filter(n_other_blocks > 0).withColumn(
        block_col, F.pmod(F.hash("image_id"), n_blocks)
    )
    return salted_df.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
    )


def _search_tile(queries: pa.Table, examples: pa.Table, k: int) -> pa.Table:
    examples = examples.sort_by("image_id")
    indices, sq_distances = _exact_knn(
        _to_pixel_matrix(queries["pixels"]), _to_pixel_matrix(examples["pixels"]), k
    )
    query_rows = queries.select(_QUERY_COLUMNS).take(
        np.repeat(np.arange(len(queries)), indices.shape[1])
    )
    neighbours = examples.select(_QUERY_COLUMNS).take(indices.ravel())
    distances = np.sqrt(sq_distances.ravel()) / MAX_SAMPLE
    names = [*_QUERY_COLUMNS, "neighbour_id", "neighbour_label", "distance"]
    return pa.table([*query_rows.columns, *neighbours.columns, distances], names)


def _exact_knn(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each query's ``k`` nearest candidates.

    Pixel values are integers, so the sums are exact and ties always go to the lower index.
    """
    (candidates, candidate_sq_norms), k = _centre_with_squared_norms(candidates), min(
        k, len(candidates)
    )
    indices = np.zeros((len(queries), k), np.int64)
    sq_distances = np.zeros((len(queries), k))
    for start in range(0, len(queries) if k else 0, _MATMUL_BATCH_ROWS):
        rows = slice(start, start + _MATMUL_BATCH_ROWS)
        batch, query_sq_norms = _centre_with_squared_norms(queries[rows])
        partial_distances = (-2 * batch @ candidates.T).astype(np.int32)
        partial_distances += candidate_sq_norms
        for rank in range(k):
            nearest = np.arange(len(batch)), partial_distances.argmin(axis=1)
            indices[rows, rank], sq_distances[rows, rank] = (
                nearest[1],
                partial_distances[nearest] + query_sq_norms,
            )
            partial_distances[nearest] = np.iinfo(np.int32).max
    return indices, sq_distances


def _centre_with_squared_norms(pixels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shift pixel values to [-128, 127] and return them with each image's squared norm.

    Dot products over 1,024 such values stay within 2**24, so they are exact in float32.
    """
    centred = np.subtract(pixels, 128, dtype=np.float32)
    return centred, np.einsum("ij,ij->i", centred, centred).astype(np.int32)


def _to_pixel_matrix(pixels: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(pixels.to_pylist()), np.uint8).reshape(
        -1, NUM_FEATURES[GRAY]
    )
