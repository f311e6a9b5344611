"""Hyperparameter tuning for random forests: number of trees and maximum depth."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.scores import argmax_class
from pixelframe.functions.trees import ForestLimits
from pixelframe.operators.estimators import random_forest
from pixelframe.operators.metrics import accuracy
from pixelframe.operators.split import assign_splits
from pixelframe.operators.training import (
    Classifier,
    fit_classifier,
    fit_vector_classifier,
    run_fits_concurrently,
    training_set,
)
from pixelframe.schema import GRAY, NUM_CLASSES, SEED, TEST, TRAIN
from pixelframe.sources.tables import literal_table

VALIDATION = "validation"

# Same test set as an 80/20 split, with a quarter of the remaining rows held out for validation.
SWEEP_SPLIT_WEIGHTS = {TRAIN: 3, VALIDATION: 1, TEST: 1}
_SWEEP_SCHEMA = (
    "num_trees int, max_depth int, n_images bigint, n_validation bigint, n_test bigint, "
    "validation_accuracy double, is_best boolean, test_accuracy double"
)
_GROWTH_SCHEMA = "round_no int, num_trees int, n_images bigint, n_held_out bigint, accuracy double, gain double"


def sweep_forests(
    examples: DataFrame,
    key: Sequence[str],
    tree_counts: Sequence[int],
    depths: Sequence[int],
    feature_kind: str = GRAY,
    seed: int = SEED,
) -> DataFrame:
    """Run a grid search, refit the best forest on the train and validation sets, and test it once.

    All fits share one cached dataset and are validated in a single pass. Ties are broken by fewer
    trees, then by lower depth.
    """
    spark = examples.sparkSession
    grid = sorted(
        {ForestLimits(count, depth) for count in tree_counts for depth in depths}
    )
    if not grid:
        raise ValueError("the grid is empty")
    split_df = assign_splits(examples, key, SWEEP_SPLIT_WEIGHTS, seed)
    split_col = F.col("side")
    sizes = _split_sizes(split_df)

    val_scores, best, test_score = {}, None, None
    if sizes[TRAIN] and sizes[VALIDATION]:
        with training_set(
            split_df, key, sizes.total(), [feature_kind], needs_vectors=False
        ) as data:
            df = data.with_features(feature_kind)
            val_scores = _validate(df, feature_kind, grid, seed, data.n_partitions)
            best = max(grid, key=val_scores.get)
            train_df = df.filter(split_col != TEST)
            model = fit_classifier(
                random_forest(*best, seed), train_df, feature_kind=feature_kind
            )
            test_score = (
                accuracy(model.predict(df.filter(split_col == TEST))).first().accuracy
            )

    counts = (sizes.total(), sizes[VALIDATION], sizes[TEST])
    report = [
        (
            *params,
            *counts,
            val_scores.get(params),
            params == best,
            test_score if params == best else None,
        )
        for params in grid
    ]
    return literal_table(spark, report, _SWEEP_SCHEMA)


def grow_with_early_stopping(
    examples: DataFrame,
    key: Sequence[str],
    trees_per_step: int = 10,
    max_steps: int = 10,
    min_gain: float = 0.005,
    max_depth: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Grow a forest on grayscale features until held-out accuracy gains less than ``min_gain``.

    Trees from earlier steps are reused without refitting. Skipped steps report a null accuracy.
    """
    split_df = assign_splits(examples, key, seed=seed)
    split_col = F.col("side")
    sizes = _split_sizes(split_df)

    results = {}
    if sizes[TRAIN] and sizes[TEST]:
        with training_set(split_df, key, sizes.total(), needs_vectors=False) as data:
            df, forests, prev_score = data.with_features(), [], None
            for step in range(1, max_steps + 1):
                # MLlib adds the partition index to the seed, so nearby seeds would repeat samples.
                estimator = random_forest(
                    trees_per_step, max_depth, seed + ((step - 1) << 32)
                )
                train_df = df.filter(split_col == TRAIN)
                forests.append(
                    fit_vector_classifier(estimator, train_df, feature_kind=GRAY).model
                )
                score = _ensemble_accuracy(forests, df.filter(split_col == TEST))
                gain = None if prev_score is None else score - prev_score
                results[step], prev_score = (score, gain), score
                if gain is not None and gain < min_gain:
                    break

    report = [
        (
            step,
            step * trees_per_step,
            sizes.total(),
            sizes[TEST],
            *results.get(step, (None, None)),
        )
        for step in range(1, max_steps + 1)
    ]
    return literal_table(examples.sparkSession, report, _GROWTH_SCHEMA)


def _validate(
    df: DataFrame,
    feature_kind: str,
    grid: list[ForestLimits],
    seed: int,
    n_partitions: int,
) -> dict[ForestLimits, float]:
    def fit(params: ForestLimits) -> Classifier:
        train_df = df.filter(F.col("side") == TRAIN)
        return fit_classifier(
            random_forest(*params, seed), train_df, feature_kind=feature_kind
        )

    slowest_first = sorted(grid, key=lambda p: (p.max_depth, p.num_trees), reverse=True)
    scored_df = df.filter(F.col("side") == VALIDATION)
    accuracy_exprs = []
    for i, forest in enumerate(
        run_fits_concurrently(df.sparkSession, fit, slowest_first, n_partitions)
    ):
        scored_df = forest.predict(scored_df, f"prediction_{i}")
        accuracy_exprs.append(
            F.count_if(F.col(f"prediction_{i}") == F.col("label")) / F.count("*")
        )
    return dict(zip(slowest_first, scored_df.agg(*accuracy_exprs).first()))


def _split_sizes(split_df: DataFrame) -> Counter:
    return Counter(dict(split_df.groupBy("side").count().collect()))


def _ensemble_accuracy(forests: Sequence[Model], df: DataFrame) -> float:
    """Return the soft-voting accuracy of the forests, which must have the same number of trees."""
    scored_df = df
    prob_cols = [f"probability_{i}" for i in range(len(forests))]
    for forest, name in zip(forests, prob_cols):
        probability = vector_to_array("probability").alias(name)
        scored_df = forest.transform(scored_df).select(*scored_df.columns, probability)
    means = [
        sum(F.col(name)[label] for name in prob_cols) / len(prob_cols)
        for label in range(NUM_CLASSES)
    ]
    scored_df = scored_df.withColumn("means", F.array(*means))
    return (
        accuracy(scored_df.withColumn("prediction", argmax_class(F.col("means"))))
        .first()
        .accuracy
    )
