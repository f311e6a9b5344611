"""Holdout evaluation and cross-validation.

Each function repartitions and caches its examples once, regardless of how many models it fits.
Only counts and fitted models are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.draws import uniform_draw
from pixelframe.operators.image_tables import union_all
from pixelframe.operators.metrics import accuracy
from pixelframe.operators.split import assign_folds, assign_splits
from pixelframe.operators.training import (
    Classifier,
    TrainingSet,
    fit_classifier,
    fit_vector_classifier,
    learns_from_samples,
    run_fits_concurrently,
    required_features,
    training_set,
)
from pixelframe.schema import GRAY, SEED, TEST, TRAIN
from pixelframe.sources.tables import literal_table
from pixelframe.sources.workspace import materialize

_TRIAL_COUNTS_SCHEMA = (
    "trial string, n_images bigint, n_test bigint, n_train bigint, n_correct bigint, "
    "n_learned bigint"
)


class Trial(NamedTuple):
    """A model configuration. A smaller ``train_share`` samples a subset of a larger one's rows."""

    estimator: Estimator
    feature_kind: str = GRAY
    train_share: float = 1.0


def run_trials(
    examples: DataFrame,
    key: Sequence[str],
    trials: Mapping[str, Trial],
    seed: int = SEED,
) -> DataFrame:
    """Fit every trial on the same 80/20 split and score them all in one pass.

    Return one row per ``trial`` with ``n_images``, ``n_test``, ``n_train``, test-set ``n_correct``
    and ``accuracy``, and ``train_accuracy``. The last three are null if either split is empty.
    """
    if not trials:
        raise ValueError("there are no trials to run")
    split_df = assign_splits(examples, key, seed=seed)
    split_df = split_df.withColumn("draw", uniform_draw(key, seed, "subset"))
    subset_aggs = [
        F.struct(
            F.count_if(in_subset), F.collect_set(F.when(in_subset, F.col("label")))
        )
        for in_subset in map(_in_training_subset, trials.values())
    ]
    n_images, n_test, *subset_stats = split_df.agg(
        F.count("*"), F.count_if(_is_test()), *subset_aggs
    ).first()
    classes = {
        name: labels
        for name, (_, labels) in zip(trials, subset_stats)
        if labels and n_test
    }

    correct_counts = {}
    if classes:
        feature_kinds = sorted({trials[name].feature_kind for name in classes})
        needs_vectors = not all(
            learns_from_samples(trials[name].estimator) for name in classes
        )
        with training_set(
            split_df, key, n_images, feature_kinds, needs_vectors=needs_vectors
        ) as data:
            correct_counts = _fit_and_count_correct(
                data, {name: trials[name] for name in classes}, classes
            )
    rows = [
        (name, n_images, n_test, n_train, *correct_counts.get(name, (None, None)))
        for name, (n_train, _) in zip(trials, subset_stats)
    ]
    return (
        literal_table(examples.sparkSession, rows, _TRIAL_COUNTS_SCHEMA)
        .withColumn("accuracy", F.try_divide("n_correct", "n_test"))
        .withColumn("train_accuracy", F.try_divide("n_learned", "n_train"))
        .drop("n_learned")
    )


def fit_and_predict(
    examples: DataFrame,
    key: Sequence[str],
    estimator: Estimator,
    feature_kind: str = GRAY,
    seed: int = SEED,
) -> DataFrame:
    """Fit on the training split and add ``side``, ``prediction`` and ``confidence`` to all rows."""
    split_df = assign_splits(examples, key, seed=seed)
    train_labels = F.collect_set(F.when(~_is_test(), F.col("label")))
    n_images, classes = split_df.agg(F.count("*"), train_labels).first()
    if not classes:
        return with_null_predictions(split_df.drop("image"))
    with training_set(
        split_df.filter(~_is_test()), key, n_images, [feature_kind]
    ) as data:
        train_df = data.with_features(feature_kind)
        classifier = fit_vector_classifier(estimator, train_df, classes, feature_kind)
    features_df = split_df.withColumn("features", required_features(feature_kind))
    return classifier.predict_with_confidence(features_df).drop("image", "features")


def cross_validate(
    examples: DataFrame,
    key: Sequence[str],
    estimator: Estimator,
    n_folds: int = 5,
    feature_kind: str = GRAY,
    seed: int = SEED,
) -> DataFrame:
    """Assign each example a ``fold`` and compute its out-of-fold ``prediction``."""
    spark = examples.sparkSession
    folds_df = assign_folds(examples, key, n_folds, seed)
    output_cols = [*folds_df.drop("image").columns, "prediction"]
    fold_stats = (
        folds_df.groupBy("fold").agg(F.collect_set("label"), F.count("*")).collect()
    )
    fold_labels = {fold: labels for fold, labels, _ in fold_stats}
    n_images = sum(row[2] for row in fold_stats)
    if len(fold_labels) < 2:
        predictions = with_null_predictions(folds_df).select(*output_cols)
    else:
        needs_vectors = not learns_from_samples(estimator)
        with training_set(
            folds_df, key, n_images, [feature_kind], needs_vectors=needs_vectors
        ) as data:
            features_df = data.with_features(feature_kind)

            def predict_fold(fold: int) -> DataFrame:
                classes = {
                    label
                    for other in fold_labels.keys() - {fold}
                    for label in fold_labels[other]
                }
                train_df = features_df.filter(features_df.fold != fold)
                model = fit_classifier(
                    estimator.copy(), train_df, classes, feature_kind
                )
                return model.predict(
                    features_df.filter(features_df.fold == fold)
                ).select(*output_cols)

            fold_predictions = run_fits_concurrently(
                spark, predict_fold, sorted(fold_labels), data.n_partitions
            )
            predictions = materialize(union_all(fold_predictions), "folds")
    fold_metrics = accuracy(predictions, ["fold"]).withColumnRenamed(
        "accuracy", "fold_accuracy"
    )
    return predictions.join(F.broadcast(fold_metrics), "fold").select(
        *output_cols, "fold_accuracy"
    )


def with_null_predictions(df: DataFrame) -> DataFrame:
    """Add null ``prediction`` and ``confidence`` columns, for use when no model can be fitted."""
    return df.withColumns(
        dict.fromkeys(("prediction", "confidence"), F.lit(None).cast("double"))
    )


def _is_test() -> Column:
    return F.col("side") == TEST


def _in_training_subset(trial: Trial) -> Column:
    return (F.col("side") == TRAIN) & (F.col("draw") < trial.train_share)


def _fit_and_count_correct(
    data: TrainingSet, trials: Mapping[str, Trial], classes: Mapping[str, Sequence[int]]
) -> dict[str, tuple[int, int]]:
    """Fit each trial and count correct predictions on the test split and its training subset."""

    def fit_trial(name: str) -> Classifier:
        trial = trials[name]
        train_df = data.with_features(trial.feature_kind).filter(
            _in_training_subset(trial)
        )
        return fit_classifier(
            trial.estimator.copy(), train_df, classes[name], trial.feature_kind
        )

    classifiers = run_fits_concurrently(
        data.rows.sparkSession, fit_trial, list(trials), data.n_partitions
    )
    scored_df, count_aggs = data.rows, []
    for index, (trial, classifier) in enumerate(zip(trials.values(), classifiers)):
        output_col = f"prediction_{index}"
        features_df = scored_df.withColumn("features", F.col(trial.feature_kind))
        scored_df, correct = classifier.predict(features_df, output_col), F.col(
            output_col
        ) == F.col("label")
        split_filters = (_is_test(), _in_training_subset(trial))
        count_aggs.append(
            F.struct(*(F.count_if(correct & in_split) for in_split in split_filters))
        )
    return dict(zip(trials, scored_df.agg(*count_aggs).first()))
