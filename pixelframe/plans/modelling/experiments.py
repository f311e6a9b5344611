"""Experiments on labelled raw images that vary hyperparameters, training set size and model family.

They use every well-formed 32 x 32 colour image with a valid label, and grayscale features unless
stated otherwise. All experiments with a 20% holdout share the same test set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelframe.functions.features import array_sum
from pixelframe.functions.images import to_gray
from pixelframe.operators import estimators, forests, linear_models
from pixelframe.operators.experiments import (
    Trial,
    cross_validate,
    fit_and_predict,
    run_trials,
    with_null_predictions,
)
from pixelframe.operators.image_models import EmptyTrainingSetError, fit_projected_model
from pixelframe.operators.image_tables import select_labelled_images
from pixelframe.operators.metrics import accuracy
from pixelframe.operators.neighbours import find_nearest_neighbours, with_majority_label
from pixelframe.operators.split import assign_splits
from pixelframe.operators.training import fit_vector_classifier, training_set
from pixelframe.operators.tuning import grow_with_early_stopping, sweep_forests
from pixelframe.partitioning import repartition_small_input
from pixelframe.schema import GRAY, TRAIN
from pixelframe.sources.saved_forests import save_forest
from pixelframe.sources.tables import SCHEMAS, literal_table, read_table
from pixelframe.sources.workspace import run_folder, store

_KEY = ("image_id",)
_TREE_STATS_SCHEMA = (
    "tree_no int, n_images bigint, depth int, n_leaves int, n_nodes int, root_feature int, "
    "train_accuracy double"
)


def train_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the baseline forest on all labelled images, save it, and return per-tree statistics.

    One row per tree, each including the training accuracy of the whole forest.
    """
    examples = _read_gray_examples(spark, data_dir)
    n_images = examples.count()
    if not n_images:
        return literal_table(spark, [], _TREE_STATS_SCHEMA)
    with training_set(examples, _KEY, n_images) as dataset:
        train = dataset.with_features()
        forest = fit_vector_classifier(
            estimators.random_forest(), train, feature_kind=GRAY
        )
        train_accuracy = accuracy(forest.predict(train)).first().accuracy

    nodes = save_forest(
        spark, forest.model, run_folder(spark, "forest", output), "forest", GRAY
    )
    root_features = dict(
        nodes.filter(F.col("node_no") == 0).select("tree_no", "feature_no").collect()
    )
    tree_stats = []
    for tree_no, tree in enumerate(forest.model.trees):
        shape = (tree.depth, (tree.numNodes + 1) // 2, tree.numNodes)
        tree_stats.append(
            (
                tree_no,
                n_images,
                *shape,
                root_features[tree_no] if tree.depth else None,
                train_accuracy,
            )
        )
    return literal_table(spark, tree_stats, _TREE_STATS_SCHEMA)


def publish_forest_nodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_name: str = "gray_new",
) -> DataFrame:
    """Fit the baseline forest and store it as ``forest_nodes.parquet``, for the stored-forest jobs.

    One row per stored node, each with the accuracy of those nodes on the pictures they were fitted
    on. The output folder also gets MLlib's own ``model``. No pictures give no nodes.
    """
    examples = _read_gray_examples(spark, data_dir)
    folder = run_folder(spark, "published", output)
    n_images = examples.count()
    nodes = literal_table(spark, [], SCHEMAS["forest_nodes"])
    if n_images:
        with training_set(examples, _KEY, n_images) as dataset:
            train = dataset.with_features()
            forest = fit_vector_classifier(
                estimators.random_forest(), train, feature_kind=GRAY
            )
        nodes = save_forest(spark, forest.model, f"{folder}/model", model_name, GRAY)
    stored = store(nodes, f"{folder}/forest_nodes.parquet")
    train_accuracy = (
        forests.evaluate(examples, stored).first().accuracy if n_images else None
    )
    return stored.withColumns(
        {
            "n_images": F.lit(n_images).cast("long"),
            "train_accuracy": F.lit(train_accuracy).cast("double"),
        }
    )


def sweep_forest_params(
    spark: SparkSession,
    data_dir: str,
    tree_counts: Sequence[int] = (10, 20, 50),
    depths: Sequence[int] = (5, 10),
) -> DataFrame:
    """Grid-search tree count and depth on the training split only, then test the best forest once.

    One row per parameter combination. Only the best on the validation set has a ``test_accuracy``.
    """
    return sweep_forests(
        _read_gray_examples(spark, data_dir), _KEY, tree_counts, depths
    )


def cross_validate_forest(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation on the baseline forest, to avoid relying on a single split.

    One row per image, with its out-of-fold prediction, its fold and that fold's accuracy.
    """
    examples = _read_gray_examples(spark, data_dir)
    return cross_validate(examples, _KEY, estimators.random_forest(), n_folds)


def learning_curve(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 25, 50, 100)
) -> DataFrame:
    """Fit the baseline forest on increasing training fractions to see if more labels would help.

    The training subsets are nested, and all models are evaluated on the same test set.
    """
    trials = {
        str(p): Trial(estimators.random_forest(), train_share=p / 100) for p in percents
    }
    return run_trials(_read_gray_examples(spark, data_dir), _KEY, trials).select(
        F.col("trial").cast("int").alias("train_percent"),
        "n_images",
        "n_test",
        "n_train",
        "train_accuracy",
        F.col("accuracy").alias("test_accuracy"),
    )


def grow_forest_until_plateau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow a forest ten trees at a time, with early stopping on held-out accuracy.

    Ten rows, one per step. Training stops after the first step that improves by less than 0.005.
    """
    return grow_with_early_stopping(_read_gray_examples(spark, data_dir), _KEY)


def compare_classifiers(
    spark: SparkSession, data_dir: str, models: Mapping[str, Estimator] | None = None
) -> DataFrame:
    """Compare MLlib classifiers (four model families by default) on the same features and split.

    One row per model. A wide gap between ``train_accuracy`` and ``accuracy`` indicates overfitting.
    """
    models = models or {
        "random_forest": estimators.random_forest(),
        "decision_tree": estimators.decision_tree(),
        "logistic_regression": estimators.logistic_regression(),
        "naive_bayes": estimators.naive_bayes(),
    }
    trials = {name: Trial(estimator) for name, estimator in models.items()}
    scores = run_trials(_read_gray_examples(spark, data_dir), _KEY, trials)
    return scores.withColumnRenamed("trial", "model_family").drop("n_train")


def logistic_regression_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    penalty: float = 0.005,
) -> DataFrame:
    """Fit a softmax regression to convergence, write its weights, and report per-class loss.

    The ``objective`` is the mean log loss plus ``penalty`` times the sum of the squared weights.
    """
    examples = _read_gray_examples(spark, data_dir)
    model, n_iterations = linear_models.fit_softmax_regression(examples, _KEY, penalty)
    weights = store(
        model.to_table(spark).coalesce(1), run_folder(spark, "softmax", output)
    )
    norm = F.sqrt(array_sum(F.transform("weights", lambda weight: weight * weight)))

    window = Window.partitionBy()
    class_size = F.col("n_images")
    mean_loss = F.sum(class_size * F.col("log_loss")).over(window) / F.sum(
        class_size
    ).over(window)
    return (
        linear_models.class_losses(examples, model)
        .join(weights.select("label", norm.alias("weight_norm")), "label")
        .withColumn(
            "objective", mean_loss + penalty * float(np.square(model.weights).sum())
        )
        .withColumn("n_iterations", F.lit(n_iterations))
    )


def naive_bayes_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on the raw images in a single pass, and use it to classify the uploads.

    One row per distinct upload that is readable and 32 x 32.
    """
    model = linear_models.fit_naive_bayes(_read_labelled_images(spark, data_dir))
    uploads = repartition_small_input(read_table(spark, data_dir, "png_images"))
    scored = model.classify(
        uploads.select("image_id", "label", F.col("image_data").alias("image"))
    )
    return scored.dropDuplicates(["image_id"])


def nearest_neighbour_classifier(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Classify each upload by majority vote of its ``k`` nearest labelled images.

    One row per neighbour of each distinct upload that is readable and 32 x 32. The search uses an
    approximate nearest neighbour index with about 97% recall; the distances are exact.
    """
    uploads = repartition_small_input(read_table(spark, data_dir, "png_images"))
    queries = uploads.withColumnRenamed("image_data", "image")
    return with_majority_label(
        find_nearest_neighbours(queries, _read_labelled_images(spark, data_dir), k)
    )


def neural_net_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a neural network with 64 hidden units on the training split and score both splits."""
    return fit_and_predict(
        _read_gray_examples(spark, data_dir), _KEY, estimators.neural_net()
    )


def boosted_trees_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one-vs-rest boosted trees on the training split and score both splits."""
    examples = _read_gray_examples(spark, data_dir)
    return fit_and_predict(examples, _KEY, estimators.boosted_trees()).drop(
        "confidence"
    )


def reduced_feature_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a forest on 32 principal components of the RGB features, save it, and score both splits.

    The PCA and the forest are fitted on the training split only and saved as a single model.
    """
    split_df = assign_splits(_read_labelled_images(spark, data_dir), _KEY)
    train = split_df.filter(F.col("side") == TRAIN)
    try:
        model = fit_projected_model(train, _KEY, estimators.random_forest())
        model.save(run_folder(spark, "projected_forest", output))
        scored = model.transform(split_df)
    except EmptyTrainingSetError:
        scored = with_null_predictions(split_df)
    return scored.select("image_id", "label", "side", "prediction")


def _read_labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_labelled_images(read_table(spark, data_dir, "planar_images"))


def _read_gray_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled images as grayscale, cutting the training shuffle to a third of the size."""
    return _read_labelled_images(spark, data_dir).withColumn("image", to_gray("image"))
