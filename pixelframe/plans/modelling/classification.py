"""The main classification jobs: train and evaluate random forests on batch files or uploads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.features import array_sum, dense_values
from pixelframe.functions.images import to_gray
from pixelframe.functions.scores import is_valid_class, is_correct, format_accuracy
from pixelframe.operators.comparison import BASELINE, rank_by_accuracy
from pixelframe.operators.custom_stages import fit_stages
from pixelframe.operators.estimators import logistic_regression, random_forest
from pixelframe.operators.experiments import Trial, run_trials, with_null_predictions
from pixelframe.operators.image_models import (
    ImageFeatures,
    EmptyTrainingSetError,
    fit_pixel_model,
)
from pixelframe.operators.split import assign_splits
from pixelframe.partitioning import repartition_small_input
from pixelframe.plans.preparation.ingest import stage_deliveries
from pixelframe.schema import GRAY, RGB, SEED, TEST, TRAIN
from pixelframe.settings import small_arrow_batches
from pixelframe.sources import batch_files
from pixelframe.sources.filesystem import escape_glob
from pixelframe.sources.tables import read_table
from pixelframe.sources.workspace import run_folder, store

_BATCH_IMAGE_KEY = ("file_id", "pos")
_PREDICTION_COLUMNS = ("prediction", "confidence")


class TrainingRun(NamedTuple):
    """Stored outputs of ``train_on_batches``. ``model_path`` is None for an empty training set."""

    examples: DataFrame
    model_path: str | None
    report: DataFrame


def classify_batch_folders(
    spark: SparkSession,
    paths: Sequence[str],
    feature_kind: str = GRAY,
    output: str | None = None,
    file_id: Column | None = None,
    num_trees: int = 10,
    max_depth: int = 5,
    seed: int = SEED,
    delivered_as: DataFrame | None = None,
) -> DataFrame:
    """Train and evaluate a forest on an 80/20 split of all batch images under ``paths``.

    The output folder contains everything ``train_on_batches`` writes, including the fitted model.
    """
    files = batch_files.read_batch_files(spark, paths, file_id, delivered_as)
    folder = run_folder(spark, f"classify_{feature_kind}", output)
    forest = random_forest(num_trees, max_depth, seed)
    with small_arrow_batches(spark):
        return train_on_batches(files, forest, feature_kind, folder, seed).report


def train_on_batches(
    files: DataFrame,
    estimator: Estimator,
    feature_kind: str,
    folder: str,
    seed: int = SEED,
) -> TrainingRun:
    """Fit a classifier on 80% of the files' labelled images, and evaluate it on the rest.

    Writes ``records`` (all images and quarantined files), the ``model``, the held-out
    ``predictions`` and the ``report`` to ``folder``. The model can be loaded with
    ``PipelineModel.load`` and takes ``image_data`` as its input column.
    """
    records, examples = _store_examples(files, [feature_kind], folder)
    split_df = assign_splits(
        examples.withColumnRenamed("image", "image_data"), _BATCH_IMAGE_KEY, seed=seed
    )
    train, test = (split_df.filter(F.col("side") == split) for split in (TRAIN, TEST))
    extractor = ImageFeatures(featureKind=feature_kind)
    model_path = f"{folder}/model"
    try:
        model = fit_pixel_model(train, _BATCH_IMAGE_KEY, estimator, extractor)
    except EmptyTrainingSetError:
        model_path, scored = None, with_null_predictions(test)
    else:
        model.save(model_path)
        scored = model.transform(test)
    predictions = store(
        scored.select(*_BATCH_IMAGE_KEY, "label", *_PREDICTION_COLUMNS),
        f"{folder}/predictions",
    )

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    correct = is_correct().cast("long")
    test_metrics = predictions.agg(
        F.count("*").alias("n_test"),
        F.sum(correct).alias("n_correct"),
        F.avg(correct).alias("accuracy"),
    )
    report = test_metrics.select(
        count_rows(examples).alias("n_images"),
        count_rows(batch_files.select_quarantined(records)).alias("n_rejected_files"),
        *test_metrics.columns,
        format_accuracy(F.col("accuracy")).alias("report"),
    )
    return TrainingRun(split_df, model_path, store(report, f"{folder}/report"))


def score_with_saved_model(images: DataFrame, model_path: str | None) -> DataFrame:
    """Add ``prediction`` and ``confidence`` from a saved model, or nulls if there is no model."""
    if model_path is None:
        return with_null_predictions(images)
    return PipelineModel.load(escape_glob(model_path)).transform(images)


def compare_scenarios_on_batches(
    files: DataFrame,
    scenarios: Mapping[str, Trial] | None = None,
    output: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fit scenarios on one split of the batch images and write their ranking against ``baseline``."""
    folder = run_folder(files.sparkSession, "study", output)
    trials = scenarios or standard_scenarios(seed)
    _, examples = _store_examples(
        files, [trial.feature_kind for trial in trials.values()], folder
    )
    scores = run_trials(examples, _BATCH_IMAGE_KEY, trials, seed).select(
        F.col("trial").alias("scenario"), "n_images", "n_test", "n_correct", "accuracy"
    )
    return store(rank_by_accuracy(scores, "scenario"), f"{folder}/report")


def standard_scenarios(seed: int = SEED) -> dict[str, Trial]:
    """Return the baseline and one variant each for tree count, depth, features and model family."""
    return {
        BASELINE: Trial(random_forest(seed=seed)),
        "more_trees": Trial(random_forest(num_trees=50, seed=seed)),
        "deeper": Trial(random_forest(max_depth=10, seed=seed)),
        "rgb": Trial(random_forest(seed=seed), RGB),
        "logistic": Trial(logistic_regression()),
    }


def classify_gray_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate a ten-tree forest on the delivered images' 1,024 grayscale features.

    Returns one row with the labelled image count, rejected file count and metrics on a 20% holdout.
    Redelivered files are not deduplicated. Accuracy is null if the train or test split is empty.
    """
    deliveries = stage_deliveries(spark, data_dir)
    return classify_batch_folders(spark, feature_kind=GRAY, output=output, **deliveries)


def classify_rgb_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate a ten-tree forest on the delivered images' 3,072 RGB features.

    Uses the same split and report schema as ``classify_gray_batches``.
    """
    deliveries = stage_deliveries(spark, data_dir)
    return classify_batch_folders(spark, feature_kind=RGB, output=output, **deliveries)


def train_on_batches_score_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a grayscale forest on the delivered files, then reload it to score uploads.

    One row per labelled batch image, with its ``side``, and one per distinct upload. All are scored
    by the reloaded model; an upload that is unreadable or not 32 x 32 gets nulls.
    """
    files = batch_files.read_batch_files(spark, **stage_deliveries(spark, data_dir))
    run = train_on_batches(
        files, random_forest(), GRAY, run_folder(spark, "kept_model", output)
    )
    batch_images = run.examples.withColumnRenamed("file_id", "source_id")
    uploads = repartition_small_input(
        read_table(spark, data_dir, "png_images")
    ).withColumns(
        {
            "source_id": F.col("image_id"),
            "pos": F.lit(0),
            "side": F.lit(None).cast("string"),
        }
    )

    def score(images: DataFrame, origin: str) -> DataFrame:
        metadata_cols = [
            F.lit(origin).alias("origin"),
            "source_id",
            "pos",
            "label",
            "side",
        ]
        return score_with_saved_model(images, run.model_path).select(
            *metadata_cols, *_PREDICTION_COLUMNS
        )

    return score(batch_images, "batch").unionByName(score(uploads, "png").distinct())


def scenario_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare tree count, depth, colour and model variants to the baseline on delivered images.

    One row per scenario in ``standard_scenarios``. All use the same train/test split, so any
    differences are due to their parameters alone. Equal accuracies share a rank.
    """
    return compare_scenarios_on_batches(
        read_table(spark, data_dir, "batch_files"), output=output
    )


def fit_image_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a classifier that takes PNG bytes, then reload it and score every upload.

    One row per distinct upload. An upload is ``usable``, and gets a prediction, if it is readable
    and 32 x 32. ``side`` is null unless it also has a valid label.
    """
    uploads = repartition_small_input(read_table(spark, data_dir, "png_images"))
    split_df = assign_splits(
        uploads.select("image_id", "label", "image_data"), ["image_id"]
    )
    train = split_df.filter(F.col("side") == TRAIN)
    extractor = ImageFeatures(featureKind=GRAY)
    folder = run_folder(spark, "image_model", output)
    try:
        model = fit_pixel_model(
            train, ["image_id"], random_forest(), extractor, has_repeats=True
        )
        model.save(folder)
        scored = score_with_saved_model(split_df, folder)
    except EmptyTrainingSetError:
        scored = with_null_predictions(extractor.transform(split_df))
    split_col = F.when(F.col("usable") & is_valid_class("label"), F.col("side")).alias(
        "side"
    )
    # Deduplicate retried uploads after scoring, once the image bytes have been dropped.
    return scored.select(
        "image_id", "label", "usable", split_col, *_PREDICTION_COLUMNS
    ).distinct()


def standardised_forest() -> list[Estimator | Transformer]:
    """Return pipeline stages for grayscale features, z-score scaling and the baseline forest."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    return [
        ImageFeatures(featureKind=GRAY),
        scaler,
        random_forest().setFeaturesCol("scaled"),
    ]


def fit_custom_stages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stages: Sequence[Estimator | Transformer] | None = None,
) -> DataFrame:
    """Fit a custom pipeline on the usable labelled uploads, save it, and score all uploads.

    One row per distinct upload; ``trained`` flags those used in training. ``scaled_norm`` is the L2
    norm of the ``scaled`` vector. It and ``prediction`` are null if the image is unusable, the
    training set is empty, or no stage outputs the corresponding column.
    """
    uploads = repartition_small_input(read_table(spark, data_dir, "png_images"))
    uploads = uploads.select("image_id", "label", "image_data")
    try:
        model = fit_stages(uploads, ["image_id"], stages or standardised_forest())
        model.save(run_folder(spark, "custom_model", output))
        scored = model.transform(uploads)
    except EmptyTrainingSetError:
        scored = uploads.withColumn("usable", F.lit(False))
    norm = prediction = F.lit(None).cast("double")
    if "scaled" in scored.columns:
        norm = F.sqrt(
            array_sum(F.transform(dense_values(F.col("scaled")), lambda x: x * x))
        )
    if "prediction" in scored.columns:
        prediction = F.col("prediction")
    trained = (
        (F.col("usable") & is_valid_class("label")).eqNullSafe(True).alias("trained")
    )
    result_cols = [trained, norm.alias("scaled_norm"), prediction.alias("prediction")]
    return scored.select("image_id", "label", *result_cols).distinct()


def _store_examples(
    files: DataFrame, feature_kinds: Sequence[str], folder: str
) -> tuple[DataFrame, DataFrame]:
    """Parse each file once and write its records. Return the records and their labelled images."""
    records = batch_files.balanced_records(files.drop("collection", "modified_at"))
    if RGB not in feature_kinds:
        records = records.withColumn("image", to_gray("image"))
    with small_arrow_batches(files.sparkSession):
        stored = batch_files.store_records(records, f"{folder}/records")
    return stored, batch_files.select_images(stored).filter(
        is_valid_class("label")
    ).drop("file_path")
