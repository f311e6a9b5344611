"""Per-scenario evaluation metrics for the prediction log.

Unless a job states otherwise, duplicate and rescored log rows are all counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.scores import format_accuracy
from pixelframe.operators import metrics
from pixelframe.operators.bootstrap import accuracy_interval
from pixelframe.operators.comparison import collection_accuracy, get_latest_predictions
from pixelframe.sources.tables import class_lookup, read_table
from pixelframe.sources.workspace import run_folder, store

CONFIDENCE_QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}

_SCENARIO_KEY = ("scenario_id",)


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each scenario's predictions that match the label.

    Rows whose label or prediction is not a valid class are counted as skipped.
    """
    return metrics.accuracy(_read_predictions(spark, data_dir), _SCENARIO_KEY)


def accuracy_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each scenario's current accuracy, using the latest prediction per image.

    The output folder contains the ``metrics`` table and a plain-text ``report``.
    """
    latest = get_latest_predictions(
        _read_predictions(spark, data_dir), "label", "prediction"
    )
    scenario_metrics = (
        read_table(spark, data_dir, "scenarios")
        .join(metrics.accuracy(latest, _SCENARIO_KEY), "scenario_id", "left")
        .fillna(0, ["n_test", "n_correct"])
        .select("scenario_id", "scenario_name", "n_test", "n_correct", "accuracy")
        .withColumn("report", format_accuracy(F.col("accuracy")))
    )
    folder = run_folder(spark, "accuracy_report", output)
    stored = store(scenario_metrics, f"{folder}/metrics")
    lines = stored.filter(F.col("report").isNotNull())
    lines.select(F.concat_ws("\t", "scenario_name", "report")).write.text(
        f"{folder}/report"
    )
    return stored


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each scenario.

    100 rows per scenario. ``label_share`` is the cell count normalised by its true label's total.
    """
    return metrics.confusion(_read_predictions(spark, data_dir), _SCENARIO_KEY)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class, since overall accuracy hides weak classes."""
    class_metrics = metrics.class_metrics(
        _read_predictions(spark, data_dir), _SCENARIO_KEY
    )
    joined = class_metrics.join(
        class_lookup(read_table(spark, data_dir, "class_names")), "label", "left"
    )
    metric_cols = class_metrics.drop("scenario_id", "label").columns
    return joined.select("scenario_id", "label", "class_name", *metric_cols)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averaged metrics that account for class imbalance, with one row per scenario."""
    return metrics.averaged_metrics(_read_predictions(spark, data_dir), _SCENARIO_KEY)


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, Brier score, and top-3 and top-5 accuracy for each scenario.

    Uses only rows with a valid label and ten probabilities in [0, 1], without renormalising them.
    """
    return metrics.probability_scores(_read_predictions(spark, data_dir), _SCENARIO_KEY)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scenario's confidence with its observed accuracy.

    Confidence is the probability of the predicted class. One row per non-empty confidence bin of
    width 0.1.
    """
    return metrics.calibration(_read_predictions(spark, data_dir), _SCENARIO_KEY)


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each scenario and class.

    Ten rows per scenario. The AUC is exact, and null unless both positive and negative rows exist.
    """
    return metrics.roc_auc(_read_predictions(spark, data_dir), _SCENARIO_KEY)


def confident_mistakes(spark: SparkSession, data_dir: str, keep: int = 20) -> DataFrame:
    """Return each scenario's most confident misclassifications for manual review.

    These often indicate mislabelled images. Duplicate log rows are counted once.
    """
    return metrics.most_confident_errors(
        _read_predictions(spark, data_dir), _SCENARIO_KEY, keep
    )


def accuracy_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scenario's accuracy per image collection with its overall accuracy.

    Images with no matching upload are grouped under a null collection.
    """
    return collection_accuracy(
        _read_predictions(spark, data_dir), read_table(spark, data_dir, "png_images")
    )


def bootstrap_accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% accuracy confidence interval per scenario, accounting for rescored images."""
    return accuracy_interval(_read_predictions(spark, data_dir), _SCENARIO_KEY)


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles by scenario and correctness, to help choose a threshold."""
    return metrics.confidence_quantiles(
        _read_predictions(spark, data_dir), _SCENARIO_KEY, CONFIDENCE_QUANTILES
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")
