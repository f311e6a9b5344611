"""Jobs that compare and ensemble the scenarios in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.operators import comparison
from pixelframe.operators.split import split_by_id_range
from pixelframe.operators.upsert import UpsertTable
from pixelframe.sources.tables import read_table
from pixelframe.sources.workspace import run_folder


def rank_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all logged scenarios by accuracy and compute each one's gain over the baseline.

    Ties share a rank. Without a scenario named exactly ``baseline``, gains are null.
    """
    scores = comparison.scenario_accuracy(
        *_read_predictions_and_scenarios(spark, data_dir)
    )
    return comparison.rank_by_accuracy(scores, "scenario_name").select(
        "scenario_id", "scenario_name", "n_test", "accuracy", "accuracy_rank", "gain"
    )


def paired_scenario_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test between each scenario and the baseline, on the images both scored.

    Uses each scenario's latest valid prediction per image. ``significant`` is at the 5% level.
    """
    return comparison.mcnemar_test(*_read_predictions_and_scenarios(spark, data_dir))


def parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how tree count, depth and colour affect accuracy, holding other parameters constant.

    One row per model family, parameter and change from a lower value to a higher one, aggregated
    over all scenario pairs that differ only by that change.
    """
    scores = comparison.scenario_accuracy(
        *_read_predictions_and_scenarios(spark, data_dir)
    )
    return comparison.setting_effects(scores)


def ensemble_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble all scenarios into one prediction per image by averaging their probabilities.

    Uses each scenario's latest complete probability array.
    """
    return comparison.ensemble_predictions(read_table(spark, data_dir, "predictions"))


def upsert_latest_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None, n_waves: int = 3
) -> DataFrame:
    """Upsert the log in batches into a table of the latest prediction per scenario and image.

    The latest row is kept regardless of its values; stale and duplicate rows have no effect. The
    result is read back from the stored table, with NaN converted to null.
    """
    predictions = read_table(spark, data_dir, "predictions").select(
        "scenario_id", "image_id", "prediction_id", "label", "prediction", "scored_at"
    )
    folder = run_folder(spark, "latest_predictions", output)
    table = UpsertTable(
        spark,
        folder,
        predictions.schema,
        key=comparison.SCORED_IMAGE,
        order=comparison.SCORING_ORDER,
    )
    for batch in split_by_id_range(predictions, "prediction_id", n_waves):
        table.merge(batch)
    return table.read().withColumn("prediction", F.nanvl("prediction", F.lit(None)))


def _read_predictions_and_scenarios(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "predictions"), read_table(
        spark, data_dir, "scenarios"
    )
