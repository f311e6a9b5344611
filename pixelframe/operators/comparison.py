"""Compare and ensemble the scenarios in a prediction log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.functions.scores import (
    argmax_class,
    class_probabilities,
    has_probabilities,
    is_correct,
    is_evaluable,
)
from pixelframe.operators.image_tables import union_all
from pixelframe.operators.metrics import accuracy
from pixelframe.operators.upsert import get_latest_rows

BASELINE = "baseline"
SETTINGS = ("num_trees", "max_depth", "feature_kind")

SCORED_IMAGE = ("scenario_id", "image_id")
SCORING_ORDER = ("scored_at", "prediction_id")

# The 95th percentile of the chi-square distribution with one degree of freedom.
CHI_SQUARE_95 = 3.841459


def get_latest_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Return the latest prediction for each scenario and image, including the given columns."""
    selected_df = predictions.select(*SCORED_IMAGE, *SCORING_ORDER, *columns)
    return get_latest_rows(selected_df, SCORED_IMAGE, SCORING_ORDER)


def rank_by_accuracy(
    scores: DataFrame, name_col: str, baseline: str = BASELINE
) -> DataFrame:
    """Add ``gain`` over the baseline and ``accuracy_rank`` to a table with one row per scenario."""
    score = F.col("accuracy")
    rank_window = Window.orderBy(score.desc())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return scores.withColumns(
        {
            "gain": score
            - F.max(F.when(F.col(name_col) == baseline, score)).over(full_window),
            "accuracy_rank": F.when(score.isNotNull(), F.rank().over(rank_window)),
        }
    )


def scenario_accuracy(predictions: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute accuracy for each scenario in ``scenarios`` that has evaluable predictions."""
    return accuracy(predictions.filter(is_evaluable()), ["scenario_id"]).join(
        scenarios, "scenario_id"
    )


def collection_accuracy(predictions: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compute each scenario's accuracy per image ``collection`` and overall.

    Both sides are reduced per image before the join to avoid skew from frequently scored images.
    """
    count_aggs = [F.sum(name).alias(name) for name in ("n_test", "n_correct")]
    accuracy_expr = F.col("n_correct") / F.col("n_test")
    per_collection = (
        accuracy(
            predictions.filter(is_evaluable() & F.col("scenario_id").isNotNull()),
            SCORED_IMAGE,
        )
        .join(uploads.select("image_id", "collection").distinct(), "image_id", "left")
        .groupBy("scenario_id", "collection")
        .agg(*count_aggs)
    )
    overall = per_collection.groupBy("scenario_id").agg(*count_aggs)
    return per_collection.withColumn("accuracy", accuracy_expr).join(
        overall.select("scenario_id", accuracy_expr.alias("scenario_accuracy")),
        "scenario_id",
    )


def mcnemar_test(
    predictions: DataFrame, scenarios: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Run McNemar's test for each scenario against the baseline on the images both scored."""
    baseline_df = scenarios.filter(F.col("scenario_name") == baseline)
    is_baseline, correct, baseline_correct = map(
        F.col, ("is_baseline", "right", "baseline_right")
    )
    wins, losses = F.col("n_wins"), F.col("n_losses")
    # After deduplication, each image has at most one row per scenario.
    image_window = Window.partitionBy("image_id")
    evaluated_df = predictions.filter(is_evaluable()).withColumn("right", is_correct())
    return (
        get_latest_predictions(evaluated_df, "right")
        .withColumn(
            "is_baseline",
            F.col("scenario_id") == baseline_df.agg(F.min("scenario_id")).scalar(),
        )
        .withColumn(
            "baseline_right", F.max(F.when(is_baseline, correct)).over(image_window)
        )
        .filter(~is_baseline & baseline_correct.isNotNull())
        .groupBy("scenario_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(correct & ~baseline_correct).alias("n_wins"),
            F.count_if(~correct & baseline_correct).alias("n_losses"),
        )
        .withColumn("gain", (wins - losses) / F.col("n_pairs"))
        .withColumn(
            "chi_square",
            F.zeroifnull(F.try_divide((wins - losses) ** 2, wins + losses)),
        )
        .withColumn("significant", F.col("chi_square") > CHI_SQUARE_95)
    )


def setting_effects(scores: DataFrame, settings: Sequence[str] = SETTINGS) -> DataFrame:
    """Measure how increasing a setting affects accuracy, with model family and other settings fixed.

    Scenario pairs are counted without being materialized. For each transition between its own
    value and another, a scenario belongs to either the "from" or the "to" group. A running count
    ordered by accuracy gives the number of "from" scenarios that each "to" scenario outperforms.
    """
    join_keys = ["model_family", "setting", "held_equal"]
    transition_keys = ["model_family", "setting", "from_value", "to_value"]
    unpivoted_df = union_all(
        [_scenarios_with_setting(scores, name, settings) for name in settings]
    )
    values_df = unpivoted_df.select(
        *join_keys, F.col("value").alias("other")
    ).distinct()

    is_to = F.col("value") > F.col("other")
    # Sort "to" rows first on equal accuracy so that ties do not count as improvements.
    running_window = Window.partitionBy(*transition_keys, "held_equal").orderBy(
        "accuracy", is_to.desc()
    )
    n_from = F.count_if(~is_to)
    n_to = F.count_if(is_to)
    return (
        unpivoted_df.join(values_df, join_keys)
        .filter(F.col("value") != F.col("other"))
        .withColumn("from_value", F.least("value", "other")["text"])
        .withColumn("to_value", F.greatest("value", "other")["text"])
        .withColumn("n_beaten", F.count_if(~is_to).over(running_window))
        .groupBy(*transition_keys, "held_equal")
        .agg(
            (n_from * n_to).alias("pairs"),
            F.sum(F.when(is_to, F.col("n_beaten"))).alias("improved"),
            (n_to * F.sum(F.when(~is_to, F.col("accuracy")))).alias("from_total"),
            (n_from * F.sum(F.when(is_to, F.col("accuracy")))).alias("to_total"),
        )
        .groupBy(*transition_keys)
        .agg(
            F.sum("pairs").alias("n_pairs"),
            F.sum("improved").alias("n_improved"),
            (F.sum("from_total") / F.sum("pairs")).alias("from_accuracy"),
            (F.sum("to_total") / F.sum("pairs")).alias("to_accuracy"),
        )
    )


def ensemble_predictions(predictions: DataFrame) -> DataFrame:
    """Predict one class per image by averaging each scenario's latest class probabilities."""
    mean_probs = F.col("means")
    return (
        get_latest_predictions(
            predictions.filter(has_probabilities()), "label", "probability"
        )
        .groupBy("image_id")
        .agg(
            F.count("*").alias("n_scenarios"),
            F.max_by("label", F.struct(*SCORING_ORDER)).alias("label"),
            F.array(*map(F.avg, class_probabilities())).alias("means"),
        )
        .withColumns(
            {
                "confidence": F.array_max(mean_probs),
                "prediction": argmax_class(mean_probs),
            }
        )
        .drop("means")
    )


def _scenarios_with_setting(
    scores: DataFrame, setting: str, settings: Sequence[str]
) -> DataFrame:
    """Select scenarios that define ``setting``, with a ``value`` sortable as a number or text."""
    column = F.col(setting)
    is_string = dict(scores.dtypes)[setting] == "string"
    numeric_value = F.lit(0.0) if is_string else column.cast("double")
    return scores.filter(column.isNotNull()).select(
        "model_family",
        F.lit(setting).alias("setting"),
        F.to_json(F.struct(*(name for name in settings if name != setting))).alias(
            "held_equal"
        ),
        F.struct(
            numeric_value.alias("number"), column.cast("string").alias("text")
        ).alias("value"),
        "accuracy",
    )
