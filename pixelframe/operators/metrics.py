"""Evaluation metrics for DataFrames with ``label``, ``prediction`` and ``probability`` columns.

``group_cols`` names the columns to group results by, such as a scenario. Every metric
pre-aggregates its rows before shuffling, so a skewed group costs no more than a small one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.functions.scores import (
    all_classes,
    class_probabilities,
    has_probabilities,
    is_valid_class,
    is_correct,
    is_evaluable,
    probability_of,
)
from pixelframe.schema import NUM_CLASSES

MIN_PROBABILITY = 1e-15

# These give a quantile rank error of 0.1% and a distinct-count standard error of about 0.6%.
_QUANTILE_ACCURACY = 1000
_DISTINCT_SKETCH_BITS = 15
_BUCKETS_PER_LOG_ODDS = 256


def accuracy(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, skipping rows whose label or prediction is not a valid class."""
    n_test = F.count_if(is_evaluable())
    n_correct = F.count_if(is_evaluable() & is_correct())
    return predictions.groupBy(*group_cols).agg(
        n_test.alias("n_test"),
        (F.count("*") - n_test).alias("n_skipped"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n_test).alias("accuracy"),
    )


def confusion(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build the confusion matrix of ``label`` by ``predicted_label``, including empty cells."""
    cell_index = F.col("label") * NUM_CLASSES + F.col("predicted_label")
    label_window = Window.partitionBy(*group_cols, "label")
    return (
        predictions.filter(is_evaluable())
        .withColumn("predicted_label", F.col("prediction").cast("long"))
        .groupBy(*group_cols, cell_index.alias("cell"))
        .count()
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "count"))).alias(
                "hundred_cells"
            )
        )
        .withColumn("label", F.explode(all_classes()))
        .withColumn("predicted_label", F.explode(all_classes()))
        .withColumn(
            "n_rows", F.zeroifnull(F.try_element_at("hundred_cells", cell_index))
        )
        .drop("hundred_cells")
        .withColumn(
            "label_share", F.try_divide("n_rows", F.sum("n_rows").over(label_window))
        )
    )


def class_metrics(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1. A metric with a zero denominator is 0."""
    is_actual, is_predicted = (
        F.col(name) == F.col("own") for name in ("label", "predicted_label")
    )
    n_actual, n_predicted, n_correct = (
        F.sum(F.when(condition, F.col("n_rows")))
        for condition in (is_actual, is_predicted, is_actual & is_predicted)
    )
    return (
        confusion(predictions, group_cols)
        .withColumn(
            "own", F.explode(F.array_distinct(F.array("label", "predicted_label")))
        )
        .groupBy(*group_cols, "own")
        .agg(
            n_actual.alias("n_actual"),
            n_predicted.alias("n_predicted"),
            n_correct.alias("n_correct"),
            _ratio_or_zero(n_correct, n_predicted).alias("class_precision"),
            _ratio_or_zero(n_correct, n_actual).alias("class_recall"),
            _ratio_or_zero(2 * n_correct, n_actual + n_predicted).alias("f1"),
        )
        .withColumnRenamed("own", "label")
    )


def averaged_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute support-weighted and macro averages over the classes with non-zero support."""
    support = F.col("n_actual")
    return (
        class_metrics(predictions, group_cols)
        .filter(support > 0)
        .groupBy(*group_cols)
        .agg(
            F.sum(support).alias("n_test"),
            (F.sum(support * F.col("class_precision")) / F.sum(support)).alias(
                "weighted_precision"
            ),
            (F.sum(support * F.col("f1")) / F.sum(support)).alias("weighted_f1"),
            F.avg("class_recall").alias("macro_recall"),
            F.avg("f1").alias("macro_f1"),
        )
    )


def probability_scores(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    k_values: Sequence[int] = (3, 5),
) -> DataFrame:
    """Compute log loss, Brier score and top-k accuracy. Ties rank the lower class first."""
    label, label_prob = F.col("label"), F.col("own")
    squared_error = F.lit(0.0)
    n_ranked_above = F.lit(0)
    for class_id, prob in enumerate(class_probabilities()):
        error = prob - (label == class_id).cast("double")
        squared_error += error * error
        n_ranked_above += (
            (prob > label_prob) | ((prob == label_prob) & (label > class_id))
        ).cast("int")
    return (
        predictions.filter(is_valid_class("label") & has_probabilities())
        .withColumn("own", probability_of("label"))
        .withColumn("n_ahead", n_ranked_above)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(-F.log(F.greatest(label_prob, F.lit(MIN_PROBABILITY)))).alias(
                "log_loss"
            ),
            F.avg(squared_error).alias("brier_score"),
            *(
                F.avg((F.col("n_ahead") < k).cast("int")).alias(f"top{k}_accuracy")
                for k in k_values
            ),
        )
    )


def calibration(
    predictions: DataFrame, group_cols: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute accuracy and mean confidence in equal-width confidence bins."""
    bin_index = F.least(F.floor(F.col("confidence") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return (
        _with_confidence(predictions)
        .groupBy(*group_cols, bin_index.alias("bin_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_correct()).alias("n_correct"),
            (F.count_if(is_correct()) / F.count("*")).alias("accuracy"),
            F.avg("confidence").alias("mean_confidence"),
        )
        .withColumn(
            "row_share",
            F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*group_cols)),
        )
    )


def roc_auc(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class. Tied pairs count as one half.

    Counting the negatives that score below each positive requires a running sum in score order.
    To avoid running that sum for a whole class in one task, scores are split into narrow buckets
    by log odds, which also separates scores near 0 and 1. Concordant pairs (``wins``) are counted
    within each bucket, and then across buckets from the bucket totals.
    """
    curve_keys = [*group_cols, "class"]
    is_positive = F.col("label") == F.col("class")
    score_counts = (
        predictions.filter(is_valid_class("label") & has_probabilities())
        .select(
            *group_cols, "label", F.posexplode("probability").alias("class", "score")
        )
        .groupBy(*curve_keys, "score")
        .agg(
            F.count_if(is_positive).alias("n_positive"),
            F.count_if(~is_positive).alias("n_negative"),
        )
        .withColumn("wins", F.col("n_positive") / 2 * F.col("n_negative"))
    )
    clipped = F.least(F.greatest("score", F.lit(sys.float_info.min)), F.lit(1 - 2**-53))
    bucketed_df = score_counts.withColumn(
        "band", F.floor(F.log(clipped / (1 - clipped)) * _BUCKETS_PER_LOG_ODDS)
    )
    totals = _merge_auc_partials(
        _merge_auc_partials(bucketed_df, [*curve_keys, "band"]), curve_keys
    )
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return totals.select(
        *group_cols,
        F.col("class").cast("long").alias("label"),
        "n_positive",
        "n_negative",
        F.try_divide("wins", n_pairs).alias("auc"),
    )


def most_confident_errors(
    predictions: DataFrame, group_cols: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return each group's ``top_n`` most confident errors, counting each ``prediction_id`` once.

    Each partition is first reduced to its top distinct errors per group to keep the shuffle small.
    """

    def select_partition_top_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_errors = []
        for batch in batches:
            top_errors = _top_errors_per_group(
                pa.Table.from_batches([*top_errors, batch]), group_cols, top_n
            ).to_batches()
        yield from top_errors

    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("confidence"), "prediction_id"
    )
    score_cols = ["confidence", "label_probability"]
    detail_cols = ["prediction_id", "image_id", "label", "prediction", *score_cols]
    errors = (
        _with_confidence(predictions)
        .filter(~is_correct())
        .withColumn("label_probability", probability_of("label"))
        .select(*group_cols, *detail_cols)
    )
    return (
        errors.mapInArrow(select_partition_top_errors, errors.schema)
        .select(
            *group_cols,
            F.dense_rank().over(rank_window).alias("mistake_rank"),
            *detail_cols,
        )
        .filter(F.col("mistake_rank") <= top_n)
        .distinct()
    )


def confidence_quantiles(
    predictions: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate confidence quantiles and distinct image counts for correct and incorrect rows."""
    approx_images = F.hll_sketch_estimate(
        F.hll_sketch_agg("image_id", _DISTINCT_SKETCH_BITS)
    )
    values = F.percentile_approx(
        "confidence", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        _with_confidence(predictions)
        .groupBy(*group_cols, is_correct().alias("is_correct"))
        .agg(
            F.count("*").alias("n_rows"),
            approx_images.alias("approx_images"),
            *(values[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _with_confidence(predictions: DataFrame) -> DataFrame:
    valid_df = predictions.filter(is_evaluable() & has_probabilities())
    return valid_df.withColumn("confidence", probability_of("prediction"))


def _top_errors_per_group(
    errors: pa.Table, group_cols: Sequence[str], top_n: int
) -> pa.Table:
    distinct = errors.group_by(errors.column_names, use_threads=False).aggregate([])
    sort_keys = [("confidence", "descending"), ("prediction_id", "ascending")]
    sorted_indices = pc.sort_indices(distinct, sort_keys)
    sorted_errors = distinct.take(sorted_indices).append_column("row", sorted_indices)
    # Arrow's list aggregation needs a grouping key, so add a dummy in case ``group_cols`` is empty.
    sorted_errors = sorted_errors.append_column("all", pa.nulls(len(sorted_indices)))
    row_indices = sorted_errors.group_by(
        [*group_cols, "all"], use_threads=False
    ).aggregate([("row", "list")])["row_list"]
    return distinct.take(pc.list_flatten(pc.list_slice(row_indices, 0, top_n))).cast(
        errors.schema
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _merge_auc_partials(partials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial AUC counts that cover disjoint score ranges.

    Each range's positives form concordant pairs with the negatives in all lower ranges.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_negative_below = F.zeroifnull(F.sum("n_negative").over(preceding_window)).cast(
        "double"
    )
    return (
        partials.withColumn(
            "wins", F.col("wins") + F.col("n_positive") * n_negative_below
        )
        .groupBy(*group_cols)
        .agg(
            F.min("score").alias("score"),
            *(F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins")),
        )
    )
