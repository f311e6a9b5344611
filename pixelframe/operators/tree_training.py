"""Tree training through MLlib's internal APIs, bypassing its estimators.

Spark 4.1 estimators check every value for NaN, in interpreted code, on each of three passes. That
is expensive and unnecessary for pixel data, which is large and always finite. This module calls the
same internals as the estimators, so the models are identical. These are not public APIs, so other
Spark versions fall back to the estimators.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from py4j.java_gateway import JavaObject, JavaPackage
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Each task shuffles a histogram for every node, regardless of how few of its rows reach that node.
_ROWS_PER_TASK_AND_LEAF = 256
_MIN_HISTOGRAM_TASKS = 4


def has_tree_steps(spark: SparkSession) -> bool:
    """Return whether this Spark version is known to have the internal APIs this module calls."""
    return spark.version.startswith("4.1.")


def is_plain_forest(estimator: object) -> bool:
    """Return whether this is an unweighted MLlib random forest on ``label`` and ``features``."""
    return (
        type(estimator) is RandomForestClassifier
        and (estimator.getLabelCol(), estimator.getFeaturesCol())
        == ("label", "features")
        and not estimator.isSet("weightCol")
    )


def fit_forest(
    estimator: RandomForestClassifier, dataset: DataFrame, n_classes: int
) -> Model:
    """Fit the same model as ``estimator.fit``, for continuous features known to be finite.

    Rows are bagged in their original partitions. For deep trees the partitions are then coalesced
    to shuffle fewer histograms. Histograms hold integer counts, so their sums are unaffected.
    """
    sc = dataset.sparkSession.sparkContext
    jvm = dataset.sparkSession._jvm
    spark_pkg = jvm.org.apache.spark
    java_rf = estimator._to_java()
    tree_impl = spark_pkg.ml.tree.impl
    instances = _to_mllib_instances(dataset)
    n_trees = estimator.getNumTrees()
    seed = estimator.getSeed()
    subset_strategy = estimator.getFeatureSubsetStrategy()
    none = jvm.scala.Option.empty()
    algo = spark_pkg.mllib.tree.configuration.Algo.Classification()
    categorical_info = jvm.PythonUtils.toScalaMap({})
    strategy = java_rf.getOldStrategy(
        categorical_info, n_classes, algo, java_rf.getOldImpurity()
    )
    strategy.setBootstrap(estimator.getBootstrap())
    metadata = tree_impl.DecisionTreeMetadata.buildMetadata(
        instances, strategy, n_trees, subset_strategy
    )
    splits = _scala_object(tree_impl, "RandomForest").findSplits(
        instances, metadata, seed
    )
    bagged_rdd = tree_impl.BaggedPoint.convertToBaggedRDD(
        tree_impl.TreePoint.convertToTreeRDD(instances, splits, metadata),
        estimator.getSubsamplingRate(),
        n_trees,
        estimator.getBootstrap(),
        getattr(tree_impl.BaggedPoint, "convertToBaggedRDD$default$5")(),
        seed,
    )
    n_tasks = histogram_tasks(metadata.numExamples(), estimator.getMaxDepth())
    if n_tasks < bagged_rdd.getNumPartitions():
        bagged_rdd = bagged_rdd.toJavaRDD().coalesce(n_tasks).rdd()
    bc_splits = sc._jsc.broadcast(splits)
    bagged_rdd.persist(spark_pkg.storage.StorageLevel.MEMORY_AND_DISK())
    try:
        trees = tree_impl.RandomForest.runBagged(
            bagged_rdd,
            metadata,
            bc_splits,
            strategy,
            n_trees,
            subset_strategy,
            seed,
            none,
            True,
            none,
            0,
        )
    finally:
        bagged_rdd.unpersist(False)
        bc_splits.destroy()
    return _forest_model(estimator, list(trees), metadata.numFeatures(), n_classes)


def forest_from_nodes(
    estimator: RandomForestClassifier,
    nodes: np.ndarray,
    impurities: np.ndarray,
    n_features: int,
) -> Model:
    """Build an MLlib random forest model from the nodes of a ``PixelForest``."""
    spark_pkg = SparkSession.active()._jvm.org.apache.spark
    n_classes = nodes["counts"].shape[1]
    parse = spark_pkg.mllib.linalg.Vectors.parse
    gini_cls = spark_pkg.mllib.tree.impurity.GiniCalculator
    tree_pkg = spark_pkg.ml.tree
    tree_cls = spark_pkg.ml.classification.DecisionTreeClassificationModel
    leaf_cls = tree_pkg.LeafNode
    internal_cls = tree_pkg.InternalNode
    split_cls = tree_pkg.ContinuousSplit

    def build_node(node_idx: int) -> JavaObject:
        feature, _, threshold, gain, left, counts = nodes[node_idx].item()
        node_args = float(counts.argmax()), float(impurities[node_idx])
        stats = gini_cls(parse(str(counts.tolist())).toArray(), int(counts.sum()))
        if left == node_idx:
            return leaf_cls(*node_args, stats)
        children = build_node(left), build_node(left + 1)
        return internal_cls(
            *node_args, gain, *children, split_cls(feature, threshold), stats
        )

    trees = [
        tree_cls(build_node(root), n_features, n_classes)
        for root in range(estimator.getNumTrees())
    ]
    return _forest_model(estimator, trees, n_features, n_classes)


def with_bootstrap_counts(
    df: DataFrame, estimator: RandomForestClassifier
) -> DataFrame:
    """Add ``draws``: how many times the row appears in each tree's bootstrap sample."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    sql_pkg = jvm.org.apache.spark.sql
    none = jvm.scala.Option.empty()
    bagged_point = jvm.org.apache.spark.ml.tree.impl.BaggedPoint
    bagged_rdd = bagged_point.convertToBaggedRDD(
        df._jdf.rdd(),
        estimator.getSubsamplingRate(),
        estimator.getNumTrees(),
        estimator.getBootstrap(),
        getattr(bagged_point, "convertToBaggedRDD$default$5")(),
        estimator.getSeed(),
    )
    field_encoders = {
        "datum": sql_pkg.Encoders.row(df._jdf.schema()),
        "subsampleCounts": spark._jsparkSession.implicits().newIntArrayEncoder(),
    }
    field_cls = getattr(sql_pkg.catalyst.encoders, "AgnosticEncoders$EncoderField")
    product_cls = getattr(sql_pkg.catalyst.encoders, "AgnosticEncoders$ProductEncoder")
    fields = [
        field_cls(
            name, field_encoder, False, sql_pkg.types.Metadata.empty(), none, none
        )
        for name, field_encoder in field_encoders.items()
    ]
    encoder = product_cls(
        bagged_rdd.elementClassTag(), jvm.PythonUtils.toSeq(fields), none
    )
    bagged_df = DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, encoder).toDF(), spark
    )
    return bagged_df.select("datum.*", F.col("subsampleCounts").alias("draws"))


def sample_threshold_indices(
    spark: SparkSession, sizes: Sequence[int], fraction: float, seed: int
) -> list[list[int]]:
    """Return the row indices MLlib samples for split thresholds, for partitions of these sizes."""
    if fraction == 1:
        return [list(range(size)) for size in sizes]
    size = F.from_json(F.lit(json.dumps(sizes)), "array<int>")[F.col("id").cast("int")]
    partitions = spark.range(len(sizes), numPartitions=len(sizes))
    jdf = (
        partitions.select("id", F.posexplode(F.array_repeat(F.lit(0), size)))
        .drop("col")
        ._jdf
    )
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = jdf.javaRDD().sample(False, fraction, sample_seed)
    sampled_df = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, jdf.schema()), spark
    )
    indices = [[] for _ in sizes]
    for partition, row_idx in sampled_df.collect():
        indices[partition].append(row_idx)
    return indices


def tree_order(spark: SparkSession, trees: Iterable[int]) -> list[int]:
    """Return the order MLlib queues these trees' new nodes in, which determines feature subsets."""
    collections = spark._jvm.scala.collection
    by_tree = collections.mutable.HashMap()
    for tree in trees:
        by_tree.update(tree, tree)
    ordered = getattr(_scala_object(collections.immutable, "Map"), "from")(by_tree)
    return json.loads(ordered.keysIterator().mkString("[", ",", "]"))


def histogram_tasks(n_rows: int, max_depth: int) -> int:
    """Return a task count that gives each task enough rows to amortise its histogram overhead."""
    return max(
        _MIN_HISTOGRAM_TASKS, math.ceil(n_rows / (_ROWS_PER_TASK_AND_LEAF << max_depth))
    )


def split_thresholds(dataset: DataFrame, estimator: GBTClassifier) -> np.ndarray:
    """Return MLlib's candidate split thresholds, one row per feature, padded with infinity."""
    tree_impl = dataset.sparkSession._jvm.org.apache.spark.ml.tree.impl
    instances = _to_mllib_instances(dataset)
    strategy_cls = (
        dataset.sparkSession._jvm.org.apache.spark.mllib.tree.configuration.Strategy
    )
    strategy = strategy_cls.defaultStrategy("Regression")
    strategy.setMaxBins(estimator.getMaxBins())
    metadata = tree_impl.DecisionTreeMetadata.buildMetadata(instances, strategy)
    thresholds = np.full((metadata.numFeatures(), estimator.getMaxBins() - 1), np.inf)
    feature_splits = _scala_object(tree_impl, "RandomForest").findSplits(
        instances, metadata, estimator.getSeed()
    )
    for feature_thresholds, splits in zip(thresholds, feature_splits):
        values = [split.threshold() for split in splits]
        feature_thresholds[: len(values)] = values
    return thresholds


def feature_subsets(
    spark: SparkSession, n_features: int, subset_size: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield the candidate feature subset for each successive node of a tree with this seed."""
    jvm = spark._jvm
    rng = jvm.java.util.Random(seed)
    int_tag = _scala_object(jvm.scala.reflect, "ClassTag").Int()
    features = _scala_object(jvm.scala.collection.immutable, "Range").apply(
        0, n_features
    )
    reservoir_sample = (
        jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
    )
    # Fetching the array as a string takes one JVM call instead of one per element.
    to_string = jvm.java.util.Arrays.toString
    while True:
        subset = reservoir_sample(
            features.iterator(), subset_size, rng.nextLong(), int_tag
        )._1()
        yield np.array(json.loads(to_string(subset)))


def _forest_model(
    estimator: RandomForestClassifier,
    trees: Sequence[JavaObject],
    n_features: int,
    n_classes: int,
) -> Model:
    sc = SparkSession.active().sparkContext
    java_rf = estimator._to_java()
    ml = sc._jvm.org.apache.spark.ml
    models = ml.classification
    java_trees = sc._gateway.new_array(
        models.DecisionTreeClassificationModel, len(trees)
    )
    for i, tree in enumerate(trees):
        java_trees[i] = java_rf.copyValues(tree, ml.param.ParamMap())
    java_model = models.RandomForestClassificationModel(
        java_rf.uid(), java_trees, n_features, n_classes
    )
    java_model = java_rf.copyValues(java_model, ml.param.ParamMap())
    return estimator._copyValues(estimator._create_model(java_model))


def _to_mllib_instances(
    dataset: DataFrame, label_col: str = "label", features_col: str = "features"
) -> JavaObject:
    """Convert the rows to an RDD of MLlib instances, preserving partitioning and row order."""
    jvm = dataset.sparkSession._jvm
    reflection = jvm.org.apache.spark.sql.catalyst.ScalaReflection
    loader = dataset._jdf.getClass().getClassLoader()
    mirror = jvm.scala.reflect.runtime.package.universe().runtimeMirror(loader)
    instance_type = mirror.staticClass("org.apache.spark.ml.feature.Instance").toType()
    instances_df = dataset.select(
        F.col(label_col).cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
        F.col(features_col).alias("features"),
    )
    return getattr(instances_df._jdf, "as")(
        reflection.encoderFor(instance_type, False)
    ).rdd()


def _scala_object(package: JavaPackage, name: str) -> JavaObject:
    return getattr(getattr(package, f"{name}$"), "MODULE$")
