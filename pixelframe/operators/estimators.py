"""Seeded MLlib estimators for the model families used by the jobs."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.operators.boosting import BoostedTrees
from pixelframe.operators.training import (
    fit_classifier,
    run_fits_concurrently,
    training_partitions,
)
from pixelframe.operators.tree_training import has_tree_steps
from pixelframe.schema import GRAY, NUM_CLASSES, NUM_FEATURES, SEED

_NO_ITERATION_LIMIT = 2**31 - 1


def random_forest(
    num_trees: int = 10, max_depth: int = 5, seed: int = SEED
) -> Estimator:
    """Create the baseline random forest: bootstrapping, Gini impurity and sqrt feature subsets."""
    return RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        seed=seed,
    )


def decision_tree(max_depth: int = 5, seed: int = SEED) -> Estimator:
    """Create a decision tree that uses Gini impurity and considers all features at each split."""
    return DecisionTreeClassifier(maxDepth=max_depth, impurity="gini", seed=seed)


def logistic_regression(reg_param: float = 0.3, tolerance: float = 1e-4) -> Estimator:
    """Create a multinomial logistic regression that runs to convergence, regularised only by L2."""
    return LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        tol=tolerance,
        maxIter=_NO_ITERATION_LIMIT,
    )


def naive_bayes(smoothing: float = 1.0) -> Estimator:
    """Create a multinomial naive Bayes classifier."""
    return NaiveBayes(modelType="multinomial", smoothing=smoothing)


def neural_net(
    hidden_units: int = 64,
    max_iterations: int = 30,
    feature_kind: str = GRAY,
    seed: int = SEED,
) -> Estimator:
    """Create an MLP with one hidden layer. Inputs are mean-centred to speed up convergence."""
    scaler = StandardScaler(
        inputCol="features", outputCol="centred", withMean=True, withStd=False
    )
    mlp = MultilayerPerceptronClassifier(
        featuresCol="centred",
        layers=[NUM_FEATURES[feature_kind], hidden_units, NUM_CLASSES],
        maxIter=max_iterations,
        seed=seed,
    )
    return Pipeline(stages=[scaler, mlp])


def boosted_trees(
    num_trees: int = 10, max_depth: int = 3, seed: int = SEED
) -> Estimator:
    """Create a one-vs-rest gradient-boosted tree classifier."""
    gbt = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=8,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    if has_tree_steps(SparkSession.active()):
        return BoostedTrees(gbt)
    return NativeOneVsRest(gbt)


class NativeOneVsRest(Estimator):
    """One-vs-rest estimator for labels indexed by ``fit_classifier``.

    PySpark's own ``OneVsRest`` caches the features a second time and scores row by row in Python.
    """

    def __init__(self, binary: Estimator) -> None:
        super().__init__()
        self.binary = binary

    def _fit(self, dataset: DataFrame) -> NativeOneVsRestModel:
        def fit_binary_model(class_index: int) -> Model:
            binary_df = dataset.withColumn(
                "label", (F.col("label") == class_index).cast("int")
            )
            return fit_classifier(self.binary.copy(), binary_df, classes=(0, 1)).model

        max_label, n_rows = dataset.agg(F.max("label"), F.count("*")).first()
        n_partitions = training_partitions(n_rows, NUM_FEATURES[GRAY])
        models = run_fits_concurrently(
            dataset.sparkSession,
            fit_binary_model,
            range(int(max_label) + 1),
            n_partitions,
        )
        return NativeOneVsRestModel(models)


class NativeOneVsRestModel(Model):
    """Predict the class whose binary model gives the highest margin."""

    def __init__(self, models: list[Model]) -> None:
        super().__init__()
        self.models = models

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset
        margin_cols = [f"margin_{index}" for index in range(len(self.models))]
        for model, margin_col in zip(self.models, margin_cols):
            margin = vector_to_array("rawPrediction")[1].alias(margin_col)
            scored_df = model.transform(scored_df).select(*scored_df.columns, margin)
        margins = F.array(*margin_cols)
        best_index = F.array_position(margins, F.array_max(margins)) - 1
        return scored_df.select(
            *dataset.columns, best_index.cast("double").alias("prediction")
        )
