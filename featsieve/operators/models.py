"""Classifiers and the pipeline stages that make a fitted model reusable on new tables.

The six methods of the study are MLlib estimators.  A saved model is a ``PipelineModel`` holding the label index, the feature scaling and the classifier, so a
reloaded model scores raw feature rows (with or without a label) exactly like the original.
The two stages MLlib lacks for array columns (min-max with fitted ranges, array to vector)
are small ``Transformer`` classes whose state lives in ``Param``s, so the standard
``DefaultParamsWritable`` persistence stores them alongside the JVM stages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasOutputCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featsieve.operators.prepare import minmax_expr

METHODS = ("nb", "lr", "svm", "rf", "tree", "mlp")
WITH_PROBABILITY = ("nb", "rf", "tree", "mlp")
SCALED_METHODS = ("nb", "svm")  # min-max to [0, 25] per split, as the study prepares them
#: Steps that gain less than this share of the objective end an SVM fit.
SVM_TOLERANCE = 1e-4


def check_method(method: str) -> str:
    if method not in METHODS:
        raise ValueError(f"unknown classification method {method!r}; expected one of {METHODS}")
    return method


class ArrayToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """``array<double>`` column to an MLlib dense vector column."""

    @keyword_only
    def __init__(self, inputCol: str = "features", outputCol: str = "vec"):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="vec")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), array_to_vector(F.col(self.getInputCol())))


class ArrayMinMax(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted min-max scaling of an array column to ``[lo, hi]``; optionally clipped."""

    mins = Param(Params._dummy(), "mins", "per-feature minimum", TypeConverters.toListFloat)
    maxs = Param(Params._dummy(), "maxs", "per-feature maximum", TypeConverters.toListFloat)
    lo = Param(Params._dummy(), "lo", "lower end of the range", TypeConverters.toFloat)
    hi = Param(Params._dummy(), "hi", "upper end of the range", TypeConverters.toFloat)
    clip = Param(Params._dummy(), "clip", "clip to the range", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol: str = "features", outputCol: str = "features", mins=None, maxs=None,
                 lo: float = 0.0, hi: float = 25.0, clip: bool = True):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="features", lo=0.0, hi=25.0, clip=True)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        expr = minmax_expr(F.col(self.getInputCol()), self.getOrDefault(self.mins), self.getOrDefault(self.maxs),
                           self.getOrDefault(self.lo), self.getOrDefault(self.hi), self.getOrDefault(self.clip))
        return df.withColumn(self.getOutputCol(), expr)


class LinearClassifier(Transformer, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Predict the class whose linear function is the highest; of equal ones the lowest index."""

    coefficients = Param(Params._dummy(), "coefficients", "weights per class", TypeConverters.toListListFloat)
    intercepts = Param(Params._dummy(), "intercepts", "intercept per class", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, featuresCol: str = "features", predictionCol: str = "prediction", coefficients=None, intercepts=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        weights, intercepts = np.array(self.getOrDefault(self.coefficients)), np.array(self.getOrDefault(self.intercepts))

        @F.pandas_udf("double")
        def highest(x: pd.Series) -> pd.Series:
            if not len(x):
                return pd.Series([], dtype=float)
            return pd.Series((np.stack(x) @ weights.T + intercepts).argmax(1).astype(float))

        return df.withColumn(self.getPredictionCol(), highest(vector_to_array(self.getFeaturesCol())))


class LinearOneVsRest(OneVsRest):
    """One-vs-rest over a linear classifier, fitted to a model that scores all classes at once.

    The plain model puts one step per class into the plan of every table it scores, which takes
    longer to plan than to run from some dozens of classes on.
    """

    def _fit(self, dataset: DataFrame) -> LinearClassifier:
        fitted = super()._fit(dataset).models
        return LinearClassifier(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
                                coefficients=[m.coefficients.toArray().tolist() for m in fitted],
                                intercepts=[float(m.intercept) for m in fitted])


def estimator(method: str, num_features: int, num_classes: int, seed: int = 42,
              label_col: str = "label_index", features_col: str = "vec", parallelism: int = 8,
              smoothing: float = 1.0, regularization: float = 0.1, elastic_net: float = 0.3,
              max_iter: int = 100_000, trees: int = 100, depth: int | None = None,
              mlp_hidden: tuple[int, ...] = (8, 4)) -> Estimator:
    """The estimator for ``method``; settings that it doesn't have are ignored.

    The defaults are the study's. ``depth`` is 10 for a forest and 5 for a tree unless given.
    """
    check_method(method)
    common = {"labelCol": label_col, "featuresCol": features_col}
    if method == "nb":
        return NaiveBayes(modelType="multinomial", smoothing=smoothing, **common)
    if method == "lr":
        base = LogisticRegression(maxIter=max_iter, regParam=regularization, elasticNetParam=elastic_net)
        return LinearOneVsRest(classifier=base, parallelism=parallelism, **common)
    if method == "svm":
        base = LinearSVC(maxIter=max_iter, regParam=regularization, tol=SVM_TOLERANCE)
        return LinearOneVsRest(classifier=base, parallelism=parallelism, **common)
    if method == "rf":
        return RandomForestClassifier(numTrees=trees, maxDepth=depth or 10, subsamplingRate=1.0, seed=seed, **common)
    if method == "tree":
        return DecisionTreeClassifier(impurity="gini", maxDepth=depth or 5, maxBins=32, seed=seed, **common)
    layers = [num_features, *[max(1, int(h)) for h in mlp_hidden], max(1, num_classes)]
    return MultilayerPerceptronClassifier(layers=layers, maxIter=100, blockSize=128, seed=seed, **common)


def label_stages(labels: list[int]) -> list[Transformer]:
    """Label id to class index (rows with a missing or unknown label get the extra index C)."""
    text = SQLTransformer(statement="SELECT *, CAST(label AS STRING) AS label_text FROM __THIS__")
    index = StringIndexerModel.from_labels([str(x) for x in labels], inputCol="label_text",
                                           outputCol="label_index", handleInvalid="keep")
    return [text, index]


def unlabel_stage(labels: list[int]) -> Transformer:
    return IndexToString(inputCol="prediction", outputCol="predicted_label_text",
                         labels=[str(x) for x in labels])


def scoring_pipeline(labels: list[int] | None, classifier: Model,
                     ranges: tuple[list[float], list[float]] | None = None, indexed: bool = False) -> PipelineModel:
    """Label index, optional train-range scaling (clipped), vectorizer and classifier as one model.

    With ``indexed``, the model's input holds class indices already and only the way back from a
    prediction to its label is stored.
    """
    stages: list[Transformer] = []
    if labels is not None and not indexed:
        stages += label_stages(labels)
    if ranges is not None:
        stages.append(ArrayMinMax(inputCol="features", outputCol="features", mins=ranges[0], maxs=ranges[1],
                                  lo=0.0, hi=25.0, clip=True))
    stages.append(ArrayToVector(inputCol="features", outputCol="vec"))
    stages.append(classifier)
    if labels is not None:
        stages.append(unlabel_stage(labels))
    return PipelineModel(stages)


def score(model: Transformer, df: DataFrame, with_probability: bool) -> DataFrame:
    """Add ``prediction`` (and ``probability`` as ``array<double>``) to vectorized rows."""
    out = model.transform(df)
    if with_probability and "probability" in out.columns:
        out = out.withColumn("probability", vector_to_array("probability"))
    return out
