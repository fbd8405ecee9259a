"""Spark ML pipeline stages for the click features and linear classifiers.

These stages let the same work run inside a ``pyspark.ml.Pipeline`` and be
saved and loaded with the standard ML persistence:

* ``TimeFeatures`` adds ``weekday`` (Monday 0) and ``hour`` of a click time;
* ``TimeSegmenter`` fits k-means time segments on the weekday-hour grid and
  returns a ``TimeSegmentAssigner``, which adds the nearest centre's id
  (lowest id on a tie); centres are plain params, so they persist as JSON;
* ``GradientDescentClassifier`` fits a logistic or hinge-loss linear model
  by full-batch (or mini-batch) gradient descent without intercept and
  returns a ``LinearMarginModel``, which predicts 1 when ``w.x > 0``;
* ``BoostedTreesModel`` adds the weighted sum of small boosted trees.

Every transform is a column expression; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.config import FEATURES, KMEANS_PARAMETERS, LABEL, SEGMENT_COLUMN
from clicksift.functions.linear import linear_margin, positive_margin
from clicksift.functions.time import hour_of, weekday_of
from clicksift.functions.trees import Tree, boosted_score
from clicksift.operators.gradient import DescentSpec, gradient_descent_many
from clicksift.operators.segments import Centre, assign_segments, fit_centres


class TimeFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Add ``weekday`` and ``hour`` of the wall-clock time in ``inputCol``."""

    inputCol = Param(Params._dummy(), "inputCol", "click time column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "click_time"):
        super().__init__()
        self._setDefault(inputCol="click_time")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ts = self.getOrDefault(self.inputCol)
        return dataset.withColumns({"weekday": weekday_of(ts), "hour": hour_of(ts)})


class TimeSegmentAssigner(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Add the id of the nearest time-segment centre to rows with weekday and hour."""

    centres = Param(Params._dummy(), "centres", "centres as [id, weekday, hour] triples",
                    TypeConverters.toListListFloat)
    outputCol = Param(Params._dummy(), "outputCol", "segment id column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, centres: list[list[float]] | None = None, outputCol: str = SEGMENT_COLUMN):
        super().__init__()
        self._setDefault(outputCol=SEGMENT_COLUMN)
        self._set(**self._input_kwargs)

    def centre_list(self) -> list[Centre]:
        return [Centre(int(c[0]), float(c[1]), float(c[2])) for c in self.getOrDefault(self.centres)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return assign_segments(dataset, self.centre_list(), self.getOrDefault(self.outputCol))


class TimeSegmenter(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fit k-means time segments on the (weekday, hour) of the rows, one point per row."""

    k = Param(Params._dummy(), "k", "number of segments", TypeConverters.toInt)
    maxIter = Param(Params._dummy(), "maxIter", "most k-means iterations", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the random start", TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "largest centre move at convergence", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, k: int = KMEANS_PARAMETERS["k"], maxIter: int = KMEANS_PARAMETERS["maxIterations"],
                 seed: int = KMEANS_PARAMETERS["seed"], tol: float = KMEANS_PARAMETERS["epsilon"]):
        super().__init__()
        self._setDefault(k=KMEANS_PARAMETERS["k"], maxIter=KMEANS_PARAMETERS["maxIterations"],
                         seed=KMEANS_PARAMETERS["seed"], tol=KMEANS_PARAMETERS["epsilon"])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> TimeSegmentAssigner:
        found = fit_centres(dataset, self.getOrDefault(self.k), self.getOrDefault(self.maxIter),
                            self.getOrDefault(self.seed), self.getOrDefault(self.tol))
        return TimeSegmentAssigner(centres=[[float(c.centre_id), c.weekday, c.hour] for c in found])


class _LinearParams(Params):
    featureCols = Param(Params._dummy(), "featureCols", "feature columns in model order",
                        TypeConverters.toListString)
    predictionCol = Param(Params._dummy(), "predictionCol", "predicted class column", TypeConverters.toString)
    marginCol = Param(Params._dummy(), "marginCol", "margin column, or empty for none", TypeConverters.toString)

    def _linear_defaults(self) -> None:
        self._setDefault(featureCols=list(FEATURES) + [SEGMENT_COLUMN], predictionCol="result", marginCol="")


class LinearMarginModel(Model, _LinearParams, DefaultParamsReadable, DefaultParamsWritable):
    """Predict 1 when ``w.x`` is above 0 (exactly 0 gives 0); no intercept."""

    weights = Param(Params._dummy(), "weights", "one weight per feature column", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, weights: list[float] | None = None, featureCols: list[str] | None = None,
                 predictionCol: str = "result", marginCol: str = ""):
        super().__init__()
        self._linear_defaults()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = linear_margin(self.getOrDefault(self.weights), self.getOrDefault(self.featureCols))
        out = dataset.withColumn(self.getOrDefault(self.predictionCol), positive_margin(margin))
        margin_col = self.getOrDefault(self.marginCol)
        return out.withColumn(margin_col, margin) if margin_col else out


class GradientDescentClassifier(Estimator, _LinearParams, DefaultParamsReadable, DefaultParamsWritable):
    """Linear classifier fitted by gradient descent on logistic or hinge loss, no intercept."""

    labelCol = Param(Params._dummy(), "labelCol", "0/1 label column", TypeConverters.toString)
    loss = Param(Params._dummy(), "loss", "logistic or hinge", TypeConverters.toString)
    iterations = Param(Params._dummy(), "iterations", "most iterations", TypeConverters.toInt)
    step = Param(Params._dummy(), "step", "initial step size", TypeConverters.toFloat)
    regParam = Param(Params._dummy(), "regParam", "penalty weight", TypeConverters.toFloat)
    regType = Param(Params._dummy(), "regType", "l2, l1 or none", TypeConverters.toString)
    miniBatchFraction = Param(Params._dummy(), "miniBatchFraction", "share of rows per iteration",
                              TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "seed of the mini-batch samples", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featureCols: list[str] | None = None, labelCol: str = LABEL,
                 predictionCol: str = "result", marginCol: str = "", loss: str = "logistic",
                 iterations: int = 100, step: float = 0.1, regParam: float = 0.0, regType: str = "l2",
                 miniBatchFraction: float = 1.0, seed: int = 42):
        super().__init__()
        self._linear_defaults()
        self._setDefault(labelCol=LABEL, loss="logistic", iterations=100, step=0.1, regParam=0.0,
                         regType="l2", miniBatchFraction=1.0, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LinearMarginModel:
        g = self.getOrDefault
        spec = DescentSpec(g(self.featureCols), g(self.loss), g(self.iterations), g(self.step),
                           g(self.regParam), g(self.regType), g(self.miniBatchFraction), g(self.seed))
        weights = gradient_descent_many(dataset, g(self.labelCol), [spec])[0]
        return LinearMarginModel(weights=weights, featureCols=g(self.featureCols),
                                 predictionCol=g(self.predictionCol), marginCol=g(self.marginCol))


class BoostedTreesModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Add the sum of tree weight times tree value over a feature vector."""

    trees = Param(Params._dummy(), "trees", "trees as [weight, split features, thresholds, leaves]", TypeConverters.toList)

    @keyword_only
    def __init__(self, *, trees: list[list] | None = None, featuresCol: str = "features", predictionCol: str = "prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    def setFeaturesCol(self, value: str) -> "BoostedTreesModel":
        return self._set(featuresCol=value)

    def setPredictionCol(self, value: str) -> "BoostedTreesModel":
        return self._set(predictionCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [Tree(*t) for t in self.getOrDefault(self.trees)]
        values = vector_to_array(self.getOrDefault(self.featuresCol))
        width = 1 + max((f for t in trees for f in t.split_features), default=0)
        return dataset.withColumn(self.getOrDefault(self.predictionCol), boosted_score(trees, [F.get(values, F.lit(i)) for i in range(width)]))
