"""A fitted click classifier together with everything needed to score with it.

A ``ClickModel`` carries its model name, the feature list it was trained on,
the time-segment centres when it uses the segment, its effective parameters,
and the fitted part: a weight vector for the linear models, or a tree ensemble,
either a Spark ML one or small trees given as lists. Saving writes all of it under one folder, so a loaded model
knows by itself whether to add the segment feature.

Scoring is a chain of column expressions. Linear models need only the margin
``w.x``; forests vote tree by tree (hard majority, a tie giving 0); boosted
trees sum their weighted trees and predict 1 above 0.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, field

from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clicksift.config import LINEAR_MODELS, SEGMENT_COLUMN, check_model_name
from clicksift.functions.forest import majority_vote, share_branches, share_forest
from clicksift.functions.linear import linear_margin, positive_margin
from clicksift.functions.trees import Tree, boosted_score, vote_margin
from clicksift.operators.segments import Centre, assign_segments
from clicksift.session import scratch_path

_VECTOR = "_features_vec"


@dataclass
class ClickModel:
    model_name: str
    features: list[str]
    params: dict
    centres: list[Centre] | None = None
    weights: list[float] | None = None
    ensemble: object | None = None
    extra: dict = field(default_factory=dict)
    trees: list[Tree] | None = None
    # The saved node table of a forest, and its trees once they are shared with all workers.
    _nodes: str | None = field(default=None, init=False, repr=False, compare=False)
    _forest: Broadcast | None = field(default=None, init=False, repr=False, compare=False)
    # Where the branches below the leaves of a deep forest are kept, and the branches once shared.
    branches: str | None = field(default=None, repr=False, compare=False)
    _branches: Broadcast | None = field(default=None, init=False, repr=False, compare=False)

    @property
    def clustering(self) -> bool:
        return SEGMENT_COLUMN in self.features

    def __post_init__(self) -> None:
        check_model_name(self.model_name)
        if self.clustering and not self.centres:
            raise ValueError("a model that uses the time segment needs its centres")
        if self.model_name in LINEAR_MODELS:
            if self.weights is None or len(self.weights) != len(self.features):
                raise ValueError("a linear model needs one weight per feature")

    # -- scoring -----------------------------------------------------------

    def with_segment(self, rows: DataFrame) -> DataFrame:
        """Add the segment column when the model uses it (rows need weekday, hour)."""
        if self.clustering:
            return assign_segments(rows, self.centres)
        return rows

    def margin(self, rows: DataFrame, out_col: str = "margin") -> DataFrame:
        """Add the linear margin w.x (linear models only)."""
        if self.model_name not in LINEAR_MODELS:
            raise ValueError(f"{self.model_name} has no linear margin")
        rows = self.with_segment(rows)
        return rows.withColumn(out_col, linear_margin(self.weights, self.features))

    def score(self) -> Column:
        """The score over the feature columns whose sign gives the class: the linear margin, the
        weighted tree sum (GBDT) or the margin of votes (RF). Not for Spark ML ensembles."""
        if self.model_name in LINEAR_MODELS:
            return linear_margin(self.weights, self.features)
        if self.trees is None:
            raise ValueError(f"this {self.model_name} model has no trees given as lists")
        return (vote_margin if self.model_name == "RF" else boosted_score)(self.trees, self.features)

    def predict(self, rows: DataFrame, out_col: str = "result") -> DataFrame:
        """Add the segment (if used) and the predicted class as an int 0/1."""
        rows = self.with_segment(rows)
        if self.ensemble is None or self.trees:
            return rows.withColumn(out_col, positive_margin(self.score()))
        if self.model_name == "RF":
            return self._vote(rows, out_col)
        original = rows.columns
        vec = VectorAssembler(inputCols=self.features, outputCol=_VECTOR).transform(rows)
        return self._boosted(vec, original, out_col)

    def _vote(self, rows: DataFrame, out_col: str) -> DataFrame:
        if self._forest is None:
            if self._nodes is None:
                folder = scratch_path(rows.sparkSession, "forest")
                self.ensemble.write().save(folder)
                self._nodes = os.path.join(folder, "data")
            self._forest = share_forest(rows.sparkSession.read.parquet(self._nodes))
            if self.branches:
                self._branches = share_branches(rows.sparkSession.read.parquet(self.branches), self._forest)
        return rows.withColumn(out_col, majority_vote(self._forest, self.features, self._branches, self.extra.get("cuts")))

    def _boosted(self, vec: DataFrame, original: list[str], out_col: str) -> DataFrame:
        gbt = self.ensemble.copy()
        if isinstance(gbt, GBTClassificationModel):
            # Log-loss ensembles: the class is 1 exactly when the tree sum is above 0.
            gbt.setFeaturesCol(_VECTOR).setPredictionCol("_boost_class")
            gbt.setRawPredictionCol("").setProbabilityCol("")
            scored = gbt.transform(vec)
            return scored.select(*original, F.col("_boost_class").cast("int").alias(out_col))
        gbt.setFeaturesCol(_VECTOR).setPredictionCol("_boost_sum")
        scored = gbt.transform(vec)
        result = F.when(F.col("_boost_sum") > 0, 1).otherwise(0).cast("int")
        return scored.select(*original, result.alias(out_col))

    # -- persistence -------------------------------------------------------

    def _meta(self) -> dict:
        return {
            "model_name": self.model_name,
            "features": self.features,
            "params": self.params,
            "centres": [[c.centre_id, c.weekday, c.hour] for c in (self.centres or [])],
            "weights": self.weights,
            "extra": self.extra,
            "trees": [asdict(t) for t in self.trees] if self.trees else None,
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model under ``path``, a folder not yet in use (any Hadoop-compatible file system)."""
        meta = json.dumps(self._meta())
        schema = StructType([StructField("meta", StringType(), False)])
        spark.createDataFrame([(meta,)], schema).coalesce(1).write.json(os.path.join(path, "meta"))
        if self.ensemble is not None and not self.trees:
            self.ensemble.write().save(os.path.join(path, "ensemble"))
        if self.branches:
            spark.read.parquet(self.branches).write.parquet(os.path.join(path, "branches"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClickModel":
        """Read a model written by ``save``."""
        rows = spark.read.schema("meta string").json(os.path.join(path, "meta")).collect()
        if len(rows) != 1:
            raise ValueError(f"no model metadata under {path}")
        meta = json.loads(rows[0]["meta"])
        trees = [Tree(**t) for t in meta.get("trees") or []] or None
        ensemble = None
        if trees is None and meta["model_name"] == "RF":
            loader = RandomForestRegressionModel if "cuts" in (meta.get("extra") or {}) else RandomForestClassificationModel
            ensemble = loader.load(os.path.join(path, "ensemble"))
        elif trees is None and meta["model_name"] == "GBDT":
            loader = GBTRegressionModel
            if (meta.get("extra") or {}).get("ensemble") == "classifier":
                loader = GBTClassificationModel
            ensemble = loader.load(os.path.join(path, "ensemble"))
        centres = [Centre(int(c[0]), float(c[1]), float(c[2])) for c in meta["centres"]] or None
        model = cls(meta["model_name"], list(meta["features"]), meta["params"], centres,
                    meta["weights"], ensemble, meta.get("extra") or {}, trees)
        if ensemble is not None and meta["model_name"] == "RF":
            model._nodes = os.path.join(path, "ensemble", "data")
            if "cuts" in model.extra:
                model.branches = os.path.join(path, "branches")
        return model
