"""Locating the click tables inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.config import LINEAR_MODELS, TREE_MODELS, check_model_name
from clicksift.functions.trees import Tree
from clicksift.ml.model import ClickModel
from clicksift.ml.store import ModelStore
from clicksift.operators.features import feature_columns
from clicksift.operators.segments import Centre, centres_from_frame
from clicksift.session import scratch_path
from clicksift.sources.clicks import ClickInput, read_scoring_clicks, read_training_clicks


class ClickTables:
    """The tables of one data folder, each read from ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def training_clicks(self, on_invalid: str = "drop") -> ClickInput:
        return read_training_clicks(self.spark, self.path("train_clicks"), on_invalid=on_invalid)

    def scoring_clicks(self, on_invalid: str = "drop", keep_click_id: bool = False) -> ClickInput:
        return read_scoring_clicks(self.spark, self.path("test_clicks"), on_invalid=on_invalid,
                                   keep_click_id=keep_click_id)

    def saved_centres(self) -> list[Centre]:
        return centres_from_frame(self.table("saved_centres"))

    def saved_linear_models(self, model_name: str | None = None, clustering: bool | None = None) -> list[ClickModel]:
        """One linear model per saved weight row, in (model_name, clustering) order; only those
        of the given name and segment choice, if any."""
        rows = self._wanted("saved_weights", model_name, clustering).select("model_name", "clustering", "weights") \
            .dropDuplicates(["model_name", "clustering"]).collect()
        return self._models([(r["model_name"], r["clustering"], {"weights": [float(w) for w in r["weights"]]})
                             for r in rows], LINEAR_MODELS)

    def saved_tree_models(self, model_name: str | None = None, clustering: bool | None = None) -> list[ClickModel]:
        """The saved tree ensembles, one row of ``saved_trees`` per tree; chosen like the linear models."""
        rows = self._wanted("saved_trees", model_name, clustering) \
            .dropDuplicates(["model_name", "clustering", "tree_id"]).collect()
        ensembles: dict[tuple[str, bool], list[Tree]] = {}
        for r in sorted(rows, key=lambda r: r["tree_id"]):
            tree = Tree(r["tree_weight"], list(r["split_features"]), list(r["thresholds"]), list(r["leaves"]))
            ensembles.setdefault((r["model_name"], r["clustering"]), []).append(tree)
        return self._models([(*key, {"trees": trees}) for key, trees in ensembles.items()], TREE_MODELS)

    def saved_models(self, model_name: str | None = None) -> list[ClickModel]:
        """Every saved model, or those of one name, of any kind."""
        if model_name is not None:
            check_model_name(model_name)
        return self.saved_linear_models(model_name) + self.saved_tree_models(model_name)

    def _wanted(self, table: str, model_name: str | None, clustering: bool | None) -> DataFrame:
        rows = self.table(table)
        if model_name is not None:
            rows = rows.filter(F.col("model_name") == model_name)
        return rows if clustering is None else rows.filter(F.col("clustering") == clustering)

    def _models(self, found: list[tuple[str, bool, dict]], known: tuple[str, ...]) -> list[ClickModel]:
        centres = self.saved_centres() if any(clustering for _, clustering, _ in found) else None
        models = []
        for name, clustering, fitted in sorted(found, key=lambda f: f[:2]):
            if name not in known:
                raise ValueError(f"saved model {name!r} is not one of {', '.join(known)}")
            models.append(ClickModel(name, feature_columns(clustering), {}, centres if clustering else None,
                                     extra={"clustering": clustering}, **fitted))
        return models

    def saved_linear_model(self, model_name: str, clustering: bool) -> ClickModel:
        found = self.saved_linear_models(model_name, clustering)
        if not found:
            raise FileNotFoundError(f"no saved weights for {model_name} with clustering={clustering}")
        return found[0]

    def seeded_store(self, name: str, with_centres: bool = True,
                     models: list[ClickModel] | None = None) -> ModelStore:
        """A fresh model store under the checkpoint folder, holding the saved centres
        (and the given models), as a deployment's store would."""
        store = ModelStore(self.spark, scratch_path(self.spark, name))
        if with_centres:
            store.save_centres(self.table("saved_centres"))
        for m in models or []:
            store.save_model(m)
        return store
