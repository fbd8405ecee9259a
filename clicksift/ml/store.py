"""A folder of saved models, one per model name, plus the shared time segments.

Layout under the store root::

    <root>/centres/<save>/          time-segment centres (parquet)
    <root>/models/<name>/<save>/    a ClickModel
    .../published/                  which save counts, the last one written

Each save goes to a folder of its own and is published by one small file once it
is whole, so an interrupted save is never read and never blocks the next one.
Replaced saves stay on disk, for readers that still use them.

A model name is saved only when none is stored yet, unless the caller asks
to overwrite; that keeps a validation report and the stored model from
drifting apart silently.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from clicksift.config import check_model_name
from clicksift.ml.model import ClickModel
from clicksift.operators.segments import Centre, centres_frame, centres_from_frame

WRITTEN = "written"
REPLACED = "replaced"
SKIPPED = "skipped"
NOT_SAVED = "not_saved"

PUBLISHED_SCHEMA = "number int, save string"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


class ModelStore:
    """Saved classifiers by name, and the saved time-segment centres."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # -- centres -----------------------------------------------------------

    def _published(self, entry: str) -> list[tuple[int, str]]:
        """(number, folder name) of every published save of ``entry``, oldest first."""
        path = os.path.join(entry, "published")
        if not path_exists(self.spark, path):
            return []
        return sorted((r["number"], r["save"]) for r in self.spark.read.schema(PUBLISHED_SCHEMA).json(path).collect())

    def _current(self, entry: str) -> str | None:
        saves = self._published(entry)
        return os.path.join(entry, saves[-1][1]) if saves else None

    def _publish(self, entry: str, save: str) -> None:
        number = len(self._published(entry))
        self.spark.createDataFrame([(number, save)], PUBLISHED_SCHEMA).coalesce(1).write.mode("append") \
            .json(os.path.join(entry, "published"))

    @property
    def _centres_entry(self) -> str:
        return os.path.join(self.root, "centres")

    def has_centres(self) -> bool:
        return self._current(self._centres_entry) is not None

    def load_centres(self) -> list[Centre]:
        path = self._current(self._centres_entry)
        if path is None:
            raise FileNotFoundError(f"no saved centres under {self.root}")
        return centres_from_frame(self.spark.read.parquet(path))

    def save_centres(self, centres: list[Centre] | DataFrame) -> None:
        """Store centres; existing centres are never replaced."""
        if self.has_centres():
            raise FileExistsError(f"centres already saved under {self.root}")
        frame = centres if isinstance(centres, DataFrame) else centres_frame(self.spark, centres)
        save = uuid.uuid4().hex
        frame.select("centre_id", "weekday", "hour").coalesce(1).write.parquet(os.path.join(self._centres_entry, save))
        self._publish(self._centres_entry, save)

    # -- models ------------------------------------------------------------

    def _model_entry(self, model_name: str) -> str:
        return os.path.join(self.root, "models", check_model_name(model_name))

    def has_model(self, model_name: str) -> bool:
        return self._current(self._model_entry(model_name)) is not None

    def load_model(self, model_name: str) -> ClickModel:
        path = self._current(self._model_entry(model_name))
        if path is None:
            raise FileNotFoundError(f"no saved model named {model_name}")
        return ClickModel.load(self.spark, path)

    def save_model(self, model: ClickModel, overwrite: bool = False) -> str:
        """Save ``model`` under its name; returns written, replaced or skipped."""
        exists = self.has_model(model.model_name)
        if exists and not overwrite:
            return SKIPPED
        entry, save = self._model_entry(model.model_name), uuid.uuid4().hex
        model.save(self.spark, os.path.join(entry, save))
        self._publish(entry, save)
        return REPLACED if exists else WRITTEN

    # -- reports -----------------------------------------------------------

    def write_report(self, report: DataFrame) -> DataFrame:
        """Write a validation report to a folder of its own under ``<root>/reports`` and read it back."""
        path = os.path.join(self.root, "reports", uuid.uuid4().hex)
        report.coalesce(1).write.json(path)
        return self.spark.read.schema(report.schema).json(path)
