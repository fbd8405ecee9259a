"""Reading click logs by column name.

Columns are always bound by their names, so the order of columns in a file
does not matter and extra columns are ignored. CSV files are read as text and
converted column by column, which needs no schema-inference pass and cannot
silently swap columns the way a positional schema would.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clicksift.config import CLICK_TYPES, CODE_COLUMNS, LABEL, REQUIRED_CLICK_COLUMNS
from clicksift.functions.parsing import parse_click_time, parse_int32, parse_int64

TRAINING_COLUMNS = CODE_COLUMNS + ("click_time", LABEL)
SCORING_COLUMNS = CODE_COLUMNS + ("click_time",)

log = logging.getLogger(__name__)

ON_INVALID_MODES = ("error", "drop")


class InvalidClicksError(ValueError):
    """Raised when clicks lack a usable click_time and dropping was not asked for."""


@dataclass
class ClickInput:
    """Clicks ready for feature derivation, and how many rows were left out.

    In drop mode the count is observed while the job's own first action
    scans the input, so reading it costs no extra pass; ``n_dropped`` is
    available once an action on ``frame`` has run.
    """

    frame: DataFrame
    counted: int | None = None
    observation: Observation | None = None

    @property
    def n_dropped(self) -> int:
        if self.counted is not None:
            return self.counted
        return int(self.observation.get["n_dropped"] or 0)

    def log_dropped(self) -> None:
        """Log how many clicks were left out; call it after an action on ``frame``."""
        if self.n_dropped:
            log.warning("left out %d clicks with a missing or invalid click_time or code", self.n_dropped)


def _normalise_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names so headers bind whatever their spelling."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def _typed_column(df: DataFrame, name: str, from_text: bool):
    spark_type = CLICK_TYPES[name]
    if not from_text:
        return F.col(name).cast(spark_type).alias(name)
    if spark_type == "timestamp_ntz":
        return parse_click_time(F.col(name)).alias(name)
    if spark_type == "bigint":
        return parse_int64(F.col(name)).alias(name)
    return parse_int32(F.col(name)).alias(name)


def read_click_frame(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Open click files as a DataFrame; CSV files are read as text with a header."""
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "csv":
        # All columns stay text here; they are converted by name afterwards.
        return spark.read.options(header=True, enforceSchema=False).csv(paths)
    return spark.read.format(fmt).load(paths)


def bind_clicks(df: DataFrame, columns: tuple[str, ...], from_text: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``columns`` (and any of ``keep`` that exist) by name, with their types."""
    df = _normalise_names(df)
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"click data lacks required columns: {', '.join(sorted(missing))}")
    wanted = list(columns) + [c for c in keep if c in present and c not in columns]
    return df.select(*[_typed_column(df, c, from_text) for c in wanted])


def _read_bound(spark: SparkSession, path: str | list[str], fmt: str, columns: tuple[str, ...],
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Read one path, or several, binding each path's own header by name.

    Several paths (files or folders whose files share a header) are read one
    by one and concatenated by column name with every row kept, so files may
    order or spell their columns differently.
    """
    paths = [path] if isinstance(path, str) else list(path)
    frames = [bind_clicks(read_click_frame(spark, p, fmt), columns, from_text=(fmt == "csv"), keep=keep)
              for p in paths]
    return union_click_files(frames)


def require_valid_times(df: DataFrame, on_invalid: str = "error",
                        required: tuple[str, ...] = REQUIRED_CLICK_COLUMNS) -> ClickInput:
    """Leave out clicks with a missing click_time (or other required value).

    In ``error`` mode a single aggregate counts such rows first and the job
    stops, naming the count, if there is any. In ``drop`` mode they are left
    out and their count is reported.
    """
    if on_invalid not in ON_INVALID_MODES:
        raise ValueError(f"on_invalid must be one of {ON_INVALID_MODES}, not {on_invalid!r}")
    present = [c for c in required if c in df.columns]
    bad = F.lit(False)
    for c in present:
        bad = bad | F.col(c).isNull()
    if on_invalid == "error":
        n_bad = df.filter(bad).count()
        if n_bad:
            raise InvalidClicksError(
                f"{n_bad} clicks have a missing or invalid click_time or code; "
                "pass on_invalid='drop' to leave them out"
            )
        return ClickInput(df, counted=0)
    observation = Observation()
    observed = df.observe(observation, F.count(F.when(bad, 1)).alias("n_dropped"))
    return ClickInput(observed.filter(~bad), observation=observation)


def read_training_clicks(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
                         on_invalid: str = "error") -> ClickInput:
    """Labelled clicks: ip, app, device, os, channel, click_time, is_attributed.

    ``attributed_time`` is not read. Repeated rows stay repeated.
    """
    clicks = _read_bound(spark, path, fmt, TRAINING_COLUMNS)
    return require_valid_times(clicks, on_invalid, REQUIRED_CLICK_COLUMNS + (LABEL,))


def read_scoring_clicks(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
                        on_invalid: str = "error", keep_click_id: bool = False) -> ClickInput:
    """Unlabelled clicks: ip, app, device, os, channel, click_time.

    ``click_id`` is dropped unless ``keep_click_id`` is set, so clicks that
    differ only in their id become repeated rows.
    """
    keep = ("click_id",) if keep_click_id else ()
    clicks = _read_bound(spark, path, fmt, SCORING_COLUMNS, keep)
    return require_valid_times(clicks, on_invalid)


def union_click_files(frames: list[DataFrame]) -> DataFrame:
    """Concatenate click frames by column name, keeping every row including repeats."""
    if not frames:
        raise ValueError("no click files to combine")
    names = frames[0].columns
    for other in frames[1:]:
        if sorted(other.columns) != sorted(names):
            raise ValueError(f"click files disagree on columns: {names} vs {other.columns}")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out
