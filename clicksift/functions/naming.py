"""Rules on upload file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_csv_name(file_name: Column | str) -> Column:
    """True when the name has a dot and the text after the last dot is csv in any case."""
    name = _col(file_name)
    last_extension = F.substring_index(name, ".", -1)
    return name.contains(".") & (F.lower(last_extension) == F.lit("csv"))


def prediction_output_name(file_name: Column | str, model_name: Column | str) -> Column:
    """``<file_name>_<model_name>_predicted.csv``, the file name kept whole."""
    model = F.lit(model_name) if isinstance(model_name, str) else model_name
    return F.concat(_col(file_name), F.lit("_"), model, F.lit("_predicted.csv"))
