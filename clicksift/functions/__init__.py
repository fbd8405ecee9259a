"""Column expressions: pure functions from Spark columns to Spark columns.

Everything here builds built-in Spark SQL expressions, so it stays inside
whole-stage code generation; nothing runs Python per row.
"""

from clicksift.functions.time import hour_of, weekday_of
from clicksift.functions.parsing import parse_click_time, parse_int32, parse_int64
from clicksift.functions.csvtext import csv_fields, strip_carriage_return, unquote_field
from clicksift.functions.naming import is_csv_name, prediction_output_name
from clicksift.functions.linear import linear_margin, positive_margin

__all__ = [
    "hour_of",
    "weekday_of",
    "parse_click_time",
    "parse_int32",
    "parse_int64",
    "csv_fields",
    "strip_carriage_return",
    "unquote_field",
    "is_csv_name",
    "prediction_output_name",
    "linear_margin",
    "positive_margin",
]
