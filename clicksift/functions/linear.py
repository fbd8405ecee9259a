"""Scoring with a linear classifier as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_margin(weights: Sequence[float], columns: Sequence[str | Column]) -> Column:
    """Sum of ``weights[i] * columns[i]`` in feature order, with no intercept.

    The sum runs left to right in feature order, so margins that are exactly
    zero in exact arithmetic stay exactly zero for short binary fractions.
    """
    if len(weights) != len(columns):
        raise ValueError(f"{len(weights)} weights for {len(columns)} features")
    terms = [
        F.lit(float(w)) * (F.col(c) if isinstance(c, str) else c).cast("double")
        for w, c in zip(weights, columns)
    ]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def positive_margin(margin: Column) -> Column:
    """Class 1 when the margin is above 0, else 0; a margin of exactly 0 is class 0."""
    return F.when(margin > 0, 1).otherwise(0).cast("int")
