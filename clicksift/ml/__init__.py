"""Fitted click classifiers and the store that keeps them by name."""

from clicksift.ml.model import ClickModel
from clicksift.ml.store import ModelStore

__all__ = ["ClickModel", "ModelStore"]
