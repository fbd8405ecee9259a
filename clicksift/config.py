"""Names and default settings shared by every job.

The feature order is part of every stored model: weights and tree splits
refer to features by position, so it must never change.
"""

from __future__ import annotations

import copy
import json
import warnings

# Click columns that carry the coded identifiers, in feature order.
CODE_COLUMNS = ("ip", "app", "device", "os", "channel")

# The seven raw features, in the order the classifiers see them.
FEATURES = CODE_COLUMNS + ("weekday", "hour")

# The eighth feature: id of the nearest time segment (k-means centre).
SEGMENT_COLUMN = "KMeans_feature"

LABEL = "is_attributed"

# Columns every click file must carry, by header name.
REQUIRED_CLICK_COLUMNS = ("ip", "app", "device", "os", "channel", "click_time")

# Spark types of the click columns (bound by name, never by position).
CLICK_TYPES = {
    "click_id": "bigint",
    "ip": "bigint",
    "app": "int",
    "device": "int",
    "os": "int",
    "channel": "int",
    "click_time": "timestamp_ntz",
    "attributed_time": "timestamp_ntz",
    "is_attributed": "int",
}

MODEL_NAMES = ("RF", "GBDT", "LRsgd", "LRlbfgs", "SVM")
DEFAULT_MODEL = "LRlbfgs"
LINEAR_MODELS = ("LRsgd", "LRlbfgs", "SVM")
TREE_MODELS = ("RF", "GBDT")

# Classifier defaults of the original training script, per model name.
DEFAULT_PARAMETERS = {
    "RF": {"categoricalFeaturesInfo": {}, "numTrees": 20, "maxDepth": 30},
    "GBDT": {"categoricalFeaturesInfo": {}, "learningRate": 0.1, "numIterations": 100,
             "loss": "leastSquaresError"},
    "LRsgd": {"iterations": 100, "step": 0.1, "miniBatchFraction": 1.0, "regParam": 0.1,
              "regType": "l2"},
    "LRlbfgs": {"iterations": 100, "regParam": 0.0, "regType": "l2"},
    "SVM": {"iterations": 100, "step": 0.1, "regParam": 0.01, "miniBatchFraction": 1.0,
            "regType": "l2"},
}

# Time-segment (k-means) defaults of the original training script.
KMEANS_PARAMETERS = {"k": 5, "maxIterations": 100, "initializationMode": "random", "seed": 50,
                     "initializationSteps": 2, "epsilon": 1e-4}

# Seed of the random forest, fixed in the original training script.
FOREST_SEED = 42

# Seed mixed into the fold hash; changing it reshuffles every fold.
FOLD_SEED = 42
N_FOLDS = 5


def check_model_name(model_name: str) -> str:
    """Return ``model_name`` if it is a known classifier, else raise ValueError.

    Names are matched exactly: case and surrounding spaces count.
    """
    if model_name not in MODEL_NAMES:
        raise ValueError(f"unknown model name {model_name!r}; known: {', '.join(MODEL_NAMES)}")
    return model_name


def effective_parameters(model_name: str, overrides: dict | str | None = None) -> dict:
    """The model's default settings with the known overrides applied.

    Overrides whose names the model does not know are dropped, as are
    overrides of an unknown model name (which is an error).
    """
    check_model_name(model_name)
    params = copy.deepcopy(DEFAULT_PARAMETERS[model_name])
    if isinstance(overrides, str):
        overrides = parse_overrides(overrides)
    for key, value in (overrides or {}).items():
        if key in params:
            params[key] = value
    return params


def parse_overrides(text: str | None) -> dict:
    """Overrides given as JSON text; text that is not a JSON object gives none."""
    if not text or not text.strip():
        return {}
    try:
        parsed = json.loads(text)
    except ValueError:
        warnings.warn(f"ignoring parameter overrides that are not JSON: {text[:80]!r}")
        return {}
    if not isinstance(parsed, dict):
        warnings.warn(f"ignoring parameter overrides that are not a JSON object: {text[:80]!r}")
        return {}
    return parsed


def parameters_json(params: dict) -> str:
    """Parameters as the JSON text recorded in validation reports."""
    return json.dumps(params, sort_keys=False)
