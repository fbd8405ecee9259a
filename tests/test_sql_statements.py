"""Every job with a SQL statement of its result returns exactly those rows."""

import os

import pytest

from clicksift.plans import feature_jobs, history_jobs, landing_jobs, saved_model_jobs, segment_jobs, training_jobs
from clicksift.plans.sql import available, statement
from tests.compare import assert_same_rows

MODULES = (feature_jobs, history_jobs, segment_jobs, saved_model_jobs, landing_jobs, training_jobs)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


# The statement gives the weights after five steps; later ones depend on the order of summation.
ARGUMENTS = {"fit_lr_sgd": {"iterations": 5}}


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_statement(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(name)(spark, data_dir, **ARGUMENTS.get(name, {})), data_dir, statement(name))
