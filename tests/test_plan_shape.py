"""Plan guards: scoring and parsing stay in the JVM and never gather rows into one task."""

import re

import pytest

from clicksift.plans import feature_jobs, landing_jobs, saved_model_jobs

JOBS = [feature_jobs.training_features, feature_jobs.fold_assignment, feature_jobs.time_cell_counts,
        saved_model_jobs.score_test_all_models, saved_model_jobs.score_per_click,
        saved_model_jobs.score_file_no_clustering, landing_jobs.parse_landed_files,
        landing_jobs.landed_file_report]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_single_task_window(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)
    for line in plan.splitlines():
        if "Window [" in line and "row_number()" in line:
            assert "windowspecdefinition(" in line and "_bucket" in line


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical_plan(feature_jobs.time_cell_counts(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("attributed_time" not in line for line in scans)


def test_deduplication_is_partial_then_final(spark, small_dir):
    plan = physical_plan(feature_jobs.training_features(spark, small_dir))
    assert plan.count("HashAggregate") >= 2
