"""Physical plans: flattening stays one narrow stage, filters reach the scan, no job pairs rows blindly."""

from __future__ import annotations

import contextlib
import io

import pytest

from medlake.operators.flatten import bronze
from medlake.operators.history import latest_batch
from medlake.plans import jobs
from medlake.sources.tables import read_input
from medlake.specs import OBSERVATION, PATIENT

READ_ONLY_JOBS = [
    "version_audit", "multi_version_keys", "history_integrity", "snapshot_diff", "attribute_change_counts",
    "stale_current_keys", "patient_encounter_facts", "observation_summary", "top_conditions",
    "ranked_condition_analysis", "orphan_references", "patient_profile", "condition_prevalence_by_state",
    "comorbidity_pairs", "vital_outliers", "classify_patient_changes", "merge_stats", "entries_by_type",
    "changed_since", "parse_clinical_times", "latest_observation_per_patient", "encounter_readmissions",
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_bronze_is_one_narrow_stage_with_pushed_filters(spark, data_dir):
    plan = plan_of(bronze(read_input(spark, f"{data_dir}/sf0.01", "fhir_pages"), OBSERVATION))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "StringStartsWith(file_path,raw/Observation/)" in plan
    assert "EndsWith(file_path" in plan


def test_latest_batch_combines_before_the_shuffle(spark, data_dir):
    plan = plan_of(latest_batch(bronze(read_input(spark, f"{data_dir}/sf0.01", "fhir_pages"), PATIENT), PATIENT))
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(id")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cartesian_or_nested_loop_join(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
