"""What must hold from one run to the next: failed merges, following days and roots with the same ending."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from medlake.operators import reports
from medlake.plans import jobs, workflows
from medlake.plans.layers import MERGE_STATS_SCHEMA, REJECTS_SCHEMA, history_of, load_bronze, merge_into_history, open_lakehouse, seed_history, silver_table
from medlake.sources import raw_zone
from medlake.sources.tables import Lakehouse, read_input
from medlake.specs import ENTITIES, PATIENT
from tests.compare import rows_of


def test_daily_refresh_merges_all_pages_and_the_next_day_builds_on_it(spark, data_dir, scratch_dir):
    tables, root = f"{data_dir}/odd", f"{scratch_dir}/days"
    counts = ["entity", "new_records", "changed_records", "unchanged_records"]
    first = workflows.daily_refresh(spark, tables, root=root).select(*counts)
    expected = jobs.merge_stats(spark, tables).select(*counts)
    assert sorted(first.collect()) == sorted(expected.collect())
    second = workflows.daily_refresh(spark, tables, root=root, effective_date=dt.date(2026, 4, 21)).collect()
    assert len(second) == 4
    assert all(row.new_records == 0 and row.changed_records == 0 for row in second)  # the first day's merge has lasted


def moved(history, n=1):
    """Made-up bronze rows: the first patients have moved."""
    return history.where("is_current").orderBy("id").limit(n).select(*PATIENT.bronze_columns).withColumn("address_city", F.lit("Elsewhere"))


@pytest.mark.parametrize("step", ["write", "point"])
def test_a_merge_that_stops_leaves_the_old_history(spark, data_dir, scratch_dir, monkeypatch, step):
    lake = open_lakehouse(spark, "test", f"{scratch_dir}/a")
    seed_history(lake, f"{data_dir}/sf0.001", PATIENT)
    before = rows_of(history_of(lake, PATIENT).collect())

    def stop(self, name, rows, schema):
        if step == "point":
            rows.select(*schema.fieldNames()).write.parquet(self.path("tables", name, "stopped"))
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Lakehouse, "replace", stop)
        merge_into_history(lake, PATIENT, moved(history_of(lake, PATIENT)), dt.date(2026, 4, 20))
    assert rows_of(history_of(lake, PATIENT).collect()) == before
    merged = merge_into_history(lake, PATIENT, moved(history_of(lake, PATIENT)), dt.date(2026, 4, 20))
    assert merged.history.count() == sum(before.values()) + 1
    assert rows_of(read_input(spark, f"{data_dir}/sf0.001", PATIENT.history_table).select(*PATIENT.history_columns).collect()) == before


def test_a_batch_from_before_the_open_version_is_refused(spark, data_dir, scratch_dir):
    lake = open_lakehouse(spark, "test", f"{scratch_dir}/a")
    seed_history(lake, f"{data_dir}/sf0.001", PATIENT)
    before = rows_of(history_of(lake, PATIENT).collect())
    with pytest.raises(ValueError, match="versions from after 2020-01-01"):
        merge_into_history(lake, PATIENT, moved(history_of(lake, PATIENT)), dt.date(2020, 1, 1))
    assert rows_of(history_of(lake, PATIENT).collect()) == before


def test_a_date_whose_pages_are_mended_or_emptied_keeps_no_old_rows(spark, data_dir, scratch_dir):
    lake = open_lakehouse(spark, "test", f"{scratch_dir}/a")
    pages = read_input(spark, f"{data_dir}/sf0.01", "fhir_pages").where("resource_type = 'Patient'")
    broken = pages.where("page_number = 1").first().ingestion_date
    day = F.col("ingestion_date") == broken
    cut_off = F.when(day & (F.col("page_number") == 1), "{").otherwise(F.col("body"))  # made up for the test
    first = load_bronze(lake, pages.withColumn("body", cut_off), PATIENT)
    counts = {row.ingestion_date: row["count"] for row in first.groupBy("ingestion_date").count().collect()}
    rejects = lake.path("tables", "rejected_pages_patient", "data")
    assert spark.read.parquet(rejects).where(day).count() > 0
    load_bronze(lake, pages.where(day).withColumn("body", F.lit("{}")), PATIENT)
    after = lake.read_partitioned(PATIENT.bronze_table, PATIENT.bronze_schema)
    assert {row.ingestion_date: row["count"] for row in after.groupBy("ingestion_date").count().collect()} == {
        date: n for date, n in counts.items() if date != broken
    }
    assert spark.read.schema(REJECTS_SCHEMA).parquet(rejects).where(day).count() == 0


def test_another_session_queries_the_reports_by_name(spark, data_dir, scratch_dir):
    tables, root = f"{data_dir}/odd", f"{scratch_dir}/named"
    workflows.publish_gold_views(spark, tables, root=root)
    database = open_lakehouse(spark, "test", root).database
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "UTC")
    histories = {spec.resource_type: read_input(spark, tables, spec.history_table) for spec in ENTITIES}
    expected = {
        "gold_patient_demographics": reports.patient_demographics(histories["Patient"]),
        "gold_encounter_summary": reports.encounter_summary(histories["Encounter"]),
        "gold_patient_encounter_facts": reports.patient_encounter_facts(histories["Patient"], histories["Encounter"]),
        "gold_observation_summary": reports.observation_summary(histories["Observation"]),
        "gold_condition_analysis": reports.condition_analysis(histories["Condition"]),
    }
    for name, report in expected.items():
        found = other.table(f"{database}.{name}")
        assert found.columns == report.columns and rows_of(found.collect()) == rows_of(report.collect())


def test_dropped_histories_begin_empty(spark, data_dir, scratch_dir):
    tables, root = f"{data_dir}/odd", f"{scratch_dir}/dropped"
    kept = {row.table_name: row.rows for row in workflows.create_layer_tables(spark, tables, root=root).collect()}
    assert kept["silver_patient"] == read_input(spark, tables, "patient_history").count()
    again = {row.table_name: row.rows for row in workflows.create_layer_tables(spark, tables, root=root, drop_history=True).collect()}
    assert {again[silver_table(spec)] for spec in ENTITIES} == {0}


def test_roots_with_the_same_ending_have_their_own_histories(spark, scratch_dir):
    ending = "x" * 90
    names = {open_lakehouse(spark, "test", f"{scratch_dir}/{part}/{ending}").database for part in "ab"}
    assert len(names) == 2


def test_landed_pages_keep_microseconds(spark, data_dir, scratch_dir):
    moment = dt.datetime(2026, 4, 10, 1, 2, 3, 123456)
    pages = read_input(spark, f"{data_dir}/sf0.001", "fhir_pages").where("page_number = 1").limit(1)
    raw_zone.land_pages(pages.withColumn("extraction_timestamp", F.lit(moment)), f"{scratch_dir}/raw")
    read = raw_zone.read_pages(spark, f"{scratch_dir}/raw")
    assert read.first().extraction_timestamp == moment


def test_each_encounter_has_the_address_of_its_day(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = jobs.encounter_patient_at_visit(spark, tables)
    encounters = read_input(spark, tables, "encounter_history").where("is_current")
    assert got.count() == encounters.count()
    versions = {}
    for r in read_input(spark, tables, "patient_history").collect():
        versions.setdefault(r.id, []).append(r)
    for row in got.collect():
        valid = [
            v for v in versions.get(row.patient_id, [])
            if row.visit_day and v.valid_from <= row.visit_day and (v.valid_to is None or row.visit_day < v.valid_to)
        ]
        assert row.version_from == max((v.valid_from for v in valid), default=None)
        assert not valid or (row.address_city, row.address_state) in {(v.address_city, v.address_state) for v in valid}


def test_condition_history_has_no_transition_of_a_version_to_itself(spark, data_dir):
    history = read_input(spark, f"{data_dir}/odd", "condition_history")
    same_day = history.limit(1).withColumn("valid_to", F.col("valid_from"))
    assert jobs.analytics.status_transitions(same_day, "clinical_status").count() == 0


def test_extract_names_no_patient_and_keeps_records_together(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = jobs.deidentified_extract(spark, tables)
    patients = read_input(spark, tables, "patient_history").where("is_current")
    assert got.where("entity = 'Patient'").select("patient_key").distinct().count() == patients.select("id").distinct().count()
    conditions = read_input(spark, tables, "condition_history").where("is_current")
    subjects = conditions.where("subject_reference LIKE 'Patient/%'").select("subject_reference").distinct().count()
    keyed = got.where("entity = 'Condition' AND patient_key IS NOT NULL").select("patient_key").distinct()
    assert keyed.count() == subjects
    ages = jobs.patient_demographics(spark, tables).select(F.when(F.col("age") > 89, 90).otherwise(F.col("age")).alias("age"))
    assert rows_of(got.where("entity = 'Patient'").select("age").collect()) == rows_of(ages.collect())
    other = jobs.deidentified_extract(spark, tables)
    assert got.select("patient_key").dropna().intersect(other.select("patient_key")).count() == 0


def test_latest_measurements_have_one_open_version_each(spark, data_dir):
    rows = jobs.measurement_history(spark, f"{data_dir}/odd")
    keys = ["subject_reference", "code_code"]
    assert rows.where("record_hash is null").count() == 0
    assert rows.groupBy(*keys).agg(F.count_if("is_current").alias("n")).where("n <> 1").count() == 0
    assert rows.where("NOT is_current").count() > 0


def test_all_days_build_on_each_other_and_a_restart_adds_nothing(spark, data_dir, scratch_dir):
    tables = f"{scratch_dir}/tables"
    days = ["2026-04-10", "2026-04-11"]
    pages = read_input(spark, f"{data_dir}/odd", "fhir_pages").where(F.col("ingestion_date").isin(days))
    pages.write.parquet(f"{tables}/fhir_pages.parquet")
    stored = {}
    for spec in ENTITIES:
        rows = read_input(spark, f"{data_dir}/odd", spec.history_table)
        rows.write.parquet(f"{tables}/{spec.history_table}.parquet")
        stored[spec.resource_type] = rows.count()
    found = workflows.refresh_all_days(spark, tables, root=f"{scratch_dir}/all").collect()
    reports = {(row.entity, row.ingestion_date): row for row in found}
    assert len(reports) == len(found) == 2 * len(ENTITIES)
    for entity, total in stored.items():
        for day in days:
            row = reports[entity, day]
            total += row.new_records + row.changed_records
            assert row.total_versions == total
    replayed = workflows.replay_daily_merges(spark, tables, root=f"{scratch_dir}/replay")
    patients = history_of(open_lakehouse(spark, "test", f"{scratch_dir}/all"), PATIENT)
    assert rows_of(patients.collect()) == rows_of(replayed.collect())
    assert sorted(workflows.refresh_all_days(spark, tables, root=f"{scratch_dir}/all").collect()) == sorted(found)


def two_days(spark, data_dir, tables):
    """A few pages of two dates and the histories before them."""
    for name in ("fhir_pages", *(spec.history_table for spec in ENTITIES)):
        rows = read_input(spark, f"{data_dir}/sf0.001", name)
        days = F.col("ingestion_date").isin("2026-04-10", "2026-04-11")
        (rows.where(days) if name == "fhir_pages" else rows).write.parquet(f"{tables}/{name}.parquet")
    return tables


def test_all_days_write_each_history_once_and_lose_nothing_by_a_stop(spark, data_dir, scratch_dir, monkeypatch):
    tables, root = two_days(spark, data_dir, f"{scratch_dir}/tables"), f"{scratch_dir}/stopped"
    written = []

    def stop(self, name, rows, schema):
        written.append(name)
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Lakehouse, "replace", stop)
        workflows.refresh_all_days(spark, tables, root=root)
    assert sorted(written) == sorted(silver_table(spec) for spec in ENTITIES)
    reports = workflows.refresh_all_days(spark, tables, root=root).collect()
    lake = open_lakehouse(spark, "test", root)
    for spec in ENTITIES:
        last = max((row for row in reports if row.entity == spec.resource_type), key=lambda row: row.ingestion_date)
        history = history_of(lake, spec)
        assert (history.where("is_current").count(), history.count()) == (last.open_versions, last.total_versions)
    replayed = workflows.replay_daily_merges(spark, tables, root=f"{scratch_dir}/replay")
    assert rows_of(history_of(lake, PATIENT).collect()) == rows_of(replayed.collect())


def test_a_failed_merge_does_not_hold_up_the_other_histories(spark, data_dir, scratch_dir, monkeypatch):
    tables, root = two_days(spark, data_dir, f"{scratch_dir}/tables"), f"{scratch_dir}/day"

    def merge(lake, spec, *rest):
        if spec is PATIENT:
            raise OSError("stopped")
        return merge_into_history(lake, spec, *rest)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(workflows, "merge_into_history", merge)
        workflows.daily_refresh(spark, tables, root=root)
    stats = open_lakehouse(spark, "test", root).read_log("merge_stats", MERGE_STATS_SCHEMA)
    assert {row.entity for row in stats.collect()} == {spec.resource_type for spec in ENTITIES if spec is not PATIENT}
    assert workflows.daily_refresh(spark, tables, root=root).count() == len(ENTITIES)
