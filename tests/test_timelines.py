"""Histories built in one plan against merging day by day, and against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from medlake.operators import analytics, timelines
from medlake.operators.flatten import bronze
from medlake.operators.history import effective_hash, with_record_hash
from medlake.plans import workflows
from medlake.sources.tables import read_input
from medlake.specs import BY_TYPE, ENTITIES, PATIENT
from tests.compare import diff, rows_of

FOLDERS = ["odd", "sf0.001"]


def versions(rows):
    return rows_of(rows.select(*workflows.VERSION_COLUMNS).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_one_plan_equals_merging_day_by_day(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    stored, landed = read_input(spark, tables, "patient_history"), bronze(read_input(spark, tables, "fhir_pages"), PATIENT)
    at_once, in_turn = timelines.merged_by_day(stored, landed, PATIENT), workflows.replay_daily_merges(spark, tables)
    assert at_once.columns == in_turn.columns
    left, right = versions(at_once), versions(in_turn)
    assert left == right, diff(left, right)


def test_one_plan_deals_rows_out_by_id_alone(spark, data_dir):
    """Each further key would shuffle the whole rows once more."""
    tables = f"{data_dir}/sf0.001"
    stored, landed = read_input(spark, tables, "patient_history"), bronze(read_input(spark, tables, "fhir_pages"), PATIENT)
    plan = timelines.merged_by_day(stored, landed, PATIENT)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert dealt and all(re.fullmatch(r"id#\d+", keys) for keys in dealt)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rebuilt_histories_have_a_version_for_each_change(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = rows_of(workflows.rebuild_histories(spark, tables).collect())
    pages, expected = read_input(spark, tables, "fhir_pages"), []
    for spec in ENTITIES:
        best = defaultdict(dict)
        rows = with_record_hash(bronze(pages, spec), spec).where("id IS NOT NULL")
        for row in rows.select("id", "ingestion_date", "extraction_timestamp", "record_hash").collect():
            key = (row.extraction_timestamp or dt.datetime.min, row.record_hash)
            best[row.id][row.ingestion_date] = max(best[row.id].get(row.ingestion_date, key), key)
        for key, days in best.items():
            changes = []
            for day in sorted(days):
                if not changes or changes[-1][1] != days[day][1]:
                    changes.append((dt.date.fromisoformat(day), days[day][1]))
            ends = [day for day, _ in changes[1:]] + [None]
            expected += [(spec.resource_type, key, h, end is None, day, end) for (day, h), end in zip(changes, ends)]
    assert got == rows_of(expected), diff(got, rows_of(expected))


def placed(stored, landed):
    """Versions (hash, from, to) of one id: ``stored`` has (hash, from, to, fetched), ``landed`` (hash, day, fetched)."""
    stored = [row for row in stored if row[2] is None or row[2] > row[1]]
    starts = defaultdict(list)
    for value, begin, _, fetched in stored:
        starts[begin].append((False, fetched or dt.datetime.min, value))
    for value, day, fetched in landed:
        starts[day].append((True, fetched or dt.datetime.min, value))
    ends = {end for *_, end, _ in stored if end}
    out, running = [], None
    for day in sorted({*starts, *ends}):
        if day in starts:
            value = max(starts[day])[2]
            if value != running:
                if running is not None:
                    out[-1][2] = day
                out.append([value, day, None])
                running = value
        elif running is not None and not any(begin <= day and (end is None or day < end) for _, begin, end, _ in stored):
            out[-1][2] = day
            running = None
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_pages_take_their_place(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    found = workflows.merge_late_pages(spark, tables).collect()
    assert all(row.valid_to is None or row.valid_from < row.valid_to for row in found)
    expected = []
    for spec in ENTITIES:
        stored, landed = defaultdict(list), defaultdict(list)
        history = read_input(spark, tables, spec.history_table).withColumn("record_hash", effective_hash(spec)).where("id IS NOT NULL")
        for row in history.select("id", "record_hash", "valid_from", "valid_to", "extraction_timestamp").collect():
            stored[row.id].append(row[1:])
        rows = with_record_hash(bronze(read_input(spark, tables, "fhir_pages"), spec), spec).where("id IS NOT NULL")
        day = F.coalesce(F.to_date("extraction_timestamp"), F.to_date("ingestion_date"))
        for row in rows.select("id", "record_hash", day, "extraction_timestamp").collect():
            landed[row.id].append(row[1:])
        for key in {*stored, *landed}:
            expected += [(spec.resource_type, key, h, end is None, begin, end) for h, begin, end in placed(stored[key], landed[key])]
    got = rows_of(found)
    assert got == rows_of(expected), diff(got, rows_of(expected))


def test_landing_order_and_a_second_run_change_nothing(spark, data_dir):
    tables = f"{data_dir}/odd"
    stored, landed = read_input(spark, tables, "patient_history"), bronze(read_input(spark, tables, "fhir_pages"), PATIENT)
    once = timelines.placed_by_day(stored, landed, PATIENT).checkpoint()
    early = F.to_date("extraction_timestamp") < "2026-04-14"
    late_first = timelines.placed_by_day(timelines.placed_by_day(stored, landed.where(~early), PATIENT), landed, PATIENT)
    assert versions(once) == versions(late_first) == versions(timelines.placed_by_day(once, landed, PATIENT))


def test_a_withdrawn_load_leaves_what_the_other_days_give(spark, data_dir, scratch_dir):
    tables, day = f"{data_dir}/odd", workflows.WITHDRAWN_DAY
    for name in ("fhir_pages", *(spec.history_table for spec in ENTITIES)):
        rows = read_input(spark, tables, name)
        (rows.where(F.col("ingestion_date") != day) if name == "fhir_pages" else rows).write.parquet(f"{scratch_dir}/t/{name}.parquet")
    root = f"{scratch_dir}/lake"
    got = rows_of(workflows.withdraw_load(spark, tables, root=root).collect())
    workflows.refresh_all_days(spark, f"{scratch_dir}/t", root=f"{scratch_dir}/others")
    expected = rows_of(workflows._versions(workflows.open_lakehouse(spark, "test", f"{scratch_dir}/others")).collect())
    assert got == expected, diff(got, expected)
    assert rows_of(workflows.withdraw_load(spark, tables, root=root).collect()) == got
    lake = workflows.open_lakehouse(spark, "test", root)
    for spec in BY_TYPE.values():
        assert lake.read_partitioned(spec.bronze_table, spec.bronze_schema).where(F.col("ingestion_date") == day).count() == 0


def test_observations_find_the_last_stay_around_them(spark):
    """Against plain Python, with stays that share a start or an end, repeated ones and open ones."""
    chance, start = random.Random(5), dt.datetime(2024, 1, 1)
    hour = lambda: start + dt.timedelta(hours=chance.randrange(60))
    some = lambda value, share=0.1: None if chance.random() < share else value
    patients = [None, "Patient/a", "Patient/b", "Patient/c"]
    stays = [(f"e{chance.randrange(90)}", chance.choice(patients), some(hour()), some(hour(), 0.3)) for _ in range(150)]
    stays = [(*stay, chance.choice(["in-progress", "finished"]), chance.random() < 0.9) for stay in stays + stays[:20]]
    taken = [(f"o{i}", chance.choice(patients), some(hour()), chance.random() < 0.9) for i in range(300)]

    def last_stay(patient, at):
        fitting = [
            (begun, own) for own, of, begun, end, status, is_current in stays
            if is_current and at and begun and patient and of == patient and begun <= at
            and (at <= end if end else status == "in-progress")
        ]
        return max(fitting)[1] if fitting else None

    encounters = "id string, subject_reference string, period_start timestamp, period_end timestamp, status string, is_current boolean"
    observations = "id string, subject_reference string, effective_datetime timestamp, is_current boolean"
    got = analytics.observation_encounter_links(
        spark.createDataFrame(taken, observations), spark.createDataFrame(stays, encounters)
    )
    expected = [(own, patient, at, last_stay(patient, at)) for own, patient, at, is_current in taken if is_current]
    left, right = rows_of(got.collect()), rows_of(spark.createDataFrame(expected, got.schema).collect())
    assert left == right, diff(left, right)


def test_one_patient_with_many_open_stays_is_read_in_one_pass(spark):
    """200,000 stays without an end each contain all later observations, which would make 20 billion pairs."""
    rows = spark.range(200_000).select(
        F.format_string("%07d", "id").alias("id"), F.lit("Patient/a").alias("subject_reference"),
        F.timestamp_seconds(F.col("id") * 60).alias("at"), F.lit(True).alias("is_current"),
    )
    stays = rows.withColumnRenamed("at", "period_start").withColumns(
        {"period_end": F.lit(None).cast("timestamp"), "status": F.lit("in-progress")}
    )
    got = analytics.observation_encounter_links(rows.withColumnRenamed("at", "effective_datetime"), stays)
    assert got.where("observation_id = encounter_id").count() == got.count() == 200_000
