"""Raw-zone landing round trip and the streaming jobs against their batch equivalents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from medlake.operators.flatten import bronze
from medlake.operators.history import latest_batch
from medlake.plans.layers import MERGE_STATS_SCHEMA, seed_history
from medlake.sources import raw_zone
from medlake.sources.tables import Lakehouse, read_input
from medlake.specs import OBSERVATION, PATIENT
from medlake.streaming import pages as streams
from tests.compare import rows_of


def test_landing_round_trip_and_partition_replacement(spark, data_dir, scratch_dir):
    pages = read_input(spark, f"{data_dir}/sf0.001", "fhir_pages")
    zone = f"{scratch_dir}/raw"
    raw_zone.land_pages(pages, zone)
    fetched = pages.where(F.col("page_number").isNotNull())
    back = raw_zone.read_pages(spark, zone)
    assert rows_of(back.collect()) == rows_of(fetched.collect())
    landed_before = back.count()
    assert len(spark.read.text(f"{zone}/resource_type=Patient/ingestion_date=2026-04-19").inputFiles()) == 2

    shorter = fetched.where((F.col("resource_type") == "Patient") & (F.col("ingestion_date") == "2026-04-19") & (F.col("page_number") == 1))
    raw_zone.land_pages(shorter, zone)
    again = raw_zone.read_pages(spark, zone)
    patient_day = again.where((F.col("resource_type") == "Patient") & (F.col("ingestion_date") == "2026-04-19"))
    assert [r.page_number for r in patient_day.collect()] == [1]
    assert again.count() == landed_before - 1


def test_large_loads_share_files_and_stream_the_same_rows(spark, data_dir, scratch_dir):
    pages = read_input(spark, f"{data_dir}/sf0.01", "fhir_pages")
    zone = f"{scratch_dir}/raw"
    raw_zone.land_pages(pages, zone, pages_per_file=raw_zone.PAGES_PER_FILE)
    fetched = pages.where(F.col("page_number").isNotNull())
    assert rows_of(raw_zone.read_pages(spark, zone).collect()) == rows_of(fetched.collect())
    folders = fetched.select("resource_type", "ingestion_date").distinct().count()
    assert len(spark.read.text(zone).inputFiles()) == folders < fetched.count()
    streamed = streams.stream_bronze(spark, zone, f"{scratch_dir}/stream", OBSERVATION)
    assert rows_of(streamed.collect()) == rows_of(bronze(pages, OBSERVATION).collect())


def test_streams_take_files_by_size_in_few_batches(spark, data_dir, scratch_dir):
    body = F.lit('{"resourceType": "Bundle"}')
    pages = read_input(spark, f"{data_dir}/sf0.001", "fhir_pages").where("page_number = 1").limit(1)
    many = pages.drop("page_number", "file_path", "body").crossJoin(spark.range(1100).select(F.col("id").alias("page_number")))
    many = many.withColumns({"resource_type": F.lit("Observation"), "body": body}).withColumn("file_path", raw_zone.logical_path())
    raw_zone.land_pages(many, f"{scratch_dir}/raw")
    streams.stream_bronze(spark, f"{scratch_dir}/raw", f"{scratch_dir}/stream", OBSERVATION)
    batches = spark.read.parquet(f"{scratch_dir}/stream/pages")
    assert (batches.count(), batches.select("batch").distinct().count()) == (1100, 1)


def test_stream_bronze_resumes_without_repeats(spark, data_dir, scratch_dir):
    pages = read_input(spark, f"{data_dir}/sf0.01", "fhir_pages")
    zone, out = f"{scratch_dir}/raw", f"{scratch_dir}/stream"
    raw_zone.land_pages(pages.where(F.col("ingestion_date") <= "2026-04-14"), zone)
    first = streams.stream_bronze(spark, zone, out, OBSERVATION, max_files_per_trigger=3)
    assert rows_of(first.collect()) == rows_of(bronze(pages.where(F.col("ingestion_date") <= "2026-04-14"), OBSERVATION).collect())
    raw_zone.land_pages(pages.where(F.col("ingestion_date") > "2026-04-14"), zone)
    final = streams.stream_bronze(spark, zone, out, OBSERVATION, max_files_per_trigger=3)
    expected = bronze(raw_zone.read_pages(spark, zone), OBSERVATION)
    assert rows_of(final.collect()) == rows_of(expected.collect())
    assert final.count() == bronze(pages, OBSERVATION).count()


def test_streaming_summary_matches_batch(spark, data_dir, scratch_dir):
    pages = read_input(spark, f"{data_dir}/sf0.001", "fhir_pages")
    zone = f"{scratch_dir}/raw"
    raw_zone.land_pages(pages, zone)
    got = streams.streaming_observation_summary(spark, zone, f"{scratch_dir}/summary", max_files_per_trigger=2)
    rows = bronze(pages, OBSERVATION).where(F.col("value_quantity").isNotNull())
    v = F.col("value_quantity").try_cast("double")
    want = rows.groupBy("code_code", "value_unit").agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.count_distinct("subject_reference").alias("unique_patients"),
        F.avg(v).alias("avg_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_stream_entry_counts_hourly(spark, data_dir, scratch_dir):
    pages = read_input(spark, f"{data_dir}/sf0.001", "fhir_pages")
    zone = f"{scratch_dir}/raw"
    raw_zone.land_pages(pages, zone)
    got = streams.stream_entry_counts_hourly(spark, zone, f"{scratch_dir}/hourly", max_files_per_trigger=5)
    from medlake.functions import parse_clinical_time
    from medlake.sources.pages import entry_headers

    want = (
        entry_headers(pages.where(F.col("page_number").isNotNull()))
        .where(F.col("resource_json").isNotNull())
        .groupBy("entry_type", F.date_trunc("hour", parse_clinical_time("last_updated_text")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_stream_silver_equals_batch_merge(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    pages = read_input(spark, tables, "fhir_pages")
    zone = f"{scratch_dir}/raw"
    raw_zone.land_pages(pages, zone)
    lake = Lakehouse(spark, f"{scratch_dir}/lake", "medlake_stream_silver_test")
    seed_history(lake, tables, PATIENT)
    day = dt.date(2026, 4, 20)
    final = streams.stream_silver(spark, zone, lake, PATIENT, day, max_files_per_trigger=50)
    from medlake.operators.history import scd2_merge

    want = scd2_merge(read_input(spark, tables, "patient_history"), latest_batch(bronze(pages, PATIENT), PATIENT), PATIENT, day)
    json_cols = [PATIENT.history_columns.index("raw_json")]
    assert rows_of(final.collect(), json_cols) == rows_of(want.history.collect(), json_cols)
    assert lake.read_log("merge_stats", MERGE_STATS_SCHEMA).count() >= 1


def test_read_page_files_keeps_file_text(spark, scratch_dir):
    import os

    from tests.fixtures import golden_body

    body = golden_body()
    for rel in ("raw/Patient/2026-04-18/page_1.json", "raw/Patient/2026-04-18/page_2.json", "raw/Condition/2026-04-19/page_1.json"):
        os.makedirs(os.path.dirname(f"{scratch_dir}/{rel}"), exist_ok=True)
        with open(f"{scratch_dir}/{rel}", "w", encoding="utf-8") as handle:
            handle.write(body)
    with open(f"{scratch_dir}/raw/Patient/2026-04-18/page_3.json.tmp", "w", encoding="utf-8") as handle:
        handle.write("{")
    got = raw_zone.read_page_files(spark, f"{scratch_dir}/raw").collect()
    assert sorted((r.file_path, r.resource_type, r.ingestion_date, r.page_number) for r in got) == [
        ("raw/Condition/2026-04-19/page_1.json", "Condition", "2026-04-19", 1),
        ("raw/Patient/2026-04-18/page_1.json", "Patient", "2026-04-18", 1),
        ("raw/Patient/2026-04-18/page_2.json", "Patient", "2026-04-18", 2),
    ]
    assert all(r.body == body for r in got)
    assert bronze(raw_zone.read_page_files(spark, f"{scratch_dir}/raw"), PATIENT).count() == 6


def test_hourly_stream_sees_every_json_file_on_odd_rows(spark, data_dir):
    from medlake.functions import parse_clinical_time
    from medlake.plans import workflows
    from medlake.sources.pages import entry_headers

    tables = f"{data_dir}/odd"
    got = workflows.stream_entry_counts_hourly(spark, tables)
    want = (
        entry_headers(read_input(spark, tables, "fhir_pages"))
        .where(F.col("resource_json").isNotNull())
        .groupBy("entry_type", F.date_trunc("hour", parse_clinical_time("last_updated_text")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_stream_silver_in_small_batches_keeps_latest_open_versions(spark, data_dir, scratch_dir):
    from medlake.operators.history import scd2_merge

    tables = f"{data_dir}/sf0.001"
    pages = read_input(spark, tables, "fhir_pages")
    zone = f"{scratch_dir}/raw"
    raw_zone.land_pages(pages, zone)
    lake = Lakehouse(spark, f"{scratch_dir}/lake", "medlake_stream_small_batches")
    seed_history(lake, tables, PATIENT)
    day = dt.date(2026, 4, 20)
    final = streams.stream_silver(spark, zone, lake, PATIENT, day, max_files_per_trigger=2)
    want = scd2_merge(read_input(spark, tables, "patient_history"), latest_batch(bronze(pages, PATIENT), PATIENT), PATIENT, day)
    # Intermediate pages may open and close versions in between, so compare what is open at the end.
    cols = ["id", *PATIENT.tracked, "record_hash"]
    got_open = final.where("is_current").select(*cols).distinct().collect()
    want_open = want.history.where("is_current").select(*cols).distinct().collect()
    assert rows_of(got_open) == rows_of(want_open)


def test_stream_jobs_match_batch_definitions_on_odd_rows(spark, data_dir):
    from medlake.plans import workflows

    tables = f"{data_dir}/odd"
    pages = read_input(spark, tables, "fhir_pages")
    rows = bronze(pages, OBSERVATION)
    json_cols = [OBSERVATION.bronze_columns.index("raw_json")]
    streamed = workflows.stream_bronze_observation(spark, tables)
    assert rows_of(streamed.collect(), json_cols) == rows_of(rows.collect(), json_cols)
    v = F.col("value_quantity").try_cast("double")
    want = rows.where(F.col("value_quantity").isNotNull()).groupBy("code_code", "value_unit").agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.count_distinct("subject_reference").alias("unique_patients"),
        F.avg(v).alias("avg_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
    assert rows_of(workflows.streaming_observation_summary(spark, tables).collect()) == rows_of(want.collect())


def test_streaming_summary_restart_counts_each_file_once(spark, data_dir, scratch_dir):
    pages = read_input(spark, f"{data_dir}/sf0.001", "fhir_pages")
    zone, out = f"{scratch_dir}/raw", f"{scratch_dir}/summary"
    raw_zone.land_pages(pages.where(F.col("ingestion_date") <= "2026-04-14"), zone)
    streams.streaming_observation_summary(spark, zone, out, max_files_per_trigger=2).collect()
    raw_zone.land_pages(pages.where(F.col("ingestion_date") > "2026-04-14"), zone)
    got = streams.streaming_observation_summary(spark, zone, out, max_files_per_trigger=2)
    rows = bronze(pages, OBSERVATION).where(F.col("value_quantity").isNotNull())
    want = rows.groupBy("code_code", "value_unit").agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.count_distinct("subject_reference").alias("unique_patients"),
    )
    assert rows_of(got.select("code_code", "value_unit", "observation_count", "unique_patients").collect()) == rows_of(
        want.collect()
    )


def test_pages_landed_again_count_once_with_their_new_content(spark, data_dir, scratch_dir):
    pages = read_input(spark, f"{data_dir}/sf0.001", "fhir_pages").where("page_number is not null")
    zone, out = f"{scratch_dir}/raw", f"{scratch_dir}/stream"
    raw_zone.land_pages(pages, zone)
    first = streams.stream_bronze(spark, zone, out, OBSERVATION)
    before = rows_of(first.collect())
    raw_zone.land_pages(pages, zone)
    assert rows_of(streams.stream_bronze(spark, zone, out, OBSERVATION).collect()) == before
    emptied = pages.withColumn("body", F.when(F.col("page_number") == 1, "{}").otherwise(F.col("body")))
    raw_zone.land_pages(emptied, zone)
    final = streams.stream_bronze(spark, zone, out, OBSERVATION)
    assert rows_of(final.collect()) == rows_of(bronze(emptied, OBSERVATION).collect()) != before
