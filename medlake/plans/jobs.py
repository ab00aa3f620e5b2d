"""Runnable jobs: each takes a session and the folder holding the landed and stored tables, and returns the
result as a DataFrame.

Inputs are ``fhir_pages`` (landed search pages) and ``patient_history``, ``encounter_history``,
``observation_history`` and ``condition_history`` (stored type-2 histories). Jobs that write layers do so in a
fresh run folder under the session's shared work folder (``spark.checkpoint.dir``); the input folder is only
read. Dates that make results repeatable (``AS_OF``, ``EFFECTIVE_DATE``) are module constants and arguments.
"""

from __future__ import annotations

import datetime as dt
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators import accounting, analytics, cleansing, history, landing, matching, quality, reports, validation
from medlake.operators.flatten import bronze, observation_quantities as quantities
from medlake.plans.layers import (
    MERGE_STATS_SCHEMA,
    REJECTS_SCHEMA,
    first_history,
    load_bronze,
    merge_into_history,
    open_lakehouse,
    seed_history,
    silver_table,
)
from medlake.plans.session import use_utc
from medlake.sources import pages as page_source
from medlake.sources.tables import Lakehouse, read_input, read_or_empty
from medlake.specs import BY_TYPE, CLINICAL, CONDITION, ENCOUNTER, ENTITIES, OBSERVATION, PATIENT, EntitySpec

AS_OF = dt.date(2026, 4, 20)
EFFECTIVE_DATE = dt.date(2026, 4, 20)
MEASURED_FROM = dt.date(2026, 4, 10)
POINT_IN_TIME = dt.date(2026, 1, 1)
DIFF_FROM, DIFF_TO = dt.date(2025, 12, 1), dt.date(2026, 3, 1)
CHANGED_SINCE = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
# Patient ids shown by version_history.
HISTORY_IDS = ["900000042", "1000000001", "1000000002"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_input(spark, tables_dir, "fhir_pages")


def _history(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    use_utc(spark)
    return read_input(spark, tables_dir, spec.history_table)


def run_lakehouse(spark: SparkSession, job: str) -> Lakehouse:
    """A fresh run folder (and catalog database) for one job run."""
    return open_lakehouse(spark, job)


# ---- histories: audits and time travel -------------------------------------------------------------------------


def version_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history: distinct ids, rows, current and historical versions."""
    return _union([history.version_audit(_history(spark, tables_dir, s), s.resource_type) for s in ENTITIES])


def multi_version_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored in more than one row of each history, with row and open-row counts."""
    return _union([history.multi_version_keys(_history(spark, tables_dir, s), s.resource_type) for s in ENTITIES])


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored versions of the chosen patient ids in time order, marked current or historical."""
    return history.version_history(_history(spark, tables_dir, PATIENT), PATIENT, HISTORY_IDS)


def current_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open Patient versions as a snapshot for downstream reports (repeats kept)."""
    cols = ["id", "resource_type", *[f.name for f in PATIENT.entity_fields], "record_hash", "valid_from"]
    return history.current(_history(spark, tables_dir, PATIENT)).select(*cols)


def history_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose version history breaks type-2 rules, one row per id and issue."""
    return _union([history.history_integrity(_history(spark, tables_dir, s), s.resource_type) for s in ENTITIES])


def point_in_time_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Patient table as it stood on ``POINT_IN_TIME``, rebuilt from validity ranges."""
    rows = history.valid_on(_history(spark, tables_dir, PATIENT), POINT_IN_TIME)
    return rows.select("id", *PATIENT.tracked, "valid_from", "valid_to")


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients added, removed or changed between ``DIFF_FROM`` and ``DIFF_TO``."""
    return history.snapshot_diff(_history(spark, tables_dir, PATIENT), PATIENT, DIFF_FROM, DIFF_TO)


def attribute_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each tracked Patient attribute changed between consecutive versions."""
    return history.attribute_change_counts(_history(spark, tables_dir, PATIENT), list(PATIENT.tracked))


def stale_current_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open Patient versions whose id no landed page mentions, with days open at ``AS_OF``."""
    page_ids = bronze(_pages(spark, tables_dir), PATIENT).select("id")
    return history.stale_current_keys(_history(spark, tables_dir, PATIENT), page_ids, AS_OF)


def history_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions opened and closed per day in each history."""
    return _union([history.history_growth(_history(spark, tables_dir, s), s.resource_type) for s in ENTITIES])


def backfill_record_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its hash, computed from the tracked columns where missing."""
    return _union([history.backfill_record_hash(_history(spark, tables_dir, s), s) for s in ENTITIES])


# ---- gold reports ----------------------------------------------------------------------------------------------


def patient_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: current patients with first name and calendar-year age at ``AS_OF``."""
    return reports.patient_demographics(_history(spark, tables_dir, PATIENT), AS_OF)


def encounter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: current encounters with the referenced patient id and length in calendar days."""
    return reports.encounter_summary(_history(spark, tables_dir, ENCOUNTER))


def patient_encounter_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: per current patient, encounter count and first/last start over all encounter versions."""
    return reports.patient_encounter_facts(_history(spark, tables_dir, PATIENT), _history(spark, tables_dir, ENCOUNTER))


def observation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: per code, display and unit, count, patients and value statistics of current observations."""
    return reports.observation_summary(_history(spark, tables_dir, OBSERVATION))


def condition_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: current conditions and distinct patients per code, display and clinical status."""
    return reports.condition_analysis(_history(spark, tables_dir, CONDITION))


def patients_over_50(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current patients whose demographics age is above 50."""
    return reports.age_cohort(patient_demographics(spark, tables_dir), 50)


def top_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most common current conditions, ranked 1..10."""
    return reports.top_conditions(condition_analysis(spark, tables_dir), 10)


def ranked_observation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation summary rows with their rank by count, highest first."""
    return reports.ranked(observation_summary(spark, tables_dir), "observation_count", reports.OBSERVATION_COLUMNS)


def ranked_condition_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition analysis rows with their rank by count, highest first."""
    return reports.ranked(condition_analysis(spark, tables_dir), "condition_count", reports.CONDITION_COLUMNS)


def preview_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten demographics rows in a fixed order."""
    return reports.preview_demographics(patient_demographics(spark, tables_dir), 10)


# ---- quality ---------------------------------------------------------------------------------------------------


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULL count of every column of the four histories."""
    return _union([quality.column_null_profile(_history(spark, tables_dir, s), s.history_table) for s in ENTITIES])


def invalid_code_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current coded values outside their FHIR R4 code sets, with counts."""
    return _union(
        [
            quality.invalid_code_values(_history(spark, tables_dir, BY_TYPE[e]), e, c, allowed)
            for e, c, allowed in quality.CODE_SETS
        ]
    )


def reference_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of subject-reference forms in current clinical rows."""
    return _union([quality.reference_forms(_history(spark, tables_dir, s), s.resource_type) for s in CLINICAL])


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current clinical rows referencing a patient id that no current patient has."""
    patients = _history(spark, tables_dir, PATIENT)
    return _union(
        [quality.orphan_references(_history(spark, tables_dir, s), patients, s.resource_type) for s in CLINICAL]
    )


def resource_last_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range of ``meta.lastUpdated`` in the stored JSON of current versions, per entity."""
    return _union([quality.resource_last_updated(_history(spark, tables_dir, s), s.resource_type) for s in ENTITIES])


# ---- landed pages ----------------------------------------------------------------------------------------------


def page_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed ``*.json`` page with resource, date, page number, URL, fetch time and entry count."""
    return page_source.page_manifest(_pages(spark, tables_dir))


def rejected_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected page files, stored as a table next to bronze and returned from there."""
    lake = run_lakehouse(spark, "rejected_pages")
    rows = page_source.rejected_pages(_pages(spark, tables_dir))
    lake.overwrite_partitions("rejected_pages", rows, REJECTS_SCHEMA)
    return lake.read_partitioned("rejected_pages", REJECTS_SCHEMA).select(
        "file_path", "resource_type", "ingestion_date", "body_chars"
    )


def quarantine_invalid_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check all landed resources against FHIR R4 rules; one row per resource and issue.

    Resources with issues are stored with their JSON in the table ``quarantined_resources``, the others in
    ``accepted_resources``. Both come from one pass over the pages, which goes on past pages that can't be read.
    """
    lake = run_lakehouse(spark, "quarantine_invalid_resources")
    columns = ["file_path", "entry_index", "ingestion_date", "entry_type", "resource_id", "resource_json", "issues"]
    checked = validation.with_issues(page_source.entry_headers(_pages(spark, tables_dir))).select(*columns)
    folder = lake.path("tables", "checked_resources")
    checked.withColumn("accepted", F.size("issues") == 0).write.partitionBy("accepted").parquet(folder)
    for name, accepted in (("accepted_resources", "true"), ("quarantined_resources", "false")):
        location = f"{folder}/accepted={accepted}"
        read_or_empty(spark, location, checked.schema)
        lake.point(name, location, checked.schema)
    return lake.table("quarantined_resources").select(
        "file_path", "entry_index", "entry_type", "resource_id", F.explode("issues").alias("issue")
    )


def page_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of every parseable page, with the resource kept as JSON text."""
    return page_source.entry_headers(_pages(spark, tables_dir)).select(
        "file_path", "entry_index", "entry_type", "resource_id", "full_url", "resource_json"
    )


def entries_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per folder, date and entry type, with distinct ids, to monitor each load."""
    return landing.entries_by_type(_pages(spark, tables_dir))


def duplicate_entries_across_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources carried by more than one entry, with page and date counts."""
    return landing.duplicate_entries_across_pages(_pages(spark, tables_dir))


def late_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages fetched on an earlier UTC day than their date folder."""
    return page_source.late_pages(_pages(spark, tables_dir))


def changed_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed resources last updated at or after ``CHANGED_SINCE``, for incremental loads."""
    return landing.changed_since(_pages(spark, tables_dir), CHANGED_SINCE)


def parse_clinical_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct clinical date-time text in the landed resources and its UTC reading."""
    return landing.parse_clinical_times(_pages(spark, tables_dir))


def observation_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flattened Observation's quantity as text and as a number (zeros kept)."""
    return quantities(bronze(_pages(spark, tables_dir), OBSERVATION))


# ---- bronze, batches and silver --------------------------------------------------------------------------------


def _bronze_job(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    lake = run_lakehouse(spark, spec.bronze_table)
    return load_bronze(lake, _pages(spark, tables_dir), spec)


def bronze_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze Patient table written partitioned by ingestion date (rejects set aside) and read back."""
    return _bronze_job(spark, tables_dir, PATIENT)


def bronze_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze Encounter table written partitioned by ingestion date (rejects set aside) and read back."""
    return _bronze_job(spark, tables_dir, ENCOUNTER)


def bronze_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze Observation table written partitioned by ingestion date (rejects set aside) and read back."""
    return _bronze_job(spark, tables_dir, OBSERVATION)


def bronze_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze Condition table written partitioned by ingestion date (rejects set aside) and read back."""
    return _bronze_job(spark, tables_dir, CONDITION)


def _latest(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    return history.latest_batch(bronze(_pages(spark, tables_dir), spec), spec)


def _latest_hashes(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    return history.latest_hashes(bronze(_pages(spark, tables_dir), spec), spec)


def latest_patient_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze Patient rows reduced to the latest row per id, with the change hash."""
    return _latest(spark, tables_dir, PATIENT)


def latest_encounter_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze Encounter rows reduced to the latest row per id, with the change hash."""
    return _latest(spark, tables_dir, ENCOUNTER)


def latest_observation_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze Observation rows reduced to the latest row per id, with the change hash."""
    return _latest(spark, tables_dir, OBSERVATION)


def latest_condition_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze Condition rows reduced to the latest row per id, with the change hash."""
    return _latest(spark, tables_dir, CONDITION)


def classify_patient_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each latest Patient batch id labelled new, changed or unchanged against the open versions."""
    batch = _latest_hashes(spark, tables_dir, PATIENT)
    return history.classify_changes(batch, _history(spark, tables_dir, PATIENT), PATIENT).drop("open_since")


def _silver_job(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    lake = run_lakehouse(spark, f"silver_{spec.resource_type.lower()}")
    bronze_rows = load_bronze(lake, _pages(spark, tables_dir), spec)
    seed_history(lake, tables_dir, spec)
    result = merge_into_history(lake, spec, bronze_rows, EFFECTIVE_DATE)
    lake.append("merge_stats", result.stats, MERGE_STATS_SCHEMA)
    return result.history


def silver_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Patient history after merging the latest landed batch at ``EFFECTIVE_DATE``."""
    return _silver_job(spark, tables_dir, PATIENT)


def silver_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Encounter history after merging the latest landed batch at ``EFFECTIVE_DATE``."""
    return _silver_job(spark, tables_dir, ENCOUNTER)


def silver_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Observation history after merging the latest landed batch at ``EFFECTIVE_DATE``."""
    return _silver_job(spark, tables_dir, OBSERVATION)


def silver_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Condition history after merging the latest landed batch at ``EFFECTIVE_DATE``."""
    return _silver_job(spark, tables_dir, CONDITION)


def merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key counts of the merge of each entity's latest batch into its stored history (nothing is written)."""
    frames = []
    for spec in ENTITIES:
        classified = history.classify_changes(_latest_hashes(spark, tables_dir, spec), _history(spark, tables_dir, spec), spec)
        frames.append(history.merge_counts(classified).select(F.lit(spec.resource_type).alias("entity"), "*"))
    return _union(frames).withColumn("run_timestamp", F.current_timestamp())


def initial_load_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first Patient history from the landed pages; an existing history table is never overwritten."""
    lake = run_lakehouse(spark, "initial_load_patient")
    bronze_rows = load_bronze(lake, _pages(spark, tables_dir), PATIENT)
    result = first_history(lake, PATIENT, bronze_rows, EFFECTIVE_DATE)
    lake.append("merge_stats", result.stats, MERGE_STATS_SCHEMA)
    return result.history


def landed_top_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end slice: Condition pages -> bronze (with rejects) -> first history -> top 10 conditions."""
    lake = run_lakehouse(spark, "landed_top_conditions")
    bronze_rows = load_bronze(lake, _pages(spark, tables_dir), CONDITION)
    result = first_history(lake, CONDITION, bronze_rows, EFFECTIVE_DATE)
    return reports.top_conditions(reports.condition_analysis(result.history), 10)


# ---- clinical analytics ----------------------------------------------------------------------------------------


def patient_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current patient: encounters, observations, active conditions and latest observation time."""
    h = {s.resource_type: _history(spark, tables_dir, s) for s in ENTITIES}
    return analytics.patient_profile(h["Patient"], h["Encounter"], h["Observation"], h["Condition"])


def encounter_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current encounters and distinct patients per UTC start month and class."""
    return analytics.encounter_volume_by_month(_history(spark, tables_dir, ENCOUNTER))


def encounter_duration_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounter length in hours per class, with reversed and open-ended counts."""
    return analytics.encounter_duration_by_class(_history(spark, tables_dir, ENCOUNTER))


def observation_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and value statistics of numeric observations per code and unit."""
    return analytics.observation_daily_stats(_history(spark, tables_dir, OBSERVATION))


def condition_prevalence_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients and conditions per patient address state and condition code."""
    return analytics.condition_prevalence_by_state(_history(spark, tables_dir, PATIENT), _history(spark, tables_dir, CONDITION))


def comorbidity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients holding both active codes, for every pair of codes."""
    return analytics.comorbidity_pairs(_history(spark, tables_dir, CONDITION))


def latest_observation_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's most recent observation per code, with its value."""
    return analytics.latest_observation_per_patient(_history(spark, tables_dir, OBSERVATION))


def encounter_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current patients have each number of encounters."""
    return analytics.encounter_count_distribution(patient_encounter_facts(spark, tables_dir))


def age_gender_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current patients per ten-year age band and gender."""
    return analytics.age_gender_pyramid(patient_demographics(spark, tables_dir))


def vital_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current observations more than three standard deviations from their code-and-unit mean."""
    return analytics.vital_outliers(_history(spark, tables_dir, OBSERVATION))


def approx_unique_patients_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and an HLL++ estimate of distinct patients per observation code."""
    return analytics.approx_unique_patients_by_code(_history(spark, tables_dir, OBSERVATION))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of numeric values per code and unit."""
    return analytics.approx_value_quantiles(_history(spark, tables_dir, OBSERVATION))


def condition_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of clinical-status moves between consecutive Condition versions."""
    return analytics.status_transitions(_history(spark, tables_dir, CONDITION), "clinical_status")


def encounter_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current encounters per patient age band at the encounter's start year and class."""
    return analytics.encounter_age_bands(_history(spark, tables_dir, PATIENT), _history(spark, tables_dir, ENCOUNTER))


def encounter_readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished current encounters per class and how many were followed by another within 30 days."""
    return analytics.encounter_readmissions(_history(spark, tables_dir, ENCOUNTER), 30)


def observation_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each patient's numeric observations change from one reading to the next."""
    return analytics.observation_trends(_history(spark, tables_dir, OBSERVATION))


def condition_onset_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients by month of first onset of a condition, and their later encounters."""
    return analytics.condition_onset_cohorts(_history(spark, tables_dir, CONDITION), _history(spark, tables_dir, ENCOUNTER))


def encounter_patient_at_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current encounters with the patient's address on the day of the visit."""
    return analytics.encounter_patient_at_visit(_history(spark, tables_dir, ENCOUNTER), _history(spark, tables_dir, PATIENT))


def daily_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters and patients in care per day and encounter class."""
    return analytics.daily_census(_history(spark, tables_dir, ENCOUNTER), AS_OF)


def patient_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's encounters, observations and conditions in time order."""
    return analytics.patient_timeline(*(_history(spark, tables_dir, spec) for spec in (ENCOUNTER, OBSERVATION, CONDITION)))


def observation_encounter_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current observations with the encounter during which each was taken."""
    return analytics.observation_encounter_links(_history(spark, tables_dir, OBSERVATION), _history(spark, tables_dir, ENCOUNTER))


def deidentified_extract(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write a research extract of all current records and return it.

    Without a ``secret`` a new one is drawn and forgotten, so that no later extract can be linked to this one.
    """
    histories = {spec.resource_type: _history(spark, tables_dir, spec) for spec in ENTITIES}
    location = run_lakehouse(spark, "deidentified_extract").path("tables", "deidentified_extract")
    analytics.deidentified(histories, secret or secrets.token_hex(32), AS_OF).write.parquet(location)
    return spark.read.parquet(location)


def measurement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each patient's latest measurement per code, before and after the landed observations are merged."""
    before = analytics.latest_observation_per_patient(_history(spark, tables_dir, OBSERVATION)).withColumns(
        {"is_current": F.lit(True), "valid_from": F.lit(MEASURED_FROM), "valid_to": F.lit(None).cast("date")}
    )
    after = analytics.latest_observation_per_patient(silver_observation(spark, tables_dir))
    keys, tracked = ["subject_reference", "code_code"], ["observation_id", "value_quantity", "value_unit"]
    merged = history.merge_versions(before, after, keys, tracked, EFFECTIVE_DATE).history
    return merged.select(*after.columns, "record_hash", "is_current", "valid_from", "valid_to")


def repair_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the four stored histories into new ones; rows that were repeated are kept aside with their number."""
    lake = run_lakehouse(spark, "repair_histories")
    frames = []
    for spec in ENTITIES:
        location = lake.path("tables", silver_table(spec), "repaired")
        history.repair_versions(_history(spark, tables_dir, spec), spec).write.parquet(location)
        rows = spark.read.parquet(location)
        rows.where("copies > 1").write.parquet(lake.path("tables", f"{spec.history_table}_repeated"))
        lake.point(silver_table(spec), location, spec.history_schema)
        frames.append(
            rows.select(
                F.lit(spec.resource_type).alias("entity"), "id", "record_hash", "is_current", "valid_from", "valid_to", "closed_now"
            )
        )
    return _union(frames)


def measurement_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that came much later than the patient's usual interval for that code."""
    return analytics.measurement_gaps(_history(spark, tables_dir, OBSERVATION))


def possible_duplicate_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of current patients that may be the same person, for review."""
    return matching.possible_duplicates(_history(spark, tables_dir, PATIENT))


def reconcile_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every landed page and entry, so that the layers' row counts can be explained."""
    return accounting.load_fates(_pages(spark, tables_dir), {spec: _history(spark, tables_dir, spec) for spec in ENTITIES})


def resource_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON field that the landed resources carry, to see what bronze leaves out and what has changed."""
    return accounting.resource_fields(_pages(spark, tables_dir))


def cleanse_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write cleansed tables of all current records and list each value that was replaced."""
    lake, changes = run_lakehouse(spark, "cleanse_records"), []
    for spec in ENTITIES:
        name = f"cleansed_{spec.resource_type.lower()}"
        schema = spec.history_schema.add("changes", cleansing.CHANGES)
        lake.replace(name, cleansing.cleansed(_history(spark, tables_dir, spec), spec), schema)
        found = lake.table(name).select(F.lit(spec.resource_type).alias("entity"), "id", F.explode("changes").alias("change"))
        changes.append(found.select("entity", "id", "change.*").distinct())
    return _union(changes)
