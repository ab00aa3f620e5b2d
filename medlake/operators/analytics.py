"""Clinical analytics over current versions: patient profiles, volumes, durations, prevalence and outliers.

Every clinical table is aggregated per subject (or per code) before it meets another table, so the patient
that is the subject of a large share of all rows costs one pre-combined row in each join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.functions import age_years, birth_year, is_patient_reference, patient_reference, quantity_value
from medlake.operators.history import current, effective_hash
from medlake.specs import PATIENT


def _belongs_to(patients_ids: DataFrame, per_subject: DataFrame) -> DataFrame:
    return patients_ids.join(per_subject, patient_reference("patient_id") == per_subject["subject_reference"], "left")


def patient_profile(patients: DataFrame, encounters: DataFrame, observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per current patient: distinct current encounters, current observations, distinct active conditions and
    the latest observation time."""
    ids = current(patients).select(F.col("id").alias("patient_id")).distinct()
    enc = current(encounters).groupBy("subject_reference").agg(F.count_distinct("id").alias("encounters"))
    obs = current(observations).groupBy("subject_reference").agg(
        F.count(F.lit(1)).alias("observations"), F.max("effective_datetime").alias("last_observation")
    )
    cond = (
        current(conditions)
        .where(F.col("clinical_status") == "active")
        .groupBy("subject_reference")
        .agg(F.count_distinct("id").alias("active_conditions"))
    )
    out = ids
    for part in (enc, obs, cond):
        out = _belongs_to(out, part).drop("subject_reference")
    return out.select(
        "patient_id",
        F.coalesce("encounters", F.lit(0)).cast(T.LongType()).alias("encounters"),
        F.coalesce("observations", F.lit(0)).cast(T.LongType()).alias("observations"),
        F.coalesce("active_conditions", F.lit(0)).cast(T.LongType()).alias("active_conditions"),
        "last_observation",
    )


def encounter_volume_by_month(encounters: DataFrame) -> DataFrame:
    """Current encounters and distinct patients per UTC start month and class."""
    return (
        current(encounters)
        .where(F.col("period_start").isNotNull())
        .groupBy(F.trunc(F.to_date("period_start"), "month").alias("month"), "class_code")
        .agg(F.count(F.lit(1)).alias("encounters"), F.count_distinct("subject_reference").alias("patients"))
    )


def encounter_duration_by_class(encounters: DataFrame) -> DataFrame:
    """Encounter length in hours per class over valid periods, plus reversed and open-ended counts."""
    start, end = F.col("period_start"), F.col("period_end")
    valid = start.isNotNull() & end.isNotNull() & (end >= start)
    hours = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)
    return (
        current(encounters)
        .groupBy("class_code")
        .agg(
            F.count_if(valid).alias("encounters"),
            F.avg(F.when(valid, hours)).alias("avg_hours"),
            F.max(F.when(valid, hours)).alias("max_hours"),
            F.count_if(end < start).alias("reversed"),
            F.count_if(start.isNotNull() & end.isNull()).alias("open"),
        )
    )


def observation_daily_stats(observations: DataFrame) -> DataFrame:
    """Per code, unit and UTC day: count, mean, minimum and maximum of numeric values (zero included)."""
    v = quantity_value("value_quantity")
    return (
        current(observations)
        .where(F.col("effective_datetime").isNotNull() & v.isNotNull())
        .groupBy("code_code", "value_unit", F.to_date("effective_datetime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.avg(v).alias("avg_value"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
        )
    )


def condition_prevalence_by_state(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Distinct patients and conditions per patient address state and condition code.

    Both results are distinct counts, so both sides are reduced to distinct keys before the join: the pairing
    multiplicity of repeated rows cannot change them.
    """
    people = current(patients).select(F.col("id").alias("patient_id"), "address_state").distinct()
    conds = current(conditions).select("subject_reference", "code_code", F.col("id").alias("condition_id")).distinct()
    pairs = conds.join(people, conds["subject_reference"] == patient_reference(people["patient_id"]))
    return pairs.groupBy("address_state", "code_code").agg(
        F.count_distinct("patient_id").alias("patients"), F.count_distinct("condition_id").alias("conditions")
    )


def comorbidity_pairs(conditions: DataFrame) -> DataFrame:
    """Subjects holding both active codes, for every pair ``code_a < code_b``.

    Each subject's active codes are reduced to distinct (subject, code) first, so a subject contributes one pair
    per distinct code pair it holds, bounded by the code vocabulary, however many rows it has.
    """
    active = (
        current(conditions)
        .where(
            (F.col("clinical_status") == "active")
            & F.col("code_code").isNotNull()
            & F.col("subject_reference").startswith("Patient/")
            & (F.length("subject_reference") > 8)
        )
        .select("subject_reference", "code_code")
        .distinct()
    )
    a = active.select("subject_reference", F.col("code_code").alias("code_a"))
    b = active.select("subject_reference", F.col("code_code").alias("code_b"))
    return (
        a.join(b, "subject_reference")
        .where(F.col("code_a") < F.col("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("patients"))
    )


def latest_observation_per_patient(observations: DataFrame) -> DataFrame:
    """Each subject's most recent observation per code, as a map-side-combined max.

    Ties go to the greatest id; open versions of one id tie no more once ingestion date, fetch time and value decide.
    """
    best = (
        current(observations)
        .where(
            F.col("subject_reference").isNotNull()
            & F.col("code_code").isNotNull()
            & F.col("effective_datetime").isNotNull()
        )
        .groupBy("subject_reference", "code_code")
        .agg(F.max(F.struct("effective_datetime", "id", "ingestion_date", "extraction_timestamp", "value_quantity", "value_unit")).alias("_b"))
    )
    return best.select(
        "subject_reference",
        "code_code",
        F.col("_b.id").alias("observation_id"),
        F.col("_b.effective_datetime").alias("effective_datetime"),
        F.col("_b.value_quantity").alias("value_quantity"),
        F.col("_b.value_unit").alias("value_unit"),
    )


def encounter_count_distribution(facts: DataFrame) -> DataFrame:
    """How many patient-fact rows have each encounter count (zero included)."""
    return facts.groupBy("total_encounters").agg(F.count(F.lit(1)).alias("patients"))


def age_band(age: str = "age") -> Column:
    """Ten-year band of an age column (see age_band_of)."""
    return age_band_of(F.col(age))


def age_band_of(a: Column) -> Column:
    """'0-9' ... '80-89', '90+', 'negative' below 0 and 'unknown' for NULL."""
    decade = (F.floor(a / 10) * 10).cast(T.IntegerType())
    return (
        F.when(a.isNull(), "unknown")
        .when(a < 0, "negative")
        .when(a >= 90, "90+")
        .otherwise(F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string")))
    )


def age_gender_pyramid(demographics: DataFrame) -> DataFrame:
    """Patients per ten-year age band and gender as stored."""
    return demographics.groupBy(age_band().alias("age_band"), "gender").agg(F.count(F.lit(1)).alias("patients"))


def vital_outliers(observations: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Numeric current observations more than ``threshold`` population standard deviations from their
    code-and-unit mean.

    Group statistics come from a map-side-combined aggregate (one row per code and unit) and join back on a
    null-safe key; Spark broadcasts that small side when its measured size allows.
    """
    rows = current(observations).select("id", "code_code", "value_unit", quantity_value("value_quantity").alias("value"))
    numeric = rows.where(F.col("value").isNotNull())
    stats = numeric.groupBy("code_code", "value_unit").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd")
    ).where(F.col("_sd") > 0)
    s = stats.alias("s")
    n = numeric.alias("n")
    cond = F.col("n.code_code").eqNullSafe(F.col("s.code_code")) & F.col("n.value_unit").eqNullSafe(F.col("s.value_unit"))
    joined = n.join(s, cond)
    z = (F.col("n.value") - F.col("s._mean")) / F.col("s._sd")
    return joined.where(F.abs(F.col("n.value") - F.col("s._mean")) > threshold * F.col("s._sd")).select(
        F.col("n.id").alias("id"),
        F.col("n.code_code").alias("code_code"),
        F.col("n.value_unit").alias("value_unit"),
        F.col("n.value").alias("value"),
        z.alias("z"),
    )


def approx_unique_patients_by_code(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct subjects per observation code."""
    return (
        current(observations)
        .groupBy("code_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("subject_reference", rsd).alias("est_patients"),
        )
    )


def approx_value_quantiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of numeric values per code and unit (rank error about n/accuracy)."""
    v = quantity_value("value_quantity")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (
        current(observations)
        .where(v.isNotNull())
        .groupBy("code_code", "value_unit")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "code_code",
            "value_unit",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def status_transitions(history: DataFrame, column: str) -> DataFrame:
    """How a coded column moves between consecutive stored versions (same id, ``s.valid_from = r.valid_to``).

    One row per (from, to) value pair with a count of transitions, NULL being a value. Versions are first
    reduced to counts per (id, day, value) on each side, so the join pairs distinct values, never raw rows. A
    version of zero length starts on the day it ends; it is no transition from itself, so those pairs are taken off.
    """
    ends = (
        history.where(F.col("valid_to").isNotNull())
        .groupBy("id", F.col("valid_to").alias("day"), F.col(column).alias("from_value"))
        .agg(F.count(F.lit(1)).alias("r"))
    )
    starts = history.groupBy("id", F.col("valid_from").alias("day"), F.col(column).alias("to_value")).agg(
        F.count(F.lit(1)).alias("s")
    )
    itself = (
        history.where(F.col("valid_to") == F.col("valid_from"))
        .groupBy(*history.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col(column).alias("from_value"), F.col(column).alias("to_value"), (-F.col("n") * F.col("n")).alias("pairs"))
    )
    pairs = ends.join(starts, ["id", "day"]).select("from_value", "to_value", (F.col("r") * F.col("s")).alias("pairs"))
    return (
        pairs.unionByName(itself)
        .groupBy("from_value", "to_value")
        .agg(F.sum("pairs").cast(T.LongType()).alias("transitions"))
        .where(F.col("transitions") > 0)
    )


def encounter_age_bands(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Current encounters by the patient's age band in the encounter's start year and by encounter class.

    Age is the start year minus the birth year (valid YYYY[-MM[-DD]] birth dates only); encounters whose patient
    is unknown, has several current versions with different birth years, or has no usable birth date fall in
    'unknown'. Encounters are pre-aggregated per (subject, year, class) before meeting patients.
    """
    people = (
        current(patients)
        .select(patient_reference("id").alias("subject_reference"), birth_year("birth_date").alias("birth_year"))
        .groupBy("subject_reference")
        .agg(F.min("birth_year").alias("lo"), F.max("birth_year").alias("hi"))
        .select("subject_reference", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("birth_year"))
    )
    visits = (
        current(encounters)
        .where(F.col("period_start").isNotNull())
        .groupBy("subject_reference", F.year("period_start").alias("year"), "class_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = visits.join(people, "subject_reference", "left")
    age = (F.col("year") - F.col("birth_year")).cast(T.IntegerType())
    return joined.groupBy(age_band_of(age).alias("age_band"), "class_code").agg(
        F.sum("n").cast(T.LongType()).alias("encounters")
    )


def encounter_readmissions(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Per encounter class: finished encounters and how many were followed by a readmission.

    Finished encounters are distinct current encounters with status 'finished', a 'Patient/...' subject, an end,
    and no end before their start. One is readmitted when the same subject has a current encounter starting
    after its end and at most ``days`` days later (its own start is never after its end, so it cannot count).

    This is a range join done with day buckets: starts are reduced to one row per (subject, UTC day) holding the
    earliest and latest start, and each finished encounter probes the ``days + 1`` days its window touches. A
    day holds a qualifying start exactly when its latest start is after the end and its earliest start is within
    the limit. No subject's encounters are paired with each other, so a busy subject is no hot spot.
    """
    cur = current(encounters).where(
        F.col("subject_reference").startswith("Patient/") & (F.length("subject_reference") > 8)
    )
    starts = (
        cur.where(F.col("period_start").isNotNull())
        .groupBy("subject_reference", F.to_date("period_start").alias("day"))
        .agg(F.min("period_start").alias("first_start"), F.max("period_start").alias("last_start"))
    )
    finished = (
        cur.where(
            (F.col("status") == "finished")
            & F.col("period_end").isNotNull()
            & (F.col("period_start").isNull() | (F.col("period_end") >= F.col("period_start")))
        )
        .select("id", "class_code", "subject_reference", "period_end")
        .distinct()
        .withColumn("_limit", F.col("period_end") + F.make_interval(days=F.lit(days)))
    )
    # A patient has at most one row per day, however many encounters, so that the window over them stays small.
    finished = finished.withColumn("day", F.to_date("period_end"))
    ends = finished.select("subject_reference", "day").distinct()
    later = Window.partitionBy("subject_reference").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    every_day = ends.join(starts, ["subject_reference", "day"], "full").withColumn("next_start", F.min("first_start").over(later))
    same_day = (F.col("last_start") > F.col("period_end")) & (F.col("first_start") <= F.col("_limit"))
    hit = F.coalesce(same_day, F.lit(False)) | (F.col("next_start") <= F.col("_limit"))
    flagged = finished.join(every_day, ["subject_reference", "day"]).withColumn("_re", F.coalesce(hit, F.lit(False)))
    return flagged.groupBy("class_code").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count_if("_re").alias("readmitted"),
        (F.count_if("_re") / F.count(F.lit(1))).alias("rate"),
    )


#: Encounter statuses under which a patient is or was in care.
IN_CARE = ["arrived", "triaged", "in-progress", "onleave", "finished"]


def observation_trends(observations: DataFrame) -> DataFrame:
    """Change between consecutive numeric readings of one patient, code and unit.

    Rows with the same id and time are one reading, of which the one fetched last counts.
    """
    series = ["subject_reference", "code_code", "value_unit"]
    last = F.max(F.struct("ingestion_date", "extraction_timestamp", "value"))["value"]
    readings = (
        current(observations)
        .withColumn("value", quantity_value("value_quantity"))
        .dropna(subset=["subject_reference", "code_code", "effective_datetime", "value"])
        .groupBy(*series, F.col("id").alias("observation_id"), "effective_datetime")
        .agg(last.alias("value"))
    )
    order = Window.partitionBy(*series).orderBy("effective_datetime", "observation_id")
    return (
        readings.withColumn("previous_datetime", F.lag("effective_datetime").over(order))
        .withColumn("previous_value", F.lag("value").over(order))
        .where(F.col("previous_datetime").isNotNull())
        .withColumn("change", F.col("value") - F.col("previous_value"))
    )


def measurement_gaps(observations: DataFrame, times: int = 3) -> DataFrame:
    """Readings that came more than ``times`` a patient's usual interval for that code after the one before.

    Readings are chained within months, and months by their last readings, so that a long series isn't one task's work. The
    usual interval is the exact median, found among the distinct intervals of a series. Those are few: they add up to less
    than its whole span.
    """
    series = ["subject_reference", "code_code"]
    readings = (
        current(observations)
        .dropna(subset=[*series, "effective_datetime", "value_quantity"])
        .select(*series, F.trunc("effective_datetime", "MM").alias("month"), F.unix_micros("effective_datetime").alias("time"))
        .distinct()
    )
    months = readings.groupBy(*series, "month").agg(F.max("time").alias("last"))
    before = months.select(*series, "month", F.lag("last").over(Window.partitionBy(*series).orderBy("month")).alias("earlier"))
    within = F.lag("time").over(Window.partitionBy(*series, "month").orderBy("time"))
    gaps = (
        readings.withColumn("previous", within)
        .join(before, [*series, "month"])
        .withColumn("previous", F.coalesce("previous", "earlier"))
        .where("previous IS NOT NULL")
        .select(*series, "time", "previous", (F.col("time") - F.col("previous")).alias("gap"))
    )
    whole = Window.partitionBy(*series)
    upto = whole.orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)
    ranked = gaps.groupBy(*series, "gap").agg(F.count(F.lit(1)).alias("n")).select(
        *series, "gap", F.sum("n").over(upto).alias("rank"), F.sum("n").over(whole).alias("all")
    )
    middle = lambda twice: F.min(F.when(2 * F.col("rank") >= F.col("all") + twice, F.col("gap")))
    usual = ranked.groupBy(*series).agg((middle(0) + middle(1)).alias("two_usual"))
    day = 86_400_000_000
    return (
        gaps.join(usual, series)
        .where(2 * F.col("gap") > times * F.col("two_usual"))
        .select(
            *series, F.timestamp_micros("time").alias("effective_datetime"), F.timestamp_micros("previous").alias("previous_datetime"),
            (F.col("gap") / day).alias("gap_days"), (F.col("two_usual") / (2 * day)).alias("usual_days"),
        )
    )


def condition_onset_cohorts(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Patients by the month in which they first had a condition, with their encounters after that."""
    onsets = (
        current(conditions)
        .where(is_patient_reference("subject_reference") & F.col("code_code").isNotNull())
        .groupBy("subject_reference", "code_code")
        .agg(F.min("onset_datetime").alias("onset"))
        .where(F.col("onset").isNotNull())
    )
    starts = (  # an encounter is later than an onset if its last start is
        current(encounters)
        .groupBy("subject_reference", "id")
        .agg(F.max("period_start").alias("start"))
        .groupBy("subject_reference", "start")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    later = (
        onsets.join(starts, "subject_reference")
        .where(F.col("start") > F.col("onset"))
        .groupBy("subject_reference", "code_code")
        .agg(F.sum("n").alias("later"))
    )
    return (
        onsets.join(later, ["subject_reference", "code_code"], "left")
        .groupBy("code_code", F.trunc("onset", "MM").alias("onset_month"))
        .agg(
            F.count(F.lit(1)).alias("patients"),
            F.count("later").alias("patients_with_later"),
            F.coalesce(F.sum("later"), F.lit(0)).cast(T.LongType()).alias("later_encounters"),
        )
    )


def encounter_patient_at_visit(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Each current encounter with the patient's address as it was stored on the day of the visit.

    Versions are looked up once per patient and day, however many encounters share them.
    """
    visits = current(encounters).select(
        F.col("id").alias("encounter_id"),
        F.when(F.startswith("subject_reference", F.lit("Patient/")), F.substring("subject_reference", 9, 1 << 30)).alias("patient_id"),
        F.to_date("period_start").alias("visit_day"),
    )
    versions = patients.select(
        F.col("id").alias("patient_id"), "valid_from", "valid_to", "extraction_timestamp",
        effective_hash(PATIENT).alias("hash"), "address_city", "address_state",
    )
    valid = (F.col("valid_from") <= F.col("visit_day")) & (F.col("valid_to").isNull() | (F.col("visit_day") < F.col("valid_to")))
    stored = (
        visits.select("patient_id", "visit_day").distinct().join(versions, "patient_id").where(valid)
        .groupBy("patient_id", "visit_day")
        .agg(F.max(F.struct("valid_from", "extraction_timestamp", "hash", "address_city", "address_state")).alias("v"))
    )
    return visits.join(stored, ["patient_id", "visit_day"], "left").select(
        "encounter_id", "patient_id", "visit_day", "v.address_city", "v.address_state", F.col("v.valid_from").alias("version_from")
    )


def daily_census(encounters: DataFrame, as_of: dt.date) -> DataFrame:
    """Encounters and patients in care on each day; an encounter without an end is in care until ``as_of``."""
    end = F.coalesce(F.to_date("period_end"), F.when(F.col("status") != "finished", F.lit(as_of)))
    stays = (
        current(encounters)
        .where(F.col("status").isin(IN_CARE) & (F.col("period_end").isNull() | (F.col("period_end") >= F.col("period_start"))))
        .select("id", "subject_reference", "class_code", F.to_date("period_start").alias("first"), end.alias("last"))
        .where(F.col("first") <= F.col("last"))
        .distinct()
    )
    return (
        stays.select("id", "subject_reference", "class_code", F.explode(F.sequence("first", "last")).alias("day"))
        .groupBy("day", "class_code")
        .agg(F.count_distinct("id").alias("encounters"), F.count_distinct("subject_reference").alias("patients"))
    )


def patient_timeline(encounters: DataFrame, observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Every patient's events in one numbered sequence.

    Events are numbered within a month and then moved up by the months before, so that the patient with the most
    events is not one task's work.
    """
    parts = [
        current(rows)
        .where(is_patient_reference("subject_reference"))
        .select(
            F.substring("subject_reference", 9, 1 << 30).alias("patient_id"), F.col(time).alias("event_time"),
            F.lit(entity).alias("entity"), "id", F.col(code).alias("code"),
        )
        for rows, entity, time, code in (
            (encounters, "Encounter", "period_start", "class_code"),
            (observations, "Observation", "effective_datetime", "code_code"),
            (conditions, "Condition", "onset_datetime", "code_code"),
        )
    ]
    month = F.coalesce(F.trunc("event_time", "MM"), F.lit(dt.date(9999, 12, 31))).alias("month")
    events = parts[0].union(parts[1]).union(parts[2]).distinct().select("*", month)
    earlier = Window.partitionBy("patient_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = events.groupBy("patient_id", "month").agg(F.count(F.lit(1)).alias("n"))
    before = months.select("patient_id", "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("patient_id", "month").orderBy(
        F.asc_nulls_last("event_time"), "entity", F.asc_nulls_last("id"), F.asc_nulls_last("code")
    )
    return (
        events.withColumn("n", F.row_number().over(order))
        .join(before, ["patient_id", "month"])
        .select("patient_id", (F.col("n") + F.col("before")).alias("position"), "event_time", "entity", "id", "code")
    )


def observation_encounter_links(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each current observation with the encounter of its patient during which it was taken.

    Of several such encounters the one that began last counts, then the greatest id. One in progress has no end yet.
    A patient's stays and observations are read once in order of time, so no pairs of them are formed.
    """
    far = F.when(F.col("status") == "in-progress", F.lit("9999-12-31 00:00:00").cast("timestamp"))
    stays = (
        current(encounters)
        .select("subject_reference", F.col("period_start").alias("at"), F.coalesce("period_end", far).alias("until"), "id")
        .where(F.col("subject_reference").isNotNull() & (F.col("at") <= F.col("until")))
    )
    taken = current(observations).select("subject_reference", F.col("effective_datetime").alias("at"), F.lit(None).cast("timestamp"), "id")
    dated = F.col("subject_reference").isNotNull() & F.col("at").isNotNull()
    events = stays.union(taken.where(dated)).repartition("subject_reference")
    found = events.sortWithinPartitions("subject_reference", "at", F.col("until").isNull(), "id").mapInArrow(
        _latest_stays, "id string, subject_reference string, at timestamp, encounter_id string"
    )
    rest = taken.where(~dated).select("id", "subject_reference", "at", F.lit(None).cast("string"))
    return found.union(rest).toDF("observation_id", "subject_reference", "effective_datetime", "encounter_id")


def _latest_stays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last stay to begin of those that contain each observation, from both in order of patient and time.

    ``open_stays`` has the stays that can still be an answer, each with an earlier end than the one before it.
    """
    patient, open_stays = None, []
    for batch in batches:
        subjects, ids = batch.column(0).to_pylist(), batch.column(3).to_pylist()
        times, ends = (batch.column(i).cast(pa.int64()).to_pylist() for i in (1, 2))
        rows, answers = [], []
        for row, (subject, at, until, own) in enumerate(zip(subjects, times, ends, ids, strict=True)):
            if subject != patient:
                patient, open_stays = subject, []
            last = at if until is None else until + 1  # what ends before this can't be an answer any more
            while open_stays and open_stays[-1][0] < last:
                open_stays.pop()
            if until is None:
                rows.append(row)
                answers.append(open_stays[-1][1] if open_stays else None)
            else:
                open_stays.append((until, own))
        kept = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [kept.column(3), kept.column(0), kept.column(1), pa.array(answers, pa.string())],
            names=["id", "subject_reference", "at", "encounter_id"],
        )


def deidentified(histories: dict[str, DataFrame], secret: str, as_of: dt.date) -> DataFrame:
    """Current records of all entities without names, ids, places below state or dates finer than a year.

    ``patient_key`` is a keyed hash: equal patients have equal keys, which can't be worked out without ``secret``. Ages
    over 89 are given as 90.
    """
    # The inner digest has a fixed length, so the outer one can't be extended to another patient's.
    key = lambda patient: F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), patient), 256)), 256)
    subject = F.when(F.startswith("subject_reference", F.lit("Patient/")), F.substr("subject_reference", F.lit(9)))
    none = lambda kind: F.lit(None).cast(kind)
    age = age_years("birth_date", as_of)
    own = {
        "Patient": (
            key(F.col("id")), F.col("gender"), F.when(age > 89, 90).otherwise(age), F.col("address_state"),
            none("string"), none("int"), none("double"),
        )
    }
    coded = {
        "Encounter": ("class_code", "period_start", none("double")),
        "Observation": ("code_code", "effective_datetime", quantity_value("value_quantity")),
        "Condition": ("code_code", "onset_datetime", none("double")),
    }
    for entity, (code, moment, value) in coded.items():
        own[entity] = (key(subject), none("string"), none("int"), none("string"), F.col(code), F.year(moment), value)
    names = ("patient_key", "gender", "age", "address_state", "code", "year", "value")
    parts = [
        current(histories[entity]).select(F.lit(entity).alias("entity"), *(c.alias(n) for c, n in zip(columns, names, strict=True)))
        for entity, columns in own.items()
    ]
    return reduce(DataFrame.unionByName, parts)
