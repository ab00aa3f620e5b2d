"""Cleansing, duplicate search, load accounting and measurement gaps against plain-Python versions and their own laws."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata
from itertools import combinations

import pytest

from medlake.operators import analytics, cleansing, matching
from medlake.plans import jobs
from medlake.sources.tables import read_input
from medlake.specs import OBSERVATION, PATIENT


def bare(name: str | None) -> str:
    marks = (c for c in unicodedata.normalize("NFD", (name or "").lower()) if unicodedata.category(c)[0] != "M")
    return "".join(marks).strip()


def near(a: str, b: str) -> bool:
    """Equal but for one character at most."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and (a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :])


def expected_pairs(rows) -> dict[tuple, list]:
    days: dict[str, set] = {}
    for r in rows:
        family = bare(r.name_family)
        try:
            valid = r.birth_date and len(r.birth_date) == 10 and dt.date.fromisoformat(r.birth_date)
        except ValueError:
            valid = False
        if r.is_current and valid and family:
            given = frozenset(bare(name) for name in r.name_given or []) - {""}
            days.setdefault(r.birth_date, set()).add((r.id, family, r.gender, given))
    found: dict[tuple, list] = {}
    for people in days.values():
        for a, b in combinations(people, 2):
            if a[0] != b[0] and near(a[1], b[1]):
                flags = found.setdefault(tuple(sorted((a[0], b[0]))), [False] * 3)
                same = (a[1] == b[1], a[2] is not None and a[2] == b[2], bool(a[3] & b[3]))
                flags[:] = [x or y for x, y in zip(flags, same)]
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_possible_duplicates_equal_a_comparison_of_all_pairs(spark, data_dir, folder):
    rows = read_input(spark, f"{data_dir}/{folder}", "patient_history").collect()
    found = jobs.possible_duplicate_patients(spark, f"{data_dir}/{folder}").collect()
    assert {(r.id_a, r.id_b): list(r[2:]) for r in found} == expected_pairs(rows)


def test_duplicates_despite_accents_padding_and_one_other_character(spark):
    """Invented people."""
    people = [
        ("1", " Müller ", ["Éva"]), ("2", "muller", ["eva", "B"]), ("3", "Mullers", None), ("4", "Mlulre", []), ("5", "語", []),
        ("6", "語言", [None]), ("7", " ", []), ("8", "語言學", []), ("2", "muller", ["eva", "B"]),
    ]
    rows = [(i, family, given, "other", "1980-02-29", True) for i, family, given in people]
    rows += [("9", "Muller", [], None, "1980-02-30", True), ("10", "Muller", [], None, "1980-02-29", False)]
    ddl = "id string, name_family string, name_given array<string>, gender string, birth_date string, is_current boolean"
    frame = spark.createDataFrame(rows, ddl)
    found = {(r.id_a, r.id_b): list(r[2:]) for r in matching.possible_duplicates(frame).collect()}
    assert found == {("1", "2"): [True, True, True], ("1", "3"): [False, True, False], ("2", "3"): [False, True, False],
                     ("5", "6"): [False, True, False], ("6", "8"): [False, True, False]}
    assert found == expected_pairs(frame.collect())


@pytest.mark.parametrize("spec", [PATIENT, OBSERVATION], ids=lambda spec: spec.resource_type)
def test_cleansing_again_changes_nothing(spark, data_dir, spec):
    history = read_input(spark, f"{data_dir}/odd", spec.history_table)
    once = cleansing.cleansed(history, spec)
    assert once.where("size(changes) > 0").count() > 0
    assert once.count() == history.where("is_current").count()
    assert cleansing.cleansed(once, spec).where("size(changes) > 0").count() == 0


def test_gaps_are_late_only_beyond_three_times_the_median(spark):
    """Readings on made-up days, over several months; the last interval of the first series is exactly three times the usual."""
    days = {"even": [0, 10, 20, 50], "late": [0, 10, 20, 30, 61, 71], "short": [0, 1, 300]}
    start = dt.datetime(2026, 1, 25, tzinfo=dt.timezone.utc)
    rows = [(code, "Patient/1", start + dt.timedelta(days=d), "1", True) for code, own in days.items() for d in own for _ in (1, 2)]
    ddl = "code_code string, subject_reference string, effective_datetime timestamp, value_quantity string, is_current boolean"
    found = analytics.measurement_gaps(spark.createDataFrame(rows, ddl)).collect()
    assert [(r.code_code, r.gap_days, r.usual_days) for r in found] == [("late", 31.0, 10.0)]
