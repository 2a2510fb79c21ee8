"""Place dashboard, vehicle needs and column profile against direct calculations."""

from __future__ import annotations

import pytest

from tests.duck import assert_same_rows
from tripsense.operators.fleet import vehicle_needs
from tripsense.operators.profile import table_profile


def test_vehicle_needs_of_a_few_trips(spark):
    trips = spark.createDataFrame([
        ("01-01-2026 08:00", "01-01-2026 09:00", "A", "B"),
        ("01-01-2026 09:00", "01-02-2026 01:00", "B", "A"),  # takes the vehicle that arrives at this moment
        ("01-01-2026 10:00", "01-01-2026 11:00", "A", "A"),
        ("01-02-2026 00:30", "01-02-2026 02:00", "A", "C"),
        ("01-02-2026 03:00", "01-02-2026 02:00", "A", "C"),  # ends before it starts
        ("01-02-2026 03:00", None, "A", "C"),
    ], "start_text string, end_text string, origin string, destination string")
    got = {r.place: (r.n_departures, r.n_arrivals, r.n_needed, r.empty_at and str(r.empty_at), r.n_final)
           for r in vehicle_needs(trips).collect()}
    assert got == {"A": (3, 2, 2, "2026-01-01 10:00:00", 1), "B": (1, 1, 0, None, 0), "C": (0, 1, 0, None, 1)}
    assert vehicle_needs(trips.limit(0)).count() == 0


def test_profile_of_odd_values_and_of_an_empty_table(spark):
    rows = spark.createDataFrame([(0.0, ""), (-0.0, None), (float("nan"), "\U0001f600a"), (float("nan"), None), (None, "A")],
                                 "x double, `a name` string")
    assert_same_rows(table_profile(rows, "t"), [
        ("t", 1, "x", "double", 5, 1, 2, 2, None), ("t", 2, "a name", "string", 5, 2, 3, 1, 2)])
    assert_same_rows(table_profile(rows.limit(0), "t"), [
        ("t", 1, "x", "double", 0, 0, 0, 0, None), ("t", 2, "a name", "string", 0, 0, 0, 0, None)])
