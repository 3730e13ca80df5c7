"""Permanent keys, rows stored once and compared gold tables, against rows
written by hand and plain Python."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from snaplake.operators.history import compare_rows, consecutive_steps
from snaplake.plans import publish, snapshot_history
from snaplake.sources.tables import read_table

DAYS = [dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1), dt.date(2026, 4, 1)]
SCHEMA = "snapshot_date date, country string, year long, iso_code string, continent string, population double, co2 double"


def silver(spark, rows):
    """Made-up silver rows: (days by number, country, code, continent, co2)."""
    found = [(DAYS[d], name, 2020, code, place, 10.0, co2) for days, name, code, place, co2 in rows for d in days]
    return spark.createDataFrame(found, SCHEMA)


UNITS = [
    ([0, 1, 2, 3], "Arcadia", "ARC", "Europe", 1.0),
    ([0, 1, 3], "Borduria", "BOR", None, 2.0),
    ([0, 1], "Carpania", "CAR", "Asia", 3.0),
    ([2, 3], "Carpania (new)", "CAR", "Asia", 3.0),
    ([2], "Arcadia", "ARC", "Asia", 1.0),
    ([0, 1, 2, 3], "World", None, None, 6.0),
]


def test_keys_of_one_dimension_are_permanent(spark):
    day = dict(enumerate(DAYS)) | {None: None}
    expected = [
        (1, "ARC", "Arcadia", "Europe", 0, None), (2, "BOR", "Borduria", None, 0, 2), (3, "CAR", "Carpania", "Asia", 0, 2),
        (4, "ARC", "Arcadia", "Asia", 2, 3), (5, "CAR", "Carpania (new)", "Asia", 2, None), (6, "BOR", "Borduria", None, 3, None),
    ]
    rows = silver(spark, [*UNITS, UNITS[0]])
    got = sorted(map(tuple, snapshot_history.country_history(rows).collect()))
    assert got == [(*r[:4], day[r[4]], day[r[5]]) for r in expected]
    earlier = sorted(map(tuple, snapshot_history.country_history(rows.where("snapshot_date < '2026-03-15'")).collect()))
    assert [r[:5] for r in earlier] == [r[:5] for r in got[:5]]
    assert all(old[5] in (None, new[5]) for old, new in zip(earlier, got))
    assert snapshot_history.country_history(rows.limit(0)).count() == 0


def test_dimension_of_whole_table(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        held, days = defaultdict(set), set()
        for r in read_table(spark, folder, "changing_unit_snapshots").collect():
            days.add(r.snapshot_date)
            if r.iso_code is not None:
                held[r.iso_code, r.country, r.continent].add(r.snapshot_date)
        days, runs = sorted(days), []
        for unit, own in held.items():
            for i, day in enumerate(days):
                if day in own and (i == 0 or days[i - 1] not in own):
                    runs.append((day, unit, next((d for d in days[i:] if d not in own), None)))
        runs.sort(key=lambda r: (r[0], r[1][:2], r[1][2] is None, r[1][2] or ""))
        got = sorted(map(tuple, snapshot_history.country_dimension_history(spark, folder).collect()))
        assert got == [(n, *unit, first, last) for n, (first, unit, last) in enumerate(runs, 1)]


def test_facts_point_to_the_unit_of_their_day(spark, scratch):
    rows = silver(spark, [*UNITS, UNITS[1]])
    snapshot_history.history_star(rows.where("snapshot_date < '2026-03-15'"), scratch)
    old = {f for _, _, names in os.walk(f"{scratch}/fact_emissions") for f in names if f.endswith(".parquet")}
    dim, fact = snapshot_history.history_star(rows, scratch)
    assert old < {f for _, _, names in os.walk(f"{scratch}/fact_emissions") for f in names}
    assert fact.count() == rows.count() and fact.where("country_sk is null").count() == 4
    units = {r.country_sk: r for r in dim.collect()}
    named = Counter((r.snapshot_date, units[r.country_sk].country, units[r.country_sk].continent, r.co2) for r in fact.where("country_sk is not null").collect())
    assert named == Counter((r.snapshot_date, r.country, r.continent, r.co2) for r in rows.where("iso_code is not null").collect())
    for r in fact.where("country_sk is not null").collect():
        unit = units[r.country_sk]
        assert unit.valid_from <= r.snapshot_date and (unit.valid_to is None or unit.valid_to > r.snapshot_date)


def test_snapshots_are_rebuilt_from_rows_stored_once(spark, scratch, odd_dir):
    nan = float("nan")
    rows = silver(spark, [*UNITS, UNITS[0], ([0, 2], "World", None, None, 6.0), ([1, 2], "Dravia", "DRA", "Asia", nan)])
    written = snapshot_history.compact_snapshots(rows, f"{scratch}/made-up")
    world = sorted((r.copies, r.valid_from, r.valid_to) for r in written.where("country = 'World'").collect())
    assert world == [(1, DAYS[1], DAYS[2]), (1, DAYS[3], None), (2, DAYS[0], DAYS[1]), (2, DAYS[2], DAYS[3])]
    given = read_table(spark, odd_dir, "emission_snapshots")
    for table, history in ((rows, written), (given, snapshot_history.compact_snapshots(given, f"{scratch}/odd"))):
        assert history.count() < table.count()
        for (day,) in table.select("snapshot_date").distinct().collect():
            own = Counter(map(repr, table.where(f"snapshot_date = '{day}'").drop("snapshot_date").collect()))
            assert Counter(map(repr, snapshot_history.snapshot_rows(history, day.isoformat()).collect())) == own
    lost = written.where("country <> 'Borduria'")
    assert snapshot_history.different_rows(rows, lost) == 3


def test_changes_between_gold_snapshots(spark, scratch):
    rows = silver(spark, [
        ([0, 1, 2, 3], "Borduria", "BOR", "Europe", 2.0),
        ([1, 2, 3], "Arcadia", "ARC", "Europe", 1.0),  # takes the first key
        ([0, 1], "Carpania", "CAR", "Asia", 3.0), ([2, 3], "Carpania", "CAR", "Asia", 3.5),
        ([0, 1, 2], "World", None, None, 6.0), ([0, 1, 2, 3], "World", None, None, 6.0),
    ])
    publish.backfill_gold(rows, scratch)
    got = {(r.snapshot_date, r.table_name): (r.added, r.removed, r.changed) for r in snapshot_history.gold_changes(spark, scratch).collect()}
    dim, fact, total, top, share = publish.GOLD_TABLES
    assert got == {
        (DAYS[1], dim): (1, 0, 0), (DAYS[1], fact): (1, 0, 0), (DAYS[1], total): (0, 0, 1), (DAYS[1], top): (1, 0, 0), (DAYS[1], share): (1, 0, 0),
        (DAYS[2], dim): (0, 0, 0), (DAYS[2], fact): (0, 0, 1), (DAYS[2], total): (0, 0, 1), (DAYS[2], top): (0, 0, 1), (DAYS[2], share): (0, 0, 1),
        (DAYS[3], dim): (0, 0, 0), (DAYS[3], fact): (0, 0, 1), (DAYS[3], total): (0, 0, 1), (DAYS[3], top): (0, 0, 0), (DAYS[3], share): (0, 0, 0),
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_row_comparison_matches_plain_python(spark, seed):
    rng = random.Random(seed)
    rows = [(DAYS[rng.randrange(3)], rng.choice([None, "a", "b", "c"]), rng.choice([None, 1, 2]), rng.choice([None, 0.5, 0.5 * (1 + 1e-14)])) for _ in range(90)]
    table = spark.createDataFrame(rows, "day date, k string, n int, x double")
    expected = set()
    for old, new in zip(DAYS, DAYS[1:3]):
        for k in (None, "a", "b", "c"):
            a, b = (Counter((n, x is None) for d, key, n, x in rows if d == day and key == k) for day in (old, new))
            change = "added" if b and not a else "removed" if a and not b else "changed" if a != b else None
            expected |= {(new, old, k, change)} if change else set()
    assert set(map(tuple, compare_rows(table, consecutive_steps(table, "day"), "day", ["k"]).collect())) == expected
