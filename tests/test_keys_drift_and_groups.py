"""Candidate keys, drift of values, anonymous groups and event sessions."""

import datetime as dt
import itertools
import math
import random

import pytest

from lakekit.operators import anonymity, drift, keys
from lakekit.plans import governance_jobs, quality_jobs, session_jobs
from lakekit.sources.tables import read_table
from lakekit.streaming import sessions
from tests.compare import assert_same_rows


def brute_force_keys(rows, columns):
    """Try every set of columns, smallest first."""
    rows, found = set(rows), []
    for size in range(1, len(columns) + 1):
        for chosen in itertools.combinations(range(len(columns)), size):
            if any(set(f) <= set(chosen) for f in found):
                continue
            if len({tuple(r[i] for i in chosen) for r in rows}) == len(rows):
                found.append(chosen)
    return sorted([columns[i] for i in f] for f in found) if rows else []


@pytest.mark.parametrize("seed,count", [(1, 40), (2, 12), (3, 1), (4, 0)])
def test_candidate_keys_equal_trying_every_set(spark, seed, count):
    draw = random.Random(seed)
    rows = [(draw.choice(["a", "A", " a", None, ""]), draw.randint(0, 5), draw.choice([0.5, None, 2.0]), draw.randint(0, 9), draw.choice("xy"))
            for _ in range(count)]
    rows += rows[:3]
    table = spark.createDataFrame(rows, "t string, i int, d double, j int, `s p` string")
    assert keys.candidate_keys(table) == brute_force_keys(rows, table.columns)


def test_equal_nans_and_zeros_are_no_key(spark):
    rows = [(math.nan, 1), (math.nan, 2), (0.0, 1), (-0.0, 2)]
    assert keys.candidate_keys(spark.createDataFrame(rows, "x double, y int")) == [["x", "y"]]


def test_keys_are_checked_by_hashes_that_tell_null_places_apart(spark):
    rows = spark.createDataFrame([(0, None, "x", 1), (1, "x", None, 1), (2, "y", "y", 1), (3, "y", "z", 1)],
                                 f"{keys.ROW} long, a string, b string, c int")
    columns, sets = ["a", "b", "c"], [frozenset("a"), frozenset("ab"), frozenset("c")]
    by_hash, by_value = (keys._differences(rows, columns, sets, exact)[0] for exact in (False, True))
    assert by_hash == by_value == {frozenset("a"), frozenset("c")}
    assert keys._alike(rows, columns, [frozenset("ab")], exact=False).isEmpty()


def test_candidate_keys_of_stored_tables(spark, odd_tables):
    found = quality_jobs.candidate_keys_job(spark, odd_tables, ["account_profiles", "customer_versions"]).collect()
    for name in ["account_profiles", "customer_versions"]:
        table = read_table(spark, odd_tables, name)
        rows = [tuple(r) for r in table.collect()]
        assert [r.key_columns for r in found if r.table_name == name] == brute_force_keys(rows, table.columns)


@pytest.mark.parametrize("table", ["tables", "odd_tables"])
def test_load_drift_matches_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert_same_rows(quality_jobs.load_drift_job(spark, folder), folder, quality_jobs.LOAD_DRIFT_SQL)


def test_equal_periods_do_not_drift_and_disjoint_ones_do(spark):
    values = [1.0, 2.0, 2.0, math.nan, None] * 20
    rows = [("a", v) for v in values] + [("c", v) for v in values * 3] + [("d", 5.0)] * 50 + [("e", None)] + [("f", math.nan)] * 50
    found = {r.period: r for r in drift.value_drift(spark.createDataFrame(rows, "period string, value double")).collect()}
    assert sorted(found) == ["a", "c", "d", "f"]
    assert (found["a"].previous_period, found["a"].distance, found["a"].drifted) == (None, None, False)
    assert (found["c"].distance, found["c"].drifted, found["c"].value_count) == (0.0, False, 240)
    assert (found["d"].distance, found["d"].drifted) == (0.75, True)
    assert (found["f"].previous_period, found["f"].distance, found["f"].drifted) == ("d", 1.0, True)


def check_groups(people, groups, k):
    """Every person is in exactly one group, groups hold ``k``, and none could be cut into two that do."""
    def place(birth, code):
        return (birth or dt.date.min, "" if code is None else "0" + code)

    total = 0
    for g in groups:
        low, high = place(g.birth_from, g.zip_from), place(g.birth_to, g.zip_to)
        inside = [p for p in people if all(a <= v <= b for a, v, b in zip(low, place(*p[:2]), high))]
        assert len(inside) == g.customer_count >= k and sum(bool(p[2]) for p in inside) == g.active_count
        for trait in (0, 1):
            values = sorted(place(*p[:2])[trait] for p in inside)
            assert values[0] == low[trait] and values[-1] == high[trait]
            assert not any(values[i - 1] != values[i] for i in range(k, len(values) - k + 1))
        total += len(inside)
    assert total == len(people)


@pytest.mark.parametrize("task_cells", [100_000, 30])
def test_anonymous_groups_are_whole_and_fine(spark, task_cells):
    draw = random.Random(6)
    births = [None, *[dt.date(1960, 1, 1) + dt.timedelta(days=draw.randint(0, 9000)) for _ in range(60)]]
    people = [(draw.choice(births) if draw.random() < 0.7 else None, draw.choice(["", None, "12345", "é1", *map(str, range(10000, 10060)), "longprefix1", "longprefix2"]),
               draw.choice([True, False, None])) for _ in range(900)]
    customers = spark.createDataFrame(people, "date_of_birth date, zip_code string, is_active boolean")
    groups = anonymity.anonymous_groups(customers, 7, task_cells).collect()
    assert len(groups) > 30
    check_groups(people, groups, 7)
    assert anonymity.anonymous_groups(customers.limit(6), 7).count() == 0


def test_anonymous_profiles_of_stored_customers(spark, odd_tables):
    from lakekit.defaults import REPORT_AS_OF
    from lakekit.operators import refine

    silver = refine.silver_latest(read_table(spark, odd_tables, "bronze_customers"), REPORT_AS_OF)
    people = [tuple(r) for r in silver.select("date_of_birth", "zip_code", "is_active").collect()]
    check_groups(people, governance_jobs.anonymous_profiles_job(spark, odd_tables).collect(), 10)


@pytest.mark.parametrize("table", ["tables", "odd_tables"])
def test_event_sessions_match_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert_same_rows(session_jobs.event_sessions_job(spark, folder), folder, session_jobs.EVENT_SESSIONS_SQL)


def test_late_events_join_sessions_and_restarts_repeat_nothing(spark, workdir):
    # Made-up events in seconds after 1970 for the test; some are before it.
    schema = "event_id long, user_id long, ts timestamp"
    source, stored, checkpoint = f"{workdir}/landed", f"{workdir}/events", f"{workdir}/checkpoint"

    def arrive(*events):
        rows = spark.createDataFrame([(i, u, s) for i, u, s in events], "event_id long, user_id long, s double")
        rows.selectExpr("event_id", "user_id", "timestamp_micros(cast(s * 1000000 as bigint)) ts").write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        sessions.collect_events_run(stream, stored, checkpoint)
        found = sessions.event_sessions(sessions.collected_events(spark, stored, schema), 10).selectExpr(
            "user_id", "unix_micros(session_start) / 1e6", "unix_micros(session_end) / 1e6", "event_count").collect()
        return sorted(tuple(r) for r in found)

    assert arrive((1, 1, 5.0), (2, 1, 15.0), (3, 1, 30.0), (4, 2, -12.0), (5, 2, 2.0), (6, None, 1.0), (7, 1, None)) == [
        (1, 5.0, 15.0, 2), (1, 30.0, 30.0, 1), (2, -12.0, -12.0, 1), (2, 2.0, 2.0, 1)]
    # A late event closes the pause of the first user; a repeated row and one that shares only its id arrive too.
    assert arrive((8, 1, 22.0), (1, 1, 5.0), (5, 2, 12.000001)) == [
        (1, 5.0, 30.0, 4), (2, -12.0, -12.0, 1), (2, 2.0, 2.0, 1), (2, 12.000001, 12.000001, 1)]
    assert arrive((9, 2, 12.0)) == [(1, 5.0, 30.0, 4), (2, -12.0, -12.0, 1), (2, 2.0, 12.000001, 3)]
