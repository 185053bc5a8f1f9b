"""Bursts, unlogged runs, times per status and duplicate names against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics

import pytest

from stratum.lake import Lake, read_current, version_dirs, write_version
from stratum.operators.audit import AUDIT_SCHEMA
from stratum.operators.bursts import change_bursts
from stratum.operators.groups import linked_groups
from stratum.operators.medians import exact_medians
from stratum.operators.names import duplicate_groups, name_keys, similar_names
from stratum.plans.order_times import ORDER_CYCLE_TIMES_SQL, order_cycle_times, status_changes
from stratum.session import fresh_dir
from stratum.streaming import monitoring
from tests.compare import assert_matches_sql

START = dt.datetime(2024, 1, 1)
DAY = dt.timedelta(days=1)
CHANGES = "run_stamp string, customer_id long, order_id long, updated_at timestamp_ntz"


def _changes(seed: int, rows: int = 400) -> list[tuple]:
    rng = random.Random(seed)
    found = [
        (f"2024/01/0{rng.randint(1, 9)}/0605", rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*range(9), None]),
         START + dt.timedelta(hours=rng.randint(0, 6000)))
        for _ in range(rows)
    ]
    # Exactly a day apart still joins, a microsecond more does not.
    edge = [("2024/01/01/0605", 7, n, START + n * DAY) for n in range(4)]
    late = [("2024/01/09/0605", 7, 9, START + 4 * DAY + dt.timedelta(microseconds=1))]
    return found + found[:50] + edge + late + [("2024/01/02/0605", 7, 1, None)]


def _bursts(rows: list[tuple]) -> set[tuple]:
    found = set()
    known = sorted({r[1:] for r in rows if None not in r}, key=lambda r: (r[0], r[2], r[1]))
    for owner, mine in itertools.groupby(known, key=lambda r: r[0]):
        burst: list[tuple] = []
        for change in [*mine, None]:
            if burst and (change is None or change[2] - burst[-1][2] > DAY):
                if len(burst) >= 3:
                    found.add((owner, burst[0][2], burst[-1][2], len(burst), len({c[1] for c in burst})))
                burst = []
            burst.append(change)
    return found


def test_bursts_equal_a_plain_walk_over_the_changes(spark):
    rows = _changes(1)
    got = change_bursts(spark.createDataFrame(rows, CHANGES), "customer_id", "order_id", "updated_at")
    assert {tuple(r) for r in got.collect()} == _bursts(rows)
    empty = change_bursts(spark.createDataFrame([], CHANGES), "customer_id", "order_id", "updated_at")
    assert empty.isEmpty()


def test_late_rows_replace_bursts_across_restarts(spark):
    rows = _changes(2)
    random.Random(3).shuffle(rows)
    lake, folder, checkpoint = (fresh_dir(spark, name) for name in ("lake", "landed", "checkpoint"))
    for part in (rows[:150], rows[150:300], rows[300:], []):
        if part:
            spark.createDataFrame(part, CHANGES).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(CHANGES).parquet(folder)
        monitoring.track_bursts(
            stream, Lake(lake), "m", "bursts", "customer_id", "order_id", "updated_at", checkpoint)
    got = read_current(spark, Lake(lake), "m", "bursts").collect()
    assert {tuple(r) for r in got} == _bursts(rows) and len(got) == len(_bursts(rows))


def test_bursts_are_worked_out_once_per_call_and_after_a_failure(spark, monkeypatch):
    rows = _changes(8)
    lake, folder, checkpoint = (fresh_dir(spark, name) for name in ("lake", "landed", "checkpoint"))

    def track() -> None:
        stream = spark.readStream.schema(CHANGES).option("maxFilesPerTrigger", "1").parquet(folder)
        monitoring.track_bursts(
            stream, Lake(lake), "m", "bursts", "customer_id", "order_id", "updated_at", checkpoint)

    def fail(*args, **kwargs):
        raise OSError("the table cannot be written")

    for n in range(3):
        spark.createDataFrame(rows[n * 100 : n * 100 + 100], CHANGES).coalesce(1).write.mode("append").parquet(folder)
    track()
    assert len(version_dirs(spark, Lake(lake), "m", "bursts")) == 1
    spark.createDataFrame(rows[300:], CHANGES).coalesce(1).write.mode("append").parquet(folder)
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(monitoring, "write_version", fail)
        track()
    track()
    track()
    assert len(version_dirs(spark, Lake(lake), "m", "bursts")) == 2
    got = read_current(spark, Lake(lake), "m", "bursts").collect()
    assert sorted(tuple(r) for r in got) == sorted(_bursts(rows))


def _logged(spark, when: dt.datetime, table: str = "orders", layer: str = "bronze", success: bool | None = True):
    row = {"table_name": table, "Layer": layer, "timestamp": when, "success": success}
    return spark.createDataFrame([tuple(row.get(name) for name in AUDIT_SCHEMA.names)], AUDIT_SCHEMA)


def test_unlogged_runs_do_not_depend_on_which_stream_is_ahead(spark):
    runs = {day: f"2024/01/0{day}/0605" for day in range(1, 7)}
    at = {day: START + (day - 1) * DAY + dt.timedelta(hours=6, minutes=5) for day in runs}
    landed = [[(runs[d], 1, d, START)] * d for d in runs]
    log = [
        _logged(spark, at[1], " ORDERS ", "landing"),                    # logged at the very start of its day
        _logged(spark, at[3], "orders"),                                 # a day after run 2: too late for it
        _logged(spark, at[4], "orders", success=None),                   # not known to have succeeded
        _logged(spark, at[5] + dt.timedelta(hours=1), "orders", "silver"),  # another layer
        _logged(spark, at[6], "customers", success=False),               # closes the day of run 5, not of run 6
    ]
    for order in ("landed first", "log first"):
        lake, runs_dir, log_dir, checkpoint = (fresh_dir(spark, n) for n in ("lake", "landed", "log", "checkpoint"))
        spark.createDataFrame([], CHANGES).write.parquet(runs_dir)
        spark.createDataFrame([], AUDIT_SCHEMA).write.parquet(log_dir)
        steps = [
            lambda: spark.createDataFrame(sum(landed, []), CHANGES).write.mode("append").parquet(runs_dir),
            lambda: [one.write.mode("append").parquet(log_dir) for one in [*log, log[0]]],
        ]
        for step in steps if order == "landed first" else reversed(steps):
            step()
            monitoring.track_unlogged_runs(
                spark.readStream.schema(CHANGES).parquet(runs_dir), spark.readStream.schema(AUDIT_SCHEMA).parquet(log_dir),
                "orders", Lake(lake), "m", "unlogged", checkpoint)
        got = {tuple(r) for r in read_current(spark, Lake(lake), "m", "unlogged").collect()}
        assert got == {(runs[d], at[d], d) for d in (2, 4, 5)}, order


def test_unlogged_runs_are_reported_once_per_call_without_broadcasts(spark, monkeypatch):
    lake, runs_dir, log_dir, checkpoint = (fresh_dir(spark, n) for n in ("lake", "landed", "log", "checkpoint"))
    plans = []

    def write(spark, lake, database, table, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_version(spark, lake, database, table, df, **options)

    monkeypatch.setattr(monitoring, "write_version", write)
    _logged(spark, START + 9 * DAY, "customers").write.parquet(log_dir)
    for days in ([1, 2, 3], [2, 4], []):
        for day in days:
            rows = [(f"2024/01/0{day}/0605", 1, day, START)]
            spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").parquet(runs_dir)
        monitoring.track_unlogged_runs(
            spark.readStream.schema(CHANGES).option("maxFilesPerTrigger", "1").parquet(runs_dir),
            spark.readStream.schema(AUDIT_SCHEMA).parquet(log_dir), "orders", Lake(lake), "m", "few_unlogged", checkpoint)
    got = {r["run_stamp"]: r["landed_rows"] for r in read_current(spark, Lake(lake), "m", "few_unlogged").collect()}
    assert got == {f"2024/01/0{day}/0605": rows for day, rows in ((1, 1), (2, 2), (3, 1), (4, 1))}
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)


def test_medians_equal_the_sorted_ones(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), rng.choice([5, 7, rng.randint(-50, 500)])) for _ in range(301)]
    rows += [("one", 3), ("two", 3), ("two", 900), ("none", None)]
    got = exact_medians(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", 10)
    values: dict = {}
    for key, value in rows:
        if value is not None:
            values.setdefault(key, []).append(value)
    assert {r["k"]: r["median"] for r in got.collect()} == {k: statistics.median(v) for k, v in values.items()}


def test_times_per_status(spark, mid_dir, odd_dir):
    hour = dt.timedelta(hours=1)
    rows = [
        (1, START, "a", "open"), (1, START + hour, "a", " OPEN "), (1, START + 3 * hour, "b", "shipped"),
        (1, START + 3 * hour, "a", "closed"), (1, START + 4 * hour, "a", None), (1, START + 5 * hour, "c", "open"),
        (None, START, "a", "open"), (2, START, "a", "open"),
    ]
    schema = "order_id long, updated_at timestamp_ntz, run_stamp string, status string"
    got = status_changes(spark.createDataFrame(rows + rows, schema)).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, "OPEN", "SHIPPED", 3 * 3_600_000_000), (1, "SHIPPED", "OPEN", 2 * 3_600_000_000)]
    for folder in (mid_dir, odd_dir):
        assert_matches_sql(order_cycle_times(spark, folder), folder, ORDER_CYCLE_TIMES_SQL)


def _groups(pairs: list[tuple]) -> dict:
    root: dict = {}
    for a, b in pairs:
        root.setdefault(a, a), root.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_groups_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = list(range(1000, 1060))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((2000, 2000 + n) for n in range(1, 80)), (2079, 2000)]
    links += [(rng.randint(0, 150), rng.randint(0, 150)) for _ in range(90)]
    links = [(a, b) for a, b in links if a != b]
    got = linked_groups(spark.createDataFrame([*links, (5000, 5000), (None, 1)], "a long, b long")).collect()
    assert {r["member"]: r["root"] for r in got} == _groups(links) and len(got) == len(_groups(links))


def test_duplicate_names_equal_all_pairs(spark):
    rng = random.Random(6)
    names = ["".join(rng.choice("abé ß") for _ in range(rng.choice([0, 1, 2, 3, 5, 12, 30]))) for _ in range(120)]
    names += [n + rng.choice("abc") for n in names[:60]] + [f" {n.upper()}\t" for n in names[20:40]] + [None, None, "", "  "]
    names += ["common name " * 40] * 3 + ["common name " * 40 + "x"]

    def pieces(name: str | None) -> set[str]:
        plain = " ".join((name or "").lower().split())
        return {plain[i : i + 3] for i in range(max(len(plain) - 2, 1))} - {""}

    sets = [pieces(n) for n in names]
    pairs = [
        (a, b) for a, b in itertools.combinations(range(len(names)), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = _groups(pairs)
    got = duplicate_groups(spark.createDataFrame(list(enumerate(names)), "id long, name string"), "id", "name").collect()
    assert {r["id"]: r["root"] for r in got} == expected
    sizes = [*expected.values()]
    assert all(r["group_size"] == sizes.count(r["root"]) for r in got)


def test_names_of_common_pieces_meet_few_others(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice(["kor", "lo", "sten", "mi", "gal", "ru"]) for _ in range(6)) for _ in range(2400)]
    names = sorted({*words, *(word[:-1] for word in words[:200])})
    sets = [frozenset(name[i : i + 3] for i in range(len(name) - 2)) for name in names]
    table = spark.createDataFrame([(n, sorted(pieces)) for n, pieces in enumerate(sets)], "node long, pieces array<string>")
    got = [tuple(r) for r in similar_names(table).collect()]
    assert len(got) == len(set(got)) and set(got) == {
        (a, b) for a, b in itertools.combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    # Single pieces are in hundreds of these names; what names meet under is not.
    per_key = [r["count"] for r in name_keys(table, 80).groupBy("key").count().collect()]
    assert max(per_key) <= 200
