import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfline.operators import graph, runs
from shelfline.plans import current_prices


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i] + [0] * len(b)
        for j, cb in enumerate(b, 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb))
        prev = cur
    return prev[-1]


def test_reachability_ends_on_cycles(spark):
    edges = spark.createDataFrame([("r", "a", "b"), ("r", "b", "c"), ("r", "c", "a"), ("r", "b", "d"),
                                   ("r", "d", "e")], "import_id string, src string, dst string")
    seeds = spark.createDataFrame([("r", "a", 0)], "import_id string, node string, hops int")
    expandable = spark.createDataFrame([("r", "a"), ("r", "b"), ("r", "c")], "import_id string, node string")
    got = {(r.node, r.hops) for r in graph.reachable(edges, seeds, expandable).collect()}
    # 'd' is reached but not expandable, so 'e' stays unreached.
    assert got == {("a", 0), ("b", 1), ("c", 2), ("d", 2)}


def test_connected_components_long_chain(spark):
    chain = [(n, n + 1) for n in range(10, 60)]
    star = [(100, n) for n in range(101, 130)]
    edges = spark.createDataFrame(chain + star + [(200, 200), (101, 100)], "a long, b long")
    comps = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert comps == {**{n: 10 for n in range(10, 61)}, **{n: 100 for n in range(100, 130)}}


def test_manifest_rules_and_health(spark):
    cols = ("import_id string, job_name string, status string, started_at timestamp, finished_at timestamp, "
            "raw_artifact_path string, normalized_artifact_path string, total_records long, valid_records long, "
            "invalid_records long, error_message string")
    t0, t1 = dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 11)
    rows = [("a", "job", "success", t0, t1, "raw/a", "norm/a", 10, 8, 2, None),
            ("a", "job", "success", t0, t1, "raw/a", "norm/a", 10, 8, 2, None),
            ("b", "job", "failed", t1, t0, None, None, 5, 1, 4, " "),
            ("c", "", "done", t0, t1, None, None, -1, 0, 0, "x")]
    df = spark.createDataFrame(rows, cols)
    v = {r.import_id: r.violations for r in runs.validate_manifest_log(df).collect()}
    assert v == {"a": [], "b": ["finished_before_started", "failed_valid"],
                 "c": ["job_name", "status", "counts"]}
    health = {r.job_name: r for r in runs.import_health(df).collect()}
    silent = df.withColumn("error_message", F.lit(""))
    assert "failed_no_error" in {r.import_id: r.violations for r in runs.validate_manifest_log(silent).collect()}["b"]
    assert health["job"].runs == 2 and health["job"].failed_runs == 1
    assert health["job"].reject_rate == 0.2
    assert health["job"].last_status == "failed"
    plan = {(r.job_name, r.import_id) for r in runs.retention_plan(df, dt.datetime(2026, 6, 1)).collect()}
    assert ("job", "a") not in plan and ("job", "b") in plan


def test_current_price_merge_is_idempotent(spark):
    cols = ("import_id string, file_path string, record_pos long, store string, source_id string, "
            "normalized_name string, price_amount decimal(18,2), quantity_value decimal(18,3), quantity_unit string, "
            "captured_at timestamp")
    t = dt.datetime(2026, 3, 1)
    run1 = spark.createDataFrame([("r1", "f1", 0, "ALDI", "p", "melk", Decimal("1.00"), None, None, t),
                                  ("r1", "f1", 1, "ALDI", "q", "kaas", Decimal("3.00"), None, None, t)], cols)
    run2 = spark.createDataFrame([("r0", "f0", 0, "ALDI", "p", "melk", Decimal("0.90"), None, None,
                                   t - dt.timedelta(days=1))], cols)
    state, ledger = current_prices.merge(None, None, run1)
    state, ledger = current_prices.merge(state, ledger, run2)
    state, ledger = current_prices.merge(state, ledger, run1)
    got = {r.source_id: r for r in current_prices.current_view(state).collect()}
    assert got["p"].price_amount == Decimal("1.00") and got["p"].observations == 2
    assert got["p"].first_seen_at == t - dt.timedelta(days=1)
    assert got["q"].observations == 1


def test_price_changes_across_day_buckets(spark):
    from shelfline.operators import analytics
    cols = "store string, source_id string, captured_at timestamp, price_amount decimal(18,2), file_path string, " \
           "record_pos long"
    base = dt.datetime(2026, 3, 1, 23, 0)
    prices = ["1.00", "1.00", "1.20", "1.10", "1.10", "0.00", "0.50"]
    rows = [("ALDI", "p", base + dt.timedelta(hours=7 * i), Decimal(p), "f", i) for i, p in enumerate(prices)]
    rows += [("ALDI", "q", base, Decimal("2.00"), "g", 0), ("ALDI", None, base, Decimal("9.00"), "g", 1)]
    got = analytics.price_changes(spark.createDataFrame(rows, cols)).orderBy("record_pos").collect()
    assert [(r.record_pos, str(r.previous_price), str(r.price_amount)) for r in got] == [
        (2, "1.00", "1.20"), (3, "1.20", "1.10"), (5, "1.10", "0.00"), (6, "0.00", "0.50")]
    assert got[-1].change_pct is None
    assert abs(got[0].change_pct - 20.0) < 1e-9


def test_long_walks_put_their_tables_together(spark, monkeypatch):
    monkeypatch.setattr(graph, "MOST_TABLES", 3)
    edges = spark.createDataFrame([("r", n, n + 1) for n in range(9)] + [("r", 5, 0)], "import_id string, src int, dst int")
    seeds = spark.createDataFrame([("r", 0, 0)], "import_id string, node int, hops int")
    found = graph.reachable(edges, seeds, edges.select("import_id", F.col("src").alias("node")))
    assert sorted((r.node, r.hops) for r in found.collect()) == [(n, n) for n in range(10)]


def test_run_protected_in_one_job_is_listed_under_none(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(i, job, "success", day, day + dt.timedelta(hours=h), f"raw/{i}", None, 1, 1, 0, None)
            for i, job, h in (("a", "job1", 5), ("a", "job2", 1), ("b", "job2", 9), ("c", "job1", 2), ("c", "job2", 3))]
    table = spark.createDataFrame(rows, "import_id string, job_name string, status string, started_at timestamp, "
                                        "finished_at timestamp, raw_artifact_path string, normalized_artifact_path string, "
                                        "total_records long, valid_records long, invalid_records long, error_message string")
    found = runs.retention_plan(table, dt.datetime(2026, 6, 1)).collect()
    assert {(r.job_name, r.import_id) for r in found} == {("job1", "c"), ("job2", "c")}
    assert {(r.last_finished_at, *r.paths) for r in found} == {(day + dt.timedelta(hours=3), "raw/c")}
