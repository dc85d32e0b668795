"""Run bookkeeping over manifests and run requests: checks, conflicts, health, retention, resume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..functions.values import utc_date

MANIFEST_COLUMNS = ["import_id", "job_name", "status", "started_at", "finished_at", "raw_artifact_path",
                    "normalized_artifact_path", "total_records", "valid_records", "invalid_records",
                    "error_message"]


def _blank(c: Column) -> Column:
    return F.coalesce(trim_ws(c), F.lit("")) == ""


def manifest_violations() -> Column:
    c = F.col
    success, failed = c("status") == "success", c("status") == "failed"
    rules = [
        ("import_id", _blank(c("import_id"))),
        ("job_name", _blank(c("job_name"))),
        ("status", ~F.coalesce(c("status").isin("success", "failed"), F.lit(False))),
        ("counts", (c("total_records") < 0) | (c("valid_records") < 0) | (c("invalid_records") < 0)),
        ("finished_before_started", c("finished_at") < c("started_at")),
        ("success_with_error", success & c("error_message").isNotNull()),
        ("success_counts", success & (c("valid_records") + c("invalid_records") != c("total_records"))),
        ("failed_valid", failed & (c("valid_records") != 0)),
        ("failed_no_error", failed & (F.coalesce(c("error_message"), F.lit("")) == "")),
    ]
    return F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(n)) for n, cond in rules]),
                    lambda x: x.isNotNull())


def validate_manifest_log(manifests: DataFrame) -> DataFrame:
    return (manifests.select(*MANIFEST_COLUMNS).distinct()
            .select("import_id", "job_name", "status", "started_at", "finished_at", "total_records",
                    "valid_records", "invalid_records", "error_message",
                    manifest_violations().alias("violations")))


def manifest_conflicts(manifests: DataFrame) -> DataFrame:
    return (manifests.select(*MANIFEST_COLUMNS).distinct()
            .groupBy("import_id")
            .agg(F.count("*").alias("versions"),
                 F.array_sort(F.collect_set("status")).alias("statuses"),
                 F.min("started_at").alias("first_started_at"),
                 F.max("finished_at").alias("last_finished_at"))
            .filter(F.col("versions") >= 2))


def import_health(manifests: DataFrame) -> DataFrame:
    rows = manifests.select(*MANIFEST_COLUMNS).distinct()
    success = F.col("status") == "success"
    total = F.coalesce(F.sum(F.when(success, F.col("total_records"))), F.lit(0))
    invalid = F.coalesce(F.sum(F.when(success, F.col("invalid_records"))), F.lit(0))
    latest = F.max(F.struct(F.col("started_at"), (F.col("status") == "failed").alias("_f"), F.col("status")))
    return (rows.groupBy("job_name")
            .agg(F.count_distinct("import_id").alias("runs"),
                 F.count_distinct(F.when(F.col("status") == "failed", F.col("import_id"))).alias("failed_runs"),
                 total.cast("bigint").alias("total_records"),
                 invalid.cast("bigint").alias("invalid_records"),
                 F.max(F.when(success, F.col("finished_at"))).alias("last_success_at"),
                 latest["status"].alias("last_status"))
            .withColumn("reject_rate", F.when(F.col("total_records") != 0,
                                              F.col("invalid_records") / F.col("total_records")))
            .select("job_name", "runs", "failed_runs", "total_records", "invalid_records", "reject_rate",
                    "last_success_at", "last_status"))


def retention_plan(manifests: DataFrame, cutoff) -> DataFrame:
    """Runs whose every manifest finished before ``cutoff``, sparing each job's latest success.

    A run that one job protects is listed under no job, as its artifacts are the same.
    """
    rows = manifests.select(*MANIFEST_COLUMNS).distinct()
    protected = (rows.filter(F.col("status") == "success")
                 .groupBy("job_name")
                 .agg(F.max(F.struct("finished_at", "import_id"))["import_id"].alias("import_id")))
    runs = (rows.groupBy("import_id")
            .agg(F.max("finished_at").alias("last_finished_at"),
                 F.array_sort(F.array_distinct(F.filter(
                     F.flatten(F.collect_list(F.array("raw_artifact_path", "normalized_artifact_path"))),
                     lambda p: p.isNotNull()))).alias("paths")))
    expired = runs.filter(F.col("last_finished_at") < F.lit(cutoff).cast("timestamp"))
    per_job = rows.select("job_name", "import_id").distinct()
    return (per_job.join(expired, "import_id")
            .join(protected, "import_id", "left_anti")
            .select("job_name", "import_id", "last_finished_at", "paths"))


def rerun_pending_imports(runs: DataFrame, manifests: DataFrame) -> DataFrame:
    from .analytics import first_request
    pending = runs.filter(F.col("source_kind") != "legacy_html")
    return (first_request(pending)
            .join(manifests.select("import_id").distinct(), "import_id", "left_anti")
            .select("import_id", "request_id", "job_name", "source_kind", "started_at"))


def runs_daily_summary(manifests: DataFrame) -> DataFrame:
    success = F.col("status") == "success"
    return (manifests.groupBy(utc_date(F.col("started_at")).alias("run_date"), "job_name")
            .agg(F.count("*").alias("runs"),
                 F.count_if(success).alias("succeeded"),
                 F.count_if(~success).alias("failed"),
                 F.sum("total_records").cast("bigint").alias("total_records"),
                 F.sum("valid_records").cast("bigint").alias("valid_records")))


def verify_artifact_layout(manifests: DataFrame) -> DataFrame:
    """Per run: its number of artifact paths, and what is wrong with them.

    'missing': a successful run lacks a path; 'misplaced': a path does not end in
    ``<layer>/<date of the start>/<import_id>.json``; 'shared': another run names the same path.
    """
    def misplaced(path: str, layer: str) -> Column:
        place = F.concat(F.lit(f"/{layer}/"), utc_date(F.col("started_at")).cast("string"), F.lit("/"), "import_id",
                         F.lit(".json"))
        return F.coalesce(~F.endswith(F.concat(F.lit("/"), path), place), F.lit(False))

    raw, normalized = "raw_artifact_path", "normalized_artifact_path"
    rows = manifests.select(
        "import_id", F.array_compact(F.array(raw, normalized)).alias("paths"),
        ((F.col("status") == "success") & (F.col(raw).isNull() | F.col(normalized).isNull())).alias("missing"),
        (misplaced(raw, "raw") | misplaced(normalized, "normalized")).alias("misplaced"))
    paths = rows.select("import_id", F.explode("paths").alias("path")).distinct()
    shared = paths.groupBy("path").agg((F.min("import_id") < F.max("import_id")).alias("shared"))
    per_run = paths.join(shared, "path").groupBy("import_id").agg(F.count("*").alias("artifacts"),
                                                                  F.bool_or("shared").alias("shared"))
    kinds = ("missing", "misplaced", "shared")
    return (rows.groupBy("import_id").agg(F.bool_or("missing").alias("missing"), F.bool_or("misplaced").alias("misplaced"))
            .join(per_run, "import_id", "left")
            .select("import_id", F.coalesce("artifacts", F.lit(0)).cast("long").alias("artifacts"),
                    F.array_compact(F.array(*[F.when(F.col(k), F.lit(k)) for k in kinds])).alias("violations")))


# Reference SQL (DuckDB dialect) stating what three of these reports return, used by the tests.
RERUN_PENDING_SQL = """
SELECT r.import_id, r.request_id, r.job_name, r.source_kind, r.started_at
FROM import_runs r
WHERE r.source_kind <> 'legacy_html'
  AND r.request_id = (SELECT min(r2.request_id) FROM import_runs r2
                      WHERE r2.import_id = r.import_id AND r2.source_kind <> 'legacy_html')
  AND r.import_id NOT IN (SELECT import_id FROM manifest_log)
"""

MANIFEST_CONFLICTS_SQL = """
SELECT import_id, count(*) AS versions, list_sort(list(DISTINCT status)) AS statuses,
       min(started_at) AS first_started_at, max(finished_at) AS last_finished_at
FROM (SELECT DISTINCT * FROM manifest_log)
GROUP BY import_id
HAVING count(*) >= 2
"""

ARTIFACT_LAYOUT_SQL = """
WITH paths AS (
  SELECT import_id, 'raw' AS layer, raw_artifact_path AS path, started_at FROM manifest_log
  UNION ALL
  SELECT import_id, 'normalized', normalized_artifact_path, started_at FROM manifest_log),
checked AS (
  SELECT import_id, path,
         NOT ends_with('/' || path, '/' || layer || '/' || strftime(started_at, '%Y-%m-%d') || '/' || import_id || '.json')
           AS misplaced,
         EXISTS (SELECT 1 FROM paths o WHERE o.path = p.path AND o.import_id <> p.import_id) AS shared
  FROM paths p)
SELECT c.import_id, count(DISTINCT path) AS artifacts,
       list_filter([CASE WHEN c.import_id IN (
                      SELECT import_id FROM manifest_log WHERE status = 'success'
                        AND (raw_artifact_path IS NULL OR normalized_artifact_path IS NULL)) THEN 'missing' END,
                    CASE WHEN bool_or(misplaced) THEN 'misplaced' END,
                    CASE WHEN bool_or(shared) THEN 'shared' END], lambda x: x IS NOT NULL) AS violations
FROM checked c
GROUP BY c.import_id
"""


def check_batches(requests: DataFrame, prices: DataFrame, offers: DataFrame) -> DataFrame:
    """Whether each requested price or offer batch can be used, and the first reason why not.

    requests: one row per run; prices: ``import_id, store`` of valid price records; offers:
    ``import_id`` of valid offers.  A batch needs a complete header, at least one valid row and, for
    prices, rows of a single store.
    """
    per_run = (prices.select("import_id", "store").unionByName(offers.select("import_id", F.lit(None).alias("store")))
               .groupBy("import_id", "store").agg(F.count("*").alias("rows"))
               .groupBy("import_id").agg(F.sum("rows").alias("valid_rows"), F.count("store").alias("store_count")))
    contract = F.when(F.col("source_kind") == "file", F.lit("price")).when(F.col("source_kind") == "offers", F.lit("offer"))
    reason = (F.when((F.col("contract") == "offer") & F.col("valid_on").isNull(), F.lit("incomplete_header"))
              .when(F.col("valid_rows") == 0, F.lit("no_rows"))
              .when(F.col("store_count") > 1, F.lit("multiple_stores")))
    return (requests.withColumn("contract", contract).filter(F.col("contract").isNotNull())
            .join(per_run, "import_id", "left").fillna(0, ["valid_rows", "store_count"])
            .withColumn("reason", reason)
            .select("contract", "import_id", "valid_rows", "store_count", F.col("reason").isNull().alias("batch_ok"),
                    "reason"))
