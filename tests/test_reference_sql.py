import os

import duckdb
import pytest

from shelfline.jobs import runs as run_jobs
from shelfline.operators import runs as run_ops

CASES = {
    "rerun_pending_imports": (run_jobs.rerun_pending_imports, run_ops.RERUN_PENDING_SQL),
    "manifest_conflicts": (run_jobs.manifest_conflicts, run_ops.MANIFEST_CONFLICTS_SQL),
    "verify_artifact_layout": (run_jobs.verify_artifact_layout, run_ops.ARTIFACT_LAYOUT_SQL),
}


def _normal(rows):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, root).collect()]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("import_runs", "manifest_log"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    want = con.execute(sql).fetchall()
    strip = [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r) for r in want]
    assert _normal(got) == _normal(strip)
