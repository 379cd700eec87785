"""The command line runs a named query and a refresh."""

from __future__ import annotations

import tempfile

from fitlake.__main__ import main
from fitlake.plans import queries as q


def test_query_to_parquet(spark, small_dir):
    out = tempfile.mkdtemp(prefix="fitlake-cli-") + "/bmi"
    main(["query", "bmi_distribution", small_dir, "--out", out])
    written = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert written == {tuple(r) for r in q.bmi_distribution(spark, small_dir).collect()}


def test_refresh_writes_the_stored_tables(spark, small_dir):
    out = tempfile.mkdtemp(prefix="fitlake-cli-")
    main(["refresh", small_dir, out])
    assert spark.read.parquet(f"{out}/members").count() == q.prepare_members(spark, small_dir).count()
