"""Batch job, catalog, CSV sinks, incremental merges and streaming, end to end."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fitlake.operators import audits, cleaning
from fitlake.plans import etl
from fitlake.plans import queries as q
from fitlake.schemas import  STORED_SCHEMAS
from fitlake.sources import catalog
from fitlake.sources.tables import read_csv, read_raw, read_raw_as, read_stored, replace_table, write_csv
from fitlake.streaming import ingest


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="fitlake-test-")


def _same(a, b) -> bool:
    diff = audits.multiset_difference(a, b).first()
    back = audits.multiset_difference(b, a).first()
    return diff["mismatched"] == 0 and back["mismatched"] == 0


def test_comparison_moves_only_rows_of_parts_that_differ(spark):
    rows = spark.range(2000).selectExpr("CAST(id % 1500 AS string) AS k", "id % 7 AS v", "IF(id % 3 = 0, NULL, id / 2) AS w")
    same = audits.multiset_difference(rows, rows.repartition(3))
    assert tuple(same.first()) == (2000, 0)
    assert "Range" not in same._jdf.queryExecution().optimizedPlan().toString()
    # One value changed and one row there twice more.
    other = rows.withColumn("v", F.when(F.col("k") != "1400", F.col("v"))).union(rows.filter("k = '1300'")).union(rows.filter("k = '1300'"))
    assert tuple(audits.multiset_difference(other, rows).first()) == (2002, 3)
    assert tuple(audits.multiset_difference(rows, other).first()) == (2000, 1)
    assert tuple(audits.multiset_difference(rows.limit(0), rows).first()) == (0, 0)


def test_refresh_twice_gives_the_same_tables(spark, small_dir):
    out = _scratch()
    first = {r["table_name"]: r["row_count"] for r in etl.run_pipeline(spark, small_dir, out).collect()}
    snapshot = {name: read_stored(spark, out, name).toPandas() for name in STORED_SCHEMAS}
    second = {r["table_name"]: r["row_count"] for r in etl.run_pipeline(spark, small_dir, out).collect()}
    assert first == second
    for name in STORED_SCHEMAS:
        again = read_stored(spark, out, name).toPandas()
        assert len(again) == first[name] == len(snapshot[name])
    stored = spark.read.parquet(os.path.join(out, "members"))
    assert stored.schema.simpleString() == q.prepare_members(spark, small_dir).schema.simpleString()


def test_catalog_registers_and_reads_by_name(spark, small_dir):
    out = _scratch()
    etl.run_pipeline(spark, small_dir, out)
    cols = catalog.register_tables(spark, "fitlake_test_db", out, location=f"{out}/_catalog")
    assert cols.filter(F.col("table_name") == "members").count() == 10
    catalog.register_tables(spark, "fitlake_test_db", out, location=f"{out}/_catalog")
    n = catalog.query(spark, "fitlake_test_db", "SELECT count(*) AS n FROM workout_logs").first()["n"]
    assert n == q.prepare_workouts(spark, small_dir).count()
    spark.catalog.setCurrentDatabase("default")


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up values: null versus empty text, edge spaces, quotes, commas, newlines, accents.
    rows = [
        ("1", None, 1.5),
        ("2", "", None),
        ("3", "  padded  ", 2.0),
        ("4", 'say "hi", ok', 3.25),
        ("5", "two\nlines", float("nan")),
        ("6", "Zoë Ünïcode", 1e-7),
        ("7", "x" * 300, -0.0),
    ]
    df = spark.createDataFrame(rows, "id string, s string, d double")
    path = os.path.join(_scratch(), "out")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, "id string, s string, d double")
    assert back.count() == len(rows)
    assert _same(back, df)


def test_report_export_keeps_order(spark, small_dir):
    report = q.peak_months(spark, small_dir)
    folder = _scratch()
    etl.export_report(report, folder, "peak_months")
    back = read_csv(spark, f"{folder}/peak_months", "workout_month int, workout_plan string, session_count bigint")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in report.collect()]


def _split(raw, n):
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(n))
    return [raw.filter(slot == i) for i in range(n)]


def test_a_failed_replacement_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "numbers")
    replace_table(spark.range(5), path)
    broken = spark.range(100).select(F.when(F.col("id") == 90, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, path)
    assert spark.read.parquet(path).count() == 5
    replace_table(spark.range(7), path)
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == list(range(7))


def test_csv_without_line_breaks_in_values_is_split(spark, tmp_path):
    path = str(tmp_path / "numbers")
    write_csv(spark.range(20_000).coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        whole, split = (read_csv(spark, path, "id bigint", multi_line=m) for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.agg(F.count_distinct("id")).first()[0] == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_raw_csv_may_be_one_file_or_a_folder(spark, odd_dir):
    raw, root = read_raw(spark, odd_dir, "trainers"), _scratch()
    write_csv(raw, f"{root}/folder/trainers")
    os.makedirs(f"{root}/file")
    raw.toPandas().to_csv(f"{root}/file/trainers.csv", index=False)
    for layout in ("folder", "file"):
        assert _same(read_raw_as(spark, f"{root}/{layout}", "trainers", "csv"), raw)


def test_streams_remember_keys_outside_the_heap(spark, small_dir):
    out, setting = _scratch(), "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    rows = cleaning.workout_rows(ingest.raw_stream(spark, f"{small_dir}/workout_logs.parque[t]", "workout_logs"))
    query = ingest.append_to_files(ingest.weekly_activity_watermarked(rows), f"{out}/weeks", f"{out}/_cp")
    state = query.lastProgress["stateOperators"]
    assert state and all(any("rocksdb" in name for name in operator["customMetrics"]) for operator in state)
    assert spark.conf.get(setting, None) == before


def test_report_schemas_match_the_reports(spark, small_dir):
    from fitlake.schemas import struct_type

    out = _scratch()
    etl.run_pipeline(spark, small_dir, out)
    catalog.register_tables(spark, "fitlake_schema_db", out, location=f"{out}/_catalog")
    for name, df in etl.build_reports(spark, "fitlake_schema_db").items():
        assert df.schema.simpleString() == struct_type(etl.REPORT_SCHEMAS[name]).simpleString(), name
        etl.export_report(df, f"{out}/_reports", name)
        back = etl.load_report(spark, f"{out}/_reports", name)
        assert _same(back, df), name
