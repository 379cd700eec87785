"""Command line: run the batch refresh, the report suite or one named query.

Examples (also work as ``spark-submit fitlake/__main__.py ...``)::

    python -m fitlake refresh /data/raw /data/processed
    python -m fitlake refresh /data/raw-csv /data/processed --raw-format csv
    python -m fitlake reports /data/processed /data/reports --database gym
    python -m fitlake stored /data/processed --report top_members
    python -m fitlake stored /data/processed --sql "SELECT count(*) FROM members"
    python -m fitlake changes /data/processed-monday /data/processed-tuesday /data/changes
    python -m fitlake query trainer_ranking /data/raw --show 20
    python -m fitlake query weekly_member_activity /data/raw --out /data/weekly
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fitlake.plans import changes, etl
from fitlake.plans import queries as named
from fitlake.sources import catalog
from fitlake.streaming import jobs as streaming


def _named_queries() -> dict:
    found = {}
    for module in (named, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fitlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="clean raw tables and write the seven stored tables")
    refresh.add_argument("raw_root")
    refresh.add_argument("out_root")
    refresh.add_argument("--raw-format", choices=["parquet", "csv"], default="parquet")
    refresh.add_argument("--one-line-values", action="store_true", help="CSV values hold no line breaks, so large files can be split")
    refresh.add_argument("--strict-heights", action="store_true", help="write nothing if a member's height is impossible")
    rep = sub.add_parser("reports", help="register stored tables and export the eight reports as CSV")
    rep.add_argument("stored_root")
    rep.add_argument("out_root")
    rep.add_argument("--database", default="fitlake")
    ask = sub.add_parser("stored", help="answer one report or SQL statement from the stored tables")
    ask.add_argument("stored_root")
    what = ask.add_mutually_exclusive_group(required=True)
    what.add_argument("--report", choices=etl.REPORTS)
    what.add_argument("--sql", help="a statement with bare table names")
    ask.add_argument("--database", default="fitlake")
    differ = sub.add_parser("changes", help="store and count the rows that differ between two sets of stored tables")
    differ.add_argument("earlier_root")
    differ.add_argument("later_root")
    differ.add_argument("out_root")
    one = sub.add_parser("query", help="run one named query over a folder of raw tables")
    one.add_argument("name", choices=sorted(_named_queries()))
    one.add_argument("raw_root")
    one.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    one.add_argument("--out", help="write the result as parquet here instead of printing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"fitlake-{args.command}").getOrCreate()
    if args.command == "refresh":
        etl.run_pipeline(
            spark,
            args.raw_root,
            args.out_root,
            raw_format=args.raw_format,
            strict_heights=args.strict_heights,
            multi_line=not args.one_line_values,
        ).show()
    elif args.command == "reports":
        catalog.register_tables(spark, args.database, args.stored_root)
        etl.run_reports(spark, args.database, args.out_root).show()
    elif args.command == "changes":
        changes.store_changes(spark, args.earlier_root, args.later_root, args.out_root).show()
    elif args.command == "stored":
        catalog.register_tables(spark, args.database, args.stored_root)
        answer = etl.stored_report(spark, args.database, args.report) if args.report else catalog.query(spark, args.database, args.sql)
        answer.show(truncate=False)
    else:
        result = _named_queries()[args.name](spark, args.raw_root)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
