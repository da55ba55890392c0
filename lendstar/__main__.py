"""Command line for scheduled runs (``python -m lendstar ...``, or ``spark-submit lendstar/__main__.py ...``).

Examples::

    python -m lendstar admit   --raw s3://lake/raw --ops lending_ops@s3://lake/ops
    python -m lendstar clean   --ops lending_ops@s3://lake/ops
    python -m lendstar rebuild --ops lending_ops@s3://lake/ops --dw lending_dw@s3://lake/dw
    python -m lendstar hourly  --ops lending_ops@s3://lake/ops --dw lending_dw@s3://lake/dw \\
                               --as-of "2026-07-01 01:00:00"
    python -m lendstar catch-up --ops ... --dw ... --as-of "2026-07-01 01:00:00"
    python -m lendstar undo    --dw lending_dw@s3://lake/dw      # all tables back to before the last load
    python -m lendstar unused-folders --dw lending_dw@s3://lake/dw
    python -m lendstar report monthly_trend --root s3://lake/raw --out s3://lake/reports/monthly_trend

    python -m lendstar refresh --raw s3://lake/raw --ops ... --dw ...   # admit, clean, rebuild in one run

A namespace is given as ``database@location``.  Cluster settings (executors,
``spark.checkpoint.dir``, the catalog) come from ``spark-submit``.  Separate
runs find each other's tables only through a persistent catalog (a Hive
metastore or equivalent); with Spark's in-memory catalog use ``refresh``.
"""

from __future__ import annotations

import argparse
import sys

from lendstar.session import builder


def _store(spark, spec: str):
    from lendstar.sources.store import Store
    database, _, location = spec.partition("@")
    if not location:
        raise SystemExit(f"namespace must be database@location, got {spec!r}")
    return Store(spark, database, location)


def _reports():
    from lendstar.plans import analytics, cleaning, lending, quality, reports, risk, settlement
    found = {}
    for module in (reports, risk, lending, quality, cleaning, analytics):
        for name in dir(module):
            obj = getattr(module, name)
            if callable(obj) and getattr(obj, "__module__", "") == module.__name__ and not name.startswith("_"):
                found[name] = obj
    for report in (settlement.allocate_repayments, settlement.merchant_payouts, settlement.expected_credit_loss):
        found[report.__name__] = report
    return found


def main(argv: list[str] | None = None) -> int:
    """Parses the command line and runs one job."""
    parser = argparse.ArgumentParser(prog="lendstar", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("admit", help="check raw tables, write accepted rows and the quarantine")
    p.add_argument("--raw", required=True)
    p.add_argument("--ops", required=True)
    p = sub.add_parser("clean", help="replace the admitted tables with cleaned versions")
    p.add_argument("--ops", required=True)
    p = sub.add_parser("refresh", help="admit, clean and rebuild in one run")
    p.add_argument("--raw", required=True)
    p.add_argument("--ops", required=True)
    p.add_argument("--dw", required=True)
    p = sub.add_parser("rebuild", help="rebuild the star schema from the cleaned tables")
    p.add_argument("--ops", required=True)
    p.add_argument("--dw", required=True)
    for name, text in (("hourly", "upsert dimensions, append recent financed orders"),
                       ("catch-up", "upsert dimensions, append every missing financed order")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--ops", required=True)
        p.add_argument("--dw", required=True)
        p.add_argument("--as-of", required=True)
        if name == "hourly":
            p.add_argument("--lookback", default="1 hour")
    p = sub.add_parser("undo", help="bring all warehouse tables back to before the last load, or to a recorded version")
    p.add_argument("--dw", required=True)
    p.add_argument("--version")
    p = sub.add_parser("unused-folders", help="list data folders that no table uses any more; deletes nothing")
    p.add_argument("--dw", required=True)
    p = sub.add_parser("compact", help="merge the small files that frequent loads leave in the fact")
    p.add_argument("--dw", required=True)
    p = sub.add_parser("report", help="run a named report over raw tables and write it as Parquet")
    p.add_argument("name")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = builder(f"lendstar-{args.command}").getOrCreate()
    from lendstar.plans import compaction, jobs
    from lendstar.sources.tables import read_operational

    if args.command == "admit":
        jobs.ingest_operational_tables(read_operational(spark, args.raw), _store(spark, args.ops))
    elif args.command == "clean":
        jobs.clean_operational_tables(_store(spark, args.ops)).show(truncate=False)
    elif args.command == "refresh":
        ops = _store(spark, args.ops)
        jobs.ingest_operational_tables(read_operational(spark, args.raw), ops)
        jobs.clean_operational_tables(ops)
        jobs.build_warehouse(ops, _store(spark, args.dw))
    elif args.command == "rebuild":
        jobs.build_warehouse(_store(spark, args.ops), _store(spark, args.dw))
    elif args.command in ("hourly", "catch-up"):
        lookback = args.lookback if args.command == "hourly" else None
        jobs.incremental_load(_store(spark, args.ops), _store(spark, args.dw), args.as_of, lookback)
    elif args.command == "undo":
        print(jobs.undo_load(_store(spark, args.dw), args.version))
    elif args.command == "unused-folders":
        jobs.unused_folders(_store(spark, args.dw)).show(1_000_000, truncate=False)
    elif args.command == "compact":
        compaction.compact_fact(_store(spark, args.dw)).show(1_000_000)
    elif args.command == "report":
        found = _reports()
        if args.name not in found:
            raise SystemExit(f"unknown report {args.name!r}; known: {', '.join(sorted(found))}")
        found[args.name](spark, args.root).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
