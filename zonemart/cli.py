"""Command line for the scheduled jobs: ``python -m zonemart.cli <job> --root … --target …``.

Each sub-command runs one job against the session ``spark-submit`` provides
(``zonemart.session.configure`` applies the settings the jobs rely on) and
prints what it wrote. The run time defaults to now, and the run date to the
local (UTC-3) date of the run time.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession


def _run_ts(text: str | None) -> dt.datetime:
    return dt.datetime.fromisoformat(text) if text else dt.datetime.utcnow().replace(microsecond=0)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="zonemart", description="Run one lake job.")
    p.add_argument("job", choices=["star", "ods", "grid", "trades", "trades-backfill", "billing-average"])
    p.add_argument("--root", required=True, help="lake root holding the source tables or landed drops")
    p.add_argument("--target", required=True, help="where the job writes")
    p.add_argument("--run-ts", default=None, help="ISO run time (default: now, UTC)")
    p.add_argument("--run-date", default=None, help="yyyy-MM-dd (default: local date of the run time)")
    p.add_argument("--kind", default=None, help="grid bulletin kind; the grid job needs it")
    p.add_argument("--start", default=None, help="first date of a backfill")
    p.add_argument("--end", default=None, help="last date of a backfill")
    p.add_argument("--skip-corrupt", action="store_true", help="skip unreadable files instead of failing")
    args = p.parse_args(argv)
    if args.job == "grid" and args.kind is None:
        p.error("the grid job needs --kind")

    from zonemart.context import resolve_date
    from zonemart.session import configure

    spark = configure(SparkSession.builder.getOrCreate())
    run_ts = _run_ts(args.run_ts)
    run_date = args.run_date or resolve_date(None, run_ts).isoformat()
    if args.job == "star":
        from zonemart.plans.crm.star import refresh_star_schema

        out = {r["tabela"]: r["linhas"] for r in refresh_star_schema(spark, args.root, args.target, run_ts).collect()}
    elif args.job == "ods":
        from zonemart.plans.crm.facts import refresh_ods

        out = refresh_ods(spark, args.root, args.target, run_ts=run_ts, skip_corrupt=args.skip_corrupt)
    elif args.job == "grid":
        from zonemart.plans.grid.feeds import run_grid_feed

        out = {args.kind: run_grid_feed(spark, args.root, args.target, args.kind, run_date, run_ts)}
    elif args.job == "trades":
        from zonemart.plans.trades.reports import run_daily_trades

        out = {run_date: run_daily_trades(spark, args.root, args.target, run_date, run_ts).count()}
    elif args.job == "trades-backfill":
        from zonemart.plans.trades.reports import backfill_trades, read_reports

        table = backfill_trades(spark, read_reports(spark, args.root), args.target, args.start, args.end, run_ts)
        out = {"rows": table.count()}
    else:
        from zonemart.plans.billing.feed import export_monthly_invoice_average

        export_monthly_invoice_average(spark, args.root, args.target)
        out = {"written": args.target}
    print(json.dumps(out, default=str))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
