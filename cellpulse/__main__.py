"""Run one job from the command line and write its result as Parquet.

    python -m cellpulse kpi_jobs.windowed_kpi_values /data/network /data/out/kpis

The first argument names a function of ``cellpulse.plans`` taking
``(spark, data_dir)``; the session comes from ``spark-submit`` settings or,
when run directly, a local session.
"""

from __future__ import annotations

import argparse
import importlib

from cellpulse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cellpulse")
    parser.add_argument("job", help="module.function below cellpulse.plans, e.g. kpi_jobs.kpi_file_job")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("out", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    module, func = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"cellpulse.plans.{module}"), func)
    spark = build_session(args.master)
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
