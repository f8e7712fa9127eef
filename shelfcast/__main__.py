"""Run one job from the command line and write its result as Parquet.

    python -m shelfcast JOB BASE_DIR OUTPUT [--master local[*]] [--shuffle-partitions N]

JOB is the name of a job in shelfcast.plans (e.g. clean_training_panel, recover_lost_demand,
forecast_new_days); BASE_DIR holds the input tables; OUTPUT is the folder the result is written to.
Under spark-submit the master comes from the submit command and --master is ignored.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["assortment", "feed", "features", "weather", "enriched", "recovery", "recover", "model",
                "forecasts", "streams", "monitoring"]


def find_job(name: str):
    """The job function called `name` in one of the plan modules."""
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"shelfcast.plans.{module_name}")
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession

    from shelfcast.session import build_session
    active = SparkSession.getActiveSession()
    spark = active or build_session(master=args.master, shuffle_partitions=args.shuffle_partitions or 8)
    if args.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
    result = find_job(args.job)(spark, args.base_dir)
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
