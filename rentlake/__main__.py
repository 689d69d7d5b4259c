"""Run one job from the command line and store its result.

    spark-submit --py-files rentlake.zip -m rentlake medallion.medallion_refresh /data/feed --output /data/out/refresh

The job is named ``<module>.<function>`` after ``rentlake.plans`` (for
example ``medallion.state_rent_ranking`` or ``loads.gold_incremental_refresh``);
it is called with the session and the feed folder, and the DataFrame it
returns is written as Parquet to ``--output`` (or its first rows are shown
when no output is given).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module_name, _, function_name = job.partition(".")
    if not function_name:
        raise SystemExit(f"name the job as <module>.<function>, got {job!r}")
    module = importlib.import_module(f"rentlake.plans.{module_name}")
    fn = getattr(module, function_name, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"no job {function_name!r} in rentlake.plans.{module_name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rentlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under rentlake.plans")
    parser.add_argument("tables_dir", help="folder holding the feed tables as Parquet")
    parser.add_argument("--output", help="where to write the result as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"rentlake {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
