"""Run one job from the command line, for example under spark-submit.

    python -m roadpulse daily_point_summary /data/traffic --show 20
    spark-submit --py-files roadpulse.zip roadpulse/__main__.py \
        window_features_batch /data/traffic --output /data/out/windows

The session comes from the launcher (master, memory, ``spark.checkpoint.dir``);
without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from roadpulse import jobs


def available_jobs() -> list[str]:
    """Names of the functions in ``roadpulse.jobs`` that take (spark, tables_dir) and return rows."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        returns_rows = sig.return_annotation in ("DataFrame", DataFrame)
        if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns_rows:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("tables_dir", help="folder holding flow_messages, flow_responses, monitored_points")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"roadpulse-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
