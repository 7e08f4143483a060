"""Run one query or job from the command line.

    python -m streamtally alerts.alert_changelog /data/tables --out /data/out/changelog
    python -m streamtally jobs.alert_counter_job /data/tables --show 20

The first argument names a function ``f(spark, data_dir)`` in
``streamtally.plans.<module>``. With ``--out`` the result is written as
Parquet (overwriting that folder); otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from streamtally.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streamtally", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="plans module and function, e.g. alerts.alert_changelog")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.partition(".")
    module = importlib.import_module(f"streamtally.plans.{module_name}")
    query = getattr(module, function_name)
    spark = build_session(args.master)
    result = query(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
