"""Command line: run one job over a folder of raw exports.

    python -m cinespark JOB BASE_DIR [--output DIR] [--save PATH] [--show N]

JOB is any job of ``cinespark.plans`` (its modules ``queries``, ``recommender``,
``streams`` and ``upkeep``; for example run_etl, recommend_content, stream_rating_stats). Without
``--save`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cinespark.plans import queries, recommender, streams, upkeep
from cinespark.session import OUTPUT_DIR_KEY, local_session
from cinespark.sources.sinks import write_parquet


def jobs() -> dict:
    found = {}
    for module in (queries, recommender, streams, upkeep):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            own = fn.__module__ == module.__name__ and not name.startswith("_")
            if own and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="cinespark", description="Run one cinespark job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("base_dir", help="folder holding <table>.parquet raw exports")
    parser.add_argument("--output", help=f"folder for stored tables (session setting {OUTPUT_DIR_KEY})")
    parser.add_argument("--save", help="write the job's result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    args = parser.parse_args(argv)
    extra = {OUTPUT_DIR_KEY: args.output} if args.output else {}
    spark = local_session(app=f"cinespark-{args.job}", extra=extra)
    result = known[args.job](spark, args.base_dir)
    if args.save:
        write_parquet(result, args.save)
    else:
        result.show(args.show, truncate=80)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
