"""Run one job from the command line and deliver its result as a table.

    spark-submit --py-files namelink.zip namelink/__main__.py match_normalized /data/in /data/out/layer_2
    python -m namelink match_normalized /data/in /data/out/layer_2 --master "local[8]"

The input folder holds policies.parquet, registry.parquet, registry_updates.parquet
and match_reviews.parquet.  The result is written to the output folder as a new
committed version (see :mod:`namelink.sources.sinks`).
"""

from __future__ import annotations

import argparse
import sys

from namelink.plans import jobs as batch_jobs
from namelink.session import build_session
from namelink.sources.sinks import write_table
from namelink.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Job name -> function taking (spark, folder)."""
    found = {}
    for module in (batch_jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="namelink", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("output", help="folder to deliver the result to")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    path = write_table(jobs[args.job](spark, args.folder), args.output, args.format)
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
