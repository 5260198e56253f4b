"""Command line: run one job over a folder of input tables."""

from __future__ import annotations

import argparse
import os
import sys

from tessera.jobs import JOBS, parse_settings
from tessera.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description="Run one tessera job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder holding the input tables")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job, such as k=5; may be repeated")
    parser.add_argument("--master", default=None, help="master URL; by default the launcher's, else local[*]")
    parser.add_argument("--shuffle-partitions", type=int, help="by default the launcher's setting or Spark's own")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    try:
        chosen = parse_settings(args.job, args.set)
    except ValueError as error:
        parser.error(str(error))
    launched = "SPARK_SUBMIT_OPTS" in os.environ or "PYSPARK_GATEWAY_PORT" in os.environ
    spark = build_session(args.master or (None if launched else "local[*]"), args.shuffle_partitions)
    df = JOBS[args.job](spark, args.input, **chosen)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
