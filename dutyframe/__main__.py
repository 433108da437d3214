"""Command line: run one job over a folder of input tables and write its result.

    python -m dutyframe <job> <input_root> <output_path> [--csv]

The session is taken from the environment (``spark-submit`` settings); the
checkpoint folder, needed by the streaming and iterative jobs, must be set as
``spark.checkpoint.dir`` to a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from dutyframe.jobs.catalog import JOBS, LAYOUT, ORDER
from dutyframe.session import build_session
from dutyframe.sources.outputs import write_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="dutyframe", description="Run a tariff panel job and write its result.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output_path", help="folder to write the result to (replaced)")
    parser.add_argument("--csv", action="store_true", help="write gzip CSV with a header instead of Parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    df = JOBS[args.job](spark, args.input_root)
    write_table(df, args.output_path, LAYOUT.get(args.job, ()), "csv" if args.csv else "parquet",
                order_by=ORDER.get(args.job, ()))


if __name__ == "__main__":
    main()
