"""Run one named job: ``python -m tidemark JOB BASE_DIR [--output PATH] [--show N]``.

The job reads the feeds below BASE_DIR; its result is written as Parquet
to PATH, which must not exist yet, or printed.  Side outputs, such as
warnings or unreadable lines, are written beside it as PATH-NAME.
"""

from __future__ import annotations

import argparse

from tidemark.catalog import jobs, side_outputs
from tidemark.session import create_session


def main(argv: list[str] | None = None) -> None:
    catalog = jobs()
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("base_dir", help="folder holding <feed>.parquet for each feed")
    parser.add_argument("--output", help="write the result here as Parquet (a new path)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    spark = create_session(f"tidemark-{args.job}", master=args.master)
    result = catalog[args.job](spark, args.base_dir)
    if args.output:
        result.write.parquet(args.output)
        for name, side in side_outputs().get(args.job, {}).items():
            side(spark, args.base_dir).write.parquet(f"{args.output.rstrip('/')}-{name}")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
