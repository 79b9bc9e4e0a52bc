"""Command line: run one job over a bronze folder.

    python -m wifiscope JOB BRONZE_ROOT [--output-root DIR] [--as-of TIME]
                        [--master URL] [--write DIR | --show N]

JOB is the name of a function in ``wifiscope.plans.jobs`` or
``wifiscope.plans.streaming_jobs`` (for example ``gold_network_metrics``,
``full_refresh`` or ``streaming_archive``).  The result is written as
Parquet with ``--write``, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from wifiscope.plans import jobs, streaming_jobs
from wifiscope.session import build_session


def _job(name: str):
    for module in (jobs, streaming_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wifiscope", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("bronze_root")
    parser.add_argument("--output-root")
    parser.add_argument("--as-of", help="run time in UTC, e.g. '2026-02-20 12:00:00'")
    parser.add_argument("--master")
    target = parser.add_mutually_exclusive_group()
    target.add_argument("--write", help="write the result as Parquet to this folder")
    target.add_argument("--show", type=int, default=20, help="print this many rows")
    args = parser.parse_args(argv)

    fn = _job(args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.output_root and "output_root" in params:
        kwargs["output_root"] = args.output_root
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    spark = build_session(master=args.master)
    result = fn(spark, args.bronze_root, **kwargs)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
