"""Run one job from the command line.

    python -m skywatch JOB FOLDER [--output PATH] [--show N]

JOB is a job name such as ``country_stats`` or ``dashboard_kpis`` (``--list``
prints them all); FOLDER holds the landed tables.  With ``--output`` the result
is written there as Parquet (the folder must not exist yet); otherwise its first
rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from skywatch.plans import history, models, monitor, streams, telemetry
from skywatch.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for module in (telemetry, models, monitor, streams, history):
        for attr in dir(module):
            if attr.endswith("_job"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skywatch", description="Run one telemetry job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(f"skywatch-{args.job}")
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
