"""Run one job from the command line.

    python -m dinerank <job> <table folder> [--out <folder>] [--show N] [--master local[8]]
        [--store <folder>] [--category C] [--neighborhood N] [--cuisine T] [--price 1-4] [--limit K]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. ``python -m dinerank --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from dinerank import jobs


def available_jobs() -> dict:
    """Public job functions of ``dinerank.jobs`` taking (spark, folder)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dinerank", description="Run one dinerank job over a table folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder; an existing one is refused)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--store", help="the lasting store that the job reads or advances")
    for name, kind in {"category": str, "neighborhood": str, "cuisine": str, "price": int, "limit": int}.items():
        parser.add_argument(f"--{name}", type=kind, help="filter of the recommendations job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return
    if args.job not in found or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    given = {k: v for k in ("store", "category", "neighborhood", "cuisine", "price", "limit") if (v := getattr(args, k)) is not None}
    if unknown := set(given) - set(inspect.signature(found[args.job]).parameters):
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    from dinerank.session import build_session

    spark = build_session(f"dinerank-{args.job}", master=args.master)
    result = found[args.job](spark, args.folder, **given)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
