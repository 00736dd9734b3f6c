"""Run one analysis and save its result.

    spark-submit -m quarry most_volatile_tickers --data s3://bucket/bars --out s3://bucket/out
    python -m quarry list

Parameters of the analysis are passed as ``--param name=value`` (values are read as Python
literals when possible, for example ``k=10`` or ``keywords=['entrega']``).
"""

from __future__ import annotations

import argparse
import ast
import sys

from quarry.jobs import available
from quarry.session import build_session


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="analysis name, or 'list'")
    parser.add_argument("--data", help="folder holding the input tables (<table>.parquet)")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, noop)")
    parser.add_argument("--mode", default="errorifexists", help="save mode")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--master", default=None, help="Spark master (default: the launcher's)")
    args = parser.parse_args(argv)
    jobs = available()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.data:
        parser.error(f"unknown job {args.job!r} or missing --data")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master, app_name=f"quarry-{args.job}")
    df = jobs[args.job](spark, args.data, **{k: _value(v) for k, v in params.items()})
    writer = df.write.format(args.format).mode(args.mode)
    if args.format == "noop":
        writer.save()
    elif not args.out:
        df.show(50, truncate=False)
    else:
        writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
