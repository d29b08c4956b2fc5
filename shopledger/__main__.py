"""Run one report, import or writing job from the command line.

    python -m shopledger <job> <root> [--out FOLDER] [--format csv|json|parquet] [--show N]
                         [--set NAME=VALUE ...]

``root`` is the folder of Parquet tables. Reports and imports are written to
``--out`` when given (an existing folder is an error), otherwise their first
rows are printed. Writing jobs print the list of what they wrote.
``--set`` gives a job one of its own settings, such as ``--set start_month=2024-01``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopledger.plans import imports, jobs, reports
from shopledger.sources.tables import export_report


def available_jobs() -> dict:
    found = {}
    for module in (reports, imports, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.startswith("current_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m shopledger", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("root", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=("csv", "json", "parquet"))
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings", help="a setting of the job")
    args = parser.parse_args(argv)
    settings = dict(s.partition("=")[::2] for s in args.settings)
    unknown = settings.keys() - set(list(inspect.signature(found[args.job]).parameters)[2:])
    if unknown:
        parser.error(f"{args.job} has no setting {', '.join(sorted(unknown))}")

    from pyspark.sql import SparkSession

    # A batch run from the command line needs no web UI.
    spark = SparkSession.builder.appName(f"shopledger-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = found[args.job](spark, args.root, **settings)
    if args.out:
        export_report(result, args.out, args.format)
        print(f"wrote {args.job} to {args.out} as {args.format}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
