"""Run one query over a folder of tables from the command line.

    python -m blotter <query> <folder> [--output PATH] [--show N]

``<folder>`` holds ``incident_reports.parquet``, ``incident_csv_lines.parquet``
and ``police_districts.parquet``; ``<query>`` is a function name in
``blotter.catalog`` (for example ``district_report`` or ``full_analysis_run``).
The result is written as Parquet to ``--output`` or shown.
"""

from __future__ import annotations

import argparse
import inspect

from blotter import catalog
from blotter.session import build_session


def main() -> None:
    names = sorted(
        n
        for n, f in vars(catalog).items()
        if inspect.isfunction(f)
        and f.__module__ == catalog.__name__
        and not n.startswith("_")
        and list(inspect.signature(f).parameters) == ["spark", "folder"]
    )
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=names)
    parser.add_argument("folder")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args()
    spark = build_session(f"blotter-{args.query}")
    result = getattr(catalog, args.query)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
