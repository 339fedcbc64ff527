"""Command line: run one job over a data folder and show or save its result.

    python -m starload reports.starts_by_platform_site /data/video
    python -m starload feeds.batch_star_load /data/video --out /data/out/star --format parquet

The job is named as ``<module>.<function>`` under ``starload.plans`` or ``starload.streaming``
(``streaming.jobs.stream_star_load``). The session comes from ``spark-submit`` or, when run
with plain ``python``, a local one.
"""

from __future__ import annotations

import argparse
import importlib

from starload.session import build_session


def resolve(name: str):
    module, _, function = name.rpartition(".")
    package = "starload" if module.startswith("streaming") else "starload.plans"
    return getattr(importlib.import_module(f"{package}.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starload", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function, such as reports.top_videos")
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result to this new folder (it must not exist)")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv)")
    parser.add_argument("--master", default="local[*]", help="master when run without spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = resolve(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
