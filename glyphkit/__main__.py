"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files glyphkit.zip glyphkit/__main__.py images.class_ink_summary /data/graphemes /data/out/ink
    python -m glyphkit experiments.best_epoch /data/graphemes /data/out/best --show 20

The job is named ``<module>.<function>`` below ``glyphkit.plans`` and called as
``function(spark, tables_folder)``.  The session comes from the environment (``spark-submit``
settings, or a local session when run with plain Python).
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="glyphkit", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> below glyphkit.plans, e.g. images.preprocess")
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"glyphkit.plans.{module_name}"), function_name)

    from glyphkit.session import build_session
    spark = build_session(app=f"glyphkit {args.job}", master=args.master)
    result = job(spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
