"""Command line: ``python -m loanscope JOB DATA_DIR [--output PATH] [--format parquet|csv|json]``.

Runs one job over the portfolio tables in ``DATA_DIR`` and writes its result
to ``--output`` (or shows the first rows when no output is given). The job
``settings_run`` also takes every field of its settings, such as
``--grace-days 10 --z-threshold 2``. ``analysis_run`` takes these too, and which
features, score bins and customer segment to look at:
``--features ciudad,age --ranking-bins 5 --segment '[{"variable": "age", "minimum": 25}]'``.
"""

from __future__ import annotations

import argparse
import json
from dataclasses import fields

from pyspark.sql import SparkSession

from loanscope.operators.segments import Constraint
from loanscope.plans.catalog import JOBS
from loanscope.plans.settings import Analysis, Settings


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="loanscope", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet")
    for f in fields(Settings):
        parser.add_argument("--" + f.name.replace("_", "-"), type=type(f.default), help=f"of settings_run and analysis_run (default {f.default})")
    parser.add_argument("--features", type=lambda names: tuple(names.split(",")), help="of analysis_run, divided by commas (default: all)")
    parser.add_argument("--insight-bins", type=int, help="of analysis_run (default: the raw score)")
    parser.add_argument("--ranking-bins", type=int, help="of analysis_run (default: the raw score)")
    parser.add_argument("--segment", type=lambda text: tuple(Constraint(**c) for c in json.loads(text)), help="of analysis_run: a list of constraints (default: every row)")
    args = parser.parse_args(argv)
    chosen = {f.name: getattr(args, f.name) for f in fields(Settings) if getattr(args, f.name) is not None}
    views = {f.name: getattr(args, f.name) for f in fields(Analysis) if getattr(args, f.name, None) is not None}
    if (chosen and args.job not in ("settings_run", "analysis_run")) or (views and args.job != "analysis_run"):
        parser.error("settings apply to settings_run and analysis_run only, views to analysis_run only")
    spark = SparkSession.builder.appName(f"loanscope-{args.job}").getOrCreate()
    settings = {"settings_run": [Settings(**chosen)], "analysis_run": [Analysis(Settings(**chosen), **views)]}
    result = JOBS[args.job](spark, args.data_dir, *settings.get(args.job, []))
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
