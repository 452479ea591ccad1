"""Run one job from the command line (also under ``spark-submit``).

    python -m lakekit plans.refinement:gold_customer_analytics_job \\
        --tables /data/tables --out /data/out/gold --format parquet

The job is named as ``module:function`` under ``lakekit``; it is called with the
session and ``--tables``, plus ``--param key=value`` keyword arguments.  The
result is written to ``--out`` (or shown when ``--out`` is omitted).
"""

from __future__ import annotations

import argparse
import importlib
import json

from lakekit.session import build_session, sizing_conf


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakekit", description="Run a lakekit job.")
    parser.add_argument("job", help="module:function under lakekit, e.g. plans.refinement:gold_customer_analytics_job")
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="where to write the result; shown on the console when omitted")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    parser.add_argument("--param", action="append", default=[], help="keyword argument key=value (JSON values allowed)")
    parser.add_argument("--input-bytes", type=int, help="expected input size, to size partitions")
    parser.add_argument("--cores", type=int, default=0, help="total executor cores, with --input-bytes")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"lakekit.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    conf = sizing_conf(args.input_bytes, args.cores or 1) if args.input_bytes else None
    spark = build_session(f"lakekit:{func_name}", conf=conf)
    df = job(spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.format(args.format).mode(args.mode).save(args.out)
    else:
        df.show(truncate=False)


if __name__ == "__main__":
    main()
