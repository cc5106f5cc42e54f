"""Run one job from the command line and save or show its result.

    python -m doclabel.cli word_count --tables /data/tables --out /data/results/word_count
    spark-submit --py-files doclabel.zip doclabel/cli.py train_and_evaluate --tables /data/tables --show

Jobs that take a class pair accept ``--positive`` and ``--negative``, jobs that use a
saved model its folder as ``--model-dir``, and ``ingest_text_folder`` the ``--folder`` of
text files.  ``--run-dir`` keeps a job's own tables, such as a trained model, in a folder.  The
session comes from the environment (``spark-submit`` settings); stage tables
go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from doclabel.plans import corpus_jobs, maintenance_jobs, multi_jobs, pair_jobs, resume, saved_jobs, stored_jobs


# Options that only some jobs take, and the parameters whose names differ.
OPTIONS = {
    "positive": "positive class",
    "negative": "negative class",
    "model_dir": "folder of a saved model",
    "folder": "folder holding input/<split>/<label>/<file>",
    "run_dir": "folder for the tables that the job writes (must not hold any yet)",
}
PARAMETERS = {"run_dir": "out_dir"}


def job_catalog() -> dict:
    """Every public job function by name."""
    from doclabel.streaming import jobs as streaming_jobs

    catalog = {}
    for module in (corpus_jobs, pair_jobs, saved_jobs, stored_jobs, multi_jobs, maintenance_jobs, resume, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and fn.__annotations__.get("return") == "DataFrame":
                catalog[name] = fn
    return catalog


def main(argv: list[str] | None = None) -> int:
    catalog = job_catalog()
    parser = argparse.ArgumentParser(prog="doclabel", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("--tables", help="folder holding the input tables as <name>.parquet")
    for option, text in OPTIONS.items():
        parser.add_argument(f"--{option.replace('_', '-')}", help=text)
    parser.add_argument("--out", help="write the result as Parquet to this folder (must not exist)")
    parser.add_argument("--show", action="store_true", help="print the first rows")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"doclabel-{args.job}").getOrCreate()
    fn = catalog[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    for option in OPTIONS:
        value, name = getattr(args, option), PARAMETERS.get(option, option)
        if value is not None:
            if name not in params:
                parser.error(f"{args.job} takes no --{option.replace('_', '-')}")
            kwargs[name] = value
        elif name in params and params[name].default is inspect.Parameter.empty:
            parser.error(f"{args.job} needs --{option.replace('_', '-')}")
    if args.tables is None and "folder" not in params:
        parser.error(f"{args.job} needs --tables")
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
