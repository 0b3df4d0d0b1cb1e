"""Run one named job and write its result as parquet.

    python -m sharedcare top_specialists /data/referrals /out/top --param specialty=Urology --param k=10
    python -m sharedcare --list

The job name is a function of ``sharedcare.plans`` taking ``(spark, data_dir)``;
``--param`` values are passed as keyword arguments (integers and decimals are
converted).  The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import sharedcare.plans as plans_pkg


def available_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        if info.name in ("common", "sqltext"):
            continue
        mod = importlib.import_module(f"sharedcare.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "data_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_folder and rest_optional and sig.return_annotation == "DataFrame":
                jobs[name] = fn
    return jobs


def _value(job, name: str, text: str):
    """A parameter's text as the type the job declares for it; text such as ``02101`` stays text."""
    if name not in inspect.signature(job).parameters:
        raise ValueError(f"{job.__name__} has no parameter {name}")
    declared = str(inspect.signature(job).parameters[name].annotation)
    for kind in (int, float):
        if kind.__name__ in declared:
            return kind(text)
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sharedcare", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--mode", default="error", help="save mode of the output (error, overwrite, append)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error(f"give a known job, a data folder and an output folder (see --list); got {args.job!r}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sharedcare-{args.job}").getOrCreate()
    kwargs = dict(p.split("=", 1) for p in args.param)
    result = jobs[args.job](spark, args.data_dir, **{k: _value(jobs[args.job], k, v) for k, v in kwargs.items()})
    result.write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
