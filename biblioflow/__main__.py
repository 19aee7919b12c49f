"""Run one job over a folder of tables: ``python -m biblioflow JOB DATA_DIR``.

``--output PATH`` stores the job's result as Parquet (replacing what is
there); otherwise ``--show N`` prints the first rows.  With spark-submit:
``spark-submit --py-files biblioflow.zip -m biblioflow stock_batch_replay s3://bucket/tables``
or any launcher that runs this module.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from biblioflow.plans import book_jobs, catalogue_jobs, circulation_jobs, stock_jobs, stream_jobs, text_jobs


def _is_job(fn) -> bool:
    """A job is a function of (spark, data_dir) whose other parameters all have defaults."""
    if not inspect.isfunction(fn):
        return False
    params = list(inspect.signature(fn).parameters.values())
    required = [p.name for p in params if p.default is inspect.Parameter.empty]
    return required == ["spark", "data_dir"]


JOBS = {
    name: fn
    for module in (catalogue_jobs, book_jobs, circulation_jobs, stock_jobs, stream_jobs, text_jobs)
    for name, fn in vars(module).items()
    if not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__ and _is_job(fn)
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="biblioflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the tables as Parquet")
    parser.add_argument("--output", help="store the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not storing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"biblioflow-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
