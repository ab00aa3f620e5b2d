"""Run one job from the command line: ``python -m medlake [job] <tables_dir> [--rows N]``.

The default job is ``landed_top_conditions``: Condition pages to bronze (rejects set aside) to a first history to
the ten most common current conditions. Any job in ``medlake.plans.jobs`` or ``medlake.plans.workflows`` taking
``(spark, tables_dir)`` can be named. The session uses UTC and adaptive execution; ``spark.checkpoint.dir``
(from spark-defaults or ``--conf``) names the shared folder that layers are written to.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from medlake.plans import jobs, workflows


def find_job(name: str):
    for module in (jobs, workflows):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m medlake", description=__doc__.splitlines()[0])
    parser.add_argument("args", nargs="+", help="[job] tables_dir")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    opts = parser.parse_args(argv)
    name, tables_dir = (opts.args[0], opts.args[1]) if len(opts.args) > 1 else ("landed_top_conditions", opts.args[0])
    spark = (
        SparkSession.builder.appName(f"medlake-{name}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    find_job(name)(spark, tables_dir).show(opts.rows, truncate=False)


if __name__ == "__main__":
    main()
