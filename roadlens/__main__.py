"""Run one query from the command line.

    python -m roadlens QUERY DATA_DIR [--show N] [--out PATH] [--format parquet|csv]

``QUERY`` is a function name of :mod:`roadlens.queries`. Without ``--out`` the
first ``N`` rows are printed; with it the full result is written to ``PATH``
(which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from roadlens import queries


def available() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadlens", description="Run a roadlens query.")
    parser.add_argument("query", choices=available())
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"roadlens-{args.query}").getOrCreate()
    result = getattr(queries, args.query)(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
