"""Run one query over a folder of tables: `python -m tripyard <query> <folder> [--out PATH]`.

With --out the result is written there as Parquet (the folder must not exist);
otherwise the first rows are shown. On a cluster, submit it with spark-submit
and ship the package with --py-files.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tripyard.plans import queries
from tripyard.session import configure


def available() -> list[str]:
    return sorted(
        name for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripyard", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=available())
    parser.add_argument("folder", help="folder holding trip_records.parquet, stg_snapshot.parquet, ...")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"tripyard-{args.query}").getOrCreate())
    df = getattr(queries, args.query)(spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
