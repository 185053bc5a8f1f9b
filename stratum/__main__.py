"""Run one daily load from the command line.

Example (any Spark deployment; the lake and control table paths are shared
folders)::

    spark-submit --py-files stratum.zip stratum/__main__.py \\
        --lake hdfs:///lake --control hdfs:///exports/meta_data.parquet \\
        --source-dir hdfs:///exports --run-time "2024-07-01 06:05:00" --parallel 8

Loading the same run time again finishes a failed run: stages that already
succeeded are skipped.  The run's audit rows are printed at the end.
A JDBC source or serving database is configured from Python instead (see the
README), as its options carry credentials.
"""

from __future__ import annotations

import argparse
import datetime as dt

from stratum.lake import Lake
from stratum.plans import jobs
from stratum.session import build_session
from stratum.sources.tables import ParquetSource


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stratum", description="Run one daily load.")
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument("--control", help="control table (Parquet); needed on the first run")
    parser.add_argument("--source-dir", required=True, help="folder of {table}.parquet sources")
    parser.add_argument("--run-time", default=None, help="run time, default now (minute)")
    parser.add_argument("--tables", nargs="*", default=None, help="load only these tables")
    parser.add_argument("--parallel", type=int, default=1, help="tables loaded at once")
    parser.add_argument(
        "--quarantine", action="store_true", help="set ambiguous keys aside instead of stopping the table"
    )
    parser.add_argument(
        "--bronze-quarantine", action="store_true", help="set repeats and rows without key or watermark aside"
    )
    args = parser.parse_args(argv)

    run_time = args.run_time or dt.datetime.now().replace(second=0, microsecond=0)
    spark = build_session("stratum-daily-load")
    ctx = jobs.LoadContext(spark, Lake(args.lake), run_time, source=ParquetSource(args.source_dir))
    control = spark.read.parquet(args.control) if args.control else None
    audit = jobs.medallion_load(
        ctx,
        control,
        tables=args.tables,
        parallel_tables=args.parallel,
        quarantine=args.quarantine,
        bronze_quarantine=args.bronze_quarantine,
    )
    audit.orderBy("table_name", "Layer").show(1000, truncate=False)


if __name__ == "__main__":
    main()
