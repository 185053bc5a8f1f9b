"""Readers for source systems and table folders.

A *source system* is where the extract step reads a table by name.  Two kinds
are supported:

* :class:`JdbcSource` -- a relational database reached over JDBC.  Filters on
  the returned DataFrame (such as the high-water-mark predicate) are pushed to
  the database by Catalyst, and a numeric column can split the read into
  parallel ranges.
* :class:`ParquetSource` -- a folder holding one ``{name}.parquet`` dataset per
  table, such as an export of the source database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stratum.operators.watermark import watermark_filter


def table_path(tables_dir: str, name: str) -> str:
    """Path of the dataset of table ``name`` in a table folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class ParquetSource:
    """A source system whose tables are Parquet datasets in one folder.

    With ``tables`` only the named ones belong to it.
    """

    tables_dir: str
    tables: tuple[str, ...] | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        if self.tables is not None and table_name not in self.tables:
            raise LookupError(f"the source has no table {table_name}")
        return read_table(spark, self.tables_dir, table_name)


@dataclass(frozen=True)
class JdbcSource:
    """A source database reached over JDBC.

    ``options`` carries the driver, credentials and any reader option.  A table
    listed in ``partition_columns`` is read in ``num_partitions`` parallel
    ranges of that numeric column; the range bounds are fetched from the
    database first, so no rows fall outside them.
    """

    url: str
    options: dict[str, str] = field(default_factory=dict)
    partition_columns: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 8
    fetch_size: int = 10_000

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        column = self.partition_columns.get(table_name)
        return jdbc_full_extract(
            spark,
            self.url,
            table_name,
            options=self.options,
            partition_column=column,
            num_partitions=self.num_partitions,
            fetch_size=self.fetch_size,
        )


def _jdbc_reader(spark: SparkSession, url: str, options: dict[str, str], fetch_size: int):
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("fetchsize", str(fetch_size))
        # Source timestamps carry no zone; read them as timestamp_ntz so no
        # session-zone shift is applied.
        .option("preferTimestampNTZ", "true")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader


def jdbc_full_extract(
    spark: SparkSession,
    url: str,
    table_name: str,
    options: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read every row and column of a source table.

    With ``partition_column`` the read runs as ``num_partitions`` parallel range
    queries.  The bounds only shape the ranges: Spark's first and last ranges
    are open-ended, so every row is read exactly once whatever the bounds.
    """
    options = dict(options or {})
    reader = _jdbc_reader(spark, url, options, fetch_size)
    if not partition_column:
        return reader.option("dbtable", table_name).load()
    bounds = (
        _jdbc_reader(spark, url, options, fetch_size)
        .option(
            "query",
            f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
            f"FROM {table_name}",
        )
        .load()
        .collect()[0]
    )
    if bounds["lo"] is None:
        return reader.option("dbtable", table_name).load()
    return (
        reader.option("dbtable", table_name)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(int(bounds["hi"]) + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def jdbc_incremental_extract(
    spark: SparkSession,
    url: str,
    table_name: str,
    watermark_column: str,
    mark,
    options: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read only source rows whose watermark is strictly past ``mark``.

    The predicate is an ordinary column filter; Catalyst pushes it into the
    JDBC query, so the database applies it and only changed rows travel.
    """
    source = jdbc_full_extract(
        spark,
        url,
        table_name,
        options=options,
        partition_column=partition_column,
        num_partitions=num_partitions,
    )
    return watermark_filter(source, "INC", watermark_column, mark)
