"""Lake layout: where each layer keeps its data, and versioned tables.

Under one root folder (any Hadoop file system: HDFS, object stores, local):

=========  ==========================================  ====================
layer      folder                                      catalog name
=========  ==========================================  ====================
landing    ``landing/{d}/{c}/{stamp}/{t}.parquet``      none
bronze     ``bronze/{d}/{c}/{t}/{stamp}/``              ``bronze_{d}_{c}.{t}``
silver     ``silver/{d}/{c}/{t}/{stamp}/``              ``silver_{d}_{c}.{t}``
gold       ``gold/{d}/{c}/{t}/{stamp}/``                ``{d}_{c}.{t}``
=========  ==========================================  ====================

``d`` is the domain, ``c`` the classification, ``t`` the table and ``stamp``
the run time as ``yyyy/MM/dd/HHmm``.  The stamped folders of bronze, silver
and gold are per-run snapshots.

Plain Parquet has no atomic replace and a table cannot be overwritten while it
is being read, so every state of a silver, gold or control table is written
to a new folder ``tables/{database}/{table}/{version}/`` and the catalog name
is then pointed at it with ``CREATE OR REPLACE VIEW``.  The current version
is the newest one with a ``_SUCCESS`` marker, so an unfinished write is
never read.  One writer per table is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.expressions import stamp_of

_VERSION_WIDTH = 8

# Each layer keeps whole tables, so their files are packed tighter than by default.
COMPRESSION = "zstd"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, sorted."""
    fs, hpath = _hadoop_fs(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return sorted(str(s.getPath().toString()) for s in found)


def quote_name(name: str) -> str:
    """Quote one identifier part for SQL text."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Lake:
    """A lake root and the paths and names of its layers."""

    root: str

    # -- folders ---------------------------------------------------------
    def landing_path(self, domain: str, classification: str, run_time, table: str) -> str:
        return f"{self.root}/landing/{domain}/{classification}/{stamp_of(run_time)}/{table}.parquet"

    def landing_glob(self, domain: str, classification: str, table: str) -> str:
        return f"{self.root}/landing/{domain}/{classification}/*/*/*/*/{table}.parquet"

    def snapshot_path(self, layer: str, domain: str, classification: str, table: str, run_time) -> str:
        return f"{self.root}/{layer}/{domain}/{classification}/{table}/{stamp_of(run_time)}"

    def snapshot_glob(self, layer: str, domain: str, classification: str, table: str) -> str:
        return f"{self.root}/{layer}/{domain}/{classification}/{table}/*/*/*/*"

    def audit_path(self) -> str:
        return f"{self.root}/audit/ingestion_log"

    def versions_path(self, database: str, table: str) -> str:
        return f"{self.root}/tables/{database}/{table}"

    def applied_runs_path(self, database: str, table: str) -> str:
        return f"{self.root}/state/applied_runs/{database}/{table}"

    def changes_path(self, database: str, table: str) -> str:
        return f"{self.root}/state/changes/{database}/{table}"

    # -- catalog names ----------------------------------------------------
    @staticmethod
    def layer_database(layer: str, domain: str, classification: str) -> str:
        if layer == "gold":
            return f"{domain}_{classification}"
        return f"{layer}_{domain}_{classification}"

    def layer_name(self, layer: str, domain: str, classification: str, table: str) -> str:
        return f"{self.layer_database(layer, domain, classification)}.{table}"


# --------------------------------------------------------------------------
# Versioned tables


def version_dirs(spark: SparkSession, lake: Lake, database: str, table: str) -> list[str]:
    """Version folders ``{number}`` or ``{number}-{run tag}``, oldest first."""
    names = [
        d for d in list_dirs(spark, lake.versions_path(database, table))
        if d.split("-", 1)[0].isdigit()
    ]
    return sorted(names, key=lambda d: int(d.split("-", 1)[0]))


def run_tag(run_time) -> str:
    """Compact run tag of a version folder: the run stamp without slashes."""
    return stamp_of(run_time).replace("/", "")


def current_version_path(spark: SparkSession, lake: Lake, database: str, table: str) -> str | None:
    """Folder of the newest complete version, or None if there is none."""
    base = lake.versions_path(database, table)
    for version in reversed(version_dirs(spark, lake, database, table)):
        path = f"{base}/{version}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def register_view(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Point the catalog name ``database.table`` at the Parquet folder ``path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")
    location = path.replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_name(database)}.{quote_name(table)} AS "
        f"SELECT * FROM parquet.`{location}`"
    )


def next_version(spark: SparkSession, lake: Lake, database: str, table: str) -> str:
    """The number that the table's next version gets."""
    versions = version_dirs(spark, lake, database, table)
    number = int(versions[-1].split("-", 1)[0]) + 1 if versions else 1
    return f"{number:0{_VERSION_WIDTH}d}"


def write_version(
    spark: SparkSession,
    lake: Lake,
    database: str,
    table: str,
    df: DataFrame,
    partition_by: list[str] | None = None,
    run_time=None,
    tag: str | None = None,
) -> str:
    """Write ``df`` as the next version of a table and point its name at it.

    The previous version stays untouched until the new one has committed, so
    ``df`` may read the table it replaces.  ``run_time`` tags the version
    with the run that wrote it; ``tag`` sets another tag (such as a stream's
    batch id).
    """
    name = next_version(spark, lake, database, table)
    if run_time is not None:
        tag = run_tag(run_time)
    if tag is not None:
        name = f"{name}-{tag}"
    path = f"{lake.versions_path(database, table)}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)
    register_view(spark, database, table, path)
    return path


def read_current(spark: SparkSession, lake: Lake, database: str, table: str) -> DataFrame | None:
    """The current version of a table by path, or None if it was never written.

    Reading does not touch the catalog; names are pointed at versions when
    they are written (:func:`write_version`) or by :func:`register_all`.
    """
    path = current_version_path(spark, lake, database, table)
    if path is None:
        return None
    return spark.read.parquet(path)


def register_all(spark: SparkSession, lake: Lake) -> list[str]:
    """Register the current version of every table of the lake (new sessions)."""
    names = []
    for database in list_dirs(spark, f"{lake.root}/tables"):
        for table in list_dirs(spark, f"{lake.root}/tables/{database}"):
            path = current_version_path(spark, lake, database, table)
            if path is not None:
                register_view(spark, database, table, path)
                names.append(f"{database}.{table}")
    return names


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with ``schema`` (the target of a first load).

    The limit tells Spark that it is empty, so joins with it are left out.
    """
    return spark.createDataFrame([], schema).limit(0)


def stamp_from_path(path_column: str, table: str) -> F.Column:
    """The run stamp inside a landing file path ``.../{stamp}/{table}.parquet/...``."""
    pattern = r"/(\d{4}/\d{2}/\d{2}/\d{4})/" + table.replace(".", r"\.") + r"\.parquet/"
    return F.regexp_extract(F.col(path_column), pattern, 1)
