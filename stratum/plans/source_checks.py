"""Checks and filters run on the source tables before or during a load."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.operators.control import active_loads
from stratum.operators.lineage import lineage_columns as add_lineage
from stratum.operators.quality import key_profile
from stratum.operators.watermark import is_incremental, mark_literal
from stratum.operators.watermark import watermark_filter as filter_past_mark
from stratum.sources.tables import ParquetSource, read_table


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose order is missing from the order header.

    Lines are aggregated per order first, so the anti-join runs on one row
    per order id and the large material skew never reaches it.
    """
    lines = read_table(spark, tables_dir, "order_line")
    orders = read_table(spark, tables_dir, "order_header").select("order_id")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    )
    return per_order.join(orders, "order_id", "left_anti")


ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, count(*)::BIGINT AS line_rows, min(updated_at) AS first_updated_at,
       max(updated_at) AS last_updated_at
FROM order_line l
WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = l.order_id)
GROUP BY order_id
"""

# Merge keys checked for uniqueness, per table, as the control table lists them.
KEY_CHECKS = (
    ("order_header", "order_id"),
    ("order_line", "order_id,line_no"),
    ("order_landed", "order_id"),
)


def key_uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each table's merge key is unique and non-NULL."""
    results = None
    for table, key_text in KEY_CHECKS:
        keys = [k.strip() for k in key_text.split(",")]
        profile = key_profile(read_table(spark, tables_dir, table), keys).select(
            F.lit(table).alias("table_name"), F.lit(key_text).alias("key_columns"), "*"
        )
        results = profile if results is None else results.unionByName(profile)
    return results


def _key_check_sql(table: str, keys: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{keys}' AS key_columns,
       (SELECT count(*) FROM {table})::BIGINT AS total_rows,
       (SELECT count(*) FROM {table} WHERE {' OR '.join(f'{k} IS NULL' for k in keys.split(','))})
         ::BIGINT AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table}
                              WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys.split(','))}))
         ::BIGINT AS distinct_keys,
       (SELECT count(*) FROM (SELECT {keys} FROM {table}
                              WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys.split(','))}
                              GROUP BY ALL HAVING count(*) > 1))::BIGINT AS duplicated_keys,
       ((SELECT count(*) FROM {table})
        - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT AS exact_repeat_rows
"""


KEY_UNIQUENESS_CHECK_SQL = "\nUNION ALL\n".join(
    _key_check_sql(table, keys) for table, keys in KEY_CHECKS
)


def customer_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business codes that several source keys share once case and spaces go.

    Distinct (code, id) pairs are formed first, so only codes that really
    conflict collect their (small) id lists.
    """
    customers = read_table(spark, tables_dir, "customer_master")
    pairs = customers.select(
        F.upper(F.trim(F.col("customer_code"))).alias("code"), "customer_id"
    ).distinct()
    return (
        pairs.groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("ids"),
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .where(F.col("ids") > 1)
    )


CUSTOMER_CODE_CONFLICTS_SQL = """
SELECT upper(trim(customer_code)) AS code, count(DISTINCT customer_id)::BIGINT AS ids,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM customer_master GROUP BY 1 HAVING count(DISTINCT customer_id) > 1
"""


def unextractable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows an incremental extract never picks up (NULL watermark)."""
    return (
        read_table(spark, tables_dir, "order_header")
        .where(F.col("updated_at").isNull())
        .select("order_id", "order_no", "order_ts", "status")
    )


UNEXTRACTABLE_ROWS_SQL = """
SELECT order_id, order_no, order_ts, status FROM order_header WHERE updated_at IS NULL
"""


def hot_key_share(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The material codes holding the most order lines, with their share.

    Counts per code combine map-side; the top list is a bounded ``limit``
    after a sort (a per-task top-k), and the table total is a scalar
    subquery, so no step gathers the long tail in one place.
    """
    lines = read_table(spark, tables_dir, "order_line")
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("material_code").agg(F.count(F.lit(1)).alias("rows"))
    ranked = counts.orderBy(F.col("rows").desc(), F.col("material_code").asc()).limit(top)
    order = Window.orderBy(F.col("rows").desc(), F.col("material_code").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "material_code",
        "rows",
        (F.col("rows") / total.cast("double")).alias("share"),
    )


HOT_KEY_SHARE_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, material_code)::INTEGER AS rank,
       material_code, count(*)::BIGINT AS rows,
       count(*) / (SELECT count(*) FROM order_line)::DOUBLE AS share
FROM order_line GROUP BY material_code
ORDER BY rows DESC, material_code LIMIT 5
"""


def schema_drift(target: DataFrame, batch: DataFrame) -> list[tuple]:
    """Columns that differ between a batch and its target, ignoring case.

    Returns ``(column_name, issue, target_type, batch_type)`` tuples; an
    upsert must stop when the list is not empty.
    """
    target_types = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in target.schema}
    batch_types = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in batch.schema}
    issues = []
    for key, (name, kind) in target_types.items():
        if key not in batch_types:
            issues.append((name, "missing_in_batch", kind, None))
        elif batch_types[key][1] != kind:
            issues.append((name, "type_changed", kind, batch_types[key][1]))
    for key, (name, kind) in batch_types.items():
        if key not in target_types:
            issues.append((name, "extra_in_batch", None, kind))
    return issues


DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("batch_type", T.StringType()),
    ]
)


def schema_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift between the order header and a landed batch of it.

    Only the two schemas are compared (read from the Parquet footers); no
    data is scanned.
    """
    target = read_table(spark, tables_dir, "order_header")
    batch = read_table(spark, tables_dir, "order_landed").drop("run_stamp")
    return spark.createDataFrame(schema_drift(target, batch), DRIFT_SCHEMA)


# Mark used by the filter report: rows changed after mid-May 2024.
FILTER_MARK = "2024-05-15 00:00:00"


def watermark_filter(spark: SparkSession, tables_dir: str, mark: str = FILTER_MARK) -> DataFrame:
    """Order lines an extract with the control row's strategy would load.

    Strategy and watermark column come from the active landing-stage control
    row of ``order_line``; the mark is a parameter.
    """
    control = read_table(spark, tables_dir, "meta_data")
    rows = (
        control.where(
            (F.col("is_active") == 1)
            & (F.col("Layer") == "bronze")
            & (F.col("table_name") == "order_line")
        )
        .select("merge_strategy", "watermark_column")
        .collect()
    )
    if len(rows) != 1:
        raise LookupError(f"expected one active landing row for order_line, found {len(rows)}")
    lines = read_table(spark, tables_dir, "order_line")
    return filter_past_mark(lines, rows[0]["merge_strategy"], rows[0]["watermark_column"], mark)


WATERMARK_FILTER_SQL = """
SELECT * FROM order_line WHERE updated_at > TIMESTAMP '2024-05-15 00:00:00'
"""

LINEAGE_RUN_TIME = "2024-02-01 06:05:00"


def lineage_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer master with the run time and source system appended."""
    return add_lineage(read_table(spark, tables_dir, "customer_master"), LINEAGE_RUN_TIME, "erp")


LINEAGE_COLUMNS_SQL = """
SELECT * EXCLUDE (inserttimestamp, source_system_name),
       TIMESTAMP '2024-02-01 06:05:00' AS inserttimestamp, 'erp' AS source_system_name
FROM (SELECT *, NULL AS inserttimestamp, NULL AS source_system_name FROM customer_master)
"""


def hot_customer_share(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The customers holding the most orders, with their share of all orders.

    ``customer_id`` joins orders to customers in the gold summary; a customer
    with a large share is the skew that join must absorb (there it is
    aggregated before the join).  NULL customer ids count as their own group.
    """
    orders = read_table(spark, tables_dir, "order_header")
    total = orders.select(F.count(F.lit(1))).scalar()
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    order = [F.col("orders").desc(), F.col("customer_id").asc_nulls_first()]
    ranked = counts.orderBy(*order).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "orders",
        (F.col("orders") / total.cast("double")).alias("share"),
    )


HOT_CUSTOMER_SHARE_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, customer_id NULLS FIRST)::INTEGER AS rank,
       customer_id, count(*)::BIGINT AS orders,
       count(*) / (SELECT count(*) FROM order_header)::DOUBLE AS share
FROM order_header GROUP BY customer_id
ORDER BY orders DESC, customer_id NULLS FIRST LIMIT 5
"""


BACKLOG_SCHEMA = T.StructType(
    [
        T.StructField("sno", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("merge_strategy", T.StringType()),
        T.StructField("last_ingested_time", T.TimestampNTZType()),
        T.StructField("in_source", T.BooleanType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("rows_to_extract", T.LongType()),
        T.StructField("newest_watermark", T.TimestampNTZType()),
    ]
)


def _backlog_of_row(spark: SparkSession, row, source) -> DataFrame:
    """One report row: what the next extract of one control row would land.

    ``rows_to_extract`` is NULL when the source lacks the table, or when an
    incremental extract cannot run because its watermark column is missing.
    """
    ident = [
        F.lit(row["sno"]).cast("bigint").alias("sno"),
        F.lit(row["table_name"]).cast("string").alias("table_name"),
        F.lit(row["merge_strategy"]).cast("string").alias("merge_strategy"),
        F.lit(row["last_ingested_time"]).cast("timestamp_ntz").alias("last_ingested_time"),
    ]
    try:
        table = source.read(spark, row["table_name"])
    except (AnalysisException, LookupError):
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in BACKLOG_SCHEMA.fields[5:]]
        return spark.range(1).select(*ident, F.lit(False).alias("in_source"), *empty)
    column, mark = row["watermark_column"], row["last_ingested_time"]
    has_column = bool(column) and column in table.columns
    watermark = F.col(column) if has_column else F.lit(None).cast("timestamp_ntz")
    past_mark = is_incremental(row["merge_strategy"]) and mark is not None
    if past_mark and not has_column:
        extracted = F.lit(None).cast("bigint")
        newest = F.lit(None).cast("timestamp_ntz")
    else:
        # NULL watermarks are never past a mark, so count_if leaves them out.
        taken = watermark > mark_literal(table, column, mark) if past_mark else F.lit(True)
        extracted = F.count_if(taken)
        newest = F.max(F.when(taken, watermark))
    return table.agg(
        *ident,
        F.lit(True).alias("in_source"),
        F.count(F.lit(1)).alias("source_rows"),
        extracted.cast("bigint").alias("rows_to_extract"),
        newest.cast("timestamp_ntz").alias("newest_watermark"),
    ).select(*BACKLOG_SCHEMA.fieldNames())


def extract_backlog_of(spark: SparkSession, control: DataFrame, source) -> DataFrame:
    """Per active landing-stage control row, the size of its next extract.

    ``source`` is any source system (``ParquetSource``, ``JdbcSource``).
    Each listed table is read once, as one aggregate that counts its rows,
    the rows past the control mark (all rows for a full load or a first
    incremental load) and the newest watermark among them; on a JDBC source
    the table is scanned by the database.  The per-table aggregates run as
    branches of one Spark job.  Only the control rows reach the driver.
    """
    rows = (
        active_loads(control, "bronze")
        .select("sno", "table_name", "merge_strategy", "watermark_column", "last_ingested_time")
        .orderBy("sno")
        .collect()
    )
    if not rows:
        return spark.createDataFrame([], BACKLOG_SCHEMA)
    parts = [_backlog_of_row(spark, row, source) for row in rows]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def extract_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows the next daily extract of each active table would land.

    Reads the control table and the source tables of ``tables_dir``; tables
    the folder does not hold are listed with ``in_source`` false.
    """
    control = read_table(spark, tables_dir, "meta_data")
    return extract_backlog_of(spark, control, ParquetSource(tables_dir))


EXTRACT_BACKLOG_SQL = """
WITH c AS (
  SELECT sno, table_name, merge_strategy, watermark_column, last_ingested_time,
         merge_strategy = 'INC' AND last_ingested_time IS NOT NULL AS past_mark
  FROM meta_data WHERE is_active = 1 AND Layer = 'bronze'
),
s AS (
  SELECT 'order_header' AS t, updated_at FROM order_header
  UNION ALL SELECT 'order_line', updated_at FROM order_line
  UNION ALL SELECT 'customer_master', updated_at FROM customer_master
),
w AS (
  SELECT c.sno, c.past_mark, c.watermark_column = 'updated_at' AS has_column,
         CASE WHEN c.watermark_column = 'updated_at' THEN s.updated_at END AS wm,
         CASE WHEN c.past_mark THEN s.updated_at > c.last_ingested_time ELSE true END AS taken
  FROM c JOIN s ON s.t = c.table_name
),
a AS (
  SELECT sno, count(*)::BIGINT AS source_rows,
         CASE WHEN bool_and(past_mark AND NOT coalesce(has_column, false)) THEN NULL
              ELSE count(*) FILTER (WHERE taken) END::BIGINT AS rows_to_extract,
         CASE WHEN bool_and(past_mark AND NOT coalesce(has_column, false)) THEN NULL
              ELSE max(wm) FILTER (WHERE taken) END AS newest_watermark
  FROM w GROUP BY sno
)
SELECT c.sno, c.table_name, c.merge_strategy, c.last_ingested_time,
       c.table_name IN ('order_header', 'order_line', 'customer_master') AS in_source,
       a.source_rows, a.rows_to_extract, a.newest_watermark
FROM c LEFT JOIN a USING (sno)
"""
