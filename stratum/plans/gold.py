"""Gold jobs: what turns a silver table into its gold table.

The control row of the gold stage names a job in ``notebook_name``.  The
shipped job, ``SilvertoGold`` (also used when the name is NULL), copies silver
unchanged.  Other jobs are registered here by name; each takes the silver
DataFrame(s) it needs and returns the gold DataFrame.  An unknown name is an
error raised before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.tables import read_table

IDENTITY_JOB = "SilvertoGold"


def identity(silver: DataFrame) -> DataFrame:
    """The default gold job: every silver row, unchanged."""
    return silver


def order_totals(orders: DataFrame) -> DataFrame:
    """Order counts and exact amount totals per status and currency.

    Groups are taken as stored (case and spaces matter, NULL is a group).
    ``sum`` of ``decimal(18,2)`` widens to ``decimal(28,2)``, so it is exact.
    """
    return orders.groupBy("status", "currency").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("net_amount").alias("amount_count"),
        F.sum("net_amount").alias("net_amount_total"),
    )


def customer_order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order activity per customer, customers without orders included.

    Orders are aggregated per customer before the join, so a customer holding
    a large share of all orders costs one row per map task in the shuffle and
    the join itself is one-to-one.
    """
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.min("order_ts").alias("first_order_ts"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )
    return customers.select("customer_id", "customer_code", "customer_name", "country").join(
        per_customer, "customer_id", "left"
    ).select(
        "customer_id",
        "customer_code",
        "customer_name",
        "country",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        "first_order_ts",
        "last_order_ts",
    )


def material_volume(lines: DataFrame) -> DataFrame:
    """Quantity and line counts per material and plant, as stored."""
    return lines.groupBy("material_code", "plant").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("quantity").alias("quantity_total"),
        F.count("unit_price").alias("priced_rows"),
    )


def sales_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order line with its order and customer; lines without one stay.

    Order and customer keys are unique, so the number of lines is kept.
    """
    order = orders.select("order_id", "order_no", "customer_id", "status", "currency", "order_ts")
    customer = customers.select("customer_id", "customer_code", "country", "segment")
    return (
        lines.join(order, "order_id", "left")
        .join(customer, "customer_id", "left")
        .select(
            "order_id", "line_no", "material_code", "plant", "quantity", "unit_price",
            (F.col("quantity") * F.col("unit_price")).cast("decimal(31,7)").alias("gross_value"),
            "order_no", "customer_id", "status", "currency", "order_ts",
            "customer_code", "country", "segment",
        )
    )


# Gold jobs by the name a control row uses.
GOLD_JOBS: dict[str, Callable[..., DataFrame]] = {
    IDENTITY_JOB: identity,
    "gold_order_totals": order_totals,
    "gold_material_volume": material_volume,
    "gold_customer_order_summary": customer_order_summary,
    "gold_sales_lines": sales_lines,
}

# Silver tables that a job reads, in order, if not just the control row's own.
GOLD_INPUTS: dict[str, tuple[str, ...]] = {
    "gold_customer_order_summary": ("customer_master", "order_header"),
    "gold_sales_lines": ("order_line", "order_header", "customer_master"),
}


def resolve_gold_job(name: str | None) -> Callable[..., DataFrame]:
    """The gold job a control row names; NULL selects the identity copy."""
    if name is None:
        return identity
    try:
        return GOLD_JOBS[name]
    except KeyError:
        raise KeyError(f"no gold job is registered under {name!r}") from None


def gold_transform(spark: SparkSession, tables_dir: str, table: str = "order_header") -> DataFrame:
    """Run the gold job that the active gold-stage control row of ``table`` names.

    The control row is read from ``meta_data``; only that one row reaches the
    driver.  The silver input here is the source table itself.
    """
    control = read_table(spark, tables_dir, "meta_data")
    rows = (
        control.where(
            (F.col("is_active") == 1)
            & (F.col("Layer") == "SilverToGold")
            & (F.col("table_name") == table)
        )
        .select("notebook_name")
        .collect()
    )
    if len(rows) != 1:
        raise LookupError(f"expected one active gold control row for {table}, found {len(rows)}")
    job = resolve_gold_job(rows[0]["notebook_name"])
    return job(read_table(spark, tables_dir, table))


GOLD_TRANSFORM_SQL = "SELECT * FROM order_header"


def gold_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order counts and amounts per status and currency."""
    return order_totals(read_table(spark, tables_dir, "order_header"))


GOLD_ORDER_TOTALS_SQL = """
SELECT status, currency, count(*)::BIGINT AS order_count,
       count(net_amount)::BIGINT AS amount_count,
       sum(net_amount)::DECIMAL(28,2) AS net_amount_total
FROM order_header GROUP BY ALL
"""


def gold_customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order activity per customer."""
    return customer_order_summary(
        read_table(spark, tables_dir, "customer_master"),
        read_table(spark, tables_dir, "order_header"),
    )


GOLD_CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT c.customer_id, c.customer_code, c.customer_name, c.country,
       count(o.order_id)::BIGINT AS order_count,
       min(o.order_ts) AS first_order_ts, max(o.order_ts) AS last_order_ts
FROM customer_master c LEFT JOIN order_header o ON o.customer_id = c.customer_id
GROUP BY ALL
"""


def gold_material_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and line counts per material and plant."""
    return material_volume(read_table(spark, tables_dir, "order_line"))


GOLD_MATERIAL_VOLUME_SQL = """
SELECT material_code, plant, count(*)::BIGINT AS line_rows,
       sum(quantity)::DECIMAL(22,3) AS quantity_total,
       count(unit_price)::BIGINT AS priced_rows
FROM order_line GROUP BY ALL
"""


def gold_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their order and customer, the wide table for reports."""
    return sales_lines(*(read_table(spark, tables_dir, name) for name in GOLD_INPUTS["gold_sales_lines"]))


GOLD_SALES_LINES_SQL = """
SELECT l.order_id, l.line_no, l.material_code, l.plant, l.quantity, l.unit_price,
       (l.quantity * l.unit_price)::DECIMAL(31,7) AS gross_value,
       o.order_no, o.customer_id, o.status, o.currency, o.order_ts,
       c.customer_code, c.country, c.segment
FROM order_line l LEFT JOIN order_header o USING (order_id)
LEFT JOIN customer_master c ON c.customer_id = o.customer_id
"""
