"""Sales jobs: the order-line layers, the incremental daily sales load and
the monthly product rollup, plus raw loads under schema contracts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentionlens.operators import sales as sa
from mentionlens.operators.audit import Check, audit_table, store_failures
from mentionlens.session import job_dir, prepare, run_dir
from mentionlens.sources import tables as tb
from mentionlens.sources.tables import read_stored, read_table, replace_table

STAGED_SALES_COLUMNS = ["sale_id", "customer_id", "product_id", "sale_date", "quantity", "price",
                        "total_amount"]

STAGED_SALES_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()), T.StructField("total_amount", T.DoubleType()),
    T.StructField("sale_date", T.DateType()),
])

# The declared checks of the three sales layers.
SALES_CHECKS = {
    "bronze_orders": [Check("unique", ["order_id"]), Check("not_null", ["order_id"])],
    "silver_orders": [Check("unique", ["order_id"]), Check("not_null", ["order_id"]),
                      Check("not_null", ["total_price"])],
    "gold_orders_summary": [Check("unique", ["product_line"]), Check("not_null", ["product_line"]),
                            Check("not_null", ["total_revenue"]),
                            Check("expression_is_true", ["total_revenue"], expression=">= 0"),
                            Check("not_null", ["avg_order_value"])],
}


def sales_layers(spark: SparkSession, data_dir: str):
    raw = read_table(spark, data_dir, "order_lines")
    bronze = sa.standardize_orders(raw)
    silver = sa.price_order_lines(bronze)
    gold = sa.product_line_summary(silver)
    return bronze, silver, gold


def audit_sales(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    layers = {"bronze_orders": bronze, "silver_orders": silver, "gold_orders_summary": gold}
    out = None
    for model, df in layers.items():
        part = audit_table(df, model, SALES_CHECKS[model])
        out = part if out is None else out.unionByName(part)
    return out


def run_sales_layers_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze (stored), silver (a view) and gold (stored) from the raw
    order-line export, run the layers' declared checks, return gold."""
    prepare(spark)
    folder = run_dir(spark, "sales_layers")
    bronze, _, _ = sales_layers(spark, data_dir)
    replace_table(bronze, f"{folder}/bronze_orders")
    bronze = read_stored(spark, f"{folder}/bronze_orders")
    silver = sa.price_order_lines(bronze)
    gold = sa.product_line_summary(silver)
    replace_table(gold, f"{folder}/gold_orders_summary")
    gold = read_stored(spark, f"{folder}/gold_orders_summary")
    results = audit_sales(bronze, silver, gold).cache()
    for model, df in (("bronze_orders", bronze), ("silver_orders", silver), ("gold_orders_summary", gold)):
        store_failures(df, model, SALES_CHECKS[model], results.where(F.col("model") == model),
                       f"{folder}/audit")
    return gold.orderBy(F.col("total_revenue").desc_nulls_last(), "product_line")


def run_audit_sales_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales layers' ten declared checks with failures per check; the
    offending rows of failing checks are stored."""
    prepare(spark)
    bronze, silver, gold = sales_layers(spark, data_dir)
    results = audit_sales(bronze, silver, gold).cache()
    folder = run_dir(spark, "audit_sales")
    for model, df in (("bronze_orders", bronze), ("silver_orders", silver), ("gold_orders_summary", gold)):
        store_failures(df, model, SALES_CHECKS[model], results.where(F.col("model") == model), folder)
    return results.select("model", "column_name", "check_name", "failures", "status")


def run_top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """'Show top 5 products by revenue' over the raw order lines."""
    prepare(spark)
    lines = read_table(spark, data_dir, "order_lines")
    top = sa.revenue_by(lines, "PRODUCTCODE", k=k)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("PRODUCTCODE").asc_nulls_last())
    return top.select(F.row_number().over(w).alias("rank_no"), F.col("PRODUCTCODE").alias("product_code"),
                      "revenue", "lines")


def run_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Total sales by country' over the raw order lines."""
    prepare(spark)
    lines = read_table(spark, data_dir, "order_lines")
    out = sa.revenue_by(lines, "COUNTRY")
    return out.select(F.col("COUNTRY").alias("country"), F.col("revenue").alias("total_sales"), "orders")


# ---------------------------------------------------------------------------
# Incremental load of the daily sales feed


def admitted_sales(feed: DataFrame, mark: date | None, first: bool) -> tuple[DataFrame, list]:
    """The rows of each delivery that the sale-date watermark lets in, and the watermark after each delivery.

    The first delivery is let in whole; later ones only with sales dated after
    the newest sale_date so far, which only rises.  So the watermark before a
    delivery is a running maximum over one number per delivery, and all pending
    deliveries are decided in one pass.
    """
    rows = feed.withColumn("delivery", F.to_date("delivered_at"))
    newest = rows.groupBy("delivery").agg(F.max("sale_date").alias("newest")).orderBy("delivery").collect()
    schedule, marks = [], []
    for day, latest in newest:
        schedule.append((day, mark, first))
        if first or (mark and latest and latest > mark):
            mark = latest
        first = False
        marks.append((day, mark))
    before = feed.sparkSession.createDataFrame(schedule, "delivery date, mark date, whole boolean")  # a row per day
    kept = rows.join(F.broadcast(before), "delivery").where(F.col("whole") | (F.col("sale_date") > F.col("mark")))
    return kept, marks


class SalesLoader:
    """Loads sales deliveries into a staged table, oldest delivery first.

    An empty table admits every row; otherwise only rows dated after the table's
    newest sale_date are admitted, and they replace the rows with the same
    sale_id.  The table keeps each delivery's admitted rows in a partition of
    their own, and a reader takes each sale from its latest delivery, so no
    stored row is ever rewritten.

    All pending deliveries are written by one Spark job and then committed one
    by one, each together with its date and watermark.  A load that was stopped
    goes on with the first delivery that has no commit.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.table = table

    def read(self) -> DataFrame:
        """The staged sales after the last delivery."""
        if not tb.table_exists(self.spark, self.table):
            return self.spark.createDataFrame([], STAGED_SALES_SCHEMA).select(*STAGED_SALES_COLUMNS)
        latest = F.rank().over(Window.partitionBy("sale_id").orderBy(F.desc("delivery")))  # repeats within a delivery stay
        return read_stored(self.spark, self.table).withColumn("_age", latest).where("_age = 1").select(*STAGED_SALES_COLUMNS)

    def load_all(self, feed: DataFrame) -> DataFrame:
        """Load every delivery after the last committed one and return the staged sales."""
        done = tb.current_manifest(self.spark, self.table)
        mark = None
        if done:
            feed = feed.where(F.to_date("delivered_at") > F.lit(date.fromisoformat(done.state["delivery"])))
            mark = date.fromisoformat(done.state["mark"]) if done.state["mark"] else None
        admitted, marks = admitted_sales(feed, mark, done is None)
        if not marks:
            return self.read()
        staged = sa.stage_sales(admitted, "delivery")
        version, _ = tb.write_version(staged, self.table, ["delivery"])
        done = done or tb.Manifest(tb.nullable(staged.schema), ["delivery"])
        written = set(tb.live_partitions(self.spark, self.table, replace(done, versions={version: None}))[version])
        held: list[str] = []
        for day, mark in marks:
            held += {f"delivery={day}"} & written  # a delivery may have nothing to admit
            state = {"delivery": day.isoformat(), "mark": mark.isoformat() if mark else ""}
            versions = done.versions | ({version: list(held)} if held else {})
            done = tb.commit(self.spark, self.table, replace(done, versions=versions, state=state))
        return self.read()


def staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged sales of the landed feed; the next run goes on where the last one ended."""
    loader = SalesLoader(spark, job_dir(spark, "stg_sales", data_dir))
    return loader.load_all(read_table(spark, data_dir, "sales_feed"))


def run_incremental_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily sales deliveries with a sale-date watermark and upsert by sale_id."""
    prepare(spark)
    return staged_sales(spark, data_dir)


def run_restate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the stored sales: what the watermark load loses is back in."""
    prepare(spark)
    table = job_dir(spark, "restated_sales", data_dir)
    replace_table(sa.latest_sales(read_table(spark, data_dir, "sales_feed")), table)
    return read_stored(spark, table)


def run_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and corrected sales changed each month's reported revenue."""
    prepare(spark)
    return sa.revenue_restatements(read_table(spark, data_dir, "sales_feed"))


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customers bought recently, often and for much; the segment table is stored."""
    prepare(spark)
    table = job_dir(spark, "customer_segments", data_dir)
    replace_table(sa.customer_segments(sa.latest_sales(read_table(spark, data_dir, "sales_feed"))), table)
    return read_stored(spark, table)


def run_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers keep buying, late and corrected sales included."""
    prepare(spark)
    return sa.customer_retention(sa.latest_sales(read_table(spark, data_dir, "sales_feed")))


def run_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to offer next to a basket, from the products that orders combine."""
    prepare(spark)
    return sa.product_recommendations(read_table(spark, data_dir, "order_lines"))


def run_promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How promotions change the sales of each SKU in each region."""
    prepare(spark)
    return sa.promotion_effect(read_table(spark, data_dir, "sku_daily_sales"))


def run_monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quantity and revenue per product from the staged sales, stored."""
    prepare(spark)
    monthly = sa.monthly_product_sales(staged_sales(spark, data_dir))
    table = run_dir(spark, "sales_forecast_ready")
    replace_table(monthly, table)
    return read_stored(spark, table)


# ---------------------------------------------------------------------------
# Raw loads


def run_append_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the per-SKU sales file twice into an absent table: the first load
    creates it, the second appends (so every row appears twice)."""
    prepare(spark)
    src = read_table(spark, data_dir, "sku_daily_sales")
    table = run_dir(spark, "raw_sku_daily_sales")
    first = tb.append_table(src, table)
    second = tb.append_table(src, table)
    print(f"loaded {first.rows + second.rows} rows into {table}")
    return read_stored(spark, table)


SALES_CONTRACT = T.StructType([
    T.StructField("sale_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("sale_date", T.DateType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("price", T.DoubleType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])


def run_load_with_schema_contract(spark: SparkSession, data_dir: str,
                                  policy: str = "append_new_columns",
                                  split: datetime = datetime(2025, 7, 1)) -> DataFrame:
    """Append two sales batches under a schema contract; the second carries a
    new column, which widens the table under 'append_new_columns'."""
    prepare(spark)
    feed = read_table(spark, data_dir, "sales_feed")
    batch1 = feed.where(F.col("delivered_at") < F.lit(split))
    batch2 = feed.where(F.col("delivered_at") >= F.lit(split)).withColumn(
        "delivery_day", F.to_date("delivered_at"))
    table = run_dir(spark, "sales_contract")
    _, contract = tb.append_with_contract(table, batch1, SALES_CONTRACT, policy)
    try:
        tb.append_with_contract(table, batch2, contract, policy)
    except tb.SchemaDrift as err:
        print(f"batch 2 rejected: {err}")
    out = read_stored(spark, table)
    if "delivery_day" not in out.columns:
        out = out.withColumn("delivery_day", F.lit(None).cast("date"))
    return out
