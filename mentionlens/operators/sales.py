"""Sales: bronze/silver/gold order layers and the staged daily sales feed."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.functions.columns import DEC, exact_mean, round_half_away
from mentionlens.operators.common import attach_scalars, count_smaller
from mentionlens.session import cut_lineage

# Raw export column -> bronze column, in the export's order.
BRONZE_NAMES = [
    ("ORDERNUMBER", "order_id"), ("QUANTITYORDERED", "quantity_ordered"),
    ("PRICEEACH", "price_each"), ("ORDERLINENUMBER", "order_line_number"),
    ("SALES", "sales"), ("ORDERDATE", "order_date"), ("STATUS", "status"),
    ("QTR_ID", "qtr_id"), ("MONTH_ID", "month_id"), ("YEAR_ID", "year_id"),
    ("PRODUCTLINE", "product_line"), ("MSRP", "msrp"), ("PRODUCTCODE", "product_code"),
    ("CUSTOMERNAME", "customer_name"), ("PHONE", "phone"), ("ADDRESSLINE1", "address_line1"),
    ("ADDRESSLINE2", "address_line2"), ("CITY", "city"), ("STATE", "state"),
    ("POSTALCODE", "postal_code"), ("COUNTRY", "country"), ("TERRITORY", "territory"),
    ("CONTACTLASTNAME", "contact_last_name"), ("CONTACTFIRSTNAME", "contact_first_name"),
    ("DEALSIZE", "deal_size"),
]


def standardize_orders(raw: DataFrame) -> DataFrame:
    """Bronze: snake-case names, no casts."""
    return raw.select(*[F.col(src).alias(dst) for src, dst in BRONZE_NAMES])


def price_order_lines(bronze: DataFrame) -> DataFrame:
    """Silver: lines with a status, plus total_price = quantity x unit price."""
    return bronze.where(F.col("status").isNotNull()).withColumn(
        "total_price", F.col("quantity_ordered") * F.col("price_each"))


def product_line_summary(silver: DataFrame) -> DataFrame:
    """Gold: per product line, distinct orders, quantity, revenue and the mean
    line value (two places), by revenue descending."""
    agg = silver.groupBy("product_line").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("quantity_ordered").cast("bigint").alias("total_quantity"),
        F.sum(F.col("total_price").cast(DEC)).cast("double").alias("total_revenue"),
        round_half_away(exact_mean("total_price"), 2).alias("avg_order_value"),
    )
    return agg.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_line").asc_nulls_last())


def stage_sales(raw: DataFrame, *kept: str) -> DataFrame:
    """Typed sales rows with total_amount = quantity x price (NULL if either is), and the columns ``kept``."""
    return raw.select(
        F.col("sale_id").cast("bigint"), F.col("customer_id").cast("bigint"),
        F.col("product_id").cast("bigint"), F.col("sale_date").cast("date"),
        F.col("quantity").cast("int"), F.col("price").cast("double"),
        (F.col("quantity").cast("double") * F.col("price").cast("double")).alias("total_amount"),
        *kept,
    )


def latest_sales(feed: DataFrame) -> DataFrame:
    """Every sale as its latest delivery has it, late and corrected sales included, and how many deliveries it had."""
    staged = stage_sales(feed, "delivered_at")
    newest = F.struct("delivered_at", *[c for c in staged.columns if c not in ("sale_id", "delivered_at")])
    found = staged.groupBy("sale_id").agg(F.max(newest).alias("s"), F.count_distinct("delivered_at").alias("deliveries"))
    return found.select(*[F.col("sale_id") if c == "sale_id" else F.col(f"s.{c}") for c in staged.columns], "deliveries")


def revenue_restatements(feed: DataFrame) -> DataFrame:
    """The revenue of each sale month as it was known at the end of each delivery month.

    A sale counts from the month of a delivery until a later month corrects it.
    Each version is therefore one addition and at most one subtraction, and the
    running totals of these changes are taken over months, not over sales.
    """
    known = F.trunc("delivered_at", "month")
    rows = stage_sales(feed, "delivered_at").select("sale_id", "delivered_at", known.alias("month"), F.trunc("sale_date", "month").alias("sale_month"), "sale_date", "quantity", "price", "total_amount")
    seen = rows.groupBy("sale_month").agg(F.min("month").alias("first"))
    newest = F.struct("delivered_at", "sale_date", "quantity", "price", "sale_month", "total_amount")
    corrected = F.lead("month").over(Window.partitionBy("sale_id").orderBy("month"))
    versions = rows.groupBy("sale_id", "month").agg(F.max(newest).alias("v")).withColumn("corrected", corrected)
    amount = F.coalesce("v.total_amount", F.lit(0.0)).cast(DEC)
    added = versions.select("v.sale_month", F.col("month").alias("known_month"), F.lit(1).alias("sales"), amount.alias("amount"))
    taken = versions.where("corrected IS NOT NULL").select("v.sale_month", "corrected", F.lit(-1), -amount)
    changes = added.union(taken).groupBy("known_month", "sale_month").agg(F.sum("sales").alias("sales"), F.sum("amount").alias("amount"))

    months = rows.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low IS NOT NULL")
    months = months.select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("known_month"))
    unchanged = seen.join(months, F.col("known_month") >= F.col("first")).select("known_month", "sale_month", F.lit(0), F.lit(0).cast(DEC))
    sums = changes.union(unchanged).groupBy("known_month", "sale_month").agg(F.sum("sales").alias("sales"), F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("sale_month").orderBy("known_month")
    totals = sums.select("known_month", "sale_month", F.sum("sales").over(so_far).alias("sales_count"), F.sum("amount").over(so_far).cast("double").alias("revenue"))
    final = F.max_by("revenue", "known_month").over(Window.partitionBy("sale_month")).alias("final_revenue")
    return totals.select("*", final).withColumn("reported_pct", F.expr("try_divide(revenue * 100, final_revenue)"))


def monthly_product_sales(staged: DataFrame) -> DataFrame:
    """Quantity and revenue per (month, product); empty months are not filled."""
    return staged.groupBy(F.trunc("sale_date", "month").alias("month"), "product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(F.col("total_amount").cast(DEC)).cast("double").alias("total_revenue"),
    )


def revenue_by(lines: DataFrame, dimension: str, value: str = "SALES", k: int | None = None,
               order_key: str = "ORDERNUMBER") -> DataFrame:
    """Revenue per value of a dimension over raw order lines, largest first;
    with ``k``, the top k (ties by the dimension value)."""
    agg = lines.groupBy(dimension).agg(
        F.sum(F.col(value).cast(DEC)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(order_key).alias("orders"),
    )
    ordered = agg.orderBy(F.col("revenue").desc_nulls_last(), F.col(dimension).asc_nulls_last())
    return ordered.limit(k) if k else ordered


def customer_segments(sales: DataFrame) -> DataFrame:
    """Each customer's last sale, number of sales and revenue, scored from 1 to 5 against all customers.

    A score says how many fifths of the customers have a smaller value, so equal
    customers score alike.  ``segment`` joins the three digits.  Returns lower both
    revenue and count.
    """
    revenue = F.coalesce(F.sum(F.col("total_amount").cast(DEC)), F.lit(0).cast(DEC))
    found = sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale"), F.count(F.lit(1)).alias("sales_count"), round_half_away(revenue, 2).alias("revenue"))
    found = attach_scalars(found, found.agg(F.count(F.lit(1)).alias("_customers")))
    scores = {"recency_score": "last_sale", "frequency_score": "sales_count", "revenue_score": "revenue"}
    for score, value in scores.items():
        found = count_smaller(found, value, "_smaller").withColumn(score, F.expr("int(1 + 5 * _smaller div _customers)")).drop("_smaller")
    return found.drop("_customers").withColumn("segment", F.concat(*scores))


def promotion_effect(daily: DataFrame) -> DataFrame:
    """Per SKU and region: mean sales with and without a promotion, the uplift, the mean discount and the latest known stock."""
    promoted, regular = F.col("promo_flag") == 1, F.col("promo_flag") == 0
    newest = F.max(F.when(F.col("stock_on_hand").isNotNull(), F.struct("order_date", "order_id", "stock_on_hand")))
    region = F.upper(F.regexp_replace("region", r"^\s+|\s+$", ""))
    found = daily.groupBy("sku_id", region.alias("region")).agg(
        F.count_if(promoted).alias("promo_orders"),
        F.count_if(regular).alias("regular_orders"),
        exact_mean(F.when(promoted, F.col("sales"))).alias("avg_promo_sales"),
        exact_mean(F.when(regular, F.col("sales"))).alias("avg_regular_sales"),
        exact_mean(F.when(promoted, F.col("discount"))).alias("avg_discount"),
        newest["stock_on_hand"].alias("stock_left"),
    )
    uplift = F.expr("try_divide((avg_promo_sales - avg_regular_sales) * 100, avg_regular_sales)")
    return found.select(
        "sku_id", "region", "promo_orders", "regular_orders", "avg_promo_sales", "avg_regular_sales", uplift.alias("uplift_pct"), "avg_discount", "stock_left")


def customer_retention(sales: DataFrame) -> DataFrame:
    """How many of each month's new customers bought in each later month, and for how much.

    Sales without a date and returns are no purchases.  Every cohort has a row
    for each month up to the latest purchase of all, months without activity included.
    """
    month = F.trunc("sale_date", "month").alias("month")
    bought = sales.where("sale_date IS NOT NULL AND quantity > 0").groupBy("customer_id", month).agg(F.sum(F.col("total_amount").cast(DEC)).alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")  # a row per month, not per sale
    active = bought.select("*", first).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("amount").alias("amount"))
    cohorts = active.where("month = cohort_month").select("cohort_month", F.col("active").alias("customers"))
    months = attach_scalars(cohorts, active.agg(F.max("month").alias("latest")))
    months = months.select("cohort_month", "customers", F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("month"))
    active_customers = F.coalesce("active", F.lit(0)).cast("bigint")
    return months.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"), "customers",
        active_customers.alias("active_customers"), (active_customers / F.col("customers")).alias("retention"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("revenue"))


def product_recommendations(lines: DataFrame, least_orders: int = 5, least_percent: int = 1) -> DataFrame:
    """Products that orders combine with the rest of a basket, with the strength of each link.

    Every set of products that at least ``least_orders`` orders and
    ``least_percent`` percent of all orders contain gives one row per product in
    it.  ``confidence`` is the share of orders with the basket that also have the
    product, ``lift`` how much that exceeds the product's share of all orders.
    """
    baskets = lines.groupBy("ORDERNUMBER").agg(F.collect_set("PRODUCTCODE").alias("items"))
    total = baskets.count()
    least = max(least_orders, -(-total * least_percent // 100))
    # Half an order less, so that rounding can't raise the number of orders that the share stands for.
    share = min(1.0, (least - 0.5) / max(total, 1))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets.where(F.col("freq") >= least)
    sets = cut_lineage(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders")))
    links = sets.where(F.size("items") > 1).select("items", "orders", F.explode("items").alias("product_code"))
    links = links.select(F.array_remove("items", F.col("product_code")).alias("basket"), "product_code", "orders")
    # Every part of a frequent set is frequent, so both counts are there.
    with_basket = sets.select(F.col("items").alias("basket"), F.col("orders").alias("basket_orders"))
    with_product = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("product_code"), F.col("orders").alias("product_orders"))
    confidence = F.col("orders") / F.col("basket_orders")
    return links.join(with_basket, "basket").join(with_product, "product_code").select(
        F.array_join("basket", "|").alias("basket"), "product_code", "orders", confidence.alias("confidence"),
        (confidence / (F.col("product_orders") / F.lit(total))).alias("lift"))
