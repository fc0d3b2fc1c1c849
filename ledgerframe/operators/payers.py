"""Who paid in which month: exact payer counts over any span of months, and the
overlap of payers with customers who contacted the bank.

Both jobs store small daily or monthly summaries once and answer from those, so
a new question does not read the payments again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start
from .bronze import BRONZE_SQL
from .gold import GOLD_SQL, account_products, tag_payments

SKETCH_LOG_SIZE = 14  # up to 2^14 hashes a sketch: a standard error of 0.8 %


def paying_customers(accounts: DataFrame, payments: dict[str, DataFrame], period: F.Column) -> DataFrame:
    """Customers with a dated payment, by product type and ``period`` of its date.

    Payments shrink to one row per product id and period before they meet the accounts."""
    paid = tag_payments(payments).where("payment_date is not null").select(
        "product_type", "product_id", period.alias("period")).distinct()
    owners = account_products(accounts).select("product_type", "product_id", "custkey").distinct()
    return paid.join(owners, ["product_type", "product_id"]).select("period", "product_type", "custkey")


def store_month_payers(accounts: DataFrame, payments: dict[str, DataFrame], path: str) -> None:
    """Write each month's set of payers under ``path``; months already there are replaced."""
    payers = paying_customers(accounts, payments, month_start("payment_date")).select(
        F.col("period").alias("payment_month"), "custkey").distinct()
    payers.repartitionByRange("payment_month", "custkey").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("payment_month").parquet(path)


def read_month_payers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("custkey string, payment_month date").parquet(path)


def payers_by_month_span(month_payers: DataFrame) -> DataFrame:
    """Distinct payers in every span of months, from each month's set of payers.

    Within a span, a customer is counted in the first month they pay: the one
    whose previous paying month lies before the span.  So the sets reduce to
    counts per month and previous paying month, a table that the calendar
    bounds, and all spans are sums over it.
    """
    before = F.lag("payment_month").over(Window.partitionBy("custkey").orderBy("payment_month"))
    steps = month_payers.select(F.col("payment_month").alias("to_month"), before.alias("previous")).groupBy(
        "to_month", "previous").agg(F.count("*").alias("n"))
    # the months that a span ending in ``to_month`` can start with
    starts = F.collect_list("to_month").over(Window.orderBy("to_month"))
    months = month_payers.select(F.col("payment_month").alias("to_month")).distinct().select("to_month", starts.alias("starts"))
    first_paid = steps.join(months, "to_month").select("to_month", "n", F.explode(F.filter(
        "starts", lambda start: F.coalesce(start > F.col("previous"), F.lit(True)))).alias("from_month"))
    spans = months.select("to_month", F.lit(0).cast("long").alias("n"), F.explode("starts").alias("from_month"))
    new = first_paid.unionByName(spans).groupBy("from_month", "to_month").agg(F.sum("n").alias("n"))
    return new.select("from_month", "to_month", F.sum("n").over(
        Window.partitionBy("from_month").orderBy("to_month")).alias("payers"))


def daily_customer_sketches(contacts: DataFrame, accounts: DataFrame, payments: dict[str, DataFrame]) -> DataFrame:
    """One theta sketch of customers per day and contact channel, and per day and
    product paid for (``channel`` or ``product_type`` is NULL)."""
    # a sketch skips empty text, so every key gets a letter in front
    sketch = F.theta_sketch_agg(F.concat(F.lit("c"), "custkey"), SKETCH_LOG_SIZE).alias("customers")
    reached = contacts.groupBy(F.col("interaction_date").alias("day"), "channel").agg(sketch)
    paid = paying_customers(accounts, payments, F.col("payment_date")).groupBy(
        F.col("period").alias("day"), "product_type").agg(sketch)
    return reached.unionByName(paid, allowMissingColumns=True)


def channel_payer_overlap(daily: DataFrame, period: F.Column | None = None) -> DataFrame:
    """Estimated customers per period, channel and product: those who made contact,
    those who paid, and those who did both.

    ``period`` is computed from ``day``: the calendar month by default.
    Estimates are exact up to 2^``SKETCH_LOG_SIZE`` customers."""
    days = daily.withColumn("month", month_start("day") if period is None else period)
    merged = F.theta_union_agg("customers", SKETCH_LOG_SIZE)
    reached = days.where("channel is not null").groupBy("month", "channel").agg(merged.alias("reached"))
    paid = days.where("product_type is not null").groupBy("month", "product_type").agg(merged.alias("paid"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return reached.join(paid, "month").select(
        "month", "channel", "product_type", size("reached").alias("channel_customers"), size("paid").alias("paying_customers"),
        size(F.theta_intersection("reached", "paid")).alias("both_customers"))


# Reference SQL (DuckDB), which counts each span's payers anew.
PAYERS_BY_MONTH_SPAN_SQL = f"""WITH {BRONZE_SQL}, {GOLD_SQL},
paid AS (SELECT DISTINCT date_trunc('month', payment_date)::DATE AS m, custkey FROM fct_payments WHERE payment_date IS NOT NULL),
months AS (SELECT DISTINCT m FROM paid),
spans AS (SELECT a.m AS from_month, b.m AS to_month FROM months a JOIN months b ON a.m <= b.m)
SELECT from_month, to_month, count(DISTINCT custkey) AS payers
FROM spans JOIN paid ON m BETWEEN from_month AND to_month GROUP BY ALL"""

CHANNEL_PAYER_OVERLAP_SQL = f"""WITH {BRONZE_SQL}, {GOLD_SQL},
reached AS (SELECT DISTINCT date_trunc('month', interaction_date)::DATE AS month, channel, custkey FROM crm_interactions),
paid AS (
  SELECT DISTINCT date_trunc('month', payment_date)::DATE AS month, product_type, custkey
  FROM fct_payments WHERE payment_date IS NOT NULL),
r AS (SELECT month, channel, count(*) AS n FROM reached GROUP BY ALL),
p AS (SELECT month, product_type, count(*) AS n FROM paid GROUP BY ALL),
b AS (SELECT month, channel, product_type, count(*) AS n FROM reached JOIN paid USING (month, custkey) GROUP BY ALL)
SELECT month, channel, product_type, r.n::DOUBLE AS channel_customers, p.n::DOUBLE AS paying_customers,
       coalesce(b.n, 0)::DOUBLE AS both_customers
FROM r JOIN p USING (month) LEFT JOIN b USING (month, channel, product_type)"""
