"""How the monthly payment report changed as late payments and corrections arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bronze import BRONZE_SQL
from .gold import GOLD_SQL
from .incremental import KEY_COLUMNS, arrival_day, pick_winners

MONTH = ["product_type", "payment_month"]


def payment_report_revisions(owned: DataFrame) -> DataFrame:
    """Every version of each payment month's figures, with the month end that first showed it.

    A payment counts with the version that had arrived last by that month end.
    So each key keeps one version per month of arrival, and adds to the report
    what that version changes against the one before it.  Running sums of the
    changes give the figures at every month end, without building the report
    anew for each.
    """
    versions = pick_winners(
        owned.where("payment_date is not null").withColumn("reported_on", F.last_day(arrival_day())), "reported_on")
    earlier = Window.partitionBy(*KEY_COLUMNS).orderBy("reported_on")
    figures = {
        "payments": F.lit(1), "delinquent_payments": F.coalesce(F.col("is_delinquent").cast("int"), F.lit(0)),
        "payment_amount": F.coalesce("payment_amount", F.lit(0).cast("decimal(18,2)")),
    }
    values = versions.select(*KEY_COLUMNS, "payment_month", "reported_on", *[v.alias(c) for c, v in figures.items()])
    moved = values.select(*MONTH, "reported_on", *[
        (F.col(c) - F.coalesce(F.lag(c).over(earlier), F.lit(0))).alias(c) for c in figures])
    changes = moved.groupBy(*MONTH, "reported_on").agg(*[F.sum(c).alias(c) for c in figures]).where(
        " or ".join(f"{c} != 0" for c in figures))
    order = Window.partitionBy(*MONTH).orderBy("reported_on")
    return changes.select(
        *MONTH, "reported_on", (F.row_number().over(order) - 1).alias("revision"), F.sum("payments").over(order).alias("payments"),
        F.sum("delinquent_payments").over(order).alias("delinquent_payments"),
        F.sum("payment_amount").over(order).cast("decimal(28,2)").alias("payment_amount"))


# Reference SQL (DuckDB), which builds the whole report at every month end.
PAYMENT_REPORT_REVISIONS_SQL = f"""WITH {BRONZE_SQL}, {GOLD_SQL},
loads AS (
  SELECT min(last_day(loaded_at::DATE)) AS first, max(last_day(loaded_at::DATE)) AS last FROM (
    SELECT loaded_at FROM credit_card_payment UNION ALL SELECT loaded_at FROM mortgage_payment
    UNION ALL SELECT loaded_at FROM auto_loan_payment)),
ends AS (SELECT last_day(unnest(generate_series(date_trunc('month', first), last, INTERVAL 1 MONTH))::DATE) AS reported_on FROM loads),
known AS (
  SELECT reported_on, p.*, row_number() OVER (
    PARTITION BY reported_on, custkey, product_type, product_id, payment_date, payment_due_date
    ORDER BY loaded_at DESC, payment_amount DESC NULLS LAST, balance DESC NULLS LAST, is_delinquent DESC NULLS LAST) AS n
  FROM ends JOIN owned_payments p ON loaded_at::DATE <= reported_on WHERE payment_date IS NOT NULL),
reports AS (
  SELECT product_type, date_trunc('month', payment_date)::DATE AS payment_month, reported_on, count(*) AS payments,
         count(*) FILTER (is_delinquent) AS delinquent_payments, sum(coalesce(payment_amount, 0))::DECIMAL(28,2) AS payment_amount
  FROM known WHERE n = 1 GROUP BY ALL),
changed AS (
  SELECT *, (payments, delinquent_payments, payment_amount) IS DISTINCT FROM lag((payments, delinquent_payments, payment_amount))
    OVER (PARTITION BY product_type, payment_month ORDER BY reported_on) AS new FROM reports)
SELECT product_type, payment_month, reported_on,
       (row_number() OVER (PARTITION BY product_type, payment_month ORDER BY reported_on) - 1)::INTEGER AS revision,
       payments, delinquent_payments, payment_amount
FROM changed WHERE new"""
