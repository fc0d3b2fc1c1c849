"""Streamed delinquency alerts: three delinquent payments within 90 days.

Owned payments arrive as a stream (see ``payments``).  A delinquent payment
is a distinct (customer, product type, product id, payment date, due date)
with a payment date, of which some delivered row is flagged delinquent.
The stream drops repeats of such a payment from its state store, so every
delinquent payment reaches a batch exactly once, however late.

A customer's alert date is the earliest day ``d`` with at least three
delinquent payments dated ``d - 89`` to ``d``; the count only rises on a
payment date, so ``d`` is one.

Each micro-batch is reduced to its delinquent payments per customer and day and
written as that batch's own partition, which is replaced whole when the batch
runs again after a failure, so no payment is lost or counted twice.  Reading the
alerts adds the days up and finds each customer's first alert: a late payment
moves it earlier, and a customer's window holds at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.bronze import BRONZE_SQL
from ..operators.gold import GOLD_SQL
from ..sources.raw import DEFAULT_MAX_FILES_PER_TRIGGER
from ..sources.sinks import read_parquet_or_none
from .payments import owned_payment_stream

WINDOW_DAYS = 90
THRESHOLD = 3
PAYMENT = ("custkey", "product_type", "product_id", "payment_date", "payment_due_date")
DAILY_SCHEMA = "custkey string, payment_date date, delinquent bigint"


def delinquent_payments(owned: DataFrame) -> DataFrame:
    """Dated payments with a delinquent row, one row per distinct payment
    (for a stream: once ever, kept in the state store)."""
    flagged = owned.where(F.col("is_delinquent") & F.col("payment_date").isNotNull())
    return flagged.select(*PAYMENT).dropDuplicates(list(PAYMENT))


def daily_delinquent(payments: DataFrame) -> DataFrame:
    """Delinquent payments per customer and payment date."""
    return payments.groupBy("custkey", "payment_date").agg(F.count(F.lit(1)).alias("delinquent"))


def first_alerts(daily: DataFrame) -> DataFrame:
    """Per customer, the earliest date closing a 90-day window of at least
    three delinquent payments, with the window's count; ``daily`` may hold
    several rows per customer and date (they are summed first)."""
    per_day = daily.groupBy("custkey", "payment_date").agg(F.sum("delinquent").alias("delinquent"))
    w = Window.partitionBy("custkey").orderBy(F.unix_date("payment_date")).rangeBetween(-(WINDOW_DAYS - 1), 0)
    counted = per_day.select("custkey", "payment_date", F.sum("delinquent").over(w).alias("in_window"))
    first = counted.where(F.col("in_window") >= THRESHOLD).groupBy("custkey").agg(
        F.min(F.struct("payment_date", "in_window")).alias("_f")
    )
    return first.select(
        "custkey", F.col("_f.payment_date").alias("alert_date"),
        F.col("_f.in_window").cast("bigint").alias("delinquent_in_window"),
    )


def start_delinquency_alerts(
    spark: SparkSession,
    paths: dict[str, str],
    accounts: DataFrame,
    output_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start the alert stream over the payment feeds under ``paths``."""
    stream = delinquent_payments(owned_payment_stream(spark, paths, accounts, max_files_per_trigger))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        daily_delinquent(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output_path)

    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def read_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """The current alert of every customer that has one."""
    daily = read_parquet_or_none(spark, output_path)
    return first_alerts(daily if daily is not None else spark.createDataFrame([], DAILY_SCHEMA))


# Reference SQL (DuckDB dialect) of the alerts once every payment has arrived.
DELINQUENCY_ALERTS_SQL = f"""
WITH {BRONZE_SQL}, {GOLD_SQL},
delinquent AS (
  SELECT DISTINCT custkey, product_type, product_id, payment_date, payment_due_date
  FROM fct_payments WHERE is_delinquent AND payment_date IS NOT NULL
),
per_day AS (SELECT custkey, payment_date, count(*) AS n FROM delinquent GROUP BY custkey, payment_date),
windowed AS (
  SELECT custkey, payment_date,
         sum(n) OVER (PARTITION BY custkey ORDER BY payment_date
                      RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW) AS in_window
  FROM per_day
)
SELECT custkey, min(payment_date) AS alert_date, arg_min(in_window, payment_date)::BIGINT AS delinquent_in_window
FROM windowed WHERE in_window >= 3 GROUP BY custkey
"""
