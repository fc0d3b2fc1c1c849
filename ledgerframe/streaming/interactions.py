"""Streamed daily CRM contact counts by channel and contact type.

CRM contacts arrive as a file stream.  A repeated delivery of an interaction
id is dropped however late it comes: the stream keeps every id it has seen
in its state store (RocksDB, on executor disk, checkpointed with the stream),
so the dedup needs no watermark and never forgets an id.  Late contacts still
count in their own ``interaction_date``.

Each micro-batch of first deliveries is reduced to one row per day, channel,
normalized type and customer with its number of contacts, and written as
that batch's own partition of a delta table.  The partition is replaced whole when a batch runs again after a failure, so a restart neither loses
nor double counts.  The daily counts are the sum of the deltas per group,
with customers counted once per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import norm_type
from ..sources.raw import DEFAULT_MAX_FILES_PER_TRIGGER, read_source_stream
from ..sources.sinks import read_parquet_or_none

GROUP = ("interaction_date", "channel", "interaction_type_norm")
DELTA_SCHEMA = "interaction_date date, channel string, interaction_type_norm string, custkey string, interactions bigint"


def first_deliveries(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The contact stream with each interaction id kept once."""
    stream = read_source_stream(spark, path, "crm_interactions", max_files_per_trigger)
    return stream.select(
        "interaction_id", "custkey", "interaction_date", "channel",
        norm_type("interaction_type").alias("interaction_type_norm"),
    ).dropDuplicates(["interaction_id"])


def batch_delta(batch: DataFrame) -> DataFrame:
    """Contacts per day, channel, type and customer within one batch."""
    return batch.groupBy(*GROUP, "custkey").agg(F.count(F.lit(1)).alias("interactions"))


def start_daily_counts(
    spark: SparkSession,
    path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start the stream that appends per-batch deltas under ``output_path``."""

    def write_delta(batch: DataFrame, batch_id: int) -> None:
        (
            batch_delta(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(output_path)
        )

    writer = first_deliveries(spark, path, max_files_per_trigger).writeStream.foreachBatch(write_delta).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def read_daily_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The daily counts over everything written so far."""
    deltas = read_parquet_or_none(spark, output_path)
    return daily_counts(deltas if deltas is not None else spark.createDataFrame([], DELTA_SCHEMA))


def daily_counts(deltas: DataFrame) -> DataFrame:
    """Distinct contacts and customers per day, channel and normalized type.

    Each interaction id is in exactly one delta row, so summing gives the
    distinct contacts; a customer may sit in several batches of a group and
    is counted once.  Both aggregations combine map-side.
    """
    per_customer = deltas.groupBy(*GROUP, "custkey").agg(F.sum("interactions").alias("interactions"))
    return per_customer.groupBy(*GROUP).agg(
        F.sum("interactions").cast("bigint").alias("interactions"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
    )


# Reference SQL (DuckDB dialect) of the counts once every contact has arrived.
DAILY_COUNTS_SQL = """
SELECT interaction_date, channel, lower(trim(interaction_type)) AS interaction_type_norm,
       count(DISTINCT interaction_id) AS interactions, count(DISTINCT custkey) AS customers
FROM crm_interactions
GROUP BY interaction_date, channel, lower(trim(interaction_type))
"""
