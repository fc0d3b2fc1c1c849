"""Current CRM contacts, kept from a stream of inserts, updates and deletes.

Per contact the change with the greatest ``modified_at`` counts, however late
it arrives; of changes at the same time a delete wins, then the greater values.
That pick is a maximum, so arrival order, batch sizes and repeats do not matter.
A deleted contact stays in the table, marked, so that an older change cannot
bring it back; readers do not see it.

The table is stored by month of creation, which never changes for a contact.  A
batch rewrites only the months it touches, from a stage that is complete and
marked first, so a batch that runs again after a failure loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.raw import DEFAULT_MAX_FILES_PER_TRIGGER
from ..sources.sinks import read_parquet_or_none

CONTACT_SCHEMA = (
    "interaction_id bigint, custkey string, interaction_date date, interaction_type string, channel string, "
    "notes string, created_at timestamp, modified_at timestamp"
)
CHANGE_SCHEMA = f"{CONTACT_SCHEMA}, deleted boolean"
TABLE_SCHEMA = f"{CHANGE_SCHEMA}, created_month date"


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per contact: its latest change."""
    values = [c for c in changes.columns if c not in ("interaction_id", "modified_at", "deleted")]
    latest = F.max(F.struct("modified_at", "deleted", *values)).alias("latest")
    return changes.groupBy("interaction_id").agg(latest).select("interaction_id", "latest.*").select(*changes.columns)


def merge_changes(spark: SparkSession, changes: DataFrame, batch_id: int, table_path: str, state_path: str) -> None:
    """Merge one batch of changes into the stored contacts."""
    stage, marker_path = f"{state_path}/stage", f"{state_path}/stage_batch"
    marker = read_parquet_or_none(spark, marker_path, "batch_id bigint")
    if marker is None or marker.where(F.col("batch_id") == batch_id).isEmpty():
        new = changes.withColumn("created_month", F.trunc("created_at", "month"))
        table = read_parquet_or_none(spark, table_path, TABLE_SCHEMA)
        if table is not None:
            months = [r[0] for r in new.select("created_month").distinct().collect()]  # bounded by the calendar
            touched = F.col("created_month").isin([m for m in months if m])
            if None in months:
                touched = touched | F.col("created_month").isNull()
            new = table.where(touched).select(*new.columns).unionByName(new)
        latest_changes(new).write.mode("overwrite").parquet(stage)
        spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("overwrite").parquet(marker_path)
    (
        spark.read.schema(TABLE_SCHEMA).parquet(stage).repartitionByRange("created_month", "interaction_id")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("created_month").parquet(table_path)
    )


def start_contact_changes(
    spark: SparkSession, path: str, table_path: str, checkpoint_path: str,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Apply all changes present under ``path`` to the table, then stop; a
    later start with the same ``checkpoint_path`` takes only what is new."""
    stream = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch.sparkSession, batch, batch_id, table_path, f"{checkpoint_path}/merge")

    return stream.writeStream.foreachBatch(merge).option(
        "checkpointLocation", f"{checkpoint_path}/progress").trigger(availableNow=True).start()


def current_contacts(spark: SparkSession, table_path: str) -> DataFrame:
    """The contacts whose latest change is not a delete."""
    table = read_parquet_or_none(spark, table_path, TABLE_SCHEMA)
    if table is None:
        return spark.createDataFrame([], CONTACT_SCHEMA)
    return table.where(~F.col("deleted")).drop("deleted", "created_month")
