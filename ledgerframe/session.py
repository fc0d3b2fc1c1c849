"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on: ANSI casts (a malformed census
# level must fail), UTC timestamps, and adaptive execution so that joins pick
# broadcast or sort-merge at run time and skewed join keys are split.  The
# streams keep every key they have seen (interaction ids, delinquent
# payments), so their state lives in RocksDB on local disk, not in the heap.
# Tables hold many keys of random hex digits, which Zstandard halves and Snappy
# leaves as they are.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerframe") -> SparkSession:
    """A session with the library's settings, the web UI off."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, checkpoints and stream progress.

    It is the session's ``spark.checkpoint.dir``, or, where that is unset, the
    folder ``_work`` inside the session's warehouse.  Either must be storage
    that every executor reaches; the rule is the same for every master.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_work")
    return str(sc.getCheckpointDir()).rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Later steps start from the files: they repeat none of the work, survive a
    lost executor, and give the planner true sizes for choosing joins.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, name: str, column: str, buckets: int) -> DataFrame:
    """As `stored`, in files dealt by ``column``: grouping or joining by it leaves these rows where they are.

    Spark keeps buckets only for tables, so the files are a table while they are
    written; its name goes again, and the files stay."""
    path = fresh_folder(df.sparkSession, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, column).saveAsTable(table, format="parquet")
    kept = df.sparkSession.table(table)
    df.sparkSession.sql(f"DROP TABLE {table}")
    return kept


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage by writing it to the shared checkpoint folder.

    The write is reliable (it survives the loss of an executor), unlike a
    local checkpoint; the folder comes from the session (see ``work_root``).
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
