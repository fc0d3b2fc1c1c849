"""Erasing customers who demand it: from stored tables, and from later builds.

A row belongs to an erased customer if it carries their custkey.  Cleaned
payments carry none: they go when their product is on accounts of erased
customers only, so the payments of a joint loan stay with whoever remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import PRODUCTS
from ..session import stored
from ..sources.raw import PAYMENT_FEEDS, RAW_SCHEMAS, Sources
from ..sources.sinks import read_parquet_or_none
from .gold import account_products
from .incremental import with_payment_key

ACCOUNTS = "stg_accounts"
# Tables of payments without a custkey, cleaned and raw, and the product each holds.
PAYMENT_TABLES = {f"stg_{table}s": product for product, (table, _) in PAYMENT_FEEDS.items()} | {
    table: product for product, (table, _) in PAYMENT_FEEDS.items()}
ID_COLUMNS = {product: id_col for product, _, id_col in PRODUCTS}
REPORT_SCHEMA = "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"


def erased_products(accounts: DataFrame, erased: DataFrame) -> DataFrame:
    """Products (product_type, product_id) that only erased customers hold."""
    gone = erased.select("custkey").distinct().withColumn("gone", F.lit(True))
    return account_products(accounts).join(gone, "custkey", "left").groupBy("product_type", "product_id").agg(
        F.bool_and(F.coalesce("gone", F.lit(False))).alias("gone")).where("gone").drop("gone")


def _keys(name: str, erased: DataFrame, products: DataFrame) -> DataFrame:
    """The values that mark a row of table ``name`` as erased, under the name of its column."""
    if name not in PAYMENT_TABLES:
        return erased.select("custkey")
    product = PAYMENT_TABLES[name]
    return products.where(F.col("product_type") == product).select(F.col("product_id").alias(ID_COLUMNS[product]))


def remaining(name: str, table: DataFrame, erased: DataFrame, products: DataFrame) -> DataFrame:
    """The rows of ``table`` that belong to nobody erased."""
    keys = _keys(name, erased, products)
    return table.join(keys, keys.columns, "left_anti").select(*table.columns)


class RemainingSources(Sources):
    """Raw tables as if the customers in ``erased`` (custkey) had never been there."""

    def __init__(self, spark: SparkSession, root: str, erased: DataFrame):
        super().__init__(spark, root)
        self.erased = erased

    def __getitem__(self, name: str) -> DataFrame:
        table = super().__getitem__(name)
        if name in PAYMENT_TABLES:
            return remaining(name, table, self.erased, erased_products(super().__getitem__("bank_account"), self.erased))
        return remaining(name, table, self.erased, self.erased) if "custkey" in RAW_SCHEMAS[name].fieldNames() else table


def erased_customers(spark: SparkSession, path: str) -> DataFrame:
    """Every custkey erased so far."""
    noted = read_parquet_or_none(spark, path, "custkey string")
    return noted.distinct() if noted is not None else spark.createDataFrame([], "custkey string")


def erase_customers(
    spark: SparkSession, tables: dict[str, str], demanded: DataFrame, noted_path: str,
    partitions: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Rewrite the stored ``tables`` (name to path) without the customers in
    ``demanded`` (custkey) and report what each table lost.

    The custkeys are first noted under ``noted_path``, for `RemainingSources` to
    leave them out of later builds.  A table that holds no such row is not
    touched; any other is replaced from a finished copy.  Accounts come last, since
    they tell which payments to erase: an interrupted run can simply be repeated.
    Raises if a row of an erased customer is left.
    """
    demanded.select("custkey").where("custkey is not null").distinct().write.mode("append").parquet(noted_path)
    erased = erased_customers(spark, noted_path)
    products = stored(erased_products(spark.read.parquet(tables[ACCOUNTS]), erased), "erased-products")
    report = []
    for name in sorted(tables, key=lambda name: name == ACCOUNTS):
        def held() -> tuple[DataFrame, int]:
            table, keys = spark.read.parquet(tables[name]), _keys(name, erased, products)
            return table, table.join(keys, keys.columns, "left_semi").count()

        table, lost = held()
        before = table.count()
        if lost:
            # a payment key, half of a row's bytes, is made again instead of copied
            kept = stored(remaining(name, table, erased, products).drop("payment_key"), f"remaining-{name}")
            kept = with_payment_key(kept) if "payment_key" in table.columns else kept
            by = (partitions or {}).get(name, [])
            # the rows stay in their order, so a partition gets no more files than it had
            kept.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(tables[name])
            table, left = held()
            if left:
                raise RuntimeError(f"{name} still holds {left} rows of erased customers")
        report.append((name, before, lost, table.count()))
    return spark.createDataFrame(report, REPORT_SCHEMA)
