"""Stored tables: layer databases, overwrite and refresh, descriptions.

Each layer is a database (``bank_bronze``, ``bank_silver``, ``bank_gold``,
``bank_seed``) whose tables live under one warehouse folder, so they outlive
the session and every executor can reach them.  A write replaces the table's
contents; a partitioned write may replace only the partitions it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_root

def read_parquet_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet data under ``path``, or None when nothing was written there
    yet (a first run, or a first batch that had no rows)."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


LAYER_DATABASES = {"bronze": "bank_bronze", "silver": "bank_silver", "gold": "bank_gold", "seed": "bank_seed"}
REFRESHED_AT = "ledgerframe.refreshed_at"


class Warehouse:
    """Layer databases under ``root`` (default: ``<work root>/warehouse``)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{work_root(spark)}/warehouse").rstrip("/")

    def database(self, layer: str | None) -> str:
        """The database of a layer, created if missing.  An unknown name is
        used as given (trimmed); no name means the session's current one."""
        if layer is None:
            return self.spark.catalog.currentDatabase()
        db = LAYER_DATABASES.get(layer, layer.strip())
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{db}.db'")
        return db

    def path(self, layer: str | None, name: str) -> str:
        return f"{self.root}/{self.database(layer)}.db/{name}"

    def qualified(self, layer: str | None, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def exists(self, layer: str | None, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{name}")

    def write_table(
        self,
        df: DataFrame,
        layer: str | None,
        name: str,
        *,
        partition_by: list[str] | None = None,
        comment: str | None = None,
        column_comments: dict[str, str] | None = None,
        options: dict[str, str] | None = None,
    ) -> str:
        """Replace table ``layer.name`` with ``df`` and return its qualified name.

        Column descriptions travel as field metadata, which the catalog keeps
        as column comments; the table description is a table comment.
        """
        if column_comments:
            df = df.select(*[
                F.col(c).alias(c, metadata={"comment": column_comments[c]}) if c in column_comments else F.col(c)
                for c in df.columns
            ])
        target = self.qualified(layer, name)
        writer = df.write.mode("overwrite").format("parquet").option("path", self.path(layer, name))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(target)
        if comment:
            self.spark.sql(f"COMMENT ON TABLE {target} IS {_sql_text(comment)}")
        return target

    def read(self, layer: str | None, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def store(self, df: DataFrame, layer: str, name: str, **kwargs) -> DataFrame:
        """Write ``df`` as ``layer.name`` and return the stored table."""
        return self.spark.table(self.write_table(df, layer, name, **kwargs))

    def refreshed_at(self, layer: str, name: str) -> dt.datetime | None:
        if not self.exists(layer, name):
            return None
        props = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, name)}").collect()}
        value = props.get(REFRESHED_AT)
        return dt.datetime.fromisoformat(value) if value else None

    def refresh(
        self, df: DataFrame, layer: str, name: str, max_age: dt.timedelta | None = None,
        now: dt.datetime | None = None, **kwargs,
    ) -> bool:
        """Store ``df`` unless the stored result is younger than ``max_age``.

        Returns whether the table was rewritten.  The refresh time is a table
        property, so it is kept with the table and not in the session.
        """
        now = now or dt.datetime.now(dt.timezone.utc)
        last = self.refreshed_at(layer, name)
        if max_age is not None and last is not None and now - last < max_age:
            return False
        target = self.write_table(df, layer, name, **kwargs)
        self.spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('{REFRESHED_AT}' = '{now.isoformat()}')")
        return True

    def publish_view(self, layer: str, name: str, select_sql: str) -> str:
        """A live view ``layer.name`` over catalog tables, recomputed on each read."""
        target = self.qualified(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {target} AS {select_sql}")
        return target

    def register_external(
        self, layer: str, name: str, fmt: str, options: dict[str, str], schema: str | None = None
    ) -> str:
        """Register an outside table (parquet folder, CSV files, JDBC table) in
        a layer database without copying it; ``schema`` (DDL column list)
        declares its columns instead of inferring them."""
        target = self.qualified(layer, name)
        opts = ", ".join(f"`{k}` {_sql_text(v)}" for k, v in options.items())
        columns = f" ({schema})" if schema else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {target}")
        self.spark.sql(f"CREATE TABLE {target}{columns} USING {fmt} OPTIONS ({opts})")
        return target

    def table_comments(self, layer: str, name: str) -> DataFrame:
        """Stored descriptions: one row for the table, one per column."""
        target = self.qualified(layer, name)
        table = self.spark.catalog.getTable(target)
        rows = [("table", None, table.description)]
        rows += [("column", c.name, c.description) for c in self.spark.catalog.listColumns(target)]
        return self.spark.createDataFrame(rows, "object string, column_name string, comment string")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
