"""Data-quality checks, schema contracts and two-sided row differences.

A check counts its violations on the executors; only one number per check
reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import PRODUCT_TYPES


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    name: str  # not_null, unique, accepted_values, at_least_one
    values: tuple = ()


def _checks() -> tuple[Check, ...]:
    nn = [
        ("stg_customers", "custkey"), ("stg_accounts", "acctkey"), ("stg_accounts", "custkey"),
        ("stg_customer_profiles", "profilekey"), ("stg_customer_profiles", "custkey"),
        ("stg_product_profiles", "profilekey"), ("stg_product_profiles", "custkey"),
        ("stg_employees", "employee_id"), ("stg_credit_card_payments", "cc_number"),
        ("stg_mortgage_payments", "mortgage_id"), ("stg_auto_loan_payments", "auto_loan_id"),
        ("stg_state_census", "abbreviation"), ("dim_customers", "custkey"), ("fct_payments", "custkey"),
        ("fct_payments", "product_type"), ("rpt_customer_risk", "custkey"),
    ]
    uq = [
        ("stg_customers", "custkey"), ("stg_accounts", "acctkey"), ("stg_employees", "employee_id"),
        ("stg_state_census", "abbreviation"), ("dim_customers", "custkey"), ("rpt_customer_risk", "custkey"),
    ]
    out = [Check(m, c, "not_null") for m, c in nn] + [Check(m, c, "unique") for m, c in uq]
    out.append(Check("fct_payments", "product_type", "accepted_values", PRODUCT_TYPES))
    out.append(Check("stg_state_census", "abbreviation", "at_least_one"))
    return tuple(out)


# The declared checks of the bronze and gold models (24).
DECLARED_CHECKS = _checks()


def checks_of(model: str, checks=DECLARED_CHECKS) -> list[Check]:
    return [c for c in checks if c.model == model]


def _failures(c: Check) -> F.Column:
    """The failures of one check over rows or, with ``_n`` rows to each, over
    the distinct values of its column."""
    value = F.col(c.column)
    return {
        "not_null": F.coalesce(F.sum(F.when(value.isNull(), F.col("_n"))), F.lit(0)),
        "unique": F.count_if(value.isNotNull() & (F.col("_n") > 1)),
        "accepted_values": F.count_if(value.isNotNull() & ~value.isin(list(c.values))),
        "at_least_one": F.when(F.count(value) == 0, 1).otherwise(0),
    }[c.name].cast("bigint")


def count_failures(df: DataFrame, checks: list[Check]) -> dict[Check, int]:
    """Failure counts of the checks of one table.

    A column with a check on its distinct values is grouped once for all its
    checks; the checks of all other columns share one pass over the rows.
    """
    grouped = dict.fromkeys(c.column for c in checks if c.name in ("unique", "accepted_values"))
    passes = [(df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")), [c for c in checks if c.column == col])
              for col in grouped]
    if plain := [c for c in checks if c.column not in grouped]:
        passes.append((df.withColumn("_n", F.lit(1)), plain))
    result: dict[Check, int] = {}
    for table, some in passes:
        result.update(zip(some, table.agg(*[_failures(c).alias(f"c{i}") for i, c in enumerate(some)]).first()))
    return result


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """One row per check: model, column_name, check_name, failures, passed."""
    rows = []
    for model in dict.fromkeys(c.model for c in checks):
        found = count_failures(tables[model], checks_of(model, checks))
        rows += [(c.model, c.column, c.name, n, n == 0) for c, n in found.items()]
    return spark.createDataFrame(
        rows, "model string, column_name string, check_name string, failures bigint, passed boolean"
    )


def type_name(t: T.DataType) -> str:
    return t.simpleString().lower()


def schema_differences(df: DataFrame, contract: T.StructType) -> list[tuple]:
    """(column_name, declared_type, actual_type, matches) for each declared
    column, in order, then for each extra column of ``df``."""
    actual = {f.name: type_name(f.dataType) for f in df.schema.fields}
    rows = []
    for f in contract.fields:
        a = actual.get(f.name)
        d = type_name(f.dataType)
        rows.append((f.name, d, a, a is not None and a == d))
    declared = {f.name for f in contract.fields}
    rows += [(n, None, t, False) for n, t in actual.items() if n not in declared]
    return rows


def schema_contract_report(spark: SparkSession, df: DataFrame, contract: T.StructType) -> DataFrame:
    return spark.createDataFrame(
        schema_differences(df, contract),
        "column_name string, declared_type string, actual_type string, matches boolean",
    )


class ContractViolation(ValueError):
    pass


def enforce(df: DataFrame, contract: T.StructType) -> DataFrame:
    """``df`` unchanged when its column names, order and types are those of
    ``contract``; otherwise raise ``ContractViolation`` listing the differences."""
    bad = [r for r in schema_differences(df, contract) if not r[3]]
    names_in_order = [f.name for f in df.schema.fields] == [f.name for f in contract.fields]
    if bad or not names_in_order:
        raise ContractViolation(f"schema differs from its contract: {bad or 'column order'}")
    return df


def row_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two-sided multiset difference: each surplus copy of a row, tagged
    ``left_only`` or ``right_only`` (NULLs equal).  Both sides are read once."""
    both = left.withColumn("_n", F.lit(1)).unionByName(right.withColumn("_n", F.lit(-1)))
    surplus = both.groupBy(*left.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    side = F.when(F.col("_n") > 0, "left_only").otherwise("right_only")
    return surplus.select(
        F.explode(F.array_repeat(side, F.abs("_n").cast("int"))).alias("side"), *left.columns)
