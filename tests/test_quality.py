"""Checks, schema contracts and row differences on rows built here."""

import pytest
from pyspark.sql import types as T

from bank_data import sf_dir
from ledgerframe.operators import quality
from ledgerframe.operators.quality import Check
from ledgerframe.plans import jobs

CONTRACT = T.StructType().add("id", "string").add("n", "long").add("note", "string")


def test_row_difference_counts_copies_and_nulls(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), (None, None), ("b", 2)], "k string, n int")
    right = spark.createDataFrame([("a", 1), (None, None), ("c", None), ("c", None)], "k string, n int")
    got = sorted((tuple(r) for r in quality.row_difference(left, right).collect()), key=str)
    assert got == [("left_only", "a", 1), ("left_only", "a", 1), ("left_only", "b", 2),
                   ("right_only", "c", None), ("right_only", "c", None)]


def test_every_kind_of_check(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), (None, None), (None, None), ("b", None)], "k string, e int")
    checks = [Check("t", "k", "not_null"), Check("t", "k", "unique"), Check("t", "k", "accepted_values", ("a",)),
              Check("t", "k", "at_least_one"), Check("t", "e", "at_least_one"), Check("t", "e", "not_null")]
    assert [quality.count_failures(rows, checks)[c] for c in checks] == [2, 1, 1, 0, 1, 5]
    assert [quality.count_failures(rows.limit(0), checks)[c] for c in checks] == [0, 0, 0, 1, 1, 0]


def test_missing_extra_and_retyped_columns_break_a_contract(spark):
    df = spark.createDataFrame([], "id string, n int, more date")
    assert [tuple(r) for r in quality.schema_contract_report(spark, df, CONTRACT).collect()] == [
        ("id", "string", "string", True), ("n", "bigint", "int", False), ("note", "string", None, False),
        ("more", None, "date", False)]
    with pytest.raises(quality.ContractViolation):
        quality.enforce(df, CONTRACT)


def test_stored_data_product_meets_its_contract(spark):
    report = jobs.schema_contract_check(spark, sf_dir("sf0.001")).collect()
    assert len(report) == 10 and all(r.matches for r in report)
    assert spark.catalog.tableExists("bank_gold.dp_customer_retention_risk")
