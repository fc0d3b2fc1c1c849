"""Erased customers leave every stored table, and nothing else does."""

import pytest
from pyspark.sql import functions as F

from bank_data import rows_of_spark, sf_dir
from ledgerframe.functions.columns import payment_key
from ledgerframe.operators import erasure
from ledgerframe.operators.incremental import KEY_COLUMNS
from ledgerframe.plans import jobs
from ledgerframe.plans.models import BankModels
from ledgerframe.sources.raw import RAW_SCHEMAS


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables_equal_those_built_without_the_customers(spark, work_dir, folder):
    root, base = sf_dir(folder), f"{work_dir}/bank"
    keys = BankModels(spark, root).stg_customers.select("custkey")
    demanded = keys.where(F.crc32("custkey") % 10 == 3)
    first = {r.table_name: r for r in jobs.erase_customers(spark, root, demanded, base).collect()}
    assert set(first) == set(jobs.CUSTOMER_TABLES)
    assert all(r.rows_before - r.rows_erased == r.rows_after for r in first.values())
    assert first["stg_customers"].rows_erased == demanded.count() > 0

    noted = erasure.erased_customers(spark, f"{base}/erased_customers")
    rebuilt = BankModels(spark, root, raw=erasure.RemainingSources(spark, root, noted))
    full = BankModels(spark, root)
    for name, row in first.items():
        table, again = spark.read.parquet(f"{base}/{name}"), jobs.customer_table(rebuilt, name)
        assert row.rows_before == jobs.customer_table(full, name).count()
        assert table.count() == again.count() == row.rows_after
        assert table.select(*again.columns).exceptAll(again).isEmpty()
    assert all(r.rows_erased == 0 for r in jobs.erase_customers(spark, root, demanded, base).collect())


def test_joint_products_stay(spark):
    accounts = spark.createDataFrame(
        [("A", "c1", "m1", None), ("B", "c2", "m1", "c1"), ("A", "c2 ", None, None)],
        "custkey string, cc_number string, mortgage_id string, auto_loan_id string").selectExpr(
        "*", "custkey acctkey", "1 cc_balance", "1 mortgage_balance", "1 auto_loan_balance")
    gone = erasure.erased_products(accounts, spark.createDataFrame([("A",), ("A",)], "custkey string"))
    assert sorted(rows_of_spark(gone)) == [("credit_card", "c1"), ("credit_card", "c2 ")]


def test_first_build_compares_nothing_and_keys_are_not_copied(spark, work_dir, monkeypatch):
    rows = {
        "bank_customer": [{"custkey": "177"}, {"custkey": "2"}],
        "bank_account": [{"custkey": k, "acctkey": k, "cc_number": f"c{k}"} for k in ("177", "2")],
        "credit_card_payment": [{"cc_number": c, "payment_date": "2026-1-5"} for c in ("c177", "c2", "c2")]}
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{work_dir}/{name}.parquet")
    copied, stored = {}, erasure.stored
    monkeypatch.setattr(erasure, "stored", lambda df, name: copied.update({name: df.columns}) or stored(df, name))
    monkeypatch.setattr(erasure, "RemainingSources", None)  # nobody was erased earlier
    report = {r.table_name: r for r in jobs.erase_customers(spark, work_dir, location=f"{work_dir}/bank").collect()}
    assert tuple(report["slv_payments"])[1:] == (2, 1, 1)
    assert tuple(report["stg_credit_card_payments"])[1:] == (3, 1, 2)
    assert "payment_date" in copied["remaining-slv_payments"] and "payment_key" not in copied["remaining-slv_payments"]
    left = spark.read.parquet(f"{work_dir}/bank/slv_payments").withColumn("again", payment_key(*KEY_COLUMNS)).collect()
    assert [(r.custkey, r.payment_key) for r in left] == [("2", left[0].again)]
