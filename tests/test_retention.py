"""CRM signals, the customer 360 view and the retention-risk data product
against their reference SQL on DuckDB, plus laws of the risk history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bank_data import assert_matches_sql, assert_same_rows, rows_of_spark, sf_dir
from ledgerframe.operators import quality
from ledgerframe.operators import retention as RT
from ledgerframe.plans.models import BankModels

CASES = {
    "slv_customer_360": lambda m: m.slv_customer_360,
    "complaint_episodes": lambda m: RT.complaint_episodes(m.bronze_crm_interactions),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    m = BankModels(spark, sf_dir(folder))
    assert_matches_sql(CASES[name](m), sf_dir(folder), getattr(RT, name.upper() + "_SQL"))


def test_data_product_meets_its_contract(spark):
    m = BankModels(spark, sf_dir("odd"))
    quality.enforce(m.dp_customer_retention_risk, RT.RETENTION_CONTRACT)
    with pytest.raises(quality.ContractViolation):
        quality.enforce(m.dp_customer_retention_risk.withColumn("risk_score", F.col("risk_score").cast("bigint")),
                        RT.RETENTION_CONTRACT)


def test_top_risk_is_ordered_prefix(spark):
    m = BankModels(spark, sf_dir("sf0.01"))
    dp = m.dp_customer_retention_risk
    top = RT.top_risk(dp).orderBy("rank_no").collect()
    assert [r.rank_no for r in top] == list(range(1, 21))
    keys = [(-r.risk_score, r.custkey) for r in top]
    assert keys == sorted(keys)
    best = sorted((-r.risk_score, r.custkey) for r in dp.select("risk_score", "custkey").collect())[:20]
    assert [k[0] for k in keys] == [k[0] for k in best]


def test_history_at_as_of_equals_product(spark):
    m = BankModels(spark, sf_dir("sf0.01"))
    history = RT.risk_history(m.dim_customers, m.rpt_customer_risk, m.bronze_crm_interactions,
                              m.bronze_crm_digital_activity, [dt.date(2026, 6, 30), m.as_of])
    at_as_of = history.where(F.col("as_of_date") == F.lit(m.as_of)).select(
        "custkey", "risk_score", "risk_tier", "engagement_drop")
    product = m.dp_customer_retention_risk.select("custkey", "risk_score", "risk_tier", "engagement_drop").distinct()
    assert_same_rows(rows_of_spark(at_as_of), rows_of_spark(product))
    # The June history equals the product computed at June's end.
    june = BankModels(spark, sf_dir("sf0.01"), as_of=dt.date(2026, 6, 30)).dp_customer_retention_risk
    at_june = history.where(F.col("as_of_date") == F.lit(dt.date(2026, 6, 30))).select(
        "custkey", "risk_score", "risk_tier", "engagement_drop")
    assert_same_rows(rows_of_spark(at_june),
                     rows_of_spark(june.select("custkey", "risk_score", "risk_tier", "engagement_drop").distinct()))
    moves = RT.tier_transitions(history, dt.date(2026, 6, 30), m.as_of)
    assert moves.agg(F.sum("customers")).first()[0] == m.dim_customers.select("custkey").distinct().count()


def test_month_ends():
    assert RT.month_ends("2026-03", "2026-05") == [dt.date(2026, 3, 31), dt.date(2026, 4, 30), dt.date(2026, 5, 31)]
    assert RT.month_ends("2025-12", "2026-02")[0] == dt.date(2025, 12, 31)
