"""Reports against their reference SQL on DuckDB."""

import bisect

import pytest
from pyspark.sql import functions as F

from bank_data import assert_matches_sql, sf_dir
from ledgerframe.operators import reports as R
from ledgerframe.plans.models import BankModels

CASES = {
    "monthly_payment_summary": lambda m: R.monthly_payment_summary(m.fct_payments),
    "payment_lateness_by_product": lambda m: R.payment_lateness_by_product(m.fct_payments),
    "account_status_summary": lambda m: R.account_status_summary(m.stg_accounts),
    "default_rate_by_fico_band": lambda m: R.default_rate_by_fico_band(m.stg_accounts, m.stg_customers),
    "loan_officer_names": lambda m: R.loan_officer_names(m.stg_product_profiles, m.stg_employees),
    "officer_portfolio": lambda m: R.officer_portfolio(m.stg_product_profiles, m.stg_employees),
    "officer_delinquency": lambda m: R.officer_delinquency(m.fct_payments, m.stg_product_profiles),
    "balance_reconciliation": lambda m: R.balance_reconciliation(m.stg_accounts, m.payments),
    "customer_product_mix": lambda m: R.customer_product_mix(m.raw.bank_customer, m.raw.bank_account),
    "census_penetration": lambda m: R.census_penetration(m.stg_state_census, m.raw.bank_customer),
    "payment_gap_months": lambda m: R.payment_gap_months(m.payments, m.stg_accounts),
    "delinquency_streaks": lambda m: R.delinquency_streaks(m.payments, m.stg_accounts),
    "first_payment_delinquent": lambda m: R.first_payment_delinquent(m.payments, m.stg_accounts),
    "top_interaction_customers": lambda m: R.top_interaction_customers(m.raw.crm_interactions),
    "login_monthly_trend": lambda m: R.login_monthly_trend(m.raw.crm_digital_activity),
    "payments_by_arrival_lag": lambda m: R.payments_by_arrival_lag(m.payments),
    "customer_balance_history": lambda m: R.customer_balance_history(m.payments, m.stg_accounts),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folder, name):
    m = BankModels(spark, sf_dir(folder))
    sql = getattr(R, name.upper() + "_SQL")
    assert_matches_sql(CASES[name](m), sf_dir(folder), sql)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_approx_payers_within_five_percent(spark, folder):
    m = BankModels(spark, sf_dir(folder))
    fact = m.fct_payments.where("payment_date IS NOT NULL")
    exact = {
        r.payment_month: (r.payers, r.payments)
        for r in fact.groupBy(F.trunc("payment_date", "month").alias("payment_month")).agg(
            F.count_distinct("custkey").alias("payers"), F.count(F.lit(1)).alias("payments")).collect()
    }
    approx = R.approx_distinct_payers_by_month(m.fct_payments).collect()
    assert {r.payment_month for r in approx} == set(exact)
    for r in approx:
        payers, payments = exact[r.payment_month]
        assert r.payments == payments
        assert abs(r.approx_payers - payers) <= 0.05 * payers


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_approx_quantiles_within_rank_bound(spark, folder):
    m = BankModels(spark, sf_dir(folder))
    amounts = {}
    for r in m.fct_payments.where("payment_amount IS NOT NULL").select("product_type", "payment_amount").collect():
        amounts.setdefault(r.product_type, []).append(float(r.payment_amount))
    result = R.approx_payment_amount_quantiles(m.fct_payments).collect()
    assert {r.product_type for r in result} == set(amounts)
    for r in result:
        values = sorted(amounts[r.product_type])
        n = len(values)
        assert r.payments == n
        for q, got in zip(R.QUANTILES, (r.p50, r.p90, r.p99)):
            assert got in values
            # some rank of the returned value lies within 0.01 * n of q * n
            lo, hi = bisect.bisect_left(values, got) + 1, bisect.bisect_right(values, got)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1


def test_customer_balance_history_small_case(spark):
    """Hand-built rows: same-month ties, a NULL balance, an undated row, month
    gaps, a joint mortgage, a card on two accounts of one customer and an
    orphan id."""
    import datetime as dt
    from decimal import Decimal as D

    d = dt.date
    accounts = spark.createDataFrame(
        [
            ("A", "a1", "C1", D("1"), "M1", D("1"), None, None, d(2024, 3, 2), d(2024, 5, 9)),
            ("A", "a2", "C1", D("1"), None, None, None, None, d(2024, 3, 20), None),
            ("B", "b1", None, None, "M1", D("1"), None, None, None, None),
            ("D", "d1", None, None, None, None, "L1", D("1"), None, None),
        ],
        "custkey string, acctkey string, cc_number string, cc_balance decimal(18,2), mortgage_id string, "
        "mortgage_balance decimal(18,2), auto_loan_id string, auto_loan_balance decimal(18,2), "
        "cc_closed_date date, mortgage_closed_date date",
    ).selectExpr("*", "date'2020-01-01' cc_open_date", "date'2020-01-01' mortgage_open_date",
                 "date'2020-01-01' auto_loan_open_date", "cast(null as date) auto_loan_closed_date",
                 *[f"'open' {p}_status" for p in ("cc", "mortgage", "auto_loan")],
                 *[f"false {p}_is_defaulted" for p in ("cc", "mortgage", "auto_loan")])
    schema = "{} string, payment_date date, payment_due_date date, balance decimal(18,2)"
    cards = spark.createDataFrame(
        [
            ("C1", d(2024, 1, 5), d(2024, 1, 31), D("100")),
            ("C1", d(2024, 1, 20), d(2024, 1, 31), D("80")),
            ("C1", d(2024, 3, 10), d(2024, 3, 31), D("50")),
            ("C1", d(2024, 3, 10), d(2024, 3, 31), D("45")),
            ("C1", d(2024, 3, 10), None, D("40")),
            ("C1", d(2024, 4, 2), d(2024, 4, 30), None),
            ("C1", None, d(2024, 5, 31), D("10")),
        ],
        schema.format("cc_number"),
    )
    mortgages = spark.createDataFrame(
        [("M1", d(2023, 12, 15), d(2023, 12, 31), D("1000")), ("M1", d(2024, 3, 15), d(2024, 3, 31), D("970"))],
        schema.format("mortgage_id"),
    )
    loans = spark.createDataFrame(
        [("L1", d(2024, 2, 1), d(2024, 2, 28), None), ("L9", d(2024, 1, 1), d(2024, 1, 31), D("5"))],
        schema.format("auto_loan_id"),
    )
    out = R.customer_balance_history({"credit_card": cards, "mortgage": mortgages, "auto_loan": loans}, accounts, d(2024, 6, 15))
    got = {(r.custkey, r.month_end): (r.outstanding_balance, r.products, r.carried_forward_products) for r in out.collect()}
    assert got == {
        ("A", d(2023, 12, 31)): (D("1000"), 1, 0),
        ("A", d(2024, 1, 31)): (D("1080"), 2, 1),
        ("A", d(2024, 2, 29)): (D("1080"), 2, 2),
        ("A", d(2024, 3, 31)): (D("1015"), 2, 0),
        # the card closed in March; the mortgage in May for A, and not at all for B
        ("A", d(2024, 4, 30)): (D("970"), 1, 1),
        ("A", d(2024, 5, 31)): (D("970"), 1, 1),
        ("B", d(2023, 12, 31)): (D("1000"), 1, 0),
        ("B", d(2024, 1, 31)): (D("1000"), 1, 1),
        ("B", d(2024, 2, 29)): (D("1000"), 1, 1),
        ("B", d(2024, 3, 31)): (D("970"), 1, 0),
        ("B", d(2024, 4, 30)): (D("970"), 1, 1),
        ("B", d(2024, 5, 31)): (D("970"), 1, 1),
        ("B", d(2024, 6, 30)): (D("970"), 1, 1),
    }
