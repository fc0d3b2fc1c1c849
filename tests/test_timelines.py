"""States over time against reference SQL that compares the events, and small cases worked out by hand."""

import datetime as dt

import pytest

from bank_data import assert_matches_sql, sf_dir
from ledgerframe.operators import timelines as TL
from ledgerframe.plans.models import BankModels

CASES = {
    "balance_at_contact": lambda m: TL.balance_at_contact(m.bronze_crm_interactions, m.stg_accounts, m.payments),
    "peak_open_products": lambda m: TL.peak_open_products(m.stg_accounts),
    "time_to_first_delinquency": lambda m: TL.time_to_first_delinquency(m.stg_accounts, m.stg_customer_profiles, m.payments),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    m = BankModels(spark, sf_dir(folder))
    assert_matches_sql(CASES[name](m), sf_dir(folder), getattr(TL, name.upper() + "_SQL"))


def test_peak_over_made_up_accounts(spark):
    d = lambda day: None if day is None else dt.date(2024, 1, day)
    rows = [("A", "c1", d(1), d(10), "m1", d(10), None),  # one closes on the day the other opens
            ("B", "c2", d(1), d(5), "m2", d(2), d(4)), ("B", "c2", d(4), d(9), None, None, None),  # one card on two accounts
            ("C", "c3", d(5), d(5), "m3", None, d(3))]  # never open
    accounts = spark.createDataFrame(rows, "custkey string, cc_number string, cc_open_date date, cc_closed_date date, "
                                     "mortgage_id string, mortgage_open_date date, mortgage_closed_date date")
    accounts = accounts.selectExpr(
        "*", "custkey acctkey", "string(null) auto_loan_id", "date(null) auto_loan_open_date", "date(null) auto_loan_closed_date",
        *[f"{v} {p}_{c}" for p in ("cc", "mortgage", "auto_loan") for c, v in
          (("balance", "cast(1 as decimal(18,2))"), ("status", "'open'"), ("is_defaulted", "false"))])
    assert sorted(map(tuple, TL.peak_open_products(accounts).collect())) == [("A", 1, d(1), None), ("B", 2, d(2), d(4))]
