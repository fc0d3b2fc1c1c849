"""Diagnostics, identity checks, households and the staff hierarchy."""

import pytest

from bank_data import assert_matches_sql, rows_of_spark, sf_dir
from ledgerframe.operators import diagnostics as D
from ledgerframe.operators import hierarchy as H
from ledgerframe.plans.models import BankModels
from ledgerframe.sources.raw import CORE_TABLES

CASES = {
    "date_parse_quarantine": lambda m: D.date_parse_quarantine({t: m.raw[t] for t in CORE_TABLES}),
    "orphan_payments": lambda m: D.orphan_payments(m.stg_accounts, m.payments),
    "duplicate_payment_rows": lambda m: D.duplicate_payment_rows(
        {"credit_card": m.raw.credit_card_payment, "mortgage": m.raw.mortgage_payment,
         "auto_loan": m.raw.auto_loan_payment}),
    "shared_product_ids": lambda m: D.shared_product_ids(m.raw.bank_account),
    "customers_without_single_profile": lambda m: D.customers_without_single_profile(
        m.raw.bank_customer, m.raw.customer_profile),
    "census_unmatched_customers": lambda m: D.census_unmatched_customers(m.raw.bank_customer, m.stg_state_census),
    "account_date_anomalies": lambda m: D.account_date_anomalies(m.stg_accounts),
    "payments_after_close": lambda m: D.payments_after_close(m.owned_payments("acctkey", "closed_date")),
    "officer_not_found": lambda m: D.officer_not_found(m.stg_product_profiles, m.stg_employees),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_diagnostic_matches_sql(spark, folder, name):
    m = BankModels(spark, sf_dir(folder))
    assert_matches_sql(CASES[name](m), sf_dir(folder), getattr(D, name.upper() + "_SQL"))


def _households_brute_force(rows):
    """Union-find over (custkey, product_type, product_id) rows."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_id = {}
    for cust, ptype, pid in rows:
        find(cust)
        if pid is not None:
            by_id.setdefault((ptype, pid), set()).add(cust)
    for custs in by_id.values():
        first, *rest = sorted(custs)
        for c in rest:
            a, b = find(first), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in list(parent):
        groups.setdefault(find(c), set()).add(c)
    out = {}
    for members in groups.values():
        links = {k for k, v in by_id.items() if len(v) >= 2 and v <= members}
        for c in members:
            out[c] = (min(members), len(members), len(links))
    return out


def _made_up_staff(spark):
    # Made-up staff: a chain under E1, an unknown manager for E5 and a cycle E6 -> E7 -> E6 with E8 below.
    return spark.createDataFrame(
        [("E1", None, "chief"), ("E2", "E1", "director"), ("E3", "E2", "loan officer"),
         ("E4", "E2", "loan officer"), ("E5", "X9", None), ("E6", "E7", "loan officer"),
         ("E7", "E6", "manager"), ("E8", "E6", "loan officer")],
        "employee_id string, manager_id string, title string",
    )


def test_reporting_chain_with_cycle_and_unknown_manager(spark):
    got = {r.employee_id: (r.depth, r.top_id, r.manager_found)
           for r in H.employee_reporting_chain(_made_up_staff(spark)).collect()}
    assert got == {
        "E1": (0, "E1", True), "E2": (1, "E1", True), "E3": (2, "E1", True), "E4": (2, "E1", True),
        "E5": (0, "E5", False), "E6": (None, None, True), "E7": (None, None, True), "E8": (None, None, True),
    }


def test_span_of_control_with_cycle(spark):
    got = {r.employee_id: (r.direct_reports, r.total_reports, r.loan_officers)
           for r in H.employee_span_of_control(_made_up_staff(spark)).collect()}
    assert got == {"E1": (1, 3, 2), "E2": (2, 2, 2), "E6": (2, 2, 1), "E7": (1, 2, 2)}


def test_reporting_chain_on_staff_table(spark):
    m = BankModels(spark, sf_dir("sf0.01"))
    staff = m.stg_employees
    rows = {r.employee_id: r.manager_id for r in staff.collect()}
    got = {r.employee_id: (r.depth, r.top_id) for r in H.employee_reporting_chain(staff).collect()}
    for emp in rows:
        seen, cur, depth = set(), emp, 0
        while rows.get(cur) in rows and cur not in seen:
            seen.add(cur)
            cur, depth = rows[cur], depth + 1
        expected = (depth, cur) if rows.get(cur) not in rows else (None, None)
        if cur in seen:
            expected = (None, None)
        assert got[emp] == expected, emp
    assert len(rows_of_spark(H.employee_span_of_control(staff))) > 0
