"""Payers per span of months, payers who made contact, and revisions of the
payment report, against reference SQL that counts everything anew."""

import datetime as dt

import pytest

from bank_data import assert_matches_sql, duck, rows_of_duck, rows_of_spark, sf_dir
from ledgerframe.operators import payers as PY
from ledgerframe.operators import revisions as RV
from ledgerframe.plans import jobs
from ledgerframe.plans.models import BankModels

SQL = {"payers_by_month_span": PY.PAYERS_BY_MONTH_SPAN_SQL, "payment_report_revisions": RV.PAYMENT_REPORT_REVISIONS_SQL}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, folder, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf_dir(folder)), sf_dir(folder), SQL[name])


def test_spans_of_made_up_payers(spark):
    jan, feb, apr = (dt.date(2024, m, 1) for m in (1, 2, 4))
    rows = [("A", jan), ("A", apr), ("", feb), ("B", feb), ("B", apr)]
    got = PY.payers_by_month_span(spark.createDataFrame(rows, "custkey string, payment_month date"))
    assert {(r.from_month, r.to_month): r.payers for r in got.collect()} == {
        (jan, jan): 1, (jan, feb): 3, (jan, apr): 3, (feb, feb): 2, (feb, apr): 3, (apr, apr): 2}


def test_a_new_month_leaves_stored_months_alone(spark, work_dir):
    m = BankModels(spark, sf_dir("odd"))
    path = f"{work_dir}/payers"
    PY.store_month_payers(m.stg_accounts, m.payments, path)
    before = sorted(map(tuple, PY.payers_by_month_span(PY.read_month_payers(spark, path)).collect()))
    last = max(r[1] for r in before)
    newest = {k: p.where(f"payment_date >= date'{last}'") for k, p in m.payments.items()}
    PY.store_month_payers(m.stg_accounts, newest, path)
    assert sorted(map(tuple, PY.payers_by_month_span(PY.read_month_payers(spark, path)).collect())) == before


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_overlap_estimates(spark, folder):
    exact = {r[:3]: r[3:] for r in rows_of_duck(duck(sf_dir(folder)), PY.CHANNEL_PAYER_OVERLAP_SQL)}
    got = {r[:3]: r[3:] for r in rows_of_spark(jobs.channel_payer_overlap(spark, sf_dir(folder)))}
    assert got.keys() == exact.keys()
    for key, (reached, paid, both) in exact.items():
        assert got[key][0] == pytest.approx(reached, rel=0.05) and got[key][1] == pytest.approx(paid, rel=0.05)
        assert abs(got[key][2] - both) <= 0.05 * (reached + paid - both) and got[key][2] >= 0


def test_overlap_beyond_the_size_of_a_sketch(spark, monkeypatch):
    """Smaller sketches, so that the given tables exceed them."""
    monkeypatch.setattr(PY, "SKETCH_LOG_SIZE", 10)
    exact = {r[:3]: r[3:] for r in rows_of_duck(duck(sf_dir("sf0.1")), PY.CHANNEL_PAYER_OVERLAP_SQL)}
    for *key, _, paid, both in rows_of_spark(jobs.channel_payer_overlap(spark, sf_dir("sf0.1"))):
        want = exact[tuple(key)]
        assert paid == pytest.approx(want[1], rel=0.2) and abs(both - want[2]) <= 0.2 * (want[0] + want[1] - want[2])


def test_revisions_of_made_up_payments(spark):
    day = lambda m, d: dt.datetime(2024, m, d, 12)
    rows = [("c", "credit_card", "1", dt.date(2024, 1, 5), None, amount, late, 1, arrived) for amount, late, arrived in (
        (10, False, day(1, 6)), (10, False, day(2, 6)), (12, True, day(3, 1)), (11, True, day(3, 31)), (11, True, day(4, 1)))]
    rows.append(("c", "credit_card", "2", dt.date(2024, 1, 9), None, None, None, None, day(6, 30)))
    owned = spark.createDataFrame(rows, "custkey string, product_type string, product_id string, payment_date date, payment_due_date date,"
                                  "payment_amount int, is_delinquent boolean, balance int, loaded_at timestamp").selectExpr(
        "* except (payment_amount, balance)", "cast(payment_amount as decimal(18,2)) payment_amount", "cast(balance as decimal(18,2)) balance")
    got = [(r.reported_on, r.revision, r.payments, r.delinquent_payments, int(r.payment_amount))
           for r in RV.payment_report_revisions(owned).orderBy("revision").collect()]
    assert got == [(dt.date(2024, 1, 31), 0, 1, 0, 10), (dt.date(2024, 3, 31), 1, 1, 1, 11), (dt.date(2024, 6, 30), 2, 2, 1, 11)]
