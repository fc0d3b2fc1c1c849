"""The month of a login drop against exact arithmetic over every cut, and the
backtest of the risk score against its training rows."""

import datetime as dt
from collections import defaultdict
from fractions import Fraction

import pytest

from bank_data import assert_same_rows, rows_of_spark, sf_dir
from ledgerframe.functions.columns import DEFAULT_AS_OF
from ledgerframe.operators.engagement import login_drop_month
from ledgerframe.operators.retention import score_backtest
from ledgerframe.plans import jobs
from ledgerframe.plans.models import BankModels

SCHEMA = "custkey string, activity_month date, logins int"


def best_drops(rows, as_of):
    """The same question answered cut by cut."""
    series = defaultdict(dict)
    for key, month, logins in rows:
        if logins is not None and month < as_of.replace(day=1):
            series[key][month] = logins
    for key, months in series.items():
        order = sorted(months)
        cuts = []
        for k in range(3, len(order) - 2):
            sides = [[months[m] for m in part] for part in (order[:k], order[k:])]
            means = [Fraction(sum(s), len(s)) for s in sides]
            cuts.append((sum((x - mean) ** 2 for s, mean in zip(sides, means) for x in s), order[k], *means))
        if cuts:
            _, month, before, after = min(cuts)
            if before > 0 and 2 * after <= before:
                yield key, month, float(before), float(after), float(1 - after / before)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_login_drops(spark, folder):
    activity = BankModels(spark, sf_dir(folder)).bronze_crm_digital_activity
    rows = [tuple(r) for r in activity.select("custkey", "activity_month", "logins").collect()]
    as_of = dt.date.fromisoformat(str(DEFAULT_AS_OF))
    assert_same_rows(rows_of_spark(login_drop_month(activity)), list(best_drops(rows, as_of)))


def test_login_drops_of_made_up_customers(spark):
    series = {"tie": [4, 4, 4, 2, 0, 0, 0], "never": [0] * 8, "short": [9, 9, 9, 0, 0], "half": [4, 4, 4, 2, 2, 2],
              "gap": [8, None, 8, 8, 1, 1, None, 1], "huge": [2_000_000_000] * 4 + [7] * 4, "up": [1, 1, 1, 9, 9, 9]}
    rows = [(key, dt.date(2025, i, 1), n) for key, logins in series.items() for i, n in enumerate(logins, 1)]
    got = rows_of_spark(login_drop_month(spark.createDataFrame(rows + rows[:7], SCHEMA)))
    assert_same_rows(got, list(best_drops(rows, dt.date(2026, 9, 29))))
    assert {r[0]: r[1].month for r in got} == {"tie": 4, "half": 4, "gap": 5, "huge": 5}


def test_score_backtest(spark):
    rows = jobs.retention_training_set(spark, sf_dir("sf0.01")).collect()
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        drop = r.logins_prior_3m > 0 and 2 * (r.logins_prior_3m - r.logins_last_3m) >= r.logins_prior_3m
        late = r.total_payments > 0 and 4 * r.delinquent_payments >= r.total_payments
        score = 30 * (r.close_requests_90d > 0) + 10 * min(r.complaints_90d, 3) + 20 * drop + 20 * late
        want[r.as_of_date, score][0] += 1
        want[r.as_of_date, score][1] += r.asked_to_close
    got = score_backtest(spark.createDataFrame(rows)).collect()
    assert {(r.as_of_date, r.risk_score): [r.customers, r.closers] for r in got} == want
    for r in got:
        same_date = {score: n for (date, score), n in want.items() if date == r.as_of_date}
        for i, share in enumerate((r.reached_share, r.captured_share)):
            total = sum(n[i] for n in same_date.values())
            assert share == (pytest.approx(sum(n[i] for s, n in same_date.items() if s >= r.risk_score) / total) if total else None)
        assert r.close_share == pytest.approx(r.closers / r.customers)
        assert r.risk_tier == ("high" if r.risk_score >= 50 else "medium" if r.risk_score >= 25 else "low")
