"""Silver payments: daily runs against the one-pass replay and the full refresh."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from bank_data import assert_same_rows, rows_of_spark, sf_dir
from ledgerframe.operators import incremental as inc
from ledgerframe.operators.bronze import stg_accounts
from ledgerframe.plans import jobs
from ledgerframe.sources.raw import CORE_TABLES, PAYMENT_FEEDS

D = decimal.Decimal


def ts(day, hour=12):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def _accounts(spark):
    # Made-up accounts: card C1 on two accounts of the same customer, mortgage M1 on two customers.
    cols = ["custkey", "acctkey", "products"]
    for p, idc in (("cc", "cc_number"), ("mortgage", "mortgage_id"), ("auto_loan", "auto_loan_id")):
        cols += [idc, f"{p}_open_date", f"{p}_closed_date", f"{p}_balance", f"{p}_status", f"{p}_default"]
    rows = [
        ("K1", "A1", "cc", "C1", None, None, D("10.00"), "open", "N") + (None,) * 12,
        ("K1", "A2", "cc", "C1", None, None, D("1.00"), "open", "N") + (None,) * 12,
        ("K2", "A3", "mortgage") + (None,) * 6 + ("M1", None, None, D("5.00"), "open", "N") + (None,) * 6,
        ("K3", "A4", "mortgage") + (None,) * 6 + ("M1", None, None, D("5.00"), "open", "N") + (None,) * 6,
    ]
    from ledgerframe.sources.raw import RAW_SCHEMAS
    return stg_accounts(spark.createDataFrame(rows, RAW_SCHEMAS["bank_account"]))


def _feeds(spark):
    from ledgerframe.sources.raw import RAW_SCHEMAS

    def feed(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    # Made-up payments over five arrival days: a correction re-sent later, a late row for an old
    # date, an undated row on the first day and one later, an orphan id and exact repeats.
    cc = feed("credit_card_payment", [
        ("C1", "2026-01-01", D("5.00"), "2026-01-01", "N", D("95.00"), ts(1)),
        ("C1", "n/a", D("1.00"), "2026-01-01", "N", D("94.00"), ts(1)),
        ("C1", "2026-01-02", D("5.00"), "2026-01-02", "Y", D("90.00"), ts(2)),
        ("C1", "2026-01-02", D("6.00"), "2026-01-02", "Y", D("89.00"), ts(4)),
        ("C1", "2026-01-01", D("7.00"), "2026-01-01", "N", D("88.00"), ts(5)),
        ("c1", "2026-01-03", D("1.00"), "2026-01-03", "N", D("1.00"), ts(3)),
        ("C1", "", D("2.00"), "2026-01-03", "N", D("1.00"), ts(3)),
    ])
    mo = feed("mortgage_payment", [
        ("M1", "2026-01-02", D("50.00"), "2026-01-02", None, D("500.00"), ts(2)),
        ("M1", "2026-01-02", D("50.00"), "2026-01-02", None, D("500.00"), ts(2)),
        ("M1", "2026-01-04", D("50.00"), "2026-01-03", "y", D("450.00"), ts(4)),
        ("M1", "2026-01-04", D("50.00"), "2026-01-03", "Y", D("450.00"), ts(4)),
    ])
    au = feed("auto_loan_payment", [("X9", "2026-01-05", D("1.00"), "2026-01-05", "N", D("1.00"), ts(6))])
    return {"credit_card": cc, "mortgage": mo, "auto_loan": au}


def _days(spark, feeds):
    return sorted(r.run_date for r in inc.run_days(list(feeds.values())).collect())


def test_lasting_table_gets_only_new_days(spark, work_dir):
    """A table loaded up to a day, then brought up to date, equals one loaded at once."""
    whole, part = sf_dir("sf0.001"), f"{work_dir}/raw"
    os.mkdir(part)
    feeds = {t for t, _ in PAYMENT_FEEDS.values()}
    for t in CORE_TABLES:
        if t not in feeds:
            os.symlink(f"{whole}/{t}.parquet", f"{part}/{t}.parquet")
    days = sorted(r.run_date for r in inc.run_days([spark.read.parquet(f"{whole}/{t}.parquet") for t in feeds]).collect())
    for t in feeds:
        early = spark.read.parquet(f"{whole}/{t}.parquet").where(F.to_date("loaded_at") <= F.lit(days[-3]))
        early.write.parquet(f"{part}/{t}.parquet")
    jobs.slv_payments_incremental(spark, part, f"{work_dir}/silver")
    assert inc.last_run(spark, f"{work_dir}/silver/audit") == days[-3]
    got = jobs.slv_payments_incremental(spark, whole, f"{work_dir}/silver")
    assert_same_rows(rows_of_spark(got), rows_of_spark(jobs.slv_payments_incremental(spark, whole)))
    assert_same_rows(rows_of_spark(inc.load_history(spark, f"{work_dir}/silver/audit")),
                     rows_of_spark(jobs.payment_load_history(spark, whole)))


def test_repair_reports_and_mends_only_months_that_differ(spark, work_dir):
    def silver(*rows):
        full = [("credit_card", None, key, "K1", "C1", day, amount, late, D("1.00"), ts(arrived), day and day.replace(day=1))
                for key, day, amount, late, arrived in rows]
        cols = ("product_type", "acctkey", "payment_key", "custkey", "product_id", "payment_date", "payment_amount",
                "is_delinquent", "balance", "loaded_at", "payment_month")
        types = dict(acctkey="string", payment_date="date", payment_month="date", payment_amount="decimal(18,2)",
                     balance="decimal(18,2)", is_delinquent="boolean", loaded_at="timestamp")
        return spark.createDataFrame(full, ", ".join(f"{c} {types.get(c, 'string')}" for c in cols))

    jan, feb = dt.date(2026, 1, 5), dt.date(2026, 2, 5)
    before = silver(("a", jan, D("5.00"), False, 5), ("b", jan, None, None, 5), ("c", feb, D("1.00"), True, 6))
    after = silver(("a", jan, D("7.00"), False, 7), ("b", jan, None, None, 5), ("c", feb, D("1.00"), True, 6),
                   ("d", jan, None, True, 8), ("e", None, D("2.00"), None, 8))
    inc.write_months(before, f"{work_dir}/t", replace_all=True)
    kept = os.listdir(f"{work_dir}/t/payment_month=2026-02-01")
    assert set(map(tuple, inc.repair_months(spark, f"{work_dir}/t", after).collect())) == {
        (None, 1, 0, 1, D("2.00")), (dt.date(2026, 1, 1), 1, 1, 3, D("2.00"))}
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{work_dir}/t").select(*after.columns)), rows_of_spark(after))
    assert os.listdir(f"{work_dir}/t/payment_month=2026-02-01") == kept
    assert inc.repair_months(spark, f"{work_dir}/t", after).count() == 0


def test_daily_refresh_is_repeatable_and_quiet_without_arrivals(spark, work_dir):
    root, day = sf_dir("sf0.001"), jobs.RUN_DAY
    first = rows_of_spark(jobs.daily_risk_refresh(spark, root, day, work_dir))
    assert first and len({r[0] for r in first}) == len(first)
    table = rows_of_spark(spark.read.parquet(f"{work_dir}/table"))
    assert_same_rows(rows_of_spark(jobs.daily_risk_refresh(spark, root, day, work_dir)), first)
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{work_dir}/table")), table)
    # A day before any payment arrived.
    assert jobs.daily_risk_refresh(spark, root, dt.date(2000, 1, 1)).count() == 0
