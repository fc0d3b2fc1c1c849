"""Streams: results equal the batch models however arrivals are grouped into
micro-batches, and a restart from the checkpoint neither loses nor repeats."""

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from bank_data import assert_matches_sql, sf_dir
from ledgerframe.plans.models import BankModels
from ledgerframe.sources.raw import PAYMENT_FEEDS, read_source
from ledgerframe.streaming import alerts, interactions


def land(spark, root, table, folder, files, where=None):
    """Write a raw table as ``files`` files of consecutive arrival times,
    optionally only the rows matching ``where`` (appended to ``folder``)."""
    df = read_source(spark, root, table)
    if where is not None:
        df = df.where(where)
    order = "loaded_at" if "loaded_at" in df.columns else "created_at"
    before = set(glob.glob(f"{folder}/*.parquet"))
    df.repartitionByRange(files, order).write.mode("append").parquet(folder)
    # the tasks finish in any order; a file stream takes files by their times
    now = time.time()
    for i, path in enumerate(sorted(set(glob.glob(f"{folder}/*.parquet")) - before)):
        os.utime(path, (now + i / 100, now + i / 100))


def land_feeds(spark, root, base, files, where=None):
    paths = {}
    for product, (table, _) in PAYMENT_FEEDS.items():
        paths[product] = os.path.join(base, table)
        land(spark, root, table, paths[product], files, where)
    return paths


def cutoff(spark, root):
    """The middle arrival time of the credit card feed: splits every feed in two."""
    return read_source(spark, root, "credit_card_payment").agg(F.percentile_approx("loaded_at", 0.5)).first()[0]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_daily_counts_match_sql_with_restart(spark, work_dir, folder):
    root = sf_dir(folder)
    mid = read_source(spark, root, "crm_interactions").agg(F.percentile_approx("created_at", 0.5)).first()[0]
    path = f"{work_dir}/in"
    land(spark, root, "crm_interactions", path, 4, F.col("created_at") <= F.lit(mid))

    def run():
        return interactions.start_daily_counts(
            spark, path, f"{work_dir}/out", f"{work_dir}/ck", max_files_per_trigger=1)
    run().awaitTermination()
    # the second half, and every row delivered once more: repeats count once
    land(spark, root, "crm_interactions", path, 4, F.col("created_at") > F.lit(mid))
    land(spark, root, "crm_interactions", path, 2)
    run().awaitTermination()
    assert_matches_sql(interactions.read_daily_counts(spark, f"{work_dir}/out"), root, interactions.DAILY_COUNTS_SQL)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_alerts_match_sql_with_late_rows_and_restart(spark, work_dir, folder):
    root = sf_dir(folder)
    m = BankModels(spark, root)
    mid = cutoff(spark, root)
    paths = land_feeds(spark, root, f"{work_dir}/in", 3, F.col("loaded_at") <= F.lit(mid))

    def run():
        return alerts.start_delinquency_alerts(
            spark, paths, m.stg_accounts, f"{work_dir}/out", f"{work_dir}/ck", max_files_per_trigger=1)
    run().awaitTermination()
    land_feeds(spark, root, f"{work_dir}/in", 3, F.col("loaded_at") > F.lit(mid))
    land_feeds(spark, root, f"{work_dir}/in", 1)
    run().awaitTermination()
    assert_matches_sql(alerts.read_alerts(spark, f"{work_dir}/out"), root, alerts.DELINQUENCY_ALERTS_SQL)


def test_first_alerts_brute_force(spark):
    # made-up delinquent payment days of three customers for this test
    days = {"a": ["2026-01-01", "2026-02-01", "2026-03-31"], "b": ["2026-01-01", "2026-02-01", "2026-04-01",
            "2026-04-02", "2026-04-03"], "c": ["2026-05-01", "2026-05-01"]}
    rows = [(k, d, 1) for k, ds in days.items() for d in ds]
    daily = spark.createDataFrame(rows, "custkey string, payment_date string, delinquent bigint").withColumn(
        "payment_date", F.to_date("payment_date"))
    got = {r.custkey: (str(r.alert_date), r.delinquent_in_window) for r in alerts.first_alerts(daily).collect()}
    # a: Jan 1 to Mar 31 is 89 days back, so the window holds all three
    # b: Apr 1 sees Feb 1 (59 days) but not Jan 1 (90 days); Apr 2 has three
    assert got == {"a": ("2026-03-31", 3), "b": ("2026-04-02", 3)}
