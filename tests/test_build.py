"""Layer builds, the declared checks and the stale-only bronze refresh."""

import datetime as dt

import pytest

from bank_data import assert_matches_sql, rows_of_spark, sf_dir
from ledgerframe.plans import build, jobs
from ledgerframe.sources.sinks import Warehouse


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quality_report_matches_sql(spark, folder):
    report = build.quality_report(spark, sf_dir(folder))
    assert report.count() == 24
    assert_matches_sql(report, sf_dir(folder), build.QUALITY_REPORT_SQL)


def test_layer_build_skips_downstream_of_failed_checks(spark, work_dir):
    wh = Warehouse(spark, root=work_dir)
    result = {r.model: r for r in build.layer_build(spark, sf_dir("odd"), warehouse=wh).collect()}
    assert len(result) == 12
    report = {(r.model, r.check_name): r.failures for r in build.quality_report(spark, sf_dir("odd")).collect()}
    failed = {m for (m, _), n in report.items() if n}
    for model, row in result.items():
        if row.status == "built":
            assert row.row_count == wh.read(row.layer, model).count()
            assert (row.failed_checks > 0) == (model in failed)
        else:
            assert row.row_count is None and row.failed_checks is None
    # a failed check upstream skips everything that reads it
    assert result["stg_state_census"].failed_checks > 0
    assert result["dim_customers"].status == "skipped"
    assert result["rpt_customer_risk"].status == "skipped"
    assert result["fct_payments"].status == "built"


def test_layer_build_with_crm_and_incremental_payments(spark, work_dir):
    wh = Warehouse(spark, root=work_dir)
    rows = build.layer_build(spark, sf_dir("sf0.001"), warehouse=wh, with_crm=True, incremental_payments=True)
    status = {r.model: r.status for r in rows.collect()}
    for model in ("bronze_crm_interactions", "bronze_crm_digital_activity", "slv_payments", "slv_customer_360",
                  "dp_customer_retention_risk"):
        assert model in status
    counts = {r.model: r.row_count for r in rows.collect()}
    # the silver load merges on the payment key, so the fact built from it
    # has one row per key of the silver table
    assert counts["fct_payments"] == counts["slv_payments"]
    assert counts["fct_payments"] == jobs.fct_payments_from_silver(spark, sf_dir("sf0.001")).count()


def test_refresh_only_when_stale(spark, work_dir):
    wh = Warehouse(spark, root=work_dir)
    start = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    first = build.refresh_bronze_if_stale(spark, sf_dir("odd"), dt.timedelta(hours=1), warehouse=wh, now=start)
    assert {r[0] for r in rows_of_spark(first.select("action"))} == {"refreshed"}
    soon = build.refresh_bronze_if_stale(
        spark, sf_dir("odd"), dt.timedelta(hours=1), warehouse=wh, now=start + dt.timedelta(minutes=30))
    assert {r[0] for r in rows_of_spark(soon.select("action"))} == {"kept"}
    later = build.refresh_bronze_if_stale(
        spark, sf_dir("odd"), dt.timedelta(hours=1), warehouse=wh, now=start + dt.timedelta(hours=2))
    assert {r[0] for r in rows_of_spark(later.select("action"))} == {"refreshed"}
    counts = {r.model: r.row_count for r in later.collect()}
    assert counts["stg_customers"] == wh.read("bronze", "stg_customers").count()
