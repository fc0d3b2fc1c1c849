"""Runnable jobs: one function per published result, taking (spark, root).

``root`` is the folder holding the raw tables as ``<name>.parquet``.  Each
job builds its models lazily through ``BankModels`` and returns a
DataFrame; jobs that must store something (silver loads, published
products) write under the session's work root and return the stored table
read back, so what a caller sees is what was committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    diagnostics, engagement, erasure, gold, hierarchy, identity, incremental, payers, propensity, quality, reports,
    retention, revisions, timelines, vintage,
)
from ..session import apply_conf, fresh_folder, stored
from ..sources.raw import CORE_TABLES, PAYMENT_FEEDS, stream_path
from ..streaming import alerts as alert_stream
from ..streaming import complaints as complaint_stream
from ..streaming import interactions as interaction_stream
from ..streaming import payments as payment_stream
from ..sources import crm
from ..sources.sinks import Warehouse, read_parquet_or_none
from . import build
from .models import BankModels


def models(spark: SparkSession, root: str) -> BankModels:
    """The model graph over ``root``; the session gets the library settings
    first (UTC, ANSI casts, adaptive execution), which the models rely on."""
    apply_conf(spark)
    return BankModels(spark, root)


def _published(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Store a model as its layer's table, with the outcome of its declared
    checks beside it as ``<name>_checks``.  Rows that fail a check are kept."""
    return _store_checked(spark, getattr(models(spark, root), name), layer, name)


def _store_checked(spark: SparkSession, model: DataFrame, layer: str, name: str) -> DataFrame:
    warehouse = Warehouse(spark)
    table = warehouse.store(model, layer, name)
    if checks := quality.checks_of(name):
        warehouse.store(quality.run_checks(spark, {name: table}, checks), layer, f"{name}_checks")
    return table


# bronze ---------------------------------------------------------------------

def stg_customers(spark, root):
    return _published(spark, root, "bronze", "stg_customers")


def stg_accounts(spark, root):
    return _published(spark, root, "bronze", "stg_accounts")


def stg_credit_card_payments(spark, root):
    return _published(spark, root, "bronze", "stg_credit_card_payments")


def stg_mortgage_payments(spark, root):
    return _published(spark, root, "bronze", "stg_mortgage_payments")


def stg_auto_loan_payments(spark, root):
    return _published(spark, root, "bronze", "stg_auto_loan_payments")


def stg_customer_profiles(spark, root):
    return _published(spark, root, "bronze", "stg_customer_profiles")


def stg_product_profiles(spark, root):
    return _published(spark, root, "bronze", "stg_product_profiles")


def stg_employees(spark, root):
    return _published(spark, root, "bronze", "stg_employees")


def stg_state_census(spark, root):
    return _published(spark, root, "bronze", "stg_state_census")


# gold -----------------------------------------------------------------------

def dim_customers(spark, root):
    return _published(spark, root, "gold", "dim_customers")


def fct_payments(spark, root):
    return _published(spark, root, "gold", "fct_payments")


def rpt_customer_risk(spark, root):
    return _published(spark, root, "gold", "rpt_customer_risk")


# reports --------------------------------------------------------------------

def monthly_payment_summary(spark, root):
    return reports.monthly_payment_summary(models(spark, root).fct_payments)


def approx_distinct_payers_by_month(spark, root):
    return reports.approx_distinct_payers_by_month(models(spark, root).fct_payments)


def approx_payment_amount_quantiles(spark, root):
    return reports.approx_payment_amount_quantiles(models(spark, root).fct_payments)


def payments_by_arrival_lag(spark, root):
    return reports.payments_by_arrival_lag(models(spark, root).payments)


def customer_balance_history(spark, root):
    m = models(spark, root)
    return reports.customer_balance_history(m.payments, m.stg_accounts)


def delinquency_by_segment(spark, root):
    return reports.delinquency_by_segment(models(spark, root).rpt_customer_risk)


def delinquency_by_state(spark, root):
    return reports.delinquency_by_state(models(spark, root).rpt_customer_risk)


def balance_rollup_region_division_state(spark, root):
    m = models(spark, root)
    return reports.balance_rollup_region_division_state(m.dim_customers, m.stg_accounts)


def payment_lateness_by_product(spark, root):
    return reports.payment_lateness_by_product(models(spark, root).fct_payments)


def account_status_summary(spark, root):
    return reports.account_status_summary(models(spark, root).stg_accounts)


def default_rate_by_fico_band(spark, root):
    m = models(spark, root)
    return reports.default_rate_by_fico_band(m.stg_accounts, m.stg_customers)


def loan_officer_names(spark, root):
    m = models(spark, root)
    return reports.loan_officer_names(m.stg_product_profiles, m.stg_employees)


def officer_portfolio(spark, root):
    m = models(spark, root)
    return reports.officer_portfolio(m.stg_product_profiles, m.stg_employees)


def officer_delinquency(spark, root):
    m = models(spark, root)
    return reports.officer_delinquency(m.fct_payments, m.stg_product_profiles)


def balance_reconciliation(spark, root):
    m = models(spark, root)
    return reports.balance_reconciliation(m.stg_accounts, m.payments)


def customer_product_mix(spark, root):
    m = models(spark, root)
    return reports.customer_product_mix(m.raw.bank_customer, m.raw.bank_account)


def registration_cohort_delinquency(spark, root):
    m = models(spark, root)
    return reports.registration_cohort_delinquency(m.rpt_customer_risk, m.stg_customers)


def census_penetration(spark, root):
    m = models(spark, root)
    return reports.census_penetration(m.stg_state_census, m.raw.bank_customer)


def payment_gap_months(spark, root):
    m = models(spark, root)
    return reports.payment_gap_months(m.payments, m.stg_accounts)


def delinquency_streaks(spark, root):
    m = models(spark, root)
    return reports.delinquency_streaks(m.payments, m.stg_accounts)


def first_payment_delinquent(spark, root):
    m = models(spark, root)
    return reports.first_payment_delinquent(m.payments, m.stg_accounts)


def loan_vintage_curves(spark, root):
    m = models(spark, root)
    return vintage.loan_vintage_curves(m.stg_accounts, m.payments, m.as_of)


def peak_open_products(spark, root):
    return timelines.peak_open_products(models(spark, root).stg_accounts)


def time_to_first_delinquency(spark, root):
    m = models(spark, root)
    return timelines.time_to_first_delinquency(m.stg_accounts, m.stg_customer_profiles, m.payments, m.as_of)


def balance_at_contact(spark, root):
    m = models(spark, root)
    return timelines.balance_at_contact(m.bronze_crm_interactions, m.stg_accounts, m.payments)


def top_interaction_customers(spark, root):
    return reports.top_interaction_customers(models(spark, root).raw.crm_interactions)


def login_monthly_trend(spark, root):
    return reports.login_monthly_trend(models(spark, root).raw.crm_digital_activity)


# diagnostics ----------------------------------------------------------------

def date_parse_quarantine(spark, root):
    m = models(spark, root)
    report = diagnostics.date_parse_quarantine({t: m.raw[t] for t in CORE_TABLES})
    return Warehouse(spark).store(report, "bronze", "date_parse_quarantine")


def orphan_payments(spark, root):
    m = models(spark, root)
    return diagnostics.orphan_payments(m.stg_accounts, m.payments)


def duplicate_payment_rows(spark, root):
    m = models(spark, root)
    return diagnostics.duplicate_payment_rows({p: m.raw[t] for p, (t, _) in PAYMENT_FEEDS.items()})


def shared_product_ids(spark, root):
    return diagnostics.shared_product_ids(models(spark, root).raw.bank_account)


def customers_without_single_profile(spark, root):
    m = models(spark, root)
    return diagnostics.customers_without_single_profile(m.raw.bank_customer, m.raw.customer_profile)


def census_unmatched_customers(spark, root):
    m = models(spark, root)
    return diagnostics.census_unmatched_customers(m.raw.bank_customer, m.stg_state_census)


def account_date_anomalies(spark, root):
    return diagnostics.account_date_anomalies(models(spark, root).stg_accounts)


def payments_after_close(spark, root):
    return diagnostics.payments_after_close(models(spark, root).owned_payments("acctkey", "closed_date"))


def officer_not_found(spark, root):
    m = models(spark, root)
    return diagnostics.officer_not_found(m.stg_product_profiles, m.stg_employees)


# identity and hierarchy -----------------------------------------------------

def shared_ssn_customers(spark, root):
    return identity.shared_ssn_customers(models(spark, root).raw.bank_customer)


def duplicate_customer_candidates(spark, root):
    return identity.duplicate_customer_candidates(models(spark, root).stg_customers)


def person_risk_report(spark, root):
    m = models(spark, root)
    return identity.person_risk_report(
        m.stg_customers, gold.owned_payment_summary(m.stg_accounts, m.payments), gold.product_balances(m.stg_accounts))


def customer_household_links(spark, root):
    return identity.customer_household_links(models(spark, root).raw.bank_account)


def employee_reporting_chain(spark, root):
    return hierarchy.employee_reporting_chain(models(spark, root).stg_employees)


def employee_span_of_control(spark, root):
    return hierarchy.employee_span_of_control(models(spark, root).stg_employees)


# silver payments ------------------------------------------------------------

def _checked_silver(df: DataFrame) -> DataFrame:
    """Fail when the stored silver table repeats or lacks a payment key."""
    checks = [quality.Check("silver", "payment_key", "not_null"), quality.Check("silver", "payment_key", "unique")]
    bad = {c.name: n for c, n in quality.count_failures(df, checks).items() if n}
    if bad:
        raise quality.ContractViolation(f"silver payment keys failed checks: {bad}")
    return df


def slv_payments_full_refresh(spark, root):
    """Rebuild silver payments from scratch, stored by payment month."""
    m = models(spark, root)
    path = fresh_folder(spark, "slv_payments_full_refresh")
    incremental.write_months(incremental.full_refresh(m.owned_payments()).drop("payment_key"), path, replace_all=True)
    return _checked_silver(spark.read.parquet(path).select(*incremental.SILVER_COLUMNS))


def _load_days(spark: SparkSession, m: BankModels, base: str, until: dt.date | None = None) -> None:
    """Load silver payments under ``base``, one run per arrival day, up to ``until``.

    A table that holds no committed run gets all days at once.  One that does
    gets a run for each later day, which reads that day's payments only.
    """
    table, audit = f"{base}/table", f"{base}/audit"
    last = incremental.last_run(spark, audit)
    days = incremental.run_days([m.raw[t] for t, _ in PAYMENT_FEEDS.values()], after=last)
    owned = m.owned_payments()
    if until is not None:
        days = days.where(F.col("run_date") <= F.lit(until))
        owned = owned.where(F.col("loaded_at") < F.lit(until + dt.timedelta(days=1)).cast("timestamp"))
    if last is None:
        incremental.backfill(spark, owned, days, table, audit)
    else:
        for (day,) in days.orderBy("run_date").collect():
            incremental.load_increment(spark, incremental.arrived_on(owned, day), table, audit, day)


def _incremental_load(spark, root, location: str | None = None) -> tuple[str, str]:
    """Load silver payments day by day; (table, audit) paths."""
    base = (location or fresh_folder(spark, "slv_payments_incremental")).rstrip("/")
    _load_days(spark, models(spark, root), base)
    return f"{base}/table", f"{base}/audit"


def slv_payments_incremental(spark, root, location: str | None = None):
    """Silver payments loaded day by day.  ``location`` names the folder of a
    lasting table, which later calls bring up to date; without it, each call
    builds a new one."""
    table, _ = _incremental_load(spark, root, location)
    return _checked_silver(spark.read.parquet(table).select(*incremental.SILVER_COLUMNS))


def payment_load_history(spark, root):
    _, audit = _incremental_load(spark, root)
    return incremental.load_history(spark, audit)


def _fact_from_silver(silver: DataFrame) -> DataFrame:
    return silver.select(*gold.FACT_COLUMNS)


def fct_payments_from_silver(spark, root):
    """The payment fact re-read from incrementally loaded silver payments,
    stored as the gold table ``fct_payments``."""
    table, _ = _incremental_load(spark, root)
    fact = _fact_from_silver(spark.read.parquet(table))
    return Warehouse(spark).store(fact, "gold", "fct_payments")


def reconcile_fact_with_silver(spark, root):
    m = models(spark, root)
    table, _ = _incremental_load(spark, root)
    return quality.row_difference(m.fct_payments, _fact_from_silver(spark.read.parquet(table)))


def slv_payments_repair(spark, root):
    """What a repair of the incrementally loaded silver table adds to each month.

    The load builds a table of its own for this call, partitioned by payment
    month, and the repair works on that one."""
    table, _ = _incremental_load(spark, root, fresh_folder(spark, "slv_payments_repair"))
    refreshed = incremental.full_refresh(models(spark, root).owned_payments())
    right = stored(refreshed.drop("payment_key"), "silver-refresh")
    report = incremental.repair_months(spark, table, right)
    _checked_silver(spark.read.parquet(table))
    return report


RUN_DAY = dt.date(2026, 9, 30)
COUNTS_SCHEMA = "run_day date, side string, folder string"


def daily_risk_refresh(spark, root, run_day: dt.date = RUN_DAY, location: str | None = None):
    """Load one day's payments into silver, rebuild the payment fact and the risk
    report from it, and return the customers whose counts changed.

    ``location`` names the folder of a lasting silver table.  Days before
    ``run_day`` that it lacks are loaded first.  Counts from before and after
    the run are kept beside it, so running a day again gives the same rows.
    """
    m = models(spark, root)
    base = (location or fresh_folder(spark, "daily_risk_refresh")).rstrip("/")
    notes = f"{base}/counts"

    def counts(side: str) -> DataFrame:
        """The counts per customer now, or those noted when the day ran first."""
        noted = read_parquet_or_none(spark, notes, COUNTS_SCHEMA)
        row = noted.where((F.col("run_day") == F.lit(run_day)) & (F.col("side") == side)).first() if noted is not None else None
        if row:
            return spark.read.parquet(row.folder)
        last = incremental.last_run(spark, f"{base}/audit")
        if last and (last > run_day or side == "before" and last == run_day):
            raise ValueError(f"{base} was loaded up to {last}; its counts {side} the run of {run_day} are not known")
        silver = read_parquet_or_none(spark, f"{base}/table")
        silver = silver if silver is not None else incremental.full_refresh(m.owned_payments()).limit(0)
        fact = _store_checked(spark, _fact_from_silver(silver), "gold", "fct_payments")
        risk = _store_checked(
            spark, gold.rpt_customer_risk(m.dim_customers, m.stg_accounts, gold.payment_summary(fact)), "gold", "rpt_customer_risk")
        folder = fresh_folder(spark, "risk-counts")
        risk.select("custkey", "total_payments", "delinquent_payments", "delinquency_rate").distinct().write.parquet(folder)
        spark.createDataFrame([(run_day, side, folder)], COUNTS_SCHEMA).write.mode("append").parquet(notes)
        return spark.read.parquet(folder)

    _load_days(spark, m, base, until=run_day - dt.timedelta(days=1))
    before = counts("before")
    _load_days(spark, m, base, until=run_day)
    after = counts("after")
    figures = ("total_payments", "delinquent_payments", "delinquency_rate")
    both = before.toDF("custkey", *[f"{c}_before" for c in figures]).join(
        after.toDF("custkey", *[f"{c}_after" for c in figures]), "custkey")
    return both.where("total_payments_before != total_payments_after or delinquent_payments_before != delinquent_payments_after"
                      ).select("custkey", *[f"{c}_{side}" for c in figures for side in ("before", "after")])


def payers_by_month_span(spark, root):
    """Payers of every span of months, from stored monthly sets of payers."""
    m = models(spark, root)
    path = fresh_folder(spark, "month-payers")
    payers.store_month_payers(m.stg_accounts, m.payments, path)
    return payers.payers_by_month_span(payers.read_month_payers(spark, path))


def payment_report_revisions(spark, root):
    return revisions.payment_report_revisions(models(spark, root).owned_payments())


# learned scores ----------------------------------------------------------------

def retention_close_request_model(spark, root):
    m = models(spark, root)
    return propensity.close_request_propensity(
        m.dim_customers, m.stg_accounts, m.fct_payments, m.bronze_crm_interactions, m.bronze_crm_digital_activity
    )


def delinquency_propensity_model(spark, root):
    m = models(spark, root)
    return propensity.delinquency_propensity(m.dim_customers, m.stg_accounts, m.fct_payments)


# streams ----------------------------------------------------------------------

def _feed_paths(root) -> dict[str, str]:
    return {product: stream_path(root, table) for product, (table, _) in PAYMENT_FEEDS.items()}


def stream_payment_upsert(spark, root):
    """Stream the payment feeds into an upserted silver table (all files
    present, then stop) and read the table back."""
    base = fresh_folder(spark, "stream_payment_upsert")
    query = payment_stream.start_payment_upsert(
        spark, _feed_paths(root), models(spark, root).stg_accounts, f"{base}/table", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table").select(*incremental.SILVER_COLUMNS)


def stream_interaction_daily_counts(spark, root):
    apply_conf(spark)
    base = fresh_folder(spark, "stream_interaction_daily_counts")
    query = interaction_stream.start_daily_counts(
        spark, stream_path(root, "crm_interactions"), f"{base}/deltas", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return interaction_stream.read_daily_counts(spark, f"{base}/deltas")


def stream_delinquency_alerts(spark, root):
    base = fresh_folder(spark, "stream_delinquency_alerts")
    query = alert_stream.start_delinquency_alerts(
        spark, _feed_paths(root), models(spark, root).stg_accounts, f"{base}/output", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return alert_stream.read_alerts(spark, f"{base}/output")


def stream_complaint_then_delinquency(spark, root):
    """Stream contacts and payments together (all files present, then stop) and
    read back each complaint that a delinquent payment followed."""
    base = fresh_folder(spark, "stream_complaint_then_delinquency")
    query = complaint_stream.start_complaint_matches(
        spark, stream_path(root, "crm_interactions"), _feed_paths(root), models(spark, root).stg_accounts, f"{base}/output",
        f"{base}/checkpoint")
    query.awaitTermination()
    return complaint_stream.read_complaint_matches(spark, f"{base}/output")


# layer builds and checks -----------------------------------------------------

STALE_AFTER = dt.timedelta(hours=24)


def quality_report(spark, root):
    apply_conf(spark)
    return build.quality_report(spark, root)


def layer_build(spark, root):
    """The default build: bronze then gold, stored and checked model by model."""
    apply_conf(spark)
    return build.layer_build(spark, root)


def bronze_refresh_if_stale(spark, root):
    """Refresh stored bronze models older than a day, keep the others."""
    apply_conf(spark)
    return build.refresh_bronze_if_stale(spark, root, STALE_AFTER)


# erasure ----------------------------------------------------------------------

CUSTOMER_TABLES = (
    "stg_customers", "stg_accounts", "stg_customer_profiles", "stg_product_profiles", "stg_credit_card_payments",
    "stg_mortgage_payments", "stg_auto_loan_payments", "bronze_crm_interactions", "bronze_crm_digital_activity",
    "slv_payments", "slv_customer_360", "dim_customers", "fct_payments", "rpt_customer_risk", "dp_customer_retention_risk",
)


def customer_table(m: BankModels, name: str) -> DataFrame:
    """A model that holds rows of single customers."""
    return incremental.full_refresh(m.owned_payments()) if name == "slv_payments" else getattr(m, name)


def erase_customers(spark, root, demanded: DataFrame | None = None, location: str | None = None):
    """Erase the customers in ``demanded`` (custkey) from every stored table that holds them.

    ``location`` names the folder of the tables; those that it lacks are built there
    first, without customers erased earlier.  Unless told otherwise, the job builds
    a copy of its own and erases the customers whose key ends in 77."""
    m = models(spark, root)
    base = (location or fresh_folder(spark, "erase_customers")).rstrip("/")
    if demanded is None:
        demanded = m.raw.bank_customer.where(F.col("custkey").endswith("77")).select("custkey")
    noted = f"{base}/erased_customers"
    earlier = erasure.erased_customers(spark, noted)
    # with nobody to leave out, the raw tables are read as they are and not moved to be compared
    left = m if earlier.isEmpty() else BankModels(spark, root, raw=erasure.RemainingSources(spark, root, earlier))
    tables = {name: f"{base}/{name}" for name in CUSTOMER_TABLES}
    for name, path in tables.items():
        if read_parquet_or_none(spark, path) is None:
            if name == "slv_payments":
                incremental.write_months(customer_table(left, name).drop("payment_key"), path)
            else:
                customer_table(left, name).write.parquet(path)
    return erasure.erase_customers(spark, tables, demanded, noted, partitions={"slv_payments": ["payment_month"]})


# CRM, customer 360 and the retention-risk data product -------------------------

RISK_HISTORY_MONTHS = ("2026-03", "2026-08")
TIER_BEFORE = "2026-06-30"
TRAINING_MONTHS = ("2026-04", "2026-06")


def bronze_crm_interactions(spark, root, settings: crm.CrmSettings = crm.CrmSettings()):
    """CRM contacts published in bronze: by default a live view over the CRM
    database tables; ``settings`` switch to seed files or a stored table."""
    columns = models(spark, root).bronze_crm_interactions.columns
    return crm.publish_bronze(spark, root, "bronze_crm_interactions", "crm_interactions", columns, settings)


def bronze_crm_digital_activity(spark, root, settings: crm.CrmSettings = crm.CrmSettings()):
    columns = models(spark, root).bronze_crm_digital_activity.columns
    return crm.publish_bronze(spark, root, "bronze_crm_digital_activity", "crm_digital_activity", columns, settings)


def slv_customer_360(spark, root):
    """The customer 360 view, stored as the silver table ``slv_customer_360``."""
    return Warehouse(spark).store(models(spark, root).slv_customer_360, "silver", "slv_customer_360")


def publish_retention_risk(spark: SparkSession, product: DataFrame) -> DataFrame:
    """Check the data product against its declared schema, then store it as
    the gold table ``dp_customer_retention_risk`` with table and column
    descriptions.  A schema difference raises before anything is written."""
    checked = quality.enforce(product, retention.RETENTION_CONTRACT)
    return Warehouse(spark).store(
        checked, "gold", "dp_customer_retention_risk",
        comment=retention.RETENTION_TABLE_COMMENT, column_comments=retention.RETENTION_COLUMN_COMMENTS,
    )


def dp_customer_retention_risk(spark, root):
    return publish_retention_risk(spark, models(spark, root).dp_customer_retention_risk)


def schema_contract_check(spark, root):
    """Compare the stored data product with its declared schema.  A product
    that differs is reported as built, since it is not stored."""
    product = models(spark, root).dp_customer_retention_risk
    try:
        product = publish_retention_risk(spark, product)
    except quality.ContractViolation:
        pass
    return quality.schema_contract_report(spark, product, retention.RETENTION_CONTRACT)


def documented_table_comments(spark, root):
    dp_customer_retention_risk(spark, root)
    return Warehouse(spark).table_comments("gold", "dp_customer_retention_risk")


def retention_top_risk(spark, root):
    return retention.top_risk(models(spark, root).dp_customer_retention_risk)


def retention_segment_summary(spark, root):
    return retention.segment_summary(models(spark, root).dp_customer_retention_risk)


def retention_mortgage_by_state(spark, root):
    m = models(spark, root)
    return retention.mortgage_by_state(m.dp_customer_retention_risk, m.rpt_customer_risk)


def retention_checklist_counts(spark, root):
    m = models(spark, root)
    return retention.checklist_counts(
        m.dp_customer_retention_risk, m.stg_customers, m.bronze_crm_interactions, m.as_of
    )


def _risk_history(m: BankModels, dates) -> DataFrame:
    return retention.risk_history(
        m.dim_customers, m.rpt_customer_risk, m.bronze_crm_interactions, m.bronze_crm_digital_activity, dates
    )


def retention_risk_history(spark, root):
    return _risk_history(models(spark, root), retention.month_ends(*RISK_HISTORY_MONTHS))


def risk_tier_transitions(spark, root):
    m = models(spark, root)
    history = _risk_history(m, [retention.as_iso_date(TIER_BEFORE), m.as_of])
    return retention.tier_transitions(history, TIER_BEFORE, m.as_of)


def retention_training_set(spark, root):
    m = models(spark, root)
    return retention.training_set(m.stg_customers, m.stg_accounts, m.payments, m.bronze_crm_interactions,
                                  m.bronze_crm_digital_activity, retention.month_ends(*TRAINING_MONTHS))


def retention_score_backtest(spark, root):
    return retention.score_backtest(retention_training_set(spark, root))


def login_drop_month(spark, root):
    m = models(spark, root)
    return engagement.login_drop_month(m.bronze_crm_digital_activity, m.as_of)


def channel_payer_overlap(spark, root):
    """Customers who both paid and made contact, estimated from stored daily sketches."""
    m = models(spark, root)
    daily = payers.daily_customer_sketches(m.bronze_crm_interactions, m.stg_accounts, m.payments)
    return payers.channel_payer_overlap(stored(daily, "customer-sketches"))


def complaint_episodes(spark, root):
    return retention.complaint_episodes(models(spark, root).bronze_crm_interactions)
