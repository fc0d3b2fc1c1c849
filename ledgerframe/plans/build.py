"""Layer builds: store each model in its layer, check it, skip what depends
on a failure.

A build walks the model graph in dependency order.  Each model is computed
from the *stored* tables of the models it reads, so every step starts from
Parquet (short lineage, nothing recomputed) and an executor lost late in the
build costs only the running step.  Right after a model is written its
declared checks run on the stored table; a model is skipped when anything it
reads, directly or through others, was skipped or failed a check.

Options add the CRM models, the customer 360 view and the retention-risk
data product, or replace ``fct_payments`` with the incremental silver load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import DEFAULT_AS_OF
from ..operators import bronze, gold, incremental, quality, retention
from ..session import fresh_folder
from ..sources.raw import PAYMENT_FEEDS, Sources
from ..sources.sinks import Warehouse
from .models import BankModels

PAYMENT_MODELS = {
    "credit_card": "stg_credit_card_payments",
    "mortgage": "stg_mortgage_payments",
    "auto_loan": "stg_auto_loan_payments",
}


@dataclass(frozen=True)
class Step:
    layer: str
    model: str
    reads: tuple[str, ...]
    make: Callable[[dict[str, DataFrame]], DataFrame]


def _payments(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {p: t[m] for p, m in PAYMENT_MODELS.items()}


def build_plan(
    spark: SparkSession, raw: Sources, *, with_crm: bool = False, incremental_payments: bool = False,
    as_of=DEFAULT_AS_OF,
) -> list[Step]:
    """The build steps in dependency order."""
    steps = [
        Step("bronze", name, (), (lambda _t, table=table, fn=fn: fn(raw[table])))
        for name, (table, fn) in bronze.BRONZE_MODELS.items()
    ]
    if with_crm:
        steps += [
            Step("bronze", "bronze_crm_interactions", (),
                 lambda _t: bronze.bronze_crm_interactions(raw.crm_interactions)),
            Step("bronze", "bronze_crm_digital_activity", (),
                 lambda _t: bronze.bronze_crm_digital_activity(raw.crm_digital_activity)),
        ]
    steps.append(Step(
        "gold", "dim_customers", ("stg_customers", "stg_customer_profiles", "stg_state_census"),
        lambda t: gold.dim_customers(t["stg_customers"], t["stg_customer_profiles"], t["stg_state_census"]),
    ))
    fact_reads = ("stg_accounts", *PAYMENT_MODELS.values())
    if incremental_payments:
        steps.append(Step("silver", "slv_payments", fact_reads, lambda t: _incremental_silver(spark, raw, t)))
        steps.append(Step(
            "gold", "fct_payments", ("slv_payments",), lambda t: t["slv_payments"].select(*gold.FACT_COLUMNS)
        ))
    else:
        steps.append(Step(
            "gold", "fct_payments", fact_reads, lambda t: gold.fct_payments(t["stg_accounts"], _payments(t))
        ))
    steps.append(Step(
        "gold", "rpt_customer_risk", ("dim_customers", "stg_accounts", "fct_payments"),
        lambda t: gold.rpt_customer_risk(
            t["dim_customers"], t["stg_accounts"], gold.payment_summary(t["fct_payments"])
        ),
    ))
    if with_crm:
        steps.append(Step(
            "silver", "slv_customer_360", ("dim_customers", "bronze_crm_interactions", "bronze_crm_digital_activity"),
            lambda t: retention.customer_360(
                t["dim_customers"], t["bronze_crm_interactions"], t["bronze_crm_digital_activity"], as_of
            ),
        ))
        steps.append(Step(
            "gold", "dp_customer_retention_risk", ("slv_customer_360", "rpt_customer_risk"),
            lambda t: quality.enforce(
                retention.retention_risk(t["slv_customer_360"], t["rpt_customer_risk"]), retention.RETENTION_CONTRACT
            ),
        ))
    return steps


def _incremental_silver(spark: SparkSession, raw: Sources, t: dict[str, DataFrame]) -> DataFrame:
    """Silver payments loaded once per arrival day (one-pass replay)."""
    owned = gold.owned_payments(t["stg_accounts"], _payments(t))
    days = incremental.run_days([raw[table] for table, _ in PAYMENT_FEEDS.values()])
    base = fresh_folder(spark, "slv_payments")
    incremental.backfill(spark, owned, days, f"{base}/table", f"{base}/audit")
    return spark.read.parquet(f"{base}/table").select(*incremental.SILVER_COLUMNS)


BUILD_SCHEMA = "layer string, model string, status string, row_count bigint, failed_checks int"


def layer_build(
    spark: SparkSession, root: str, *, with_crm: bool = False, incremental_payments: bool = False,
    warehouse: Warehouse | None = None, checks=quality.DECLARED_CHECKS, raw: Sources | None = None,
) -> DataFrame:
    """Build every model of the plan; one row per model with its status,
    stored row count and number of failed checks.  ``raw`` replaces the tables
    under ``root``, for instance by those without erased customers."""
    wh = warehouse or Warehouse(spark)
    stored: dict[str, DataFrame] = {}
    bad: set[str] = set()
    rows = []
    for step in build_plan(spark, raw or Sources(spark, root), with_crm=with_crm, incremental_payments=incremental_payments):
        if any(r in bad for r in step.reads):
            bad.add(step.model)
            rows.append((step.layer, step.model, "skipped", None, None))
            continue
        table = wh.store(step.make(stored), step.layer, step.model)
        stored[step.model] = table
        failures = quality.count_failures(table, quality.checks_of(step.model, checks))
        failed = sum(1 for n in failures.values() if n)
        if failed:
            bad.add(step.model)
        rows.append((step.layer, step.model, "built", table.count(), failed))
    return spark.createDataFrame(rows, BUILD_SCHEMA)


def quality_report(spark: SparkSession, root: str, checks=quality.DECLARED_CHECKS) -> DataFrame:
    """The declared checks over the bronze and gold models computed from the
    raw tables; one row per check with its failure count."""
    m = BankModels(spark, root)
    tables = {name: getattr(m, name) for name in dict.fromkeys(c.model for c in checks)}
    return quality.run_checks(spark, tables, checks)


def _check_sql(c: quality.Check) -> str:
    if c.name == "not_null":
        failures = f"SELECT count(*) FROM {c.model} WHERE {c.column} IS NULL"
    elif c.name == "unique":
        failures = (f"SELECT count(*) FROM (SELECT {c.column} FROM {c.model} WHERE {c.column} IS NOT NULL "
                    f"GROUP BY {c.column} HAVING count(*) > 1)")
    elif c.name == "accepted_values":
        values = ", ".join(f"'{v}'" for v in c.values)
        failures = f"SELECT count(DISTINCT {c.column}) FROM {c.model} WHERE {c.column} NOT IN ({values})"
    else:
        failures = f"SELECT CASE WHEN count({c.column}) = 0 THEN 1 ELSE 0 END FROM {c.model}"
    return (f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.name}' AS check_name, "
            f"({failures})::BIGINT AS failures, ({failures}) = 0 AS passed")


# Reference SQL of the quality report over the raw tables (DuckDB dialect):
# one SELECT per declared check over the bronze and gold models.  The risk
# report has the keys of the customer dimension.
QUALITY_REPORT_SQL = (
    f"WITH {bronze.BRONZE_SQL}, {gold.GOLD_SQL}, rpt_customer_risk AS (SELECT custkey FROM dim_customers) "
    + " UNION ALL ".join(_check_sql(c) for c in quality.DECLARED_CHECKS)
)


REFRESH_SCHEMA = "model string, action string, refreshed_at timestamp, row_count bigint"


def refresh_bronze_if_stale(
    spark: SparkSession, root: str, max_age: dt.timedelta, *, warehouse: Warehouse | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Rewrite each stored bronze model whose last refresh is older than
    ``max_age`` (or that was never stored); keep the others.

    One row per model: whether it was ``refreshed`` or ``kept``, the stored
    refresh time and the stored row count.
    """
    wh = warehouse or Warehouse(spark)
    raw = Sources(spark, root)
    now = now or dt.datetime.now(dt.timezone.utc)
    rows = []
    for name, (table, fn) in bronze.BRONZE_MODELS.items():
        changed = wh.refresh(fn(raw[table]), "bronze", name, max_age=max_age, now=now)
        at = wh.refreshed_at("bronze", name)
        rows.append((name, "refreshed" if changed else "kept", at, wh.read("bronze", name).count()))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)
