"""CRM signals, the customer 360 view and the retention-risk data product.

CRM contacts are the largest table and about a tenth of them carry one
catch-all customer key, so every CRM aggregate is two-level: first one row
per (custkey, interaction_id) to drop repeated deliveries, then one row per
customer.  Both levels aggregate partially before their shuffle, so the hot
key is combined on the map side and never lands whole on one task.  The
lookback filters are plain comparisons on the date column and reach the
parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import (
    DEFAULT_AS_OF, as_date, engagement_drop, in_window, month_windows, norm_type, retention_score, risk_tier,
    safe_ratio, total_outstanding, within_days, zero_fill,
)
from .gold import account_products, tag_payments

CRM_COUNT_COLUMNS = ("interactions_90d", "complaints_90d", "close_requests_90d")
LOGIN_COLUMNS = ("logins_last_3m", "logins_prior_3m")

# The declared schema of the published retention-risk data product.
RETENTION_CONTRACT = T.StructType([
    T.StructField("custkey", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("total_outstanding_balance", T.DecimalType(30, 2)),
    T.StructField("delinquency_rate", T.DoubleType()),
    T.StructField("complaints_90d", T.LongType()),
    T.StructField("close_requests_90d", T.LongType()),
    T.StructField("engagement_drop", T.DoubleType()),
    T.StructField("risk_score", T.IntegerType()),
    T.StructField("risk_tier", T.StringType()),
])

RETENTION_TABLE_COMMENT = (
    "Retention risk per customer: outstanding balance, payment delinquency, CRM complaints and close requests "
    "over 90 days, login trend, and a weighted 0-100 risk score with its tier."
)
RETENTION_COLUMN_COMMENTS = {
    "custkey": "Customer key.",
    "customer_segment": "Customer segment from the customer profile.",
    "state": "State or province code of the customer's address.",
    "total_outstanding_balance": "Credit card, mortgage and auto loan balances of all the customer's accounts.",
    "delinquency_rate": "Delinquent payments over dated payments of the customer's products; NULL without payments.",
    "complaints_90d": "Complaints in the 90 days up to the as-of date.",
    "close_requests_90d": "Account close requests in the 90 days up to the as-of date.",
    "engagement_drop": "Relative fall in logins from the prior three months to the last three; negative is growth.",
    "risk_score": "Weighted retention risk score from 0 to 100.",
    "risk_tier": "high from 50, medium from 25, otherwise low.",
}


def crm_counts(interactions: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Per custkey: contacts, complaints and close requests dated in the
    ``days`` up to ``as_of``, each interaction id counted once."""
    kind = norm_type("interaction_type")
    per_contact = (
        interactions.where(within_days("interaction_date", as_of, days))
        .groupBy("custkey", "interaction_id")
        .agg(
            F.max((kind == "complaint").cast("int")).alias("_complaint"),
            F.max((kind == "close_request").cast("int")).alias("_close"),
        )
    )
    return per_contact.groupBy("custkey").agg(
        F.count(F.lit(1)).alias("interactions_90d"),
        F.sum(zero_fill("_complaint")).cast("bigint").alias("complaints_90d"),
        F.sum(zero_fill("_close")).cast("bigint").alias("close_requests_90d"),
    )


def login_windows(activity: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Per custkey: logins of the last ``months`` whole months before
    ``as_of``'s month and of the ``months`` before those; each
    (custkey, month) once, NULL logins as 0."""
    last, prior = month_windows(as_of, months)
    per_month = (
        activity.where((F.col("activity_month") >= prior[0]) & (F.col("activity_month") < last[1]))
        .groupBy("custkey", "activity_month")
        .agg(F.max(zero_fill("logins")).alias("_logins"))
    )
    return per_month.groupBy("custkey").agg(
        F.sum(F.when(in_window("activity_month", last), F.col("_logins")).otherwise(0)).cast("bigint")
        .alias("logins_last_3m"),
        F.sum(F.when(in_window("activity_month", prior), F.col("_logins")).otherwise(0)).cast("bigint")
        .alias("logins_prior_3m"),
    )


def customer_360(dim: DataFrame, interactions: DataFrame, activity: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every dimension row with its five CRM counts, 0 where nothing matches.

    Both signal tables are one row per custkey before the join, so the
    dimension is never multiplied and the catch-all key is a single row.
    """
    out = dim.join(crm_counts(interactions, as_of), "custkey", "left").join(
        login_windows(activity, as_of), "custkey", "left"
    )
    counts = [zero_fill(c).cast("bigint").alias(c) for c in CRM_COUNT_COLUMNS + LOGIN_COLUMNS]
    return out.select(*dim.columns, *counts)


def retention_risk(c360: DataFrame, risk: DataFrame) -> DataFrame:
    """The ten columns of the data product: one row per pair of 360 and risk
    rows with the same custkey."""
    r = risk.select(
        "custkey", "delinquency_rate",
        total_outstanding("cc_balance", "mortgage_balance", "auto_loan_balance")
        .cast("decimal(30,2)").alias("total_outstanding_balance"),
    )
    joined = c360.select(
        "custkey", "customer_segment", "state", "complaints_90d", "close_requests_90d",
        engagement_drop("logins_last_3m", "logins_prior_3m").alias("engagement_drop"),
    ).join(r, "custkey")
    score = retention_score("close_requests_90d", "complaints_90d", "engagement_drop", "delinquency_rate")
    return joined.select(
        "custkey", "customer_segment", "state", "total_outstanding_balance", "delinquency_rate",
        "complaints_90d", "close_requests_90d", "engagement_drop",
        score.alias("risk_score"),
        risk_tier(score).alias("risk_tier"),
    )


def top_risk(product: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows first by risk_score descending then custkey, numbered.

    ``limit`` after a sort is a top-k: each partition keeps its own ``n``
    best rows and only those reach the final merge."""
    ranked = product.orderBy(F.col("risk_score").desc(), F.col("custkey").asc()).limit(n)
    w = Window.orderBy(F.col("risk_score").desc(), F.col("custkey").asc())
    return ranked.withColumn("rank_no", F.row_number().over(w).cast("int"))


def segment_summary(product: DataFrame) -> DataFrame:
    return product.groupBy("customer_segment", "risk_tier").agg(
        F.count_distinct("custkey").alias("customers"),
        F.sum("total_outstanding_balance").cast("decimal(38,2)").alias("total_outstanding_balance"),
        F.avg(F.col("risk_score").cast("double")).alias("avg_risk_score"),
    )


def mortgage_by_state(product: DataFrame, risk: DataFrame) -> DataFrame:
    """High-tier customers per state and their mortgage balance, each
    customer's balance counted once per state."""
    high = product.where(F.col("risk_tier") == "high").select("state", "custkey").distinct()
    balance = risk.groupBy("custkey").agg(F.max("mortgage_balance").alias("mortgage_balance"))
    return high.join(balance, "custkey", "left").groupBy("state").agg(
        F.count(F.lit(1)).alias("high_risk_customers"),
        F.sum("mortgage_balance").cast("decimal(38,2)").alias("mortgage_balance"),
    )


def checklist_counts(product: DataFrame, customers: DataFrame, interactions: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row of release-check counts over the data product, plus the CRM
    customer keys of the lookback window that match no customer."""
    crm_keys = interactions.where(within_days("interaction_date", as_of)).select("custkey").distinct()
    unmatched = crm_keys.join(customers.select("custkey"), "custkey", "left_anti")
    rows = product.select("*", F.lit(True).alias("_dp")).unionByName(
        unmatched.select("custkey", F.lit(False).alias("_dp")), allowMissingColumns=True
    )
    dp = F.col("_dp")
    return rows.agg(
        F.count_distinct(F.when(dp, F.col("custkey"))).alias("customers"),
        F.count_distinct(F.when(dp & (F.col("complaints_90d") > 0), F.col("custkey"))).alias("with_complaints"),
        F.count_distinct(F.when(dp & (F.col("close_requests_90d") > 0), F.col("custkey"))).alias("with_close_requests"),
        F.count_distinct(F.when(dp & (F.col("engagement_drop") > 0), F.col("custkey"))).alias("with_engagement_drop"),
        F.count_if(~dp).alias("unmatched_crm_customers"),
    )


def as_iso_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def month_ends(first: str, last: str) -> list:
    """Last days of the months from ``first`` to ``last`` (``YYYY-MM``)."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def logins_at(activity: DataFrame, as_of_dates: list) -> DataFrame:
    """``login_windows`` at several dates in one scan: per as_of_date and custkey."""
    dates = F.array(*[as_date(d) for d in as_of_dates])
    this_month = F.trunc("as_of_date", "month")
    return (
        activity.where(
            (F.col("activity_month") >= F.add_months(F.trunc(as_date(min(as_of_dates)), "month"), -6))
            & (F.col("activity_month") < F.trunc(as_date(max(as_of_dates)), "month"))
        )
        .groupBy("custkey", "activity_month").agg(F.max(zero_fill("logins")).alias("_logins"))
        .select("*", F.explode(dates).alias("as_of_date"))
        .where((F.col("activity_month") >= F.add_months(this_month, -6)) & (F.col("activity_month") < this_month))
        .groupBy("as_of_date", "custkey")
        .agg(
            F.sum(F.when(F.col("activity_month") >= F.add_months(this_month, -3), F.col("_logins")).otherwise(0))
            .cast("bigint").alias("logins_last_3m"),
            F.sum(F.when(F.col("activity_month") < F.add_months(this_month, -3), F.col("_logins")).otherwise(0))
            .cast("bigint").alias("logins_prior_3m"),
        )
    )


def risk_history(dim: DataFrame, risk: DataFrame, interactions: DataFrame, activity: DataFrame,
                 as_of_dates: list) -> DataFrame:
    """One row per (as_of_date, custkey) of the data product computed at each
    date.  The dates are a column, so the CRM tables are scanned once: each
    contact and login row is paired with the (few) dates whose windows hold
    it, and the counts are grouped by (as_of_date, custkey)."""
    dates = F.array(*[as_date(d) for d in as_of_dates])
    kind = norm_type("interaction_type")
    contacts = (
        interactions.where(
            (F.col("interaction_date") >= F.date_sub(as_date(min(as_of_dates)), 89))
            & (F.col("interaction_date") <= as_date(max(as_of_dates)))
        )
        .select("custkey", "interaction_id", "interaction_date", kind.alias("_kind"), F.explode(dates).alias("as_of_date"))
        .where((F.col("interaction_date") >= F.date_sub("as_of_date", 89)) & (F.col("interaction_date") <= F.col("as_of_date")))
        .groupBy("as_of_date", "custkey", "interaction_id")
        .agg(
            F.max((F.col("_kind") == "complaint").cast("int")).alias("_complaint"),
            F.max((F.col("_kind") == "close_request").cast("int")).alias("_close"),
        )
        .groupBy("as_of_date", "custkey")
        .agg(
            F.sum(zero_fill("_complaint")).cast("bigint").alias("complaints_90d"),
            F.sum(zero_fill("_close")).cast("bigint").alias("close_requests_90d"),
        )
    )
    logins = logins_at(activity, as_of_dates)
    # One row per customer: score inputs that do not move with the date.
    base = (
        dim.select("custkey").distinct()
        .join(risk.groupBy("custkey").agg(F.max("delinquency_rate").alias("delinquency_rate")), "custkey", "left")
    )
    grid = base.select("*", F.explode(dates).alias("as_of_date"))
    scored = grid.join(contacts, ["as_of_date", "custkey"], "left").join(logins, ["as_of_date", "custkey"], "left")
    drop = engagement_drop(zero_fill("logins_last_3m"), zero_fill("logins_prior_3m"))
    score = retention_score(zero_fill("close_requests_90d"), zero_fill("complaints_90d"), drop, "delinquency_rate")
    return scored.select(
        "as_of_date", "custkey", score.alias("risk_score"), risk_tier(score).alias("risk_tier"),
        drop.alias("engagement_drop"),
    )


LABEL_DAYS = 90


def training_set(customers: DataFrame, accounts: DataFrame, payments: dict[str, DataFrame], interactions: DataFrame,
                 activity: DataFrame, as_of_dates: list) -> DataFrame:
    """What was known of each registered customer at each date, and whether they
    asked to close an account within the ``LABEL_DAYS`` days after it.

    Contacts and payments count from the day they arrived, so a row delivered
    late never changes an earlier date.  The label takes any arrival.  Each
    table is scanned once for all dates.
    """
    dates = F.array(*[as_date(d) for d in as_of_dates])
    as_of, kind = F.col("as_of_date"), norm_type("interaction_type")
    contacts = interactions.select(
        "custkey", "interaction_id", "interaction_date", kind.alias("kind"), F.to_date("created_at").alias("arrived"),
        F.explode(dates).alias("as_of_date"))
    known = (F.col("arrived") <= as_of) & F.col("interaction_date").between(F.date_sub(as_of, 89), as_of)
    later = (F.col("interaction_date") > as_of) & (F.col("interaction_date") <= F.date_add(as_of, LABEL_DAYS))
    closing = F.col("kind") == "close_request"
    flags = {"interactions_90d": known, "complaints_90d": known & (F.col("kind") == "complaint"),
             "close_requests_90d": known & closing, "closing": later & closing}
    once = contacts.where(known | (later & closing)).groupBy("as_of_date", "custkey", "interaction_id").agg(
        *[F.max(F.coalesce(flag, F.lit(False)).cast("int")).alias(name) for name, flag in flags.items()])
    signals = once.groupBy("as_of_date", "custkey").agg(*[F.sum(name).alias(name) for name in flags])

    # per product id first, so that the join moves one row per id
    arrived = [F.to_date("loaded_at") <= as_date(d) for d in as_of_dates]
    counts = {"total_payments": F.col("payment_date").isNotNull(), "delinquent_payments": F.col("is_delinquent")}
    per_id = tag_payments(payments).groupBy("product_type", "product_id").agg(*[
        F.count_if(flag & seen).alias(f"{name}_{i}") for i, seen in enumerate(arrived) for name, flag in counts.items()])
    owners = account_products(accounts).select("product_type", "product_id", "custkey")
    per_date = F.array(*[F.struct(as_date(d).alias("as_of_date"), *[F.col(f"{name}_{i}").alias(name) for name in counts])
                         for i, d in enumerate(as_of_dates)])
    paid = per_id.join(owners, ["product_type", "product_id"]).select("custkey", F.inline(per_date)).groupBy(
        "as_of_date", "custkey").agg(*[F.sum(name).alias(name) for name in counts])

    grid = customers.select("custkey", "registration_date", F.explode(dates).alias("as_of_date")).where(
        F.col("registration_date").isNull() | (F.col("registration_date") <= as_of)).select("as_of_date", "custkey").distinct()
    rows = grid
    for part in (signals, logins_at(activity, as_of_dates), paid):
        rows = rows.join(part, ["as_of_date", "custkey"], "left")
    shown = (*CRM_COUNT_COLUMNS, *LOGIN_COLUMNS, *counts)
    return rows.select("as_of_date", "custkey", *[zero_fill(c).cast("bigint").alias(c) for c in shown],
                       (zero_fill("closing") > 0).alias("asked_to_close"))


def score_backtest(rows: DataFrame) -> DataFrame:
    """How well the risk score picked out the customers who then asked to close.

    ``rows`` are those of ``training_set``, so each score uses only what was known
    on its date.  Per date and score: the customers with it and the closers among
    them, and the shares of all customers and of all closers that a cut-off at
    this score reaches.
    """
    rate = safe_ratio("delinquent_payments", "total_payments")
    score = retention_score("close_requests_90d", "complaints_90d", engagement_drop("logins_last_3m", "logins_prior_3m"), rate)
    scores = rows.groupBy("as_of_date", score.alias("risk_score")).agg(
        F.count("*").alias("customers"), F.count_if("asked_to_close").alias("closers"))
    date = Window.partitionBy("as_of_date")
    reached = date.orderBy(F.desc("risk_score"))
    share = lambda c: safe_ratio(F.sum(c).over(reached), F.sum(c).over(date))
    return scores.select(
        "as_of_date", "risk_score", risk_tier("risk_score").alias("risk_tier"), "customers", "closers",
        safe_ratio("closers", "customers").alias("close_share"), share("customers").alias("reached_share"),
        share("closers").alias("captured_share"))


def tier_transitions(history: DataFrame, before, after) -> DataFrame:
    """Customers per (tier_before, tier_after) from a risk history holding
    both dates; one pass over the history, one row per custkey."""
    def tier_at(d):
        return F.max(F.when(F.col("as_of_date") == as_date(d), F.col("risk_tier")))

    per_customer = history.groupBy("custkey").agg(tier_at(before).alias("tier_before"), tier_at(after).alias("tier_after"))
    return per_customer.groupBy("tier_before", "tier_after").agg(F.count(F.lit(1)).alias("customers"))


def complaint_episodes(interactions: DataFrame, gap_days: int = 14) -> DataFrame:
    """Runs of a customer's complaints no more than ``gap_days`` apart.

    Complaints are first reduced to one row per (custkey, day) with their
    count and channel set, so the gaps-and-islands window over a customer
    sorts at most one row per calendar day, however many contacts a key
    (the catch-all one included) holds."""
    per_day = (
        interactions.where(norm_type("interaction_type") == "complaint")
        .groupBy("custkey", "interaction_id")
        .agg(F.min("interaction_date").alias("d"), F.min("channel").alias("channel"))
        .groupBy("custkey", "d")
        .agg(F.count(F.lit(1)).alias("_n"), F.collect_set("channel").alias("_channels"))
    )
    w = Window.partitionBy("custkey").orderBy("d")
    islands = per_day.withColumn(
        "_new", F.when(F.datediff("d", F.lag("d").over(w)) <= gap_days, 0).otherwise(1)
    ).withColumn("_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return islands.groupBy("custkey", "_episode").agg(
        F.min("d").alias("episode_start"),
        F.max("d").alias("episode_end"),
        F.sum("_n").cast("bigint").alias("complaints"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_channels")))).cast("bigint").alias("channels"),
    ).drop("_episode")


# Reference SQL (DuckDB, over the raw tables) at the pinned as-of date, built
# on the bronze and gold common table expressions.
def _with(body: str) -> str:
    from .reports import _with as with_gold

    return with_gold(f""",
crm_90 AS (
  SELECT custkey, interaction_id, max(CASE WHEN lower(trim(interaction_type)) = 'complaint' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN lower(trim(interaction_type)) = 'close_request' THEN 1 ELSE 0 END) AS r
  FROM crm_interactions WHERE interaction_date BETWEEN DATE '2026-07-02' AND DATE '2026-09-29'
  GROUP BY custkey, interaction_id),
crm_counts AS (SELECT custkey, count(*) AS i, sum(c) AS c, sum(r) AS r FROM crm_90 GROUP BY custkey),
months AS (SELECT custkey, activity_month, max(coalesce(logins, 0)) AS logins FROM crm_digital_activity
           GROUP BY custkey, activity_month),
login_counts AS (
  SELECT custkey,
         sum(CASE WHEN activity_month >= DATE '2026-06-01' AND activity_month < DATE '2026-09-01' THEN logins ELSE 0 END) AS l,
         sum(CASE WHEN activity_month >= DATE '2026-03-01' AND activity_month < DATE '2026-06-01' THEN logins ELSE 0 END) AS p
  FROM months GROUP BY custkey),
slv_customer_360 AS (
  SELECT d.*, coalesce(cc.i, 0)::BIGINT AS interactions_90d, coalesce(cc.c, 0)::BIGINT AS complaints_90d,
         coalesce(cc.r, 0)::BIGINT AS close_requests_90d, coalesce(lc.l, 0)::BIGINT AS logins_last_3m,
         coalesce(lc.p, 0)::BIGINT AS logins_prior_3m
  FROM dim_customers d LEFT JOIN crm_counts cc ON d.custkey = cc.custkey LEFT JOIN login_counts lc ON d.custkey = lc.custkey)
{body}""")


SLV_CUSTOMER_360_SQL = _with("SELECT * FROM slv_customer_360")
COMPLAINT_EPISODES_SQL = """
WITH c AS (
  SELECT DISTINCT custkey, interaction_id, interaction_date AS d, channel FROM crm_interactions
  WHERE lower(trim(interaction_type)) = 'complaint'),
g AS (SELECT *, CASE WHEN d - lag(d) OVER (PARTITION BY custkey ORDER BY d) <= 14 THEN 0 ELSE 1 END AS new FROM c),
e AS (SELECT *, sum(new) OVER (PARTITION BY custkey ORDER BY d ROWS UNBOUNDED PRECEDING) AS ep FROM g)
SELECT custkey, min(d) AS episode_start, max(d) AS episode_end, count(*) AS complaints,
       count(DISTINCT channel) AS channels
FROM e GROUP BY custkey, ep"""
