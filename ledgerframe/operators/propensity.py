"""Learned scores: who will ask to close an account, who will pay late.

Both models are Spark ML pipelines over one feature row per customer: the
features are built with joins and grouped aggregates (each input reduced to
one row per customer before it is joined), assembled into a vector, scaled
and fed to a logistic regression, which trains with distributed gradient
passes over the rows.  Scoring is a projection, so every customer is scored
by the executor holding its row.

Customers whose custkey ends in 0 or 1 are held out: their labels are
removed before fitting, so they can measure the model's quality fairly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PRODUCTS, as_date, norm_type, zero_fill
from ..session import stored
from . import retention

CLOSE_FEATURES_AS_OF = dt.date(2026, 7, 1)
CLOSE_LABEL_END = dt.date(2026, 9, 29)
DELINQUENCY_HISTORY_END = dt.date(2025, 12, 31)
DELINQUENCY_LABEL_START = dt.date(2026, 1, 1)
DELINQUENCY_LABEL_END = dt.date(2026, 9, 29)


def is_held_out(custkey="custkey") -> F.Column:
    """Customers kept out of training: custkey ending in 0 or 1."""
    return F.substring(F.col(custkey), -1, 1).isin("0", "1")


def fit_and_score(features: DataFrame, feature_columns: list[str], label: str, output: str) -> DataFrame:
    """Fit on the labelled customers that are not held out; score everyone.

    ``features`` has one row per custkey, the numeric ``feature_columns``
    (NULL read as 0) and a 0/1 ``label`` column.  Returns custkey and the
    probability of label 1 as ``output``.
    """
    # stored, so that scaling, every training pass and scoring share one run of the feature joins
    filled = stored(features.select(
        "custkey", F.col(label).cast("double").alias("_label"),
        *[zero_fill(F.col(c).cast("double")).alias(c) for c in feature_columns],
    ), "propensity-features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_columns, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_p", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(filled.where(~is_held_out()))
    scored = model.transform(filled.drop("_label"))
    return scored.select("custkey", vector_to_array("_p")[1].alias(output))


def _customer_attributes(dim: DataFrame) -> DataFrame:
    """One row per custkey of numeric customer attributes (a customer with
    two profiles keeps the first values of each)."""
    age = F.months_between(F.lit(DELINQUENCY_LABEL_START), F.col("date_of_birth")) / 12
    tenure = F.datediff(F.lit(DELINQUENCY_LABEL_START), F.col("registration_date")) / 365.25
    return dim.groupBy("custkey").agg(
        F.max("fico").alias("fico"),
        F.max(F.col("fico").isNull().cast("int")).alias("fico_missing"),
        F.max("estimated_income").alias("estimated_income"),
        F.max(F.col("is_married").cast("int")).alias("is_married"),
        F.max(F.col("has_direct_deposit").cast("int")).alias("has_direct_deposit"),
        F.max(age).alias("age"),
        F.max(tenure).alias("tenure_years"),
        F.max((F.lower("risk_appetite") == "high").cast("int")).alias("high_risk_appetite"),
    )


def _account_features(accounts: DataFrame) -> DataFrame:
    """Per customer: products held and their balances."""
    return accounts.groupBy("custkey").agg(
        *[F.sum(zero_fill(f"{p}_balance")).cast("double").alias(f"{p}_balance") for _, p, _ in PRODUCTS],
        *[F.count(id_col).alias(f"{p}_count") for _, p, id_col in PRODUCTS],
        *[F.max(zero_fill(F.col(f"{p}_is_defaulted").cast("int"))).alias(f"{p}_defaulted") for _, p, _ in PRODUCTS],
    )


def _payment_history(fact: DataFrame, end: dt.date) -> DataFrame:
    """Per customer: payments dated up to ``end``, how many were delinquent
    and how late they were on average and at worst."""
    late = F.datediff("payment_date", "payment_due_date")
    history = fact.where(F.col("payment_date") <= as_date(end))
    return history.groupBy("custkey").agg(
        F.count(F.lit(1)).alias("hist_payments"),
        F.count_if(F.col("is_delinquent")).alias("hist_delinquent"),
        (F.count_if(F.col("is_delinquent")) / F.count(F.lit(1))).alias("hist_delinquency_rate"),
        F.avg(late).alias("hist_avg_days_late"),
        F.max(late).alias("hist_max_days_late"),
        F.count_if(late > 0).alias("hist_late_payments"),
        F.avg("payment_amount").cast("double").alias("hist_avg_amount"),
        F.count_if(F.col("payment_date") > F.date_sub(as_date(end), 90)).alias("hist_recent_payments"),
        F.count_if(F.col("is_delinquent") & (F.col("payment_date") > F.date_sub(as_date(end), 180)))
        .alias("hist_recent_delinquent"),
    )


DELINQUENCY_FEATURES = [
    "fico", "fico_missing", "estimated_income", "is_married", "has_direct_deposit", "age", "tenure_years",
    "high_risk_appetite",
    *[f"{p}_{k}" for _, p, _ in PRODUCTS for k in ("balance", "count", "defaulted")],
    "hist_payments", "hist_delinquent", "hist_delinquency_rate", "hist_avg_days_late", "hist_max_days_late",
    "hist_late_payments", "hist_avg_amount", "hist_recent_payments", "hist_recent_delinquent",
]


def delinquency_propensity(dim: DataFrame, accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """Probability that a customer paying in 2026 has a delinquent 2026 payment.

    Scored customers: those with a dated payment from 2026-01-01 to
    2026-09-29.  Features use attributes, accounts and payments dated up to
    2025-12-31 only; the label is any delinquent payment in the 2026 window.
    """
    in_window = F.col("payment_date").between(as_date(DELINQUENCY_LABEL_START), as_date(DELINQUENCY_LABEL_END))
    labels = fact.where(in_window).groupBy("custkey").agg(
        F.max(zero_fill(F.col("is_delinquent").cast("int"))).alias("label")
    )
    features = (
        labels.join(_customer_attributes(dim), "custkey", "left")
        .join(_account_features(accounts), "custkey", "left")
        .join(_payment_history(fact, DELINQUENCY_HISTORY_END), "custkey", "left")
    )
    return fit_and_score(features, DELINQUENCY_FEATURES, "label", "delinquency_probability")


def _crm_history(interactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: contacts, complaints and close requests over the year up
    to ``as_of`` and ever before it (each interaction id once)."""
    kind = norm_type("interaction_type")
    past = interactions.where(F.col("interaction_date") <= as_date(as_of)).groupBy("custkey", "interaction_id").agg(
        F.max("interaction_date").alias("_d"),
        F.max((kind == "complaint").cast("int")).alias("_complaint"),
        F.max((kind == "close_request").cast("int")).alias("_close"),
    )
    year = F.col("_d") > F.date_sub(as_date(as_of), 365)
    return past.groupBy("custkey").agg(
        F.count(F.lit(1)).alias("contacts_ever"),
        F.sum(zero_fill("_complaint")).alias("complaints_ever"),
        F.sum(zero_fill("_close")).alias("close_requests_ever"),
        F.count_if(year).alias("contacts_365d"),
        F.sum(F.when(year, zero_fill("_complaint")).otherwise(0)).alias("complaints_365d"),
        F.datediff(as_date(as_of), F.max("_d")).alias("days_since_contact"),
    )


CLOSE_FEATURES = [
    "interactions_90d", "complaints_90d", "close_requests_90d", "logins_last_3m", "logins_prior_3m",
    "login_drop", "contacts_ever", "complaints_ever", "close_requests_ever", "contacts_365d", "complaints_365d",
    "days_since_contact", "hist_payments", "hist_delinquent", "hist_delinquency_rate", "hist_recent_delinquent",
    "fico", "fico_missing", "estimated_income", "tenure_years",
    *[f"{p}_balance" for _, p, _ in PRODUCTS],
]


def close_request_propensity(
    dim: DataFrame, accounts: DataFrame, fact: DataFrame, interactions: DataFrame, activity: DataFrame,
    as_of: dt.date = CLOSE_FEATURES_AS_OF, label_end: dt.date = CLOSE_LABEL_END,
) -> DataFrame:
    """Probability that each customer asks to close an account after
    ``as_of`` up to ``label_end`` (the next quarter), from CRM and risk
    features at ``as_of``.  One row per customer of the dimension."""
    kind = norm_type("interaction_type")
    label_rows = interactions.where(
        (kind == "close_request")
        & (F.col("interaction_date") > as_date(as_of))
        & (F.col("interaction_date") <= as_date(label_end))
    )
    labels = label_rows.select("custkey").distinct().withColumn("label", F.lit(1))
    customers = dim.select("custkey").distinct()
    signals = retention.crm_counts(interactions, as_of).join(
        retention.login_windows(activity, as_of), "custkey", "full"
    ).withColumn("login_drop", zero_fill("logins_prior_3m") - zero_fill("logins_last_3m"))
    features = (
        customers.join(labels, "custkey", "left")
        .withColumn("label", zero_fill("label"))
        .join(signals, "custkey", "left")
        .join(_crm_history(interactions, as_of), "custkey", "left")
        .join(_payment_history(fact, as_of), "custkey", "left")
        .join(_customer_attributes(dim), "custkey", "left")
        .join(_account_features(accounts), "custkey", "left")
    )
    return fit_and_score(features, CLOSE_FEATURES, "label", "close_probability")
