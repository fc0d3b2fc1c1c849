"""Learned scores: one row per customer, probabilities in [0, 1], held-out
quality above chance, and held-out labels that do not reach the fit."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from bank_data import sf_dir
from ledgerframe.functions.columns import norm_type
from ledgerframe.operators import propensity as P
from ledgerframe.plans.models import BankModels


def held_out_auc(scores, labels, score_col):
    joined = scores.join(labels, "custkey", "left").fillna(0.0, ["label"]).where(P.is_held_out())
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label").evaluate(joined)


def check_shape(scores, customers, score_col):
    assert scores.count() == customers.count()
    assert scores.select("custkey").distinct().count() == customers.count()
    assert scores.join(customers, "custkey", "left_anti").count() == 0
    bad = scores.where(F.col(score_col).isNull() | (F.col(score_col) < 0) | (F.col(score_col) > 1))
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_delinquency_propensity(spark, folder):
    m = BankModels(spark, sf_dir(folder))
    scores = P.delinquency_propensity(m.dim_customers, m.stg_accounts, m.fct_payments).cache()
    window = m.fct_payments.where(F.col("payment_date").between("2026-01-01", "2026-09-29"))
    labels = window.groupBy("custkey").agg(
        F.max(F.coalesce(F.col("is_delinquent").cast("double"), F.lit(0.0))).alias("label"))
    check_shape(scores, labels.select("custkey"), "delinquency_probability")
    assert held_out_auc(scores, labels, "delinquency_probability") >= 0.65


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_close_request_propensity(spark, folder):
    m = BankModels(spark, sf_dir(folder))
    i = m.bronze_crm_interactions
    scores = P.close_request_propensity(
        m.dim_customers, m.stg_accounts, m.fct_payments, i, m.bronze_crm_digital_activity).cache()
    labels = i.where(
        (norm_type("interaction_type") == "close_request")
        & F.col("interaction_date").between("2026-07-01", "2026-09-29")
    ).select("custkey").distinct().withColumn("label", F.lit(1.0))
    check_shape(scores, m.dim_customers.select("custkey").distinct(), "close_probability")
    assert held_out_auc(scores, labels, "close_probability") >= 0.65


def test_held_out_labels_do_not_shape_the_model(spark):
    # made-up customers: one feature that predicts the label, keys 0..199
    rows = [(f"c{k:03d}", float(k % 7), 1 if k % 7 > 3 else 0) for k in range(200)]
    features = spark.createDataFrame(rows, "custkey string, x double, label int")
    flipped = features.withColumn("label", F.when(P.is_held_out(), 1 - F.col("label")).otherwise(F.col("label")))
    a = {r.custkey: r.p for r in P.fit_and_score(features, ["x"], "label", "p").collect()}
    b = {r.custkey: r.p for r in P.fit_and_score(flipped, ["x"], "label", "p").collect()}
    assert a.keys() == b.keys() and len(a) == 200
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)
