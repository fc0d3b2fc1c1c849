"""Persons behind several records, vintage curves and training rows for churn models."""

import datetime as dt

import pytest

from bank_data import assert_matches_sql, sf_dir
from ledgerframe.operators.bronze import BRONZE_SQL
from ledgerframe.operators.vintage import LOAN_VINTAGE_CURVES_SQL
from ledgerframe.plans import jobs


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_vintage_curves_match_sql(spark, folder):
    curves = jobs.loan_vintage_curves(spark, sf_dir(folder))
    assert_matches_sql(curves, sf_dir(folder), LOAN_VINTAGE_CURVES_SQL)
