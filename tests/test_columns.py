"""Text parsing and scores on hand-built values."""

from pyspark.sql import functions as F

from ledgerframe.functions.columns import retention_score, safe_date, safe_decimal_number, safe_whole_number
from ledgerframe.operators.reports import fico_band


def one(spark, *columns):
    return tuple(spark.range(1).select(*[c.alias(f"c{i}") for i, c in enumerate(columns)]).first())


def test_a_line_break_makes_text_invalid(spark):
    assert one(spark, safe_date(F.lit("2020-01-01\n")), safe_whole_number(F.lit("12\n")),
               safe_decimal_number(F.lit("1.5\n")), safe_whole_number(F.lit(" 12 "))) == (None, None, None, 12)


def test_nulls_add_nothing(spark):
    null = F.lit(None).cast("int")
    assert one(spark, retention_score(null, null, null.cast("double"), null.cast("double")), fico_band(null),
               fico_band(F.lit(850)), fico_band(F.lit(649))) == (0, None, 800, 600)
