"""Vintage curves: how loans opened in one quarter turn delinquent as they age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_AS_OF, as_date
from .gold import account_products, tag_payments


def _month(c) -> F.Column:
    """Months as consecutive numbers."""
    return F.year(c) * 12 + F.month(c)


def loan_vintage_curves(accounts: DataFrame, payments: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per product, opening quarter and month of age, the share of the quarter's
    loans with a delinquent payment by that age.

    A loan is a product on an account with an id and an opening date.  Its age
    counts calendar months; a payment before the opening month has age 0.  A
    curve ends at the age that the quarter's last month has reached at
    ``as_of``.  Payments are reduced to one row per product id before the join,
    and the curves are running sums over one row per quarter and age.
    """
    turned = tag_payments(payments).where("is_delinquent and payment_date is not null").groupBy(
        "product_type", "product_id").agg(F.min("payment_date").alias("turned"))
    loans = account_products(accounts, with_dates=True).where("open_date is not null")
    curve = ["product_type", "opened_quarter"]
    ages = loans.join(turned, ["product_type", "product_id"], "left").select(
        "product_type", F.trunc("open_date", "quarter").alias("opened_quarter"),
        F.greatest(_month("turned") - _month("open_date"), F.when(F.col("turned").isNotNull(), 0)).alias("months_on_book"),
    ).groupBy(*curve, "months_on_book").agg(F.count(F.lit(1)).alias("n"))
    last_age = _month(as_date(as_of)) - _month("opened_quarter") - 2
    quarters = ages.groupBy(*curve).agg(F.sum("n").alias("accounts")).where(last_age >= 0)
    grid = quarters.select("*", F.explode(F.sequence(F.lit(0), last_age)).alias("months_on_book"))
    by_age = Window.partitionBy(*curve).orderBy("months_on_book")
    points = grid.join(ages, [*curve, "months_on_book"], "left").withColumn(
        "delinquent_accounts", F.sum(F.coalesce("n", F.lit(0))).over(by_age))
    return points.select(*curve, "months_on_book", "accounts", "delinquent_accounts",
                         (F.col("delinquent_accounts") / F.col("accounts")).alias("delinquent_share"))


# Reference SQL (DuckDB), continuing the bronze and gold common table expressions.
def _loans_sql(product_type: str, prefix: str, id_col: str) -> str:
    return (f"SELECT '{product_type}' AS product_type, {id_col} AS product_id, {prefix}_open_date AS open_date "
            f"FROM stg_accounts WHERE {id_col} IS NOT NULL AND {prefix}_open_date IS NOT NULL")


def _vintage_sql() -> str:
    from ..functions.columns import PRODUCTS
    from .bronze import BRONZE_SQL
    from .gold import GOLD_SQL

    return f"""WITH {BRONZE_SQL}, {GOLD_SQL},
loans AS ({' UNION ALL '.join(_loans_sql(*p) for p in PRODUCTS)}),
aged AS (
  SELECT product_type, date_trunc('quarter', open_date)::DATE AS opened_quarter,
         (SELECT greatest(0, date_diff('month', l.open_date, min(f.payment_date))) FROM fct_payments f
          WHERE f.product_type = l.product_type AND f.product_id = l.product_id AND f.is_delinquent
          HAVING min(f.payment_date) IS NOT NULL) AS age
  FROM loans l),
points AS (
  SELECT DISTINCT product_type, opened_quarter, unnest(range(
    date_diff('month', opened_quarter + INTERVAL 2 MONTH, DATE '{DEFAULT_AS_OF}') + 1))::INT AS months_on_book
  FROM aged)
SELECT p.product_type, p.opened_quarter, p.months_on_book, count(*) AS accounts,
       count(*) FILTER (age <= months_on_book) AS delinquent_accounts,
       count(*) FILTER (age <= months_on_book) / count(*) AS delinquent_share
FROM points p JOIN aged USING (product_type, opened_quarter) GROUP BY ALL"""


LOAN_VINTAGE_CURVES_SQL = _vintage_sql()
