"""Data diagnostics: the rows the models silently drop, double or blank.

Each function names one way the raw tables bend the models (a date that
does not parse, a payment without an account, an id on two accounts, ...)
and returns the offending keys with counts, so they can be reviewed or
quarantined.  All are single-pass aggregations or one join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PRODUCTS, safe_date
from .gold import account_products, tag_payments

# Text date columns of the raw tables, per table.
DATE_COLUMNS = {
    "bank_customer": ("dob", "registration_date"),
    "bank_account": tuple(f"{p}_{k}" for _, p, _ in PRODUCTS for k in ("open_date", "closed_date")),
    "employee": ("start_date", "dob"),
    "credit_card_payment": ("payment_date", "payment_due_date"),
    "mortgage_payment": ("payment_date", "payment_due_date"),
    "auto_loan_payment": ("payment_date", "payment_due_date"),
}


def date_parse_quarantine(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL date text that the date rule turns into NULL, per table,
    column and raw value, with the number of input rows.

    Each table is scanned once: its date columns are unpivoted with
    ``stack`` and the failures aggregated together.
    """
    parts = []
    for table, cols in DATE_COLUMNS.items():
        df = raw_tables[table]
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        long = df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, raw_value)")
        bad = long.where(F.col("raw_value").isNotNull() & safe_date("raw_value").isNull())
        parts.append(bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "raw_value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def orphan_payments(accounts: DataFrame, payments: dict[str, DataFrame]) -> DataFrame:
    """Payment product ids that match no account id of that product exactly."""
    ids = account_products(accounts).select("product_type", "product_id").distinct()
    orphans = tag_payments(payments).join(ids, ["product_type", "product_id"], "left_anti")
    return orphans.groupBy("product_type", "product_id").agg(
        F.count(F.lit(1)).alias("payments"), F.min("loaded_at").alias("first_loaded_at")
    )


def duplicate_payment_rows(raw_feeds: dict[str, DataFrame]) -> DataFrame:
    """Raw payment rows delivered more than once, identical in all seven columns."""
    parts = []
    for product_type, _, id_col in PRODUCTS:
        feed = raw_feeds[product_type]
        cols = [F.col(id_col).alias("product_id"), "payment_date", "payment_amount", "payment_due_date",
                "delinquent_payment", "balance", "loaded_at"]
        groups = feed.select(*cols).groupBy(
            "product_id", "payment_date", "payment_amount", "payment_due_date", "delinquent_payment", "balance",
            "loaded_at",
        ).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        parts.append(groups.select(F.lit(product_type).alias("product_type"), "*"))
    return reduce(DataFrame.unionByName, parts)


def shared_product_ids(raw_accounts: DataFrame) -> DataFrame:
    """Product ids on two or more account rows, with their distinct customers."""
    products = account_products(raw_accounts)
    return products.groupBy("product_type", "product_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_distinct("custkey").alias("customers")
    ).where(F.col("accounts") >= 2)


def customers_without_single_profile(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customers with no segmentation profile or with several."""
    per_customer = profiles.groupBy("custkey").agg(F.count(F.lit(1)).alias("profiles"))
    out = customers.select("custkey").join(per_customer, "custkey", "left")
    out = out.select("custkey", F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles"))
    return out.where(F.col("profiles") != 1)


def census_unmatched_customers(customers: DataFrame, census: DataFrame) -> DataFrame:
    """Customers whose state matches no state-level census abbreviation, by country and state."""
    abbr = census.select(F.col("abbreviation").alias("state")).where(F.col("state").isNotNull()).distinct()
    unmatched = customers.join(abbr, "state", "left_anti")
    return unmatched.groupBy("country", "state").agg(F.count(F.lit(1)).alias("customers"))


def account_date_anomalies(accounts: DataFrame) -> DataFrame:
    """Account products whose dates and status contradict each other."""
    p = account_products(accounts, with_dates=True)
    checks = {
        "closed_before_open": F.col("closed_date") < F.col("open_date"),
        "closed_without_date": (F.col("status") == "closed") & F.col("closed_date").isNull(),
        "open_with_close_date": (F.col("status") == "open") & F.col("closed_date").isNotNull(),
    }
    found = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    out = p.select("acctkey", "product_type", "status", "open_date", "closed_date",
                   F.explode(F.array_compact(found)).alias("anomaly"))
    return out.select("acctkey", "product_type", "anomaly", "status", "open_date", "closed_date")


def payments_after_close(owned: DataFrame) -> DataFrame:
    """Owned payments dated after the owning account closed the product.

    ``owned`` is owned payments carrying ``acctkey`` and ``closed_date``.
    """
    late = owned.where(F.col("payment_date") > F.col("closed_date"))
    return late.select("custkey", "acctkey", "product_type", "product_id", "payment_date", "closed_date",
                       "payment_amount")


def officer_not_found(profiles: DataFrame, employees: DataFrame) -> DataFrame:
    """Loan officer ids of product profiles that match no employee."""
    from .reports import officer_roles

    roles = officer_roles(profiles).select("role", "officer_id")
    known = employees.select(F.col("employee_id").alias("officer_id"))
    per_officer = roles.groupBy("role", "officer_id").agg(F.count(F.lit(1)).alias("profiles"))
    return per_officer.join(known, "officer_id", "left_anti").select("role", "officer_id", "profiles")


# Reference SQL of the diagnostics (DuckDB, over the raw tables).
def _with(body: str) -> str:
    from .reports import _with as reports_with

    return reports_with(body)


def _sql_quarantine_part(table: str, col: str) -> str:
    from .bronze import _sql_date

    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS raw_value FROM {table} "
            f"WHERE {col} IS NOT NULL AND ({_sql_date(col)}) IS NULL")


DATE_PARSE_QUARANTINE_SQL = (
    "SELECT table_name, column_name, raw_value, count(*) AS rows FROM ("
    + " UNION ALL ".join(_sql_quarantine_part(t, c) for t, cols in DATE_COLUMNS.items() for c in cols)
    + ") GROUP BY ALL"
)

ORPHAN_PAYMENTS_SQL = _with("""
, feeds AS (
  SELECT 'credit_card' AS product_type, cc_number AS product_id, loaded_at FROM credit_card_payment
  UNION ALL SELECT 'mortgage', mortgage_id, loaded_at FROM mortgage_payment
  UNION ALL SELECT 'auto_loan', auto_loan_id, loaded_at FROM auto_loan_payment)
SELECT f.product_type, f.product_id, count(*) AS payments, min(f.loaded_at) AS first_loaded_at
FROM feeds f WHERE NOT EXISTS (
  SELECT 1 FROM account_products a WHERE a.product_type = f.product_type AND a.product_id = f.product_id)
GROUP BY ALL""")

DUPLICATE_PAYMENT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{pt}' AS product_type, {idc} AS product_id, payment_date, payment_amount, payment_due_date, "
    f"delinquent_payment, balance, loaded_at, count(*) AS copies FROM {t} GROUP BY ALL HAVING count(*) >= 2"
    for pt, t, idc in (("credit_card", "credit_card_payment", "cc_number"),
                       ("mortgage", "mortgage_payment", "mortgage_id"),
                       ("auto_loan", "auto_loan_payment", "auto_loan_id"))
)

SHARED_PRODUCT_IDS_SQL = _with("""
SELECT product_type, product_id, count(*) AS accounts, count(DISTINCT custkey) AS customers
FROM account_products GROUP BY ALL HAVING count(*) >= 2""")

CUSTOMERS_WITHOUT_SINGLE_PROFILE_SQL = """
SELECT c.custkey, count(p.profilekey) AS profiles
FROM bank_customer c LEFT JOIN customer_profile p ON p.custkey = c.custkey
GROUP BY c.custkey HAVING count(p.profilekey) <> 1"""

CENSUS_UNMATCHED_CUSTOMERS_SQL = _with("""
SELECT country, state, count(*) AS customers FROM bank_customer c
WHERE c.state IS NULL OR NOT EXISTS (SELECT 1 FROM stg_state_census s WHERE s.abbreviation = c.state)
GROUP BY ALL""")

ACCOUNT_DATE_ANOMALIES_SQL = _with("""
SELECT acctkey, product_type, 'closed_before_open' AS anomaly, status, open_date, closed_date
FROM account_products WHERE closed_date < open_date
UNION ALL
SELECT acctkey, product_type, 'closed_without_date', status, open_date, closed_date
FROM account_products WHERE status = 'closed' AND closed_date IS NULL
UNION ALL
SELECT acctkey, product_type, 'open_with_close_date', status, open_date, closed_date
FROM account_products WHERE status = 'open' AND closed_date IS NOT NULL""")

PAYMENTS_AFTER_CLOSE_SQL = _with("""
SELECT custkey, acctkey, product_type, product_id, payment_date, closed_date, payment_amount
FROM owned_payments WHERE payment_date > closed_date""")

OFFICER_NOT_FOUND_SQL = _with("""
SELECT role, officer_id, count(*) AS profiles FROM officer_roles r
WHERE NOT EXISTS (SELECT 1 FROM stg_employees e WHERE e.employee_id = r.officer_id) GROUP BY ALL""")
