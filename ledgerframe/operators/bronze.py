"""Bronze models: one cleaned table per raw source table.

Each model keeps every input row.  Text dates become dates (bad text gives
NULL), ``Y``/``N`` flags become three-valued booleans, and the columns are
conformed to their published names and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    PRODUCTS,
    safe_date,
    safe_decimal_number,
    safe_whole_number,
    strict_int,
    yes_flag,
)


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers with typed birth and registration dates and boolean flags."""
    return raw.select(
        "custkey", "first_name", "last_name", "street", "city", "state", "postcode", "country", "phone",
        safe_date("dob").alias("date_of_birth"),
        "gender",
        yes_flag("married").alias("is_married"),
        "ssn",
        yes_flag("paycheck_dd").alias("has_direct_deposit"),
        "estimated_income", "fico",
        safe_date("registration_date").alias("registration_date"),
    )


def stg_accounts(raw: DataFrame) -> DataFrame:
    """Accounts with the three products side by side, dates typed, default flags boolean."""
    cols = [F.col("custkey"), F.col("acctkey"), F.col("products")]
    for _, prefix, id_col in PRODUCTS:
        cols += [
            F.col(id_col),
            safe_date(f"{prefix}_open_date").alias(f"{prefix}_open_date"),
            safe_date(f"{prefix}_closed_date").alias(f"{prefix}_closed_date"),
            F.col(f"{prefix}_balance"),
            F.col(f"{prefix}_status"),
            yes_flag(f"{prefix}_default").alias(f"{prefix}_is_defaulted"),
        ]
    return raw.select(*cols)


def stg_payments(raw: DataFrame, id_col: str) -> DataFrame:
    """One payment feed with typed dates and a boolean delinquency flag."""
    return raw.select(
        F.col(id_col),
        safe_date("payment_date").alias("payment_date"),
        F.col("payment_amount"),
        safe_date("payment_due_date").alias("payment_due_date"),
        yes_flag("delinquent_payment").alias("is_delinquent"),
        F.col("balance"),
        F.col("loaded_at"),
    )


def stg_credit_card_payments(raw: DataFrame) -> DataFrame:
    return stg_payments(raw, "cc_number")


def stg_mortgage_payments(raw: DataFrame) -> DataFrame:
    return stg_payments(raw, "mortgage_id")


def stg_auto_loan_payments(raw: DataFrame) -> DataFrame:
    return stg_payments(raw, "auto_loan_id")


def stg_customer_profiles(raw: DataFrame) -> DataFrame:
    """Segmentation rows unchanged; duplicates and case variants stay."""
    return raw.select("profilekey", "custkey", "career", "professional_status", "risk_appetite", "customer_segment")


PRODUCT_PROFILE_COLUMNS = (
    "profilekey", "custkey", "cc_type", "cc_rate", "mortgage_officer", "mortgage_duration",
    "mortgage_residence_type", "mortgage_purchase_price", "mortgage_rate", "auto_loan_officer",
    "auto_loan_duration", "vehicle_type", "auto_purchase_price", "auto_loan_rate",
)


def stg_product_profiles(raw: DataFrame) -> DataFrame:
    """Loan terms, rates and officer ids unchanged."""
    return raw.select(*PRODUCT_PROFILE_COLUMNS)


def stg_employees(raw: DataFrame) -> DataFrame:
    """Employees with the manager column renamed and dates typed."""
    return raw.select(
        "employee_id", "first_name", "last_name", "title",
        F.col("manger_id").alias("manager_id"),
        safe_date("start_date").alias("start_date"),
        "street", "city", "state", "postcode", "country", "phone",
        safe_date("dob").alias("date_of_birth"),
    )


def stg_state_census(raw: DataFrame) -> DataFrame:
    """State-level census rows (summary level 40 read as a number).

    The level is cast strictly: a non-numeric level fails the query instead
    of silently dropping the row.  Comparing it as text would lose '040'.
    """
    return raw.where(strict_int("sumlev") == 40).select(
        "abbreviation",
        F.col("name").alias("state_name"),
        "region",
        "division",
        safe_whole_number("popestimate2019").alias("population_2019"),
        safe_whole_number("popest18plus2019").alias("population_18plus_2019"),
        safe_decimal_number("pcnt_popest18plus").alias("pct_population_18plus"),
    )


def bronze_crm_interactions(raw: DataFrame) -> DataFrame:
    """CRM contacts unchanged, repeated deliveries and long notes kept."""
    return raw.select(
        "interaction_id", "custkey", "interaction_date", "interaction_type", "channel", "notes", "created_at"
    )


def bronze_crm_digital_activity(raw: DataFrame) -> DataFrame:
    """Monthly CRM login activity unchanged."""
    return raw.select("custkey", "activity_month", "logins")


# Bronze model name -> (raw table, model function).
BRONZE_MODELS = {
    "stg_customers": ("bank_customer", stg_customers),
    "stg_accounts": ("bank_account", stg_accounts),
    "stg_credit_card_payments": ("credit_card_payment", stg_credit_card_payments),
    "stg_mortgage_payments": ("mortgage_payment", stg_mortgage_payments),
    "stg_auto_loan_payments": ("auto_loan_payment", stg_auto_loan_payments),
    "stg_customer_profiles": ("customer_profile", stg_customer_profiles),
    "stg_product_profiles": ("product_profile", stg_product_profiles),
    "stg_employees": ("employee", stg_employees),
    "stg_state_census": ("state_census", stg_state_census),
}


# Reference SQL of the bronze models, for checking the DataFrame code with a
# second engine (DuckDB) over the raw tables registered under their names.
# Each constant is a list of common table expressions named like the models;
# a query's reference SQL starts with ``WITH`` and one of these lists.
def _sql_date(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_cast(trim({c}) AS DATE) END"


def _sql_whole(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN try_cast(trim({c}) AS BIGINT) END"


def _sql_decimal(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN try_cast(trim({c}) AS DOUBLE) END"
    )


def _sql_account_columns() -> str:
    parts = []
    for _, p, id_col in PRODUCTS:
        parts.append(
            f"{id_col}, {_sql_date(p + '_open_date')} AS {p}_open_date, {_sql_date(p + '_closed_date')} AS {p}_closed_date, "
            f"{p}_balance, {p}_status, {p}_default = 'Y' AS {p}_is_defaulted"
        )
    return ", ".join(parts)


def _sql_payments(table: str, id_col: str) -> str:
    return (
        f"SELECT {id_col}, {_sql_date('payment_date')} AS payment_date, payment_amount, "
        f"{_sql_date('payment_due_date')} AS payment_due_date, delinquent_payment = 'Y' AS is_delinquent, balance, loaded_at "
        f"FROM {table}"
    )


BRONZE_SQL = f"""
stg_customers AS (
  SELECT custkey, first_name, last_name, street, city, state, postcode, country, phone,
         {_sql_date('dob')} AS date_of_birth, gender, married = 'Y' AS is_married, ssn,
         paycheck_dd = 'Y' AS has_direct_deposit, estimated_income, fico,
         {_sql_date('registration_date')} AS registration_date
  FROM bank_customer),
stg_accounts AS (SELECT custkey, acctkey, products, {_sql_account_columns()} FROM bank_account),
stg_credit_card_payments AS ({_sql_payments('credit_card_payment', 'cc_number')}),
stg_mortgage_payments AS ({_sql_payments('mortgage_payment', 'mortgage_id')}),
stg_auto_loan_payments AS ({_sql_payments('auto_loan_payment', 'auto_loan_id')}),
stg_customer_profiles AS (
  SELECT profilekey, custkey, career, professional_status, risk_appetite, customer_segment FROM customer_profile),
stg_product_profiles AS (SELECT {', '.join(PRODUCT_PROFILE_COLUMNS)} FROM product_profile),
stg_employees AS (
  SELECT employee_id, first_name, last_name, title, manger_id AS manager_id, {_sql_date('start_date')} AS start_date,
         street, city, state, postcode, country, phone, {_sql_date('dob')} AS date_of_birth
  FROM employee),
stg_state_census AS (
  SELECT abbreviation, name AS state_name, region, division,
         {_sql_whole('popestimate2019')} AS population_2019,
         {_sql_whole('popest18plus2019')} AS population_18plus_2019,
         {_sql_decimal('pcnt_popest18plus')} AS pct_population_18plus
  FROM state_census WHERE CAST(trim(sumlev) AS INTEGER) = 40)
"""

# Reference SQL of each bronze model.
BRONZE_MODEL_SQL = {name: f"WITH {BRONZE_SQL} SELECT * FROM {name}" for name in BRONZE_MODELS}
