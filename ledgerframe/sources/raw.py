"""Declared schemas of the raw source tables and the scan that reads them.

Raw tables are read with these schemas rather than inferred ones, so a
changed source fails loudly at the scan instead of deep inside a model.
Dates and flags in core banking are text; money is ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, DBL, TS, DT = (
    T.StringType(),
    T.DecimalType(18, 2),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _payment_schema(id_col: str) -> T.StructType:
    return _schema(
        (id_col, S),
        ("payment_date", S),
        ("payment_amount", D),
        ("payment_due_date", S),
        ("delinquent_payment", S),
        ("balance", D),
        ("loaded_at", TS),
    )


def _account_schema() -> T.StructType:
    fields = [("custkey", S), ("acctkey", S), ("products", S)]
    for prefix, id_col in (("cc", "cc_number"), ("mortgage", "mortgage_id"), ("auto_loan", "auto_loan_id")):
        fields += [
            (id_col, S),
            (f"{prefix}_open_date", S),
            (f"{prefix}_closed_date", S),
            (f"{prefix}_balance", D),
            (f"{prefix}_status", S),
            (f"{prefix}_default", S),
        ]
    return _schema(*fields)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "bank_customer": _schema(
        ("custkey", S), ("first_name", S), ("last_name", S), ("street", S), ("city", S), ("state", S),
        ("postcode", S), ("country", S), ("phone", S), ("dob", S), ("gender", S), ("married", S),
        ("ssn", S), ("paycheck_dd", S), ("estimated_income", D), ("fico", I), ("registration_date", S),
    ),
    "bank_account": _account_schema(),
    "credit_card_payment": _payment_schema("cc_number"),
    "mortgage_payment": _payment_schema("mortgage_id"),
    "auto_loan_payment": _payment_schema("auto_loan_id"),
    "customer_profile": _schema(
        ("profilekey", S), ("custkey", S), ("career", S), ("professional_status", S),
        ("risk_appetite", S), ("customer_segment", S),
    ),
    "product_profile": _schema(
        ("profilekey", S), ("custkey", S), ("cc_type", S), ("cc_rate", DBL), ("mortgage_officer", S),
        ("mortgage_duration", I), ("mortgage_residence_type", S), ("mortgage_purchase_price", D),
        ("mortgage_rate", DBL), ("auto_loan_officer", S), ("auto_loan_duration", I), ("vehicle_type", S),
        ("auto_purchase_price", D), ("auto_loan_rate", DBL),
    ),
    "employee": _schema(
        ("employee_id", S), ("first_name", S), ("last_name", S), ("title", S), ("manger_id", S),
        ("start_date", S), ("street", S), ("city", S), ("state", S), ("postcode", S), ("country", S),
        ("phone", S), ("dob", S),
    ),
    "state_census": _schema(
        ("sumlev", S), ("region", S), ("division", S), ("abbreviation", S), ("name", S),
        ("popestimate2019", S), ("popest18plus2019", S), ("pcnt_popest18plus", S),
    ),
    "crm_interactions": _schema(
        ("interaction_id", L), ("custkey", S), ("interaction_date", DT), ("interaction_type", S),
        ("channel", S), ("notes", S), ("created_at", TS),
    ),
    "crm_digital_activity": _schema(("custkey", S), ("activity_month", DT), ("logins", I)),
}

CORE_TABLES = (
    "bank_customer", "bank_account", "credit_card_payment", "mortgage_payment", "auto_loan_payment",
    "customer_profile", "product_profile", "employee", "state_census",
)
CRM_TABLES = ("crm_interactions", "crm_digital_activity")

# Payment feed table and its id column per product type.
PAYMENT_FEEDS = {
    "credit_card": ("credit_card_payment", "cc_number"),
    "mortgage": ("mortgage_payment", "mortgage_id"),
    "auto_loan": ("auto_loan_payment", "auto_loan_id"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw source table under ``root`` with its declared schema.

    A declared column that the files lack fails the read; Parquet alone would
    fill it with NULLs."""
    path = table_path(root, name)
    missing = set(RAW_SCHEMAS[name].fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


# Files one micro-batch takes from a landing folder at most: a backlog is
# worked off in bounded batches instead of one batch holding everything.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def stream_path(root: str, name: str) -> str:
    """The path a file stream reads a raw table from.

    A stream source needs a folder or a glob; ``{name.parquet}`` is a glob
    that matches the table whether it is stored as one file or as a folder.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_source_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files arriving under ``path`` as raw table ``name``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds how many
    one micro-batch takes, so a backlog is worked off in steady batches.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class Sources:
    """Lazy access to the raw tables stored as ``<root>/<name>.parquet``.

    A table is scanned only when a model asks for it; the scans are plain
    DataFrames, so Catalyst prunes columns and pushes filters into them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self[name]
        raise AttributeError(name)
