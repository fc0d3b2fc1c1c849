"""The model graph over one folder of raw tables.

``BankModels`` builds each bronze, gold and silver model lazily from the raw
tables and keeps the DataFrame, so a report that needs several models shares
one plan for each of them.  But for the small state census, nothing here runs
a job: every attribute is a lazy DataFrame until an action or a write.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import DEFAULT_AS_OF
from ..operators import bronze, gold, retention
from ..session import stored
from ..sources.raw import Sources


class BankModels:
    """Lazy bronze and gold models over the raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, raw: Sources | None = None):
        self.spark = spark
        self.root = root
        self.raw = raw or Sources(spark, root)
        self.as_of = as_of

    # bronze
    @cached_property
    def stg_customers(self) -> DataFrame:
        return bronze.stg_customers(self.raw.bank_customer)

    @cached_property
    def stg_accounts(self) -> DataFrame:
        return bronze.stg_accounts(self.raw.bank_account)

    @cached_property
    def stg_credit_card_payments(self) -> DataFrame:
        return bronze.stg_credit_card_payments(self.raw.credit_card_payment)

    @cached_property
    def stg_mortgage_payments(self) -> DataFrame:
        return bronze.stg_mortgage_payments(self.raw.mortgage_payment)

    @cached_property
    def stg_auto_loan_payments(self) -> DataFrame:
        return bronze.stg_auto_loan_payments(self.raw.auto_loan_payment)

    @cached_property
    def stg_customer_profiles(self) -> DataFrame:
        return bronze.stg_customer_profiles(self.raw.customer_profile)

    @cached_property
    def stg_product_profiles(self) -> DataFrame:
        return bronze.stg_product_profiles(self.raw.product_profile)

    @cached_property
    def stg_employees(self) -> DataFrame:
        return bronze.stg_employees(self.raw.employee)

    @cached_property
    def stg_state_census(self) -> DataFrame:
        # Stored, so that a level that is not a number fails every model that
        # reads the census: filters of a join would skip such rows unread.
        return stored(bronze.stg_state_census(self.raw.state_census), "stg_state_census")

    @cached_property
    def bronze_crm_interactions(self) -> DataFrame:
        return bronze.bronze_crm_interactions(self.raw.crm_interactions)

    @cached_property
    def bronze_crm_digital_activity(self) -> DataFrame:
        return bronze.bronze_crm_digital_activity(self.raw.crm_digital_activity)

    @property
    def payments(self) -> dict[str, DataFrame]:
        """Cleaned payment feeds by product type."""
        return {
            "credit_card": self.stg_credit_card_payments,
            "mortgage": self.stg_mortgage_payments,
            "auto_loan": self.stg_auto_loan_payments,
        }

    # gold
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.stg_customers, self.stg_customer_profiles, self.stg_state_census)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return gold.fct_payments(self.stg_accounts, self.payments)

    @cached_property
    def rpt_customer_risk(self) -> DataFrame:
        summary = gold.owned_payment_summary(self.stg_accounts, self.payments)
        return gold.rpt_customer_risk(self.dim_customers, self.stg_accounts, summary)

    def owned_payments(self, *account_columns: str) -> DataFrame:
        """Owned payments with extra account columns (acctkey, closed_date, ...)."""
        return gold.owned_payments(self.stg_accounts, self.payments, account_columns)

    # CRM-driven models
    @cached_property
    def slv_customer_360(self) -> DataFrame:
        return retention.customer_360(
            self.dim_customers, self.bronze_crm_interactions, self.bronze_crm_digital_activity, self.as_of
        )

    @cached_property
    def dp_customer_retention_risk(self) -> DataFrame:
        return retention.retention_risk(self.slv_customer_360, self.rpt_customer_risk)
