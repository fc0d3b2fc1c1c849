"""Analytic reports over the bronze and gold models.

Every report aggregates before it joins wherever the result allows it:
payments are reduced to one row per product id (or per customer and
product) before they meet accounts or profiles, so the large side is
combined map-side and only small partial results cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_AS_OF, month_start, norm_type, safe_ratio, zero_fill
from .gold import account_products, tag_payments


def product_owners(accounts: DataFrame) -> DataFrame:
    """Distinct (product_type, product_id, custkey) of account products."""
    return account_products(accounts).select("product_type", "product_id", "custkey").distinct()


def monthly_payment_summary(fact: DataFrame) -> DataFrame:
    """Payments, amount, delinquent payments and customers per product and month."""
    return fact.groupBy("product_type", month_start("payment_date").alias("payment_month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_amount").alias("total_amount"),
        F.count_if(F.col("is_delinquent")).alias("delinquent"),
        F.count_distinct("custkey").alias("distinct_customers"),
    )


def approx_distinct_payers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paying customers per payment month, and exact payments.

    The estimate is a HyperLogLog++ sketch (relative standard deviation
    ``rsd``), merged map-side: each task ships one fixed-size sketch per
    month instead of its customer keys, so the cost does not grow with the
    number of distinct customers.  Undated payments are left out.
    """
    dated = fact.where(F.col("payment_date").isNotNull())
    return dated.groupBy(month_start("payment_date").alias("payment_month")).agg(
        F.approx_count_distinct("custkey", rsd).cast("double").alias("approx_payers"),
        F.count(F.lit(1)).alias("payments"),
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_payment_amount_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per product.

    ``percentile_approx`` keeps a mergeable quantile summary per task whose
    rank error is at most 1/``accuracy`` of the rows, so the three values
    come from one pass with no sort of the amounts.
    """
    amounts = fact.where(F.col("payment_amount").isNotNull())
    q = F.percentile_approx(F.col("payment_amount").cast("double"), list(QUANTILES), accuracy)
    return amounts.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("payments"), q.alias("_q")
    ).select(
        "product_type", "payments",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def payments_by_arrival_lag(payments: dict[str, DataFrame]) -> DataFrame:
    """Dated payments per product and arrival lag in days (arrival day minus
    payment date), with the lag's share of the product's payments and the
    running share up to it.

    This sizes how far back a daily high-water-mark load must look to catch
    late rows.  All feed rows count, owned or not: lag is a property of the
    feed.  Rows are reduced to one per (product, lag) first, so the running
    share is a window over a table bounded by the calendar.
    """
    dated = tag_payments(payments).where(F.col("payment_date").isNotNull() & F.col("loaded_at").isNotNull())
    lag = F.datediff(F.to_date("loaded_at"), F.col("payment_date"))
    per_lag = dated.groupBy("product_type", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("payments"))
    product = Window.partitionBy("product_type")
    running = product.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("payments").over(product)
    return per_lag.select(
        "product_type", "lag_days", "payments",
        (F.col("payments") / total).alias("share"),
        (F.sum("payments").over(running) / total).alias("cumulative_share"),
    )


def _delinquency_rollup(risk: DataFrame, keys: list[str], with_balance: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_payments").alias("total_payments"),
        F.sum("delinquent_payments").alias("delinquent_payments"),
    ]
    if with_balance:
        total = F.col("cc_balance") + F.col("mortgage_balance") + F.col("auto_loan_balance")
        aggs.append(F.sum(total).cast("decimal(38,2)").alias("total_balance"))
    out = risk.groupBy(*keys).agg(*aggs)
    cols = [*keys, "customers", "total_payments", "delinquent_payments",
            safe_ratio("delinquent_payments", "total_payments").alias("delinquency_rate")]
    if with_balance:
        cols.append("total_balance")
    return out.select(*cols)


def delinquency_by_segment(risk: DataFrame) -> DataFrame:
    """Delinquency per customer segment and risk appetite."""
    return _delinquency_rollup(risk, ["customer_segment", "risk_appetite"], with_balance=False)


def delinquency_by_state(risk: DataFrame) -> DataFrame:
    """Delinquency and balances per census region and state."""
    return _delinquency_rollup(risk, ["region", "state"], with_balance=True)


def balance_rollup_region_division_state(dim: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers and total balance at state, division, region and grand-total level.

    Each dimension row carries its customer's total balance once; the four
    levels come from one ROLLUP, and ``grouping_id`` tells a rolled-up NULL
    from a NULL value in the data.
    """
    from .gold import product_balances

    balances = product_balances(accounts).select(
        "custkey", (F.col("cc_balance") + F.col("mortgage_balance") + F.col("auto_loan_balance")).alias("_total")
    )
    rows = dim.select("custkey", "region", "division", "state").join(balances, "custkey", "left")
    rows = rows.withColumn("_total", zero_fill("_total"))
    out = rows.rollup("region", "division", "state").agg(
        F.grouping_id().alias("_gid"),
        F.count_distinct("custkey").alias("customers"),
        F.sum("_total").cast("decimal(38,2)").alias("total_balance"),
    )
    level = (
        F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "division")
        .when(F.col("_gid") == 3, "region").otherwise("total")
    )
    return out.select(level.alias("level"), "region", "division", "state", "customers", "total_balance")


def payment_lateness_by_product(fact: DataFrame) -> DataFrame:
    """Days between due date and payment date per product."""
    dated = fact.where(F.col("payment_date").isNotNull() & F.col("payment_due_date").isNotNull())
    late = F.datediff("payment_date", "payment_due_date")
    return dated.withColumn("_late", late).groupBy("product_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg("_late").cast("double").alias("avg_days_late"),
        F.max("_late").cast("int").alias("max_days_late"),
        F.count_if(F.col("_late") > 30).alias("over_30_days"),
        F.count_if(F.col("is_delinquent") & (F.col("_late") <= 0)).alias("flagged_not_late"),
    )


def account_status_summary(accounts: DataFrame) -> DataFrame:
    """Accounts and balances per product, status text and default flag."""
    return account_products(accounts, with_dates=True).groupBy("product_type", "status", "is_defaulted").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(zero_fill("balance")).alias("total_balance"),
    )


def fico_band(c) -> F.Column:
    """Lower bound of the 50-point credit-score band; 850 joins the 800 band, no score has none."""
    fico = F.col(c) if isinstance(c, str) else c
    return F.when(fico.isNotNull(), F.least(F.floor(fico / 50) * 50, F.lit(800))).cast("int")


def default_rate_by_fico_band(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of product accounts in default per customer credit-score band."""
    products = account_products(accounts, with_dates=True).select("custkey", "product_type", "is_defaulted")
    joined = products.join(customers.select("custkey", "fico"), "custkey", "inner")
    out = joined.groupBy("product_type", fico_band("fico").alias("fico_band")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("is_defaulted")).alias("defaulted"),
    )
    return out.withColumn("default_rate", safe_ratio("defaulted", "accounts"))


def officer_roles(profiles: DataFrame) -> DataFrame:
    """One row per product profile and loan role with a named officer:
    role, officer_id, custkey, purchase_price and rate."""
    mortgage = profiles.select(
        F.lit("mortgage").alias("role"), F.col("mortgage_officer").alias("officer_id"), "custkey",
        F.col("mortgage_purchase_price").alias("purchase_price"), F.col("mortgage_rate").alias("rate"),
    )
    auto = profiles.select(
        F.lit("auto_loan").alias("role"), F.col("auto_loan_officer").alias("officer_id"), "custkey",
        F.col("auto_purchase_price").alias("purchase_price"), F.col("auto_loan_rate").alias("rate"),
    )
    return mortgage.unionByName(auto).where(F.col("officer_id").isNotNull())


def employee_names(employees: DataFrame) -> DataFrame:
    """employee_id and 'first last' (NULL if either part is NULL)."""
    return employees.select(
        "employee_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name")
    )


def loan_officer_names(profiles: DataFrame, employees: DataFrame) -> DataFrame:
    """Each product profile's mortgage and auto-loan officer ids with names."""
    names = employee_names(employees)
    m = names.select(F.col("employee_id").alias("mortgage_officer"), F.col("full_name").alias("mortgage_officer_name"))
    a = names.select(F.col("employee_id").alias("auto_loan_officer"), F.col("full_name").alias("auto_loan_officer_name"))
    out = profiles.select("profilekey", "custkey", "mortgage_officer", "auto_loan_officer")
    out = out.join(m, "mortgage_officer", "left").join(a, "auto_loan_officer", "left")
    return out.select(
        "profilekey", "custkey", "mortgage_officer", "mortgage_officer_name", "auto_loan_officer",
        "auto_loan_officer_name",
    )


def officer_portfolio(profiles: DataFrame, employees: DataFrame) -> DataFrame:
    """Loans, purchase value and mean rate per officer and role.

    Profiles are aggregated per officer first (busy officers are combined
    map-side), and only then joined to the employee names.
    """
    per_officer = officer_roles(profiles).groupBy("role", "officer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("purchase_price").alias("total_purchase_price"),
        F.avg("rate").alias("avg_rate"),
    )
    names = employee_names(employees).withColumnRenamed("employee_id", "officer_id")
    out = per_officer.join(names, "officer_id", "left")
    return out.select(
        "role", "officer_id", F.col("full_name").alias("officer_name"), "loans", "total_purchase_price", "avg_rate"
    )


def officer_delinquency(fact: DataFrame, profiles: DataFrame) -> DataFrame:
    """Payment delinquency of the loans attributed to each loan officer.

    Payments are counted per customer and product first; each officer role of
    a profile with that customer then adds those counts.
    """
    per_customer = (
        fact.where(F.col("product_type").isin("mortgage", "auto_loan"))
        .groupBy("custkey", F.col("product_type").alias("role"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("payment_date").alias("n_dated"),
            F.count_if(F.col("is_delinquent")).alias("n_delinquent"),
        )
    )
    roles = officer_roles(profiles).select("role", "officer_id", "custkey")
    out = roles.join(per_customer, ["custkey", "role"], "inner").groupBy("role", "officer_id").agg(
        F.sum("n").alias("payments"),
        F.sum("n_dated").alias("dated_payments"),
        F.sum("n_delinquent").alias("delinquent"),
    )
    return out.withColumn("delinquency_rate", safe_ratio("delinquent", "dated_payments"))


def latest_payment_per_id(payments: dict[str, DataFrame]) -> DataFrame:
    """Per (product_type, product_id): the dated payment with the greatest
    payment_date, then greatest due date (NULL last), then least balance.

    The pick is a ``max`` over a struct, so it is a partial aggregate with no
    sort and no window.
    """
    dated = tag_payments(payments).where(F.col("payment_date").isNotNull())
    best = F.max(F.struct(
        F.col("payment_date").alias("d"), F.col("payment_due_date").alias("due"),
        (-F.col("balance")).alias("neg_balance"), F.col("balance").alias("balance"),
    ))
    return dated.groupBy("product_type", "product_id").agg(best.alias("_best")).select(
        "product_type", "product_id",
        F.col("_best.d").alias("last_payment_date"), F.col("_best.balance").alias("last_payment_balance"),
    )


def balance_reconciliation(accounts: DataFrame, payments: dict[str, DataFrame]) -> DataFrame:
    """Each account product's recorded balance against its latest payment's running balance.

    The latest payment of an account product is that of its id: every owned
    payment of the id belongs to the account's customer, so payments are
    reduced per id without touching accounts, then joined once.
    """
    latest = latest_payment_per_id(payments)
    acc = account_products(accounts).select("acctkey", "product_type", "product_id", F.col("balance").alias("account_balance"))
    out = acc.join(latest, ["product_type", "product_id"], "left")
    return out.select(
        "acctkey", "product_type", "product_id", "account_balance", "last_payment_date", "last_payment_balance",
        (F.col("account_balance") - F.col("last_payment_balance")).alias("difference"),
    )


def customer_balance_history(payments: dict[str, DataFrame], accounts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month-end outstanding balance per customer, from the running balances
    its payments carry.

    A product id's balance at a month end is the balance of its last payment
    in that month (latest payment date, then latest due date, NULL last,
    then least balance, the rule of ``latest_payment_per_id``); payments
    without a balance tell none.  A month without a payment keeps the previous
    month's balance, up to the month of ``as_of``, or the month in which the
    customer's account closed the product if that is earlier.  A customer's
    month-end balance is the sum over the ids it owns that have a balance
    that month; a joint id counts in full for every owner, and an id on two
    accounts of one customer counts once.

    Payments are reduced to one row per (id, month) before any window, so a
    window partition holds at most one row per calendar month even for an id
    with a large share of all payments.  The months without a payment are
    generated from each row's gap to the next month with one (``lead``), so
    no calendar is joined back.  Only the reduced rows meet the owners.
    """
    dated = tag_payments(payments).where(F.col("payment_date").isNotNull() & F.col("balance").isNotNull())
    last_in_month = F.max(F.struct(
        F.col("payment_date").alias("d"), F.col("payment_due_date").alias("due"),
        (-F.col("balance")).alias("neg_balance"), F.col("balance").alias("balance"),
    ))
    per_month = dated.groupBy("product_type", "product_id", month_start("payment_date").alias("month")).agg(
        last_in_month.alias("_last")
    ).select("product_type", "product_id", "month", F.col("_last.balance").alias("balance"))
    by_id = Window.partitionBy("product_type", "product_id").orderBy("month")
    spans = per_month.withColumn("_next", F.add_months(F.lead("month").over(by_id), -1))
    # an id stays open while any of the customer's accounts holds it open
    last_open = F.max(F.coalesce("closed_date", F.lit(as_of)))
    owners = account_products(accounts, with_dates=True).groupBy("product_type", "product_id", "custkey").agg(
        month_start(F.least(last_open, F.lit(as_of))).alias("_last"))
    owned = spans.join(owners, ["product_type", "product_id"], "inner")
    until = F.coalesce("_next", F.greatest("month", "_last"))
    filled = owned.select(
        "custkey", "balance", F.col("month").alias("_paid"),
        F.explode(F.sequence(F.col("month"), until, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return filled.groupBy("custkey", F.last_day("month").alias("month_end")).agg(
        F.sum("balance").alias("outstanding_balance"),
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("month") > F.col("_paid")).alias("carried_forward_products"),
    )


def customer_product_mix(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers and accounts per combination of held products."""
    per_customer = accounts.groupBy("custkey").agg(
        F.max(F.col("cc_number").isNotNull()).alias("has_credit_card"),
        F.max(F.col("mortgage_id").isNotNull()).alias("has_mortgage"),
        F.max(F.col("auto_loan_id").isNotNull()).alias("has_auto_loan"),
        F.count(F.lit(1)).alias("n_accounts"),
    )
    rows = customers.select("custkey").join(per_customer, "custkey", "left")
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_credit_card", "has_mortgage", "has_auto_loan")]
    return rows.select(*flags, zero_fill("n_accounts").alias("n_accounts")).groupBy(
        "has_credit_card", "has_mortgage", "has_auto_loan"
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("n_accounts").cast("bigint").alias("accounts"))


def registration_cohort_delinquency(risk: DataFrame, customers: DataFrame) -> DataFrame:
    """Delinquency and mean balance by registration year."""
    reg = customers.select("custkey", F.year("registration_date").alias("registration_year"))
    total = F.col("cc_balance") + F.col("mortgage_balance") + F.col("auto_loan_balance")
    out = risk.join(reg, "custkey", "left").groupBy("registration_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_payments").alias("total_payments"),
        F.sum("delinquent_payments").alias("delinquent_payments"),
        F.avg(total.cast("double")).alias("avg_total_balance"),
    )
    return out.select(
        "registration_year", "customers", "total_payments", "delinquent_payments",
        safe_ratio("delinquent_payments", "total_payments").alias("delinquency_rate"), "avg_total_balance",
    )


def census_penetration(census: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers per 100,000 adult residents for each state-level census row."""
    per_state = customers.groupBy(F.col("state").alias("abbreviation")).agg(
        F.count_distinct("custkey").alias("customers")
    )
    out = census.select("abbreviation", "state_name", "population_18plus_2019").join(
        per_state, "abbreviation", "left"
    )
    pop = F.col("population_18plus_2019")
    return out.select(
        "abbreviation", "state_name", "population_18plus_2019",
        zero_fill("customers").alias("customers"),
        F.when(pop != 0, zero_fill("customers") * F.lit(100000.0) / pop).alias("per_100k_adults"),
    )


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def payment_gap_months(payments: dict[str, DataFrame], accounts: DataFrame) -> DataFrame:
    """Months without a payment between each product id's first and last payment.

    Computed per product id from the feeds, then attached to each distinct
    owning customer (an id's fact rows are its payments, once per owner).
    """
    dated = tag_payments(payments).where(F.col("payment_date").isNotNull())
    per_id = dated.groupBy("product_type", "product_id").agg(
        F.min(month_start("payment_date")).alias("first_month"),
        F.max(month_start("payment_date")).alias("last_month"),
        F.count_distinct(month_start("payment_date")).alias("months_with_payment"),
    )
    out = per_id.join(product_owners(accounts), ["product_type", "product_id"], "inner")
    span = _month_index("last_month") - _month_index("first_month") + 1
    return out.select(
        "product_type", "product_id", "custkey", "first_month", "last_month", "months_with_payment",
        (span - F.col("months_with_payment")).cast("bigint").alias("missing_months"),
    )


def delinquency_streaks(payments: dict[str, DataFrame], accounts: DataFrame) -> DataFrame:
    """Longest run of consecutive delinquent payment steps per product id.

    A step is one (payment_date, due date) of an id.  Steps are numbered by a
    window per id; a running count of non-delinquent steps labels each run of
    delinquent ones, and the longest run is a plain aggregate.  A window
    partition holds one id's steps, bounded by the days of its history.
    """
    dated = tag_payments(payments).where(F.col("payment_date").isNotNull())
    key = ["product_type", "product_id"]
    steps = dated.groupBy(*key, "payment_date", "payment_due_date").agg(
        F.max(F.coalesce(F.col("is_delinquent"), F.lit(False))).alias("bad")
    )
    w = Window.partitionBy(*key).orderBy(F.col("payment_date"), F.col("payment_due_date").asc_nulls_last())
    steps = steps.withColumn("_run", F.sum(F.when(~F.col("bad"), 1).otherwise(0)).over(w))
    runs = steps.groupBy(*key, "_run").agg(
        F.count(F.lit(1)).alias("_steps"), F.count_if(F.col("bad")).alias("_bad")
    )
    per_id = runs.groupBy(*key).agg(
        F.sum("_steps").cast("bigint").alias("steps"),
        F.sum("_bad").cast("bigint").alias("delinquent_steps"),
        F.max("_bad").cast("bigint").alias("longest_streak"),
    )
    out = per_id.join(product_owners(accounts), key, "inner")
    return out.select("product_type", "product_id", "custkey", "steps", "delinquent_steps", "longest_streak")


def first_payment_delinquent(payments: dict[str, DataFrame], accounts: DataFrame) -> DataFrame:
    """Share of product ids whose first dated payment was delinquent."""
    dated = tag_payments(payments).where(F.col("payment_date").isNotNull())
    first = F.min(F.struct(
        F.col("payment_date").alias("d"), F.when(F.col("is_delinquent"), 0).otherwise(1).alias("ok")
    ))
    per_id = dated.groupBy("product_type", "product_id").agg(first.alias("_first")).select(
        "product_type", "product_id", (F.col("_first.ok") == 0).alias("bad_first")
    )
    out = per_id.join(product_owners(accounts), ["product_type", "product_id"], "inner")
    out = out.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("products"), F.count_if(F.col("bad_first")).alias("first_delinquent")
    )
    return out.withColumn("share", safe_ratio("first_delinquent", "products"))


def distinct_interactions(interactions: DataFrame) -> DataFrame:
    """One row per interaction_id (repeated deliveries are identical copies)."""
    return interactions.select(
        "interaction_id", "custkey", "interaction_date", "channel", "interaction_type"
    ).dropDuplicates(["interaction_id"])


def top_interaction_customers(interactions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customer keys with the most distinct contacts."""
    per_key = distinct_interactions(interactions).groupBy("custkey").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_if(norm_type("interaction_type") == "complaint").alias("complaints"),
    )
    top = per_key.orderBy(F.desc("interactions"), F.asc("custkey")).limit(n)
    w = Window.orderBy(F.desc("interactions"), F.asc("custkey"))
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "custkey", "interactions", "complaints")


def login_monthly_trend(activity: DataFrame) -> DataFrame:
    """Active and reporting customers and total logins per activity month."""
    rows = activity.select("custkey", "activity_month", "logins").distinct()
    return rows.groupBy("activity_month").agg(
        F.count_distinct(F.when(F.col("logins") > 0, F.col("custkey"))).alias("active_customers"),
        F.count_distinct(F.when(F.col("logins").isNotNull(), F.col("custkey"))).alias("reporting_customers"),
        F.sum(zero_fill("logins")).cast("bigint").alias("total_logins"),
    )




# Reference SQL of the reports (DuckDB, over the raw tables), built on the
# bronze and gold common table expressions.
def _with(body: str) -> str:
    from .bronze import BRONZE_SQL
    from .gold import GOLD_SQL

    return f"""WITH {BRONZE_SQL}, {GOLD_SQL},
account_products AS (
  SELECT custkey, acctkey, 'credit_card' AS product_type, cc_number AS product_id, cc_balance AS balance,
         cc_open_date AS open_date, cc_closed_date AS closed_date, cc_status AS status, cc_is_defaulted AS is_defaulted
  FROM stg_accounts WHERE cc_number IS NOT NULL
  UNION ALL
  SELECT custkey, acctkey, 'mortgage', mortgage_id, mortgage_balance, mortgage_open_date, mortgage_closed_date,
         mortgage_status, mortgage_is_defaulted FROM stg_accounts WHERE mortgage_id IS NOT NULL
  UNION ALL
  SELECT custkey, acctkey, 'auto_loan', auto_loan_id, auto_loan_balance, auto_loan_open_date, auto_loan_closed_date,
         auto_loan_status, auto_loan_is_defaulted FROM stg_accounts WHERE auto_loan_id IS NOT NULL),
officer_roles AS (
  SELECT 'mortgage' AS role, mortgage_officer AS officer_id, custkey, mortgage_purchase_price AS purchase_price,
         mortgage_rate AS rate FROM stg_product_profiles WHERE mortgage_officer IS NOT NULL
  UNION ALL
  SELECT 'auto_loan', auto_loan_officer, custkey, auto_purchase_price, auto_loan_rate
  FROM stg_product_profiles WHERE auto_loan_officer IS NOT NULL)
{body}"""


MONTHLY_PAYMENT_SUMMARY_SQL = _with("""
SELECT product_type, date_trunc('month', payment_date)::DATE AS payment_month, count(*) AS payments,
       sum(payment_amount) AS total_amount, count(*) FILTER (WHERE is_delinquent) AS delinquent,
       count(DISTINCT custkey) AS distinct_customers
FROM fct_payments GROUP BY ALL""")

PAYMENT_LATENESS_BY_PRODUCT_SQL = _with("""
, late AS (SELECT product_type, is_delinquent, payment_date - payment_due_date AS d FROM fct_payments
          WHERE payment_date IS NOT NULL AND payment_due_date IS NOT NULL)
SELECT product_type, count(*) AS payments, avg(d)::DOUBLE AS avg_days_late, max(d)::INTEGER AS max_days_late,
       count(*) FILTER (WHERE d > 30) AS over_30_days, count(*) FILTER (WHERE is_delinquent AND d <= 0) AS flagged_not_late
FROM late GROUP BY product_type""")

PAYMENTS_BY_ARRIVAL_LAG_SQL = _with("""
, feeds AS (
  SELECT 'credit_card' AS product_type, payment_date, loaded_at FROM stg_credit_card_payments
  UNION ALL SELECT 'mortgage', payment_date, loaded_at FROM stg_mortgage_payments
  UNION ALL SELECT 'auto_loan', payment_date, loaded_at FROM stg_auto_loan_payments),
per_lag AS (
  SELECT product_type, (CAST(loaded_at AS DATE) - payment_date)::INTEGER AS lag_days, count(*) AS payments
  FROM feeds WHERE payment_date IS NOT NULL AND loaded_at IS NOT NULL GROUP BY 1, 2)
SELECT product_type, lag_days, payments,
       payments / sum(payments) OVER (PARTITION BY product_type) AS share,
       sum(payments) OVER (PARTITION BY product_type ORDER BY lag_days ROWS UNBOUNDED PRECEDING)
         / sum(payments) OVER (PARTITION BY product_type) AS cumulative_share
FROM per_lag""")

ACCOUNT_STATUS_SUMMARY_SQL = _with("""
SELECT product_type, status, is_defaulted, count(*) AS accounts, sum(coalesce(balance, 0)) AS total_balance
FROM account_products GROUP BY ALL""")

DEFAULT_RATE_BY_FICO_BAND_SQL = _with("""
SELECT a.product_type,
       CASE WHEN c.fico IS NOT NULL THEN least(floor(c.fico / 50) * 50, 800) END::INTEGER AS fico_band, count(*) AS accounts,
       count(*) FILTER (WHERE a.is_defaulted) AS defaulted,
       (count(*) FILTER (WHERE a.is_defaulted))::DOUBLE / count(*) AS default_rate
FROM account_products a JOIN stg_customers c ON a.custkey = c.custkey GROUP BY ALL""")

LOAN_OFFICER_NAMES_SQL = _with("""
SELECT p.profilekey, p.custkey, p.mortgage_officer, m.first_name || ' ' || m.last_name AS mortgage_officer_name,
       p.auto_loan_officer, a.first_name || ' ' || a.last_name AS auto_loan_officer_name
FROM stg_product_profiles p
LEFT JOIN stg_employees m ON p.mortgage_officer = m.employee_id
LEFT JOIN stg_employees a ON p.auto_loan_officer = a.employee_id""")

OFFICER_PORTFOLIO_SQL = _with("""
SELECT r.role, r.officer_id, any_value(e.first_name || ' ' || e.last_name) AS officer_name, count(*) AS loans,
       sum(r.purchase_price) AS total_purchase_price, avg(r.rate) AS avg_rate
FROM officer_roles r LEFT JOIN stg_employees e ON r.officer_id = e.employee_id GROUP BY r.role, r.officer_id""")

OFFICER_DELINQUENCY_SQL = _with("""
SELECT r.role, r.officer_id, count(*) AS payments, count(f.payment_date) AS dated_payments,
       count(*) FILTER (WHERE f.is_delinquent) AS delinquent,
       (count(*) FILTER (WHERE f.is_delinquent))::DOUBLE / nullif(count(f.payment_date), 0) AS delinquency_rate
FROM officer_roles r JOIN fct_payments f ON f.custkey = r.custkey AND f.product_type = r.role
GROUP BY r.role, r.officer_id""")

BALANCE_RECONCILIATION_SQL = _with("""
, ranked AS (
  SELECT custkey, product_type, product_id, payment_date, balance,
         row_number() OVER (PARTITION BY custkey, product_type, product_id
                            ORDER BY payment_date DESC, payment_due_date DESC NULLS LAST, balance ASC) AS rn
  FROM fct_payments WHERE payment_date IS NOT NULL)
SELECT a.acctkey, a.product_type, a.product_id, a.balance AS account_balance, r.payment_date AS last_payment_date,
       r.balance AS last_payment_balance, a.balance - r.balance AS difference
FROM account_products a LEFT JOIN ranked r
  ON r.rn = 1 AND r.custkey = a.custkey AND r.product_type = a.product_type AND r.product_id = a.product_id
""")

CUSTOMER_PRODUCT_MIX_SQL = _with("""
, per AS (
  SELECT c.custkey, coalesce(bool_or(a.cc_number IS NOT NULL), false) AS has_credit_card,
         coalesce(bool_or(a.mortgage_id IS NOT NULL), false) AS has_mortgage,
         coalesce(bool_or(a.auto_loan_id IS NOT NULL), false) AS has_auto_loan, count(a.acctkey) AS n
  FROM bank_customer c LEFT JOIN bank_account a ON a.custkey = c.custkey GROUP BY c.custkey)
SELECT has_credit_card, has_mortgage, has_auto_loan, count(*) AS customers, sum(n)::BIGINT AS accounts
FROM per GROUP BY ALL""")

CENSUS_PENETRATION_SQL = _with("""
SELECT s.abbreviation, s.state_name, s.population_18plus_2019, count(DISTINCT c.custkey) AS customers,
       count(DISTINCT c.custkey) * 100000.0 / nullif(s.population_18plus_2019, 0) AS per_100k_adults
FROM stg_state_census s LEFT JOIN bank_customer c ON c.state = s.abbreviation
GROUP BY s.abbreviation, s.state_name, s.population_18plus_2019, s.region, s.division, s.population_2019,
         s.pct_population_18plus""")

PAYMENT_GAP_MONTHS_SQL = _with("""
, g AS (
  SELECT product_type, product_id, custkey, min(date_trunc('month', payment_date))::DATE AS first_month,
         max(date_trunc('month', payment_date))::DATE AS last_month,
         count(DISTINCT date_trunc('month', payment_date)) AS months_with_payment
  FROM fct_payments WHERE payment_date IS NOT NULL GROUP BY ALL)
SELECT *, ((year(last_month) * 12 + month(last_month)) - (year(first_month) * 12 + month(first_month)) + 1
           - months_with_payment)::BIGINT AS missing_months
FROM g""")

DELINQUENCY_STREAKS_SQL = _with("""
, steps AS (
  SELECT product_type, product_id, custkey, payment_date, payment_due_date,
         bool_or(coalesce(is_delinquent, false)) AS bad
  FROM fct_payments WHERE payment_date IS NOT NULL GROUP BY ALL),
runs AS (
  SELECT *, sum(CASE WHEN bad THEN 0 ELSE 1 END) OVER (
              PARTITION BY product_type, product_id, custkey
              ORDER BY payment_date, payment_due_date NULLS LAST ROWS UNBOUNDED PRECEDING) AS run
  FROM steps),
per_run AS (
  SELECT product_type, product_id, custkey, run, count(*) AS n, count(*) FILTER (WHERE bad) AS nb
  FROM runs GROUP BY ALL)
SELECT product_type, product_id, custkey, sum(n)::BIGINT AS steps, sum(nb)::BIGINT AS delinquent_steps,
       max(nb)::BIGINT AS longest_streak
FROM per_run GROUP BY ALL""")

FIRST_PAYMENT_DELINQUENT_SQL = _with("""
, firsts AS (
  SELECT product_type, product_id, custkey, min(payment_date) AS d FROM fct_payments
  WHERE payment_date IS NOT NULL GROUP BY ALL),
flags AS (
  SELECT f.product_type, f.product_id, f.custkey, bool_or(coalesce(p.is_delinquent, false)) AS bad
  FROM firsts f JOIN fct_payments p ON p.product_type = f.product_type AND p.product_id = f.product_id
   AND p.custkey = f.custkey AND p.payment_date = f.d GROUP BY ALL)
SELECT product_type, count(*) AS products, count(*) FILTER (WHERE bad) AS first_delinquent,
       (count(*) FILTER (WHERE bad))::DOUBLE / count(*) AS share
FROM flags GROUP BY product_type""")

CUSTOMER_BALANCE_HISTORY_SQL = _with("""
, ranked AS (
  SELECT custkey, product_type, product_id, date_trunc('month', payment_date)::DATE AS month, balance,
         row_number() OVER (PARTITION BY custkey, product_type, product_id, date_trunc('month', payment_date)
                            ORDER BY payment_date DESC, payment_due_date DESC NULLS LAST, balance ASC) AS rn
  FROM fct_payments WHERE payment_date IS NOT NULL AND balance IS NOT NULL),
span AS (
  SELECT r.custkey, r.product_type, r.product_id, min(r.month) AS first_month,
         greatest(max(r.month), date_trunc('month', least(
           max(coalesce(a.closed_date, DATE '2026-09-29')), DATE '2026-09-29'))::DATE) AS last_month
  FROM ranked r JOIN account_products a USING (custkey, product_type, product_id)
  GROUP BY ALL),
grid AS (
  SELECT custkey, product_type, product_id,
         unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month
  FROM span),
filled AS (
  SELECT g.custkey, g.month, r.balance IS NULL AS carried,
         last_value(r.balance IGNORE NULLS) OVER (
           PARTITION BY g.custkey, g.product_type, g.product_id ORDER BY g.month
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM grid g LEFT JOIN ranked r
    ON r.rn = 1 AND r.custkey = g.custkey AND r.product_type = g.product_type
   AND r.product_id = g.product_id AND r.month = g.month)
SELECT custkey, last_day(month) AS month_end, sum(balance) AS outstanding_balance, count(*) AS products,
       count(*) FILTER (WHERE carried) AS carried_forward_products
FROM filled GROUP BY ALL""")


TOP_INTERACTION_CUSTOMERS_SQL = """
WITH per AS (
  SELECT custkey, count(DISTINCT interaction_id) AS interactions,
         count(DISTINCT interaction_id) FILTER (WHERE lower(trim(interaction_type)) = 'complaint') AS complaints
  FROM crm_interactions GROUP BY custkey)
SELECT (row_number() OVER (ORDER BY interactions DESC, custkey))::INTEGER AS rank_no, custkey, interactions, complaints
FROM per ORDER BY rank_no LIMIT 20"""

LOGIN_MONTHLY_TREND_SQL = """
WITH d AS (SELECT DISTINCT custkey, activity_month, logins FROM crm_digital_activity)
SELECT activity_month, count(DISTINCT custkey) FILTER (WHERE logins > 0) AS active_customers,
       count(DISTINCT custkey) FILTER (WHERE logins IS NOT NULL) AS reporting_customers,
       sum(coalesce(logins, 0))::BIGINT AS total_logins
FROM d GROUP BY activity_month"""
