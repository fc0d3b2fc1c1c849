"""What held at a point in time: balances at a contact, products open at once,
and how long loans stay free of delinquency.

None of the three pairs events with each other.  Changes are added up per
customer (or segment) and day, and running sums over those days give the state at
any moment, so a customer with very many contacts or payments still has at
most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_AS_OF, PRODUCTS, as_date
from .bronze import BRONZE_SQL
from .gold import GOLD_SQL, account_products, tag_payments

PRODUCT = ["product_type", "product_id"]


def balance_at_contact(contacts: DataFrame, accounts: DataFrame, payments: dict[str, DataFrame]) -> DataFrame:
    """What each customer owed at every contact: the last balance known before
    its day of each of their products.

    Of several payments of a product on one day, the one due last counts, then
    the lower balance.  A product on several accounts of a customer counts once.
    """
    best = F.max(F.struct("payment_due_date", (-F.col("balance")).alias("owed"))).alias("last")
    known = tag_payments(payments).where("payment_date is not null and balance is not null").groupBy(
        *PRODUCT, F.col("payment_date").alias("day")).agg(best).select(*PRODUCT, "day", (-F.col("last.owed")).alias("balance"))
    before = F.lag("balance").over(Window.partitionBy(*PRODUCT).orderBy("day"))
    changes = known.select(*PRODUCT, "day", (F.col("balance") - F.coalesce(before, F.lit(0))).alias("change"),
                           before.isNull().cast("int").alias("new"))
    owners = account_products(accounts).select(*PRODUCT, "custkey").distinct()
    per_day = changes.join(owners, PRODUCT).groupBy("custkey", "day").agg(
        F.sum("change").alias("change"), F.sum("new").alias("new"), F.first("day").alias("paid"))
    once = contacts.groupBy("interaction_id").agg(F.min(F.struct("custkey", "interaction_date")).alias("c")).select(
        "interaction_id", "c.*")
    asked = once.select("custkey", F.col("interaction_date").alias("day")).distinct()
    # a contact's own day comes first, so that its payments do not count yet
    so_far = Window.partitionBy("custkey").orderBy("day", F.col("paid").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    states = asked.unionByName(per_day, allowMissingColumns=True).select(
        "custkey", F.col("day").alias("interaction_date"), "paid", F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("products"),
        F.max("paid").over(so_far).alias("last_payment_date"),
        F.sum("change").over(so_far).cast("decimal(28,2)").alias("total_balance")).where("paid is null").drop("paid")
    return once.join(states, ["custkey", "interaction_date"]).select(
        "interaction_id", "custkey", "interaction_date", "products", "last_payment_date", "total_balance")


def _steps(changes: DataFrame, keys: list[str], change: str) -> DataFrame:
    """Running totals ``level`` of ``change`` per key, one row per day on which the total moves."""
    per_day = changes.groupBy(*keys, "day").agg(F.sum(change).alias("change")).where("change != 0")
    return per_day.withColumn("level", F.sum("change").over(Window.partitionBy(*keys).orderBy("day")))


def peak_open_products(accounts: DataFrame) -> DataFrame:
    """The most products each customer had open on one day, the first such day
    and the first later day with fewer.

    A product is open from its opening date up to, but not on, its closing
    date.  One that several accounts of the customer list is open while any of
    them says so, and counts once.
    """
    spans = account_products(accounts, with_dates=True).where("open_date < closed_date or open_date is not null and closed_date is null")
    ends = F.array(F.struct(F.col("open_date").alias("day"), F.lit(1).alias("change")),
                   F.struct(F.col("closed_date").alias("day"), F.lit(-1).alias("change")))
    moves = spans.select("custkey", *PRODUCT, F.inline(ends)).where("day is not null")
    product = ["custkey", *PRODUCT]
    listed = _steps(moves, product, "change")
    before = F.lag("level", 1, 0).over(Window.partitionBy(*product).orderBy("day"))
    turned = listed.select("custkey", "day", ((F.col("level") > 0).cast("int") - (before > 0).cast("int")).alias("turn"))
    open_now = _steps(turned, ["custkey"], "turn")
    # the total moves on each of these days, so after a peak the next one has fewer
    until = F.lead("day").over(Window.partitionBy("custkey").orderBy("day"))
    first = F.struct("level", (-F.unix_date("day")).alias("early"), "day", "until")
    return open_now.withColumn("until", until).groupBy("custkey").agg(F.max(first).alias("peak")).select(
        "custkey", F.col("peak.level").alias("peak_products"), F.col("peak.day").alias("peak_from"), F.col("peak.until").alias("peak_until"))


def time_to_first_delinquency(accounts: DataFrame, profiles: DataFrame, payments: dict[str, DataFrame],
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Kaplan-Meier estimate, per customer segment and month of age, of the share
    of cards and loans without a delinquent payment so far.

    A loan is watched until its first delinquent payment, its closing or
    ``as_of``.  One that closes clean leaves the number at risk without counting
    as delinquent.  It counts once in each segment of its customer's profiles.
    """
    turned = tag_payments(payments).where("is_delinquent and payment_date is not null").groupBy(*PRODUCT).agg(
        F.min("payment_date").alias("turned"))
    segments = profiles.select("custkey", "customer_segment").distinct()
    loans = account_products(accounts, with_dates=True).where(F.col("open_date") <= as_date(as_of))
    end = F.least("turned", "closed_date", as_date(as_of))
    month = lambda c: F.year(c) * 12 + F.month(c)
    ages = loans.join(turned, PRODUCT, "left").join(segments, "custkey", "left").select(
        "customer_segment", F.greatest(month(end) - month("open_date"), F.lit(0)).alias("months_on_book"),
        F.coalesce(F.col("turned") == end, F.lit(False)).alias("late")).groupBy("customer_segment", "months_on_book").agg(
        F.count("*").alias("n"), F.count_if("late").alias("late"))
    grid = ages.groupBy("customer_segment").agg(F.max("months_on_book").alias("last")).select(
        "customer_segment", F.explode(F.sequence(F.lit(0), "last")).alias("months_on_book"))
    points = grid.join(ages.withColumnRenamed("customer_segment", "_segment").withColumnRenamed("months_on_book", "_age"), F.col(
        "customer_segment").eqNullSafe(F.col("_segment")) & (F.col("months_on_book") == F.col("_age")), "left")
    by_age = Window.partitionBy("customer_segment").orderBy("months_on_book")
    at_risk = points.select("customer_segment", "months_on_book", F.coalesce("late", F.lit(0)).alias("turned_delinquent"), F.sum(
        F.coalesce("n", F.lit(0))).over(by_age.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"))
    stayed = F.collect_list(1 - F.col("turned_delinquent") / F.col("at_risk")).over(by_age)  # one per month of age
    return at_risk.select("customer_segment", "months_on_book", "at_risk", "turned_delinquent",
                          F.aggregate(stayed, F.lit(1.0), lambda share, x: share * x).alias("share_clean"))


# Reference SQL (DuckDB), which compares the events themselves.
BALANCE_AT_CONTACT_SQL = f"""WITH {BRONZE_SQL}, {GOLD_SQL},
contacts AS (SELECT DISTINCT interaction_id, custkey, interaction_date FROM crm_interactions),
earlier AS (
  SELECT interaction_id, product_id, payment_date, balance, row_number() OVER (
    PARTITION BY interaction_id, product_type, product_id
    ORDER BY payment_date DESC, payment_due_date DESC NULLS LAST, balance) AS n
  FROM contacts c JOIN fct_payments p ON p.custkey = c.custkey AND p.payment_date < c.interaction_date
  WHERE balance IS NOT NULL)
SELECT c.*, count(e.product_id) AS products, max(e.payment_date) AS last_payment_date, sum(e.balance) AS total_balance
FROM contacts c LEFT JOIN earlier e ON e.interaction_id = c.interaction_id AND n = 1 GROUP BY ALL"""

_SPANS = " UNION ALL ".join(
    f"SELECT custkey, '{product_type}' AS product_type, {id_col} AS product_id, {p}_open_date AS open_date, "
    f"{p}_closed_date AS closed_date FROM stg_accounts WHERE {id_col} IS NOT NULL" for product_type, p, id_col in PRODUCTS)

PEAK_OPEN_PRODUCTS_SQL = f"""WITH {BRONZE_SQL},
spans AS (SELECT * FROM ({_SPANS}) WHERE open_date < coalesce(closed_date, DATE '9999-12-31')),
days AS (SELECT custkey, open_date AS day FROM spans UNION SELECT custkey, closed_date FROM spans WHERE closed_date IS NOT NULL),
counts AS (
  SELECT d.custkey, day, count(DISTINCT product_type || ' ' || product_id) AS n
  FROM days d LEFT JOIN spans s ON s.custkey = d.custkey AND open_date <= day AND day < coalesce(closed_date, DATE '9999-12-31')
  GROUP BY ALL),
peaks AS (SELECT custkey, max(n) AS peak_products, arg_max(day, (n, -epoch(day))) AS peak_from FROM counts GROUP BY custkey)
SELECT p.*, (SELECT min(day) FROM counts c WHERE c.custkey = p.custkey AND day > peak_from AND n < peak_products) AS peak_until
FROM peaks p"""

TIME_TO_FIRST_DELINQUENCY_SQL = f"""WITH {BRONZE_SQL}, {GOLD_SQL},
turned AS (
  SELECT product_type, product_id, min(payment_date) AS turned FROM fct_payments
  WHERE is_delinquent AND payment_date IS NOT NULL GROUP BY ALL),
loans AS (
  SELECT custkey, open_date, turned, least(turned, closed_date, DATE '{DEFAULT_AS_OF}') AS last
  FROM ({_SPANS}) LEFT JOIN turned USING (product_type, product_id) WHERE open_date <= DATE '{DEFAULT_AS_OF}'),
aged AS (
  SELECT customer_segment, greatest(date_diff('month', open_date, last), 0) AS age, coalesce(turned = last, false) AS late
  FROM loans LEFT JOIN (SELECT DISTINCT custkey, customer_segment FROM stg_customer_profiles) USING (custkey)),
ages AS (
  SELECT customer_segment, unnest(range(last + 1)) AS m
  FROM (SELECT customer_segment, max(age) AS last FROM aged GROUP BY customer_segment)),
points AS (
  SELECT g.customer_segment, m, count(*) FILTER (age >= m) AS at_risk, count(*) FILTER (age = m AND late) AS turned_delinquent
  FROM ages g JOIN aged a ON a.customer_segment IS NOT DISTINCT FROM g.customer_segment GROUP BY ALL)
SELECT customer_segment, m::INTEGER AS months_on_book, at_risk, turned_delinquent,
       product(1 - turned_delinquent / at_risk) OVER (PARTITION BY customer_segment ORDER BY m) AS share_clean
FROM points"""
