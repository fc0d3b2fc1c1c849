"""Column expressions shared by the models.

Every function returns a Spark ``Column`` built from built-in functions, so
it stays inside whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text dates: a 4-digit year, a 1-2 digit month and a 1-2 digit day joined by '-'.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Whole numbers: an optional sign and digits.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal numbers: an optional sign, digits and an optional fraction.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# The three product lines: name in the fact, column prefix in accounts, id column.
PRODUCTS = (
    ("credit_card", "cc", "cc_number"),
    ("mortgage", "mortgage", "mortgage_id"),
    ("auto_loan", "auto_loan", "auto_loan_id"),
)
PRODUCT_TYPES = tuple(p[0] for p in PRODUCTS)

# The pinned as-of date of the CRM lookback windows.
DEFAULT_AS_OF = dt.date(2026, 9, 29)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_date(c) -> Column:
    """Text to date; anything but a real ``YYYY-M-D`` day gives NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))


def yes_flag(c) -> Column:
    """True for exactly ``Y``, NULL for NULL, false for any other text."""
    return _col(c) == F.lit("Y")


def safe_whole_number(c, type_: str = "bigint") -> Column:
    """Text to a whole number; anything but sign and digits gives NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast(type_))


def safe_decimal_number(c) -> Column:
    """Text to a double; anything but a plain decimal number gives NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def strict_int(c) -> Column:
    """Text to an integer after trimming; fails the query on bad text (ANSI)."""
    return F.trim(_col(c)).cast("int")


def zero_fill(c) -> Column:
    """Missing counts and balances become 0."""
    return F.coalesce(_col(c), F.lit(0))


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    d = _col(denominator)
    return F.when(d != 0, _col(numerator).cast("double") / d.cast("double"))


def norm_type(c) -> Column:
    """Contact types compared trimmed and case-folded."""
    return F.lower(F.trim(_col(c)))


def as_date(value) -> Column:
    """A date literal from a ``date`` or ISO text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def within_days(c, as_of, days: int = 90) -> Column:
    """Dates from ``as_of`` minus ``days - 1`` to ``as_of``, both included."""
    end = as_date(as_of)
    return (_col(c) >= F.date_sub(end, days - 1)) & (_col(c) <= end)


def month_windows(as_of, months: int = 3) -> tuple[tuple[Column, Column], tuple[Column, Column]]:
    """Half-open ``[start, end)`` bounds of the two runs of whole months before
    ``as_of``'s month: the last ``months`` and the ``months`` before those."""
    this_month = F.trunc(as_date(as_of), "month")
    last = (F.add_months(this_month, -months), this_month)
    prior = (F.add_months(this_month, -2 * months), F.add_months(this_month, -months))
    return last, prior


def in_window(c, window: tuple[Column, Column]) -> Column:
    start, end = window
    return (_col(c) >= start) & (_col(c) < end)


def engagement_drop(last, prior) -> Column:
    """Relative fall in logins, ``(prior - last) / prior``; NULL when prior is 0."""
    return safe_ratio(_col(prior) - _col(last), prior)


def total_outstanding(cc, mortgage, auto_loan) -> Column:
    """Sum of the three product balances."""
    return _col(cc) + _col(mortgage) + _col(auto_loan)


# Weights and thresholds of the retention risk score (0 to 100).
RETENTION_WEIGHTS = {
    "close_request": 30,
    "per_complaint": 10,
    "max_complaints": 3,
    "engagement_drop": 20,
    "engagement_drop_at": 0.5,
    "delinquency": 20,
    "delinquency_at": 0.25,
    "high_from": 50,
    "medium_from": 25,
}


def retention_score(close_requests, complaints, drop, delinquency_rate, weights: dict | None = None) -> Column:
    """Weighted retention risk score; NULL inputs add nothing."""
    w = {**RETENTION_WEIGHTS, **(weights or {})}
    terms = [
        F.when(_col(close_requests) > 0, w["close_request"]).otherwise(0),
        F.when(_col(complaints).isNotNull(), F.least(_col(complaints), F.lit(w["max_complaints"])) * w["per_complaint"])
        .otherwise(0),
        F.when(_col(drop) >= w["engagement_drop_at"], w["engagement_drop"]).otherwise(0),
        F.when(_col(delinquency_rate) >= w["delinquency_at"], w["delinquency"]).otherwise(0),
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def risk_tier(score, weights: dict | None = None) -> Column:
    w = {**RETENTION_WEIGHTS, **(weights or {})}
    s = _col(score)
    return F.when(s >= w["high_from"], "high").when(s >= w["medium_from"], "medium").otherwise("low")


def payment_key(*cols) -> Column:
    """A stable merge key: equal exactly when all the given columns are equal,
    NULLs equal to each other.  The values are encoded as a JSON array of text
    (which keeps NULLs and quotes text) and hashed."""
    encoded = F.to_json(F.array(*[_col(c).cast("string") for c in cols]))
    return F.sha2(encoded, 256)


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")
