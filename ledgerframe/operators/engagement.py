"""Changes in how much customers use the bank's digital channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import DEFAULT_AS_OF, as_date

MIN_SIDE = 3  # months on either side of a change


def login_drop_month(activity: DataFrame, as_of=DEFAULT_AS_OF, min_side: int = MIN_SIDE) -> DataFrame:
    """The month in which a customer's logins fell to half or less and stayed there.

    The series of whole months before ``as_of``'s month is cut where two
    constant levels fit it best (least squares), with ``min_side`` months or
    more on each side; ties go to the earliest cut.  Months without a login
    count are left out.

    With n months and a total of T, a cut after k months with a total of t
    lowers the squared error by (n*t - k*T)^2 / (n*k*(n-k)).  Cuts are compared
    as fractions of whole numbers, so ties are exact.  A series holds at most one
    entry per calendar month.
    """
    months = activity.where((F.col("activity_month") < F.trunc(as_date(as_of), "month")) & F.col("logins").isNotNull()).groupBy(
        "custkey", "activity_month").agg(F.max("logins").cast("long").alias("logins"))
    series = months.groupBy("custkey").agg(
        F.sort_array(F.collect_list(F.struct("activity_month", "logins"))).alias("s"), F.sum("logins").alias("total"),
        F.count("*").alias("n")).where(F.col("n") >= 2 * min_side)
    whole = lambda c: c.cast("decimal(38,0)")
    n, total, none = F.col("n"), F.col("total"), F.lit(0).cast("long")

    def step(acc: F.Column, month: F.Column) -> F.Column:
        """``acc``: months and logins so far, and the best cut with its gain as a fraction."""
        gap, sides = n * acc.logins - acc.months * total, acc.months * (n - acc.months)
        better = (acc.months >= min_side) & (n - acc.months >= min_side) & (
            acc.best.sides.isNull() | (whole(whole(gap) * whole(gap)) * acc.best.sides > acc.best.gain * sides))
        cut = F.struct(whole(whole(gap) * whole(gap)).alias("gain"), sides.alias("sides"), month.activity_month.alias("month"),
                       acc.months.alias("months"), acc.logins.alias("logins"))
        return F.struct((acc.months + 1).alias("months"), (acc.logins + month.logins).alias("logins"), F.when(better, cut).otherwise(
            acc.best).alias("best"))

    nothing = F.lit(None).cast("struct<gain: decimal(38,0), sides: bigint, month: date, months: bigint, logins: bigint>")
    start = F.struct(none.alias("months"), none.alias("logins"), nothing.alias("best"))
    cuts = series.select("custkey", "n", "total", F.aggregate("s", start, step, lambda acc: acc.best).alias("cut"))
    k, before, after = F.col("cut.months"), F.col("cut.logins"), total - F.col("cut.logins")
    fell = cuts.where((before > 0) & (2 * after * k <= before * (n - k)))
    return fell.select(
        "custkey", F.col("cut.month").alias("drop_month"), (before / k).alias("logins_before"), (after / (n - k)).alias("logins_after")
    ).withColumn("drop_share", 1 - F.col("logins_after") / F.col("logins_before"))
