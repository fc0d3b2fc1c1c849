"""Silver payments: one row per payment key, stored by payment month.

Three ways to build the table, all giving the rows of the same rules:

* ``full_refresh``: the winners of all owned payments, written from scratch.
* ``load_increment``: one daily run on a stored table.  It reads the table's
  high-water mark (its greatest payment date), takes the newly arrived owned
  rows dated on or after the mark, picks one winner per key, rewrites only
  the months those keys fall in and appends an audit row.
* ``replay_daily_loads``: the result and audit of running ``load_increment``
  once per arrival day, computed in one set-based pass (for a backfill or a
  restart from nothing).  A row version survives exactly when it arrived on
  a day whose mark was not above its payment date, so the whole history
  reduces to a per-day mark table (one row per arrival day) and one filter.

The key includes the payment date, so a key never changes month and a run
touches only the months of its candidates.  Plain Parquet has no atomic
multi-partition commit: a run is made repeatable instead.  The new contents
of its months are written to a folder of their own and noted with the run's
mark and counts, then the table's months are replaced from there, and only
then is the audit row appended.  A rerun of a committed day does nothing; a
rerun of an interrupted day goes on from the noted folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start, payment_key
from ..session import fresh_folder, stored
from ..sources.sinks import read_parquet_or_none

KEY_COLUMNS = ("custkey", "product_type", "product_id", "payment_date", "payment_due_date")
SILVER_COLUMNS = (
    "payment_key", "custkey", "product_type", "product_id", "payment_date", "payment_amount", "payment_due_date",
    "is_delinquent", "balance", "loaded_at", "payment_month",
)
AUDIT_SCHEMA = "run_date date, high_water_mark date, inserted bigint, updated bigint, committed_at timestamp"
PENDING_SCHEMA = "run_date date, high_water_mark date, inserted bigint, updated bigint, months string"
# Before any mark: every dated row qualifies on a run into an empty table.
# Built from text, because a Python date this early cannot cross into the JVM.
def _no_mark() -> F.Column:
    return F.lit("0001-01-01").cast("date")


def pick_winners(rows: DataFrame, *within: str) -> DataFrame:
    """Silver rows, one per payment key: latest loaded_at, then greater amount,
    then greater balance, then is_delinquent true, false, NULL.  With further
    columns named in ``within``, one per key and combination of those.

    The rows, owned payments or silver ones, are grouped by the five key
    columns themselves.  Versions combine map-side, and only winners get their
    key and month computed.
    """
    flag = F.when(F.col("is_delinquent"), 2).when(~F.col("is_delinquent"), 1).otherwise(0)
    best = F.max(F.struct("loaded_at", "payment_amount", "balance", flag.alias("flag")))
    won = rows.groupBy(*KEY_COLUMNS, *within).agg(best.alias("_w")).select(*KEY_COLUMNS, *within, "_w.*")
    return won.select(
        payment_key(*KEY_COLUMNS).alias("payment_key"), *KEY_COLUMNS, "payment_amount",
        F.when(F.col("flag") > 0, F.col("flag") == 2).alias("is_delinquent"), "balance", "loaded_at",
        month_start("payment_date").alias("payment_month"), *within,
    ).select(*SILVER_COLUMNS, *within)


def with_payment_key(rows: DataFrame) -> DataFrame:
    """Silver rows that were moved or stored without their payment key."""
    return rows.select(payment_key(*KEY_COLUMNS).alias("payment_key"), *rows.columns)


def full_refresh(owned: DataFrame) -> DataFrame:
    """Silver payments rebuilt from all owned payments."""
    return pick_winners(owned)


def write_months(df: DataFrame, path: str, mode: str = "overwrite", replace_all: bool = False) -> None:
    """Write silver rows partitioned by payment_month.  Only the months present
    in ``df`` are replaced, unless ``replace_all`` drops all earlier contents.

    The rows are first range-partitioned on the month and the payment key:
    each task then holds a contiguous slice of one or two months, so the
    table gets about one file per task instead of one per task and month,
    and a month far larger than the others is still split over many tasks.
    Rows without a payment key, half of a row's bytes, get it after they have
    moved; the columns that it is made of deal them.
    """
    if "payment_key" in df.columns:
        ranged = df.repartitionByRange("payment_month", "payment_key")
    else:
        ranged = with_payment_key(df.repartitionByRange("payment_month", *KEY_COLUMNS))
    ranged.write.mode(mode).option(
        "partitionOverwriteMode", "static" if replace_all else "dynamic").partitionBy("payment_month").parquet(path)


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    df = read_parquet_or_none(spark, audit_path)
    return df if df is not None else spark.createDataFrame([], AUDIT_SCHEMA)


def last_run(spark: SparkSession, audit_path: str) -> dt.date | None:
    """The day of the latest committed run."""
    return read_audit(spark, audit_path).agg(F.max("run_date")).first()[0]


def load_history(spark: SparkSession, audit_path: str) -> DataFrame:
    """The committed runs, newest first."""
    return read_audit(spark, audit_path).select("run_date", "high_water_mark", "inserted", "updated").orderBy(
        F.desc("run_date")
    )


def month_filter(months: list[dt.date | None]) -> F.Column:
    """Rows of the given payment months; None stands for undated rows."""
    within = F.col("payment_month").isin([m for m in months if m is not None])
    return within | F.col("payment_month").isNull() if None in months else within


def load_increment(
    spark: SparkSession, arrived: DataFrame, target_path: str, audit_path: str, run_date: dt.date
) -> bool:
    """One daily run: merge the owned rows that arrived since the run before.

    Earlier arrivals need not be read again: those dated on or after the mark
    are in the target, and older dates stay missed.  Only when an account has
    gained the id of earlier payments must ``arrived`` hold those as well.
    Returns False when the run was already committed.
    """
    this_run = F.col("run_date") == F.lit(run_date)
    if not read_audit(spark, audit_path).where(this_run).isEmpty():
        return False
    pending_path = f"{audit_path.rstrip('/')}_pending"
    pending = read_parquet_or_none(spark, pending_path)
    run = pending.where(this_run).first() if pending is not None else None
    if run is None:
        staged = spark.createDataFrame([(run_date, *_stage_months(spark, arrived, target_path))], PENDING_SCHEMA)
        staged.write.mode("append").parquet(pending_path)
        run = staged.first()
    if run.inserted or run.updated:
        write_months(spark.read.parquet(run.months), target_path)
    spark.createDataFrame(
        [(run_date, run.high_water_mark, run.inserted, run.updated, dt.datetime.now(dt.timezone.utc))], AUDIT_SCHEMA
    ).write.mode("append").parquet(audit_path)
    return True


def _stage_months(
    spark: SparkSession, arrived: DataFrame, target_path: str
) -> tuple[dt.date | None, int, int, str]:
    """Write the new contents of every month that ``arrived`` touches to a
    folder of their own; (mark, keys inserted, keys updated, that folder)."""
    target = read_parquet_or_none(spark, target_path)
    mark, before, updated = None, 0, 0
    if target is None or target.isEmpty():
        merged = pick_winners(arrived)
    else:
        mark = target.agg(F.max("payment_date")).first()[0]
        since = F.coalesce(F.lit(mark).cast("date"), _no_mark())
        fresh = stored(pick_winners(arrived.where(F.col("payment_date") >= since)), "silver-arrivals")
        # the months a run touches are bounded by the calendar
        months = [r.payment_month for r in fresh.select("payment_month").distinct().collect()]
        kept = target.where(month_filter(months)).select(*SILVER_COLUMNS)
        merged = pick_winners(kept.unionByName(fresh))
        # keys dated from the mark onward are candidates of every later run
        before, updated = kept.count(), target.where(F.col("payment_date") >= since).count()
    folder = fresh_folder(spark, "silver-months")
    merged.write.parquet(folder)
    return mark, spark.read.schema(merged.schema).parquet(folder).count() - before, updated, folder


def arrival_day(c: str = "loaded_at") -> F.Column:
    """The calendar day (session time zone, UTC) a row arrived."""
    return F.to_date(F.col(c))


def arrived_on(rows: DataFrame, day: dt.date) -> DataFrame:
    """The rows of one arrival day; the bounds reach the file scan."""
    start, end = (F.lit(d).cast("timestamp") for d in (day, day + dt.timedelta(days=1)))
    return rows.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))


def run_days(raw_feeds: list[DataFrame], after: dt.date | None = None) -> DataFrame:
    """Distinct arrival days of all payment rows, owned or not: one run each.
    With ``after``, only later days are read."""
    days = None
    for feed in raw_feeds:
        if after is not None:
            feed = feed.where(F.col("loaded_at") >= F.lit(after + dt.timedelta(days=1)).cast("timestamp"))
        d = feed.select(arrival_day().alias("run_date")).distinct()
        days = d if days is None else days.unionByName(d)
    return days.distinct()


def day_marks(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Per run day: the mark before it (greatest payment date of owned rows
    that arrived on earlier days) and whether the table was still empty.

    One row per arrival day; the running maximum is a window over this
    small table, whose size is bounded by the calendar, not by the data.
    """
    per_day = rows.groupBy(arrival_day().alias("run_date")).agg(
        F.max("payment_date").alias("_max"), F.lit(True).alias("_any")
    )
    w = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    t = days.join(per_day, "run_date", "left")
    return t.select(
        "run_date",
        F.max("_max").over(w).alias("high_water_mark"),
        F.coalesce(F.max(F.col("_any")).over(w), F.lit(False)).alias("_loaded_before"),
    )


def replay_daily_loads(owned: DataFrame, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table and audit rows that one ``load_increment`` per day in ``days``
    would produce.  The owned payments are joined once and stored; marks, table
    and audit all start from there.

    ``last_day(p)`` is the last run whose mark is not above payment date
    ``p`` (runs into an empty table accept every dated row; undated rows
    only those).  A version survives when it arrived no later than
    ``last_day`` of its date; a key's first arrival is its insert and each
    later run up to ``last_day`` an update.  The date-to-day table has one
    row per distinct payment date and is broadcast.
    """
    rows = stored(owned.select(*KEY_COLUMNS, "payment_amount", "is_delinquent", "balance", "loaded_at"),
                  "owned-payments").withColumn("_day", arrival_day())
    marks = stored(day_marks(rows, days), "arrival-marks")
    step = marks.select(
        "run_date", F.when(F.col("_loaded_before"), F.col("high_water_mark")).otherwise(_no_mark()).alias("_v"),
        F.row_number().over(Window.orderBy("run_date")).alias("_idx"),
    )
    first_dated = rows.select("payment_date").where(F.col("payment_date").isNotNull()).distinct()
    probe = step.select(F.col("_v").alias("_p"), F.lit(0).alias("_kind"), "run_date", "_idx").unionByName(
        first_dated.select(F.col("payment_date").alias("_p"), F.lit(1).alias("_kind"),
                           F.lit(None).cast("date").alias("run_date"), F.lit(None).cast("int").alias("_idx"))
    )
    wp = Window.orderBy("_p", "_kind", "run_date").rowsBetween(Window.unboundedPreceding, 0)
    last_day = probe.select(
        "_p", "_kind", F.last("run_date", ignorenulls=True).over(wp).alias("_last"),
        F.last("_idx", ignorenulls=True).over(wp).alias("_last_idx"),
    ).where(F.col("_kind") == 1).select(F.col("_p").alias("payment_date"), "_last", "_last_idx")
    # Undated rows qualify only on runs into an empty table: one date and one index.
    last_empty = step.where(F.col("_v") == _no_mark()).agg(F.max("run_date"), F.max("_idx")).first()

    dated = rows.where(F.col("payment_date").isNotNull()).join(F.broadcast(last_day), "payment_date")
    undated = rows.where(F.col("payment_date").isNull()).select(
        "*", F.lit(last_empty[0]).cast("date").alias("_last"), F.lit(last_empty[1]).cast("int").alias("_last_idx")
    )
    limited = dated.unionByName(undated)
    kept = limited.where(F.col("_day") <= F.col("_last"))
    table = pick_winners(kept)

    idx = step.select(F.col("run_date").alias("_day"), F.col("_idx").alias("_first_idx"))
    keys = kept.groupBy(*KEY_COLUMNS).agg(F.min("_day").alias("_day"), F.first("_last_idx").alias("_last_idx"))
    keys = keys.join(F.broadcast(idx), "_day")
    inserted = keys.groupBy(F.col("_first_idx").alias("_idx")).agg(F.count(F.lit(1)).alias("inserted"))
    starts = keys.where(F.col("_last_idx") > F.col("_first_idx")).select((F.col("_first_idx") + 1).alias("_idx"))
    ends = keys.where(F.col("_last_idx") > F.col("_first_idx")).select((F.col("_last_idx") + 1).alias("_idx"))
    delta = starts.groupBy("_idx").agg(F.count(F.lit(1)).alias("_d")).unionByName(
        ends.groupBy("_idx").agg((-F.count(F.lit(1))).alias("_d"))
    ).groupBy("_idx").agg(F.sum("_d").alias("_d"))
    running = Window.orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    audit = (
        step.select("run_date", "_idx").join(marks.select("run_date", "high_water_mark", "_loaded_before"), "run_date")
        .join(inserted, "_idx", "left").join(delta, "_idx", "left")
        .select(
            "run_date", F.when(F.col("_loaded_before"), F.col("high_water_mark")).alias("high_water_mark"),
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            F.sum(F.coalesce("_d", F.lit(0))).over(running).cast("bigint").alias("updated"),
        )
    )
    return table, audit


def month_repairs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per payment month in which two silver tables differ, what ``after`` adds
    to or corrects in ``before``; undated payments are a month of their own."""
    values = F.struct("payment_amount", "is_delinquent", "balance", "loaded_at")
    sides = before.select("payment_month", "payment_key", values.alias("old"), F.lit(None).alias("new")).unionByName(
        after.select("payment_month", "payment_key", F.lit(None).alias("old"), values.alias("new")))
    keys = sides.groupBy("payment_month", "payment_key").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    old, new = F.col("old"), F.col("new")
    amount = [F.coalesce(side.payment_amount, F.lit(0)) for side in (old, new)]
    months = keys.groupBy("payment_month").agg(
        F.count_if(old.isNull()).alias("missing_keys"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("corrected_keys"),
        F.count("new").alias("payments"), F.sum(amount[1] - amount[0]).cast("decimal(28,2)").alias("amount_change"),
        F.count_if(new.isNull()).alias("_gone"))
    return months.where("missing_keys + corrected_keys + _gone > 0").drop("_gone")


def repair_months(spark: SparkSession, target_path: str, right: DataFrame) -> DataFrame:
    """Bring the stored silver table to the rows of ``right`` and report what each month gained.

    Only months that differ are rewritten.  ``right`` must hold every month of
    the table, as a full refresh of the same payments does; it may come without payment keys.
    """
    keyed = right if "payment_key" in right.columns else with_payment_key(right)
    report = stored(month_repairs(spark.read.parquet(target_path), keyed), "silver-repairs")
    months = [r.payment_month for r in report.select("payment_month").collect()]  # bounded by the calendar
    if months:
        write_months(right.where(month_filter(months)), target_path)
    return report


def backfill(spark: SparkSession, owned: DataFrame, days: DataFrame, target_path: str, audit_path: str) -> None:
    """Write the replayed table, in place of any contents, and its audit rows (one per run day)."""
    table, audit = replay_daily_loads(owned, days)
    write_months(table.drop("payment_key"), target_path, replace_all=True)
    audit.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(audit_path)
