"""The management hierarchy of the staff table.

The manager links form a forest whose roots are employees with no manager
(or a manager id that matches nobody); bad data may add cycles.  Both jobs
rest on the ancestor relation, whose reach doubles every round: whoever is
above the manager some levels up is above the employee too.  Three hundred
levels take nine rounds, and the loop ends when a round adds no pair.  The
relation has one row per employee and level above it, so its size is the
staff count times the chart's depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint


def manager_links(employees: DataFrame) -> DataFrame:
    """employee_id, manager_id and whether the manager id names an employee."""
    ids = employees.select(F.col("employee_id").alias("_mid")).distinct()
    links = employees.select("employee_id", "manager_id").join(
        ids, F.col("manager_id") == F.col("_mid"), "left"
    )
    return links.select(
        "employee_id", "manager_id",
        (F.col("manager_id").isNull() | F.col("_mid").isNotNull()).alias("manager_found"),
    )


def ancestors(employees: DataFrame) -> DataFrame:
    """Every (ancestor_id, employee_id) pair where ancestor_id is above employee_id."""
    links = manager_links(employees)
    direct = links.where(F.col("manager_id").isNotNull() & F.col("manager_found")).select(
        F.col("manager_id").alias("ancestor_id"), "employee_id"
    )
    # `known` reaches up to n levels, `leap` exactly n; both double each round
    known = leap = checkpoint(direct.distinct())
    size, before = known.count(), 0
    while size > before:
        upper = leap.select(F.col("ancestor_id").alias("_via"), "employee_id")
        above = lambda pairs: upper.join(
            pairs.select("ancestor_id", F.col("employee_id").alias("_via")), "_via").select("ancestor_id", "employee_id")
        known, leap = checkpoint(known.unionByName(above(known)).distinct()), checkpoint(above(leap).distinct())
        size, before = known.count(), size
    return known


def employee_reporting_chain(employees: DataFrame) -> DataFrame:
    """Each employee's depth below its top manager and that top's id.

    A top has no manager or an unknown one; its depth is 0.  Employees in or
    below a cycle reach no top and get NULL depth and top.
    """
    links = manager_links(employees)
    tops = links.where(~F.col("manager_found") | F.col("manager_id").isNull()).select(
        F.col("employee_id").alias("ancestor_id"), F.lit(True).alias("_top")
    )
    rel = ancestors(employees)
    chain = rel.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_n"))
    top_of = rel.join(tops, "ancestor_id").select("employee_id", F.col("ancestor_id").alias("_top_id"))
    out = links.join(chain, "employee_id", "left").join(top_of, "employee_id", "left").join(
        tops.select(F.col("ancestor_id").alias("employee_id"), "_top"), "employee_id", "left"
    )
    is_top = F.coalesce(F.col("_top"), F.lit(False))
    depth = F.when(is_top, 0).when(F.col("_top_id").isNotNull(), F.col("_n"))
    top_id = F.when(is_top, F.col("employee_id")).otherwise(F.col("_top_id"))
    return out.select(
        "employee_id", "manager_id", depth.cast("int").alias("depth"), top_id.alias("top_id"), "manager_found"
    )


def employee_span_of_control(employees: DataFrame, officer_title: str = "loan officer") -> DataFrame:
    """Direct reports, all reports and loan officers below each manager."""
    links = manager_links(employees)
    direct = links.where(F.col("manager_found") & F.col("manager_id").isNotNull()).groupBy(
        F.col("manager_id").alias("employee_id")
    ).agg(F.count(F.lit(1)).alias("direct_reports"))
    titles = employees.select("employee_id", (F.col("title") == officer_title).alias("_officer"))
    below = ancestors(employees).where(F.col("ancestor_id") != F.col("employee_id")).join(titles, "employee_id")
    totals = below.groupBy(F.col("ancestor_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("total_reports"),
        F.count_if(F.coalesce(F.col("_officer"), F.lit(False))).alias("loan_officers"),
    )
    return direct.join(totals, "employee_id", "left").select(
        "employee_id", "direct_reports",
        F.coalesce("total_reports", F.lit(0)).cast("bigint").alias("total_reports"),
        F.coalesce("loan_officers", F.lit(0)).cast("bigint").alias("loan_officers"),
    )
