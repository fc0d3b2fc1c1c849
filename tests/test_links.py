"""Long chains of linked customers and of managers, and a changed source."""

import pytest

from bank_data import sf_dir
from ledgerframe.operators.components import connected_components
from ledgerframe.operators.hierarchy import ancestors
from ledgerframe.plans import jobs


def test_components_of_a_hub_and_no_links(spark):
    links = spark.createDataFrame([(0, i) for i in range(1, 500)] + [(7, 7), (None, 3), (900, 901)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {**dict.fromkeys(range(500), 0), 900: 900, 901: 900}
    assert connected_components(links.limit(0), "a", "b").count() == 0


def test_long_management_chain_and_a_ring(spark):
    staff = [(f"e{i}", f"e{i - 1}" if i else None) for i in range(300)] + [("r0", "r1"), ("r1", "r2"), ("r2", "r0"), ("s", "r0")]
    got = {tuple(r) for r in ancestors(spark.createDataFrame(staff, "employee_id string, manager_id string")).collect()}
    ring = {(a, b) for a in ("r0", "r1", "r2") for b in ("r0", "r1", "r2", "s")}
    assert got == {(f"e{i}", f"e{j}") for j in range(300) for i in range(j)} | ring


def test_missing_source_column_and_bad_level_fail(spark, work_dir):
    for name in ("bank_customer", "customer_profile", "state_census"):
        table = spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet")
        if name == "state_census":
            table = table.unionByName(table.limit(1).selectExpr(
                "'bad' sumlev", "cast(null as string) abbreviation", *[c for c in table.columns if c not in ("sumlev", "abbreviation")]))
        table.write.parquet(f"{work_dir}/{name}.parquet")
        renamed = table.withColumnRenamed("custkey", "customer_key")
        renamed.write.parquet(f"{work_dir}/renamed/{name}.parquet")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        jobs.dim_customers(spark, work_dir).count()
    with pytest.raises(ValueError, match="custkey"):
        jobs.stg_customers(spark, f"{work_dir}/renamed")


def test_models_are_stored_with_their_checks(spark):
    table = jobs.dim_customers(spark, sf_dir("odd"))
    assert spark.table("bank_gold.dim_customers").count() == table.count()
    failed = {r.check_name for r in spark.table("bank_gold.dim_customers_checks").where("not passed").collect()}
    assert "unique" in failed
