"""Stored tables keep their partitions, storage options and descriptions."""

from bank_data import sf_dir
from ledgerframe.plans import jobs
from ledgerframe.sources.sinks import Warehouse


def test_partitions_and_options_reach_the_stored_table(spark, work_dir):
    df = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "n int, kind string")
    table = Warehouse(spark, root=work_dir).store(df, "sink_test", "parts", partition_by=["kind"], options={"compression": "gzip"})
    assert {c.name for c in spark.catalog.listColumns("sink_test.parts") if c.isPartition} == {"kind"}
    files = table.inputFiles()
    assert {f.split("kind=")[1][0] for f in files} == {"x", "y"} and all(f.endswith(".gz.parquet") for f in files)
    assert sorted(map(tuple, table.select("n", "kind").collect())) == [(1, "x"), (2, "x"), (3, "y")]


def test_descriptions_are_read_back(spark):
    found = jobs.documented_table_comments(spark, sf_dir("sf0.001")).collect()
    assert len(found) == 11 and all(r.comment.strip() for r in found)
    assert [r.object for r in found].count("table") == 1 and len({r.column_name for r in found}) == 11
