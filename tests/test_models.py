"""Bronze and gold models against their reference SQL on DuckDB."""

import pytest

from bank_data import assert_matches_sql, sf_dir
from ledgerframe.operators import bronze
from ledgerframe.plans.models import BankModels

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(bronze.BRONZE_MODELS))
def test_bronze_model_matches_sql(spark, folder, name):
    m = BankModels(spark, sf_dir(folder))
    assert_matches_sql(getattr(m, name), sf_dir(folder), bronze.BRONZE_MODEL_SQL[name])


def test_census_level_is_read_as_a_number(spark):
    # Made-up census rows: '040' is a state row, '010' a summary row.
    raw = spark.createDataFrame(
        [("040", "S1", "D1", "AA", "Alpha", "100", " 80 ", "80.0"),
         ("40", "S1", "D1", "BB", "Beta", "X", None, "77.5%"),
         ("010", "S1", None, None, "Nation", "200", "160", "80")],
        "sumlev string, region string, division string, abbreviation string, name string, "
        "popestimate2019 string, popest18plus2019 string, pcnt_popest18plus string",
    )
    rows = {r.abbreviation: r for r in bronze.stg_state_census(raw).collect()}
    assert set(rows) == {"AA", "BB"}
    assert rows["AA"].population_18plus_2019 == 80 and rows["AA"].pct_population_18plus == 80.0
    assert rows["BB"].population_2019 is None and rows["BB"].pct_population_18plus is None


def test_malformed_census_level_fails_the_job(spark):
    raw = spark.createDataFrame(
        [("4O", "S1", "D1", "AA", "Alpha", "1", "1", "1")],
        "sumlev string, region string, division string, abbreviation string, name string, "
        "popestimate2019 string, popest18plus2019 string, pcnt_popest18plus string",
    )
    with pytest.raises(Exception):
        bronze.stg_state_census(raw).collect()
