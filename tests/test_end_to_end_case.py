"""A hand-derived ingest case: averaging repeats, last names, API precedence, lost rows.

The extract lines and the API page below are made up for the test.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from continuum.config import API_PAGES_SCHEMA, CSV_LINES_SCHEMA
from continuum.operators import indicators, merge, sets, whatif
from continuum.plans.ingest import api_wide, csv_wide

HEADER = ("SigAgente;NumCNPJ;IdeConjUndConsumidoras;DscConjUndConsumidoras;AnoIndice;"
          "NumPeriodoIndice;VlrIndiceEnviado;SigIndicador")
DATA = [
    "D1;01;10;Velho;2020;1;1,5;DEC",
    "D1;01;10;Velho;2020;1;2,5;DEC",
    "D1;01;10; São José ;2020;1;3;FEC",
    "D1;01;10; São José ;2020;2;,25;DEC",
    "D1;01;20;Norte;2020;1;4;DEC",
    "D1;02;20;Norte;2020;1;6;DEC",
    "D1;01;20;Norte;2020;2;1.234,5;DEC",
    "D1;;30;Sul;2020;1;9;DEC",
    "D1;01;20;Norte Novo;abc;1;9;DEC",
]
RECORD = {"_id": 1, "SigAgente": "D1", "NumCNPJ": "01", "IdeConjUndConsumidoras": "10",
          "DscConjUndConsumidoras": "S. José", "AnoIndice": "2020", "NumPeriodoIndice": "2",
          "VlrIndiceEnviado": "7", "SigIndicador": "FEC"}


@pytest.fixture
def merged(spark):
    lines = [("extract.csv", 1, HEADER)] + [("extract.csv", i + 2, line) for i, line in enumerate(DATA)]
    lines_df = spark.createDataFrame(lines, CSV_LINES_SCHEMA)
    page = json.dumps({"success": True, "result": {"records": [RECORD]}})
    end = json.dumps({"success": True, "result": {"records": []}})
    pages = spark.createDataFrame(
        [(1, "r", 0, 100, None, 200, page), (2, "r", 1, 100, None, 200, end)], API_PAGES_SCHEMA)
    return merge.merge_sources(csv_wide(lines_df), api_wide(pages)).cache()


def test_expected_rows(merged):
    rows = {(r.tax_id, r.set_id, r.set_name, r.month, r.DEC, r.FEC, r.DIC, r.FIC)
            for r in merged.collect()}
    assert rows == {
        ("01", "10", "São José", 1, 2.0, 3.0, 0.0, 0.0),
        ("01", "10", "S. José", 2, 0.0, 7.0, 0.0, 0.0),
        ("02", "20", "Norte Novo", 1, 6.0, 0.0, 0.0, 0.0),
    }


def test_analyses_of_the_case(merged):
    kpi = indicators.kpi_summary(merged).where("indicator = 'DEC'").first()
    assert kpi.mean_value == pytest.approx(8 / 3)
    assert kpi.max_value == 6.0 and kpi.best_value == 2.0
    ranked = sets.rank_sets(sets.set_means(merged)).where("indicator = 'DEC'").orderBy("rank_worst")
    assert [r.set_name for r in ranked.collect()] == ["Norte Novo", "São José", "S. José"]
    scen = merged.sparkSession.createDataFrame([(1, "D1", "DEC", 2.0)], "scenario_id long, distributor string, "
                                               "indicator string, candidate double")
    pct = whatif.scenario_percentile(merged, scen).first().pct_below
    assert pct == pytest.approx(100 / 3)
    available = {r.indicator for r in indicators.available_indicators(merged).collect()}
    assert available == {"DEC", "FEC"}
    assert merged.where(F.col("tax_id") == "01").count() == 2
