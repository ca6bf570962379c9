"""Following the offset chain of logged API fetches.

The fetch log below is made up for the test: a failed fetch and its retry, a repeated
page, a page off the chain, a page after the empty last page, and JSON numbers.
"""

from __future__ import annotations

import contextlib
import io
import json

import pytest

from continuum.config import API_PAGES_SCHEMA
from continuum.sources.api_pages import chain_pages, flatten_api_records, usable_pages


def _page(ids, offset):
    recs = [{"_id": i, "SigAgente": "D1", "NumCNPJ": "01", "IdeConjUndConsumidoras": 10004,
             "DscConjUndConsumidoras": "Sul", "AnoIndice": 2021, "NumPeriodoIndice": "3",
             "VlrIndiceEnviado": 1.25, "SigIndicador": "DEC", "Extra": "x"} for i in ids]
    return json.dumps({"success": True, "result": {"offset": offset, "records": recs}})


def test_chain_following(spark):
    rows = [
        (1, "r", 0, 2, None, 200, _page([1, 2], 0)),
        (2, "r", 2, 2, None, 500, None),
        (3, "r", 2, 2, None, 200, _page([3], 2)),
        (4, "r", 2, 2, None, 200, _page([3], 2)),
        (5, "r", 3, 2, None, 200, json.dumps({"success": True, "result": {"records": []}})),
        (6, "r", 1, 2, None, 200, _page([99], 1)),
        (7, "r", 5, 2, None, 200, _page([98], 5)),
        (8, "s", 0, 2, None, 200, json.dumps({"success": False, "error": {"message": "x"}})),
        (9, "t", 0, 2, None, 200, _page([7], 0)),
        (10, "t", 1, 2, None, 502, "not json"),
    ]
    pages = spark.createDataFrame(rows, API_PAGES_SCHEMA)
    with pytest.raises(ValueError, match="missing before the end of: [st], [st]"):
        flatten_api_records(pages)
    out = flatten_api_records(pages, follow="so_far")
    got = sorted((r.resource_id, r.request_offset, r.position, r.record_id) for r in out.collect())
    assert got == [("r", 0, 0, 1), ("r", 0, 1, 2), ("r", 2, 0, 3), ("t", 0, 0, 7)]
    first = out.where("record_id = 1").first()
    assert first.IdeConjUndConsumidoras == "10004"
    assert first.AnoIndice == "2021" and first.VlrIndiceEnviado == "1.25"


def test_simple_chain(spark):
    rows = [(1, "r", 0, 2, None, 200, _page([1, 2], 0)), (2, "r", 2, 2, None, 200, _page([3, 4], 2)),
            (3, "r", 4, 2, None, 200, json.dumps({"success": True, "result": {"records": []}}))]
    out = flatten_api_records(spark.createDataFrame(rows, API_PAGES_SCHEMA))
    assert sorted(r.record_id for r in out.collect()) == [1, 2, 3, 4]


def test_numbers_keep_their_digits(spark):
    """Records made up for the test, with numbers that a double would print differently."""
    records = [f'{{"_id": {i}, "SigAgente": "say \\"AnoIndice\\": 7", "AnoIndice": 2021, "VlrIndiceEnviado" : {v}}}'
               for i, v in enumerate(["12345678.5", "0.0005", "1.50", "-3", "null"])]
    bodies = [f'{{"success": true, "result": {{"records": [{", ".join(r)}]}}}}' for r in (records, [])]
    pages = [(1, "r", 0, 9, None, 200, bodies[0]), (2, "r", 5, 9, None, 200, bodies[1])]
    out = flatten_api_records(spark.createDataFrame(pages, API_PAGES_SCHEMA)).orderBy("position").collect()
    assert [r.VlrIndiceEnviado for r in out] == ["12345678.5", "0.0005", "1.50", "-3", None]
    assert {(r.SigAgente, r.AnoIndice) for r in out} == {('say "AnoIndice": 7', "2021")}


def test_unbroken_chains_are_checked_without_sorting_a_resource_in_one_task(spark, monkeypatch):
    index = spark.createDataFrame([("r", 2 * i, i, 2 if i < 50 else 0) for i in range(51)],
                                  "resource_id string, request_offset long, fetch_id long, n_records long")
    plans, count = [], type(index).count
    monkeypatch.setattr(type(index), "count", lambda frame: plans.append(frame._jdf.queryExecution().toString()) or count(frame))
    assert chain_pages(index) is index
    assert len(plans) == 1 and "Window" not in plans[0]


def test_bodies_are_parsed_once(spark):
    """Made-up fetches: a page, an empty last page, one without records, and one that failed."""
    bodies = [_page([1, 2], 0), _page([], 2), json.dumps({"success": True}), json.dumps({"success": False, "result": {"records": []}}), "not json"]
    usable = usable_pages(spark.createDataFrame([(i, "r", 2 * i, 2, None, 200, body) for i, body in enumerate(bodies)], API_PAGES_SCHEMA))
    assert {r.fetch_id: r.records if r.records is None else len(r.records) for r in usable.collect()} == {0: 2, 1: 0, 2: None}
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        usable.explain()
    assert plan.getvalue().count("from_json(") == 1
