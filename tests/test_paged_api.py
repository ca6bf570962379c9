"""Paging the API with an injected fetcher: no server is involved.

The pages served below are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest

from continuum.config import API_PAGES_SCHEMA
from continuum.sources.api_pages import flatten_api_records
from continuum.sources.paged_api import page_resources

SIZES = {"long": 1003, "exact": 200, "short": 3, "none": 0}


def serving(most=70, fails_once=(), down_from=None):
    """At most ``most`` records a page; ``down_from`` (resource, place) never answers."""
    asked = set()

    def fetch(resource_id, offset, limit):
        places = range(offset, min(offset + min(limit, most), SIZES[resource_id]))
        if down_from and resource_id == down_from[0] and down_from[1] in places:
            return 503, None
        failing = {p for r, p in fails_once if r == resource_id} & set(places)
        if failing and (resource_id, offset) not in asked:
            asked.add((resource_id, offset))
            return 503, '{"success": false}'
        records = [{"_id": i + 1, "SigAgente": resource_id} for i in places]
        return 200, json.dumps({"success": True, "result": {"records": records}})
    return fetch


def places(log):
    rows = flatten_api_records(log.select(*API_PAGES_SCHEMA.names), follow="none").collect()
    assert all(r.record_id == r.request_offset + r.position + 1 for r in rows)
    return sorted((r.resource_id, r.record_id) for r in rows)


EVERY_RECORD = sorted((name, i + 1) for name, size in SIZES.items() for i in range(size))


def test_ranges_are_paged_side_by_side_and_every_record_comes_once(spark, scratch):
    log_path = os.path.join(scratch, "log")
    fetcher = serving(fails_once={("long", 5), ("long", 777), ("short", 0)})
    runs = page_resources(spark, list(SIZES), fetcher, log_path, limit=90, range_size=100, first_ranges=2, backoff=0.0)
    log = spark.read.parquet(log_path)
    assert runs == 3 and places(log) == EVERY_RECORD
    assert log.where("status_code = 503").count() == 3
    answered = log.where("status_code = 200").select("resource_id", "request_offset")
    assert answered.count() == answered.distinct().count()
    assert page_resources(spark, list(SIZES), serving(down_from=("long", 0)), log_path, range_size=100) == 0


def test_a_page_that_keeps_failing_stops_the_job_which_then_resumes(spark, scratch):
    log_path = os.path.join(scratch, "log")
    with pytest.raises(RuntimeError, match="page long@270 failed 2 times"):
        page_resources(spark, list(SIZES), serving(down_from=("long", 300 - 1)), log_path, range_size=100, first_ranges=4, retries=1, backoff=0.0)
    before = {tuple(r) for r in spark.read.parquet(log_path).where("n_records is not null").select("resource_id", "request_offset").collect()}
    assert len(before) > 5
    page_resources(spark, list(SIZES), serving(), log_path, range_size=100, first_ranges=4, backoff=0.0)
    log = spark.read.parquet(log_path)
    assert places(log) == EVERY_RECORD
    again = log.where("n_records is not null").groupBy("resource_id", "request_offset").count().where("count > 1")
    assert again.count() == 0
