"""Streams and batch reruns give the batch results, across restarts and in any file order.

Lines, pages and rows are made up for the test.
"""

from __future__ import annotations

import glob
import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from continuum.config import API_PAGES_SCHEMA, CSV_LINES_SCHEMA, RAW_FIELDS, WIDE_SCHEMA
from continuum.operators import anomalies, indicators
from continuum.plans.ingest import api_wide, csv_wide
from continuum.sources.csv_lines import quarantine_csv_lines
from continuum.streaming import anomalies as anomaly_stream
from continuum.streaming import api_ingest, csv_ingest, kpi

HEADER = ";".join(RAW_FIELDS)


def _bag(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _files():
    # Two extract files for the same set: a repeat across files and a later rename.
    return {
        "f1.csv": [HEADER, "D1;01;10;Velho;2020;1;1,0;DEC", "D1;01;10;Velho;2020;1;2,0;FEC", "bad;line"],
        "f2.csv": [HEADER, "D1;01;10;Novo;2020;1;3,0;DEC", "D1;01;11;Outro;2020;2;4,0;DMIC"],
        "f3.csv": [HEADER, 'D1;01;12;"Aberto;2020;1;1,0;DEC', "D1;02;12;Doze;2021;3;0,5;FIC"],
    }


def _land(spark, folder, names):
    files = _files()
    rows = [(n, i + 1, line) for n in names for i, line in enumerate(files[n])]
    spark.createDataFrame(rows, CSV_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _all_lines(spark):
    files = _files()
    return spark.createDataFrame([(n, i + 1, line) for n in files for i, line in enumerate(files[n])],
                                 CSV_LINES_SCHEMA)


def test_csv_stream_restarts_and_out_of_order_files(spark, scratch):
    landing, state, ckpt = (os.path.join(scratch, x) for x in ("landing", "state", "ckpt"))
    for names in (["f3.csv", "f2.csv"], ["f1.csv"]):
        _land(spark, landing, names)
        q = csv_ingest.start_csv_stream(spark, landing, state, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    expected = csv_wide(_all_lines(spark))
    assert _bag(csv_ingest.read_csv_wide(spark, state)) == _bag(expected)
    assert _bag(csv_ingest.read_quarantine(spark, state)) == _bag(quarantine_csv_lines(_all_lines(spark)))
    # A restart with nothing new changes nothing.
    csv_ingest.start_csv_stream(spark, landing, state, ckpt).awaitTermination()
    assert _bag(csv_ingest.read_csv_wide(spark, state)) == _bag(expected)


def test_a_batch_replaces_only_the_parts_it_touches(spark, scratch):
    """A rename reaches the set's earlier years; a batch repeated after its commit adds nothing; a stopped refresh is made up for."""
    files = {"a.csv": ["D1;01;10;Old;2019;1;1;DEC", "D1;01;11;Other;2018;1;1;DEC"], "b.csv": ["D1;01;10;New;2020;1;1;DEC"], "c.csv": ["D2;01;12;Twelve;2020;1;1;DEC"]}
    lines = spark.createDataFrame([(n, i, line) for n, rows in files.items() for i, line in enumerate([HEADER, *rows], 1)], CSV_LINES_SCHEMA)

    def stamps():
        return {str(p.relative_to(scratch)): max(f.stat().st_mtime_ns for f in p.iterdir()) for p in Path(scratch).glob("wide/year=*/distributor=*")}

    csv_ingest.apply_batch(spark, lines.where("file_name = 'a.csv'"), scratch, "b0")
    first = stamps()
    changed = []
    csv_ingest.apply_batch(spark, lines.where("file_name = 'b.csv'"), scratch, "b1", lambda parts: changed.extend(map(tuple, parts.collect())))
    assert sorted(changed) == [(2019, "D1"), (2020, "D1")]
    second = stamps()
    assert second["wide/year=2018/distributor=D1"] == first["wide/year=2018/distributor=D1"]
    assert second["wide/year=2019/distributor=D1"] != first["wide/year=2019/distributor=D1"]
    csv_ingest.apply_batch(spark, lines.where("file_name = 'b.csv'"), scratch, "b1")
    assert stamps() == second

    def stop(parts):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        csv_ingest.apply_batch(spark, lines.where("file_name = 'c.csv'"), scratch, "b2", stop)
    csv_ingest.apply_batch(spark, lines.where("file_name = 'c.csv'"), scratch, "b2", changed.append)
    assert len(changed) == 3 and _bag(csv_ingest.read_csv_wide(spark, scratch)) == _bag(csv_wide(lines))


def test_incremental_reruns(spark, scratch):
    state = os.path.join(scratch, "state")
    lines = _all_lines(spark)
    assert csv_ingest.ingest_new_files(spark, lines.where("file_name = 'f2.csv'"), state) == 1
    assert csv_ingest.ingest_new_files(spark, lines, state) == 2
    assert csv_ingest.ingest_new_files(spark, lines, state) == 0
    assert _bag(csv_ingest.read_csv_wide(spark, state)) == _bag(csv_wide(lines))


def test_api_stream_ignores_failed_and_repeated_fetches(spark, scratch):
    def page(ids, offset):
        recs = [{"_id": i, "SigAgente": "D1", "NumCNPJ": "01", "IdeConjUndConsumidoras": "10",
                 "DscConjUndConsumidoras": "S", "AnoIndice": "2020", "NumPeriodoIndice": str(i),
                 "VlrIndiceEnviado": "1,5", "SigIndicador": "DEC"} for i in ids]
        return json.dumps({"success": True, "result": {"records": recs}})
    fetches = [(1, "r", 0, 2, None, 200, page([1, 2], 0)), (2, "r", 2, 2, None, 503, None),
               (3, "r", 2, 2, None, 200, page([3], 2)), (4, "r", 2, 2, None, 200, page([3], 2)),
               (5, "r", 3, 2, None, 200, json.dumps({"success": True, "result": {"records": []}}))]
    landing, state, ckpt = (os.path.join(scratch, x) for x in ("landing", "state", "ckpt"))
    for part in (fetches[:3], fetches[3:]):
        spark.createDataFrame(part, API_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        api_ingest.start_api_stream(spark, landing, state, ckpt).awaitTermination()
    expected = api_wide(spark.createDataFrame(fetches, API_PAGES_SCHEMA))
    assert _bag(api_ingest.read_api_wide(spark, state)) == _bag(expected)
    assert api_ingest.compact_api_log(spark, state) == 2
    assert _bag(api_ingest.read_api_wide(spark, state)) == _bag(expected)


def test_stored_pages_lie_in_small_row_groups(spark, scratch):
    """Readers decode many rows of a row group at once, which for pages in one large group takes gigabytes."""
    draw = random.Random(5)
    empty = '{"success": true, "filler": "%s", "result": {"records": []}}'
    fetches = [(i, f"r{i}", 0, 2, None, 200, empty % draw.randbytes(50_000).hex()) for i in range(200)]
    api_ingest.apply_batch(spark, spark.createDataFrame(fetches, API_PAGES_SCHEMA).coalesce(1), scratch, "b1")
    files = [pq.ParquetFile(f).metadata for f in Path(scratch, "pages", "batch=b1").glob("*.parquet")]
    assert sum(f.num_rows for f in files) == 200
    assert max(f.row_group(i).total_byte_size for f in files for i in range(f.num_row_groups)) < 10_000_000


def _rows(spark, values, year0=2020):
    return spark.createDataFrame(
        [("D", "1", "S", year0 + i // 12, i % 12 + 1, v, 1.0, 1.0, 1.0, "n") for i, v in enumerate(values)],
        WIDE_SCHEMA)


def test_kpi_stream_updates_earlier_years(spark, scratch):
    landing, state, ckpt = (os.path.join(scratch, x) for x in ("landing", "state", "ckpt"))
    first = _rows(spark, [1.0] * 14, 2021)
    late = _rows(spark, [0.0, 5.0], 2020)
    for part in (first, late):
        part.coalesce(1).write.mode("append").parquet(landing)
        kpi.start_kpi_stream(spark, landing, state, ckpt).awaitTermination()
    expected = indicators.kpi_summary(first.unionByName(late))
    assert _bag(kpi.read_kpis(spark, state), expected.columns) == _bag(expected)
    assert kpi.compact_kpi_log(spark, state) == 2
    assert _bag(kpi.read_kpis(spark, state), expected.columns) == _bag(expected)
    later = _rows(spark, [9.0], 2020)
    later.coalesce(1).write.mode("append").parquet(landing)
    kpi.start_kpi_stream(spark, landing, state, ckpt).awaitTermination()
    expected = indicators.kpi_summary(first.unionByName(late).unionByName(later))
    assert _bag(kpi.read_kpis(spark, state), expected.columns) == _bag(expected)


def test_anomaly_alerts_are_rescored(spark, scratch):
    landing, state, ckpt = (os.path.join(scratch, x) for x in ("landing", "state", "ckpt"))
    spike = _rows(spark, [1.0] * 8 + [10.0])
    calm = _rows(spark, [10.0] * 9, 2022)
    for part in (spike, calm):
        part.coalesce(1).write.mode("append").parquet(landing)
        anomaly_stream.start_anomaly_stream(spark, landing, state, ckpt).awaitTermination()
    everything = spike.unionByName(calm)
    expected = anomalies.anomaly_report(anomalies.zscore_rows(everything))
    got = anomaly_stream.read_alerts(spark, state)
    assert _bag(got, expected.columns) == _bag(expected)
    first_only = anomalies.anomaly_report(anomalies.zscore_rows(spike)).count()
    assert first_only == 1 and expected.count() == 0
    assert anomaly_stream.compact_anomaly_log(spark, state) == 2
    assert _bag(anomaly_stream.read_alerts(spark, state), expected.columns) == _bag(expected)
    another = spark.createDataFrame([("D", "1", "S", 2023, 1, 90.0, 1.0, 1.0, 1.0, "n")], WIDE_SCHEMA)
    another.coalesce(1).write.mode("append").parquet(landing)
    anomaly_stream.start_anomaly_stream(spark, landing, state, ckpt).awaitTermination()
    everything = everything.unionByName(another)
    expected = anomalies.anomaly_report(anomalies.zscore_rows(everything))
    assert _bag(anomaly_stream.read_alerts(spark, state), expected.columns) == _bag(expected)


def test_rows_of_a_bucket_are_written_by_one_task(spark, scratch):
    anomaly_stream.apply_batch(spark, _rows(spark, [1.0] * 12).repartition(4), scratch, "b1")
    assert len(glob.glob(os.path.join(scratch, "rows", "batch=b1", "bucket=*", "*.parquet"))) == 1


def test_compaction_keeps_the_tables(spark, scratch):
    state = os.path.join(scratch, "state")
    lines = _all_lines(spark)
    for name in ("f1.csv", "f2.csv", "f3.csv"):
        csv_ingest.ingest_new_files(spark, lines.where(f"file_name = '{name}'"), state)
    before_wide = _bag(csv_ingest.read_csv_wide(spark, state))
    before_q = _bag(csv_ingest.read_quarantine(spark, state))
    assert csv_ingest.compact_csv_state(spark, state) == 3
    assert _bag(csv_ingest.read_csv_wide(spark, state)) == before_wide
    assert _bag(csv_ingest.read_quarantine(spark, state)) == before_q
    assert csv_ingest.ingest_new_files(spark, lines, state) == 0
    assert csv_ingest.compact_csv_state(spark, state) == 0
