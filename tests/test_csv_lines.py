"""Parsing extract lines against a brute-force Python parser, on the test tables and on
made-up edge cases."""

from __future__ import annotations

import os

import pytest

from continuum import tables
from continuum.config import CSV_LINES_SCHEMA, RAW_FIELDS
from continuum.sources.csv_lines import parse_csv_lines, quarantine_csv_lines


def _split(line: str):
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out, quoted


def brute_force(lines):
    files = {}
    for name, no, text in lines:
        files.setdefault(name, {})[no] = text
    readings, bad = {}, {}
    for name, rows in files.items():
        header = [h.strip() for h in _split(rows[1].lstrip("﻿"))[0]] if 1 in rows else None
        for no, text in rows.items():
            if no == 1 or text.strip() == "":
                continue
            fields, open_quote = _split(text)
            if open_quote:
                bad[(name, no)] = (text, "unclosed_quote")
            elif header is None or len(fields) != len(header):
                bad[(name, no)] = (text, "field_count")
            else:
                readings[(name, no)] = tuple(fields[header.index(f)] if f in header else None for f in RAW_FIELDS)
    return readings, bad


def _compare(spark, lines_df):
    lines = [tuple(r) for r in lines_df.collect()]
    want_ok, want_bad = brute_force(lines)
    got_ok = {(r.file_name, r.line_no): tuple(r[f] for f in RAW_FIELDS) for r in parse_csv_lines(lines_df).collect()}
    got_bad = {(r.file_name, r.line_no): (r.line, r.reason) for r in quarantine_csv_lines(lines_df).collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_match_brute_force(spark, folder):
    root = os.environ["TEST_DATA_DIR"]
    _compare(spark, tables.read_csv_lines(spark, os.path.join(root, folder)))


def test_edge_cases(spark):
    # Made-up extract files: permuted and partial headers, quotes, blank and short lines.
    header = ";".join(RAW_FIELDS)
    permuted = ";".join(reversed(RAW_FIELDS)) + ";DatGeracaoConjuntoDados"
    partial = ";".join(f for f in RAW_FIELDS if f != "NumCNPJ")
    rows = [
        ("a.csv", 1, header),
        ("a.csv", 2, 'D1;01;10;"Vila ""Nova""; Sul";2020;1;1,5;DEC'),
        ("a.csv", 3, 'D1;01;10;"Vila;2020;1;1,5;DEC'),
        ("a.csv", 4, "D1;01;10;Vila;2020;1;1,5"),
        ("a.csv", 5, "   "),
        ("a.csv", 6, ""),
        ("a.csv", 7, "Fonte: nota"),
        ("a.csv", 8, "D1;01;10;Vila;2020;1;;DEC"),
        ("b.csv", 1, permuted),
        ("b.csv", 2, "DEC;1,5;1;2020;Vila;10;01;D1;2024-01-01"),
        ("c.csv", 1, partial),
        ("c.csv", 2, "D1;10;Vila;2020;1;1,5;DEC"),
        ("d.csv", 2, "D1;01;10;Vila;2020;1;1,5;DEC"),
    ]
    df = spark.createDataFrame(rows, CSV_LINES_SCHEMA)
    _compare(spark, df)
    got = {(r.file_name, r.line_no): r for r in parse_csv_lines(df).collect()}
    assert got[("a.csv", 2)].DscConjUndConsumidoras == 'Vila "Nova"; Sul'
    assert got[("b.csv", 2)].SigAgente == "D1" and got[("b.csv", 2)].VlrIndiceEnviado == "1,5"
    assert got[("c.csv", 2)].NumCNPJ is None
    assert got[("a.csv", 8)].VlrIndiceEnviado == ""
