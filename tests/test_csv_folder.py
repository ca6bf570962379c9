"""Reading a folder of Latin-1 extract files into the lines table.

The files are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from continuum.sources.csv_folder import read_csv_folder, read_extracts
from continuum.sources.csv_lines import parse_csv_lines


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="latin-1", newline="") as file:
        file.write(text)


def test_folder_to_lines_and_readings(spark, scratch):
    header = "SigAgente;NumCNPJ;IdeConjUndConsumidoras;DscConjUndConsumidoras;AnoIndice;NumPeriodoIndice;VlrIndiceEnviado;SigIndicador"
    write(scratch, "a.csv", f"{header}\r\nD1;01;10;São José;2020;1;1,5;DEC\r\n\r\nD1;01;10;\xa0Ação;2020;2;2;FEC\n")
    write(scratch, "notes.txt", "not an extract\n")
    lines = read_csv_folder(spark, scratch)
    assert sorted((r.file_name, r.line_no) for r in lines.collect()) == [("a.csv", n) for n in (1, 2, 3, 4)]
    readings = {r.line_no: r for r in parse_csv_lines(lines).collect()}
    assert readings[2].DscConjUndConsumidoras == "São José"
    assert readings[4].DscConjUndConsumidoras == "\xa0Ação" and readings[4].SigIndicador == "FEC"


def test_large_files_are_split_and_numbered_exactly(spark, scratch):
    """File names with signs that paths give a meaning, subfolders, and files without lines or a last line break."""
    files = {"big é.csv": "".join(f"{i};ção\n" if i % 7 else "\n" for i in range(5000)), "100%25[1]{a}+b.csv": "x\n" * 900 + "last",
             "one.csv": "only", "empty.csv": ""}
    for name, text in files.items():
        write(scratch, name, text)
    for folder in ("year=2020", "plain", "folder.csv"):
        os.makedirs(os.path.join(scratch, folder))
        write(os.path.join(scratch, folder), "inside.csv", "no\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_csv_folder(spark, scratch)
        got = sorted(map(tuple, lines.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text]
    assert got == sorted(want)


def test_missing_folders_are_empty_and_unreadable_files_fail(spark, scratch):
    assert read_csv_folder(spark, os.path.join(scratch, "missing")).count() == 0
    assert read_csv_folder(spark, scratch).count() == 0
    write(scratch, "a.csv", "x\n")
    with pytest.raises(Exception, match="b.csv"):
        read_extracts(spark, [os.path.join(scratch, "a.csv"), os.path.join(scratch, "b.csv")])
