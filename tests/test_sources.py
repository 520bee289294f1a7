"""Connectors: CSV and JSON payloads round-trip without loss, workbooks decode, JDBC options are wired."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tableflow.plans.borrowers import RAW_COLUMNS
from tableflow.sources.files import read_csv, read_payloads, write_csv, write_payloads
from tableflow.sources.jdbc import load_keyed_jdbc, read_jdbc, write_jdbc
from tableflow.sources.sinks import LoadRefused
from tableflow.sources.tables import read_table
from tableflow.sources.workbooks import column_index, parse_range, read_workbooks


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_text(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "borrowers").where(F.col("purpose").isNotNull())
    path = str(tmp_path / "borrowers_csv")
    write_csv(raw.na.fill(""), path)
    back = read_csv(spark, path, columns=RAW_COLUMNS)
    assert back.schema.simpleString() == "struct<" + ",".join(f"{c}:string" for c in RAW_COLUMNS) + ">"
    assert _same(back.na.fill(""), raw.na.fill(""))


def test_payload_folder_round_trip(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "weather_payloads")
    path = str(tmp_path / "landed")
    write_payloads(raw, path)
    assert _same(read_payloads(spark, path), raw)


class _Recorder:
    """Stands in for a DataFrameReader/Writer: records options and the final call (no database)."""

    def __init__(self):
        self.options, self.calls = {}, []

    def format(self, name):
        self.calls.append(("format", name))
        return self

    def mode(self, name):
        self.calls.append(("mode", name))
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        self.calls.append(("load",))
        return "loaded"

    def save(self):
        self.calls.append(("save",))


def test_jdbc_reader_options():
    class Session:
        read = _Recorder()

    out = read_jdbc(Session(), "jdbc:example://db/x", "tickets", properties={"user": "u"},
                    partition_column="objectid", lower_bound=0, upper_bound=100, num_partitions=8)
    opts = Session.read.options
    assert out == "loaded" and ("format", "jdbc") in Session.read.calls
    assert opts["dbtable"] == "tickets" and opts["partitionColumn"] == "objectid" and opts["numPartitions"] == 8
    assert opts["lowerBound"] == 0 and opts["upperBound"] == 100 and opts["user"] == "u"
    with pytest.raises(ValueError):
        read_jdbc(Session(), "jdbc:example://db/x", "t", query="select 1")
    with pytest.raises(ValueError):
        read_jdbc(Session(), "jdbc:example://db/x", "t", partition_column="objectid")
    Session.read = _Recorder()
    read_jdbc(Session(), "jdbc:example://db/x", query="SELECT 1")
    assert Session.read.options["query"] == "SELECT 1" and "dbtable" not in Session.read.options


def test_jdbc_writer_options_and_keyed_refusal(spark, small_dir):
    class Frame:
        write = _Recorder()

    write_jdbc(Frame(), "jdbc:example://db/x", "readings", "overwrite", column_types="city VARCHAR(255)",
               table_options="ENGINE=InnoDB", batch_size=500)
    opts, calls = Frame.write.options, Frame.write.calls
    assert ("mode", "overwrite") in calls and ("save",) in calls
    assert opts["createTableColumnTypes"] == "city VARCHAR(255)" and opts["createTableOptions"] == "ENGINE=InnoDB"
    assert opts["batchsize"] == 500 and opts["dbtable"] == "readings"
    staff = read_table(spark, small_dir, "staff_sheet").select("sheet_file", "sheet_row", "department")
    dup = staff.unionByName(staff.limit(1))
    with pytest.raises(LoadRefused):
        load_keyed_jdbc(dup, "jdbc:example://db/x", "staff", ["sheet_file", "sheet_row"],
                        "sheet_file STRING, sheet_row INT, department STRING")


# A tiny workbook written by hand for the test: two sheets, shared and inline strings,
# a blank cell, a date serial and a cached formula value.
_SHEET1 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
           '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr">'
           '<is><t>day</t></is></c></row>'
           '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>2</v></c><c r="C2"><v>45292</v></c></row>'
           '<row r="3"><c r="A3"><f>A2+1</f><v>8</v></c><c r="C3"><v>45293</v></c></row>'
           '</sheetData></worksheet>')
_STRINGS = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            '<si><t>code</t></si><si><t>name</t></si><si><t>Ann </t></si></sst>')
_BOOK = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
         'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
         '<sheet name="Other" sheetId="2" r:id="rId2"/><sheet name="Main" sheetId="1" r:id="rId1"/></sheets></workbook>')
_RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
         '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
         '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
_SHEET2 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
           '<row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>')


def _workbook(folder):
    os.makedirs(folder, exist_ok=True)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", _BOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", _RELS)
        zf.writestr("xl/sharedStrings.xml", _STRINGS)
        zf.writestr("xl/worksheets/sheet1.xml", _SHEET1)
        zf.writestr("xl/worksheets/sheet2.xml", _SHEET2)
    with open(os.path.join(folder, "book.xlsx"), "wb") as fh:
        fh.write(buf.getvalue())


def test_workbook_sheet_and_range(spark, tmp_path):
    folder = str(tmp_path / "books")
    _workbook(folder)
    df = read_workbooks(spark, folder, "Main", schema="code INT, name STRING, day DATE")
    rows = sorted((r._row, r.code, r.name, str(r.day)) for r in df.collect())
    assert rows == [(2, 7, "Ann ", "2024-01-01"), (3, 8, None, "2024-01-02")]
    text = read_workbooks(spark, folder, "Main")
    assert text.columns == ["_file", "_sheet", "_row", "code", "name", "day"]
    ranged = read_workbooks(spark, folder, ranges={"part": "'Main'!A2:B3"}, header=False)
    assert sorted((r._sheet, r.c0, r.c1) for r in ranged.collect()) == [("part", "7", "Ann "), ("part", "8", None)]


def test_cell_addresses():
    assert [column_index(c) for c in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]
    assert parse_range("'120'!A1:F135") == ("120", 0, 1, 5, 135)
    assert parse_range("B2:C3") == (None, 1, 2, 2, 3)


def test_extracts_are_matched_by_each_files_own_header(spark, tmp_path):
    from tableflow.sources.extracts import read_extracts

    (tmp_path / "deep").mkdir()
    (tmp_path / "a.csv").write_text('﻿code,name,at\n7,"two\nlines, ""quoted""",02-29-2024 10:00:00\n,"",soon\n')
    (tmp_path / "deep" / "b.csv").write_text("extra,name,code\nx, Ann ,8\n", newline="\r\n")
    (tmp_path / "empty.csv").write_text("")
    _workbook(str(tmp_path / "books"))  # its first sheet has a header row with other names only
    got = read_extracts(spark, str(tmp_path), "code INT, name STRING, at TIMESTAMP", "MM-dd-yyyy HH:mm:ss")
    rows = sorted((r.code or 0, r.name, r.at and r.at.isoformat(), r.source_file.rsplit("/", 1)[1]) for r in got.collect())
    assert rows == [(0, "", None, "a.csv"), (7, 'two\nlines, "quoted"', "2024-02-29T10:00:00", "a.csv"), (8, " Ann ", None, "b.csv")]


def test_cleansing_takes_a_csv_extract(spark, small_dir, tmp_path):
    from tableflow.plans.borrowers import clean_borrowers

    raw = read_table(spark, small_dir, "borrowers")
    write_csv(raw, str(tmp_path / "csv"))
    assert _same(clean_borrowers(read_csv(spark, str(tmp_path / "csv"), columns=RAW_COLUMNS)), clean_borrowers(raw))
