"""Folders of ``.xlsx`` workbooks read in parallel, one task per batch of files.

A workbook is a zip archive of XML parts and cannot be split, so files are the unit of parallelism:
``binaryFile`` lists the folder and each task decodes its files with the standard library
(``zipfile`` and ``xml.etree``), streaming rows out in Arrow batches through ``mapInPandas``.
Decoding yields text exactly as stored (shared or inline strings, numbers in plain notation, cached
formula values); naming and typing happen afterwards in Spark, with built-in expressions.

Every row carries ``_file``, ``_sheet`` (the sheet name or the label of a requested range) and
``_row`` (the 1-based row number in the sheet), so sheet order survives and blank "same as above"
cells can be filled downwards later.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampType

CELLS_SCHEMA = "_file string, _sheet string, _row bigint, _header boolean, cells array<string>"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_COLUMNS = ["_file", "_sheet", "_row", "_header", "cells"]
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_RANGE = re.compile(r"^(?:'?(?P<sheet>[^'!]+)'?!)?(?P<c0>[A-Z]+)(?P<r0>[0-9]+):(?P<c1>[A-Z]+)(?P<r1>[0-9]+)$")
# Day zero of workbook date serial numbers (the 1900 date system).
SERIAL_EPOCH = "1899-12-30"
# First serial number past 9999-12-31, the last date a workbook can hold.
MAX_SERIAL = 2958466


def column_index(letters: str) -> int:
    """0-based index of a column name: A -> 0, Z -> 25, AA -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def parse_range(address: str) -> tuple[str | None, int, int, int, int]:
    """``'120'!A1:F135`` -> (sheet, first col, first row, last col, last row), 0-based columns."""
    m = _RANGE.match(address.replace("$", ""))
    if not m:
        raise ValueError(f"not a cell range: {address}")
    return (m["sheet"], column_index(m["c0"]), int(m["r0"]), column_index(m["c1"]), int(m["r1"]))


def _text(el) -> str:
    """Text of a string cell; characters that XML cannot hold are stored as ``_x`` and four hex digits."""
    text = "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def header_names(cells: Sequence[str | None]) -> list[str]:
    """Column names of a header row; unnamed and repeated ones are called by position (``c0``, ``c1``, ...)."""
    return [name if name and name not in cells[:i] else f"c{i}" for i, name in enumerate(cells)]


def _sheet_paths(zf: zipfile.ZipFile) -> dict[str, str]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    out = {}
    for s in book.iterfind("m:sheets/m:sheet", _NS):
        target = targets[s.get(f"{{{_NS['r']}}}id")].lstrip("/")
        out[s.get("name")] = target if target.startswith("xl/") else f"xl/{target}"
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iterfind("m:si", _NS)]


def iter_sheet_rows(zf: zipfile.ZipFile, part: str, shared: Sequence[str],
                    bounds: tuple[int, int, int, int] | None) -> Iterator[tuple[int, list[str | None]]]:
    """Stream (row number, cell texts) of one sheet part; absent cells are None."""
    c0, r0, c1, r1 = bounds if bounds else (0, 1, None, None)
    with zf.open(part) as fh:
        for _, el in ET.iterparse(fh, events=("end",)):
            if el.tag != f"{{{_NS['m']}}}row":
                continue
            rnum = int(el.get("r"))
            if rnum < r0 or (r1 is not None and rnum > r1):
                el.clear()
                continue
            cells: dict[int, str | None] = {}
            for c in el.iterfind("m:c", _NS):
                m = _REF.match(c.get("r", ""))
                if not m:
                    continue
                idx = column_index(m[1])
                if idx < c0 or (c1 is not None and idx > c1):
                    continue
                kind, v = c.get("t", "n"), c.find("m:v", _NS)
                if kind == "s":
                    value = shared[int(v.text)] if v is not None else None
                elif kind == "inlineStr":
                    is_el = c.find("m:is", _NS)
                    value = _text(is_el) if is_el is not None else None
                elif kind == "e":
                    value = None
                else:
                    value = v.text if v is not None else None
                cells[idx - c0] = value
            width = (c1 - c0 + 1) if c1 is not None else (max(cells) + 1 if cells else 0)
            yield rnum, [cells.get(i) for i in range(width)]
            el.clear()


def _decode(sheet: str | None, ranges: Mapping[str, str] | None, names: Sequence[str] | None = None):
    """A task's reader. With ``names``, body rows hold the cells under these names in their own sheet's header."""
    plan = ([(label, *parse_range(addr)) for label, addr in ranges.items()] if ranges
            else [(sheet, sheet, None, None, None, None)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    parts = _sheet_paths(zf)
                    shared = _shared_strings(zf)
                    for label, name, c0, r0, c1, r1 in plan:
                        name = name or next(iter(parts))
                        if name not in parts:
                            continue
                        bounds = None if c0 is None else (c0, r0, c1, r1)
                        rows, first, places = [], True, [None] * len(names or ())
                        for rnum, cells in iter_sheet_rows(zf, parts[name], shared, bounds):
                            is_header = first if r0 is None else rnum == r0
                            if names and is_header:
                                found = header_names(cells)
                                places = [found.index(n) if n in found else None for n in names]
                            elif names:
                                cells = [cells[i] if i is not None and i < len(cells) else None for i in places]
                            rows.append((path, label or name, rnum, is_header, cells))
                            first = False
                            if len(rows) >= 10_000:
                                yield pd.DataFrame(rows, columns=_COLUMNS)
                                rows = []
                        if rows:
                            yield pd.DataFrame(rows, columns=_COLUMNS)

    return run


def read_workbook_cells(spark: SparkSession, path: str, sheet: str | None = None,
                        ranges: Mapping[str, str] | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Raw cells of one sheet (or of labelled ranges such as ``{"120": "'120'!A1:F135"}``) of
    every workbook under ``path``: ``(_file, _sheet, _row, _header, cells)``, where ``_header``
    marks the first row of each sheet or range. With ``names``, the rows below it hold the cells of these columns."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(_decode(sheet, ranges, names), CELLS_SCHEMA)


def timestamp_text(cell: Column, timestamp_format: str | None) -> Column:
    """Text to a timestamp: in the given pattern, taken as UTC, or in ISO form without one. Null when it does not fit."""
    if timestamp_format is None:
        return F.try_to_timestamp(cell)
    return F.try_to_timestamp(F.concat(cell, F.lit(" UTC")), F.lit(f"{timestamp_format} VV"))


def _typed(cell: Column, dtype, timestamp_format: str | None) -> Column:
    """Cell text to a declared type; date cells are serial day numbers or text."""
    if isinstance(dtype, DateType):
        serial = cell.try_cast("double")
        in_range = (serial >= 0) & (serial < MAX_SERIAL)
        from_serial = F.when(in_range, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(serial).cast("int")))
        return F.coalesce(from_serial, F.try_to_date(cell))
    if isinstance(dtype, TimestampType):
        serial = cell.try_cast("decimal(20,10)")
        in_range = (serial >= 0) & (serial < MAX_SERIAL)
        from_serial = F.when(in_range, F.timestamp_seconds(F.round((serial - F.lit(25569)) * F.lit(86400), 3)))
        return F.coalesce(from_serial, timestamp_text(cell, timestamp_format))
    return cell.try_cast(dtype)


def read_workbooks(spark: SparkSession, path: str, sheet: str | None = None, *,
                   ranges: Mapping[str, str] | None = None, schema: StructType | str | None = None,
                   header: bool = True, empty_as_null: bool = False, timestamp_format: str | None = None) -> DataFrame:
    """Read a named sheet (or labelled cell ranges) from every workbook in a folder.

    With ``header`` the first row of each sheet or range names its columns and is not returned. Columns are
    matched by these names, so sheets may order them differently; a column that a sheet lacks is null there. Without
    ``schema`` all columns of all headers are returned as text; without ``header`` a schema goes by position.
    ``timestamp_format`` is the pattern of timestamps written as text, taken as UTC.
    Empty text stays ``''`` unless ``empty_as_null``; an absent cell is always null.
    """
    cells = read_workbook_cells(spark, path, sheet, ranges)
    if schema is not None:
        struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        fields = [(f.name, f.dataType) for f in struct.fields]
    elif header:
        # Distinct header rows reach the driver, not one per file.
        heads = cells.where("_header").groupBy("cells").agg(F.min(F.struct("_file", "_sheet")).alias("at")).orderBy("at")
        fields = [(n, None) for n in dict.fromkeys(n for r in heads.collect() for n in header_names(r["cells"]))]
    else:
        width = cells.agg(F.max(F.size("cells"))).first()[0] or 0
        fields = [(f"c{i}", None) for i in range(width)]
    body = read_workbook_cells(spark, path, sheet, ranges, [n for n, _ in fields]).where("NOT _header") if header else cells
    cols = []
    for i, (name, dtype) in enumerate(fields):
        cell = F.get(F.col("cells"), i)
        if empty_as_null:
            cell = F.when(cell != "", cell)
        cols.append((cell if dtype is None else _typed(cell, dtype, timestamp_format)).alias(name))
    return body.select(F.col("_file"), F.col("_sheet"), F.col("_row"), *cols)
