"""Station workbooks (.xlsx) read in parallel as text rows.

Spark has no Excel source, so the files are listed and read whole with the
``binaryFile`` source and each file is parsed on an executor in
``mapInPandas``: an .xlsx file is a zip of XML parts, read here with
``zipfile`` and ``xml.etree``.  Files are spread over tasks, so many
workbooks are read in parallel; a single workbook is a few kilobytes to a
few megabytes and is parsed by one task.

Every cell is returned as text, as the loader received it: shared and
inline strings, numbers as written in the file (``20017.0`` stays so),
booleans as ``TRUE``/``FALSE``.  Empty cells are NULL.  Every sheet is read,
and each row becomes one output row with the file name, sheet name and row
number (1-based, as in the sheet); the header row of each sheet is kept
as a row like any other, as the raw station table keeps it.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = ["id_station", "nom_station", "ville", "altitude", "zone_geo",
          "capteur_type"]
ROW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()),
     T.StructField("sheet_name", T.StringType()),
     T.StructField("row_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in FIELDS])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/"
            "relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    """Concatenated text of ``<t>`` nodes (rich text has several runs)."""
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _shared_strings(z: zipfile.ZipFile, names: set[str]) -> list[str]:
    if "xl/sharedStrings.xml" not in names:
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target")
              for r in rels.findall("p:Relationship", _NS)}
    out = []
    for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        t = target[s.get(f"{{{_NS['r']}}}id")]
        path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(
            posixpath.join("xl", t))
        out.append((s.get("name"), path))
    return out


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find("m:is", _NS)
        return _text(node) if node is not None else None
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def parse_workbook(name: str, content: bytes, header_rows: int = 0,
                   width: int = len(FIELDS)) -> list[tuple]:
    """Rows of every sheet of one .xlsx file: (file, sheet, row, cells...).

    ``header_rows`` rows are skipped at the top of the first sheet only, as
    a loader with a header setting does; later sheets are read whole.
    """
    rows = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z, set(z.namelist()))
        for n, (sheet, path) in enumerate(_sheets(z)):
            root = ET.fromstring(z.read(path))
            data = root.find("m:sheetData", _NS)
            if data is None:
                continue
            for i, r in enumerate(data.findall("m:row", _NS), start=1):
                row_no = int(r.get("r", i))
                if n == 0 and row_no <= header_rows:
                    continue
                cells: list[str | None] = [None] * width
                for pos, c in enumerate(r.findall("m:c", _NS)):
                    ref = c.get("r")
                    col = (_column_index(_CELL_REF.match(ref).group(1))
                           if ref else pos)
                    if col < width:
                        cells[col] = _cell_value(c, shared)
                rows.append((name, sheet, row_no, *cells))
    return rows


def _relative(path: str, folder: str) -> str:
    """``path`` relative to ``folder`` (both may carry a URI scheme)."""
    base = folder.rstrip("/").split(":", 1)[-1].lstrip("/")
    plain = path.split(":", 1)[-1].lstrip("/")
    return plain[len(base):].lstrip("/") if plain.startswith(base) else (
        posixpath.basename(path))


def read_workbooks(spark: SparkSession, folder: str, header_rows: int = 1,
                   pattern: str = "*.xlsx") -> DataFrame:
    """Every row of every sheet of the workbooks under ``folder``, as text.

    The file name is the path below ``folder``.  The files are read whole
    (``binaryFile``) and parsed in parallel, each by one task.
    """
    cols = ROW_SCHEMA.fieldNames()

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            rows = []
            for path, content in zip(files["path"], files["content"]):
                rows.extend(parse_workbook(_relative(path, folder), content,
                                           header_rows))
            out = pd.DataFrame(rows, columns=cols)
            yield out.astype({"row_no": "int32"})

    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true")
             .load(folder).select("path", "content"))
    return files.mapInPandas(parse, ROW_SCHEMA)


def as_station_rows(rows: DataFrame, batch_id: int, load_ts) -> DataFrame:
    """Workbook rows tagged as one load batch, in the raw station table's
    layout, ready for staging and cleaning."""
    return rows.select(
        F.lit(batch_id).cast("long").alias("batch_id"), "source_file",
        "sheet_name", "row_no",
        F.lit(load_ts).cast("timestamp_ntz").alias("load_ts"), *FIELDS)
