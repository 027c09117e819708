"""Reading the first sheet of every workbook (.xlsx) in a folder.

Files are loaded with Spark's ``binaryFile`` source and decoded on the executors with
``mapInPandas`` (``zipfile`` and ``xml.etree``), one file at a time, so no workbook
passes through the driver. Cells come out as text; date-time cells (serial day numbers)
become ISO timestamps; Spark then casts every column to the declared schema.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


REVENUE_SOURCE_SCHEMA = (
    "transaction_id string, transaction_timestamp timestamp_ntz, order_id string, "
    "customer_full_name string, customer_country string, product_name string, sales_channel string, "
    "payment_method string, currency_code string, unit_price decimal(12,2), quantity int, "
    "discount_amount decimal(12,2), tax_amount decimal(12,2), shipping_amount decimal(12,2), "
    "revenue decimal(14,2)"
)

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}


class WorkbookError(ValueError):
    """A workbook that cannot be read, such as one without any sheet."""


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def serial_to_iso(serial: str) -> str:
    """An Excel serial day number as ``yyyy-MM-dd HH:mm:ss.ffffff``, exact to the microsecond."""
    # cells hold doubles: round the double's exact value, not its shortest decimal text
    micros = (Decimal(float(serial)) * 86_400_000_000).to_integral_value()
    return (_EXCEL_EPOCH + dt.timedelta(microseconds=int(micros))).strftime("%Y-%m-%d %H:%M:%S.%f")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format is a date or time."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def first_sheet_rows(content: bytes, path: str) -> list[list[str | None]]:
    """All rows of the first sheet as text cells (header row first)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = wb.findall("m:sheets/m:sheet", _NS)
        if not sheets:
            raise WorkbookError(f"{path}: workbook has no sheet")
        rid = sheets[0].get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iterfind("rel:Relationship", _NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in sst.iterfind("m:si", _NS)]
        dates = _date_styles(z)
        sheet = ET.fromstring(z.read(sheet_path))
    rows = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iterfind("m:c", _NS)):
            idx = _col_index(c.get("r")) if c.get("r") else pos
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "n" and int(c.get("s", "0")) in dates:
                value = serial_to_iso(v.text)
            else:
                value = v.text
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _decoder(columns: list[str]):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = first_sheet_rows(bytes(content), path)
                if not rows:
                    continue
                header = [str(h) if h is not None else "" for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                missing = [c for c in columns if c not in pos]
                if missing:
                    raise WorkbookError(f"{path}: first sheet lacks columns {missing}")
                data = {c: [r[pos[c]] if pos[c] < len(r) else None for r in rows[1:]] for c in columns}
                yield pd.DataFrame(data, dtype=object)

    return decode


def scan_workbooks(spark: SparkSession, folder: str, schema: str = REVENUE_SOURCE_SCHEMA) -> DataFrame:
    """One row per data row of the first sheet of every ``.xlsx`` file, typed by ``schema``."""
    typed = StructType.fromDDL(schema)
    columns = [f.name for f in typed.fields]
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    text = StructType([StructField(c, StringType()) for c in columns])
    raw = files.mapInPandas(_decoder(columns), text)
    out = []
    for f in typed.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (IntegerType, LongType)):
            c = c.cast("decimal(38,10)")
        out.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*out)
