"""Builders for synthetic source files, and a reference reader for delivered files."""

import csv
import io
import json
import math
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.schema import SOURCES

_NULL_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A"}
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def build_parquet_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def build_xlsx_bytes(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook whose first tab contains `rows_xml` but is stored as sheet2.xml."""
    members = {
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Loans" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData>"
        "</worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def read_deliveries(data_dir: str) -> list[dict]:
    """Return each delivered file's metadata, typed `records`, `n_rejected` and `is_readable`."""
    parsers = {
        "jsonl": _parse_jsonl,
        "csv": _parse_csv,
        "xml": _parse_xml,
        "parquet": _parse_parquet,
        "xlsx": _parse_xlsx,
    }
    sources = {source.file_name: source for source in SOURCES}
    files = pq.read_table(f"{data_dir}/delivered_files.parquet").to_pylist()
    for file in files:
        source, content = sources[file["file_name"]], file.pop("file_bytes")
        try:
            records, file["is_readable"] = list(
                parsers[source.file_format](content)
            ), bool(content)
        except (BadZipFile, ExpatError, pa.ArrowInvalid):
            records, file["is_readable"] = [], False
        file["n_rejected"] = records.count(None)
        file["records"] = [
            tuple(
                _cast_value(record.get(name), dtype)
                for name, dtype in source.fields.items()
            )
            for record in records
            if record is not None
        ]
    return files


def _parse_jsonl(content):
    for line in filter(str.strip, content.decode("utf-8-sig").split("\n")):
        try:
            yield json.loads(line)
        except ValueError:
            yield None


def _parse_csv(content):
    for record in csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline="")):
        yield None if None in record else record


def _parse_xml(content):
    for record in minidom.parseString(content).getElementsByTagName("record"):
        children = {
            child.tagName: _extract_text(child)
            for child in record.getElementsByTagName("*")
        }
        yield dict(record.attributes.items()) | children


def _parse_parquet(content):
    return pq.read_table(pa.BufferReader(content)).to_pylist()


def _parse_xlsx(content):
    archive = ZipFile(io.BytesIO(content))

    def find_elements(member, tag):
        if f"xl/{member}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{member}")).getElementsByTagName(
            tag
        )

    shared_strings = [
        _extract_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet_path = targets[
        find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ]

    def read_cell(cell):
        return (
            shared_strings[int(_extract_text(cell))]
            if cell.getAttribute("t") == "s"
            else _extract_text(cell)
        )

    header, *rows = (
        {cell.getAttribute("r")[0]: read_cell(cell) for cell in row.childNodes}
        for row in find_elements(first_sheet_path, "row")
    )
    return [
        {header[col_letter]: text for col_letter, text in row.items()} for row in rows
    ]


def _extract_text(node):
    return node.nodeValue or "".join(map(_extract_text, node.childNodes))


def _cast_value(value, dtype):
    if value is None or value in _NULL_TOKENS:
        return None
    if dtype == "string":
        return value
    text = re.sub("[$,]", "", str(value)) if dtype == "money" else str(value)
    try:
        number = (int if dtype.endswith("int") else float)(text)
    except ValueError:
        return None
    return (
        number
        if text.isascii() and "_" not in text and not math.isnan(number)
        else None
    )
