"""Decoders for file formats that Spark cannot read or validate from a binary column.

They run on the executors and stream each file's records as strings. Type casting is left to Spark.
"""

import io
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import batched
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from riskframe.schema import Source

Record = dict[str, str | None]

_RECORDS_PER_BATCH = 10_000


class CorruptFileError(Exception):
    """Raised when a file is truncated or malformed. Any other error fails the job."""


def decode_files(
    batches: Iterator[pa.RecordBatch], sources: Mapping[str, Source], declared: bool
) -> Iterator[pa.RecordBatch]:
    """Expand `file_bytes` into rows via `to_record_batches`. `sources` is keyed by file name."""

    def decode_atomically(file_row: pa.RecordBatch) -> Iterator[pa.Array]:
        stream = pa.BufferReader(file_row["file_bytes"][0].as_py())
        yield from list(
            decode(stream, sources[file_row["file_name"][0].as_py()], declared)
        )

    for file_row in iter_single_row_batches(batches):
        yield from to_record_batches(
            file_row.drop_columns("file_bytes"), decode_atomically(file_row), declared
        )


def decode(
    stream: pa.NativeFile, source: Source, declared: bool, row_group: int | None = None
) -> Iterator[pa.Array]:
    """Yield batches of records: lists of the source's fields if `declared`, else maps of all fields."""
    names = list(source.fields) if declared else None
    if source.file_format == "parquet":
        yield from _read_parquet_values(stream, names, row_group)
        return
    is_xml = source.file_format == "xml"
    records = (
        read_xml_records(stream, source.row_tag)
        if is_xml
        else read_workbook_records(stream)
    )
    for batch in batched(records, _RECORDS_PER_BATCH):
        values = (
            [[record.get(name) for name in names] for record in batch]
            if declared
            else batch
        )
        yield pa.array(values, _values_type(declared))


def to_record_batches(
    file_row: pa.RecordBatch, records: Iterable[pa.Array], declared: bool
) -> Iterator[pa.RecordBatch]:
    """Repeat the file's metadata row for each record, appending the record as `values`.

    If the file is empty or corrupt, a final row with null `values` is emitted. For a corrupt file,
    its `damage` column holds the error message.
    """

    def build_batch(
        values: pa.Array, error_message: str | None = None
    ) -> pa.RecordBatch:
        batch = file_row.take(pa.repeat(0, len(values))).append_column("values", values)
        return batch.append_column(
            "damage", pa.repeat(error_message, len(values)).cast(pa.string())
        )

    null_record = pa.nulls(1, _values_type(declared))
    is_empty = True
    try:
        for values in records:
            is_empty = False
            yield build_batch(values)
    except CorruptFileError as error:
        yield build_batch(null_record, str(error))
    else:
        if is_empty:
            yield build_batch(null_record)


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row as a single-row batch."""
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def read_xml_records(stream: pa.NativeFile, row_tag: str | None) -> Iterator[Record]:
    """Yield a record for each child of the root matching `row_tag`, or for every child if None.

    An element's attributes and child elements become the record's fields.
    """
    element_stack = []
    for event, element in _iter_xml_events(stream, ("start", "end")):
        if event == "start":
            element_stack.append(element)
            continue
        element_stack.pop()
        if len(element_stack) == 1:
            if row_tag in (None, _local_name(element.tag)):
                fields = element.attrib | {child.tag: child.text for child in element}
                yield {_local_name(name): text for name, text in fields.items()}
            element_stack[0].remove(element)


def read_workbook_records(stream: pa.NativeFile) -> Iterator[Record]:
    """Yield records from a workbook's first sheet, using the first row as the header."""
    with _translate_decode_errors(BadZipFile, EOFError, zlib.error), _open_archive(
        stream
    ) as archive:
        with _translate_decode_errors(
            LookupError, ValueError, RuntimeError, ElementTree.ParseError
        ):
            sheet_path, shared_strings = _find_first_sheet(archive)
            sheet_stream = archive.open(sheet_path)
        header = None
        for _, element in _iter_xml_events(sheet_stream, ("end",)):
            if _local_name(element.tag) != "row":
                continue
            cells = _cells(element, shared_strings)
            element.clear()
            if header is None:
                header = cells
            else:
                yield {
                    name: cells.get(column_number)
                    for column_number, name in header.items()
                }


def translate_parquet_errors() -> AbstractContextManager[None]:
    """Return a context manager that re-raises Parquet decoding errors as `CorruptFileError`."""
    return _translate_decode_errors(
        pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError, UnicodeError
    )


@contextmanager
def _translate_decode_errors(*errors: type[Exception]) -> Iterator[None]:
    try:
        yield
    except errors as error:
        # An errno indicates a storage failure rather than corrupt content.
        if getattr(error, "errno", None):
            raise
        raise CorruptFileError(f"{type(error).__name__}: {error}") from error


def _values_type(declared: bool) -> pa.DataType:
    return pa.list_(pa.string()) if declared else pa.map_(pa.string(), pa.string())


def _iter_xml_events(stream: pa.NativeFile, events: Sequence[str]) -> Iterator[tuple]:
    # The parser raises LookupError or ValueError for unsupported encodings.
    with _translate_decode_errors(ElementTree.ParseError, LookupError, ValueError):
        yield from ElementTree.iterparse(stream, events)


def _open_archive(stream: pa.NativeFile) -> ZipFile:
    with _translate_decode_errors(ValueError, NotImplementedError):
        return ZipFile(io.BytesIO(stream.read()))


def _read_parquet_batches(
    stream: pa.NativeFile, names: Sequence[str] | None, row_group: int | None
) -> Iterator[pa.RecordBatch]:
    with translate_parquet_errors():
        parquet_file = pq.ParquetFile(stream)
        row_groups = None if row_group is None else [row_group]
        columns = names and [
            name for name in names if name in parquet_file.schema_arrow.names
        ]
        yield from parquet_file.iter_batches(
            _RECORDS_PER_BATCH, row_groups, columns, use_threads=False
        )


def _read_parquet_values(
    stream: pa.NativeFile, names: Sequence[str] | None, row_group: int | None
) -> Iterator[pa.Array]:
    """Read only the requested columns, keeping the data in Arrow from the file to Spark."""
    for batch in _read_parquet_batches(stream, names, row_group):
        string_cols = dict(zip(batch.column_names, map(_as_text, batch.columns)))
        fields, nulls = names or list(string_cols), pa.nulls(len(batch), pa.string())
        indices = (
            np.arange(len(fields) * len(batch))
            .reshape(len(fields), len(batch))
            .T.ravel()
        )
        values = pa.concat_arrays(
            [nulls[:0], *(string_cols.get(name, nulls) for name in fields)]
        ).take(indices)
        offsets = np.arange(len(batch) + 1) * len(fields)
        if names:
            yield pa.ListArray.from_arrays(offsets, values)
        else:
            keys = pa.array(fields, pa.string()).take(indices // len(batch))
            yield pa.MapArray.from_arrays(offsets, keys, values)


def _as_text(column: pa.Array) -> pa.Array:
    """Cast a column to strings. Numbers round-trip exactly, and NaN becomes null."""
    if pa.types.is_floating(column.type):
        column = column.cast(pa.float64())
        column = pc.if_else(pc.is_nan(column), None, column)
    try:
        return column.cast(pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.array(
            [None if v is None else str(v) for v in column.to_pylist()], pa.string()
        )


def _find_first_sheet(archive: ZipFile) -> tuple[str, list[str]]:
    """Return the first sheet's path in the archive and the workbook's shared strings."""
    paths_by_id, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        paths_by_id[relationship.attrib["Id"]] = path
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _decode_workbook_string(item)
                for item in ElementTree.fromstring(archive.read(path))
            ]
    sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    attributes = {_local_name(name): value for name, value in sheet.attrib.items()}
    return paths_by_id[attributes["id"]], shared_strings


def _cells(
    row: ElementTree.Element, shared_strings: Sequence[str]
) -> dict[int, str | None]:
    """Return a row's cell values by column number. Cells without an address use the next column."""
    cells, column_number = {}, 0
    for cell in row:
        column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
        for child in cell:
            tag = _local_name(child.tag)
            if tag == "is":
                cells[column_number] = _decode_workbook_string(child)
            elif tag == "v" and child.text and cell.get("t") != "e":
                is_shared, text = cell.get("t") == "s", child.text
                cells[column_number] = (
                    _get_shared_string(shared_strings, text) if is_shared else text
                )
    return cells


def _get_shared_string(shared_strings: Sequence[str], number: str) -> str:
    try:
        return shared_strings[int(number)]
    except (IndexError, ValueError) as error:
        raise CorruptFileError(f"There is no shared string {number}") from error


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _decode_workbook_string(string: ElementTree.Element) -> str:
    """Decode a plain or rich text workbook string, resolving escapes such as `_x000D_`."""
    runs = string.findall("{*}t") or string.findall("{*}r/{*}t")
    text = "".join(run.text or "" for run in runs)
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
