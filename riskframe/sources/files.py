"""Parallel, fault-tolerant readers for raw source files in five formats.

The input has one row per file, with `file_name` and `file_bytes`. Any other columns, such as
`file_id`, are file metadata and are copied to each output record. Records also have:

- `status`: `ACCEPTED`, `REJECTED` (malformed line) or `UNREADABLE` (one row per unreadable file).
  A readable file with no records produces one row with a null status.
- `key` and `values`: the customer key and typed columns of an accepted record. The columns are
  nested in `values` under the source name.
- `reason` and `raw`: why the line or file was quarantined, and the original line.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    explode_outer,
    from_json,
    get,
    isnull,
    length,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskframe.functions.numbers import parse_double, parse_money, parse_integer
from riskframe.operators.frames import create_small_df, union_all
from riskframe.operators.joins import outer_join
from riskframe.schema import KEY, MONEY, SOURCES, Source
from riskframe.sources import decoders
from riskframe.storage import VersionedFolder, new_shared_path

logger = logging.getLogger(__name__)

ACCEPTED = "accepted"
REJECTED = "rejected"
UNREADABLE = "unreadable"

# Strings treated as null (exact match) in formats that have no native null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A")
_FORMATS_WITH_NULL_TOKENS = ("csv", "xml", "xlsx")

_RECORD_COLUMNS = ("status", "key", "values", "reason", "raw")

# A field may start with a quoted section, which can be multiline or unclosed in a truncated file.
# Records start on non-blank lines. Possessive quantifiers avoid stack overflows on long values.
_CSV_QUOTED = r'"((?:[^"]++|"")*+)"?'
_CSV_FIELD = rf"(?:{_CSV_QUOTED})?+(?:[^,\r\n]++|\r(?=[^\n]))*+"
CSV_FIELDS = rf"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"
_CSV_RECORD = rf"(?<![^\n])(?![ \t\r]*+(?:\n|\z)){CSV_FIELDS}"

_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def read_records(files: DataFrame, sources: Sequence[Source] = SOURCES) -> DataFrame:
    """Read typed records from every file whose name matches one of the sources."""
    return cast_to_declared_types(
        decode_records(repartition_for_decoding(files), sources), sources
    )


def repartition_for_decoding(files: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions, so that decoding uses all cores."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(cores) if files.rdd.getNumPartitions() < cores / 2 else files
    )


def decode_records(
    files: DataFrame, sources: Sequence[Source], declared: bool = True
) -> DataFrame:
    """Decode files into untyped records without `key`; `values` lists the declared fields as text.

    If `declared` is false, `values` instead maps the name of each non-null field to its text.
    """
    readers = {"jsonl": _decode_json_records, "csv": _decode_csv_records}
    readers |= dict.fromkeys(["xml", "parquet", "xlsx"], _decode_records_in_python)
    decoded_dfs = []
    for reader in dict.fromkeys(readers[source.file_format] for source in sources):
        sources_by_file = {
            s.file_name: s for s in sources if readers[s.file_format] is reader
        }
        decoded_dfs.append(
            reader(
                files.filter(col("file_name").isin(*sources_by_file)),
                sources_by_file,
                declared,
            )
        )
    records = union_all(decoded_dfs)
    if declared:
        return records
    null_token_files = [
        s.file_name for s in sources if s.file_format in _FORMATS_WITH_NULL_TOKENS
    ]

    def has_value(_: Column, text: Column) -> Column:
        is_null_token = col("file_name").isin(null_token_files) & text.isin(
            *NULL_TOKENS
        )
        return text.isNotNull() & ~is_null_token

    return records.withColumn("values", map_filter("values", has_value))


def cast_to_declared_types(records: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Cast the output of `decode_records` to the declared types; invalid values become null."""
    raw_values, source_structs = col("values"), []
    for source in sources:
        columns = [
            _cast_value(get(raw_values, index), data_type, source.file_format).alias(
                name
            )
            for index, (name, data_type) in enumerate(source.columns.items(), start=1)
        ]
        is_source_record = (
            col("file_name") == source.file_name
        ) & raw_values.isNotNull()
        source_structs.append(
            when(is_source_record, struct(columns)).alias(source.name)
        )
    key = parse_integer(get(raw_values, 0), "bigint")
    return records.withColumns({"key": key, "values": struct(source_structs)})


def run_decoder(
    files: DataFrame, decoder: Callable, input_col: str, declared: bool
) -> DataFrame:
    """Like `decode_records`, using a decoder that replaces `input_col` via `to_record_batches`."""
    column_types = {
        "values": "array<string>" if declared else "map<string,string>",
        "damage": "string",
    }
    output_cols = {
        name: lit(None).cast(data_type) for name, data_type in column_types.items()
    }
    df = files.mapInArrow(
        decoder, files.drop(input_col).withColumns(output_cols).schema
    )
    status = when(col("damage").isNotNull(), UNREADABLE)
    status = status.when(col("values").isNotNull(), ACCEPTED)
    df = df.withColumns({"status": status, "raw": lit(None).cast("string")})
    return df.withColumnRenamed("damage", "reason")


def build_missing_file_records(
    spark: SparkSession, sources: Iterable[Source]
) -> DataFrame:
    """Build one `UNREADABLE` record per source to report that its file is missing."""
    rows = [(source.file_name, UNREADABLE, "absent") for source in sources]
    return create_small_df(
        spark, rows, "file_name string, status string, reason string"
    )


def store_records(records: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """Materialize records partitioned by source, and copy bad records to `quarantine_dir`."""
    spark = records.sparkSession
    folder = new_shared_path(spark, "records")
    records.write.partitionBy("file_name").parquet(folder)
    stored_df = (
        spark.read.schema(records.schema).parquet(folder).select(records.columns)
    )
    with VersionedFolder(
        spark, quarantine_dir or new_shared_path(spark, "quarantine")
    ).writing() as path:
        select_quarantined_records(stored_df).write.parquet(path)
    logger.info("Rejected records and unreadable files are listed in %s", path)
    return stored_df


def select_source_records(
    records: DataFrame, source: Source, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, key and declared columns of a source's accepted records."""
    is_accepted = (col("file_name") == source.file_name) & (col("status") == ACCEPTED)
    key = col("key").alias(source.key)
    return records.filter(is_accepted).select(*keep, key, f"values.{source.name}.*")


def join_records(
    records: DataFrame, within: Sequence[str] = (), sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Full outer join the sources' stored records on the customer key."""
    tables = [
        select_source_records(records, s, within).withColumnRenamed(s.key, KEY)
        for s in sources
    ]
    return outer_join(tables, KEY, within)


def select_quarantined_records(records: DataFrame) -> DataFrame:
    """Select rejected records and unreadable files, with their file metadata and failure reason."""
    return records.filter(col("status").isin(REJECTED, UNREADABLE)).drop(
        "key", "values"
    )


def summarize_files(records: DataFrame) -> DataFrame:
    """Compute `is_readable`, `n_records`, `n_rejected` and `n_null_keys` for each file."""
    status = col("status")
    return records.groupBy(*records.drop(*_RECORD_COLUMNS).columns).agg(
        (count_if(status == UNREADABLE) == 0).alias("is_readable"),
        count_if(status == ACCEPTED).alias("n_records"),
        count_if(status == REJECTED).alias("n_rejected"),
        count_if((status == ACCEPTED) & isnull("key")).alias("n_null_keys"),
    )


def _decode_json_records(
    files: DataFrame, sources: dict[str, Source], declared: bool
) -> DataFrame:
    """Decode JSON Lines fields as text, so one invalid value does not affect the other fields."""
    lines = F.filter(split(_file_text(), r"\r?\n"), lambda line: line.rlike(r"\S"))
    df = _explode_lines(files, lines)
    # Spark ignores content after the first JSON value, so wrap the line in an array ending in a
    # sentinel it cannot contain: its own hash. The parser only reaches it after a complete object.
    sentinel = xxhash64("_line").cast("string")
    wrapped = concat(lit("["), "_line", lit(',{"seal":"'), sentinel, lit('"}]'))
    objects = from_json(wrapped, "array<map<string,string>>", _JSON_OPTIONS)
    df = df.withColumn("_objects", _prevent_inlining(objects))
    record = get("_objects", 0)

    def extract_field(name: Column) -> Column:
        # The parser returns unquoted NaN and Infinity literals wrapped in quotes.
        text = record[name]
        number = when(text.isin('"Infinity"', '"-Infinity"'), replace(text, lit('"')))
        return number.when(text != '"NaN"', text)

    names = (
        _declared_field_names(sources) if declared else array_distinct(map_keys(record))
    )
    values = transform(names, extract_field)
    return _classify_lines(
        df,
        is_valid=record.isNotNull() & (get("_objects", 1)["seal"] == sentinel),
        values=values if declared else map_from_arrays(names, values),
        reason="not one JSON object",
    ).drop("_objects")


def _decode_csv_records(
    files: DataFrame, sources: dict[str, Source], declared: bool
) -> DataFrame:
    """Decode CSV using each file's own header; Spark's CSV reader would bind fields by position."""
    files = files.withColumn(
        "_lines", regexp_extract_all(_file_text(), lit(_CSV_RECORD), 0)
    )
    files = files.withColumn("_header", _parse_csv_fields(get("_lines", 0)))
    names = _declared_field_names(sources) if declared else array_distinct("_header")
    positions = transform(names, lambda name: array_position("_header", name))
    n_columns = size("_header")
    files = files.withColumns(
        {"_names": names, "_positions": positions, "_width": n_columns}
    )
    df = _explode_lines(files, F.slice("_lines", 2, size("_lines")))
    df = df.withColumn("_fields", _prevent_inlining(_parse_csv_fields(col("_line"))))
    values = transform(
        "_positions", lambda position: get("_fields", position.cast("int") - 1)
    )
    return _classify_lines(
        df,
        is_valid=size("_fields") <= col("_width"),
        values=values if declared else map_from_arrays("_names", values),
        reason="more fields than the header",
    ).drop("_lines", "_header", "_names", "_positions", "_width", "_fields")


def _decode_records_in_python(
    files: DataFrame, sources: dict[str, Source], declared: bool
) -> DataFrame:
    decoder = partial(decoders.decode_files, sources=sources, declared=declared)
    return run_decoder(files, decoder, "file_bytes", declared)


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters."""
    return explode_outer(array(expr))


def _file_text() -> Column:
    return regexp_replace(col("file_bytes").cast("string"), r"\A\x{FEFF}", "")


def _declared_field_names(sources: dict[str, Source]) -> Column:
    file_name = col("file_name")
    cases = [
        when(file_name == name, lit(list(s.fields))) for name, s in sources.items()
    ]
    return coalesce(*cases)


def _parse_csv_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, rf"\A{_CSV_QUOTED}", "$1")
        unescaped = replace(unquoted, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_CSV_FIELD})"), 1)
    return transform(fields, unquote)


def _explode_lines(files: DataFrame, lines: Column) -> DataFrame:
    files = files.withColumn("_is_empty", length("file_bytes") == 0)
    return files.withColumn("_line", explode_outer(lines)).drop("file_bytes")


def _classify_lines(
    df: DataFrame, is_valid: Column, values: Column, reason: str
) -> DataFrame:
    is_empty = col("_is_empty")
    line = col("_line")
    is_accepted = line.isNotNull() & coalesce(is_valid, lit(False))
    is_rejected = line.isNotNull() & ~is_accepted
    status = (
        when(is_empty, UNREADABLE)
        .when(is_accepted, ACCEPTED)
        .when(is_rejected, REJECTED)
    )
    return df.withColumns(
        {
            "status": status,
            "values": when(is_accepted, values),
            "reason": when(is_empty, "empty file").when(is_rejected, reason),
            "raw": when(is_rejected, line),
        }
    ).drop("_is_empty", "_line")


def _cast_value(text: Column, data_type: str, file_format: str) -> Column:
    if data_type == MONEY:
        return parse_money(text)
    if data_type == "double":
        return parse_double(text)
    if data_type != "string":
        return parse_integer(text, data_type)
    if file_format in _FORMATS_WITH_NULL_TOKENS:
        return when(~text.isin(*NULL_TOKENS), text)
    return text
