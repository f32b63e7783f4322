"""Column names and expressions shared by the text operators."""

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    translate,
)

from riskframe.llm.ragged import slices_by_size

DOC_ID = "doc_id"
TEXT = "text"

# Approximate amount of text a task processes at a time, which bounds its memory usage.
BATCH_BYTES = 256 * 1024

TextFunction = Callable[[list[str]], pa.Array]


def text_or_empty(text: Column | str = TEXT) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with replacement characters."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same name."""
    struct_col = unique_column_name(df, "_fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def iter_text_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices covering about `batch_bytes` of text each; a longer text gets its own slice."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), batch_bytes)


def map_texts(text: Column | str, func: TextFunction, return_type: str) -> Column:
    """Apply `func` to small batches of `text_or_empty(text)` using an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk].to_pylist()) for chunk in iter_text_slices(texts)]
        )

    # Marking the UDF nondeterministic stops the optimizer from copying it into filters and running it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(text_or_empty(text))
