"""Joins of a large, possibly skewed table with a lookup table of unknown size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from riskframe.storage import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 16

# Blocked Bloom filter sizing: a few keys share each 64-bit word, and each key sets a few bits.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 3
_MAX_FILTER_WORDS = 2**21


def estimate_total_bytes(table: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate that estimates the rows' in-memory size. Assumes any arrays are short."""
    field_sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in table.schema
    )
    row_size = sum(field_sizes, lit(0).cast("bigint"))
    return coalesce(
        F.sum(row_size if condition is None else when(condition, row_size)), lit(0)
    )


def with_join_hint(table: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the materialized table is small, and a sort-merge join otherwise.

    Adaptive query execution splits hot keys in the sort-merge join, but only because the table is
    materialized: it skips skew handling when one side is still being aggregated.
    """
    return (
        broadcast(table) if size_bytes <= MAX_BROADCAST_BYTES else table.hint("merge")
    )


def materialize_and_measure(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `table` and return it with its estimated size in bytes."""
    materialized_df = materialize(table)
    return (
        materialized_df,
        materialized_df.agg(estimate_total_bytes(materialized_df)).first()[0],
    )


def prepare_lookup_table(table: DataFrame) -> DataFrame:
    """Materialize `table` and apply a join hint based on its size."""
    return with_join_hint(*materialize_and_measure(table))


def join_null_safe(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str, *conditions: Column
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the `on` columns."""
    right_aliases = {name: f"_their_{name}" for name in on}
    key_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    joined_df = df.join(
        table.withColumnsRenamed(right_aliases), [*key_conditions, *conditions], how
    )
    return joined_df.drop(*right_aliases.values())


@dataclass(frozen=True)
class SparseLookup:
    """A materialized lookup table for joins in which most rows have no match.

    If it is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the
    rows that pass the filter are shuffled. A saturated filter gives more false positives, but
    never false negatives.
    """

    table: DataFrame
    on: Sequence[str]
    words: DataFrame | None = None
    n_words: int = 0

    @classmethod
    def of(cls, table: DataFrame, on: Sequence[str]) -> "SparseLookup":
        """Materialize `table` as a lookup keyed by the `on` columns."""
        lookup_df, size_bytes = materialize_and_measure(table)
        if size_bytes <= MAX_BROADCAST_BYTES:
            return cls(with_join_hint(lookup_df, size_bytes), on)
        n_words = min(lookup_df.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
        by_word = _with_bloom_filter_bits(lookup_df, on, n_words).groupBy("_word")
        bloom_filter_df = materialize(by_word.agg(bit_or("_bits").alias("_all_bits")))
        return cls(with_join_hint(lookup_df, size_bytes), on, bloom_filter_df, n_words)

    def left_join(self, df: DataFrame) -> DataFrame:
        """Left join `df` to the lookup table using null-safe equality. May scan `df` twice."""
        # Equal keys of different types hash differently.
        if (
            self.words is None
            or df.select(*self.on).dtypes != self.table.select(*self.on).dtypes
        ):
            return join_null_safe(df, self.table, self.on, "left")
        hashed_df = _with_bloom_filter_bits(df, self.on, self.n_words)
        probed_df = hashed_df.join(broadcast(self.words), "_word", "left")
        might_match = expr("(_all_bits & _bits) <=> _bits")
        candidates_df, unmatched_df = (
            probed_df.filter(p).select(df.columns) for p in (might_match, ~might_match)
        )
        joined_df = join_null_safe(candidates_df, self.table, self.on, "left")
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _with_bloom_filter_bits(
    df: DataFrame, on: Sequence[str], n_words: int
) -> DataFrame:
    """Add each key's Bloom filter word index (`_word`) and bitmask (`_bits`)."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_exprs = {
        "_word": pmod(shiftright("_hash", 24), n_words),
        "_bits": expr(" | ".join(bit_exprs)),
    }
    return df.withColumn("_hash", xxhash64(*on)).withColumns(bloom_exprs).drop("_hash")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_size = lit(_BYTES_PER_FIELD)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_size,
        )
    if isinstance(data_type, StringType | BinaryType):
        return base_size + coalesce(octet_length(value), lit(0))
    return base_size
