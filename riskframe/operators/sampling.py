"""Fold assignment and class weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskframe.operators.lookups import with_join_hint
from riskframe.operators.ranges import (
    RANGE_ID,
    compute_range_bounds,
    choose_range_count,
    with_partitioned_running_totals,
    with_range_id,
)
from riskframe.storage import materialize, materialize_as_parquet

N_FOLDS = 5
SEED = 42

# Up to this many columns, sorting full rows is cheaper than joining the fold assignments back.
_MAX_SORTED_COLUMNS = 8

# Fold numbers of consecutive rows in a file are bit-packed into words, then grouped into pages.
_WORD_BITS = 63
_PAGE_WORDS = 128
_PAGE_BYTES = 8 * _PAGE_WORDS + 64


def assign_folds(
    df: DataFrame, label: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a stratified, 1-based `fold`; each label's folds differ in size by at most one row.

    Folds are assigned round-robin in the order of a seeded row hash, so the result does not depend
    on how the input is ordered or partitioned. For wide tables, only the hashes are sorted, and the
    bit-packed assignments are joined back to the materialized rows.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    null_flags = [isnull(name) for name in df.columns]
    hashed_df = materialize_as_parquet(
        df.withColumn("_hash", xxhash64(lit(seed), *df.columns, *null_flags))
    )
    metadata = hashed_df.metadataColumn("_metadata")
    indexed_df = hashed_df.withColumns(
        {"_file": xxhash64(metadata.file_name), "_line": metadata.row_index}
    )
    assigned_df = _assign_folds_round_robin(indexed_df, label, n_folds)
    if len(df.columns) > _MAX_SORTED_COLUMNS:
        assigned_df = _join_fold_assignments(
            assigned_df.select("_order._file", "_order._line", "_fold"),
            indexed_df,
            n_folds,
        )
    return assigned_df.select(*df.columns, col("_fold").cast("int").alias("fold"))


def fold_for_key(key: Column, n_folds: int = N_FOLDS) -> Column:
    """Return a 1-based fold number shared by all rows with the same key. Null keys get fold 1."""
    return (pmod(coalesce(key, lit(0)), n_folds) + 1).cast("int")


def split_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for one fold."""
    return df.filter(col("fold") != fold), df.filter(col("fold") == fold)


def with_class_weights(df: DataFrame, label: str, name: str = "weight") -> DataFrame:
    """Keep rows labeled 0 or 1 and add `class_rows` and a class weight.

    The weight is sqrt(majority class size / class size). The square root upweights the minority
    class without letting it dominate, as full balancing would.
    """
    labeled_df = df.filter(col(label).isin(0, 1))
    class_counts = labeled_df.agg(
        *[count_if(col(label) == value) for value in (0, 1)]
    ).first()
    class_rows = (
        when(col(label) == 0, class_counts[0]).otherwise(class_counts[1]).cast("bigint")
    )
    weight = sqrt(try_divide(lit(max(class_counts)), class_rows))
    return labeled_df.withColumns({"class_rows": class_rows, name: weight})


def _assign_folds_round_robin(
    indexed_df: DataFrame, label: str, n_folds: int
) -> DataFrame:
    """Add `_fold`, assigned round-robin within each label, and its sort key `_order`."""
    bounds = compute_range_bounds(indexed_df, "_hash")
    n_ranges = choose_range_count(indexed_df)
    # Duplicate rows share a hash but are interchangeable, so salting does not change the folds.
    may_be_hot_key = col("_hash").cast("double").isin(bounds)
    salted_df = with_range_id(indexed_df, "_hash", bounds).withColumns(
        {
            "_spread": when(may_be_hot_key, col("_line") % n_ranges).otherwise(
                n_ranges
            ),
            "_order": struct("_hash", "_file", "_line"),
            "_rows": lit(1),
        }
    )
    ranked_df = with_partitioned_running_totals(
        salted_df, [label], [RANGE_ID, "_spread"], "_order", ["_rows"]
    )
    # Assign defaults in reverse so that both classes' remainders do not go to the first folds.
    rank = col("_rows_before")
    signed_rank = when(col(label) == 1, -1 - rank).otherwise(rank)
    return ranked_df.withColumn("_fold", pmod(signed_rank, n_folds) + 1)


def _join_fold_assignments(
    folds: DataFrame, indexed_df: DataFrame, n_folds: int
) -> DataFrame:
    """Join `_fold` from `folds` to each row by `_file` and `_line`.

    The rows are shuffled only if the bit-packed assignments are too large to broadcast.
    """
    bits_per_fold = n_folds.bit_length()
    folds_per_word = _WORD_BITS // bits_per_fold
    address_columns = {
        "_page": expr(f"_line div {folds_per_word * _PAGE_WORDS}"),
        "_word": expr(f"int(_line div {folds_per_word} % {_PAGE_WORDS})"),
        "_shift": expr(f"int(_line % {folds_per_word} * {bits_per_fold})"),
    }
    pages_df = materialize(
        folds.withColumns(address_columns)
        .repartition("_file", "_page")
        .groupBy("_file", "_page", "_word")
        .agg(expr("bit_or(shiftleft(_fold, _shift)) AS _bits"))
        .groupBy("_file", "_page")
        .agg(expr("sort_array(collect_list(struct(_word, _bits)))._bits AS _words"))
    )
    lookup_df = with_join_hint(pages_df, pages_df.count() * _PAGE_BYTES)
    fold = expr(f"shiftright(_words[_word], _shift) % {2**bits_per_fold}")
    return (
        indexed_df.withColumns(address_columns)
        .join(lookup_df, ["_file", "_page"])
        .withColumn("_fold", fold)
    )
