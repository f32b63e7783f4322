"""Multi-way joins on a shared key, each with a single shuffle of the data.

Chained full outer joins reshuffle the growing result at every step, and adaptive query execution
cannot split a hot key in a full outer join. The sources are unioned and grouped by key instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from riskframe.operators.frames import union_all
from riskframe.operators.lookups import (
    join_null_safe,
    with_join_hint,
    materialize_and_measure,
)

# A key whose join fan-out exceeds this is salted into buckets of about this many output rows.
CELL_ROWS = 4096

# Maximum number of hot keys to inline in an IN filter.
_MAX_LISTED_GROUPS = 500

_SALT_COLUMNS = ["_cell", "_holders"]


def outer_join(
    sources: Sequence[DataFrame],
    key: str,
    within: Sequence[str] = (),
    match_null_keys: bool = False,
) -> DataFrame:
    """Full outer join all sources on `key`, separately for each value of `within`.

    Duplicate keys fan out. Rows with a null key are kept unmatched, unless `match_null_keys`
    is set. Non-key columns with the same name get the suffixes `_x` and `_y`.

    Keys are counted first and hot keys are salted, so no group is much larger than `CELL_ROWS`.
    """
    keys = [*within, key]
    # Group null keys by source so that they never match across sources.
    null_key_group = when(
        isnull(key) & lit(not match_null_keys), col("_source")
    ).otherwise(-1)
    unioned_df = _union_sources(
        _suffix_duplicate_columns(sources, keys), keys
    ).withColumn("_apart", null_key_group)
    # Put the key first: sorting is fast only if the leading column has high cardinality.
    group_cols = [key, *within, "_apart"]
    record_cols = _record_columns(sources)

    grids_df, size = materialize_and_measure(
        _build_salt_grids(_count_by_source(unioned_df, group_cols, len(sources)))
    )
    if size == 0:
        joined_df = _collect_join_matches(unioned_df, group_cols, record_cols)
    else:
        matches_df = _collect_join_matches(
            _salt_hot_keys(unioned_df, group_cols, grids_df, size),
            [*group_cols, *_SALT_COLUMNS],
            record_cols,
        )
        # Drop salt buckets that received no rows from one of the sources containing their key.
        joined_df = matches_df.filter(
            "_holders IS NULL OR _holders = size(array_remove(_counts, 0L))"
        )

    for name in record_cols:
        joined_df = joined_df.withColumn(
            f"{name}_partner", explode_outer(f"{name}_partners")
        )
    joined_df = joined_df.withColumns(
        {name: coalesce(name, f"{name}_partner") for name in record_cols}
    )
    return joined_df.select(*keys, *[f"{name}.*" for name in record_cols])


def get_latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest row for each key, ordered by `time_col`.

    Ties are broken by the greatest values, compared in column order with null lowest. Using an
    aggregate rather than a window reduces a hot key to one row per task before the shuffle.
    """
    value_cols = df.drop(*keys, time_col).columns
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(time_col, *value_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(df.columns)


def join_latest(
    sources: Sequence[DataFrame], keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each source's latest row per key, as in `get_latest_per_key`, and add `n_sources`."""
    record_cols = _record_columns(sources)
    sources = _suffix_duplicate_columns(sources, [*keys, time_col])
    time_first_dfs = [
        source.select(time_col, *source.drop(time_col).columns) for source in sources
    ]
    latest_df = (
        _union_sources(time_first_dfs, keys)
        .groupBy(*keys)
        .agg(*[F.max(c).alias(c) for c in record_cols])
    )
    n_sources = sum(isnotnull(name).cast("int") for name in record_cols).alias(
        "n_sources"
    )
    return latest_df.select(
        *keys, *[f"{name}.*" for name in record_cols], n_sources
    ).drop(time_col)


def count_rows_per_key(sources: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each key's per-source row `counts` and its joined row count, `fan_out`."""
    return _count_by_source(_union_sources(sources, keys), keys, len(sources))


def _record_columns(sources: Sequence[DataFrame]) -> list[str]:
    return [f"_record{index}" for index in range(len(sources))]


def _union_sources(sources: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the sources, tagged by index, with non-key columns packed in one struct per source."""
    tagged_dfs = []
    for index, (source, name) in enumerate(zip(sources, _record_columns(sources))):
        record = struct(*[column for column in source.columns if column not in keys])
        tagged_dfs.append(
            source.select(*keys, lit(index).alias("_source"), record.alias(name))
        )
    return union_all(tagged_dfs)


def _count_by_source(
    unioned_df: DataFrame, keys: Sequence[str], n_sources: int
) -> DataFrame:
    counts_sql = ", ".join(f"count_if(_source = {index})" for index in range(n_sources))
    counts_df = unioned_df.groupBy(*keys).agg(expr(f"array({counts_sql}) AS counts"))
    return counts_df.withColumn("fan_out", expr(_product_sql("counts")))


def _product_sql(array_sql: str) -> str:
    """Build a SQL expression for the product of the positive numbers in an array."""
    return f"aggregate({array_sql}, 1L, (product, factor) -> product * greatest(factor, 1))"


def _collect_join_matches(
    unioned_df: DataFrame, group_cols: Sequence[str], record_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of each group's largest source, with their matches in `<record>_partners`.

    Groups must be bounded in size. These windows share one sort, whereas aggregating into lists
    would sort, and spill, all rows twice.
    """
    window = Window.partitionBy(*group_cols)
    source_index = col("_source")
    counts = array(
        *[
            count_if(source_index == index).over(window)
            for index in range(len(record_cols))
        ]
    )
    is_largest_source = expr(
        "_source = array_position(_counts, array_max(_counts)) - 1"
    )
    match_exprs = {
        f"{name}_partners": collect_list(when(~col("_leads"), col(name))).over(window)
        for name in record_cols
    }
    counted_df = unioned_df.withColumn("_counts", counts).withColumn(
        "_leads", is_largest_source
    )
    return counted_df.withColumns(match_exprs).filter("_leads")


def _build_salt_grids(counts_df: DataFrame) -> DataFrame:
    """Build a grid of salt buckets for each hot key, with one axis per source.

    `_axes` holds the axis lengths. A bucket's ID is the dot product of its coordinates and
    `_strides`. `_sources` lists the sources that contain the key, and `_holders` counts them.
    """
    # Sources with duplicates split a bucket's row budget evenly; the largest gets the remainder.
    sizing_exprs = {
        "even": f"floor(pow({CELL_ROWS}, 1 / size(filter(counts, n -> n > 1))))",
        "rest": f"even * {CELL_ROWS} / {_product_sql('transform(counts, n -> least(n, even))')}",
        "largest": "array_position(counts, array_max(counts)) - 1",
    }
    grid_exprs = {
        "_axes": "transform(counts, (n, i) -> greatest(ceil(n / if(i = largest, rest, even)), 1))",
        "_strides": f"transform(_axes, (axis, i) -> {_product_sql('slice(_axes, 1, i)')})",
        "_cells": _product_sql("_axes"),
        "_sources": "filter(sequence(0, size(counts) - 1), i -> counts[i] > 0)",
        "_holders": "size(_sources)",
    }
    hot_keys_df = counts_df.filter(f"array_max(counts) > 1 AND fan_out > {CELL_ROWS}")
    for name, sql in (sizing_exprs | grid_exprs).items():
        hot_keys_df = hot_keys_df.withColumn(name, expr(sql))
    return hot_keys_df.drop("counts", "fan_out", *sizing_exprs)


def _salt_hot_keys(
    unioned_df: DataFrame, group_cols: Sequence[str], grids_df: DataFrame, size: int
) -> DataFrame:
    """Add `_SALT_COLUMNS`, null except for hot keys. Sources without hot keys skip the lookup."""
    skewed_sources = grids_df.select(explode("_sources")).distinct().collect()
    is_skewed_source = col("_source").isin([index for (index,) in skewed_sources])
    may_be_hot = _hot_key_prefilter(grids_df, group_cols)
    grids_df = with_join_hint(grids_df, size)
    skewed_df = unioned_df.filter(is_skewed_source)
    unsalted_df = join_null_safe(skewed_df, grids_df, group_cols, "anti")
    salted_df = _assign_salts(
        join_null_safe(skewed_df.filter(may_be_hot), grids_df, group_cols, "inner")
    )
    hot_df = salted_df.select(*unioned_df.columns, *_SALT_COLUMNS)
    return union_all([unioned_df.filter(~is_skewed_source), unsalted_df, hot_df])


def _hot_key_prefilter(grids_df: DataFrame, group_cols: Sequence[str]) -> Column:
    """Build a predicate that all hot keys pass. Unlike a join, it runs before source parsing."""
    hashes = [
        key_hash
        for (key_hash,) in grids_df.select(xxhash64(*group_cols)).take(
            _MAX_LISTED_GROUPS + 1
        )
    ]
    return (
        xxhash64(*group_cols).isin(hashes)
        if len(hashes) <= _MAX_LISTED_GROUPS
        else lit(True)
    )


def _assign_salts(df: DataFrame) -> DataFrame:
    """Add the salt bucket ID, `_cell`, to hot-key rows already joined with their salt grid.

    Each row gets one position on its own source's axis and is replicated along all other axes, so
    every combination of rows occurs in exactly one bucket.
    """
    axis_length = "_axes[_source]"
    stride = "_strides[_source]"
    # Salting by row number spreads even exact duplicates; sorting keeps task retries deterministic.
    row_hash = xxhash64(to_json(struct(*df.columns)))
    position_sql = f"pmod(xxhash64(monotonically_increasing_id()), {axis_length})"
    salt_sql = f"(_copy div {stride} * {axis_length} + _position) * {stride} + _copy % {stride}"
    return (
        df.withColumn("_content", row_hash)
        .sortWithinPartitions("_content")
        .withColumn("_position", expr(position_sql))
        .withColumn(
            "_copy", expr(f"explode(sequence(0, _cells div {axis_length} - 1))")
        )
        .withColumn("_cell", expr(salt_sql))
    )


def _suffix_duplicate_columns(
    sources: Sequence[DataFrame], shared_cols: Sequence[str]
) -> list[DataFrame]:
    """Suffix colliding column names with `_x` in the earlier source and `_y` in the later one."""
    cols_by_source = [source.columns for source in sources]

    def add_suffix(columns: list[str], name: str, suffix: str) -> None:
        new_name = name + suffix
        while any(new_name in source_cols for source_cols in cols_by_source):
            new_name += suffix
        columns[columns.index(name)] = new_name

    for index, right_cols in enumerate(cols_by_source):
        for left_cols in cols_by_source[:index]:
            for name in [
                name
                for name in right_cols
                if name in left_cols and name not in shared_cols
            ]:
                add_suffix(left_cols, name, "_x")
                add_suffix(right_cols, name, "_y")
    return [source.toDF(*columns) for source, columns in zip(sources, cols_by_source)]
