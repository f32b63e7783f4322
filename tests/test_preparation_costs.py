from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, when

from riskframe.storage import materialize_as_parquet
from tests.helpers import assert_same_rows


def test_wide_table_is_written_with_small_parquet_dictionaries(spark):
    amount = when(col("id") < 30_000, col("id") % 5).otherwise(col("id")) / 4
    filler_columns = [lit(n).alias(f"x{n}") for n in range(24)]
    df = spark.range(0, 70_000, 1, 1).select(amount.alias("amount"), *filler_columns)
    stored = materialize_as_parquet(df)
    (file,) = stored.inputFiles()
    column_metadata = pq.read_metadata(urlparse(file).path).row_group(0).column(0)
    assert "PLAIN" in column_metadata.encodings
    assert_same_rows(stored.select("amount"), df.select("amount"))
