import duckdb
import pytest

from riskframe.llm import queries
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=["exact_duplicates", "url_verdicts"],
)
def test_job_matches_reference_sql_in_duckdb(spark, medium_tables, job, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{medium_tables}/{table_name}.parquet").to_view(
                table_name
            )
        expected = connection.sql(sql).to_arrow_table()
    result = job(spark, medium_tables).toArrow()
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(result, expected)
