"""Synthetic test tables with much more skew and dirty data than the stored tables."""

from pathlib import Path

import duckdb

from riskframe.schema import SOURCES

SKEWED_CUSTOMER_ID = 7

# Inject edge-case values that rules and libraries tend to handle inconsistently.
_EDGE_CASE_STATEMENTS = (
    "UPDATE financial_ratios SET monthly_free_cash_flow = '-$1' WHERE rowid % 23 = 0",
    "UPDATE financial_ratios SET credit_utilization = 'NaN' WHERE rowid % 29 = 0",
    "UPDATE financial_ratios SET monthly_payment = '-INF' WHERE rowid % 31 = 0",
    "UPDATE financial_ratios SET available_credit = '12d' WHERE rowid % 37 = 0",
    "UPDATE geographic_data SET housing_price_index = NULL",
    "UPDATE geographic_data SET province = '' WHERE rowid % 19 = 0",
    "UPDATE credit_history SET num_open_accounts = num_accounts",
    "UPDATE credit_history SET oldest_credit_line_age = NULL WHERE bundle = 'score'",
    "UPDATE demographics SET num_dependents = NULL",
    "UPDATE demographics SET education = chr(160) || 'éCOLE-d''art 2nd\t' WHERE rowid % 17 = 0",
    "UPDATE loan_details SET loan_type = 'Personal x\nCC account' WHERE rowid % 13 = 0",
    "UPDATE application_metadata SET defaulted = 2 WHERE rowid % 41 = 0",
    "UPDATE application_metadata SET defaulted = 1 WHERE bundle = 'score' AND rowid % 2 = 0",
    "UPDATE holdout_scores SET outcome = 7 WHERE rowid % 43 = 0",
    "UPDATE holdout_scores SET prob = [0.07, 0.29, 0.57][rowid % 3 + 1] WHERE rowid % 11 = 0",
    "UPDATE holdout_scores SET prob = 0.5 + prob * 1e-9 WHERE scorecard = 'inhouse_v3'",
    "INSERT INTO holdout_scores SELECT 7, 'pilot', 1, 0, 0.25, '2024-03-10 02:30' FROM range(400)",
    "INSERT INTO holdout_scores VALUES (1, 'only a/b=c', 1, 1, 0.9, '2024-11-03 01:30')",
    "INSERT INTO holdout_scores VALUES (NULL, 'all failed', NULL, 0, 'NaN', '2024-06-01')",
)


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    """Copy the tables, except `delivered_files`, to `output_dir` with skew and edge cases added."""
    table_names = [*(source.name for source in SOURCES), "holdout_scores"]
    hot_key_row_counts = {"financial_ratios": 400, "demographics": 2}
    with duckdb.connect(config={"threads": 1}) as conn:
        for name in table_names:
            conn.sql(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
        for source in SOURCES:
            table, key = source.name, source.key
            conn.sql(f"""
                UPDATE {table} SET {key} = -{key} WHERE {key} % 7 = 0;
                UPDATE {table} SET {key} = NULL WHERE rowid % 47 = 0;
                UPDATE {table} SET extracted_at = '2024-03-10 02:30' WHERE rowid % 53 = 0;
                UPDATE {table} SET extracted_at = '2024-03-10 03:00' WHERE rowid % 59 = 0;
                INSERT INTO {table} FROM {table} WHERE rowid % 61 = 0;
                INSERT INTO {table}
                SELECT first_row.* REPLACE ({SKEWED_CUSTOMER_ID} AS {key})
                FROM (FROM {table} WHERE rowid = 1) AS first_row,
                    range({hot_key_row_counts.get(table, 1)});
                """)
        for statement in _EDGE_CASE_STATEMENTS:
            conn.sql(statement)
        for name in table_names:
            conn.sql(f"COPY {name} TO '{output_dir}/{name}.parquet'")
    return str(output_dir)
