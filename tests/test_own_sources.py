"""Tests for sources with undeclared or added columns. All file contents are synthetic."""

from datetime import datetime

import pytest
from riskframe.operators.frames import create_small_df
from riskframe.plans.ingestion import infer_source_schemas
from riskframe.sources.tables import DELIVERED_FILES, TABLE_SCHEMAS
from riskframe.storage import VersionedFolder
from tests.helpers import assert_same_rows
from tests.raw_files import build_parquet_bytes

# (customer, savings, region, label). Customers with zero savings or in region A default.
CUSTOMERS = [
    (n, n % 10, "ABC"[n % 3], int(n % 10 == 0 or n % 3 == 0)) for n in range(300)
]


def test_schema_inference_reports_counts_and_type_for_every_field(spark, tmp_path):
    lines = '{"cust_num": 1, "a b": "00120", "Pay": "$5", "pay": NaN}\nbroken\n'
    lines += '{"pay": 2, "no": null}'
    contents = [
        ("financial_ratios.jsonl", lines.encode()),
        (
            "geographic_data.xml",
            b'<r><a id="1"><zip>NA</zip></a><b><zip> 1e3 </zip></b></r>',
        ),
        ("geographic_data.xml", b'<r><a lost="1"/>'),
        (
            "demographics.csv",
            '\N{BYTE ORDER MARK}age,note\n30,"1,000"\n1,2,3\n'.encode(),
        ),
        ("demographics.csv", b"note,age\n7\n"),
        (
            "credit_history.parquet",
            build_parquet_bytes(score=[float("nan"), 1.5], flag=["NA", None]),
        ),
        ("notes.csv", b"ignored\n1\n"),
    ]
    files = [
        (n, 1, 1, "train", c[0], datetime(2025, 3, 1), c[1])
        for n, c in enumerate(contents)
    ]
    files_df = create_small_df(spark, files, TABLE_SCHEMAS[DELIVERED_FILES])
    files_df.write.parquet(f"{tmp_path}/{DELIVERED_FILES}.parquet")
    assert_same_rows(
        infer_source_schemas(spark, str(tmp_path), f"{tmp_path}/out").drop(
            "bundle", "file_name"
        ),
        [
            ("cust_num", 1, 1, 1, 1, "numeric"),
            ("a b", 1, 1, 1, 1, "numeric"),
            ("Pay", 1, 1, 1, 0, "text"),
            ("pay", 1, 1, 1, 1, "numeric"),
            ("id", 1, 1, 1, 1, "numeric"),
            ("zip", 1, 1, 1, 1, "numeric"),
            ("age", 1, 1, 1, 1, "numeric"),
            ("note", 2, 2, 0, 1, "text"),
            ("score", 1, 1, 1, 1, "numeric"),
            ("flag", 1, 1, 1, 0, "text"),
        ],
    )
    tables_dir = VersionedFolder(spark, f"{tmp_path}/out").latest()
    stored = spark.read.parquet(f"{tables_dir}/train/financial_ratios")
    assert stored.columns == ["Pay", "a_b", "cust_num", "pay_"]
    assert_same_rows(stored, [("$5", 120.0, 1, None), (None, None, None, 2.0)])
