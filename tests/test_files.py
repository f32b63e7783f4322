"""File ingestion tests. All file contents, including the corrupt ones, are synthetic."""

import itertools
import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskframe import schema
from riskframe.operators.frames import create_small_df
from riskframe.plans import ingestion
from riskframe.sources import decoders, files
from riskframe.storage import VersionedFolder
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.raw_files import build_parquet_bytes, read_deliveries, build_xlsx_bytes

BOM = "\N{BYTE ORDER MARK}"


def read_file_records(spark, source, *contents):
    rows = [
        (
            file_id,
            source.file_name,
            content.encode() if isinstance(content, str) else content,
        )
        for file_id, content in enumerate(contents)
    ]
    files_df = create_small_df(
        spark, rows, "file_id int, file_name string, file_bytes binary"
    )
    return files.read_records(files_df, [source])


def get_unreadable_file_ids(records_df):
    return [
        row[0]
        for row in collect_sorted_rows(
            records_df.filter("status = 'unreadable'").select("file_id")
        )
    ]


def test_reads_jsonl_and_rejects_malformed_lines(spark):
    valid_lines = [
        '{"monthly_income": "$1,234.50", "cust_num": 1, "extra": {"a": [1]}}',
        '  {"cust_num": 2, "monthly_income": 1234.5, "credit_utilization": "unknown"} \r',
        '{"cust_num": 9007199254740993, "credit_utilization": NaN, "monthly_income": true}',
        '{"cust_num": "x", "credit_utilization": -Infinity, "monthly_income": [5]}',
        "{}",
    ]
    invalid_lines = ['{"cust_num": 3', '{"cust_num": 4} x', '{"cust_num": 5},{}']
    invalid_lines += [
        "[{}]",
        "7",
        "null",
        "{'a': 1}",
        '{"cust_num":1},null] junk',
        '{},{"seal":"0"}] x',
    ]
    content = BOM + "\n".join(
        [*valid_lines[:2], "", " \t", *invalid_lines, *valid_lines[2:]]
    )
    records_df = read_file_records(spark, schema.FINANCIAL_RATIOS, content, "", "\n")
    parsed_df = files.select_source_records(records_df, schema.FINANCIAL_RATIOS)
    assert_same_rows(
        parsed_df.select("cust_num", "monthly_income", "credit_utilization"),
        [
            (1, 1234.5, None),
            (2, 1234.5, None),
            (9007199254740993, None, None),
            (None, None, -math.inf),
            (None, None, None),
        ],
    )
    assert_same_rows(
        records_df.filter("status = 'rejected'").select("raw"),
        [(line,) for line in invalid_lines],
    )
    summary_df = files.summarize_files(records_df).drop("file_name")
    assert_same_rows(
        summary_df, [(0, True, 5, 9, 2), (1, False, 0, 0, 0), (2, True, 0, 0, 0)]
    )


def test_reads_csv_and_quarantines_invalid_input(spark):
    long_field = 'a ""b"",\n' * 30_000
    content = (
        f'{BOM}"education",extra,cust_id,age\r\n'
        '"two\r\nlines, ""quoted""",x,1,30\r\n'
        "\r\n"
        '"NA",x,2,unknown\n'
        ' 5" wide ,x,3\n'
        "too,many,4,40,fields\n"
        f'"{long_field}",,N/A,""\n'
        '"cut sho'
    )
    records_df = read_file_records(
        spark, schema.DEMOGRAPHICS, content, "cust_id,age\n", ""
    )
    parsed_df = files.select_source_records(records_df, schema.DEMOGRAPHICS)
    assert_same_rows(
        parsed_df.select("cust_id", "age", "education", "marital_status"),
        [
            (1, 30, 'two\r\nlines, "quoted"', None),
            (2, None, None, None),
            (3, None, ' 5" wide ', None),
            (None, None, long_field.replace('""', '"'), None),
            (None, None, "cut sho", None),
        ],
    )
    assert_same_rows(
        files.select_quarantined_records(records_df).select("file_id", "status", "raw"),
        [(0, "rejected", "too,many,4,40,fields"), (2, "unreadable", None)],
    )


def test_reads_xml_and_flags_corrupt_files(spark):
    content = f"""{BOM}<?xml version="1.0"?>
        <records>
          <record id="1" province="A &amp; B"><previous_zip_code>007</previous_zip_code></record>
          <!-- <record id="2"/> -->
          <record><province><![CDATA[ <é> ]]></province><id>x</id><previous_zip_code/></record>
          <group><record id="4"/></group>
          <record id="5" province="N/A" extra="1"/>
        </records>"""
    corrupt_contents = [content[:-5], content + "<more/>", ""]
    records_df = read_file_records(
        spark, schema.GEOGRAPHIC_DATA, content, "<records/>", *corrupt_contents
    )
    parsed_df = files.select_source_records(records_df, schema.GEOGRAPHIC_DATA)
    assert_same_rows(
        parsed_df.select("id", "province", "previous_zip_code"),
        [(1, "A & B", "007"), (None, " <é> ", None), (5, None, None)],
    )
    assert get_unreadable_file_ids(records_df) == [2, 3, 4]


def test_reads_parquet_and_flags_corrupt_files(spark):
    scores = [0.1 + 0.2, math.nan, -math.inf, 1e300]
    content = build_parquet_bytes(
        nested=[[1]] * 4,
        blob=[b"\xff"] * 4,
        fixed_id=pa.array([b"\xff" * 16] * 4, pa.binary(16)),
        large_blob=pa.array([b"\xff"] * 4, pa.large_binary()),
        num_accounts=[b"\xff"] * 4,
        credit_score=scores,
        customer_number=[2**62, 2, 3, None],
    )
    records_df = read_file_records(
        spark, schema.CREDIT_HISTORY, content, content[:-9], b""
    )
    parsed_df = files.select_source_records(records_df, schema.CREDIT_HISTORY)
    assert collect_sorted_rows(
        parsed_df.select("customer_number", "credit_score", "num_accounts")
    ) == collect_sorted_rows(
        [
            (2**62, 0.1 + 0.2, None),
            (2, None, None),
            (3, -math.inf, None),
            (None, 1e300, None),
        ]
    )
    assert get_unreadable_file_ids(records_df) == [1, 2]


def test_reads_xlsx_and_flags_corrupt_files(spark):
    header_strings = "<si><t>loan_type</t></si><si><t>customer_id</t></si><si><t>loan_amount</t></si>"
    rich_text = (
        "<si><r><t> Home</t></r><r><t>_x000D_Loan </t></r><rPh><t>hint</t></rPh></si>"
    )
    content = build_xlsx_bytes(
        '<row><c r="A1" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AB1" t="s"><v>2</v></c></row>'
        '<row><c r="A2" t="s"><v>3</v></c><c r="B2"><v>1</v></c><c r="AB2"><v>2.5</v></c></row>'
        '<row><c r="B3"><v>4.15E9</v></c><c r="AB3" t="inlineStr"><is><t>$1,000</t></is></c></row>'
        '<row><c r="A4" t="e"><v>#REF!</v></c><c r="B4"><v>1.5</v></c></row>',
        header_strings + rich_text,
    )
    missing_shared_string = build_xlsx_bytes('<row><c r="A1" t="s"><v>5</v></c></row>')
    records_df = read_file_records(
        spark, schema.LOAN_DETAILS, content, content[:200], missing_shared_string, b""
    )
    parsed_df = files.select_source_records(records_df, schema.LOAN_DETAILS)
    assert_same_rows(
        parsed_df.select("customer_id", "loan_amount", "loan_type"),
        [(1, 2.5, " Home\rLoan "), (4150000000, 1000.0, None), (None, None, None)],
    )
    assert get_unreadable_file_ids(records_df) == [1, 2, 3]


def test_decoder_bug_is_not_treated_as_file_corruption(monkeypatch):
    monkeypatch.setattr(decoders, "_as_text", lambda column: int("fault"))
    stream = pa.BufferReader(build_parquet_bytes(customer_number=[1]))
    with pytest.raises(ValueError, match="fault"):
        list(decoders.decode(stream, schema.CREDIT_HISTORY, declared=True))


@pytest.fixture(scope="module")
def deliveries(medium_tables):
    return read_deliveries(medium_tables)


@pytest.mark.parametrize(
    ("scan", "source"),
    [
        (ingestion.scan_jsonl, schema.FINANCIAL_RATIOS),
        (ingestion.scan_xml, schema.GEOGRAPHIC_DATA),
        (ingestion.scan_parquet, schema.CREDIT_HISTORY),
        (ingestion.scan_csv_demographics, schema.DEMOGRAPHICS),
        (ingestion.scan_xlsx, schema.LOAN_DETAILS),
        (ingestion.scan_csv_applications, schema.APPLICATION_METADATA),
    ],
)
def test_scans_match_python_reference_reader(
    spark, medium_tables, deliveries, scan, source
):
    expected = [
        (file["file_id"], file["bundle"], *record)
        for file in deliveries
        if file["file_name"] == source.file_name
        for record in file["records"]
    ]
    assert_same_rows(scan(spark, medium_tables), expected)


def test_merged_files_match_full_outer_join_on_bundle_and_customer(
    spark, medium_tables, deliveries
):
    customers = defaultdict(lambda: defaultdict(list))
    null_key_counter = itertools.count()
    for file in deliveries:
        for customer_id, *values in file["records"]:
            join_key = (
                file["bundle"],
                customer_id,
                next(null_key_counter) if customer_id is None else None,
            )
            customers[join_key][file["file_name"]].append(values)
    expected = []
    for (bundle, customer_id, _), records_by_source in customers.items():
        join_inputs = [
            records_by_source[s.file_name] or [[None] * len(s.columns)]
            for s in schema.SOURCES
        ]
        expected += [
            (bundle, customer_id, *sum(parts, []))
            for parts in itertools.product(*join_inputs)
        ]
    assert_same_rows(ingestion.load_and_merge_files(spark, medium_tables), expected)


def test_validation_counts_and_quarantines_rejected_records_and_unreadable_files(
    spark, medium_tables, deliveries, tmp_path
):
    expected = []
    delivery_ids = {file["delivery_id"] for file in deliveries}
    for delivery_id, source in itertools.product(delivery_ids, schema.SOURCES):
        group_key = (delivery_id, source.file_name)
        group_files = [
            file
            for file in deliveries
            if (file["delivery_id"], file["file_name"]) == group_key
        ]
        n_readable = sum(file["is_readable"] for file in group_files)
        n_rejected = sum(file["n_rejected"] for file in group_files)
        keys = [record[0] for file in group_files for record in file["records"]]
        conditions = [
            not group_files,
            not n_readable,
            n_readable > 1,
            n_rejected > 0,
            True,
        ]
        status = ["missing", "unreadable", "resent", "partial", "ok"][
            conditions.index(True)
        ]
        counts = (
            len(group_files),
            len(group_files) - n_readable,
            len(keys),
            n_rejected,
            keys.count(None),
        )
        expected.append((*group_key, *counts, status))
    assert_same_rows(
        ingestion.validate_deliveries(spark, medium_tables, str(tmp_path)), expected
    )

    expected_counts = {
        f["file_id"]: f["n_rejected"] + (not f["is_readable"]) for f in deliveries
    }
    saved_df = spark.read.parquet(VersionedFolder(spark, str(tmp_path)).latest())
    for quarantine_df in (
        saved_df,
        ingestion.quarantined_records(spark, medium_tables),
    ):
        assert Counter(
            row.file_id for row in quarantine_df.collect() if row.reason
        ) == Counter(expected_counts)
