"""Tests for decoding feed pages and exporting them as monthly extracts."""

import json

import pyarrow.parquet as pq

from hearthline.datasets import LISTINGS, SOLD
from hearthline.months import MonthRange
from hearthline.plans.extract import export_monthly_extracts
from hearthline.sinks.outputs import Output
from hearthline.sources.extracts import ExtractFolder
from hearthline.sources.feed import (
    answers_request,
    decode_pages,
    page_records,
    audit_pulls,
)
from hearthline.sources.monthly_files import MonthlyFiles
from tests.builders import (
    DEFAULT_SALE,
    index_by_key,
    column,
    make_page,
    pages,
    read_report,
)

BODY_WITH_NEXT_LINK = json.dumps({"value": [{}], "@odata.nextLink": "next"})


def sale(key, **overrides):
    return {**DEFAULT_SALE, "ListingKey": key, **overrides}


def test_extracts_have_expected_field_counts():
    assert (len(set(LISTINGS.fields)), len(set(SOLD.fields))) == (70, 79)


def test_page_is_valid_only_if_body_is_single_complete_json_object(spark):
    # Synthetic, deliberately malformed response bodies.
    invalid_bodies = [None, "", "null", "<html>", "{'a':1}", '[{"value":[]}]']
    invalid_bodies += ['{"value":[{}]', '{"value":[{}]} x', '{"value":[{}]}}']
    invalid_bodies += [
        '{"value":[{}]},"x":1',
        "{},{}",
        '{}],"items":[{},{}',
        '{"a":01}',
        "{1:2}",
        '{"a":1.}',
        "7",
        '"text"',
    ]
    valid_bodies = ["{}", ' {"value":{"a":1}}\n', '{"value":"[1]"}']
    rows = [
        make_page(page_id, body)
        for page_id, body in enumerate(invalid_bodies + valid_bodies)
    ] + [make_page(99, [{}], http_status=500)]

    decoded_pages = decode_pages(pages(spark, *rows), ["ListingKey"]).collect()

    assert [row.is_good for row in decoded_pages] == [False] * len(invalid_bodies) + [
        True
    ] * len(valid_bodies) + [False]
    assert not any(row.records for row in decoded_pages)


def test_every_array_element_yields_a_record_regardless_of_type(spark):
    elements = [
        {"ListingKey": 7, "ViewYN": "true", "Unknown": 1},
        None,
        3,
        {"ListingKey": " é ", "ViewYN": True},
    ]

    decoded_df = decode_pages(
        pages(spark, make_page(1, elements)), ["ListingKey", "ViewYN"]
    )

    expected = {1: ("7", None), 2: (None, None), 3: (None, None), 4: (" é ", True)}
    assert (
        index_by_key(
            page_records(decoded_df, typed_yes_no=True),
            "record_no",
            "ListingKey",
            "ViewYN",
        )
        == expected
    )
    assert column(page_records(decoded_df), "ViewYN") == ["true", None, None, "True"]


def test_decoding_preserves_original_text_of_json_numbers(spark):
    literals = ["1.50", "1e3", "16774000.0", "-0", "12345678901234567890123"]
    city_json = r'"a \" :1.50, \\"'
    body = (
        '{"value": ['
        + ", ".join(
            f'{{"City": {city_json}, "ListPrice" : {literal} }}' for literal in literals
        )
        + "]}"
    )

    records_df = page_records(
        decode_pages(pages(spark, make_page(1, body)), ["City", "ListPrice"])
    )

    assert column(records_df, "ListPrice") == literals
    assert set(column(records_df, "City")) == {json.loads(city_json)}


def test_email_address_in_truncated_page_does_not_leak_to_outputs(spark, tmp_path):
    # The email address is synthetic.
    body = json.dumps({"value": [sale("a", ListAgentEmail="agent@example.invalid")]})
    output = Output(spark, str(tmp_path / "out"), SOLD)

    export_monthly_extracts(
        pages(spark, make_page(1, body), make_page(2, body[:-2])),
        str(tmp_path / "extracts"),
        output,
    )

    file_contents = [
        str(pq.ParquetFile(path).read().to_pylist())
        for path in tmp_path.rglob("part-*.parquet")
    ]
    file_contents += [path.read_text() for path in tmp_path.rglob("part-*.csv")]
    assert len(file_contents) >= 5 and "example.invalid" not in "".join(file_contents)
    quarantined = index_by_key(
        output.read_table("bad_pages"), "page_id", "body_bytes", "reason"
    )
    assert quarantined == {2: (len(body) - 2, "not a JSON object")}


def test_sale_matches_request_only_if_closed_in_requested_month(spark):
    elements = [
        sale("first instant", CloseDate="2024-01-01T00:00:00Z"),
        sale("next month", CloseDate="2024-02-01"),
        sale("padded status", MlsStatus="Closed "),
        sale("undated", CloseDate=None),
    ]

    records_df = page_records(
        decode_pages(pages(spark, make_page(1, elements)), SOLD.fields)
    )

    assert column(records_df.filter(answers_request(SOLD)), "ListingKey") == [
        "first instant"
    ]
    assert records_df.filter(answers_request(LISTINGS)).isEmpty()


def test_pull_is_complete_only_if_all_pages_are_present_and_valid(spark):
    pages_by_pull = {
        1: [(1, BODY_WITH_NEXT_LINK), (2, [{}])],
        2: [(1, BODY_WITH_NEXT_LINK)],
        3: [(1, BODY_WITH_NEXT_LINK), (3, [])],
        4: [(1, None), (2, [])],
        5: [(1, BODY_WITH_NEXT_LINK), (1, BODY_WITH_NEXT_LINK), (3, [])],
    }
    rows = [
        make_page(10 * pull_id + i, body, pull_id=pull_id, page_no=page_no)
        for pull_id, pull_pages in pages_by_pull.items()
        for i, (page_no, body) in enumerate(pull_pages)
    ]

    audit = index_by_key(
        audit_pulls(pages(spark, *rows, rows[0])),
        "pull_id",
        "record_count",
        "complete",
        "superseded",
    )

    superseded = {
        1: (2, True, True),
        2: (1, False, True),
        3: (1, False, True),
        4: (0, False, True),
    }
    assert audit == superseded | {5: (2, False, False)}


def test_extracts_round_trip_and_rerun_overwrites_only_requested_months(
    spark, tmp_path
):
    extract_dir = str(tmp_path / "extracts")
    output = Output(spark, str(tmp_path / "out"), SOLD)
    # The street and email addresses are synthetic.
    address = ' 1 "Old" Mill,\nUnit \\2 '
    initial_pages = [
        make_page(
            1,
            [
                sale(
                    "jan",
                    UnparsedAddress=address,
                    ViewYN=True,
                    ListAgentEmail="agent@example.invalid",
                )
            ],
        ),
        make_page(2, "cut off", page_no=2),
        make_page(3, [sale("feb", CloseDate="2024-02-02")], request_month="2024-02"),
        make_page(7, "cut off", request_month="2024-02", page_no=2),
        make_page(4, [sale("mar", CloseDate="2024-03-03")], request_month="2024-03"),
    ]
    rerun_pages = [
        make_page(
            5,
            [sale("feb again", CloseDate="2024-02-02")],
            request_month="2024-02",
            pull_id=2,
        ),
        make_page(6, None, request_month="2024-03", pull_id=2, http_status=504),
    ]

    export_monthly_extracts(pages(spark, *initial_pages), extract_dir, output)
    export_monthly_extracts(
        pages(spark, *initial_pages, *rerun_pages),
        extract_dir,
        output,
        MonthRange("2024-02", "2024-03"),
    )

    files = MonthlyFiles.choose(
        ExtractFolder(spark, extract_dir), SOLD, MonthRange("2024-01", "2024-03")
    )
    assert [layout.header for layout in files.layouts] == [SOLD.fields] * 3
    actual = index_by_key(files.records(), "ListingKey", "UnparsedAddress", "ViewYN")
    assert actual == {"jan": (address, "True"), "feb again": (None, None)}
    export_report = read_report(output.report_path("exports"))
    monthly_counts = [
        (row["request_month"], row["bad_pages"], row["exported_rows"])
        for row in export_report
    ]
    assert monthly_counts == [
        ("2024-01", "1", "1"),
        ("2024-02", "0", "1"),
        ("2024-03", "1", "0"),
    ]
    assert sorted(column(output.read_table("bad_pages"), "page_id")) == [2, 6]
