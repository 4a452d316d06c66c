"""Tests for reading and combining folders of monthly CSV files."""

import csv
import io
import random

import pyarrow.parquet as pq
import pytest

from hearthline.datasets import LISTINGS, SOLD
from hearthline.errors import DataQualityError, MissingInputError, SchemaError
from hearthline.months import MonthRange
from hearthline.plans.combine import combine_monthly_files
from hearthline.queries.landed import Landed
from hearthline.sinks.outputs import Output
from hearthline.sources import file_audits
from hearthline.sources.csv_records import read_csv_records
from hearthline.sources.extracts import ExtractFolder
from hearthline.sources.monthly_files import MonthlyFiles, file_manifest
from tests.builders import index_by_key, column, read_report
from tests.compare import assert_same_rows
from tests.events import logged_events, sum_shuffle_bytes

FIRST_QUARTER = MonthRange("2024-01", "2024-03")


@pytest.fixture
def land(spark, tmp_path):
    """Return a factory that writes input files and selects a dataset's files for the first quarter."""

    def write_and_select_files(dataset, file_contents):
        for name, text in file_contents.items():
            path = tmp_path / "in" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())
        return MonthlyFiles.choose(
            ExtractFolder(spark, str(tmp_path / "in")), dataset, FIRST_QUARTER
        )

    return write_and_select_files


def as_csv_record(cells):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_records_are_preserved_across_input_splits(
    spark, configure, tmp_path, ending
):
    configure("spark.sql.files.maxPartitionBytes", 97)
    rng = random.Random(3)
    tokens = ["a", "bc", ",", '"', "\n", "\r\n", "é", "\n" * 150]
    weights = [9, 9, 4, 4, 4, 1, 1, 0.1]
    rows = [
        ["".join(rng.choices(tokens, weights, k=rng.randint(0, 4))) for _ in "xyz"]
        for _ in range(250)
    ]
    lines = ["x,y,z", *map(as_csv_record, rows)]
    (tmp_path / "file.csv").write_bytes((ending.join(lines) + ending).encode())

    records_df = read_csv_records(spark, [str(tmp_path / "file.csv")]).select(
        "is_header", "line"
    )

    assert_same_rows(
        records_df.collect(), [(i == 0, line) for i, line in enumerate(lines)]
    )


def test_unclosed_quote_does_not_corrupt_other_lines(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 16)
    # Synthetic data with intentionally malformed lines.
    lines = [
        "x,y",
        '1,"open',
        "2,plain",
        '3,"two\nlines"',
        '4,5" pipe',
        '5,"open',
        '6,"a, b"',
        '7,"open',
        "8,last",
    ]
    (tmp_path / "file.csv").write_text("\n".join(lines))

    assert sorted(column(read_csv_records(spark, [str(tmp_path)]), "line")) == sorted(
        lines
    )


def test_single_line_record_text_is_not_shuffled(spark, tmp_path):
    rng = random.Random(4)
    path = tmp_path / "file.csv"
    lines = [
        as_csv_record([rng.randbytes(250).hex(), "a, b" if i % 100 else "a\nb"])
        for i in range(5000)
    ]
    path.write_text("\n".join(lines))

    with logged_events(spark, tmp_path / "events") as events:
        assert sorted(column(read_csv_records(spark, [str(path)]), "line")) == sorted(
            lines
        )

    assert 0 < sum_shuffle_bytes(events) < path.stat().st_size / 10


def test_folder_records_match_landing_tables(spark, data_dir, tmp_path):
    lines = (
        pq.read_table(f"{data_dir}/extract_lines.parquet")
        .sort_by("line_id")
        .to_pylist()
    )
    for file in pq.read_table(f"{data_dir}/extract_files.parquet").to_pylist():
        body = [
            line["line"] for line in lines if line["file_name"] == file["file_name"]
        ]
        (tmp_path / file["file_name"]).write_bytes(
            "".join(f"{line}\n" for line in [file["header"], *body]).encode()
        )

    from_folder = MonthlyFiles.choose(ExtractFolder(spark, str(tmp_path)), LISTINGS)
    from_tables = Landed(spark, data_dir).monthly_files(LISTINGS)

    assert from_folder.layouts == from_tables.layouts
    assert_same_rows(from_folder.records().collect(), from_tables.records().collect())


def test_manifest_reports_why_files_are_skipped(land):
    decisions = {
        "Sold202401.csv": "chosen",
        "Sold202401_filled.csv": "duplicate",
        "Sold202402_filled.csv": "chosen",
        "Sold202404.csv": "out_of_range",
        "Listing202413.csv": "out_of_range",
        "Listing202402.csv": "chosen",
        "Listing202401_filled.csv": "unrecognised",
        "sold202403.csv": "unrecognised",
        "Sold202403.csv.bak": "unrecognised",
    }
    files = land(SOLD, dict.fromkeys(decisions, ""))

    assert (
        index_by_key(
            file_manifest(files.source.names(), FIRST_QUARTER), "file_name", "decision"
        )
        == decisions
    )
    assert files.missing_months == ["2024-03"]


def test_union_aligns_by_name_and_keeps_first_duplicate_column(land):
    files = land(
        LISTINGS,
        {
            "Listing202401.csv": "\ufeffA,B,A,B.1,C.1\n1,2,9,9,3\n,NA,9\n",
            "Listing202402.csv": 'b,B,A\n"x ""y"", z\\", 4 ,"N/A"\n',
        },
    )

    records_df = files.records()

    assert records_df.columns == ["file_name", "A", "B", "C.1", "b_2"]
    expected = [
        ("1", "2", "3", None),
        (None, None, None, None),
        (None, " 4 ", None, 'x "y", z\\'),
    ]
    assert_same_rows(records_df.drop("file_name").collect(), expected)


def test_large_fields_are_not_truncated_and_excess_fields_are_malformed(land):
    remarks = 'x",\n' * 30_000
    files = land(
        SOLD,
        {
            "Sold202401.csv": "\n".join(
                ["A,B", as_csv_record([remarks, "2"]), '"a",' * 30_000]
            )
        },
    )

    assert sorted(column(files.cells(), "status")) == ["malformed", "record"]
    assert column(files.records(), "A") == [remarks]


def test_wide_records_are_validated_against_their_file_header(land):
    header = ",".join(f"c{i}" for i in range(10_050))
    files = land(
        SOLD, {"Sold202401.csv": "\n".join([header, header, f"{header},one too many"])}
    )

    assert sorted(column(files.cells(), "status")) == ["malformed", "record"]


def test_combine_accounts_for_every_input_line(spark, land, tmp_path, caplog):
    # Synthetic data with intentionally malformed lines.
    lines = [
        "Residential,1,1",
        "\tResidential\xa0,,2",
        "residential,3,3",
        "",
        "Residential,4,4,",
        'Residential,"5',
    ]
    files = land(
        LISTINGS,
        {"Listing202401.csv": "\n".join(["PropertyType,Odd One,Odd One", *lines])},
    )
    output = Output(spark, str(tmp_path / "out"), LISTINGS)

    combined_df = combine_monthly_files(files, output)

    assert index_by_key(combined_df, "PropertyType", "Odd One") == {
        "Residential": "1",
        "\tResidential\xa0": None,
    }
    assert sorted(column(output.read_table("malformed_lines"), "line")) == sorted(
        lines[4:]
    )
    audit = next(
        row
        for row in read_report(output.report_path("ingest_audit"))
        if row["file_name"] != "ALL"
    )
    assert list(audit.values())[2:] == ["3", "1", "1", "2", "3", "2", "1"]
    assert [
        row["mismatch_count"]
        for row in read_report(output.report_path("header_conflicts"))
    ] == ["1"]
    assert [
        row["year_month"] for row in read_report(output.report_path("missing_months"))
    ] == ["2024-02", "2024-03"]
    assert "differs from its first copy in 1 listings records" in caplog.text


def test_combine_prefers_original_file_even_if_empty_and_drops_imputed_coordinates(
    spark, land, tmp_path
):
    filled = "PropertyType,Latitude,latfilled,lonfilled\nResidential,,34,-117\n"
    contents = {
        "Sold202401.csv": "PropertyType\n",
        "Sold202401_filled.csv": filled,
        "Sold202402_filled.csv": filled,
    }
    files = land(SOLD, contents)
    output = Output(spark, str(tmp_path / "out"), SOLD)

    assert combine_monthly_files(files, output).collect() == [
        ("Sold202402_filled.csv", "Residential", None)
    ]
    manifest = read_report(output.report_path("file_manifest"))
    skipped_files = [
        row["file_name"] for row in manifest if row["decision"] != "chosen"
    ]
    assert skipped_files == ["Sold202401_filled.csv"]
    statuses = index_by_key(
        file_audits.build_coverage_calendar(files), "year_month", "status"
    )
    assert statuses == {"2024-01": "empty", "2024-02": "present", "2024-03": "missing"}


@pytest.mark.parametrize(
    ("names", "header", "error", "message"),
    [
        (["Sold202402.csv"], "PropertyType", DataQualityError, "2024-01, 2024-03"),
        (
            ["Sold202401.csv", "Sold202402.csv", "Sold202403_filled.csv"],
            "PropertyType",
            DataQualityError,
            "latfilled",
        ),
        (
            ["Sold202401.csv", "Sold202402.csv", "Sold202403.csv"],
            "City",
            SchemaError,
            "PropertyType",
        ),
    ],
)
def test_strict_combine_fails_before_writing(
    spark, land, tmp_path, names, header, error, message
):
    files = land(SOLD, dict.fromkeys(names, header))

    with pytest.raises(error, match=message):
        combine_monthly_files(
            files, Output(spark, str(tmp_path / "out"), SOLD), strict=True
        )

    assert not (tmp_path / "out").exists()


def test_rejects_part_files_with_mismatched_headers(land):
    files = land(
        SOLD,
        {
            "Sold202401.csv/part-0.csv": "A,B\n1,2\n",
            "Sold202401.csv/part-1.csv": "B,A\n2,1\n",
        },
    )

    with pytest.raises(Exception, match="differ in their header"):
        files.records().collect()


def test_missing_folder_error_includes_folder_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        MonthlyFiles.choose(ExtractFolder(spark, str(tmp_path / "nowhere")), SOLD)
