"""Tests that adding a month to a completed rebuild matches a full rebuild. All records are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthline.cli import main
from hearthline.datasets import DISTRICT, SOLD
from hearthline.errors import MissingInputError
from hearthline.months import MonthRange
from hearthline.operators.frames import literal_frame
from hearthline.plans import stages
from hearthline.plans.new_month import add_month_to_rebuild
from hearthline.plans.rebuild import Rebuild
from hearthline.sources.extracts import ExtractFolder
from tests.builders import (
    DEFAULT_SALE,
    index_by_key,
    file_stamps,
    layer,
    make_polygon,
    read_report,
    make_square,
    write_extract,
)
from tests.compare import assert_same_rows

HEADER = ["ListingKey", *DEFAULT_SALE, "Stories"]
JANUARY_ROWS = [
    {"LivingArea": "1000"},
    {"LivingArea": "1200"},
    {},
    {},
    {"ClosePrice": "900000", "Stories": "2"},
]
FEBRUARY_ROWS = [
    {"CloseDate": "2024-02-10", "ClosePrice": "900000", "Stories": "1"}
] * 6


def write_monthly_file(folder, month, rows, header=HEADER):
    """Write a monthly extract with a trailing malformed line."""
    path = folder / f"Sold2024{month}.csv"
    write_extract(path, rows, header)
    with path.open("a") as file:
        file.write(month + "," * 40 + "\n")


def rates(spark, january="6"):
    weekly_rates = [("2024-01-04", january), ("2024-02-01", "7")]
    return literal_frame(
        spark, weekly_rates, "observation_date STRING, MORTGAGE30US STRING"
    )


def district(spark, name="Alder Unified"):
    return layer(
        spark,
        {"DistrictName": name, "geometry": make_polygon(make_square(-118, 34, 1))},
    )


def rebuild(spark, root, folder, last_month, weekly_rates, boundaries=None, **options):
    extracts = ExtractFolder(spark, str(folder))
    months = MonthRange("2024-01", last_month)
    return Rebuild(
        spark, str(root), extracts, weekly_rates, boundaries, months, [SOLD], **options
    )


def assert_same_output(actual: Path, expected: Path):
    for table_path in expected.glob("tables/sold/*"):
        actual_table = pq.read_table(actual / table_path.relative_to(expected))
        expected_table = pq.read_table(table_path)
        assert actual_table.column_names == expected_table.column_names, table_path
        assert_same_rows(
            map(dict.values, actual_table.to_pylist()),
            map(dict.values, expected_table.to_pylist()),
        )
    for report_path in expected.glob("reports/*/sold"):
        actual_table = read_report(actual / report_path.relative_to(expected))
        assert_same_rows(
            map(dict.items, actual_table), map(dict.items, read_report(report_path))
        )


def test_add_month_appends_without_earlier_files_and_is_idempotent(spark, tmp_path):
    root = tmp_path / "out"
    write_monthly_file(tmp_path / "old", "01", JANUARY_ROWS)
    write_monthly_file(tmp_path / "new", "02", FEBRUARY_ROWS)
    rebuild(
        spark, root, tmp_path / "old", "2024-01", rates(spark), district(spark)
    ).run()
    table_paths = [
        root / "tables/sold" / name
        for name in ("combined", "with_rates", "starter", "cleaned", "mapped")
    ]
    stamps_before = list(map(file_stamps, table_paths))
    inputs = (
        ExtractFolder(spark, str(tmp_path / "new")),
        rates(spark),
        district(spark, "Renamed"),
        [SOLD],
    )

    impact = add_month_to_rebuild(str(root), "2024-02", *inputs).collect()

    assert [row[6:] for row in impact if row.summary_level == "county"] == [
        (4, 6, 1, 2, 9, 510000.0, 900000.0)
    ]
    assert {row[DISTRICT]: row.rows_after for row in impact if row[DISTRICT]} == {
        "Alder Unified": 3,
        "Renamed": 6,
    }
    assert all(
        old.items() < file_stamps(path).items()
        for old, path in zip(stamps_before, table_paths, strict=True)
    )
    assert pq.read_table(root / "tables/sold/malformed_lines").num_rows == 2
    stamps_before_rerun = file_stamps(root)
    assert_same_rows(
        add_month_to_rebuild(str(root), "2024-02", *inputs).collect(), impact
    )
    assert file_stamps(root) == stamps_before_rerun
    with pytest.raises(MissingInputError, match="add the months up to 2024-04 first"):
        add_month_to_rebuild(str(root), "2024-04", *inputs)
    with pytest.raises(MissingInputError, match="no district boundaries"):
        add_month_to_rebuild(str(root), "2024-03", *inputs[:2], datasets=[SOLD])


def test_retried_update_with_schema_drift_and_revised_rates_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    root, folder = tmp_path / "out", tmp_path / "csv"
    write_monthly_file(folder, "01", JANUARY_ROWS)
    rebuild(spark, root, folder, "2024-01", rates(spark), district(spark)).run()
    drifted_rows = [{**sale, "Orchard": "yes"} for sale in FEBRUARY_ROWS]
    write_monthly_file(folder, "02", drifted_rows, ["Orchard", *HEADER, "ListPrice.1"])
    inputs = (
        ExtractFolder(spark, str(folder)),
        rates(spark, january="6.5"),
        district(spark),
        [SOLD],
    )

    def fail(*_):
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(stages, "clean_dataset", fail)
        add_month_to_rebuild(str(root), "2024-02", *inputs)
    with pytest.raises(MissingInputError, match="add that month first"):
        add_month_to_rebuild(str(root), "2024-03", *inputs)
    add_month_to_rebuild(str(root), "2024-02", *inputs)

    rebuild(spark, tmp_path / "full", folder, "2024-02", *inputs[1:3]).run()
    assert_same_output(root, tmp_path / "full")
    assert {"Stories", "Orchard"} <= set(
        pq.read_table(root / "tables/sold/features").column_names
    )
    resume_report = rebuild(spark, root, folder, "2024-02", *inputs[1:3]).run(
        resume=True
    )
    assert all(index_by_key(resume_report, "stage", "reused").values())


def test_add_month_command_reuses_saved_config_and_loads_late_arriving_file(
    spark, tmp_path, capsys
):
    root, folder = tmp_path / "out", tmp_path / "csv"
    write_monthly_file(folder, "01", JANUARY_ROWS)
    (tmp_path / "rates.csv").write_text("observation_date,MORTGAGE30US\n2024-01-04,6\n")
    command = f"add-month 2024-02 --extracts {folder} --rates {tmp_path}/rates.csv --out {root} --dataset sold".split()
    assert main(command) == 1 and "is not finished" in capsys.readouterr().err
    rebuild(
        spark,
        root,
        folder,
        "2024-01",
        rates(spark),
        rules=stages.AnalysisConfig(sparse_pct=50),
    ).run()

    def read_report_column(name, field):
        return [row[field] for row in read_report(root / f"reports/{name}/sold")]

    assert main(command) == 0
    assert read_report_column("missing_months", "year_month") == ["2024-02"]
    assert "Stories" in read_report_column("dropped_columns", "dropped_column")

    write_monthly_file(folder, "02", FEBRUARY_ROWS)
    assert main(command) == 0
    assert read_report_column("missing_months", "year_month") == []
    assert sorted(
        filter(
            None, pq.read_table(root / "tables/sold/features")["Stories"].to_pylist()
        )
    ) == list("1111112")
