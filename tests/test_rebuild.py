"""End-to-end pipeline tests from a folder of extracts, covering CLI runs and resuming after a failure."""

import json
from pathlib import Path

import pytest

from hearthline.cli import main
from hearthline.datasets import DATASETS, DISTRICT, SOLD
from hearthline.errors import MissingInputError
from hearthline.months import MonthRange
from hearthline.plans import stages
from hearthline.plans.rebuild import Rebuild
from hearthline.sinks.outputs import Output
from hearthline.sources.boundaries import read_layer
from hearthline.sources.extracts import ExtractFolder
from hearthline.sources.rates import read_weekly_rates
from tests.builders import (
    DEFAULT_SALE,
    index_by_key,
    file_stamps,
    make_page,
    pages,
    make_polygon,
    read_report,
    records,
    make_square,
    write_extract,
)


@pytest.fixture
def inputs(tmp_path):
    """Write two months of sales (including a lease, an invalid row and an outlier), their rates, and one district."""
    lease = {"PropertyType": "ResidentialLease"}
    invalid = {"LivingArea": "0"}
    write_extract(tmp_path / "csv/Sold202401.csv", [{}, {}, {}, lease, invalid])
    february = {"CloseDate": "2024-02-10"}
    write_extract(
        tmp_path / "csv/Sold202402.csv",
        [{**february, "Latitude": "40"}, {**february, "ClosePrice": "9e6"}],
    )
    (tmp_path / "rates.csv").write_text(
        "observation_date,MORTGAGE30US\n2024-01-04,6\n2024-02-01,7\n"
    )
    properties = {
        "DistrictType": "Unified",
        "DistrictName": "Alder Unified",
        "CountyName": "Alder",
    }
    feature = {
        "properties": properties,
        "geometry": json.loads(make_polygon(make_square(-118, 34, 1))),
    }
    (tmp_path / "districts.geojson").write_text(json.dumps({"features": [feature]}))
    return tmp_path


def run(command, base_dir, last_month="2024-02"):
    """Run a CLI command, expanding ``@`` to the test's base directory."""
    return main(
        f"{command} --dataset sold --months 2024-01 {last_month}".replace(
            "@", f"{base_dir}/"
        ).split()
    )


def read_sales_per_district(root):
    summary = read_report(Path(root, "reports/school_district_summary/sold"))
    return {row[DISTRICT]: row["sales_count"] for row in summary}


def test_strict_rebuild_runs_end_to_end(spark, inputs):
    command = "rebuild --extracts @csv --rates @rates.csv --boundaries @districts.geojson --out @out --strict"

    exit_code = run(command, inputs)

    assert exit_code == 0
    assert read_sales_per_district(inputs / "out") == {
        "Alder Unified": "3",
        "Unassigned": "1",
    }
    monthly_summary = read_report(inputs / "out/reports/monthly_summary/sold")
    assert [row["average_mortgage_rate"] for row in monthly_summary] == ["6.0", "7.0"]
    assert (
        main(["export", "features", "--dataset", "sold", "--out", str(inputs / "out")])
        == 0
    )
    assert {
        row["close_price_band"]
        for row in read_report(inputs / "out/reports/features/sold")
    } == {"$500K-$750K"}


def test_failed_preflight_aborts_strict_rebuild_before_writing(spark, inputs, capsys):
    write_extract(
        inputs / "csv/Sold202403.csv",
        [{"CloseDate": "2024-03-05"}, {"CloseDate": "TBD"}],
    )

    assert (
        run(
            "rebuild --extracts @csv --rates @rates.csv --out @out --strict",
            inputs,
            "2024-04",
        )
        == 1
    )

    stderr = capsys.readouterr().err
    assert "missing_months: 1 in 2024-04" in stderr
    assert "bad_key_dates: 1 in Sold202403.csv" in stderr
    assert "rows_without_rate: 1 in 2024-03" in stderr
    assert not (inputs / "out").exists()
    assert run("preflight --extracts @csv --rates @rates.csv", inputs, "2024-04") == 1
    assert run("preflight --extracts @csv --rates @rates.csv", inputs) == 0


def test_resume_reuses_completed_stages_and_reruns_partial_stage(
    spark, inputs, monkeypatch
):
    root = str(inputs / "out")
    screen_outliers = stages.screen_outliers
    extracts = ExtractFolder(spark, str(inputs / "csv"))
    rates = read_weekly_rates(spark, str(inputs / "rates.csv"))
    districts = read_layer(spark, str(inputs / "districts.geojson"))

    def write_empty_output_and_fail(cleaned_df, output, rules):
        screen_outliers(cleaned_df.filter("false"), output)
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(stages, "screen_outliers", write_empty_output_and_fail)
        Rebuild(
            spark,
            root,
            extracts,
            rates,
            districts,
            MonthRange("2024-01", "2024-02"),
            [SOLD],
        ).run()
    cleaned_stamps = file_stamps(inputs / "out/tables/sold/cleaned")
    rebuild_without_inputs = Rebuild(spark, root, datasets=[SOLD])
    with pytest.raises(MissingInputError, match="run stage 'outliers' first"):
        rebuild_without_inputs.run_stage("features")

    stage_stats = index_by_key(
        rebuild_without_inputs.run(resume=True), "stage", "row_count", "reused"
    )

    reused = {"combined": (6, True), "with_rates": (6, True), "cleaned": (5, True)}
    rebuilt = {
        "flagged": (5, False),
        "filtered": (4, False),
        "features": (4, False),
        "summaries": (5, False),
    }
    assert stage_stats == reused | rebuilt
    assert file_stamps(inputs / "out/tables/sold/cleaned") == cleaned_stamps
    assert read_sales_per_district(root) == {"Missing": "4"}


def test_stage_is_not_reused_when_month_range_changes(spark, inputs):
    def combine(last_month):
        extracts = ExtractFolder(spark, str(inputs / "csv"))
        months = MonthRange("2024-01", last_month)
        rebuild = Rebuild(
            spark, str(inputs / "out"), extracts, months=months, datasets=[SOLD]
        )
        return rebuild.run(until="combine", resume=True).first()[2:]

    assert [combine(month) for month in ("2024-01", "2024-02", "2024-02")] == [
        (4, False),
        (6, False),
        (6, True),
    ]


@pytest.mark.parametrize(
    ("stage", "message"),
    [
        ("combine", "no monthly files were given"),
        ("clean", "run stage 'rates' first"),
        ("outliers", "run stage 'clean' first"),
    ],
)
def test_standalone_stage_reports_missing_input(
    spark, tmp_path, capsys, stage, message
):
    assert run(f"stage {stage} --out @out", tmp_path) == 1
    assert message in capsys.readouterr().err


def test_date_formats_and_rules_propagate_to_all_stages(spark, inputs):
    us_dates = {"CloseDate": "1/25/2024", "ListingContractDate": " 12/2/2023"}
    sales = [{**us_dates, "BedroomsTotal": bedrooms} for bedrooms in "12345"]
    sales.append({**us_dates, "ClosePrice": "9e6", "Stories": "2"})
    write_extract(
        inputs / "csv/Sold202401.csv",
        sales,
        header=["ListingKey", "Stories", *DEFAULT_SALE],
    )
    rebuild_cmd = "rebuild --extracts @csv --rates @rates.csv --out @out --strict --resume --date-format M/d/yyyy"
    rule_options = (
        "--sparse-pct 50 --outlier-fields BedroomsTotal --level rooms BedroomsTotal"
    )

    assert (
        run(f"{rebuild_cmd} {rule_options} --outlier-reach 0.5", inputs, "2024-01") == 0
    )

    summary = read_report(inputs / "out/reports/rooms_summary/sold")
    assert [(row["BedroomsTotal"], row["sales_count"]) for row in summary] == [
        ("2.0", "1"),
        ("3.0", "2"),
        ("4.0", "1"),
    ]
    assert [
        row["dropped_column"]
        for row in read_report(inputs / "out/reports/dropped_columns/sold")
    ] == ["Stories"]

    cleaned_stamps = file_stamps(inputs / "out/tables/sold/cleaned")
    assert (
        run(f"{rebuild_cmd} {rule_options} --outlier-reach 3", inputs, "2024-01") == 0
    )
    assert len(read_report(inputs / "out/reports/rooms_summary/sold")) == 5
    assert file_stamps(inputs / "out/tables/sold/cleaned") == cleaned_stamps


def test_export_rejects_stale_table(spark, inputs, capsys):
    rebuild_cmd = "rebuild --extracts @csv --rates @rates.csv --out @out --until districts --resume"
    export_args = ["export", "mapped", "--out", f"{inputs}/out", "--dataset", "sold"]

    assert (
        run(f"{rebuild_cmd} --boundaries @districts.geojson", inputs)
        == main(export_args)
        == 0
    )
    assert run(rebuild_cmd, inputs) == 0

    assert main(export_args) == 1 and "'mapped' is stale" in capsys.readouterr().err


def test_stack_unions_reports_from_both_datasets(spark, tmp_path):
    for dataset, column in zip(DATASETS, ["a", "b"], strict=True):
        Output(spark, str(tmp_path), dataset).write_report(
            "sizes", spark.range(7, 8).toDF(column)
        )

    assert main(["stack", "sizes", "--out", str(tmp_path)]) == 0

    stacked_rows = [
        tuple(row.values()) for row in read_report(tmp_path / "stacked_reports/sizes")
    ]
    assert stacked_rows == [("sold", "7", ""), ("listings", "", "7")]


def test_rebuild_unions_completed_stage_audits_across_datasets(spark, inputs):
    write_extract(inputs / "csv/Listing202401.csv", [{}])
    command = "rebuild --extracts @csv --rates @rates.csv --out @out --months 2024-01 2024-01 --until rates"

    assert main(command.replace("@", f"{inputs}/").split()) == 0

    audit = read_report(inputs / "out/stacked_reports/rate_merge_audit")
    assert [(row["dataset"], row["enriched_rows"]) for row in audit] == [
        ("sold", "4"),
        ("listings", "1"),
    ]


def test_landed_json_pages_can_be_extracted_and_profiled(spark, tmp_path):
    page_path = tmp_path / "pages/sold/2024-01/3/17/1.json"
    page_path.parent.mkdir(parents=True)
    page_path.write_text(
        json.dumps(
            {"value": [DEFAULT_SALE, {**DEFAULT_SALE, "PropertyType": "Land"}]},
            indent=1,
        )
    )

    assert (
        run(
            "extract --pages @pages --extracts @csv --out @out --file-prefix Board",
            tmp_path,
        )
        == 0
    )
    assert run("profile --extracts @csv --out @out --file-prefix Board", tmp_path) == 0

    assert (
        read_report(tmp_path / "out/reports/headline/sold")[0]["residential_share_pct"]
        == "50.0"
    )


def test_query_command_prints_or_writes_result(spark, data_dir, tmp_path, capsys):
    assert main(["query", "sale_to_list_report", "--data", data_dir]) == 0
    assert (
        main(
            ["query", "sale_to_list_report", "--data", data_dir, "--out", str(tmp_path)]
        )
        == 0
    )

    assert (
        read_report(tmp_path / "reports/sale_to_list_report/all")[0][
            "sold_at_list_count"
        ]
        in capsys.readouterr().out
    )


def test_incremental_commands_write_output_tables(spark, inputs):
    records(spark, {}, {"LivingArea": "0"}).write.parquet(
        str(inputs / "sold_records.parquet")
    )
    pages(spark, make_page(1, [{"ListingKey": "a"}])).write.parquet(
        str(inputs / "pages.parquet")
    )
    table_by_command = {
        "merge-sales --records @sold_records.parquet --out @store": "store/sales",
        "merge-listings --pages @pages.parquet --load-id 1 --out @listings": "listings/current",
        "stream stream_monthly_sales --data @ --out @live": "live/summary",
    }

    for command, table in table_by_command.items():
        assert main(command.replace("@", f"{inputs}/").split()) == 0
        assert spark.read.parquet(str(inputs / table)).count() == 1
    assert run("watch --extracts @csv --out @watched", inputs) == 0
    assert spark.read.parquet(str(inputs / "watched/sold/combined")).count() == 6


def test_malformed_month_raises_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("watch --extracts @csv --out @out", tmp_path, "2024-13")

    assert "not a range of yyyy-MM months" in capsys.readouterr().err
