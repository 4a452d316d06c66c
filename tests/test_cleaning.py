"""Tests for data quality flags, row filtering, column pruning and their audit reports."""

import pytest

from hearthline.datasets import LISTINGS, SOLD
from hearthline.errors import SchemaError
from hearthline.operators import cleaning
from hearthline.operators.casting import cast_fields, date_cast_audit, number_cast_audit
from hearthline.operators.pruning import plan_pruning
from hearthline.plans.stages import clean_dataset
from hearthline.sinks.outputs import Output
from tests.builders import index_by_key, column, read_report, records


def get_violated_rules(df):
    flagged_rows = cleaning.add_quality_flags(cast_fields(df)).collect()
    return [
        {rule.name for rule in cleaning.QUALITY_RULES if row[rule.flag] is not False}
        for row in flagged_rows
    ]


def test_residential_filter_trims_whitespace_and_is_case_sensitive(spark):
    property_types = ["\tResidential\xa0", "residential", "ResidentialLease", None]
    df = records(
        spark, *({"PropertyType": property_type} for property_type in property_types)
    )

    assert column(cleaning.residential(df), "PropertyType") == property_types[:1]
    with pytest.raises(SchemaError, match="PropertyType"):
        cleaning.residential(df.drop("PropertyType"))


def test_quality_flags_match_violated_rules_and_are_null_safe(spark):
    cases = [
        ({}, set()),
        (
            dict.fromkeys(
                [
                    "ClosePrice",
                    "LivingArea",
                    "DaysOnMarket",
                    "CloseDate",
                    "ListingContractDate",
                ]
            ),
            set(),
        ),
        (
            {"ClosePrice": "0", "LivingArea": "0"},
            {"invalid_close_price", "invalid_living_area"},
        ),
        (
            {"DaysOnMarket": "0", "BedroomsTotal": "0", "BathroomsTotalInteger": "-1"},
            {"invalid_bathrooms"},
        ),
        (
            {"DaysOnMarket": "-1", "BedroomsTotal": "-1"},
            {"invalid_days_on_market", "invalid_bedrooms"},
        ),
        ({"PurchaseContractDate": "2024-01-25"}, set()),
        ({"PurchaseContractDate": "2024-01-25 00:00:01"}, {"purchase_after_close"}),
        (
            {"ListingContractDate": "2024-02-01"},
            {"listing_after_close", "negative_timeline"},
        ),
        (
            {"Latitude": "0", "Longitude": None},
            {"missing_coordinates", "zero_coordinates"},
        ),
        ({"Latitude": "50", "Longitude": None}, {"missing_coordinates"}),
        ({"Longitude": "118"}, {"positive_longitude", "implausible_ca_coordinates"}),
        ({"Latitude": "42.5", "Longitude": "-114"}, set()),
    ]

    assert get_violated_rules(
        records(spark, *(overrides for overrides, _ in cases))
    ) == [flags for _, flags in cases]


def test_absent_coordinate_column_flags_rows_as_missing_coordinates(spark):
    df = records(spark, {"Longitude": "118"}).drop("Latitude", "ClosePrice")

    assert get_violated_rules(df) == [{"missing_coordinates"}]


@pytest.mark.parametrize(
    ("dataset", "kept"), [(SOLD, [2, 6]), (LISTINGS, [1, 2, 3, 6])]
)
def test_close_price_and_close_date_filters_apply_only_to_sales(spark, dataset, kept):
    df = records(
        spark,
        {"ClosePrice": "0"},
        {"ClosePrice": None},
        {"CloseDate": "TBD"},
        {"ListingContractDate": None},
        {"LivingArea": "-5"},
        {"Latitude": "0", "PurchaseContractDate": "2030-01-01"},
    )

    assert column(cleaning.clean_rows(df, dataset, ["record_id"]), "record_id") == kept


def test_column_sparsity_is_computed_on_valid_rows_only(spark):
    valid_rows = [{"Stories": "1", "TaxYear": "2023"}, {"Stories": ""}, *[{}] * 18]
    df = records(
        spark, *valid_rows, {"LivingArea": "0", "BuilderName": "Made-up Homes"}
    )

    pruning_plan = plan_pruning(df, SOLD)

    assert pruning_plan.sparse == {"TaxYear": 95.0, "BuilderName": 100.0}
    assert "Flooring" in pruning_plan.empty
    assert not {"Stories", "YearBuilt", "BuilderName"} & set(pruning_plan.empty)


def test_cast_audits_report_missing_columns(spark):
    df = records(
        spark, {"ClosePrice": "1,200", "CloseDate": " "}, {"ClosePrice": None}, {}
    )
    df = df.drop("YearBuilt", "PurchaseContractDate")

    number_audit = index_by_key(
        number_cast_audit(df),
        "column_name",
        "column_exists",
        "non_null_before",
        "missing_after_parse",
    )
    date_audit = index_by_key(
        date_cast_audit(df),
        "column_name",
        "column_exists",
        "invalid_or_missing_after_parse",
    )

    assert (number_audit["ClosePrice"], number_audit["YearBuilt"]) == (
        (True, 2, 2),
        (False, 0, None),
    )
    assert (date_audit["CloseDate"], date_audit["PurchaseContractDate"]) == (
        (True, 1),
        (False, None),
    )


def test_audit_reports_reconcile_with_output_tables(spark, tmp_path):
    output = Output(spark, str(tmp_path), SOLD)
    df = records(
        spark,
        {},
        {"Latitude": None},
        {"ClosePrice": "0", "LivingArea": "0", "TaxYear": "2023"},
    )

    cleaned_df = clean_dataset(df, output)

    starter_df = output.read_table("starter")
    lineage_column_count = 3
    shape_report = read_report(output.report_path("cleaning_shape"))[0]
    assert starter_df.count() == int(shape_report["starter_rows_after"]) == 3
    assert cleaned_df.count() == int(shape_report["final_rows_after"]) == 2
    assert len(starter_df.columns) - lineage_column_count == int(
        shape_report["starter_columns_after"]
    )
    assert set(starter_df.columns) - set(cleaned_df.columns) == {"TaxYear"}
    assert len(read_report(output.report_path("cleaned_null_profile"))) == int(
        shape_report["final_columns_after"]
    )
    matched_rules = {
        row["rule"]
        for row in read_report(output.report_path("row_removal"))
        if row["rows_matching_rule"] != "0"
    }
    violated_rules = {"invalid_close_price", "invalid_living_area"}
    assert matched_rules == {
        "total_unique_rows_removed",
        *violated_rules,
        "dropped_column: TaxYear",
    }
    flag_report = read_report(output.report_path("quality_flags"))
    flagged_percentages = {
        (row["stage"], row["flag"]): row["flagged_pct"] for row in flag_report
    }
    assert flagged_percentages["final", "missing_coordinates_flag"] == "50.0"
