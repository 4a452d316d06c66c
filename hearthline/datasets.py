"""Dataset definitions and field groups for closed sales and listings."""

from collections.abc import Iterable
from dataclasses import dataclass

# Field names of the listing feed, grouped by their role in the analysis.
DATE_FIELDS = (
    "CloseDate",
    "PurchaseContractDate",
    "ListingContractDate",
    "ContractStatusChangeDate",
)
MEASURES = (
    "ClosePrice",
    "ListPrice",
    "OriginalListPrice",
    "LivingArea",
    "LotSizeAcres",
    "BedroomsTotal",
    "BathroomsTotalInteger",
    "DaysOnMarket",
    "YearBuilt",
)
COORDINATES = ("Latitude", "Longitude")
IDENTITY_FIELDS = (
    "ListingKey",
    "ListingId",
    "PropertyType",
    "PropertySubType",
    "MlsStatus",
)
LOCATION_FIELDS = (
    "UnparsedAddress",
    "City",
    "CountyOrParish",
    "StateOrProvince",
    "PostalCode",
)
ATTRIBUTE_FIELDS = (
    "LotSizeArea",
    "LotSizeSquareFeet",
    "MLSAreaMajor",
    "AssociationFee",
    "AssociationFeeFrequency",
    "GarageSpaces",
    "ParkingTotal",
    "FireplaceYN",
    "Stories",
    "Levels",
    "NewConstructionYN",
    "HighSchoolDistrict",
    "ElementarySchool",
    "MiddleOrJuniorSchool",
    "HighSchool",
)
SOLD_ATTRIBUTE_FIELDS = ("PoolPrivateYN", "ViewYN", "WaterfrontYN")
AGENT_FIELDS = (
    "ListAgentFirstName",
    "ListAgentLastName",
    "ListAgentFullName",
    "CoListAgentFirstName",
    "CoListAgentLastName",
    "BuyerAgentMlsId",
    "BuyerAgentFirstName",
    "BuyerAgentLastName",
    "CoBuyerAgentFirstName",
    "ListOfficeName",
    "CoListOfficeName",
    "BuyerOfficeName",
    "BuyerOfficeAOR",
)
SOLD_AGENT_FIELDS = ("BuyerAgentAOR", "ListAgentAOR")
SUPPORT_FIELDS = (
    "ListingKeyNumeric",
    "StreetNumberNumeric",
    "SubdivisionName",
    "ElementarySchoolDistrict",
    "MiddleOrJuniorSchoolDistrict",
    "BusinessType",
    "FireplacesTotal",
    "AboveGradeFinishedArea",
    "BelowGradeFinishedArea",
    "BuildingAreaTotal",
    "TaxAnnualAmount",
    "TaxYear",
    "CoveredSpaces",
    "MainLevelBedrooms",
    "AttachedGarageYN",
    "BuilderName",
    "LotSizeDimensions",
)
SOLD_SUPPORT_FIELDS = (
    "Flooring",
    "BasementYN",
    "OriginatingSystemName",
    "OriginatingSystemSubName",
)

# Columns that the jobs add.
RATE = "rate_30yr_fixed"
DISTRICT = "UnifiedSchoolDistrict"
DISTRICT_COUNTY = "UnifiedSchoolDistrictCounty"

# Placeholder labels for a null group key and a null district.
MISSING = "Missing"
UNASSIGNED = "Unassigned"

# Row lineage metadata. These columns are propagated with each row but are not profiled or counted as fields.
LINEAGE_COLUMNS = ("record_id", "source_file", "extracted_at", "file_name")

_CORE_SOURCE_FIELDS = (
    *IDENTITY_FIELDS,
    *DATE_FIELDS,
    *MEASURES,
    *COORDINATES,
    *LOCATION_FIELDS,
)

NUMBER_FIELDS = (*MEASURES, *COORDINATES, RATE)
CORE_FIELDS = (*_CORE_SOURCE_FIELDS, "year_month", RATE)
MARKET_FIELDS = (*_CORE_SOURCE_FIELDS, *ATTRIBUTE_FIELDS, *SOLD_ATTRIBUTE_FIELDS)


@dataclass(frozen=True)
class Dataset:
    """Configuration for one source dataset.

    Attributes:
        name: Label of the dataset in reports and folder names.
        table: Name of its landed record table.
        file_prefix: File name prefix of its monthly CSV files.
        key_date: The date column that assigns a record to a month.
        fields: The fields included in an extract.
        closed_deals: Whether every record is a closed deal, and so must have a close date.
        date_formats: Spark datetime patterns accepted in its monthly files, in addition to ISO 8601.
    """

    name: str
    table: str
    file_prefix: str
    key_date: str
    fields: tuple[str, ...]
    closed_deals: bool
    date_formats: tuple[str, ...] = ()


LISTINGS = Dataset(
    name="listings",
    table="listing_records",
    file_prefix="Listing",
    key_date="ListingContractDate",
    fields=(*_CORE_SOURCE_FIELDS, *ATTRIBUTE_FIELDS, *AGENT_FIELDS, *SUPPORT_FIELDS),
    closed_deals=False,
)
SOLD = Dataset(
    name="sold",
    table="sold_records",
    file_prefix="Sold",
    key_date="CloseDate",
    fields=(
        *LISTINGS.fields,
        *SOLD_ATTRIBUTE_FIELDS,
        *SOLD_AGENT_FIELDS,
        *SOLD_SUPPORT_FIELDS,
    ),
    closed_deals=True,
)
DATASETS = (SOLD, LISTINGS)


def data_fields(columns: Iterable[str]) -> list[str]:
    """Return the given column names, excluding lineage columns."""
    return [name for name in columns if name not in LINEAGE_COLUMNS]
