"""Column names and schemas of the input tables, and the forecast periods."""

from __future__ import annotations

from datetime import date

SALE_ID = "txn_id"
PARCEL_ID = "parcelid"
LABEL = "logerror"
DATE = "transactiondate"
PREDICTION = "prediction"

CITY = "regionidcity"
ZIP = "regionidzip"
NEIGHBORHOOD = "regionidneighborhood"
REGION_LEVELS = {"city": CITY, "zip": ZIP, "neighborhood": NEIGHBORHOOD}

FINISHED_AREA = "calculatedfinishedsquarefeet"
TAX_VALUE = "taxvaluedollarcnt"

MEASURES = (
    FINISHED_AREA,
    "finishedsquarefeet12",
    "firstfloorsqft",
    "upperfloorsqft",
    "basementsqft",
    "garagetotalsqft",
    "patiosqft",
    "decksqft",
    "shedsqft",
    "poolsizesum",
    "lotsizesquarefeet",
    "lotfrontfeet",
)
COUNTS_AND_YEARS = (
    "bathroomcnt",
    "bedroomcnt",
    "roomcnt",
    "garagecarcnt",
    "fireplacecnt",
    "unitcnt",
    "fullbathnbr",
    "numberofstories",
    "yearbuilt",
    "assessmentyear",
)
# Reassessed after a sale, so values from a later snapshot leak an earlier sale's price.
ASSESSED_TAXES = (
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    TAX_VALUE,
    "taxamount",
)
TAX_COLUMNS = (*ASSESSED_TAXES, "taxdelinquencyyear")
# Divisors that convert each stored location column to its natural units.
LOCATION_DIVISORS = {"latitude": 1e6, "longitude": 1e6, "censustractandblock": 1e12}
REGIONS = ("fips", CITY, ZIP, NEIGHBORHOOD)
TYPE_CODES = (
    "propertylandusetypeid",
    "pooltypeid10",
    "airconditioningtypeid",
    "buildingclasstypeid",
    "buildingqualitytypeid",
)
FLAGS = ("hashottuborspa", "fireplaceflag", "taxdelinquencyflag")
TEXT_CODES = ("propertyzoningdesc", "propertycountylandusecode")

DOUBLE_ATTRIBUTES = (*MEASURES, *COUNTS_AND_YEARS, *TAX_COLUMNS, *LOCATION_DIVISORS)
LONG_ATTRIBUTES = (*REGIONS, *TYPE_CODES)
NUMERIC_ATTRIBUTES = (*DOUBLE_ATTRIBUTES, *LONG_ATTRIBUTES)
CATEGORICAL_ATTRIBUTES = (*FLAGS, *TEXT_CODES)
ATTRIBUTES = (*NUMERIC_ATTRIBUTES, *CATEGORICAL_ATTRIBUTES)

SNAPSHOT_TYPES = {
    PARCEL_ID: "bigint",
    **dict.fromkeys(DOUBLE_ATTRIBUTES, "double"),
    **dict.fromkeys(LONG_ATTRIBUTES, "bigint"),
    "hashottuborspa": "boolean",
    "fireplaceflag": "boolean",
    "taxdelinquencyflag": "string",
    **dict.fromkeys(TEXT_CODES, "string"),
}
SALE_TYPES = {SALE_ID: "bigint", PARCEL_ID: "bigint", LABEL: "double", DATE: "string"}
DELIVERED_SALE_TYPES = {PARCEL_ID: "bigint", LABEL: "double", DATE: "date"}
LINE_TYPES = {"file_name": "string", "line_no": "bigint", "line": "string"}
RUN_LOG_TYPES = {
    "run_id": "bigint",
    "coresused": "int",
    "funcsused": "string",
    "colsdrop": "string",
    "paramsused": "string",
    "testmonths": "string",
    "oversamptestmonths": "boolean",
    "undersampelsemonths": "boolean",
    "grid_search": "boolean",
    "minorsamprate": "double",
    "majorredrate": "double",
    "traintestmonths": "double",
    "trainelsemonths": "double",
    "cvacc": "double",
    "model": "string",
    "starttimegrid": "string",
    "timeelapsedgrid": "string",
    "starttime": "string",
    "timeelapsed": "string",
}
RUN_ENTRY_TYPES = {
    "run_id": "bigint",
    "seq": "bigint",
    "setting": "string",
    "setting_value": "string",
}

YEARS = (2016, 2017)
FORECAST_MONTHS = (10, 11, 12)
# Maps each forecast period (yyyyMM) to its assumed sale date.
PERIODS = {
    f"{year}{month}": date(year, month, 1)
    for year in YEARS
    for month in FORECAST_MONTHS
}
PERIOD_COLUMNS = tuple(f"m{period}" for period in PERIODS)
TEMPLATE_TYPES = {"parcel_id": "bigint", **dict.fromkeys(PERIOD_COLUMNS, "double")}
TEMPLATE_CSV_HEADER = ("ParcelId", *PERIODS)

TREE_SCORES = {
    "binned": "binned_score",
    "depth5": "depth5_score",
    "depth6": "depth6_score",
}
LINEAR_SCORES = {period: f"linear_{period}" for period in PERIODS}
SCORE_TYPES = {
    PARCEL_ID: "bigint",
    **dict.fromkeys([*TREE_SCORES.values(), *LINEAR_SCORES.values()], "double"),
}


def ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
