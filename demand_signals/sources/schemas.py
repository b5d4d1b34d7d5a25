"""Schema definitions and schema enforcement for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE, TIMESTAMP = DateType(), TimestampType()

DOLLARS = "sales_dollars_value"
UNITS = "sales_units_value"
POUNDS = "sales_lbs_value"
SALES_MEASURES = (DOLLARS, UNITS, POUNDS)
CALENDAR_KEY = "system_calendar_key_n"

# Search platforms that have a dedicated column, in column order.
PLATFORMS = ("google", "chewy", "amazon", "walmart")
SEARCH_MEASURES = (
    *(f"{platform}_search_volume" for platform in PLATFORMS),
    "total_search_volume",
)

SEARCH_DATE_FORMATS = ("d-M-yyyy",)
SOCIAL_DATE_FORMATS = ("M/d/yyyy", "M-d-yyyy", "yyyy-M-d")


class SchemaError(ValueError):
    """Raised when a declared column is missing or cannot be safely cast to its declared type."""


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MEASURE_TYPES = {DOLLARS: DOUBLE, UNITS: LONG, POUNDS: DOUBLE}

INPUTS = {
    "product_sales": schema_of(
        system_calendar_key_n=LONG, product_id=LONG, **_MEASURE_TYPES
    ),
    "search_volumes": schema_of(
        search_date=TEXT,
        platform=TEXT,
        search_volume=LONG,
        claim_id=LONG,
        week_number=INT,
        year_new=INT,
    ),
    "social_posts": schema_of(theme_id=LONG, published_date=TEXT, total_post=LONG),
    "product_vendors": schema_of(
        product_id=LONG, vendor=TEXT, **{f"unnamed_{n}": TEXT for n in range(2, 7)}
    ),
    "product_themes": schema_of(product_id=LONG, claim_id=LONG),
    "themes": schema_of(claim_id=LONG, claim_name=TEXT),
    "model_panel": schema_of(
        row_id=LONG,
        week_end=DATE,
        theme_name=TEXT,
        client_lbs_value=DOUBLE,
        client_dollars_value=DOUBLE,
        client_units_value=LONG,
        competitor_lbs_value=DOUBLE,
        competitor_dollars_value=DOUBLE,
        competitor_units_value=LONG,
        total_post=LONG,
        **dict.fromkeys(SEARCH_MEASURES, LONG),
    ),
    "sales_revisions": schema_of(
        revision_id=LONG,
        revised_at=TIMESTAMP,
        system_calendar_key_n=LONG,
        product_id=LONG,
        **_MEASURE_TYPES,
    ),
    "csv_drops": schema_of(
        drop_id=LONG, dataset=TEXT, received_at=TIMESTAMP, csv_text=TEXT
    ),
}

LOOKUP_TABLES = ("product_vendors", "product_themes", "themes")
RAW_TABLES = ("product_sales", "search_volumes", "social_posts", *LOOKUP_TABLES)

# Source columns that no analysis uses. They are optional in the input.
IGNORED_COLUMNS = ("week_number", "year_new", *(f"unnamed_{n}" for n in range(2, 7)))

# Maps each required column to its header in the source CSV files.
CSV_HEADERS = {
    "product_sales": {
        CALENDAR_KEY: "system_calendar_key_N",
        "product_id": "product_id",
        DOLLARS: "sales_dollars_value",
        UNITS: "sales_units_value",
        POUNDS: "sales_lbs_value",
    },
    "search_volumes": {
        "search_date": "date",
        "platform": "platform",
        "search_volume": "searchVolume",
        "claim_id": "Claim_ID",
    },
    "social_posts": {
        "theme_id": "Theme Id",
        "published_date": "published_date",
        "total_post": "total_post",
    },
    "product_vendors": {"product_id": "PRODUCT_ID", "vendor": "Vendor"},
    "product_themes": {"product_id": "PRODUCT_ID", "claim_id": "CLAIM_ID"},
    "themes": {"claim_id": "CLAIM_ID", "claim_name": "Claim Name"},
}

MERGED_SALES = schema_of(
    sale_date=DATE,
    product_id=LONG,
    **_MEASURE_TYPES,
    vendor=TEXT,
    theme_id=LONG,
    theme_name=TEXT,
)

_COMPATIBLE_TYPES = {
    LONG: (IntegralType,),
    INT: (IntegralType,),
    DOUBLE: (NumericType,),
    TIMESTAMP: (TimestampNTZType,),
}


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select and cast the columns in ``schema``; raise ``SchemaError`` if a required one is missing or incompatible."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    select_exprs, errors = [], []
    for field in schema:
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual == expected:
            select_exprs.append(field.name)
        elif (
            isinstance(actual, _COMPATIBLE_TYPES.get(expected, ()))
            or field.name in IGNORED_COLUMNS
        ):
            source_expr = "NULL" if actual is None else field.name
            select_exprs.append(
                f"TRY_CAST({source_expr} AS {expected.simpleString()}) AS {field.name}"
            )
        elif actual is None:
            errors.append(f"column {field.name} is missing")
        else:
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df if select_exprs == df.columns else df.selectExpr(*select_exprs)
