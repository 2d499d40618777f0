"""Silver accounts: current business customer records, cleaned, tiered and validated."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shelfline.functions.dates import age_in_days
from shelfline.functions.numbers import to_integer, to_number
from shelfline.functions.retail import BASE_ACCOUNT_TIER, account_tier
from shelfline.functions.text import strip, strip_title, strip_upper
from shelfline.operators.columns import has_columns, standardize
from shelfline.operators.rules import Action, Rule, RuleSet
from shelfline.plans.dataset import PROCESSED_AT, Dataset, build_silver
from shelfline.sources.bronze import ACCOUNTS, EXTRACTED_AT, Bronze

ADDRESSES = ("Billing", "Shipping")

# Address field types. Column names combine a prefix and a field, e.g. BillingStreet or BillingCity.
ADDRESS_COLUMNS = {
    "Street": "string",
    "City": "string",
    "State": "string",
    "PostalCode": "string",
    "Country": "string",
    "StateCode": "string",
    "CountryCode": "string",
    "Latitude": "double",
    "Longitude": "double",
    "GeocodeAccuracy": "string",
}
ADDRESS_CLEANERS = {
    "Street": strip,
    "City": strip_title,
    "State": strip_title,
    "PostalCode": strip_upper,
    "Country": strip_title,
}
REQUIRED_ADDRESS_PARTS = ("Street", "City", "State", "Country")

# Output schema of the silver table.
SCHEMA = {
    "Id": "string",
    "IsDeleted": "boolean",
    "MasterRecordId": "string",
    "Name": "string",
    "Type": "string",
    "ParentId": "string",
    **{
        prefix + field: data_type
        for prefix in ADDRESSES
        for field, data_type in ADDRESS_COLUMNS.items()
    },
    "Phone": "string",
    "Fax": "string",
    "Website": "string",
    "PhotoUrl": "string",
    "Industry": "string",
    "AnnualRevenue": "double",
    "NumberOfEmployees": "int",
    "Description": "string",
    "OwnerId": "string",
    "CreatedDate": "timestamp",
    "CreatedById": "string",
    "LastModifiedDate": "timestamp",
    "LastModifiedById": "string",
    "SystemModstamp": "timestamp",
    "LastActivityDate": "date",
    "LastViewedDate": "timestamp",
    "LastReferencedDate": "timestamp",
    "IsCustomerPortal": "boolean",
    "Jigsaw": "string",
    "JigsawCompanyId": "string",
    "AccountSource": "string",
    "SicDesc": "string",
    "IsBuyer": "boolean",
    "account_tier": "string",
    "has_complete_billing_address": "boolean",
    "has_complete_shipping_address": "boolean",
    "days_since_creation": "int",
    "days_since_last_activity": "int",
    PROCESSED_AT: "timestamp",
}

TEXT_CLEANERS = {
    **dict.fromkeys(
        ("Id", "Type", "AccountSource", "Industry", "Website", "Phone", "Fax"), strip
    ),
    "Name": strip_title,
    **{
        prefix + field: cleaner
        for prefix in ADDRESSES
        for field, cleaner in ADDRESS_CLEANERS.items()
    },
}

# Maps each derived age column to its source date column.
AGE_COLUMNS = {
    "days_since_creation": "CreatedDate",
    "days_since_last_activity": "LastActivityDate",
}

# Data quality rules for accounts.
RULES = RuleSet(
    Rule("valid_account_id", "Id IS NOT NULL AND Id != ''", Action.FAIL),
    Rule("valid_account_name", "Name IS NOT NULL AND Name != ''", Action.DROP),
    Rule("not_deleted", "IsDeleted = false", Action.DROP),
    Rule("has_owner", "OwnerId IS NOT NULL", Action.WARN),
    Rule("recent_creation", "CreatedDate >= '2020-01-01'", Action.WARN),
)


def has_complete_address(accounts: DataFrame, prefix: str) -> Column:
    """Check that all required address fields are non-null. Empty strings pass; a missing column yields false."""
    required_columns = [prefix + field for field in REQUIRED_ADDRESS_PARTS]
    if not has_columns(accounts, *required_columns):
        return lit(False)
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in required_columns))


def add_account_measures(accounts: DataFrame) -> DataFrame:
    """Parse revenue and employee count, then derive the tier, address flags and ages from the available columns.

    Dates may arrive as strings. Malformed numbers become null, but a malformed date fails the job.
    """
    accounts = standardize(
        accounts, {"AnnualRevenue": to_number, "NumberOfEmployees": to_integer}
    )
    derived_columns = {"account_tier": lit(BASE_ACCOUNT_TIER)}
    if has_columns(accounts, "AnnualRevenue", "NumberOfEmployees"):
        derived_columns["account_tier"] = account_tier(
            col("AnnualRevenue"), col("NumberOfEmployees")
        )
    for prefix in ADDRESSES:
        derived_columns[f"has_complete_{prefix.lower()}_address"] = (
            has_complete_address(accounts, prefix)
        )
    for age_column, date_column in AGE_COLUMNS.items():
        if has_columns(accounts, date_column):
            derived_columns[age_column] = age_in_days(
                col(date_column), col(PROCESSED_AT)
            )
    return accounts.withColumns(derived_columns)


SILVER_ACCOUNTS = Dataset(
    name="accounts",
    comment="Current business customers with clean text, a size tier, address flags and ages",
    source=ACCOUNTS,
    versioned=True,
    text_cleaners=TEXT_CLEANERS,
    derive=add_account_measures,
    schema=SCHEMA,
    rules=RULES,
    cluster_by=("Industry", "Type"),
)


def silver_accounts(
    spark: SparkSession,
    data_dir: str,
    processed_at: datetime = EXTRACTED_AT,
    strict: bool = False,
) -> DataFrame:
    """Stream the open account versions into a new silver table and return its contents.

    An open version with no ID fails the update, so no rows are returned. With ``strict``, the error is also raised.
    """
    return build_silver(
        SILVER_ACCOUNTS, Bronze(spark, data_dir), processed_at, strict
    ).read()
