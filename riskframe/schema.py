"""Schemas and column roles for the six loan application sources."""

from dataclasses import dataclass, replace

KEY = "customer_id"
LABEL = "defaulted"
BUNDLE = "bundle"
EXTRACTED_AT = "extracted_at"

# Composite key: a customer can appear in both bundles and is treated separately in each.
CUSTOMER_KEYS = [BUNDLE, KEY]

TRAIN = "train"
SCORE = "score"

# Logical type for columns stored as strings such as "$1,234.50" and parsed as doubles.
MONEY = "money"


@dataclass(frozen=True)
class Source:
    """A source system's file format, customer key column and typed data columns.

    For XML, `row_tag` selects which children of the root are records. If it is None, all are.
    """

    name: str
    file_format: str
    key: str
    columns: dict[str, str]
    row_tag: str | None = None

    @property
    def file_name(self) -> str:
        """The expected name of the source's delivered raw files."""
        return f"{self.name}.{self.file_format}"

    @property
    def fields(self) -> dict[str, str]:
        """The key and data columns, mapped to their types."""
        return {self.key: "bigint", **self.columns}

    @property
    def stored_schema(self) -> str:
        """The fields as a Spark DDL schema, with money columns typed as strings."""
        dtypes = {
            name: "string" if dtype == MONEY else dtype
            for name, dtype in self.fields.items()
        }
        return ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())

    def with_columns(self, columns: dict[str, str]) -> "Source":
        """Return a copy with added columns of type `MONEY`, `double`, `int`, `bigint` or `string`."""
        return replace(self, columns=self.columns | columns)

    def renamed(self, old_name: str, new_name: str) -> "Source":
        """Return a copy with one column renamed, for files that use a different column name."""
        columns = {
            new_name if name == old_name else name: dtype
            for name, dtype in self.columns.items()
        }
        return replace(self, columns=columns)


FINANCIAL_RATIOS = Source(
    name="financial_ratios",
    file_format="jsonl",
    key="cust_num",
    columns={
        "monthly_income": MONEY,
        "existing_monthly_debt": MONEY,
        "monthly_payment": MONEY,
        "monthly_free_cash_flow": MONEY,
        "available_credit": MONEY,
        "credit_usage_amount": MONEY,
        "total_debt_amount": MONEY,
        "total_monthly_debt_payment": MONEY,
        "revolving_balance": MONEY,
        "credit_utilization": "double",
        "debt_to_income_ratio": "double",
    },
)

GEOGRAPHIC_DATA = Source(
    name="geographic_data",
    file_format="xml",
    key="id",
    columns={
        "cost_of_living_index": "double",
        "housing_price_index": "double",
        "regional_median_income": "double",
        "regional_median_rent": "double",
        "regional_unemployment_rate": "double",
        "previous_zip_code": "string",
        "province": "string",
    },
    row_tag="record",
)

CREDIT_HISTORY = Source(
    name="credit_history",
    file_format="parquet",
    key="customer_number",
    columns={
        "credit_score": "double",
        "num_delinquencies_2yrs": "double",
        "oldest_credit_line_age": "double",
        "num_collections": "int",
        "num_inquiries_6mo": "int",
        "recent_inquiry_count": "int",
        "num_bankruptcies": "int",
        "num_accounts": "int",
        "num_open_accounts": "int",
    },
)

DEMOGRAPHICS = Source(
    name="demographics",
    file_format="csv",
    key="cust_id",
    columns={
        "age": "int",
        "annual_income": MONEY,
        "education": "string",
        "marital_status": "string",
        "employment_type": "string",
        "years_employed": "double",
        "num_dependents": "int",
    },
)

LOAN_DETAILS = Source(
    name="loan_details",
    file_format="xlsx",
    key="customer_id",
    columns={
        "loan_amount": MONEY,
        "loan_type": "string",
        "loan_officer_id": "bigint",
        "term_months": "int",
        "loan_purpose": "string",
        "sales_channel": "string",
    },
)

APPLICATION_METADATA = Source(
    name="application_metadata",
    file_format="csv",
    key="customer_ref",
    columns={
        "application_id": "bigint",
        "account_open_year": "int",
        "application_day_of_week": "int",
        "application_hour": "int",
        "num_customer_service_calls": "int",
        "random_noise_1": "double",
        "account_status_code": "string",
        "marketing_campaign": "string",
        "preferred_contact": "string",
        "referral_code": "string",
        LABEL: "int",
    },
)

# The join order determines the column order, which breaks ties in feature selection.
SOURCES = (
    FINANCIAL_RATIOS,
    GEOGRAPHIC_DATA,
    CREDIT_HISTORY,
    DEMOGRAPHICS,
    LOAN_DETAILS,
    APPLICATION_METADATA,
)

# Columns excluded from the feature set: IDs, noise, regional averages and low-value categoricals.
EXCLUDED_COLUMNS = (
    "account_open_year",
    "account_status_code",
    "application_day_of_week",
    "application_hour",
    "application_id",
    "cost_of_living_index",
    "employment_type",
    "housing_price_index",
    "loan_officer_id",
    "marketing_campaign",
    "num_collections",
    "num_customer_service_calls",
    "num_inquiries_6mo",
    "oldest_credit_line_age",
    "preferred_contact",
    "previous_zip_code",
    "random_noise_1",
    "recent_inquiry_count",
    "referral_code",
    "regional_median_income",
    "regional_median_rent",
    "regional_unemployment_rate",
    "revolving_balance",
)

COLUMN_TYPES = {
    name: dtype for source in SOURCES for name, dtype in source.columns.items()
}
DATA_COLUMNS = tuple(COLUMN_TYPES)
MONEY_COLUMNS = tuple(name for name, dtype in COLUMN_TYPES.items() if dtype == MONEY)
TEXT_COLUMNS = tuple(name for name, dtype in COLUMN_TYPES.items() if dtype == "string")
NUMERIC_COLUMNS = tuple(
    name
    for name, dtype in COLUMN_TYPES.items()
    if dtype in (MONEY, "int", "double") and name != LABEL
)
FEATURES = tuple(
    name for name in DATA_COLUMNS if name not in (*EXCLUDED_COLUMNS, LABEL)
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name in NUMERIC_COLUMNS)
TEXT_FEATURES = tuple(name for name in FEATURES if name in TEXT_COLUMNS)
