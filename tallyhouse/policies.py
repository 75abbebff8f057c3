"""The employee file format and the governance policies for payroll and customer data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import VarcharType

from tallyhouse.operators.governance import ColumnMask, RowPolicy, TablePolicy, Tag
from tallyhouse.operators.records import FileFormat, accepted_records
from tallyhouse.sources import schemas

EMPLOYEE_TABLE = "employee_detail"
EMPLOYEE_FILE_FORMAT = FileFormat(schemas.EMPLOYEE_SCHEMA)

# Tags that can be set on a stored table, and their allowed values.
ALLOWED_TAG_VALUES = {
    "cost_center": ("accounting", "IT", "Marketing", "HR"),
    "security_classification": ("sensitive", "confidential", "public"),
}

# PII columns of the employee table by classification, and the mask type for each masked column.
SENSITIVE_COLUMNS = ("first_name", "last_name", "email", "salary")
CONFIDENTIAL_COLUMNS = ("ssn", "iban", "cc")
MASKED_COLUMNS = {
    "email": "email",
    "ssn": "text",
    "iban": "text",
    "cc": "text",
    "salary": "number",
}

EMPLOYEE_POLICY = TablePolicy(
    tags=(
        Tag(None, "cost_center", "HR"),
        *(
            Tag(column, "security_classification", "sensitive")
            for column in SENSITIVE_COLUMNS
        ),
        *(
            Tag(column, "security_classification", "confidential")
            for column in CONFIDENTIAL_COLUMNS
        ),
    ),
    masks=tuple(ColumnMask(column, mask) for column, mask in MASKED_COLUMNS.items()),
)

# Customer market segments visible to each sales role.
SEGMENTS_BY_ROLE = {
    "SALES_ANALYST": ("AUTOMOBILE", "MACHINERY"),
    "SALES_ADMIN": ("AUTOMOBILE", "MACHINERY", "BUILDING", "HOUSEHOLD"),
}
SEGMENT_MAPPING_TABLE = "mkt_segment_mapping"
SEGMENT_MAPPING_SCHEMA = schemas.columns(
    sales_role=VarcharType(30), market_segment=VarcharType(30)
)

SEGMENT_POLICY = RowPolicy(
    column_name="c_mktsegment",
    mapping_table=SEGMENT_MAPPING_TABLE,
    role_column="sales_role",
    value_column="market_segment",
    exempt_roles=("PRODUCT_MANAGER",),
)
CUSTOMER_POLICY = TablePolicy(row_policy=SEGMENT_POLICY)


def parse_employee_records(lines_df: DataFrame) -> DataFrame:
    """Parse staged lines into employee records, keeping only those from valid files."""
    return accepted_records(lines_df, EMPLOYEE_FILE_FORMAT).select(
        *schemas.EMPLOYEE_SCHEMA.names
    )
