"""Schema definitions for the employee files and the streaming source tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
NUMBER = DecimalType(38, 0)
MONEY = DecimalType(18, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


# The fields of an employee file, in file order.
EMPLOYEE_SCHEMA = columns(
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    gender=TEXT,
    ssn=TEXT,
    street=TEXT,
    city=TEXT,
    state=TEXT,
    postcode=TEXT,
    age=TEXT,
    birthday=DATE,
    iban=TEXT,
    card_type=TEXT,
    cc=TEXT,
    ccexp=TEXT,
    occupation=TEXT,
    salary=NUMBER,
    education=TEXT,
    credit_score_provider=TEXT,
    credit_score=NUMBER,
    company=TEXT,
)

# Streaming source tables. The last column of each is the row's arrival timestamp.
STREAM_TABLE_SCHEMAS = {
    "order_header_fact": columns(
        order_id=BIGINT,
        order_ts=TIME,
        customer_id=BIGINT,
        location_id=BIGINT,
        truck_id=BIGINT,
        order_channel=TEXT,
        order_total=MONEY,
        loaded_at=TIME,
    ),
    "order_detail_fact": columns(
        order_id=BIGINT,
        line_number=IntegerType(),
        menu_item_id=BIGINT,
        quantity=BIGINT,
        total_revenue_usd=MONEY,
        loaded_at=TIME,
    ),
    "query_history": columns(
        query_id=TEXT,
        query_text=TEXT,
        query_type=TEXT,
        user_name=TEXT,
        role_name=TEXT,
        warehouse_name=TEXT,
        warehouse_size=TEXT,
        start_time=TIME,
        end_time=TIME,
        total_elapsed_time=BIGINT,
        execution_time=BIGINT,
        bytes_scanned=BIGINT,
        percentage_scanned_from_cache=DOUBLE,
        partitions_scanned=BIGINT,
        partitions_total=BIGINT,
        bytes_spilled_to_remote_storage=BIGINT,
        logged_at=TIME,
    ),
    "usage_history": columns(
        service_type=TEXT,
        entity_name=TEXT,
        start_time=TIME,
        end_time=TIME,
        credits_used=DecimalType(18, 6),
        avg_running=DOUBLE,
        avg_queued_load=DOUBLE,
        logged_at=TIME,
    ),
    "task_history": columns(
        run_id=BIGINT,
        task_name=TEXT,
        state=TEXT,
        scheduled_time=TIME,
        query_start_time=TIME,
        completed_time=TIME,
        error_message=TEXT,
        logged_at=TIME,
    ),
    "copy_history": columns(
        file_name=TEXT,
        last_load_time=TIME,
        status=TEXT,
        table_catalog_name=TEXT,
        table_schema_name=TEXT,
        table_name=TEXT,
        pipe_name=TEXT,
        row_count=BIGINT,
        row_parsed=BIGINT,
        file_size=BIGINT,
        logged_at=TIME,
    ),
}
