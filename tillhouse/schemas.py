"""Explicit schemas for records, messages and side inputs. Schemas are never inferred from data."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_column_types(schema: StructType, *names: str) -> dict[str, DataType]:
    """Map the given column names to their types in `schema`, for use with `build_schema`."""
    return {name: schema[name].dataType for name in names}


CUSTOMER_SCHEMA = build_schema(
    customer_id=STRING,
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    phone=STRING,
    address=STRING,
    city=STRING,
    state=STRING,
    country=STRING,
    zip_code=STRING,
    date_of_birth=DATE,
    gender=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

PURCHASE_SCHEMA = build_schema(
    customer_id=STRING,
    purchase_id=STRING,
    product_name=STRING,
    product_category=STRING,
    product_price=MONEY,
    quantity=INT,
    total_amount=MONEY,
    purchase_date=TIMESTAMP,
    payment_method=STRING,
    store_location=STRING,
    discount_amount=MONEY,
    tax_amount=MONEY,
    created_at=TIMESTAMP,
)

EVENT_SCHEMA = build_schema(
    event_id=STRING,
    event_type=STRING,
    event_timestamp=TIMESTAMP,
    customer_id=STRING,
    event_data=STRING,
    processed=BOOLEAN,
    created_at=TIMESTAMP,
)

MESSAGE_SCHEMA = build_schema(
    msg_partition=INT,
    msg_offset=LONG,
    msg_time=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)

DUMP_FILE_SCHEMA = build_schema(file_name=STRING, record_kind=STRING, file_text=STRING)

ORDER_LINE_SCHEMA = build_schema(
    line_id=LONG,
    customer_id=STRING,
    product_name=STRING,
    product_category=STRING,
    raw_price=DecimalType(12, 4),
    quantity=INT,
    discount_rate=DecimalType(5, 4),
)

LOOKUP_REQUEST_SCHEMA = build_schema(
    request_id=LONG, request_kind=STRING, lookup_value=STRING, row_limit=INT
)

CATEGORY_RULE_SCHEMA = build_schema(
    product_category=STRING,
    min_price=MONEY,
    max_price=MONEY,
    mean_quantity=DoubleType(),
    month_weights=ArrayType(DoubleType()),
)


@dataclass(frozen=True)
class RecordKind:
    """A record type published to the topics: customers or purchases."""

    name: str
    event_type: str
    id_column: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def only(self, *columns: str) -> "RecordKind":
        """Return a copy pruned to `columns` and the ID column, so decoding skips other fields."""
        return replace(
            self,
            schema=build_schema(
                **get_column_types(self.schema, *columns, self.id_column)
            ),
        )


CUSTOMER_RECORDS = RecordKind(
    "customers", "customer_created", "customer_id", CUSTOMER_SCHEMA
)
PURCHASE_RECORDS = RecordKind(
    "purchases", "purchase_made", "purchase_id", PURCHASE_SCHEMA
)
RECORD_KINDS = (CUSTOMER_RECORDS, PURCHASE_RECORDS)
