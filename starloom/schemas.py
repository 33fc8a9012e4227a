"""Shared column definitions used to build the source, warehouse and mart schemas."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DATE = DateType()
TEXT = StringType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
AVERAGE_PRICE = DecimalType(10, 2)
MEDIAN_DAYS = DecimalType(10, 1)


def fields(**types: DataType) -> list[StructField]:
    """Build nullable fields in argument order. Parquet doesn't enforce NOT NULL; see ``Table.required``."""
    return [StructField(name, data_type) for name, data_type in types.items()]


ORDER = fields(
    order_id=BIGINT,
    order_created_date=DATE,
    order_completion_date=DATE,
    order_status=TEXT,
)
CRAFTSMAN = fields(
    craftsman_id=BIGINT,
    craftsman_name=TEXT,
    craftsman_address=TEXT,
    craftsman_birthday=DATE,
    craftsman_email=TEXT,
)
PRODUCT = fields(
    product_id=BIGINT,
    product_name=TEXT,
    product_description=TEXT,
    product_type=TEXT,
    product_price=MONEY,
)
CUSTOMER = fields(
    customer_id=BIGINT,
    customer_name=TEXT,
    customer_address=TEXT,
    customer_birthday=DATE,
    customer_email=TEXT,
)
LOAD_TIMESTAMP = fields(load_dttm=TimestampType())

ORDER_RECORD = StructType(ORDER + CRAFTSMAN + PRODUCT + CUSTOMER)

CUSTOMER_REPORT = StructType(
    CUSTOMER
    + fields(
        customer_money=MONEY,
        platform_money=BIGINT,
        count_order=BIGINT,
        avg_price_order=AVERAGE_PRICE,
        median_time_order_completed=MEDIAN_DAYS,
        top_product_category=TEXT,
        top_craftsman_id=TEXT,
        count_order_created=BIGINT,
        count_order_in_progress=BIGINT,
        count_order_delivery=BIGINT,
        count_order_done=BIGINT,
        count_order_not_done=BIGINT,
        report_period=TEXT,
    )
)
