"""Explicit schemas for all inputs and the warehouse. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampType()
AMOUNT_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(38, 2)

# Upper limits of the warehouse's unsigned 16-bit and 8-bit columns.
UPPER_LIMITS = {"quantity": 65_535, "year": 65_535, "month": 255}


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES_SCHEMA = schema_of(
    sale_id=LONG,
    customer_id=LONG,
    product_id=LONG,
    date_id=LONG,
    quantity=INT,
    amount=AMOUNT_TYPE,
)
CUSTOMERS_SCHEMA = schema_of(customer_id=LONG, customer_name=TEXT, customer_city=TEXT)
PRODUCTS_SCHEMA = schema_of(product_id=LONG, product_category=TEXT)
DATES_SCHEMA = schema_of(date_id=LONG, year=INT, month=INT)

# The four source datasets. The first column of each is its ID column.
DATASET_SCHEMAS = {
    "sales": SALES_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "dates": DATES_SCHEMA,
}
DIMENSION_IDS = {
    "customers": "customer_id",
    "products": "product_id",
    "dates": "date_id",
}

WIDE_SCHEMA = StructType(
    SALES_SCHEMA.fields
    + CUSTOMERS_SCHEMA.fields[1:]
    + PRODUCTS_SCHEMA.fields[1:]
    + DATES_SCHEMA.fields[1:]
)

SALE_COLUMNS = tuple(SALES_SCHEMA.names)
WIDE_COLUMNS = tuple(WIDE_SCHEMA.names)
ATTRIBUTE_COLUMNS = WIDE_COLUMNS[len(SALE_COLUMNS) :]

# The Parquet tables of an input folder, each stored as `<name>.parquet`.
INPUT_SCHEMAS = {
    "sale_facts": SALES_SCHEMA,
    "sale_updates": StructType(
        schema_of(update_id=LONG, batch_no=INT, issued_at=TIME).fields
        + SALES_SCHEMA.fields
    ),
    "customer_dim": CUSTOMERS_SCHEMA,
    "product_dim": PRODUCTS_SCHEMA,
    "date_dim": DATES_SCHEMA,
    "csv_files": schema_of(file_id=LONG, dataset=TEXT, body=TEXT),
    "load_runs": schema_of(
        run_id=LONG,
        instance=TEXT,
        started_at=TIME,
        load_type=TEXT,
        layout=TEXT,
        scale_gb=INT,
        duration_sec=DOUBLE,
        rows_loaded=LONG,
    ),
    "query_timings": schema_of(
        run_id=LONG, finished_at=TIME, query_class=TEXT, duration_sec=DOUBLE
    ),
    "history_files": schema_of(history_id=LONG, body=TEXT),
    "metric_samples": schema_of(
        metric=TEXT, instance=TEXT, cpu=TEXT, mode=TEXT, ts=TIME, value=DOUBLE
    ),
    "metric_responses": schema_of(response_id=LONG, fetched_at=TIME, body=TEXT),
}
