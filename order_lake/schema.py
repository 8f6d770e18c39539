"""Schemas and fixed vocabularies shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The loaded fact: one row per order line, partitioned by the run date `dt`.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date_key", T.IntegerType()),
        T.StructField("ship_date_key", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("dt", T.DateType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Columns of the master extract, in extract order, and the header each one
# carries in a CSV drop.
EXTRACT_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "segment", "country", "city", "state", "postal_code", "region", "product_id",
    "category", "sub_category", "product_name", "sales",
]
DROP_HEADER = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Segment", "Country", "City", "State", "Postal Code", "Region", "Product ID",
    "Category", "Sub-Category", "Product Name", "Sales",
]

# Header names (trimmed, lower-cased) a drop must carry to pass validation.
REQUIRED_COLUMNS = ["order id", "order date", "customer id", "product id", "sales"]

# Fact text columns and the normalised drop header each is read from.
FACT_TEXT_SOURCES = {
    "order_id": "order id",
    "customer_id": "customer id",
    "product_id": "product id",
    "ship_mode": "ship mode",
    "city": "city",
    "state": "state",
    "postal_code": "postal code",
}

# Landed objects, one row per stored object version (a binaryFile listing).
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Storage notifications.
EVENT_RECORD = T.StructType(
    [
        T.StructField("eventName", T.StringType()),
        T.StructField(
            "s3",
            T.StructType(
                [
                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField(
                        "object",
                        T.StructType(
                            [
                                T.StructField("key", T.StringType()),
                                T.StructField("size", T.LongType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("Records", T.ArrayType(EVENT_RECORD)),
    ]
)
