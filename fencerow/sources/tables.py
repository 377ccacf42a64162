"""Schemas and batch and streaming readers for the input tables.

Each table is stored at ``<data_dir>/<name>.parquet``, as either one file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT, TIMESTAMP = StringType(), TimestampType()

# Split a large backlog into micro-batches of this size, so a failure reprocesses only one batch.
MAX_BATCH_BYTES = 256 * 2**30

LISTING_TYPES = {
    "id": BIGINT,
    "name": TEXT,
    "host_id": BIGINT,
    "host_name": TEXT,
    "neighbourhood_group": TEXT,
    "neighbourhood": TEXT,
    "latitude": FLOAT,
    "longitude": FLOAT,
    "room_type": TEXT,
    "price": INT,
    "minimum_nights": INT,
    "number_of_reviews": INT,
    "last_review": TEXT,
    "reviews_per_month": FLOAT,
    "calculated_host_listings_count": INT,
    "availability_365": INT,
}
LISTING_MEASURE_TYPES = {
    name: dtype for name, dtype in LISTING_TYPES.items() if dtype in (INT, FLOAT)
}

CUSTOMER_TRAIT_TYPES = {
    "year_birth": INT,
    "income": DOUBLE,
    "kidhome": INT,
    "teenhome": INT,
    "recency": INT,
    "mntwines": INT,
    "mntfruits": INT,
    "mntmeatproducts": INT,
    "mntfishproducts": INT,
    "mntsweetproducts": INT,
    "mntgoldprods": INT,
    "numdealspurchases": INT,
    "numwebpurchases": INT,
    "numcatalogpurchases": INT,
    "numstorepurchases": INT,
    "numwebvisitsmonth": INT,
    "complain": INT,
    "education": TEXT,
    "marital_status": TEXT,
}
CUSTOMER_TYPES = {
    "id": BIGINT,
    "z_costcontact": INT,
    "z_revenue": INT,
    **CUSTOMER_TRAIT_TYPES,
    "response": INT,
}

PASSENGER_TYPES = {
    "pclass": INT,
    "survived": INT,
    "name": TEXT,
    "sex": TEXT,
    "age": DOUBLE,
    "sibsp": INT,
    "parch": INT,
    "ticket": TEXT,
    "fare": DOUBLE,
    "cabin": TEXT,
    "embarked": TEXT,
    "boat": TEXT,
    "body": INT,
    "home_dest": TEXT,
}

UPLOAD_TYPES = {
    "file_id": BIGINT,
    "file_name": TEXT,
    "uploaded_at": TIMESTAMP,
    "csv_text": TEXT,
}

TABLE_TYPES: dict[str, dict[str, DataType]] = {
    "listings": LISTING_TYPES,
    "listing_feed": {
        "message_id": BIGINT,
        "scraped_at": TIMESTAMP,
        "received_at": TIMESTAMP,
        **LISTING_TYPES,
        **dict.fromkeys(LISTING_MEASURE_TYPES, TEXT),
    },
    "listing_files": UPLOAD_TYPES,
    "campaign_customers": CUSTOMER_TYPES,
    "campaign_prospects": {
        "id": BIGINT,
        "created_at": TIMESTAMP,
        **CUSTOMER_TRAIT_TYPES,
    },
    "campaign_files": UPLOAD_TYPES,
    "passengers": {"passenger_id": BIGINT, **PASSENGER_TYPES},
    "passenger_files": UPLOAD_TYPES,
}


def table_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType([StructField(*field) for field in TABLE_TYPES[name].items()])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(table_schema(name)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
