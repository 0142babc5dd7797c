"""Fleet configuration.

The yellow and green pipelines differ only in these values: the landing columns
and their types, the prefix of the
time columns, the fleet's id and label, and the names of its layer tables.
Everything downstream takes a :class:`Fleet` instead of duplicating logic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

RESCUE_COLUMN = "_rescued_data"

# Silver keeps trips whose total_amount and whole-minute duration fall inside
# these inclusive bounds; they cover p99.9 of both fleets with a margin.
AMOUNT_BOUNDS = (1.0, 180.0)
MINUTE_BOUNDS = (1, 90)

# The reporting period of the trip reports: January to May 2023.
REPORT_YEAR = 2023
REPORT_MONTHS = (1, 5)

# Vendor codes with a registered name; any other code gets a NULL name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies LLC",
    2: "Curb Mobility LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}

# Fleet type ids and their labels.
TYPE_NAMES = {1: "Yellow", 2: "Green"}


def parse_ddl(ddl: str) -> T.StructType:
    """Parse a 'name TYPE, name TYPE' list into a StructType without a session."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.strip().split(None, 1)
        fields.append(T.StructField(name, _simple_type(dtype.strip()), True))
    return T.StructType(fields)


_TYPES = {
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "long": T.LongType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
}


def _simple_type(name: str) -> T.DataType:
    try:
        return _TYPES[name.lower()]
    except KeyError:
        raise ValueError(f"unsupported column type in DDL: {name}") from None


@dataclass(frozen=True)
class Fleet:
    """Everything that distinguishes one fleet's pipeline from another's."""

    name: str
    type_id: int
    label: str
    time_prefix: str
    # Landing columns in bronze order, with their fixed types.
    columns_ddl: str
    table_comment_bronze: str
    table_comment_silver: str
    column_comments: dict = field(default_factory=dict)

    @property
    def pickup_column(self) -> str:
        return f"{self.time_prefix}_pickup_datetime"

    @property
    def dropoff_column(self) -> str:
        return f"{self.time_prefix}_dropoff_datetime"

    @property
    def bronze_table(self) -> str:
        return f"bronze.raw_{self.name}_taxi_tripdata"

    @property
    def silver_table(self) -> str:
        return f"silver.mv_{self.name}_taxi_tripdata"

    @property
    def file_prefix(self) -> str:
        return f"{self.name}_tripdata_"

    @property
    def target_schema(self) -> T.StructType:
        """The fixed bronze schema. It does not depend on which landing file arrives first."""
        return parse_ddl(self.columns_ddl)


YELLOW = Fleet(
    name="yellow",
    type_id=1,
    label="Yellow",
    time_prefix="tpep",
    columns_ddl=(
        "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
        "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
        "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
        "total_amount double, congestion_surcharge double, Airport_fee double"
    ),
    table_comment_bronze="Raw yellow taxi trips as landed, one row per landing row, with rescued values and lineage.",
    table_comment_silver="Cleaned yellow taxi trips in the shared trip schema, implausible amounts and durations removed.",
)

GREEN = Fleet(
    name="green",
    type_id=2,
    label="Green",
    time_prefix="lpep",
    columns_ddl=(
        "VendorID int, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, "
        "store_and_fwd_flag string, RatecodeID bigint, PULocationID int, DOLocationID int, "
        "passenger_count bigint, trip_distance double, fare_amount double, extra double, mta_tax double, "
        "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
        "total_amount double, payment_type bigint, trip_type bigint, congestion_surcharge double"
    ),
    table_comment_bronze="Raw green taxi trips as landed, one row per landing row, with rescued values and lineage.",
    table_comment_silver="Cleaned green taxi trips in the shared trip schema, implausible amounts and durations removed.",
)

FLEETS = (YELLOW, GREEN)


def fleet_by_name(name: str) -> Fleet:
    for f in FLEETS:
        if f.name == name:
            return f
    raise KeyError(name)


GOLD_TABLE = "gold.mv_taxi_tripdata"
GOLD_TABLE_COMMENT = "Yellow and green taxi trips in one table, with fleet and vendor names and pickup calendar fields."
LAYERS = ("bronze", "silver", "gold")

# Column comments of the layer tables.
BRONZE_LINEAGE_COMMENTS = {
    RESCUE_COLUMN: "JSON object of landed values that did not fit the bronze schema, keyed by column name.",
    "source_file": "Path of the landing file the row came from.",
    "source_file_modified_at": "Modification time of the landing file.",
    "ingestion_at": "When the row was appended to bronze.",
}

SILVER_COMMENTS = {
    "type_id": "Fleet id: 1 yellow, 2 green.",
    "vendor_id": "Technology vendor code of the trip record.",
    "passenger_count": "Passengers reported by the driver.",
    "total_amount": "Total amount charged to the passenger, in dollars.",
    "pickup_datetime": "When the meter was engaged (UTC).",
    "dropoff_datetime": "When the meter was disengaged (UTC).",
    "ingestion_at": "When the row was ingested into bronze.",
    "processed_at": "When the row was processed into silver.",
}

GOLD_COMMENTS = {
    "type_id": "Fleet id: 1 yellow, 2 green.",
    "type_name": "Fleet name: Yellow or Green.",
    "vendor_id": "Technology vendor code of the trip record.",
    "vendor_name": "Registered name of the vendor, NULL when the code is unknown.",
    "passenger_count": "Passengers reported by the driver.",
    "total_amount": "Total amount charged to the passenger, in dollars.",
    "pickup_datetime": "When the meter was engaged (UTC).",
    "dropoff_datetime": "When the meter was disengaged (UTC).",
    "trip_year": "Year of the pickup.",
    "trip_month": "Month of the pickup.",
    "trip_day": "Day of month of the pickup.",
    "trip_hour": "Hour of the pickup, 0-23.",
    "ingestion_at": "When the row was ingested into bronze.",
    "processed_at": "When the row was processed into silver.",
    "updated_at": "When the row was last written to gold.",
}

LANDING_COMMENTS = {
    "VendorID": "Technology vendor code as landed.",
    "passenger_count": "Passengers reported by the driver, as landed.",
    "trip_distance": "Miles on the meter.",
    "RatecodeID": "Rate code in effect at the end of the trip.",
    "store_and_fwd_flag": "Y when the record was held in the vehicle before sending.",
    "PULocationID": "Pickup zone.",
    "DOLocationID": "Dropoff zone.",
    "payment_type": "How the passenger paid.",
    "fare_amount": "Time-and-distance fare in dollars.",
    "extra": "Miscellaneous extras and surcharges.",
    "mta_tax": "MTA tax.",
    "tip_amount": "Tip amount.",
    "tolls_amount": "Tolls paid.",
    "ehail_fee": "E-hail fee.",
    "improvement_surcharge": "Improvement surcharge.",
    "total_amount": "Total amount charged to the passenger.",
    "trip_type": "1 street hail, 2 dispatch.",
    "congestion_surcharge": "Congestion surcharge.",
    "Airport_fee": "Airport pickup fee.",
}


def landing_comment(column: str) -> str:
    if column.endswith("_pickup_datetime"):
        return "When the meter was engaged (UTC)."
    if column.endswith("_dropoff_datetime"):
        return "When the meter was disengaged (UTC)."
    return LANDING_COMMENTS.get(column, BRONZE_LINEAGE_COMMENTS.get(column, column))
