"""Declared schemas of the lake's tables and reports.

Schemas are declared, never inferred: every read of raw or stored data
passes one of these so that a malformed file cannot change a column type.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The twelve fields of one message as the message API delivers them.
MESSAGE_FIELDS = [
    ("vin", StringType()),
    ("manufacturer", StringType()),
    ("year", LongType()),
    ("model", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("timestamp", LongType()),
    ("velocity", LongType()),
    ("frontLeftDoorState", StringType()),
    ("wipersState", BooleanType()),
    ("gearPosition", StringType()),
    ("driverSeatbeltState", StringType()),
]
MESSAGE_COLUMNS = [name for name, _ in MESSAGE_FIELDS]
MESSAGE = _struct(*MESSAGE_FIELDS)

# A delivered message: the twelve fields plus the reply it came in.
DELIVERED = _struct(*MESSAGE_FIELDS, ("fetch_id", LongType()), ("received_at", TimestampType()))

PARTITION_COLUMNS = ["date", "hour"]
PARTITION_FIELDS = [("date", DateType()), ("hour", IntegerType())]

BRONZE = _struct(*[(f.name, f.dataType) for f in DELIVERED.fields], *PARTITION_FIELDS)
BRONZE_COLUMNS = BRONZE.fieldNames()

# Raw field name -> silver column name, in silver's column order.
SILVER_FIELDS = [
    ("vin", StringType()),
    ("manufacturer", StringType()),
    ("year", LongType()),
    ("model", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("timestamp", LongType()),
    ("velocity", LongType()),
    ("front_left_door_state", StringType()),
    ("wipers_state", BooleanType()),
    ("gear_position", IntegerType()),
    ("driver_seatbelt_state", StringType()),
    *PARTITION_FIELDS,
]
SILVER = _struct(*SILVER_FIELDS)
SILVER_COLUMNS = SILVER.fieldNames()

FETCH_LOG = _struct(
    ("fetch_id", LongType()),
    ("run_id", StringType()),
    ("requested_at", TimestampType()),
    ("amount_requested", IntegerType()),
    ("status_code", IntegerType()),
    ("elapsed_ms", IntegerType()),
    ("error", StringType()),
)

RAW_RESPONSES = _struct(
    ("response_id", LongType()),
    ("landed_at", TimestampType()),
    ("source_file", StringType()),
    ("body", StringType()),
)

SCAN_PATTERNS = _struct(
    ("pattern_id", LongType()),
    ("pattern", StringType()),
    ("description", StringType()),
    ("enabled", BooleanType()),
    ("added_at", TimestampType()),
)

ANOMALY_REVIEWS = _struct(
    ("review_id", LongType()),
    ("vin", StringType()),
    ("anomaly_type", StringType()),
    ("reviewed_at", TimestampType()),
    ("reviewer", StringType()),
    ("verdict", StringType()),
    ("note", StringType()),
)

LAST_STATE = _struct(
    ("vin", StringType()),
    ("last_reported_timestamp", LongType()),
    ("front_left_door_state", StringType()),
    ("wipers_state", BooleanType()),
)

FASTEST = _struct(("vin", StringType()), ("date_hour", StringType()), ("top_velocity", LongType()))

ANOMALIES = _struct(
    ("vin", StringType()),
    ("manufacturer", StringType()),
    ("model", StringType()),
    ("year", LongType()),
    ("anomaly_type", StringType()),
    ("detail", StringType()),
)

RISK_SUMMARY = _struct(
    ("vin", StringType()),
    ("last_reported_timestamp", LongType()),
    ("velocity_outlier", BooleanType()),
    ("implausible_year", BooleanType()),
    ("injection_hits", LongType()),
    ("conflicts", LongType()),
    ("verdict", StringType()),
    ("reviewed_at", TimestampType()),
)

INJECTION_HITS = _struct(*[(f.name, f.dataType) for f in BRONZE.fields], ("violating_column", StringType()))

CHECK_RESULTS = StructType(
    [
        StructField("check", StringType(), False),
        StructField("violations", LongType(), False),
        StructField("passed", BooleanType(), False),
    ]
)

TABLE_SCHEMAS = {
    "vehicle_messages": DELIVERED,
    "fetch_log": FETCH_LOG,
    "raw_responses": RAW_RESPONSES,
    "scan_patterns": SCAN_PATTERNS,
    "anomaly_reviews": ANOMALY_REVIEWS,
}
