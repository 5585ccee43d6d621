"""Declared schemas of the raw inputs and of the warehouse tables.

Nothing is inferred: every read names its schema, so a missing column or a
changed type fails at once instead of silently shifting data.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType, VariantType,
)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


# ---------------------------------------------------------------- raw inputs

INCIDENT_FEED = _struct(
    ("landed_file", StringType()), ("position", IntegerType()),
    ("landed_at", TimestampType()), ("record", StringType()))

BIKE_DETAILS = _struct(
    ("api_url", StringType()), ("fetched_at", TimestampType()), ("body", StringType()))

MANUFACTURER = _struct(
    ("name", StringType()), ("company_url", StringType()), ("frame_maker", BooleanType()),
    ("description", StringType()), ("short_name", StringType()), ("slug", StringType()))

MANUFACTURER_CATALOG = _struct(
    ("catalog_id", LongType()), ("manufacturer", MANUFACTURER), ("fetched_at", TimestampType()))

POSTAL_CODES = _struct(
    ("postal", StringType()), ("place_name", StringType()), ("province", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()))

LOAD_RUNS = _struct(
    ("run_id", LongType()), ("run_time", StringType()),
    ("days_back", IntegerType()), ("time_delta", IntegerType()))

LOAD_LEDGER = _struct(
    ("id", LongType()), ("loaded_until", LongType()), ("loaded_from", LongType()),
    ("success", BooleanType()))

FEED_RESPONSES = _struct(
    ("response_id", LongType()), ("request_url", StringType()),
    ("fetched_at", TimestampType()), ("body", StringType()))

INPUT_SCHEMAS = {
    "incident_feed": INCIDENT_FEED,
    "bike_details": BIKE_DETAILS,
    "manufacturer_catalog": MANUFACTURER_CATALOG,
    "postal_codes": POSTAL_CODES,
    "load_runs": LOAD_RUNS,
    "load_ledger": LOAD_LEDGER,
}

# --------------------------------------------------------------- JSON payloads

# Keys of one incident record, in the order reports list missing ones. Each
# value is read as a variant so absent (SQL null) and JSON null stay apart and
# the JSON type can be checked.
RECORD_KEYS = ["id", "title", "description", "address", "occurred_at", "updated_at",
               "type", "source"]
INCIDENT_RECORD = _struct(*[(key, VariantType()) for key in RECORD_KEYS])

# Keys of the bikes object of a detail response, in reporting order.
DETAIL_KEYS = ["manufacturer_name", "frame_model", "year", "frame_colors"]
DETAIL_BODY = _struct(("bikes", VariantType()))

# A response of the incident service.
RESPONSE_BODY = _struct(("incidents", ArrayType(VariantType())))

# ------------------------------------------------------------ parsed records

PARSED_FEED = _struct(
    ("landed_file", StringType()), ("position", IntegerType()), ("parsed", BooleanType()),
    ("id", LongType()), ("title", StringType()), ("description", StringType()),
    ("address", StringType()), ("occurred_at", LongType()), ("updated_at", LongType()),
    ("type", StringType()), ("api_url", StringType()), ("absent_keys", ArrayType(StringType())))

# ----------------------------------------------------------- warehouse tables

# source.parsed_feed: every landed record parsed once, partitioned by the
# month of its event (null when it has no event time).
PARSED_FEED_TABLE = StructType(PARSED_FEED.fields + [StructField("event_month", StringType(), True)])

# source.feed_cursor: the landed files parsed into source.parsed_feed, and how many rows each had.
FEED_CURSOR = _struct(("landed_file", StringType()), ("n_rows", LongType()))

# source.responses: every response landed, with what makes it unusable (null: nothing).
RESPONSE_LOG = _struct(("response_id", LongType()), ("request_url", StringType()),
                       ("fetched_at", TimestampType()), ("fault", StringType()))

REPORT_COLUMNS = [
    "landed_file", "position", "title", "manufacturer_name", "manufacturer_company_url",
    "manufacturer_frame_maker", "manufacturer_description", "manufacturer_short_name",
    "manufacturer_slug", "model", "model_year", "model_color", "description",
    "address_city", "address_postal", "address_lat", "address_lon", "address_country",
    "occurred_at", "updated_at",
]

# source.bikes: one accepted report. Besides the stored report it keeps where
# the record arrived (landed_file, position), the detail URL, and the month of
# the event, by which the table is partitioned.
SOURCE_BIKES = _struct(
    ("id", LongType()), ("time_added", TimestampNTZType()),
    ("landed_file", StringType()), ("position", IntegerType()), ("api_url", StringType()),
    ("title", StringType()), ("manufacturer_name", StringType()),
    ("manufacturer_company_url", StringType()), ("manufacturer_frame_maker", BooleanType()),
    ("manufacturer_description", StringType()), ("manufacturer_short_name", StringType()),
    ("manufacturer_slug", StringType()), ("model", StringType()), ("model_year", IntegerType()),
    ("model_color", StringType()), ("description", StringType()),
    ("address_city", StringType()), ("address_postal", StringType()),
    ("address_lat", DoubleType()), ("address_lon", DoubleType()),
    ("address_country", StringType()), ("occurred_at", LongType()), ("updated_at", LongType()),
    ("event_month", StringType()))

QUARANTINE = _struct(
    ("landed_file", StringType()), ("position", IntegerType()), ("id", LongType()),
    ("reason", StringType()), ("occurred_at", LongType()), ("event_month", StringType()))

# source.recovered: quarantined rows that a later judgement accepted.
RECOVERED = _struct(("landed_file", StringType()), ("position", IntegerType()))

# source.skipped_runs: scheduler runs that could not be loaded.
SKIPPED_RUNS = _struct(("run_id", LongType()), ("run_time", StringType()))

# source.replacements: stored partitions being replaced, from where, and whether that is done.
REPLACEMENTS = _struct(("table_name", StringType()), ("path", StringType()), ("done", BooleanType()))

TRANSACTIONS = _struct(
    ("id", LongType()), ("loaded_until", LongType()), ("loaded_from", LongType()),
    ("success", BooleanType()))

DIM_MANUFACTURER = _struct(
    ("id", LongType()), ("manufacturer_name", StringType()),
    ("manufacturer_company_url", StringType()), ("manufacturer_frame_maker", BooleanType()),
    ("manufacturer_description", StringType()), ("manufacturer_short_name", StringType()),
    ("manufacturer_slug", StringType()))

DIM_LOCATION = _struct(
    ("id", LongType()), ("postal", StringType()), ("city", StringType()),
    ("country", StringType()), ("lat", DoubleType()), ("long", DoubleType()))

DIM_DATE = _struct(
    ("id", IntegerType()), ("date", TimestampNTZType()), ("date_us_format", StringType()),
    ("date_us_short_format", StringType()), ("date_iso_format", StringType()),
    ("num_year", IntegerType()), ("num_month_in_year", IntegerType()),
    ("num_week_in_year", IntegerType()), ("num_week_in_month", IntegerType()),
    ("num_day_in_year", IntegerType()), ("num_day_in_month", IntegerType()),
    ("num_day_in_week", IntegerType()), ("name_month_en", StringType()),
    ("name_month_abbreviated_en", StringType()), ("name_day_en", StringType()),
    ("name_day_abbreviated_en", StringType()))

FACT_BIKE = _struct(
    ("id", LongType()), ("title", StringType()), ("manufacturer_key", LongType()),
    ("location_key", LongType()), ("date_key", IntegerType()), ("model", StringType()),
    ("occurred_at", LongType()), ("event_month", StringType()))

# Issued id ranges: the next free id of each table, appended by every load.
SEQUENCES = _struct(("table_name", StringType()), ("next_id", LongType()))
