"""Table schemas, the weather JSON mapping and the declared data-check suite."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 free-text columns of a report, in stored order (year .. environment,
# then the "A & G References" field).  Names are the page labels normalized.
REPORT_TEXT_COLUMNS = [
    "year", "season", "month", "date", "state", "county", "location_details",
    "nearest_town", "nearest_road", "observed", "also_noticed", "other_witnesses",
    "other_stories", "time_and_conditions", "environment",
]
REPORT_COLUMNS = REPORT_TEXT_COLUMNS + [
    "report_number", "report_class", "a_and_g_references", "pulled_datetime",
]
# Columns that carry a value of the report (all but the version).
REPORT_VALUE_COLUMNS = REPORT_COLUMNS[:-1]

# The page label and JSON key "a_&_g_references" is stored as a_and_g_references.
A_AND_G_KEY = "a_&_g_references"
A_AND_G_COLUMN = "a_and_g_references"

REPORTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in REPORT_TEXT_COLUMNS]
    + [
        T.StructField("report_number", T.LongType()),
        T.StructField("report_class", T.StringType()),
        T.StructField("a_and_g_references", T.StringType()),
        T.StructField("pulled_datetime", T.TimestampNTZType()),
    ]
)

GEOCODED = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("classification", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("hexid", T.StringType()),
    T.StructField("extraction_date", T.DateType()),
])
GEOCODED_COLUMNS = [f.name for f in GEOCODED.fields]

WEATHER_CACHE = T.StructType([
    T.StructField("hexid", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("date_pulled", T.DateType()),
    T.StructField("data", T.StringType()),
])
WEATHER_CACHE_COLUMNS = [f.name for f in WEATHER_CACHE.fields]
WEATHER_KEY = ["hexid", "timestamp"]

# Weather columns and the member of the reply's first day each comes from,
# in the order of the built weather table; False marks the three text members.
WEATHER_MEMBERS = [
    ("temperature_high", "tempmax", True),
    ("temperature_low", "tempmin", True),
    ("temperature_mid", "temp", True),
    ("dew_point", "dew", True),
    ("humidity", "humidity", True),
    ("cloud_cover", "cloudcover", True),
    ("moon_phase", "moonphase", True),
    ("precip_intensity", "precip", True),
    ("precip_probability", "precipprob", True),
    ("precip_type", "preciptype", False),
    ("pressure", "pressure", True),
    ("summary", "description", False),
    ("conditions", "conditions", False),
    ("uv_index", "uvindex", True),
    ("visibility", "visibility", True),
    ("wind_bearing", "winddir", True),
    ("wind_speed", "windspeed", True),
]
WEATHER_MEASURES = [c for c, _, _ in WEATHER_MEMBERS]

WEATHER = T.StructType(
    [T.StructField("hexid", T.StringType()), T.StructField("timestamp", T.TimestampNTZType())]
    + [T.StructField(c, T.FloatType() if numeric else T.StringType()) for c, _, numeric in WEATHER_MEMBERS]
)

# The sightings table orders the temperatures high, mid, low.
SIGHTINGS_WEATHER_COLUMNS = ["temperature_high", "temperature_mid", "temperature_low"] + WEATHER_MEASURES[3:]
SIGHTINGS_COLUMNS = [
    "observed", "location_details", "county", "state", "season", "title", "latitude",
    "longitude", "date", "number", "classification", "hexid",
] + SIGHTINGS_WEATHER_COLUMNS

SITE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

REPORT_BATCHES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

MAP_ARCHIVES = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

WEATHER_SERVICE = T.StructType([
    T.StructField("hexid", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("latency_ms", T.IntegerType()),
])

LEGACY_EXPORTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("record", T.StringType()),
])

TABLE_SCHEMAS = {
    "reports": REPORTS,
    "geocoded": GEOCODED,
    "weather_cache": WEATHER_CACHE,
    "site_pages": SITE_PAGES,
    "report_batches": REPORT_BATCHES,
    "map_archives": MAP_ARCHIVES,
    "weather_service": WEATHER_SERVICE,
    "legacy_exports": LEGACY_EXPORTS,
}

# Accepted values of the enumerated text columns.
SEASONS = ["Fall", "Winter", "Spring", "Summer", "Unknown"]
REPORT_CLASSES = ["Class A", "Class B", "Class C"]
