"""Schemas and constants shared by every job."""

from pyspark.sql import types as T

# One observation of one aircraft, as carried in a position message.
STATE_FIELDS = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("velocity", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("heading", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("timestamp", T.LongType()),
]
STATE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STATE_FIELDS])
STATE_COLUMNS = [n for n, _ in STATE_FIELDS]

# Landed broker messages.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("topic_offset", T.LongType(), True),
    T.StructField("broker_time", T.TimestampType(), True),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("payload", T.BinaryType(), True),
])

# Raw REST snapshot responses.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("payload", T.StringType(), True),
])

# Positions of the state fields inside one snapshot state list.
SNAPSHOT_FIELD_INDEX = {
    "icao24": 0,
    "callsign": 1,
    "origin_country": 2,
    "timestamp": 3,
    "longitude": 5,
    "latitude": 6,
    "baro_altitude": 7,
    "on_ground": 8,
    "velocity": 9,
    "heading": 10,
    "vertical_rate": 11,
}

# Model features, in the order the scaler and the forest use them.
FEATURES = ["baro_altitude", "velocity", "vertical_rate", "heading", "longitude", "latitude"]

# Key columns of a landed message; they identify every row downstream.
MESSAGE_KEY = ["topic_partition", "topic_offset"]

CLEANED_SCHEMA = T.StructType(
    [T.StructField("topic_partition", T.IntegerType(), True),
     T.StructField("topic_offset", T.LongType(), True)]
    + list(STATE_SCHEMA.fields)
    + [T.StructField("processing_time", T.TimestampType(), True)]
)

SCORED_COLUMNS = [
    "topic_partition", "topic_offset", "icao24", "callsign", "origin_country",
    "latitude", "longitude", "baro_altitude", "velocity", "vertical_rate",
    "anomaly_score", "is_anomaly", "rule_based_anomaly", "processing_time",
]
SCORED_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("topic_offset", T.LongType(), True),
    T.StructField("icao24", T.StringType(), True),
    T.StructField("callsign", T.StringType(), True),
    T.StructField("origin_country", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("baro_altitude", T.DoubleType(), True),
    T.StructField("velocity", T.DoubleType(), True),
    T.StructField("vertical_rate", T.DoubleType(), True),
    T.StructField("anomaly_score", T.DoubleType(), True),
    T.StructField("is_anomaly", T.BooleanType(), True),
    T.StructField("rule_based_anomaly", T.BooleanType(), True),
    T.StructField("processing_time", T.StringType(), True),
])

WINDOW_STATS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("flight_count", T.LongType(), True),
    T.StructField("avg_vertical_rate", T.DoubleType(), True),
])

# Safety rule thresholds: steep descent (m/s), low altitude while airborne (m),
# overspeed (m/s).  All bounds are strict.
DESCENT_LIMIT = -15.0
FLOOR_ALTITUDE = 500.0
SPEED_LIMIT = 400.0

# Length of one processing batch, in seconds, and of a traffic window.
BATCH_SECONDS = 10
WINDOW_SECONDS = 120
ALLOWED_LATENESS_SECONDS = 60

# Isolation Forest settings.
FOREST_TREES = 100
FOREST_SAMPLE = 256
FOREST_SEED = 42
CONTAMINATION = 0.05
MIN_TRAINING_ROWS = 50

# Baseline collection: stop once this many distinct aircraft are seen, or after
# this many polls.
BASELINE_TARGET = 800
BASELINE_MAX_CALLS = 5

# Display colours of the map layer, as (red, green, blue).
FLAGGED_COLOR = (220, 50, 50)
NORMAL_COLOR = (30, 130, 230)
