"""Column layouts of the raw export, the update feed and the master table."""

from pyspark.sql import types as T

# The raw export's 22 columns, in file order, with the types we read them as.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("casenumber", T.StringType()),
        T.StructField("date1", T.StringType()),
        T.StructField("block", T.StringType()),
        T.StructField("iucr", T.StringType()),
        T.StructField("crimetype", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("arrest", T.BooleanType()),
        T.StructField("domestic", T.BooleanType()),
        T.StructField("beat", T.IntegerType()),
        T.StructField("district", T.DoubleType()),
        T.StructField("ward", T.DoubleType()),
        T.StructField("communityarea", T.DoubleType()),
        T.StructField("fbicode", T.StringType()),
        T.StructField("x_coordinate", T.DoubleType()),
        T.StructField("y_coordinate", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("updatedon", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("location", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The update feed is the raw layout plus its delivery time and file.
FEED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Columns only the raw export carries; cleaning removes them.
RAW_ONLY_COLUMNS = [
    "iucr",
    "beat",
    "date1",
    "domestic",
    "fbicode",
    "updatedon",
    "x_coordinate",
    "y_coordinate",
]

# Columns a raw row must have to be loaded at all.
REQUIRED_COLUMNS = ["id", "casenumber", "location_description"]

# Free-text label columns that cleaning lower-cases and joins with underscores.
LABEL_COLUMNS = ["block", "crimetype", "description", "location_description"]

# The cleaned master table, in stored column order.
MASTER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("casenumber", T.StringType()),
        T.StructField("occurrence_date", T.TimestampNTZType()),
        T.StructField("arrest", T.BooleanType()),
        T.StructField("block", T.StringType()),
        T.StructField("crimetype", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("am_pm", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("ward", T.IntegerType()),
        T.StructField("communityarea", T.IntegerType()),
    ]
)
MASTER_COLUMNS = [f.name for f in MASTER_SCHEMA.fields]

# The master after a merge also keeps the parsed time of each row's last update.
VERSIONED_SCHEMA = T.StructType(
    MASTER_SCHEMA.fields + [T.StructField("updatedon", T.TimestampNTZType())]
)
VERSIONED_COLUMNS = [f.name for f in VERSIONED_SCHEMA.fields]

# The eleven major crime types, in their cleaned form.
MAJOR_TYPES = [
    "theft",
    "battery",
    "criminal_damage",
    "narcotics",
    "other_offense",
    "assault",
    "burglary",
    "motor_vehicle_theft",
    "deceptive_practice",
    "robbery",
    "criminal_trespass",
]
