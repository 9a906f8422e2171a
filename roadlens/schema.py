"""Schemas of the tables the library reads and writes.

Reading with a declared schema avoids a schema-inference pass over the data and
pins the column types every operator relies on.
"""

from pyspark.sql import types as T

# The raw report table as the feed delivers it: one row per report version.
COLLISION_REPORTS = T.StructType(
    [
        T.StructField("dr_number", T.LongType()),
        T.StructField("date_reported", T.StringType()),
        T.StructField("date_occurred", T.StringType()),
        T.StructField("time_occurred", T.IntegerType()),
        T.StructField("area_id", T.IntegerType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("reporting_district", T.IntegerType()),
        T.StructField("crime_code", T.IntegerType()),
        T.StructField("crime_desc", T.StringType()),
        T.StructField("mo_codes", T.StringType()),
        T.StructField("victim_age", T.IntegerType()),
        T.StructField("victim_sex", T.StringType()),
        T.StructField("victim_descent", T.StringType()),
        T.StructField("premise_code", T.IntegerType()),
        T.StructField("premise_desc", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("cross_street", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)

RAW_COLUMNS = [f.name for f in COLLISION_REPORTS.fields]

# Calendar features added by the default preprocessing.
FEATURE_FIELDS = [
    T.StructField("occurred_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("is_rush", T.IntegerType()),
]

# The processed incident table: raw columns plus calendar features.
PROCESSED = T.StructType(COLLISION_REPORTS.fields + FEATURE_FIELDS)

PROCESSED_COLUMNS = [f.name for f in PROCESSED.fields]

AREA_DIRECTORY = T.StructType(
    [
        T.StructField("area_id", T.IntegerType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("bureau", T.StringType()),
        T.StructField("square_miles", T.DoubleType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
        T.StructField("active", T.BooleanType()),
    ]
)

DISTRICT_DIRECTORY = T.StructType(
    [
        T.StructField("district_id", T.IntegerType()),
        T.StructField("area_id", T.IntegerType()),
        T.StructField("district_label", T.StringType()),
        T.StructField("centroid_lat", T.DoubleType()),
        T.StructField("centroid_lon", T.DoubleType()),
    ]
)

# Raw lines of CSV export files, one row per physical line.
FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "collision_reports": COLLISION_REPORTS,
    "area_directory": AREA_DIRECTORY,
    "district_directory": DISTRICT_DIRECTORY,
    "feed_lines": FEED_LINES,
}
