"""roadlens: Spark-native analytics for dated, located incident reports.

The library turns a raw feed of incident reports (for example road-collision
reports with a date, a clock time and a patrol area) into a cleaned table with
calendar features, and computes the usual safety reports from it: peak hours,
congested locations, hour-by-weekday flow, hotspots and monthly trends.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
Parquet scan and run the work as whole-stage generated code on any cluster.
"""

__version__ = "0.1.0"
