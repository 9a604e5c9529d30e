"""vitalake: a Spark engine for personal health exports.

Phones upload daily CSV exports of body metrics and workouts into a raw zone; vitalake
cleans them into typed, day-partitioned Parquet, derives curated health and workout
tables, publishes them in the Spark catalog, and processes the metric-reading stream.
"""

__version__ = "0.1.0"
