"""End-to-end jobs over a folder of raw tables.

Each job takes a SparkSession and the folder holding the raw Parquet feeds
(movies_raw, rating_log, tag_log, rating_answers, sensor_messages,
sensor_readings), derives what it needs with the operators, and returns a
DataFrame. Jobs that store tables write them under a fresh folder inside
``spark.checkpoint.dir`` unless an output path is given.

Beside each job sits a DuckDB query stating the same result over the raw
tables (constants ending in ``_SQL``); the test suite compares the two.
"""
