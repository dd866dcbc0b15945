"""marquee: movie-rating analytics, recommendations and sensor streams on Spark.

The package is a set of DataFrame-in, DataFrame-out operators
(``marquee.operators``), column expressions (``marquee.functions``), table
readers and writers (``marquee.sources``), Structured Streaming jobs
(``marquee.streaming``) and end-to-end jobs over a folder of raw tables
(``marquee.plans``).
"""

__version__ = "0.1.0"
