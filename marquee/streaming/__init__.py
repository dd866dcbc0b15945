"""Structured Streaming jobs for the temperature topic.

* ``sensor_stream``: message sources, the ingest query, batch counts, running averages.
* ``sensor_state``: jumps, silences and window averages, which remember each sensor.
"""
