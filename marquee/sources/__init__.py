"""Readers and writers.

* ``tables``: typed scans of the raw feeds and keyed lookups.
* ``store``: clustered writes, upserts and new table versions.
* ``csv_files``: bulk loads of the catalog, rating and tag CSV files.
* ``ranking_file``: one-file '(movieid,title)' rankings, written and read back in order.
* ``paths``: existence checks on the cluster's file system.
"""
