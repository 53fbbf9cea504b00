"""Playback analytics on Spark.

Turns raw playback server logs and a messy movie catalog (CSV text) into typed
plays and movies, joins them, ranks genres by watch time and users by binge
watching, reports data quality, and maintains a Parquet warehouse partitioned by
the movie's release year and country, in batch, incrementally or as a stream.

Sub-packages:

* ``functions`` - column expressions (log and CSV parsing, times, genres)
* ``sources`` - readers of the input tables and raw files
* ``operators`` - DataFrame-to-DataFrame steps and reports
* ``plans`` - whole jobs: the batch run, warehouse loads, ready-made queries
* ``streaming`` - the same work as Structured Streaming queries
"""
