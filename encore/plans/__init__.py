"""The jobs: each public ``job(spark, source_dir, ...)`` returns a DataFrame.

``source_dir`` is the folder that holds the raw tables (``listen_log``,
``song_catalog``, ``incoming_log_lines``, ``log_json_paths``) as Parquet.
"""
