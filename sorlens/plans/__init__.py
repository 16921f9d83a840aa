"""Complete jobs: each ``job(spark, root)`` reads the tables under ``root``.

``root`` is a data folder holding one Parquet file per table
(``decisions.parquet``, ``dump_rows.parquet``, ...). Each job returns a
DataFrame; jobs that publish tables or reports write them under the session's
work folder and return what they wrote.
"""
