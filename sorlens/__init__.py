"""sorlens: Spark jobs for content-moderation transparency records.

A *statement of reasons* is one row per moderation decision as a platform
submits it to a public transparency database. This package turns the raw daily
dumps and zipped CSV archives of such statements into a working table, screens
its quality, aligns category labels across taxonomy versions and compares
platforms by category mix, automation, reporting granularity and
audience-normalized intensity around an event month.

Layout:

* ``sorlens.functions`` - column expressions shared by every job
  (platform spelling, territory and date filters, date-text parsing, shares).
* ``sorlens.sources`` - readers and writers: tables, dump trees, zipped CSV
  archives, staged publishing of new table versions.
* ``sorlens.operators`` - ``DataFrame -> DataFrame`` transformations.
* ``sorlens.plans`` - complete jobs of the form ``job(spark, root)`` that read
  the tables under ``root`` and return a result DataFrame.
* ``sorlens.streaming`` - Structured Streaming versions of the preparation,
  the monthly counts and the content-date audit.
"""

__version__ = "0.1.0"
