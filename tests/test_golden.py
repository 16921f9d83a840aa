"""Known full-scale figures fed through the operators give the known rates.

The figures are aggregate counts of a full-scale run; the platform names and
the one-row tables holding them are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from sorlens.operators import archives, shares


def test_content_date_shares(spark):
    counts = spark.createDataFrame(
        [("vidora", 514_897_286, 0, 480_819_435, 34_077_851)], "platform string, total bigint, null bigint, equal bigint, different bigint"
    )
    (row,) = archives.with_shares(counts, ["platform"]).collect()
    assert (round(row.equal_pct, 2), round(row.diff_pct, 2), row.null_pct) == (93.38, 6.62, 0.0)


def test_top_category_share(spark):
    # 60,974 of 132,191 cohort rows in the top label give 46.13%.
    cohort = spark.range(132_191).select(
        F.lit("Natter").alias("platform_name"),
        F.when(F.col("id") < 60_974, F.lit("STATEMENT_CATEGORY_SCOPE_OF_PLATFORM_SERVICE"))
        .otherwise(F.concat(F.lit("STATEMENT_CATEGORY_OTHER_"), (F.col("id") % 7).cast("string")))
        .alias("category"),
    )
    (row,) = shares.top_category(cohort).collect()
    assert row.top_category == "STATEMENT_CATEGORY_SCOPE_OF_PLATFORM_SERVICE"
    assert round(row.top_pct, 2) == 46.13
