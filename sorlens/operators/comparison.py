"""Platforms side by side: category shifts, decision grounds, reporting delay and one summary report.

Each operator reduces the rows to counts by platform and a small key first, so
windows, joins and rankings only ever see aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sorlens import defaults
from sorlens.functions import as_day, canonical_platform, month_start, month_text, percent_of
from sorlens.operators.intensity import audience_figures, in_months
from sorlens.operators.lookup import bounded_broadcast
from sorlens.operators.prepare import exclude_categories
from sorlens.operators.quality import row_digest
from sorlens.operators.shares import share_within
from sorlens.operators.taxonomy import cluster_breakdown
from sorlens.session import materialize


def category_share_deviation(
    cohort: DataFrame, base: str = defaults.BASE_MONTH, target: str = defaults.TARGET_MONTH
) -> DataFrame:
    """Change of each category's share of a platform's cohort from ``base`` to ``target``.

    Covers platforms with rows in both months and every category used in either;
    a month without the category counts as a share of 0. ``point_change`` is in
    percentage points, ``pct_deviation`` relative to the base share (null if that is 0).
    """
    counts = cohort.where(in_months((base, target))).groupBy("platform_name", "category").agg(
        F.count_if(in_months((base,))).alias("_base"), F.count_if(in_months((target,))).alias("_target")
    )
    shares = share_within(share_within(counts, ["platform_name"], "_base", "jan_rate"), ["platform_name"], "_target", "feb_rate")
    change = F.col("feb_rate") - F.col("jan_rate")
    return shares.where(F.col("jan_rate").isNotNull() & F.col("feb_rate").isNotNull()).select(
        "platform_name", "category", "jan_rate", "feb_rate", change.alias("point_change"),
        (F.try_divide(change, F.col("jan_rate")) * 100).alias("pct_deviation"),
    )


def civic_discourse_timeline(
    cohort: DataFrame,
    start: dt.date = defaults.WINDOW_START,
    end: dt.date = defaults.VERSION_CUTOFF - dt.timedelta(days=1),
    event: dt.date = defaults.ELECTION_DAY,
    base: str = defaults.BASE_MONTH,
    label: str = defaults.CIVIC_DISCOURSE,
) -> DataFrame:
    """Daily share of election-related decisions per platform, against its level in the ``base`` month.

    Every platform of the cohort has one row for each day from ``start`` to
    ``end``. At most that many daily counts are gathered for a platform.
    """
    civic = F.col("category") == F.lit(label)
    daily = cohort.groupBy("platform_name", as_day().alias("day")).agg(
        F.count(F.lit(1)).alias("decisions"), F.count_if(civic).alias("civic_decisions")
    )
    in_base = in_months((base,), "day")
    shown = F.when(F.col("day").between(F.lit(start), F.lit(end)), F.struct("day", F.struct("decisions", "civic_decisions")))
    platforms = daily.groupBy("platform_name").agg(
        F.map_from_entries(F.collect_list(shown)).alias("_days"),
        percent_of(F.sum(F.when(in_base, F.col("civic_decisions"))), F.sum(F.when(in_base, F.col("decisions")))).alias("january_pct"),
    )
    days = platforms.select("*", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    counted = days.withColumn("_found", F.col("_days")[F.col("day")]).select(
        "platform_name", "day", F.date_diff("day", F.lit(event)).alias("days_from_election"),
        F.coalesce("_found.decisions", F.lit(0)).cast("bigint").alias("decisions"),
        F.coalesce("_found.civic_decisions", F.lit(0)).cast("bigint").alias("civic_decisions"),
        percent_of("_found.civic_decisions", "_found.decisions").alias("civic_pct"), "january_pct",
    )
    return counted.withColumn("point_change", F.col("civic_pct") - F.col("january_pct"))


def comparison_by_decision_ground(rows: DataFrame) -> DataFrame:
    """Automation, catch-all visibility and account sanctions per platform and decision ground (null is a group)."""
    visibility = F.col("decision_visibility")
    counts = rows.groupBy(canonical_platform().alias("platform_name"), "decision_ground").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col("automated_decision") == F.lit(defaults.FULLY_AUTOMATED)).alias("_fully"),
        F.count_if(visibility.contains(defaults.VISIBILITY_OTHER)).alias("_other"),
        F.count(visibility).alias("_known"),
        F.count("decision_account").alias("_account"),
    )
    return share_within(counts, ["platform_name"], "decisions", "ground_pct").select(
        "platform_name", "decision_ground", "decisions", "ground_pct",
        percent_of("_fully", "decisions").alias("automated_pct"),
        percent_of("_other", "_known").alias("other_visibility_pct"),
        percent_of("_account", "decisions").alias("account_pct"),
    )


def reporting_delay(rows: DataFrame) -> DataFrame:
    """Days from decision to submission per platform and month of the decision.

    Exact quantiles: rows are counted by delay, and the running count over the
    distinct delays of a platform-month shows where half and 95% are reached.
    """
    later = month_start("created_at") > month_start("application_date")
    keys = ["platform_name", "month"]
    delays = rows.groupBy(
        canonical_platform().alias("platform_name"),
        month_text("application_date").alias("month"),
        F.date_diff(as_day("created_at"), as_day("application_date")).alias("delay"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(later).alias("later"))
    submitted = F.when(F.col("delay").isNotNull(), F.col("rows"))
    by_delay = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("delay")).rowsBetween(Window.unboundedPreceding, 0)
    reached = delays.withColumn("through", F.sum(submitted).over(by_delay)).withColumn("all", F.sum(submitted).over(Window.partitionBy(*keys)))

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("through") * 100 >= F.col("all") * percent, F.col("delay")))

    return reached.groupBy(*keys).agg(
        F.sum("rows").alias("decisions"),
        F.coalesce(F.sum(F.when(F.col("delay").isNull(), F.col("rows"))), F.lit(0)).alias("no_submission_time"),
        quantile(50).alias("median_delay"),
        quantile(95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
        percent_of(F.sum("later"), F.sum(submitted)).alias("later_month_pct"),
    )


def platform_comparison(
    v1_rows: DataFrame,
    audience: DataFrame,
    month: str = defaults.TARGET_MONTH,
    labels: Sequence[str] = defaults.BOUNDARY_BLEED_LABELS,
) -> DataFrame:
    """One row per platform: rows, intensity in ``month``, automation, catch-all visibility and top category.

    All measures come from one read of the rows. Automation and the top
    category leave out null categories and ``labels``. A share without any
    matching row, and an intensity without rows or a figure, is null.
    """
    visibility = F.col("decision_visibility")
    counts = v1_rows.groupBy("platform_name", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(in_months((month,))).alias("in_month"),
        F.count_if(F.col("automated_decision") == F.lit(defaults.FULLY_AUTOMATED)).alias("fully"),
        F.count_if(visibility.contains(defaults.VISIBILITY_OTHER)).alias("other"),
        F.count(visibility).alias("known"),
    )
    in_cohort = F.col("category").isNotNull() & ~F.col("category").isin(list(labels))
    platforms = counts.groupBy("platform_name").agg(
        F.sum("rows").alias("v1_rows"),
        F.sum("in_month").alias("in_month"),
        F.sum(F.when(in_cohort, F.col("rows"))).alias("cohort"),
        F.sum(F.when(in_cohort, F.col("fully"))).alias("fully"),
        F.sum("other").alias("other"),
        F.sum("known").alias("known"),
        F.min(F.when(in_cohort, F.struct((-F.col("rows")).alias("order"), "category", "rows"))).alias("top"),
    )
    figures = audience_figures(audience.where(F.col("month") == F.lit(month))).select("platform_name", "amar")
    rate = F.bround(F.try_divide(F.col("in_month"), F.col("amar")) * F.lit(defaults.PER_RECIPIENTS), 2)
    return platforms.join(figures, "platform_name", "left").select(
        "platform_name", "v1_rows",
        F.when(F.col("in_month") > 0, rate).alias("feb_intensity_rate"),
        F.when(F.col("fully") > 0, percent_of("fully", "cohort")).alias("automated_pct"),
        F.when(F.col("other") > 0, percent_of("other", "known")).alias("other_visibility_pct"),
        F.col("top.category").alias("top_category"),
        percent_of("top.rows", "cohort").alias("top_pct"),
    )


def schema_transition(decisions: DataFrame, taxonomy: DataFrame, versions: tuple[str, str] = ("v1", "v2")) -> DataFrame:
    """Each super-cluster's records, share and rank in a platform's reports under the first and second schema version.

    Covers platforms with rows in both versions. Unmapped labels form a cluster of
    their own, which is null and ranks behind others of equal size.
    """
    clusters = cluster_breakdown(decisions.where(F.col("api_version").isin(*versions)), taxonomy)
    records = [F.coalesce(F.sum(F.when(F.col("api_version") == v, F.col("total_records"))), F.lit(0)).alias(f"v{n}_records") for n, v in enumerate(versions, 1)]
    out = clusters.groupBy("platform_name", "super_cluster").agg(*records)
    for n in (1, 2):
        place = F.row_number().over(Window.partitionBy("platform_name").orderBy(F.desc(f"v{n}_records"), F.asc_nulls_last("super_cluster")))
        out = share_within(out, ["platform_name"], f"v{n}_records", f"v{n}_pct").withColumn(f"v{n}_rank", F.when(F.col(f"v{n}_records") > 0, place))
    return out.where("v1_pct is not null and v2_pct is not null").select(
        "platform_name", "super_cluster", "v1_records", "v2_records", "v1_pct", "v2_pct", (F.col("v2_pct") - F.col("v1_pct")).alias("point_change"), "v1_rank", "v2_rank",
    )


def automation_at_equal_mix(cohort: DataFrame) -> DataFrame:
    """Automated share per platform, as it is and as if all platforms had the same mix of categories.

    A category weighs as much as its mean share over all platforms, each counting
    alike. A platform's standardized share is the weighted mean over the
    categories that it used; ``covered_pct`` is the weight of these.
    """
    fully = F.count_if(F.col("automated_decision") == F.lit(defaults.FULLY_AUTOMATED)).alias("_fully")
    counts = materialize(cohort.groupBy("platform_name", "category").agg(F.count(F.lit(1)).alias("_rows"), fully), "category-mix")
    platforms = counts.agg(F.count_distinct("platform_name")).first()[0]
    shares = share_within(counts, ["platform_name"], "_rows", "_share")
    weighted = shares.withColumn("_weight", F.sum("_share").over(Window.partitionBy("category")) / F.lit(max(platforms, 1)))
    return weighted.groupBy("platform_name").agg(
        F.sum("_rows").alias("cohort_rows"), percent_of(F.sum("_fully"), F.sum("_rows")).alias("crude_pct"),
        (F.sum(percent_of("_fully", "_rows") * F.col("_weight")) / F.sum("_weight")).alias("standardized_pct"), F.sum("_weight").alias("covered_pct"),
    )


def volume_by_reach(decisions: DataFrame, country: str = defaults.TERRITORY) -> DataFrame:
    """Decisions that cover ``country`` per platform, and how many countries they cover.

    ``country_decisions`` counts a decision once for each of its countries,
    ``germany_share`` counts it by its share for one of them. The scope texts are
    parsed once for each distinct text, not for each row.
    """
    scopes = decisions.groupBy(canonical_platform().alias("platform_name"), "territorial_scope").agg(F.count(F.lit(1)).alias("_rows"))
    parts = F.split(F.regexp_replace("territorial_scope", r'[\[\]" ]', ""), ",")
    countries = scopes.withColumn("_countries", F.array_distinct(F.filter(parts, lambda part: part != ""))).where(F.array_contains("_countries", country))
    rows, size = F.col("_rows"), F.size("_countries")
    return countries.groupBy("platform_name").agg(
        F.sum(rows).alias("decisions"), percent_of(F.sum(F.when(size == 1, rows).otherwise(0)), F.sum(rows)).alias("germany_only_pct"),
        (F.sum(rows * size) / F.sum(rows)).alias("mean_countries"), F.sum(rows * size).alias("country_decisions"), F.sum(rows / size).alias("germany_share"),
    )


def response_by_source(rows: DataFrame) -> DataFrame:
    """What prompted decisions, per platform and source (null is a group): share, automation and age of the content.

    Ages are days from the content's date to the decision's. They are counted
    first, so the exact quantiles come from one row for each age.
    """
    age = F.date_diff(as_day("application_date"), as_day("content_date"))
    group = ["platform_name", "source_type"]
    fully = F.count_if(F.col("automated_decision") == F.lit(defaults.FULLY_AUTOMATED)).alias("_fully")
    counts = rows.groupBy(canonical_platform().alias("platform_name"), "source_type", age.alias("_age")).agg(F.count(F.lit(1)).alias("_rows"), fully)
    dated = F.when(F.col("_age").isNotNull(), F.col("_rows"))
    by_age = Window.partitionBy(*group).orderBy(F.asc_nulls_last("_age"))
    placed = counts.withColumn("_until", F.sum(dated).over(by_age)).withColumn("_dated", F.sum(dated).over(Window.partitionBy(*group)))

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("_until") * 100 >= F.col("_dated") * percent, F.col("_age")))

    found = placed.groupBy(*group).agg(
        F.sum("_rows").alias("decisions"), percent_of(F.sum("_fully"), F.sum("_rows")).alias("automated_pct"),
        F.coalesce(F.sum(F.when(F.col("_age").isNull(), F.col("_rows"))), F.lit(0)).alias("undated"),
        percent_of(F.coalesce(F.sum(F.when(F.col("_age") == 0, F.col("_rows"))), F.lit(0)), F.max("_dated")).alias("same_day_pct"),
        quantile(50).alias("median_age"), quantile(95).alias("p95_age"),
    )
    return share_within(found, ["platform_name"], "decisions", "source_pct").select(
        *group, "decisions", "source_pct", "automated_pct", "undated", "same_day_pct", "median_age", "p95_age"
    )


def duplicate_sensitivity(version_rows: DataFrame) -> DataFrame:
    """Published shares per platform with all rows, and with rows that are equal in every column counted once.

    Rows are counted by their 128-bit identity and by what the shares look at, so
    both forms follow from one scan and one shuffle of short keys.
    """
    cohort = exclude_categories(version_rows.select("category").distinct()).select("category", F.lit(True).alias("_cohort"))
    visibility = F.col("decision_visibility")
    kinds = [
        (F.col("automated_decision").eqNullSafe(F.lit(defaults.FULLY_AUTOMATED))).alias("_fully"),
        F.when(visibility.isNotNull(), visibility.contains(defaults.VISIBILITY_OTHER)).alias("_other"),
    ]
    copies = version_rows.select("platform_name", "category", *kinds, row_digest(version_rows, version_rows.columns).alias("_row"))
    copies = copies.groupBy("platform_name", "category", "_fully", "_other", "_row.h1", "_row.h2").agg(F.count(F.lit(1)).alias("_all"))
    counts = copies.groupBy("platform_name", "category", "_fully", "_other").agg(F.sum("_all").alias("_all"), F.count(F.lit(1)).alias("_reduced"))
    counts = materialize(counts, "share-counts").join(bounded_broadcast(cohort), "category", "left")

    def share(of: Column, within: Column, rows: str) -> Column:
        part = F.sum(F.when(of & within, F.col(rows)))
        return F.when(part > 0, percent_of(part, F.sum(F.when(within, F.col(rows)))))

    in_cohort, known = F.coalesce("_cohort", F.lit(False)), F.col("_other").isNotNull()
    platforms = counts.groupBy("platform_name").agg(
        F.sum("_all").alias("all_rows"), F.sum("_reduced").alias("reduced_rows"),
        share(F.col("_fully"), in_cohort, "_all").alias("automated_pct"), share(F.col("_fully"), in_cohort, "_reduced").alias("automated_pct_reduced"),
        share(F.col("_other"), known, "_all").alias("other_visibility_pct"), share(F.col("_other"), known, "_reduced").alias("other_visibility_pct_reduced"),
    )
    categories = counts.where(in_cohort).groupBy("platform_name", "category").agg(F.sum("_all").alias("_all"), F.sum("_reduced").alias("_reduced"))
    categories = share_within(share_within(categories, ["platform_name"], "_all", "_pct"), ["platform_name"], "_reduced", "_pct_reduced")
    change = categories.groupBy("platform_name").agg(F.max(F.abs(F.col("_pct") - F.col("_pct_reduced"))).alias("max_category_change"))
    return platforms.join(change, "platform_name", "left")
