"""Column profiles and data-quality audits.

Per-column measures that are plain aggregates (null counts, empty strings,
lengths, minimum and maximum, variance, estimated distinct counts) are computed
for all columns in one wide aggregation - one scan, partial aggregation before
the shuffle - and then reshaped into one row per column with ``inline``.

Exact distinct counts need the distinct values themselves: the profiled
columns are unpivoted to (group, column, value) rows, reduced to distinct
values (combined map-side, so a hot value costs one row per task) and counted.
Values longer than ``DIGEST_MIN_LENGTH`` characters travel as a 128-bit hash
(two seeded 64-bit xxHash values) instead of the text, which keeps the shuffle
small for free-text columns and costs far less than a cryptographic digest;
two different texts sharing 128 bits is not a practical concern even at
billions of distinct values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sorlens.functions import canonical_platform, percent_of
from sorlens.operators.lookup import bounded_broadcast
from sorlens.session import materialize
from sorlens.sources.tables import empty_table

# Relative standard deviation of estimated distinct counts.
APPROX_RSD = 0.02

# Prefix that seeds the second 64-bit hash differently from the first.
SECOND_HASH_SEED = "sorlens-second-hash"


def with_platform(df: DataFrame) -> DataFrame:
    """``df`` with an added ``_platform`` column: the canonical platform name."""
    return df.withColumn("_platform", canonical_platform("platform_name"))


def _cells(items: Sequence[tuple[str, dict[str, Column]]]) -> Column:
    """An array of structs, one per column, for reshaping a wide row with ``inline``."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("column"), *[expr.alias(key) for key, expr in fields.items()])
            for name, fields in items
        ]
    )


def _hash_pair(*values: Column) -> Column:
    """A 128-bit identity of ``values`` in order: two differently seeded xxHash64 values.

    Spark's hash skips null inputs, so callers include a null mask among the
    values when nulls may occur in different positions.
    """
    return F.struct(
        F.xxhash64(*values).alias("h1"),
        F.xxhash64(F.lit(SECOND_HASH_SEED), *values).alias("h2"),
    )


def _hashable(df: DataFrame, name: str) -> Column:
    """A column as Spark can hash it: maps as JSON, everything else as stored."""
    return F.to_json(F.col(name)) if isinstance(df.schema[name].dataType, T.MapType) else F.col(name)


def _identity(df: DataFrame, name: str) -> tuple[Column, Column]:
    """The 128-bit identity ``(h1, h2)`` of a column value; both null for a null value."""
    pair = _hash_pair(_hashable(df, name))
    present = F.col(name).isNotNull()
    return F.when(present, pair["h1"]), F.when(present, pair["h2"])


def _unpivot_identities(df: DataFrame, columns: Sequence[str], keys: Sequence[str], extra: dict[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """One row per (row, column): ``keys``, the column's position ``_col`` and the value's identity ``h1, h2``.

    Null is one value of its own. ``extra`` adds named per-value fields, each
    built from the column name. The identities are computed as flat columns
    and unpivoted with ``stack``, which keeps the rows flat (struct-typed
    unpivoting and grouping cost about twice as much). The column travels as
    its position, a small integer, so shuffled keys stay short; see
    :func:`_column_name`.
    """
    extra = extra or {}
    wide, stacked = [], []
    for i, c in enumerate(columns):
        h1, h2 = _identity(df, c)
        parts = [h1.alias(f"_h1_{i}"), h2.alias(f"_h2_{i}")] + [f(c).alias(f"_{k}_{i}") for k, f in extra.items()]
        wide += parts
        stacked += [F.lit(i), F.col(f"_h1_{i}"), F.col(f"_h2_{i}")] + [F.col(f"_{k}_{i}") for k in extra]
    out_names = ["_col", "h1", "h2", *extra]
    return df.select(*keys, *wide).select(*keys, F.stack(F.lit(len(columns)), *stacked).alias(*out_names))


def _column_name(columns: Sequence[str]) -> Column:
    """The name of the column whose position is held in ``_col``."""
    return F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("_col") + 1)


def _distinct_stats(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per ``keys`` and column: exact distinct values and the smallest identity.

    All aggregation keys and buffers are fixed-width, so both levels run as
    hash aggregations with map-side combining; a hot value costs one row per
    task. When ``distinct_count`` is 1, ``(_h1, _h2)`` is that value's identity.
    """
    values = _unpivot_identities(df, columns, keys).distinct()
    stats = values.groupBy(*keys, "_col").agg(
        F.count(F.lit(1)).alias("distinct_count"), F.min("h1").alias("_h1"), F.min("h2").alias("_h2")
    )
    return stats.select(*keys, _column_name(columns).alias("column"), "distinct_count", "_h1", "_h2")


def exact_distinct_counts(df: DataFrame, columns: Sequence[str], group: str | None = "_platform") -> DataFrame:
    """Exact distinct values per (group, column); a null counts as one value.

    Returns ``group`` (if given), ``column`` and ``distinct_count``.
    """
    keys = [group] if group else []
    return _distinct_stats(df, columns, keys).select(*keys, "column", "distinct_count")


def null_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per platform and column: ``null_count`` and ``null_pct`` of the platform's rows."""
    cols = list(columns or [c for c in df.columns])
    rows = with_platform(df)
    agg = rows.groupBy("_platform").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    )
    cells = _cells([(c, {"null_count": F.col(f"_n{i}")}) for i, c in enumerate(cols)])
    out = agg.select(F.col("_platform").alias("platform_name"), "_rows", F.inline(cells))
    return out.select(
        "platform_name",
        "column",
        "null_count",
        F.coalesce(percent_of("null_count", "_rows"), F.lit(0.0)).alias("null_pct"),
    )


def null_empty_profile(df: DataFrame) -> DataFrame:
    """Per platform and column: nulls, exact empty strings and whether all values are null."""
    cols = list(df.columns)
    rows = with_platform(df)
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        empty = F.count_if(F.col(c) == F.lit("")) if c in string_cols else F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"_e{i}"))
    agg = rows.groupBy("_platform").agg(*aggs)
    cells = _cells(
        [
            (c, {"null_count": F.col(f"_n{i}"), "empty_count": F.col(f"_e{i}"), "all_null": F.col(f"_n{i}") == F.col("_rows")})
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.col("_platform").alias("platform_name"), F.inline(cells))


def _display(df: DataFrame, name: str, c: Column) -> Column:
    """A column value as text; timestamps as ``YYYY-MM-DD HH:MM:SS``."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def constant_columns(df: DataFrame) -> DataFrame:
    """Per platform and column: exact distinct count, whether it is 1, and that value.

    Two passes. The first counts distinct values by their 128-bit identity and
    keeps, per platform and column, the identity of the one value when there
    is only one; that small table (platforms by columns) is written out. The
    second reads only the columns that are constant somewhere and recovers
    their text by a broadcast semi-join on the identity, grouping on the text
    so that each task sends one row per constant column. No text is ever held
    in an aggregation buffer, so nothing sorts the raw rows.
    """
    cols = list(df.columns)
    rows = with_platform(df)
    stats = materialize(_distinct_stats(rows, cols, ["_platform"]), "distinct_stats")
    singles = stats.where((F.col("distinct_count") == 1) & F.col("_h1").isNotNull()).select(
        "_platform", "column", F.col("_h1").alias("h1"), F.col("_h2").alias("h2")
    )
    constant_somewhere = {r["column"] for r in singles.select("column").distinct().collect()}
    constant = [c for c in cols if c in constant_somewhere]
    if constant:
        shown = {"constant_value": lambda c: _display(df, c, F.col(c))}
        values = (
            _unpivot_identities(rows, constant, ["_platform"], shown)
            .withColumn("column", _column_name(constant))
            .join(bounded_broadcast(singles), ["_platform", "column", "h1", "h2"], "left_semi")
            .select("_platform", "column", "constant_value")
            .distinct()
        )
    else:
        values = empty_table(rows.sparkSession, "_platform string, column string, constant_value string")
    out = stats.join(values, ["_platform", "column"], "left")
    return out.select(
        F.col("_platform").alias("platform_name"),
        "column",
        "distinct_count",
        (F.col("distinct_count") == 1).alias("is_constant"),
        F.when(F.col("distinct_count") == 1, F.col("constant_value")).alias("constant_value"),
    )


def _screen_output(long: DataFrame) -> DataFrame:
    return long.select(
        "platform_name",
        "column",
        "dtype",
        "null_count",
        F.coalesce(percent_of("null_count", "_rows"), F.lit(0.0)).alias("null_pct"),
        (F.col("_rows") - F.col("null_count")).alias("non_null_count"),
        F.col("_est").cast("bigint").alias("unique_count"),
        F.coalesce(percent_of("_est", "_rows"), F.lit(0.0)).alias("unique_pct"),
        "variance",
    )


def screen_columns(df: DataFrame, columns: Sequence[str], exact: bool = True, rsd: float = APPROX_RSD) -> DataFrame:
    """Per platform and column: type, nulls, distinct values and variance.

    ``unique_count`` counts a null as one value; with ``exact=False`` it is a
    HyperLogLog estimate with relative standard deviation ``rsd``. Percentages
    divide by all the platform's rows. ``variance`` is the sample variance of
    numeric columns and null for others.

    The estimate runs on the columns unpivoted to (platform, column, value
    hash, numeric value): one sketch per platform and column, and one
    aggregation that also yields the null counts and variances. Ten sketches
    side by side in one wide aggregation would be several times slower, as
    each sketch is hundreds of buffer fields wide.

    The exact form counts the copies of each value by its 128-bit identity. Rows,
    nulls and distinct values all follow from these counts, so the table is read
    once. Only numeric columns, if there are any, are read again for their variance.
    """
    rows = with_platform(df)
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    dtypes = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(df.schema[c].dataType.simpleString()))])
    if not exact:
        cells = []
        for c in columns:
            value = F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")
            cells += [F.lit(c), F.when(F.col(c).isNotNull(), F.xxhash64(_hashable(df, c))), value]
        long = rows.select("_platform", F.stack(F.lit(len(columns)), *cells).alias("column", "_h", "_x"))
        agg = long.groupBy("_platform", "column").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("_h").isNull()).alias("null_count"),
            F.approx_count_distinct("_h", rsd).alias("_u"),
            F.var_samp("_x").alias("variance"),
        )
        est = F.col("_u") + F.when(F.col("null_count") > 0, 1).otherwise(0)
        out = agg.select(
            F.col("_platform").alias("platform_name"), "column", dtypes[F.col("column")].alias("dtype"),
            "_rows", "null_count", est.alias("_est"), "variance",
        )
        return _screen_output(out)
    copies = _unpivot_identities(rows, columns, ["_platform"]).groupBy("_platform", "_col", "h1", "h2").agg(F.count(F.lit(1)).alias("_n"))
    out = copies.groupBy("_platform", "_col").agg(
        F.sum("_n").alias("_rows"), F.coalesce(F.sum(F.when(F.col("h1").isNull(), F.col("_n"))), F.lit(0)).alias("null_count"), F.count(F.lit(1)).alias("_est")
    )
    out = out.withColumn("column", _column_name(columns)).withColumn("dtype", dtypes[F.col("column")]).withColumnRenamed("_platform", "platform_name")
    measured = [c for c in columns if c in numeric]
    if not measured:
        return _screen_output(out.withColumn("variance", F.lit(None).cast("double")))
    spread = rows.groupBy(F.col("_platform").alias("platform_name")).agg(*[F.var_samp(F.col(c).cast("double")).alias(f"_v{i}") for i, c in enumerate(measured)])
    spread = spread.select("platform_name", F.inline(_cells([(c, {"variance": F.col(f"_v{i}")}) for i, c in enumerate(measured)])))
    return _screen_output(out.join(spread, ["platform_name", "column"], "left"))


def key_uniqueness(df: DataFrame, key: str = "uuid", rsd: float = 0.01) -> DataFrame:
    """Per platform: rows, estimated distinct keys and their ratio (may pass 100%)."""
    agg = with_platform(df).groupBy("_platform").agg(
        F.count(F.lit(1)).alias("total_rows"), F.approx_count_distinct(key, rsd).alias("approx_unique_uuids")
    )
    return agg.select(
        F.col("_platform").alias("platform_name"),
        "total_rows",
        "approx_unique_uuids",
        percent_of("approx_unique_uuids", "total_rows").alias("unique_ratio_pct"),
    )


def _null_mask(columns: Sequence[str]) -> Column:
    """One character per column, ``1`` where the value is null."""
    return F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """A 128-bit identity of a whole row over ``columns``; null equals null.

    Values are hashed in column order with their types, and a null mask keeps
    rows with nulls in different positions apart.
    """
    return _hash_pair(_null_mask(columns), *[_hashable(df, c) for c in columns])


# Kinds of identity counted by the duplicate audit.
_KEY, _ROW, _CONTENT = 0, 1, 2


def duplicate_audit(df: DataFrame, key: str = "uuid", source_column: str = "dump_file") -> DataFrame:
    """Per platform: rows, distinct keys, and exact repeats of keys, whole rows and content.

    ``duplicate_rows`` compares all columns; ``duplicate_content`` all but the
    source file, so copies re-published in another file count. Nothing is
    removed. One scan: each row yields three 128-bit identities - its key, its
    content digest, and its whole-row digest (derived from the content digest
    and the source file) - tagged by kind and unpivoted with ``stack``. The
    identities are counted with fixed-width keys (combined map-side, so a hot
    key costs one row per task) and the repeats summed per platform and kind.
    """
    content_cols = [c for c in df.columns if c != source_column]
    key_h1, key_h2 = _identity(df, key)
    content = with_platform(df).select(
        "_platform",
        key_h1.alias("_k1"),
        key_h2.alias("_k2"),
        F.col(source_column).alias("_source"),
        row_digest(df, content_cols).alias("_content"),
    )
    whole_row = _hash_pair(F.col("_source").isNull(), F.col("_content.h1"), F.col("_content.h2"), F.col("_source"))
    long = content.select(
        "_platform",
        F.stack(
            F.lit(3),
            F.lit(_KEY), F.col("_k1"), F.col("_k2"),
            F.lit(_ROW), whole_row["h1"], whole_row["h2"],
            F.lit(_CONTENT), F.col("_content.h1"), F.col("_content.h2"),
        ).alias("_kind", "h1", "h2"),
    )
    per_id = long.groupBy("_platform", "_kind", "h1", "h2").agg(F.count(F.lit(1)).alias("_n"))
    kind = F.col("_kind")
    is_key = (kind == F.lit(_KEY)) & F.col("h1").isNotNull()
    per_platform = per_id.groupBy("_platform").agg(
        F.sum(F.when(kind == F.lit(_ROW), F.col("_n"))).alias("total_rows"),
        F.count_if(is_key).alias("distinct_uuids"),
        F.sum(F.when(is_key, F.col("_n") - 1)).alias("_dup_keys"),
        F.sum(F.when(kind == F.lit(_ROW), F.col("_n") - 1)).alias("_dup_rows"),
        F.sum(F.when(kind == F.lit(_CONTENT), F.col("_n") - 1)).alias("_dup_content"),
    )
    return per_platform.select(
        F.col("_platform").alias("platform_name"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        "distinct_uuids",
        F.coalesce("_dup_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
        F.coalesce("_dup_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce("_dup_content", F.lit(0)).cast("bigint").alias("duplicate_content"),
    )


def ranked_values(df: DataFrame, columns: Sequence[str], top: int) -> DataFrame:
    """Per platform and column: the ``top`` most frequent values with counts and shares.

    Ties are broken by value ascending with null first; null is a value. The
    ranking runs on aggregated (value, count) rows, and Spark limits each
    window group before its shuffle. Every row is also counted under a column
    number of -1, which gives the totals without a second scan.
    """
    rows = with_platform(df)
    every_row = [F.lit(-1), F.lit(None).cast("string")]
    cells = [x for i, c in enumerate(columns) for x in (F.lit(i), _display(df, c, F.col(c)))]
    long = rows.select("_platform", F.stack(F.lit(len(columns) + 1), *every_row, *cells).alias("_col", "value"))
    counts = long.groupBy("_platform", "_col", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("_platform", "_col").orderBy(F.desc("count"), F.asc_nulls_first("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    total = F.max(F.when(F.col("_col") == -1, F.col("count"))).over(Window.partitionBy("_platform"))
    joined = ranked.withColumn("_rows", total).where("_col >= 0")
    return joined.select(
        F.col("_platform").alias("platform_name"),
        _column_name(columns).alias("column"),
        F.col("rank").cast("int").alias("rank"),
        "value",
        "count",
        percent_of("count", "_rows").alias("pct"),
    )


def string_length_profile(df: DataFrame) -> DataFrame:
    """Per string column, all rows pooled: measured values and min and max length in characters."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).alias(f"_c{i}"),
            F.min(F.length(c)).cast("bigint").alias(f"_lo{i}"),
            F.max(F.length(c)).cast("bigint").alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    items = [(c, {"non_null": F.col(f"_c{i}"), "len_min": F.col(f"_lo{i}"), "len_max": F.col(f"_hi{i}")}) for i, c in enumerate(cols)]
    return wide.select(F.inline(_cells(items)))


def midnight_audit(df: DataFrame, columns: Sequence[str] = ("application_date", "content_date")) -> DataFrame:
    """Per platform and timestamp column: values with a time of day other than midnight."""
    rows = with_platform(df)
    aggs = []
    for i, c in enumerate(columns):
        midnight = F.col(c).cast("date").cast(df.schema[c].dataType)
        aggs += [F.count(c).alias(f"_c{i}"), F.count_if(F.col(c) != midnight).alias(f"_t{i}")]
    wide = rows.groupBy("_platform").agg(*aggs)
    items = [(c, {"non_null": F.col(f"_c{i}"), "with_time": F.col(f"_t{i}")}) for i, c in enumerate(columns)]
    out = wide.select(F.col("_platform").alias("platform_name"), F.inline(_cells(items)))
    return out.withColumn("with_time_pct", percent_of("with_time", "non_null"))


def numeric_variance(df: DataFrame) -> DataFrame:
    """Per column in table order: sample variance of numeric columns, null for others."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    aggs = [
        (F.var_samp(F.col(c).cast("double")) if c in numeric else F.lit(None).cast("double")).alias(f"_v{i}")
        for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    return wide.select(F.inline(_cells([(c, {"variance": F.col(f"_v{i}")}) for i, c in enumerate(df.columns)])))


def trailing_period_variants(df: DataFrame, column: str = "decision_facts") -> DataFrame:
    """Texts that differ only by one final period, with their variants and rows.

    The normalized text drops one final ``.``; its stored variants can only be
    the text itself and the text plus ``.``, so one aggregation per normalized
    text decides whether both occur.
    """
    c = F.col(column)
    has_period = c.endswith(".")
    normalized = F.when(has_period, c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
    agg = (
        df.where(c.isNotNull())
        .groupBy(normalized.alias("normalized_text"))
        .agg(F.count_if(has_period).alias("_with"), F.count_if(~has_period).alias("_without"))
    )
    both = (F.col("_with") > 0) & (F.col("_without") > 0)
    return agg.where(both).select(
        "normalized_text", F.lit(2).cast("bigint").alias("variants"), (F.col("_with") + F.col("_without")).alias("rows")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and distinct stored value (null included): the rows holding it."""
    cells = [x for i, c in enumerate(columns) for x in (F.lit(i), F.col(c).cast("string"))]
    long = df.select(F.stack(F.lit(len(columns)), *cells).alias("_col", "value"))
    counts = long.groupBy("_col", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(_column_name(columns).alias("column"), "value", "rows")


def first_distinct_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct non-null values in code-point order, with positions."""
    first = df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column).limit(n)
    return first.select(F.row_number().over(Window.orderBy(column)).cast("int").alias("position"), column)


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: table name, rows, columns and ``name:type`` schema entries."""
    schema = [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        "row_count",
        F.lit(len(schema)).cast("bigint").alias("column_count"),
        F.array(*[F.lit(s) for s in schema]).alias("schema"),
    )
