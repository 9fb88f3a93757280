"""General relational operators.

Each is a thin composition of DataFrame operations chosen for how it plans:
partial aggregation before shuffles, broadcasts only for inputs whose size is
bounded by construction (calendars, one-row scalars), and windows always
partitioned by a key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.paths import path_tokens


def shape(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of a DDL schema string, in order, cast to their types."""
    schema = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scoped(df: DataFrame, scope, unit_col: str = "business_unit",
           region_col: str = "region_1") -> DataFrame:
    """Rows of one business unit and first region level (exact match)."""
    return df.where((F.col(unit_col) == scope.unit) & (F.col(region_col) == scope.region_1))


def scalar(df: DataFrame) -> Column:
    """The single value of a one-row, one-column DataFrame as a scalar subquery.
    Spark runs each distinct subquery once per query, reuses it wherever it
    appears, and can push a comparison with it into the Parquet scan."""
    return df.scalar()


def newest(df: DataFrame, col: str) -> Column:
    """Greatest value of a column over the whole frame, as a scalar subquery."""
    return scalar(df.agg(F.max(col)))


def latest_snapshot(df: DataFrame, date_col: str = "snapshot_date", scope=None) -> DataFrame:
    """Rows of the newest snapshot: table-wide, or within one scope when given
    (then the newest date among the scope's rows)."""
    rows = df if scope is None else scoped(df, scope)
    return rows.where(F.col(date_col) == newest(rows, date_col))


def before_latest(df: DataFrame, date_col: str = "snapshot_date", scope=None) -> DataFrame:
    """Rows older than the newest snapshot: ``latest_snapshot`` of them is the one
    before it, and has no rows where there is a single snapshot."""
    rows = df if scope is None else scoped(df, scope)
    return rows.where(F.col(date_col) < newest(rows, date_col))


def snapshot_join(latest: DataFrame, previous: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Pair each key's value of two snapshots as ``cur_<value>`` and ``prev_<value>``;
    NULL where a snapshot has none. Both are summed in one aggregate, without a join."""
    sides = [df.select(*keys, F.lit(side).alias("_side"), F.col(value).alias("_value"))
             for side, df in (("cur", latest), ("prev", previous))]
    return sides[0].unionByName(sides[1]).where(F.col("_value").isNotNull()).groupBy(*keys).agg(
        *[F.sum(F.when(F.col("_side") == side, F.col("_value"))).alias(f"{side}_{value}") for side in ("prev", "cur")])


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str], defaults: dict | None = None) -> DataFrame:
    """Optional enrichment: left join, with defaults for the right side's columns on misses."""
    out = left.join(right, list(on), "left")
    if defaults:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
    return out


def calendar_join(df: DataFrame, date_col: str, months: DataFrame) -> DataFrame:
    """Attach a day's calendar month; days outside the calendar drop out. The
    calendar is bounded by construction, so it is broadcast."""
    keyed = df.withColumn("month_start", F.trunc(F.col(date_col), "month"))
    return keyed.join(F.broadcast(months), "month_start")


def inline_table(spark, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Literal rows as a table (fixed lists such as filter labels)."""
    return spark.createDataFrame(list(rows), schema)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Top-1 row per key by ``order``. Spark plans the filter on ``row_number`` as a
    group limit applied on each partition before the shuffle, so a hot key sends
    at most one row per input partition."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def newest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (then by all remaining columns,
    which only decides between exact copies). Runs as a hash aggregate with a
    map-side partial step, so repeated rows collapse before the shuffle."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_v")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in list(order) + rest]) \
        .select(*df.columns)


def explode_children(df: DataFrame, array_col: str, alias: str) -> DataFrame:
    """One row per array element; a NULL or empty array keeps one row with NULL."""
    return df.withColumn(alias, F.explode_outer(F.col(array_col)))


def hierarchy_join(facts: DataFrame, people: DataFrame, path_col: str = "path",
                   email_col: str = "email", match: str = "token") -> DataFrame:
    """Pair each fact row with every person listed in its path.

    The person's lower-cased e-mail is compared with each trimmed, lower-cased
    comma token of the path (repeated tokens count once), as an equi-join on
    the exploded tokens: whole tokens only, so 'ann@x' never matches 'joann@x'.
    A lead high in the tree matches many rows; callers aggregate facts per
    distinct path first, and adaptive execution splits skewed join partitions.

    With ``match="like"`` an e-mail also matches as a part of a token, so 'ann@x'
    matches 'joann@x' (see ``_substring_join``).
    """
    if match == "like":
        return _substring_join(facts, people, path_col, email_col)
    exploded = facts.withColumn("_token", F.explode(path_tokens(F.col(path_col))))
    keyed = people.withColumn("_token", F.lower(F.col(email_col)))
    return exploded.join(keyed, "_token").drop("_token")


def _substring_join(facts: DataFrame, people: DataFrame, path_col: str, email_col: str) -> DataFrame:
    """Pair facts with the people whose e-mail occurs anywhere in a token of their path.

    An e-mail that occurs in a token is the beginning of one of the token's
    suffixes. So each distinct path is exploded into its tokens' suffixes, which are
    joined with the e-mails on as many first letters as the shortest e-mail has, and
    then compared in full. Empty e-mails match nothing.
    """
    emails = people.where(F.length(email_col) > 0).select(F.lower(F.col(email_col)).alias("_email")).distinct()
    width = scalar(emails.agg(F.coalesce(F.min(F.length("_email")), F.lit(1))))
    tokens = facts.select(F.col(path_col).alias("_path")).distinct().select("_path", F.explode(path_tokens(F.col("_path"))).alias("_token"))
    suffixes = tokens.where(F.length("_token") > 0).select("_path", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("_token")), lambda k: F.substr("_token", k))).alias("_suffix"))
    found = suffixes.withColumn("_key", F.substr("_suffix", F.lit(1), width)).join(
        emails.withColumn("_key", F.substr("_email", F.lit(1), width)), "_key").where(F.startswith("_suffix", "_email"))
    keyed = people.withColumn("_email", F.lower(F.col(email_col)))
    pairs = found.select("_path", "_email").distinct().join(keyed, "_email").drop("_email")
    return facts.withColumn("_own", F.col(path_col)).join(pairs, F.col("_own") == F.col("_path")).drop("_path", "_own")


def with_reached(facts: DataFrame, people: DataFrame, path_col: str = "path", email_col: str = "email") -> DataFrame:
    """Add ``reached``: whether the path of a row lists any of the people. Each row
    stays one row, however many of them it lists; a NULL path reaches nobody."""
    paths = facts.select(F.col(path_col).alias("_path")).distinct()
    hit = hierarchy_join(paths, people.select(F.col(email_col).alias("_person")), "_path", "_person").select("_path").distinct()
    return facts.join(hit, F.col(path_col) == F.col("_path"), "left").withColumn("reached", F.col("_path").isNotNull()).drop("_path")


def viewer_filter(df: DataFrame, path_col: str, viewer: str) -> DataFrame:
    """Rows whose path lists the viewer as a whole token; an empty viewer keeps all."""
    if not viewer:
        return df
    return df.where(F.array_contains(path_tokens(F.col(path_col)), viewer.strip().lower()))


def string_aggregate(df: DataFrame, keys: Sequence[str], col: str, sep: str,
                     distinct: bool = False, empty_as_null: bool = True) -> DataFrame:
    """Join a group's non-NULL strings in code-point order. Distinct values are
    removed with a (partially aggregated) distinct before collecting."""
    src = df.select(*keys, F.col(col).alias("_s")).where(F.col("_s").isNotNull())
    if distinct:
        src = src.distinct()
    items = F.array_sort(F.collect_list("_s"))
    joined = F.array_join(items, sep)
    if empty_as_null:
        joined = F.when(F.size(items) > 0, joined)
    return src.groupBy(*keys).agg(joined.alias(col))


def pivot_periods(df: DataFrame, keys: Sequence[str], period_col: str,
                  periods: Sequence[tuple[object, str]], measure: str,
                  fill=0) -> DataFrame:
    """One column per listed period holding the sum of ``measure``; missing or
    all-NULL periods are filled. ``periods`` pairs a period value with its column
    name; listing the values spares Spark a pass to discover them."""
    values = [v for v, _ in periods]
    wide = df.groupBy(*keys).pivot(period_col, values).agg(F.sum(measure))
    cols = [F.coalesce(F.col(f"`{v}`"), F.lit(fill)).alias(name) for v, name in periods]
    return wide.select(*keys, *cols)


def pivot_measures(df: DataFrame, keys: Sequence[str], period_col: str,
                   periods: Sequence[tuple[object, str]], measures: Sequence[str]) -> DataFrame:
    """Several measures per listed period, named '<period name>_<measure>'."""
    values = [v for v, _ in periods]
    wide = df.groupBy(*keys).pivot(period_col, values).agg(*[F.sum(m).alias(m) for m in measures])
    cols = [F.col(f"`{v}_{m}`").alias(f"{name}_{m}") for v, name in periods for m in measures]
    return wide.select(*keys, *cols)


def carry_current(df: DataFrame, keys: Sequence[str], flag: str, cols: Sequence[str],
                  prefix: str = "cur_") -> DataFrame:
    """Copy each key's value from its current-period row (where ``flag`` holds)
    onto all its rows as ``<prefix><col>``; NULL when the key has no such row."""
    w = Window.partitionBy(*keys)
    return df.withColumns({f"{prefix}{c}": F.max(F.when(F.col(flag), F.col(c))).over(w) for c in cols})


def unpivot_measures(df: DataFrame, ids: Sequence[str], labels: Sequence[tuple[str, str]],
                     label_col: str, value_col: str) -> DataFrame:
    """Measure columns to (label, value) rows, dropping NULL values."""
    long = df.unpivot(list(ids), [c for c, _ in labels], label_col, value_col)
    mapping = F.create_map(*[x for c, lbl in labels for x in (F.lit(c), F.lit(lbl))])
    return long.withColumn(label_col, mapping[F.col(label_col)]).where(F.col(value_col).isNotNull())


def previous_period(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str,
                    n: int = 1, default=None, alias: str | None = None) -> DataFrame:
    """Value ``n`` rows earlier within the key, by ``order`` (rows, not periods:
    a missing period is skipped over)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(alias or f"prev_{col}", F.lag(col, n, default).over(w))


def previous_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str,
                      alias: str | None = None) -> DataFrame:
    """Nearest earlier non-NULL value within the key."""
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn(alias or f"last_{col}", F.last(col, ignorenulls=True).over(w))


def union_grains(frames: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """UNION ALL by column name with a tag per input; missing columns become NULL."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def weekly_sample(df: DataFrame, date_col: str, newest: Column, flag_col: str = "latest") -> DataFrame:
    """Keep Fridays and the newest day; flag the newest day 'Y', others 'N'."""
    d = F.col(date_col)
    return (df.where((F.dayofweek(d) == 6) | (d == newest))
            .withColumn(flag_col, F.when(d == newest, F.lit("Y")).otherwise(F.lit("N"))))


def conditional_sum(cond: Column, value: Column, empty=None) -> Column:
    """Sum of ``value`` where ``cond`` holds; ``empty`` when no row qualifies."""
    s = F.sum(F.when(cond, value))
    return s if empty is None else F.coalesce(s, F.lit(empty))


def conditional_count(cond: Column, empty_as_null: bool = False) -> Column:
    """Number of rows where ``cond`` holds (NULL instead of 0 if requested)."""
    return F.sum(F.when(cond, F.lit(1))) if empty_as_null else F.count(F.when(cond, F.lit(1)))


def exact_ratio(num: Column, den: Column, width: int = 26, scale: int = 2) -> Column:
    """Decimal quotient kept to at least 10 decimal places (NULL for a zero
    divisor), so a later ``round`` rounds once, not on top of Spark's default
    six-place division result."""
    t = f"decimal({width},{scale})"
    return F.try_divide(num.cast(t), den.cast(t))


def distinct_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.select(*cols).distinct()
