"""Data-quality checks. Each returns its violations as a DataFrame; empty means pass.

The checks are plain aggregations, filters and anti-joins, so they run at the
size of the table with map-side partial aggregation and never pull a group into
one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from candlelake.functions.time import ntz_literal
from candlelake.operators.ranges import with_neighbour


def _cols(columns) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _count_by(df: DataFrame, columns, name: str) -> DataFrame:
    return df.groupBy(*_cols(columns)).agg(F.count(F.lit(1)).alias(name))


def check_not_null(df: DataFrame, column: str, select=None) -> DataFrame:
    """Rows whose ``column`` is NULL (one row per offending row)."""
    return df.where(F.col(column).isNull()).select(*(_cols(select) if select else df.columns))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their row count."""
    return (
        _count_by(df.where(F.col(column).isNotNull()), column, "n_records")
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact comparison), with their row count."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
    return _count_by(bad.select(F.col(column).alias("value")), "value", "n_records")


def check_forbidden_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct values that are in the deny list, with their row count; NULL never matches."""
    bad = df.where(F.col(column).isin(values))
    return _count_by(bad.select(F.col(column).alias("value")), "value", "n_records")


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations held by more than one row; NULLs group together as one value."""
    return _count_by(df, columns, "n_records").where(F.col("n_records") > 1)


def check_expression(df: DataFrame, expression: str | Column, select=None, column_name: str | None = None) -> DataFrame:
    """Rows where the predicate is false; NULL passes.

    With ``column_name`` the expression is a suffix applied to that column,
    e.g. ``check_expression(df, '>= 0', column_name='volume')``.
    """
    if column_name is not None:
        expression = f"`{column_name}` {expression}"
    predicate = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~predicate).select(*(_cols(select) if select else df.columns))


def check_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True,
                select=None) -> DataFrame:
    """Rows whose value lies outside the optional bounds; NULL passes."""
    c = F.col(column)
    conditions = []
    if min_value is not None:
        conditions.append(c < F.lit(min_value) if inclusive else c <= F.lit(min_value))
    if max_value is not None:
        conditions.append(c > F.lit(max_value) if inclusive else c >= F.lit(max_value))
    if not conditions:
        return df.limit(0).select(*(_cols(select) if select else df.columns))
    outside = reduce(lambda a, b: a | b, conditions)
    return df.where(outside).select(*(_cols(select) if select else df.columns))


def check_at_least_one(df: DataFrame, column: str, group_by=None) -> DataFrame:
    """Groups with no non-NULL value in ``column``; ungrouped, an empty table fails too."""
    if not group_by:
        agg = df.agg(F.count(column).alias("n_values"), F.count(F.lit(1)).alias("n_rows"))
        return agg.where(F.col("n_values") == 0).select("n_rows")
    agg = df.groupBy(*_cols(group_by)).agg(
        F.count(column).alias("_n_values"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.where(F.col("_n_values") == 0).select(*_cols(group_by), "n_rows")


def check_not_constant(df: DataFrame, column: str, group_by=None) -> DataFrame:
    """Groups holding exactly one distinct non-NULL value (all NULL passes).

    One distinct value is the same as min == max over the non-NULL values, which
    aggregates partially on each task instead of needing a distinct pass.
    """
    keys = _cols(group_by) if group_by else []
    agg = (df.groupBy(*keys) if keys else df).agg(
        F.min(column).alias("_lo"), F.max(column).alias("_hi"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.where(F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi"))).select(
        *keys, F.col("_lo").alias(column), "n_rows"
    )


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True, select=None) -> DataFrame:
    """Rows whose text is '' (after trimming spaces by default); NULL passes."""
    value = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(value == "").select(*(_cols(select) if select else df.columns))


def check_not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                              group_by=None) -> DataFrame:
    """Groups whose share of non-NULL values is outside [at_least, at_most] (bounds pass)."""
    keys = _cols(group_by) if group_by else []
    agg = (df.groupBy(*keys) if keys else df).agg(
        F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double")).alias("proportion")
    )
    return agg.where((F.col("proportion") < at_least) | (F.col("proportion") > at_most))


def check_equality(a: DataFrame, b: DataFrame, compare_columns=None, exclude_columns=None,
                   precision: int | None = None) -> DataFrame:
    """Distinct rows found in only one side, tagged 'a_minus_b' or 'b_minus_a'.

    Comparison is NULL-safe. Without ``compare_columns`` both sides must have
    the same columns. ``precision`` rounds numeric columns first (0 or None: no rounding).
    """
    if compare_columns is None:
        if sorted(c.lower() for c in a.columns) != sorted(c.lower() for c in b.columns):
            raise ValueError("tables have different columns; pass compare_columns")
        compare_columns = list(a.columns)
    excluded = {c.lower() for c in (exclude_columns or [])}
    columns = [c for c in compare_columns if c.lower() not in excluded]

    def shaped(df: DataFrame) -> DataFrame:
        out = []
        for c in columns:
            dtype = df.schema[c].dataType.typeName()
            if precision and dtype in ("double", "float", "decimal"):
                out.append(F.round(F.col(c), precision).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    left, right = shaped(a), shaped(b)
    return left.subtract(right).select(F.lit("a_minus_b").alias("which_diff"), *columns).unionByName(
        right.subtract(left).select(F.lit("b_minus_a").alias("which_diff"), *columns)
    )


def equality_failures(diff: DataFrame, a: DataFrame, b: DataFrame) -> int:
    """Failure count of an equality check: differing rows plus the row-count gap."""
    return diff.count() + abs(a.count() - b.count())


def _group_counts(a: DataFrame, b: DataFrame, group_by) -> DataFrame:
    keys = _cols(group_by) if group_by else []
    if not keys:
        ca = a.agg(F.count(F.lit(1)).alias("count_a")).withColumn("_g", F.lit(1))
        cb = b.agg(F.count(F.lit(1)).alias("count_b")).withColumn("_g", F.lit(1))
        return ca.join(cb, "_g", "full").drop("_g")
    ca = a.groupBy(*keys).agg(F.count(F.lit(1)).alias("count_a"))
    cb = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("count_b"))
    cb = cb.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "count_b")
    cond = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys])
    joined = ca.join(cb, cond, "full")
    return joined.select(*[F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) for k in keys], "count_a", "count_b")


def check_equal_rowcount(a: DataFrame, b: DataFrame, group_by=None, strict: bool = False) -> DataFrame:
    """Groups whose row counts differ, with ``difference`` = |count_a - count_b|.

    By default a group present on one side only scores 0 and passes; with
    ``strict`` the missing side counts as 0 rows.
    """
    return unequal_counts(_group_counts(a, b, group_by), strict)


def unequal_counts(counts: DataFrame, strict: bool = False) -> DataFrame:
    """Rows of ready ``count_a`` and ``count_b`` that differ; ``strict`` takes a missing count as 0."""
    if strict:
        counts = counts.withColumn("count_a", F.coalesce("count_a", F.lit(0).cast("bigint"))).withColumn(
            "count_b", F.coalesce("count_b", F.lit(0).cast("bigint"))
        )
    diff = F.abs(F.col("count_a") - F.col("count_b"))
    return counts.withColumn("difference", diff).where(F.col("difference") > 0)


def check_fewer_rows(a: DataFrame, b: DataFrame, group_by=None) -> DataFrame:
    """Groups where ``a`` is not strictly smaller than ``b``; failures = excess, or 1 when equal.

    A group present on one side only scores 0 and passes.
    """
    return counts_not_fewer(_group_counts(a, b, group_by))


def counts_not_fewer(counts: DataFrame) -> DataFrame:
    """Rows of ready ``count_a`` and ``count_b`` where the first is not the smaller; a missing count passes."""
    failures = F.when(F.col("count_a") > F.col("count_b"), F.col("count_a") - F.col("count_b")).when(
        F.col("count_a") == F.col("count_b"), F.lit(1).cast("bigint")
    )
    return counts.withColumn("failures", failures).where(F.col("failures") > 0)


def check_cardinality(a: DataFrame, b: DataFrame, column: str, to_column: str | None = None) -> DataFrame:
    """(value, count) pairs present in one column's distribution but not the other's."""
    to_column = to_column or column
    return unequal_cardinality(_group_counts(a, b.select(F.col(to_column).alias(column)), column), column)


def unequal_cardinality(counts: DataFrame, column: str) -> DataFrame:
    """The (value, count) pairs of ready ``count_a`` and ``count_b`` that only one side has."""
    sides = [F.struct(F.lit(side).alias("side"), F.col(n).alias("n")) for side, n in (("a_minus_b", "count_a"), ("b_minus_a", "count_b"))]
    differing = counts.where(~F.col("count_a").eqNullSafe(F.col("count_b"))).select(column, F.inline(F.array(*sides)))
    return differing.where("n is not null").select("side", column, "n")


def check_relationships(child: DataFrame, parent: DataFrame, column, field=None,
                        from_condition: str | None = None, to_condition: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (one row per orphan child row).

    ``column`` / ``field`` name the child and parent key columns (a name or a
    list of names for a composite key); each side may be filtered first.
    """
    child_keys = _cols(column)
    parent_keys = _cols(field) if field is not None else child_keys
    c = child.where(from_condition) if from_condition else child
    p = parent.where(to_condition) if to_condition else parent
    aliases = [f"_parent_key_{i}" for i in range(len(parent_keys))]
    parents = p.select(*[F.col(k).alias(a) for k, a in zip(parent_keys, aliases)]).distinct()
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in child_keys])
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(a) for k, a in zip(child_keys, aliases)])
    return c.where(present).join(parents, cond, "left_anti")


def check_recency(df: DataFrame, field: str, datepart: str, interval: int, as_of, group_by=None,
                  ignore_time_component: bool = False) -> DataFrame:
    """Groups whose newest ``field`` is older than ``as_of`` minus the interval.

    ``as_of`` is a timestamp literal or Column (the clock is an argument, so a
    rerun gives the same answer). An empty table passes; NULLs are ignored.
    """
    keys = _cols(group_by) if group_by else []
    newest = (df.groupBy(*keys) if keys else df).agg(F.max(field).alias("most_recent"))
    as_of_col = as_of if isinstance(as_of, Column) else ntz_literal(as_of)
    threshold = F.timestamp_add(datepart.upper(), F.lit(-int(interval)), as_of_col)
    recent = F.col("most_recent")
    if ignore_time_component:
        recent, threshold = F.to_date(recent), F.to_date(threshold)
    return newest.where(F.col("most_recent").isNotNull() & (recent < threshold))


def check_sequential(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                     group_by=None) -> DataFrame:
    """Rows whose value is not the previous value plus ``interval`` (in ``datepart`` units for times).

    Ordered by ``column`` within each group; the first row passes and a
    repeated value fails. Adds ``previous_value``. Without groups, ranges of the
    column are checked side by side.
    """
    if group_by:
        w = Window.partitionBy(*_cols(group_by)).orderBy(F.col(column))
        with_prev = df.withColumn("previous_value", F.lag(F.col(column)).over(w))
    else:
        with_prev = with_neighbour(df, [F.col(column)], F.col(column), "previous_value")
        with_prev = with_prev.withColumn("previous_value", F.col("previous_value.value"))
    if datepart:
        expected = F.timestamp_add(datepart.upper(), F.lit(int(interval)), F.col("previous_value"))
    else:
        expected = F.col("previous_value") + F.lit(interval)
    return with_prev.where(F.col("previous_value").isNotNull() & ~F.col(column).eqNullSafe(expected))


def check_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by=None, gaps: str = "allowed",
                           zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges that overlap, touch or leave gaps against their next range, per partition.

    Ordered by (lower, upper), a row must satisfy lower < upper (<= when zero
    length is allowed) and, unless it is last, upper compared with the next
    lower by gaps: 'allowed' (<=), 'not_allowed' (=) or 'required' (<).
    NULL bounds fail. Adds ``lower_bound`` and ``upper_bound``. Without partitions,
    ranges of the order are checked side by side.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    order = [F.col(lower), F.col(upper)]
    if partition_by:
        following = F.lead(F.struct(F.col(lower).alias("value"))).over(Window.partitionBy(*_cols(partition_by)).orderBy(*order))
        win = df.withColumn("_next", following)
    else:
        win = with_neighbour(df, order, F.col(lower), "_next", following=True)
    win = win.withColumns({
        "lower_bound": F.col(lower), "upper_bound": F.col(upper), "_next_lower": F.col("_next.value"), "_is_last": F.col("_next").isNull(),
    }).drop("_next")
    lb, ub, nxt = F.col("lower_bound"), F.col("upper_bound"), F.col("_next_lower")
    ordered_ok = (lb <= ub) if zero_length_range_allowed else (lb < ub)
    next_ok = {"allowed": ub <= nxt, "not_allowed": ub == nxt, "required": ub < nxt}[gaps]
    ok = F.coalesce(ordered_ok, F.lit(False)) & (F.col("_is_last") | F.coalesce(next_ok, F.lit(False)))
    return win.where(~ok).drop("_next_lower", "_is_last")
