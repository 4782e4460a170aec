"""Small table operations the reports and checks are built from.

Key counts, sorted pages, several tables under one name, keyed lookups,
merging two partial rows and turning measure columns into rows. Each is a
plain DataFrame expression, so it stays inside Catalyst's plan: filters reach
the scan, a sorted page becomes a distributed top-k, and a lookup by many keys
is a semi join rather than a list shipped to every task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from emporia.session import checkpoint_root


def key_counts(df: DataFrame, keys: str | list[str], min_count: int = 1,
               distinct_of: str | None = None) -> DataFrame:
    """Rows per key (or distinct ``distinct_of`` values per key), keeping keys seen at least ``min_count`` times.

    With ``min_count=2`` this finds repeated dimension keys or orders with
    several lines. The count combines on the map side before the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    n = F.count_distinct(distinct_of) if distinct_of else F.count(F.lit(1))
    return df.groupBy(*keys).agg(n.alias("n")).filter(F.col("n") >= min_count)


def sort_page(df: DataFrame, by: str | list[str], start: int = 0, size: int = 10,
              columns: list[str] | None = None, descending: bool = True, after: Row | None = None) -> DataFrame:
    """One page of rows sorted by ``by``: skip ``start`` rows, take ``size``, keep ``columns``.

    Sorting with an offset and a limit is planned as a distributed top-k
    (each task keeps its best ``start + size`` rows), never a full sort.
    Ties are broken by the remaining columns in order, so pages do not
    overlap or skip rows between calls.

    A page far down is cheaper with ``after``, the whole last row of the page
    before it, in place of ``start``: then each task keeps ``size`` rows.
    Exact repeats of that row count as read.
    """
    by = [by] if isinstance(by, str) else list(by)
    if after is not None:
        df = df.filter(_comes_after(after, by, [c for c in df.columns if c not in by], descending))
    first = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in by]
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in by]
    page = df.orderBy(*first, *rest).offset(start).limit(size)
    return page.select(*columns) if columns else page


def _comes_after(last: Row, by: list[str], rest: list[str], descending: bool) -> Column:
    """Whether a row follows ``last`` in the order of ``sort_page``, where nulls come last in every column."""
    later = F.lit(False)
    for c in reversed([*by, *rest]):
        value, column = F.lit(last[c]), F.col(c)
        beyond = column < value if descending and c in by else column > value
        first_differs = F.lit(False) if last[c] is None else F.coalesce(beyond, F.lit(True))
        later = first_differs | (column.eqNullSafe(value) & later)
    return later


def rank_all(df: DataFrame, order: list[Column], name: str = "rank", ranges: int | None = None) -> DataFrame:
    """Number rows 1..n over the whole table in ``order``, which must be a total order.

    A window without a partition key would put every row into one task.
    Instead rows are range-partitioned on ``order`` into ``ranges`` parts
    (default: the session's shuffle partitions), numbered within each part,
    and shifted by the row counts of the earlier parts, a table of one row
    per part. The numbered parts are written to the checkpoint folder first:
    range bounds are sampled, so computing them twice could give other parts.
    """
    checkpoint_root(df.sparkSession)
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = df.repartitionByRange(n, *order).withColumn("_rp", F.spark_partition_id())
    numbered = parts.withColumn("_rn", F.row_number().over(Window.partitionBy("_rp").orderBy(*order))).checkpoint()
    before = Window.orderBy("_rp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("_rp").agg(F.count(F.lit(1)).alias("_n")).select(
        "_rp", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return numbered.join(offsets, "_rp").withColumn(name, (F.col("_off") + F.col("_rn")).cast("int")).drop(
        "_rp", "_rn", "_off")


def union_view(name: str, tables: list[DataFrame], where: Column | None = None) -> DataFrame:
    """Several tables under one temporary view name, optionally filtered.

    Columns are matched by name; a column missing from a table is null there.
    Calling it again with other tables re-points the name.
    """
    if not tables:
        raise ValueError("union_view needs at least one table")
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    if where is not None:
        u = u.filter(where)
    u.createOrReplaceTempView(name)
    return u


def key_lookup(dim: DataFrame, keys: DataFrame | None = None, **equal: object) -> DataFrame:
    """Rows of ``dim`` matching every ``column=value`` (a list or tuple means any of its values).

    For many keys pass them as the ``keys`` DataFrame instead: the rows of
    ``dim`` whose values of ``keys``' columns appear in it, as a left semi
    join, so the key list is shuffled or broadcast by size like any join.
    """
    out = dim
    for col, value in equal.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            out = out.filter(F.col(col).isin(*value))
        elif value is None:
            out = out.filter(F.col(col).isNull())
        else:
            out = out.filter(F.col(col) == F.lit(value))
    if keys is not None:
        out = out.join(keys.dropDuplicates(), keys.columns, "left_semi")
    return out


def lookup_join(facts: DataFrame, dim: DataFrame, on: str | list[str], columns: list[str],
                dim_key: str | list[str] | None = None) -> DataFrame:
    """Facts with ``columns`` of their dimension row; a fact without one keeps nulls there.

    ``dim_key`` names the dimension's key columns when they differ from the
    facts' ``on`` columns. Dimension keys are taken once each, so a repeated
    key in ``dim`` can never multiply facts. A left join lets adaptive
    execution broadcast the dimension when its measured size is small and
    shuffle it otherwise.
    """
    on = [on] if isinstance(on, str) else list(on)
    dk = on if dim_key is None else ([dim_key] if isinstance(dim_key, str) else list(dim_key))
    d = dim.select(*[F.col(k).alias(f) for k, f in zip(dk, on)], *columns).dropDuplicates(on)
    return facts.join(d, on, "left")


def merge_non_null(left: DataFrame, right: DataFrame, key: str | list[str], columns: list[str]) -> DataFrame:
    """Per key, each of ``columns`` from ``left`` where it is not null, else from ``right``.

    Keys present on one side only keep that side's values.
    """
    keys = [key] if isinstance(key, str) else list(key)
    l = left.select(*keys, *[F.col(c).alias(f"_l_{c}") for c in columns])
    r = right.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in columns])
    j = l.join(r, keys, "full_outer")
    return j.select(*keys, *[F.coalesce(f"_l_{c}", f"_r_{c}").alias(c) for c in columns])


def measures_to_rows(df: DataFrame, measures: dict[str, str], keep: list[str],
                     label: str = "source", value: str = "ct") -> DataFrame:
    """One row per input row and measure: ``keep`` columns, the measure's label and its value.

    ``measures`` maps a label to its column, in output order. Zero values are
    kept, so every input row gives ``len(measures)`` rows.
    """
    args = ", ".join(f"'{lab}', `{col}`" for lab, col in measures.items())
    return df.select(*keep, F.expr(f"stack({len(measures)}, {args}) as (`{label}`, `{value}`)"))
