"""The wide table: candidate spine, fact totals, joins and cost per vote.

Facts are aggregated per (year, candidate) before they are joined, so a
candidate with many rows (the skewed presidential vote rows, a large
supplier) is collapsed by the partial aggregation on the map side and the
joins see one row per key on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaign_lake import spec
from campaign_lake.functions import (col, count_total, exact_sum, money, ratio, read_exact,
                                     read_int)


class MissingSpine(ValueError):
    """The candidate dimension is absent; the wide table cannot be built."""


def project_dimension(df: DataFrame, cols: Sequence[str] = spec.SPINE_COLUMNS,
                      by: Sequence[str] = (spec.YEAR,)) -> DataFrame:
    """Keep the year and the spine columns; all are required."""
    missing = [c for c in (*by, *cols) if c not in df.columns]
    if missing:
        raise MissingSpine(f"candidate register lacks columns {missing}")
    return df.select(*[col(c) for c in (*by, *cols)])


def dedup_dimension(df: DataFrame, key: str = spec.KEY, by: Sequence[str] = (spec.YEAR,),
                    copies: str | None = None) -> DataFrame:
    """One row per (year, key); all NULL keys of a year form one row.

    The survivor is the smallest row by the remaining columns in order,
    compared as text with NULL first, so the result does not depend on row
    order or partitioning.  `copies`, if named, counts the rows of each key.
    """
    rest = [c for c in df.columns if c not in (*by, key)]
    aggs = [F.min(F.struct(*[col(c) for c in rest])).alias("_s")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    out = df.groupBy(*[col(c) for c in (*by, key)]).agg(*aggs)
    return out.select(*[col(c) for c in (*by, key)], *[F.col("_s")[c].alias(c) for c in rest],
                      *([col(copies)] if copies else []))


def first_round(df: DataFrame, column: str = spec.ROUND, value: int = 1) -> DataFrame:
    """Keep rows whose round, read as a whole number, equals `value`.

    '1' and '01' match; '1.0', words and NULL do not.  Without the column
    the rows pass unchanged.
    """
    if column not in df.columns:
        return df
    return df.filter(read_int(column) == value)


def metric_columns(df: DataFrame, prefix: str) -> list[str]:
    """Columns with the prefix, in schema order."""
    return [c for c in df.columns if c.startswith(prefix)]


def sum_by_prefix(df: DataFrame, prefix: str, keys: Sequence[str] = spec.KEY_COLUMNS,
                  by: Sequence[str] = (spec.YEAR,)) -> DataFrame | None:
    """Exact totals of every metric column with the prefix, per (year, key).

    The key is the first of `keys` present.  Money (double) columns are added
    as exact decimals; count columns are text read as exact decimals, with
    unreadable text skipped.  For each metric `c` the result has `total_c`
    (NULL when nothing was added up or the sum overflowed) and `n_total_c`,
    the number of values added.  Returns None without metric columns.
    """
    metrics = metric_columns(df, prefix)
    key = next((k for k in keys if k in df.columns), None)
    if not metrics or key is None:
        return None
    aggs = []
    types = dict(df.dtypes)
    for c in metrics:
        is_text = types[c] == "string"
        v = read_exact(c) if is_text else col(c)
        aggs.append((F.try_sum(v) if is_text else exact_sum(v)).alias(f"total_{c}"))
        aggs.append(F.count(v).alias(f"n_total_{c}"))
    return df.groupBy(*[col(c) for c in (*by, key)]).agg(*aggs)


def join_spine(spine: DataFrame, facts: Sequence[DataFrame | None], key: str = spec.KEY,
               by: Sequence[str] = (spec.YEAR,)) -> DataFrame:
    """Left-join each present fact's totals to the spine on (year, key).

    Absent facts (None) are left out with their columns.  A NULL key matches
    nothing, and fact keys missing from the spine vanish.  Facts keyed by
    another column, such as a name, are joined on that column, and only where
    a single spine row of the year holds the value and has a key.
    """
    seen = set(spine.columns)
    out = spine
    for f in facts:
        if f is None:
            continue
        fk = [c for c in f.columns if c not in by][0]
        if fk != key:
            holders = spine.groupBy(*by, fk).agg(F.count(F.lit(1)).alias("_holders"), F.count(key).alias("_keys"))
            f = f.join(holders.filter("_holders = 1 AND _keys = 1"), [*by, fk], "left_semi")
        clash = seen & (set(f.columns) - {*by, fk})
        if clash:
            raise ValueError(f"fact totals collide with existing columns: {sorted(clash)}")
        seen |= set(f.columns)
        out = out.join(f, on=[*by, fk], how="left")
    return out.select(*spine.columns, *(c for c in out.columns if c not in spine.columns))


def join_by_name(spine: DataFrame, totals: DataFrame, name: str = spec.NAME,
                 key: str = spec.KEY, by: Sequence[str] = (spec.YEAR,), carry: Sequence[str] = ()) -> DataFrame:
    """Attach totals keyed by name (no candidate key) to the spine.

    A name matches only when exactly one spine row of the year holds it, so
    namesakes get nothing and no total is counted twice; NULL names never
    match.  Spine rows keep their order-free identity (year, key, name) and
    the columns in `carry`, and gain the totals' other columns (NULL where unmatched).
    """
    unique = (spine.filter(col(name).isNotNull())
              .groupBy(*[col(b) for b in by], col(name))
              .agg(F.count(F.lit(1)).alias("_holders"), F.min(col(key)).alias(key),
                   *[F.min(col(c)).alias(c) for c in carry])
              .filter((F.col("_holders") == 1) & col(key).isNotNull())
              .drop("_holders"))
    return unique.join(totals, on=[*by, name], how="left")


def fill_totals(df: DataFrame, money_prefix: str = "total_" + spec.MONEY_PREFIX,
                count_prefix: str = "total_" + spec.COUNT_PREFIX) -> DataFrame:
    """After the joins: money totals to decimal(15,2), count totals to long.

    NULL (no matching rows) becomes 0; a money total whose rounded value
    reaches 10^13 (or that overflowed) is NULL.  The helper count columns
    are dropped.
    """
    out = []
    for c in df.columns:
        if c.startswith("n_total_"):
            continue
        if c.startswith(money_prefix):
            n = F.coalesce(col("n_" + c), F.lit(0))
            out.append(money(col(c), present=n, fill=True).alias(c))
        elif c.startswith(count_prefix):
            out.append(count_total(col(c), fill=True).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def cost_per_vote(df: DataFrame, expense: str = "total_vr_despesa_contratada",
                  votes: str = "total_qt_votos_nominais", zero_as_one: bool = False,
                  name: str = spec.COST_PER_VOTE) -> DataFrame:
    """Add the cost per vote: expense total / vote total, half-up to cents.

    Zero votes give NULL (or divide by one with `zero_as_one`); a result of
    10^8 or more is NULL.  A table that lacks either total stays as it is.
    """
    if not {expense, votes} <= set(df.columns):
        return df
    v = col(votes)
    if zero_as_one:
        v = F.when(v == 0, F.lit(1)).otherwise(v)
    return df.withColumn(name, ratio(col(expense), v))


def wide_table(spine: DataFrame, facts: Sequence[tuple[DataFrame | None, str]],
               key: str = spec.KEY, by: Sequence[str] = (spec.YEAR,),
               zero_as_one: bool = False) -> DataFrame:
    """Spine + fact totals + cost per vote, in that column order.

    `spine` is the cleaned candidate register; `facts` pairs each cleaned
    fact table (or None when absent) with the prefix of its metrics.  Vote
    facts count round 1 only.
    """
    dim = dedup_dimension(project_dimension(spine, by=by), key=key, by=by)
    totals = []
    for f, prefix in facts:
        if f is None:
            totals.append(None)
            continue
        if prefix == spec.COUNT_PREFIX:
            f = first_round(f)
        totals.append(sum_by_prefix(f, prefix, by=by))
    wide = fill_totals(join_spine(dim, totals, key=key, by=by))
    return cost_per_vote(wide, zero_as_one=zero_as_one)


def cheapest_votes(gold: DataFrame, k: int = 10, ratio_col: str = spec.COST_PER_VOTE,
                   key: str = spec.KEY) -> DataFrame:
    """The k lowest costs per vote (NULL last, ties by key as text), ranked 1..k.

    Planned as a single top-k (TakeOrderedAndProject): each task keeps its k
    best rows and only those reach the final merge.
    """
    top = gold.orderBy(F.asc_nulls_last(ratio_col), F.asc_nulls_last(key)).limit(k)
    w = Window.orderBy(F.asc_nulls_last(ratio_col), F.asc_nulls_last(key))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def cheapest_stored_votes(gold: DataFrame, k: int = 10, ratio_col: str = spec.COST_PER_VOTE,
                          key: str = spec.KEY) -> DataFrame:
    """`cheapest_votes` of a table stored in files sorted by cost, reading little more than their heads.

    Any k costs bound the k lowest from above.  The first ones of a file are its
    lowest and so give a close bound; as a filter on the scan, it rules out
    whole files and the pages behind their heads by their statistics.  The
    result is the same for any order of the files.
    """
    costs = gold.select(ratio_col).filter(F.col(ratio_col).isNotNull()).limit(k).collect()
    if len(costs) == k:
        gold = gold.filter(F.col(ratio_col) <= F.lit(max(c[0] for c in costs)))
    return cheapest_votes(gold, k, ratio_col, key)
