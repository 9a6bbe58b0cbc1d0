"""Data-quality rules: the pre-write load gate and the silver audit.

Rules over one table share one aggregation, so a report costs one scan no
matter how many columns it checks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.functions import col, quote, sql_text

REPORT_COLUMNS = ("rule", "column_name", "violations", "total", "passed")


class GateError(ValueError):
    """A load failed the volume or key-NULL gate and was not written."""


def key_column(columns: Sequence[str], keys: Iterable[str] = spec.KEY_COLUMNS) -> str | None:
    """The first identifying column present, or None."""
    return next((k for k in keys if k in columns), None)


def gate_report(df: DataFrame, by: Sequence[str] = (spec.YEAR,),
                keys: Iterable[str] = spec.KEY_COLUMNS,
                max_share: float = spec.MAX_KEY_NULL_SHARE) -> DataFrame:
    """Volume and key-NULL share per group (normally per election year).

    passed = at least one row and a NULL share of the first identifying
    column of at most `max_share` (exactly `max_share` passes).  Without any
    identifying column only the volume counts.
    """
    key = key_column(df.columns, keys)
    nulls = f"count_if({quote(key)} IS NULL)" if key else "CAST(0 AS BIGINT)"
    rep = df.groupBy(*[col(b) for b in by]).agg(
        F.expr("count(1)").alias("total"), F.expr(nulls).alias("key_nulls"))
    key_text = sql_text(key) if key else "NULL"
    return rep.selectExpr(
        *[quote(b) for b in by],
        f"CAST({key_text} AS STRING) AS key_column",
        "total",
        "key_nulls",
        "try_divide(key_nulls, total) AS null_share",
        f"total > 0 AND try_divide(key_nulls, total) <= {float(max_share)!r}D AS passed",
    )


def check_volume(df: DataFrame) -> DataFrame:
    """Report row: fails when the table has no rows."""
    return df.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit("volume").alias("rule"), F.lit(None).cast("string").alias("column_name"),
        F.when(F.col("total") == 0, 1).otherwise(0).cast("long").alias("violations"),
        "total", (F.col("total") > 0).alias("passed"))


def check_key_nulls(df: DataFrame, keys: Iterable[str] = spec.KEY_COLUMNS,
                    max_share: float = spec.MAX_KEY_NULL_SHARE) -> DataFrame:
    """Report row for the first identifying column: NULL share at most `max_share`.

    With no identifying column the rule passes (nothing can be joined, which
    is a warning, not an error).
    """
    key = key_column(df.columns, keys)
    nulls = F.count_if(col(key).isNull()) if key else F.lit(0).cast("long")
    return df.agg(F.count(F.lit(1)).alias("total"), nulls.alias("violations")).select(
        F.lit("key_nulls").alias("rule"), F.lit(key).cast("string").alias("column_name"),
        "violations", "total",
        F.coalesce(F.try_divide(F.col("violations"), F.col("total")) <= F.lit(max_share),
                   F.lit(True)).alias("passed"))


def check_non_negative(df: DataFrame, prefix: str = spec.MONEY_PREFIX) -> DataFrame:
    """One report row per money column: values below zero (NULL is fine)."""
    return _report(df, [("non_negative", c) for c in df.columns if c.startswith(prefix)])


def check_not_null(df: DataFrame, cols: Iterable[str] = (spec.NAME,)) -> DataFrame:
    """One report row per listed column that exists: zero tolerance for NULL."""
    return _report(df, [("not_null", c) for c in cols if c in df.columns])


def audit(df: DataFrame, prefix: str = spec.MONEY_PREFIX,
          not_null: Iterable[str] = (spec.NAME,)) -> DataFrame:
    """All audit rules of one table in one scan.

    Rule 'non_negative' for every money column and rule 'not_null' for each
    listed column that exists.  An empty table yields rows with zeros that
    pass.
    """
    return _report(df, _audit_rules(df, prefix, not_null))


def audit_loads(df: DataFrame, by: Sequence[str] = (spec.YEAR,), prefix: str = spec.MONEY_PREFIX,
                not_null: Iterable[str] = (spec.NAME,), max_share: float = spec.MAX_KEY_NULL_SHARE) -> DataFrame:
    """The audit of the loads that pass the load gate, with gate and rules counted in one scan.

    Same rows as `audit` of those loads alone.  Each task counts its rows per
    load, so one small row per load and task is all that is shuffled.
    """
    rules = _audit_rules(df, prefix, not_null)
    if not rules:
        return _report(df, rules)
    passing = _passing_loads(df, by, rules, max_share)
    return _report_rows(passing.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                      for c in ("total", *_counters(rules))]), rules)


def audit_groups(df: DataFrame, by: Sequence[str] = (spec.YEAR,), prefix: str = spec.MONEY_PREFIX,
                 not_null: Iterable[str] = (spec.NAME,), max_share: float = spec.MAX_KEY_NULL_SHARE) -> DataFrame:
    """The audit of each load that passes the load gate by itself, in one scan.

    Per load: rows, rules checked and the names of the failed ones.
    """
    rules = _audit_rules(df, prefix, not_null)
    failures = F.array(*[F.when(F.col(c) > 0, " ".join(r)) for c, r in zip(_counters(rules), rules)]).cast("array<string>")
    return _passing_loads(df, by, rules, max_share).select(
        *[col(b) for b in by], F.col("total").alias("rows"), F.lit(len(rules)).cast("long").alias("checked"),
        F.array_compact(failures).alias("failures"))


def _counters(rules: list[tuple[str, str]]) -> list[str]:
    return [f"v{i}" for i in range(len(rules))]


def _violations(rules: list[tuple[str, str]]) -> list[Column]:
    return [F.count_if(_violated(*r)).alias(c) for c, r in zip(_counters(rules), rules)]


def _passing_loads(df: DataFrame, by: Sequence[str], rules: list[tuple[str, str]], max_share: float) -> DataFrame:
    """Row and violation counts of each load that the gate lets through; rows of no load (a NULL in `by`) don't count."""
    key = key_column(df.columns)
    nulls = F.count_if(col(key).isNull()) if key else F.lit(0)
    loads = df.dropna(subset=list(by)).groupBy(*[col(b) for b in by]).agg(
        F.count(F.lit(1)).alias("total"), nulls.alias("key_nulls"), *_violations(rules))
    return loads.filter(F.try_divide("key_nulls", "total") <= F.lit(float(max_share)))


def _audit_rules(df: DataFrame, prefix: str, not_null: Iterable[str]) -> list[tuple[str, str]]:
    rules = [("non_negative", c) for c in df.columns if c.startswith(prefix)]
    return rules + [("not_null", c) for c in not_null if c in df.columns]


def _violated(rule: str, c: str) -> Column:
    return col(c) < 0 if rule == "non_negative" else col(c).isNull()


def _report(df: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    spark = df.sparkSession
    schema = "rule string, column_name string, violations bigint, total bigint, passed boolean"
    if not rules:
        return spark.createDataFrame([], schema)
    return _report_rows(df.agg(F.count(F.lit(1)).alias("total"), *_violations(rules)), rules)


def _report_rows(counts: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """One report row per rule and column, from the one row that counts them all."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.col(counter).alias("violations"))
        for counter, (rule, c) in zip(_counters(rules), rules)
    ])).alias("r")
    return counts.select("total", rows).select(
        "r.rule", "r.column_name", "r.violations", "total",
        (F.col("r.violations") == 0).alias("passed"))


def gated_write(df: DataFrame, stage: Callable[[DataFrame], str], publish: Callable[[str], None],
                discard: Callable[[str], None], keys: Iterable[str] = spec.KEY_COLUMNS,
                max_share: float = spec.MAX_KEY_NULL_SHARE, what: str = "load") -> dict:
    """Write `df`, and let readers see it only if it has rows and few enough NULL keys.

    `stage` writes the rows out of sight and names their place; volume and NULL
    keys are counted on the way, so the source is read once.  Then `publish` or
    `discard` gets that place.  A failing load raises GateError naming the column
    and its NULL share, and what was published before stays as it was.
    """
    key = key_column(df.columns, keys)
    seen = Observation()
    place = stage(df.observe(seen, F.count(F.lit(1)).alias("total"),
                             *([F.count_if(col(key).isNull()).alias("key_nulls")] if key else [])))
    counts = {"total": 0, "key_nulls": 0} | seen.get
    total, key_nulls = counts["total"], counts["key_nulls"]
    share = key_nulls / total if total else None
    problem = None
    if total == 0:
        problem = f"{what}: no rows"
    elif share > max_share:
        problem = f"{what}: column {key} has {100 * share:.2f}% NULLs (limit {100 * max_share:.0f}%) in {total} rows"
    if problem:
        discard(place)
        raise GateError(problem)
    publish(place)
    return {"key_column": key, "total": total, "key_nulls": key_nulls, "null_share": share, "passed": True}


def failed_pairs(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of failed rule-column pairs (the audit verdict), optionally per group."""
    return report.groupBy(*by).agg(F.count_if(~F.col("passed")).alias("failed"))


def raise_on_failure(report: DataFrame, what: str = "audit") -> None:
    """Raise when any report row failed (strict mode); the report stays small."""
    bad = report.filter(~F.col("passed")).collect()
    if bad:
        raise GateError(f"{what} failed: " + "; ".join(
            f"{r['rule']} {r['column_name']}: {r['violations']} of {r['total']}" for r in bad))
