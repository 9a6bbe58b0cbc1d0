"""Cleaning of raw exports into silver rows.

Cleaning never drops, merges or deduplicates rows: one silver row per export
row.  All rules compile into a single projection over the scan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.functions import (clean_name, col, null_tokens, null_tokens_sql, parse_dmy,
                                     parse_dmy_sql, parse_money, parse_money_sql, quote)


class NameCollision(ValueError):
    """Two export headers give the same silver column name."""


@dataclass(frozen=True)
class CleaningRules:
    """What cleaning does; the defaults describe the electoral exports."""

    tokens: tuple[str, ...] = spec.NULL_TOKENS
    money_prefix: str = spec.MONEY_PREFIX
    null_amounts: tuple[float, ...] = spec.NULL_AMOUNTS
    trim: tuple[str, ...] = spec.TRIM_COLUMNS
    dates: tuple[str, ...] = spec.DATE_COLUMNS
    date_format: str = spec.DATE_FORMAT


def name_mapping(columns: Sequence[str]) -> list[tuple[int, str, str, bool]]:
    """(position, raw name, silver name, collides) for each header."""
    cleaned = [clean_name(c) for c in columns]
    counts = Counter(cleaned)
    return [(i, raw, new, counts[new] > 1) for i, (raw, new) in enumerate(zip(columns, cleaned))]


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its silver name; raise on a collision."""
    mapping = name_mapping(df.columns)
    clashes = sorted({new for _, _, new, hit in mapping if hit})
    if clashes:
        raise NameCollision(f"columns collide after normalizing: {clashes}")
    return df.select(*[col(raw).alias(new) for _, raw, new, _ in mapping])


def null_sentinels(df: DataFrame, tokens: Iterable[str] = spec.NULL_TOKENS) -> DataFrame:
    """Set every cell equal to a "no value" token to NULL, in all columns."""
    tokens = tuple(tokens)
    return df.select(*[null_tokens(c, tokens).alias(c) for c in df.columns])


def parse_amounts(df: DataFrame, prefix: str = spec.MONEY_PREFIX,
                  null_amounts: Iterable[float] = spec.NULL_AMOUNTS) -> DataFrame:
    """Read every money column (by prefix) as double; -1 and -3 become NULL."""
    null_amounts = tuple(null_amounts)
    return df.select(*[
        parse_money(c, null_amounts).alias(c) if c.startswith(prefix) else col(c)
        for c in df.columns
    ])


def trim_names(df: DataFrame, cols: Iterable[str] = spec.TRIM_COLUMNS) -> DataFrame:
    """Remove outer U+0020 spaces from the listed columns that exist."""
    cols = set(cols)
    return df.select(*[F.trim(col(c)).alias(c) if c in cols else col(c) for c in df.columns])


def parse_dates(df: DataFrame, cols: Iterable[str] = spec.DATE_COLUMNS,
                fmt: str = spec.DATE_FORMAT) -> DataFrame:
    """Parse the listed day-first date columns that exist; invalid dates are NULL."""
    cols = set(cols)
    return df.select(*[parse_dmy(c, fmt).alias(c) if c in cols else col(c) for c in df.columns])


def clean_export(df: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """All cleaning rules in one projection.

    Names are normalized, "no value" tokens become NULL in every column, money
    columns are parsed (and their "no value" amounts removed), names are
    trimmed and day-first dates parsed.  Sentinel removal happens before
    trimming, so ' #NE' stays as '#NE'.  The projection is handed to Spark as
    expression text in a single call, however wide the export.
    """
    mapping = name_mapping(df.columns)
    clashes = sorted({new for _, _, new, hit in mapping if hit})
    if clashes:
        raise NameCollision(f"columns collide after normalizing: {clashes}")
    out = []
    for _, raw, name, _ in mapping:
        x = null_tokens_sql(quote(raw), rules.tokens)
        if name.startswith(rules.money_prefix):
            x = parse_money_sql(f"({x})", rules.null_amounts)
        if name in rules.trim:
            x = f"trim({x})"
        if name in rules.dates:
            x = parse_dmy_sql(f"({x})", rules.date_format)
        out.append(f"{x} AS {quote(name)}")
    return df.selectExpr(*out)
