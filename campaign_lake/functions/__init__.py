"""Column expressions shared by the jobs.

Everything here builds Catalyst expressions from built-in functions, so the
cleaning and rounding rules run inside whole-stage code generation and give
the same result with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaign_lake import spec

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent, with surrounding spaces allowed.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$"
# A whole number as text, with surrounding spaces allowed.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *$"
# A day-first date written with exactly two-digit day and month.
DMY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# Type used to add up amounts and counts exactly.
EXACT = "decimal(38,10)"


def col(name: str) -> Column:
    """A column by its exact name, even if it holds dots or spaces."""
    return F.col(quote(name))


def quote(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A string literal for Spark SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The rules below are written once as Spark SQL expression text over an
# input expression `x`; the Column functions wrap them with `F.expr`, and the
# cleaning projection passes the text straight to `selectExpr`, so a whole
# export is cleaned by one projection built in one call.

def null_tokens_sql(x: str, tokens: Iterable[str] = spec.NULL_TOKENS) -> str:
    """NULL where the text equals one of the tokens exactly; else unchanged."""
    return f"CASE WHEN NOT ({x} IN ({', '.join(sql_text(t) for t in tokens)})) THEN {x} END"


def read_number_sql(x: str) -> str:
    """Text read as a finite double when it is a plain decimal number, else NULL."""
    v = f"(CASE WHEN {x} RLIKE {sql_text(NUMBER_PATTERN)} THEN try_cast(trim({x}) AS DOUBLE) END)"
    return f"CASE WHEN NOT isnan({v}) AND abs({v}) < double('Infinity') THEN {v} END"


def parse_money_sql(x: str, null_amounts: Iterable[float] = spec.NULL_AMOUNTS) -> str:
    """Decimal-comma money text to double; the "no value" amounts become NULL."""
    v = "(" + read_number_sql(f"translate({x}, ',', '.')") + ")"
    amounts = ", ".join(f"{float(a)!r}D" for a in null_amounts)
    return f"CASE WHEN NOT ({v} IN ({amounts})) THEN {v} END"


def money_unreadable_sql(x: str) -> str:
    """True where money text is present but cannot be read as a number."""
    dotted = f"translate({x}, ',', '.')"
    return f"({x} IS NOT NULL AND ({read_number_sql(dotted)}) IS NULL)"


def read_exact_sql(x: str) -> str:
    """Count text read as an exact decimal; unreadable text is NULL."""
    return f"CASE WHEN {x} RLIKE {sql_text(NUMBER_PATTERN)} THEN try_cast(trim({x}) AS {EXACT}) END"


def read_int_sql(x: str, kind: str = "INT") -> str:
    """Whole-number text ('1', '01') as an integer of type `kind`; '1.0', words and NULL give NULL."""
    return f"CASE WHEN {x} RLIKE {sql_text(INTEGER_PATTERN)} THEN try_cast(trim({x}) AS {kind}) END"


def parse_dmy_sql(x: str, fmt: str = spec.DATE_FORMAT) -> str:
    """Strict day-first date: exactly dd/MM/yyyy and a real calendar date."""
    return f"CASE WHEN {x} RLIKE {sql_text(DMY_PATTERN)} THEN try_to_date({x}, {sql_text(fmt)}) END"


def null_tokens(name: str, tokens: Iterable[str] = spec.NULL_TOKENS) -> Column:
    """Column `name` with "no value" tokens set to NULL."""
    return F.expr(null_tokens_sql(quote(name), tuple(tokens)))


def read_number(name: str) -> Column:
    """Column `name` read as a double when it is a plain decimal number."""
    return F.expr(read_number_sql(quote(name)))


def parse_money(name: str, null_amounts: Iterable[float] = spec.NULL_AMOUNTS) -> Column:
    """Decimal-comma money text of column `name` to double.

    Every ',' becomes '.', the result is read as a plain decimal number, and
    the export's "no value" amounts (-1 and -3) become NULL.  Text with a
    thousands separator such as '1.234,56' has two dots and is NULL.
    """
    return F.expr(parse_money_sql(quote(name), tuple(null_amounts)))


def money_unreadable(name: str) -> Column:
    """True where the money text of column `name` is present but unreadable."""
    return F.expr(money_unreadable_sql(quote(name)))


def read_exact(name: str) -> Column:
    """Count text of column `name` read as an exact decimal."""
    return F.expr(read_exact_sql(quote(name)))


def read_int(name: str, kind: str = "INT") -> Column:
    """Text of column `name` read as a whole number of type `kind`."""
    return F.expr(read_int_sql(quote(name), kind))


def parse_dmy(name: str, fmt: str = spec.DATE_FORMAT) -> Column:
    """Strict day-first date of column `name`."""
    return F.expr(parse_dmy_sql(quote(name), fmt))


def export_time(date: Column, time: Column) -> Column:
    """Export stamp from its date (dd/MM/yyyy) and time (HH:mm:ss) texts."""
    return F.try_to_timestamp(F.concat_ws(" ", date, time), F.lit("dd/MM/yyyy HH:mm:ss"))


def exact(c: Column) -> Column:
    """A double amount as an exact decimal, for order-independent sums."""
    return c.try_cast(EXACT)


def exact_sum(c: Column) -> Column:
    """Exact sum of a double column; NULL if an amount or the sum leaves the decimal range."""
    return F.when(F.count(c) == F.count(exact(c)), F.try_sum(exact(c)))


def sum_of_sums(total: Column, present: Column) -> Column:
    """Sum of exact subtotals, each of `present` values; NULL if one of them is unknowable."""
    return F.when(F.count_if((present > 0) & total.isNull()) == 0, F.try_sum(total))


def exact_total(c: Column) -> Column:
    """Like `exact_sum`, but 0 where there is nothing to add up."""
    return F.when(F.count(c) == 0, F.lit(0).cast(EXACT)).otherwise(exact_sum(c))


def money(total: Column, present: Column | None = None, fill: bool = False,
          limit: int = spec.MONEY_LIMIT, dtype: str = "decimal(15,2)") -> Column:
    """Round an exact total half-up to cents.

    `present` counts the values that went into the total: with none, the
    result is 0.00 if `fill` else NULL.  A total whose rounded magnitude
    reaches `limit`, or that overflowed, is NULL.
    """
    r = F.round(total, 2)
    fitted = F.when(F.abs(r) < F.lit(Decimal(limit)), r.try_cast(dtype))
    if present is None:
        return F.coalesce(fitted, F.lit(0).cast(dtype)) if fill else fitted
    empty = F.lit(0).cast(dtype) if fill else F.lit(None).cast(dtype)
    return F.when(present == 0, empty).otherwise(fitted)


def count_total(total: Column, fill: bool = False) -> Column:
    """Exact count total truncated to a long; NULL (or 0 with fill) if absent."""
    t = total.try_cast("long")
    return F.coalesce(t, F.lit(0).cast("long")) if fill else t


def ratio(numerator: Column, denominator: Column, limit: int | None = spec.RATIO_LIMIT,
          dtype: str = "decimal(10,2)") -> Column:
    """numerator / denominator half-up to 2 places.

    NULL when the denominator is 0 or NULL, or when the rounded result reaches
    `limit` in magnitude.
    """
    q = F.round(F.try_divide(numerator, denominator), 2)
    if limit is not None:
        q = F.when(F.abs(q) < F.lit(Decimal(limit)), q)
    return q.try_cast(dtype)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation aggregate; NULL with fewer than 2 rows or zero variance."""
    den = F.sqrt(F.var_pop(x) * F.var_pop(y))
    r = F.try_divide(F.covar_pop(x, y), F.when(den > 0, den))
    return F.when(F.count(x) >= 2, r)


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, NULL when whole is 0 or NULL."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def clean_name(raw: str) -> str:
    """Silver column name: outer spaces stripped, lower case, inner spaces as '_'."""
    return raw.strip(" ").lower().replace(" ", "_")
