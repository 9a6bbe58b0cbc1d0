"""Profiles of the raw exports: repeated rows, sentinels, and what parsing loses.

These jobs read the exports as they arrive (text only) and measure the
dirt that silver cleans up or silently turns into NULL.  Each profile of a
table is one scan with one aggregation.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.functions import clean_name, col, money_unreadable, parse_dmy, parse_money
from campaign_lake.sources.exports import read_export
from campaign_lake.sources.workspace import new_run_folder

# Raw money columns of the exports, by domain.
AMOUNT_COLUMNS = (("bens_candidato", "VR_BEM_CANDIDATO"),
                  ("prestacao_contas", "VR_DESPESA_CONTRATADA"),
                  ("receitas", "VR_RECEITA"))


def _year_column(df: DataFrame) -> str:
    return next(c for c in df.columns if clean_name(c) == spec.YEAR)


def duplicate_rows(df: DataFrame, by: str) -> DataFrame:
    """Exact repeated rows per group: rows, distinct rows, repeats, max copies.

    Rows are counted per distinct full row first (NULL equal to NULL); the
    partial aggregation folds copies together on the map side, so even a
    row repeated millions of times costs one hash entry per task.
    """
    per_row = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(col(by).alias(spec.YEAR)).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated"),
        F.count_if(F.col("_copies") > 1).alias("groups"), F.max("_copies").alias("max_copies"))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows in each export and year."""
    out = None
    for d in spec.EXPORT_DOMAINS:
        raw = read_export(spark, root, d)
        rep = duplicate_rows(raw, _year_column(raw)).select(F.lit(d).alias("domain"), "*")
        out = rep if out is None else out.unionByName(rep)
    return out


def column_profile(df: DataFrame, tokens=spec.NULL_TOKENS) -> DataFrame:
    """Per column: rows, NULLs, exact sentinels, look-alikes and blanks, in one scan."""
    tokens = list(tokens)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        v = col(c)
        norm = F.upper(F.trim(v))
        exact_tok = v.isin(*tokens)
        look = v.isNotNull() & ~exact_tok & (norm.isin(*tokens) | (v == "#NE#"))
        aggs += [F.count_if(v.isNull()).alias(f"n{i}"), F.count_if(exact_tok).alias(f"s{i}"),
                 F.count_if(look).alias(f"l{i}"),
                 F.count_if(v.isNotNull() & (F.trim(v) == "")).alias(f"b{i}")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"s{i}").alias("sentinels"), F.col(f"l{i}").alias("lookalikes"),
                 F.col(f"b{i}").alias("blank"))
        for i, c in enumerate(df.columns)])).alias("p")
    return one.select("rows", rows).select("p.column_name", "rows", "p.nulls", "p.sentinels",
                                           "p.lookalikes", "p.blank")


def sentinel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sentinel tokens, look-alikes, NULLs and blanks of every export column."""
    out = None
    for d in spec.EXPORT_DOMAINS:
        rep = column_profile(read_export(spark, root, d)).select(F.lit(d).alias("domain"), "*")
        out = rep if out is None else out.unionByName(rep)
    return out


def _amount_cells(spark: SparkSession, root: str) -> DataFrame:
    cells = None
    for d, c in AMOUNT_COLUMNS:
        raw = read_export(spark, root, d)
        part = raw.select(F.lit(d).alias("domain"), col(_year_column(raw)).alias(spec.YEAR),
                          col(c).alias("raw_text"))
        cells = part if cells is None else cells.unionByName(part)
    return cells.filter(F.col("raw_text").isNotNull())


def amount_text_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw amount text with its count and the value silver stores."""
    cells = _amount_cells(spark, root)
    agg = cells.groupBy("raw_text").agg(F.count(F.lit(1)).alias("rows"))
    t = F.col("raw_text")
    return agg.select("raw_text", "rows",
                      F.when(~t.isin(*spec.NULL_TOKENS), parse_money("raw_text")).alias("amount"))


def amount_quarantine(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Rows whose amount text is present but unreadable, kept visible in quarantine.

    The offending rows are written whole (all export columns) to a quarantine
    table per domain; the result counts them per domain, year and text.
    """
    quarantine = quarantine or new_run_folder(spark, "amount_quarantine")

    def write(domain_column):
        d, c = domain_column
        raw = read_export(spark, root, d)
        t = col(c)
        bad = raw.filter(~t.isin(*spec.NULL_TOKENS) & money_unreadable(c))
        bad.write.mode("overwrite").option("compression", "snappy").parquet(f"{quarantine}/{d}")

    with ThreadPoolExecutor(max_workers=len(AMOUNT_COLUMNS)) as pool:
        list(pool.map(write, AMOUNT_COLUMNS))
    out = None
    for d, c in AMOUNT_COLUMNS:
        q = spark.read.parquet(f"{quarantine}/{d}")
        rep = q.groupBy(F.lit(d).alias("domain"), col(_year_column(q)).alias(spec.YEAR),
                        col(c).alias("raw_text")).agg(F.count(F.lit(1)).alias("rows"))
        out = rep if out is None else out.unionByName(rep)
    return out


def receipt_date_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw receipt-date text with its count and the date silver stores."""
    raw = read_export(spark, root, spec.RECEIPTS)
    t = col("DT_RECEITA")
    agg = raw.filter(t.isNotNull()).groupBy(t.alias("raw_text")).agg(F.count(F.lit(1)).alias("rows"))
    return agg.select("raw_text", "rows", parse_dmy("raw_text").alias("receipt_date"))


# --- reference SQL over the raw exports (DuckDB), used by the tests ---------

_TOKENS = "('#NULO', '#NULO#', '#NE')"
_NUMBER = r"'^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$'"


def _parsed_sql(t: str) -> str:
    r = f"replace({t}, ',', '.')"
    return (f"CASE WHEN regexp_full_match({r}, {_NUMBER}) AND NOT isinf(TRY_CAST(trim({r}) AS DOUBLE)) "
            f"THEN TRY_CAST(trim({r}) AS DOUBLE) END")


_CELLS = " UNION ALL ".join(
    f"SELECT '{d}' AS domain, ANO_ELEICAO AS ano_eleicao, {c} AS raw_text FROM {d} WHERE {c} IS NOT NULL"
    for d, c in AMOUNT_COLUMNS)

AMOUNT_TEXT_PARSING_SQL = f"""
SELECT raw_text, count(*) AS rows,
       CASE WHEN raw_text IN {_TOKENS} THEN NULL
            WHEN {_parsed_sql('raw_text')} IN (-1, -3) THEN NULL
            ELSE {_parsed_sql('raw_text')} END AS amount
FROM ({_CELLS}) GROUP BY raw_text
"""

AMOUNT_QUARANTINE_SQL = f"""
SELECT domain, ano_eleicao, raw_text, count(*) AS rows
FROM ({_CELLS}) WHERE raw_text NOT IN {_TOKENS} AND ({_parsed_sql('raw_text')}) IS NULL
GROUP BY ALL
"""

RECEIPT_DATE_PARSING_SQL = r"""
SELECT DT_RECEITA AS raw_text, count(*) AS rows,
       CASE WHEN regexp_full_match(DT_RECEITA, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
            THEN CAST(try_strptime(DT_RECEITA, '%d/%m/%Y') AS DATE) END AS receipt_date
FROM receitas WHERE DT_RECEITA IS NOT NULL GROUP BY DT_RECEITA
"""

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{d}' AS domain, ANO_ELEICAO AS ano_eleicao, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated, count(*) FILTER (WHERE copies > 1) AS groups,
       max(copies) AS max_copies
FROM (SELECT *, count(*) AS copies FROM {d} GROUP BY ALL) GROUP BY ANO_ELEICAO"""
    for d in spec.EXPORT_DOMAINS)

SENTINEL_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{d}' AS domain, column_name, (SELECT count(*) FROM {d}) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IN {_TOKENS}) AS sentinels,
       count(*) FILTER (WHERE v IS NOT NULL AND v NOT IN {_TOKENS}
                        AND (upper(trim(v, ' ')) IN {_TOKENS} OR v = '#NE#')) AS lookalikes,
       count(*) FILTER (WHERE v IS NOT NULL AND trim(v, ' ') = '') AS blank
FROM {d} UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))) GROUP BY column_name"""
    for d in spec.EXPORT_DOMAINS)
