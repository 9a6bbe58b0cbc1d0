"""Exact duplicates by distributed radix partitioning on the texts' own bytes.

Texts are compared after every run of white space became one space.  Each
round cuts the next piece off every text still in question and splits its
group by that piece, so equality is decided by the bytes alone and no digest
is trusted.  A row leaves once its group holds nothing else or its text has
ended.  Pieces grow geometrically: most texts differ within the first one, and
the longest copies take a number of rounds logarithmic in their length.

Counts and smallest ids are aggregated before the shuffle, so a group of
copies holding a large share of all rows reaches one task only as one partial
row per input task; the join that hands the result back is one that adaptive
execution splits where it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake.llm.tables import documents, rows_kept, stored

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _one_spaced(text_col: str):
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 first_piece: int = 256, growth: int = 16) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    The row with the smallest id of each group of equal texts is kept.  A NULL
    text counts as empty; a NULL id sorts before all others; of rows repeating
    the smallest id exactly one is kept.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    # Stored, so that a row keeps its number when a lost executor's work is done again.
    rows = stored(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                              _one_spaced(text_col).cast("binary").alias("rest")), "numbered-texts").select(
        "id", "row", F.sha2("rest", 256).alias("text_sha256"), F.lit(0).cast("long").alias("grp"), "rest")
    results, size = None, first_piece
    while True:
        pieces = rows.withColumns({"piece": F.substring("rest", 1, size),
                                   "ended": F.length("rest") <= size})
        groups = pieces.groupBy("grp", "piece", "ended").agg(
            F.min(F.struct("id", "row")).alias("first"), F.count(F.lit(1)).alias("group_size"))
        done = F.col("ended") | (F.col("group_size") == 1)
        split = stored(pieces.join(groups, ["grp", "piece", "ended"]).select(
            "id", "row", "text_sha256", F.col("first.row").alias("grp"),
            F.when(~done, F.expr(f"substring(rest, {size + 1})")).alias("rest"),
            F.col("first.id").alias("keep_id"), "group_size"), "exact-copies")
        finished = split.filter("rest IS NULL").select(
            F.col("id").alias(id_col), "keep_id", "group_size",
            (F.col("row") == F.col("grp")).alias("kept"), "text_sha256")
        results = finished if results is None else results.unionByName(finished)
        rows = split.filter("rest IS NOT NULL").select("id", "row", "text_sha256", "grp", "rest")
        if rows.isEmpty():
            return results
        size *= growth


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, with one row left of each group of equal texts."""
    kept = exact_copies(docs, id_col, text_col).filter("kept").select(id_col, "text_sha256")
    return rows_kept(docs, kept, id_col, F.sha2(_one_spaced(text_col).cast("binary"), 256))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents, with the document that stays for each."""
    return exact_copies(documents(spark, root))
