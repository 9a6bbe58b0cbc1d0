"""Secrets in texts: known forms, and strings too random to be words.

Three known forms are found by pattern.  Beyond them, runs of token characters
are judged by the Shannon entropy of a sliding window: moving the window by one
character changes the counts of two characters only, so the sum of
count * log2(count) is updated from those.  Runs are told apart by the
characters they use, each class with its own threshold, since a random string
over fewer characters has less entropy.  Runs on the allow list (identifiers,
placeholders) are left out; of a run that a known form covers in part, the rest is judged.

Everything runs in Spark's own functions; texts without any candidate are
passed over by one quick search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake.llm.tables import documents, free_names

#: The known forms, in the order in which ties are listed: pattern, group measured, least length.
KNOWN_FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""", 3, 12),
    "access": (r"AKIA([A-Z0-9]++)", 2, 18),
    "hex": (r"([0-9a-f]++)", 2, 16),
}
#: Quick searches telling whether a text can hold a span of each form.
_HINTS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
}
#: Runs of token characters holding a digit, and runs of letters that are no part of a path or compound.
CANDIDATE = (r"(?:(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"
             r"|(?<![A-Za-z+/_-])[A-Za-z]{20,}+(?![+/_-]))")
#: Width of the sliding window, and of the pieces of a long run, which overlap so that every window lies in one.
WINDOW, PIECE = 20, 256
#: Classes of runs, the first that fits counting, and the entropy in bits from which a window counts as random:
#: 99% of windows of random characters of the class reach it.
CLASSES = {
    "hex": ("^([0-9a-f]+|[0-9A-F]+)$", 2.90),
    "one-case letters": ("^([a-z]+|[A-Z]+)$", 3.22),
    "base32": ("^([a-z2-7]+|[A-Z2-7]+)=*$", 3.34),
    "one-case letters and digits": ("^([a-z0-9]+|[A-Z0-9]+)$", 3.40),
    "letters": ("^[A-Za-z]+$", 3.58),
    "mixed": ("", 3.64),
}
#: Candidates that are no secrets: numbers, dates and phone numbers, UUIDs, placeholders.
ALLOWED = (r"(?i)^[0-9+/_=-]+$|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
           r"|example|sample|dummy|placeholder|changeme|x{6}|0{8}|1234567890")


def _found(text: Column, pattern: str, measured: int, least: int, kind: str, order: int) -> Column:
    """Leftmost non-overlapping matches with their places, in code points."""
    # Each match takes the text before it along, whose length gives the match's place.
    walk = F.lit(rf"([\s\S]*?)(?:({pattern})|\z)")
    pieces = F.arrays_zip(F.regexp_extract_all(text, walk, F.lit(1)).alias("gap"),
                          F.regexp_extract_all(text, walk, F.lit(2)).alias("hit"),
                          F.regexp_extract_all(text, walk, F.lit(measured)).alias("value"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind).alias("kind"), piece["hit"].alias("value"))
        long_enough = F.length(piece["value"]) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])


def highest_entropy(run: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any `window` neighbouring characters."""
    def weight(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def count(char: Column, within: Column) -> Column:
        return F.length(within) - F.length(F.replace(within, char, F.lit("")))

    def move(state: Column, i: Column) -> Column:
        entering, leaving = F.substring(run, i, F.lit(1)), F.substring(run, i - window, F.lit(1))
        full = i > window
        start = F.greatest(i - window, F.lit(0))
        kept = F.substring(run, start + 1, i - start - 1)
        more, less = count(entering, kept), count(leaving, kept)
        total = (state["total"] + weight(more + 1) - weight(more)
                 + F.when(full, weight(less) - weight(less + 1)).otherwise(F.lit(0.0)))
        return F.struct(total.alias("total"), F.when(i >= window, F.least(state["least"], total))
                        .otherwise(state["least"]).alias("least"))

    return F.aggregate(F.sequence(F.lit(1), F.length(run)),
                       F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least")), move,
                       lambda s: F.log2(F.lit(float(window))) - s["least"] / window)


def _uncovered(run: Column, known: Column) -> Column:
    """The parts of a run that no known span covers and that fill a window."""
    def part(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), run["order"].alias("order"), end.alias("end"), run["kind"].alias("kind"),
                        F.substring(run["value"], start - run["start"] + 1, end - start).alias("value"))

    def extended(parts: Column, start: Column, end: Column) -> Column:
        return F.when(end - start >= WINDOW, F.array_append(parts, part(start, end))).otherwise(parts)

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
    touching = F.filter(known, lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"]))
    return F.when(F.size(touching) == 0, F.array(run)).otherwise(F.aggregate(
        touching, F.struct(run["start"].alias("at"), none.alias("parts")),
        lambda s, k: F.struct(F.greatest(s["at"], k["end"]).alias("at"), extended(s["parts"], s["at"], k["start"]).alias("parts")),
        lambda s: extended(s["parts"], s["at"], run["end"])))


def _random(value: Column) -> Column:
    """Whether any window of a run is as random as strings of its class are."""
    def judged(piece: Column) -> Column:
        least = F.coalesce(*(F.when(piece.rlike(pattern), threshold) for pattern, threshold in CLASSES.values()))
        return highest_entropy(piece) >= least

    starts = F.sequence(F.lit(1), F.length(value) - WINDOW + 1, F.lit(PIECE - WINDOW + 1))
    return ~value.rlike(ALLOWED) & F.exists(F.transform(starts, lambda at: F.substring(value, at, F.lit(PIECE))), judged)


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """The documents with an array of spans: start, order, end (exclusive), kind, value.

    Spans are ordered by start, then by kind as listed in `KNOWN_FORMS`, with
    `entropy` last.  NULL and empty texts have none.  A column named
    `spans_col` is replaced; all others stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
    known = [F.when(text.rlike(_HINTS[kind]), _found(text, pattern, measured, least, kind, order)).otherwise(none)
             for order, (kind, (pattern, measured, least)) in enumerate(KNOWN_FORMS.items())]
    runs = F.when(text.rlike(CANDIDATE), _found(text, CANDIDATE, 2, WINDOW, "entropy", len(known))).otherwise(none)
    known_col, runs_col = free_names(docs, "_known", "_runs")
    out = docs.withColumns({known_col: F.array_sort(F.concat(*known)), runs_col: runs})
    found = F.filter(F.flatten(F.transform(runs_col, lambda run: _uncovered(run, F.col(known_col)))), lambda run: _random(run["value"]))
    return out.withColumn(spans_col, F.array_sort(F.concat(known_col, found))).drop(known_col, runs_col)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(documents(spark, root).select("doc_id", "text")).drop("text")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *(
        F.size(F.expr(f"filter(secrets, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}")
        for kind in KNOWN_FORMS), F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
