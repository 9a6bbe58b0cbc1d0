"""A text corpus made ready for training, stage by stage.

Documents without a recognisable language go first, then exact copies, near
copies and documents that hold benchmark questions; what is left is encoded.
Every stage reads what the one before it has written, so a lost executor costs
no more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lake.llm.byte_bpe import encode_texts
from campaign_lake.llm.decontaminate import find_leaks
from campaign_lake.llm.exact_dedup import without_copies
from campaign_lake.llm.language_id import fit_languages, predict_languages
from campaign_lake.llm.ngram_join import without_near_duplicates
from campaign_lake.llm.tables import documents, stored


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is recognised, by a model of the labelled ones."""
    model = fit_languages(docs)
    return predict_languages(docs, model, "text", "_language").filter("NOT _language.rejected").drop("_language")


def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    found = find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"), leaks_col="_leaks")
    return found.filter(F.size("_leaks") == 0).drop("_leaks")


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids, as little-endian unsigned 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(docs, ranks).select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("known language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark questions", without_benchmark),
    ("token ids", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table below `root`."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
