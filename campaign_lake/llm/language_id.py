"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its byte n-grams, hashed into a
fixed number of buckets, followed by a linear softmax.  The model is fitted in
numpy by stochastic gradient descent on a bounded sample of labelled rows;
part of the sample is held back to calibrate the scores and the rejection
threshold.  Because averaging and the output layer are both linear, prediction
needs only one small table of bucket scores and reads whole texts in vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_lake.llm.shingles import row_slices
from campaign_lake.llm.tables import documents

#: Lengths in bytes of the hashed n-grams.
NGRAMS = (2, 3, 4)
#: The language given to texts without a letter.
UNDETERMINED = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = [b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 else 32 for b in range(128)]


@dataclass(frozen=True)
class LanguageModel:
    """Bucket scores per language, softmax temperature and rejection threshold."""

    languages: tuple
    scores: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        z = sums / np.maximum(counts, 1)[:, None] / self.temperature
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def _buckets(data: np.ndarray, ends: np.ndarray, buckets: int):
    """For each n-gram length, the bucket of the n-gram at each byte; `buckets` where it leaves its row."""
    folded = _FOLD[data]
    gram = folded
    for n in range(2, max(NGRAMS) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) ^ folded[n - 1:] if len(gram) else gram
        if n in NGRAMS:
            at = np.full(len(data), buckets, np.int32)
            at[:len(gram)] = (gram * np.uint32(0x9E3779B1)) >> np.uint32(33 - buckets.bit_length())
            for back in range(1, n):
                at[np.maximum(ends - back, 0)[ends >= back]] = buckets
            yield at


def _ngram_counts(lengths: np.ndarray) -> np.ndarray:
    return sum(np.maximum(lengths - n + 1, 0) for n in NGRAMS)


def _sample_features(buckets: int):
    """Task function: each row's n-gram buckets and their shares."""
    def features(batches):
        for batch in batches:
            idx, val = [], []
            for data, starts, ends in row_slices(batch.column("text"), most=1):
                found = np.bincount(np.concatenate(list(_buckets(data, ends, buckets))), minlength=buckets)[:buckets]
                at = np.flatnonzero(found)
                idx.append(at.astype(np.int32))
                val.append((found[at] / max(found.sum(), 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(idx, pa.list_(pa.int32())), pa.array(val, pa.list_(pa.float32()))],
                ["lang", "idx", "val"])
    return features


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_docs: int = 4000,
                  buckets: int = 8192, dim: int = 16, epochs: int = 12,
                  rate: float = 0.5, rejected_share: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit the model on at most `max_docs` different labelled texts, spread evenly over the languages.

    Rows without text or language are not used; if no others are left, the
    model answers `und` and rejects every text.  Every language is learned, with
    one text at least, however rare it is.  A fifth of the sample sets the
    temperature and the threshold below which a prediction is rejected: at
    most `rejected_share` of correctly labelled texts fall below it, and it
    never exceeds one half.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull() & has_letter(F.col(text_col))).select(
        F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    counts = (rows.groupBy("lang").agg(F.count(F.lit(1)).alias("count"), F.approx_count_distinct("hash").alias("texts"))
              .orderBy("lang").collect())
    if not counts:
        return LanguageModel((UNDETERMINED,), np.zeros((buckets + 1, 1), np.float32), 1.0, 1.0)
    each = max(1, max_docs // len(counts))
    # Somewhat more texts than wanted are drawn, since their number is an estimate; then copies and the surplus go.
    shares = labelled.sparkSession.createDataFrame(  # one row for each language
        [(r["lang"], min(1.0, (1.3 * each + 20) / max(1, r["texts"]))) for r in counts], "lang string, share double")
    rows = rows.join(F.broadcast(shares), "lang")
    drawn = F.pmod("hash", F.lit(1_000_000_000)) < F.col("share") * 1_000_000_000
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    sample = (rows.filter(drawn).dropDuplicates(["lang", "hash"]).withColumn("place", place).filter(F.col("place") <= each)
              .select("lang", "text").mapInArrow(_sample_features(buckets), "lang string, idx array<int>, val array<float>")
              .toArrow())
    languages = tuple(sorted(r["lang"] for r in counts))
    y = np.array([languages.index(x) for x in sample.column("lang").to_pylist()], np.int64)
    x = np.zeros((len(y), buckets), np.float32)
    for i, (idx, val) in enumerate(zip(sample.column("idx"), sample.column("val"))):
        x[i, idx.values.to_numpy()] = val.values.to_numpy()
    rng = np.random.default_rng(seed)
    order = np.lexsort((x[:, : min(64, buckets)].sum(axis=1), y))
    order = order[rng.permutation(len(order))]
    held, used = order[: len(order) // 5], order[len(order) // 5:]
    scale = np.float32(30.0)
    emb = rng.normal(0, 0.3, (buckets, dim)).astype(np.float32)
    out = np.zeros((dim, len(languages)), np.float32)
    eye = np.eye(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in np.array_split(rng.permutation(used), max(1, len(used) // 16)):
            if not len(at):
                continue
            xb = x[at] * scale
            hidden = xb @ emb
            z = hidden @ out
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p = (p / p.sum(axis=1, keepdims=True) - eye[y[at]]) / len(at)
            back = p @ out.T
            out -= step * (hidden.T @ p)
            emb -= step * (xb.T @ back)
    scores = np.vstack([scale * (emb @ out), np.zeros((1, len(languages)), np.float32)]).astype(np.float32)
    check = held if len(held) >= 20 else order
    sums, ones = x[check] @ scores[:-1], np.ones(len(check))
    def loss(t):
        p = LanguageModel(languages, scores, t, 0.0).probabilities(sums, ones)[np.arange(len(check)), y[check]]
        return -np.log(np.maximum(p, 1e-12)).mean()
    temperature = float(min(np.geomspace(0.25, 8, 31), key=loss))
    p = LanguageModel(languages, scores, temperature, 0.0).probabilities(sums, ones)
    right = p.max(axis=1)[p.argmax(axis=1) == y[check]]
    threshold = min(0.5, float(np.quantile(right, rejected_share))) if len(right) else 0.5
    return LanguageModel(languages, scores, temperature, threshold)


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for NULL."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      out_col: str = "language") -> DataFrame:
    """The documents with a struct `out_col`: lang, score, rejected.

    Texts that are NULL or hold no letter get `und`, score 0 and are rejected;
    others are rejected when the calibrated score is below the model's
    threshold.  A column named `out_col` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(text: pa.Array) -> pa.Array:
        m = shared.value
        best, score = [], []
        for data, starts, ends in row_slices(text):
            sums = np.zeros((len(starts), len(m.languages)))
            filled = np.flatnonzero(ends > starts)
            if len(filled):
                for at in _buckets(data, ends, len(m.scores) - 1):
                    for k in range(len(m.languages)):
                        sums[filled, k] += np.add.reduceat(m.scores[:, k][at], starts[filled])
            p = m.probabilities(sums, _ngram_counts(ends - starts))
            best.append(p.argmax(axis=1))
            score.append(p.max(axis=1))
        names = pa.array(m.languages, pa.string())
        at = np.concatenate(best) if best else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [names.take(pa.array(at)), pa.array(np.concatenate(score) if score else np.zeros(0))], ["lang", "score"])

    letters = has_letter(F.col(text_col))
    out = docs.withColumn(out_col, predict(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
    lang, score = F.col(f"{out_col}.lang"), F.col(f"{out_col}.score")
    known = letters & F.lit(model.languages != (UNDETERMINED,))
    return out.withColumn(out_col, F.struct(
        F.when(letters, lang).otherwise(UNDETERMINED).alias("lang"), F.when(known, score).otherwise(0.0).alias("score"),
        (~known | (score < model.threshold)).alias("rejected")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
