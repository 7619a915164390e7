"""Draws documents whose words are distributed like those of a target collection.

Every run of words falls into one of a fixed number of buckets. A bucket's gain is the logarithm of how much
more often the target holds it than the documents do; a document's weight is the sum of its gains,
looked up in one array. Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement in proportion to their weights. The sums are ranked by a radix sort: each
pass deals the rows by one digit of the key, the least significant first, and keeps their order among
equal digits. Where a row goes follows from the counts of all digits in all blocks of rows.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from airledger.llm.stored import saved
from airledger.llm.text_arrays import PUNCTUATION, by_bytes, grams, utf8, words

_DIGIT_BITS = 12
#: Rows of a block, as a power of two; no task ranks more rows of one digit at a time.
_BLOCK_BITS = 14
_SIGN = -(1 << 63)


def _bucketed(longest: int, buckets: int):
    """How many words each text has, and the bucket of each of its runs of up to ``longest`` words."""
    kind = np.min_scalar_type(buckets - 1)

    def run(batches):
        for b in by_bytes(batches, 1):
            data, offsets = utf8(b.column(1))
            w = words(data, offsets, PUNCTUATION, lower=True)
            owner, found = [], []
            for n in range(1, longest + 1):
                codes, at = grams(w.codes, w.first, n)
                _, one, place = np.unique(codes, return_index=True, return_inverse=True)
                spans = [range(i, i + n) for i in at[one].tolist()]
                plain = [b" ".join(data[w.starts[i] : w.ends[i]].tobytes().lower() for i in span) for span in spans]
                found.append(np.array([zlib.crc32(p) % buckets for p in plain], kind)[place])
                owner.append(np.searchsorted(w.first, at, "right") - 1)
            owner = np.concatenate(owner)
            order = np.argsort(owner, kind="stable")
            found, ends = np.concatenate(found)[order], np.cumsum(np.bincount(owner, minlength=len(b)))
            raw = [found[s:e].tobytes() for s, e in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
            yield pa.record_batch([b.column(0), pa.array(np.diff(w.first)), pa.array(raw, pa.binary())], ["doc_id", "n_words", "buckets"])

    return run


def bucketed(docs: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return plain.mapInArrow(_bucketed(longest, buckets), "doc_id long, n_words long, buckets binary")


def bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for b in batches:
            total += np.bincount(np.frombuffer(b"".join(b.column(0).to_pylist()), kind), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in rows.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def log_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the buckets' smoothed shares in the target and in the corpus."""
    s, t, n = corpus.astype(float), target.astype(float), float(len(corpus))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def _weighed(gains: np.ndarray):
    kind = np.min_scalar_type(len(gains) - 1)

    def run(batches):
        for b in batches:
            size = np.array([len(x) // kind.itemsize for x in b.column(2).to_pylist()], np.int64)
            total = np.concatenate([[0], np.cumsum(gains[np.frombuffer(b"".join(b.column(2).to_pylist()), kind)])])
            end = np.cumsum(size)
            yield pa.record_batch([b.column(0), b.column(1), pa.array(size), pa.array(total[end] - total[end - size])], ["doc_id", "n_words", "n_features", "weight"])

    return run


def gumbel_noise(seed: int, id_col: str) -> Column:
    """Thousandths of a Gumbel draw that the seed and the id decide."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _dealt(rows: DataFrame, digit: Column) -> DataFrame:
    """One stable pass: rows take their places in the order of a digit, then of their old places."""
    marked = rows.withColumn("digit", digit).withColumn("block", F.shiftright("place", _BLOCK_BITS))
    counts = marked.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
    smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("base"))
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("digit", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).join(F.broadcast(digits), "digit")
    nth = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    placed = marked.withColumn("nth", nth).join(starts, ["digit", "block"])
    return placed.select(*[c for c in rows.columns if c != "place"], (F.col("base") + F.col("before") + F.col("nth")).alias("place"))


def radix_sorted(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``place``, counted from 0, in the ascending order of the keys; the first weighs most.

    Keys are longs read as unsigned. Digits that all rows share need no pass.
    """
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()))
    bits = rows.agg(*[f(k).alias(f"{name}_{k}") for k in keys for name, f in (("any", F.bit_or), ("all", F.bit_and))]).first()
    passes = [
        (k, shift)
        for k in reversed(keys)
        for shift in range(0, 64, _DIGIT_BITS)
        if bits[f"any_{k}"] is not None and ((bits[f"any_{k}"] ^ bits[f"all_{k}"]) >> shift) % (1 << _DIGIT_BITS)
    ]
    for k, shift in passes or [(keys[-1], 0)]:
        rows = saved(_dealt(rows, F.shiftrightunsigned(k, shift).bitwiseAND((1 << _DIGIT_BITS) - 1)))
    return rows


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    longest: int = 2, buckets: int = 10_000, least_words: int = 20, percent: int = 10, seed: int = 2024,
) -> DataFrame:
    """One row for each document: doc_id, n_features, weight, score and rank, which only drawn ones have.

    Of the N documents with ``least_words`` words or more, ``percent`` in a hundred are drawn, the highest
    scores first and the smaller id at equal scores; a null id comes last. A null or empty text has no features
    and weight 0. Rows that repeat an id are documents of their own. Other columns are ignored.
    """
    rows = saved(bucketed(docs, id_col, text_col, longest, buckets))
    wanted = bucketed(target.select(F.lit(None).cast("long").alias("doc_id"), F.col(target_text_col).alias("text")), "doc_id", "text", longest, buckets)
    gains = log_gains(bucket_counts(rows, buckets), bucket_counts(wanted, buckets))
    weighed = rows.mapInArrow(_weighed(gains), "doc_id long, n_words long, n_features long, weight long")
    scored = saved(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed, "doc_id")))
    known = scored.where(F.col("n_words") >= least_words)
    n, highest = known.agg(F.count(F.lit(1)), F.max("score")).first()
    falling = ((F.lit(highest or 0) - F.col("score")) * 2 + F.col("doc_id").isNull().cast("long")).alias("falling")
    rising = F.coalesce("doc_id", F.lit(0)).bitwiseXOR(F.lit(_SIGN)).alias("rising")
    ranked = radix_sorted(known.select("doc_id", "n_features", "weight", "score", falling, rising), ["falling", "rising"])
    rank = F.when(F.col("place") < n * percent // 100, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).union(scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their single words are like those of the benchmark."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(documents, benchmark, longest=1)
