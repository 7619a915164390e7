"""Judges documents by their perplexity under an n-gram model of trusted text.

The model holds word pairs with interpolated modified Kneser-Ney smoothing, counted over all trusted text.
Its counts lie in the shared folder in blocks of bounded size, dealt by the word before. Each task
reads one block after the other for the pairs of its documents, so neither the driver nor a task holds
more when trusted text grows, and the documents stay where they are. A document is dropped if its
perplexity lies far above its language's usual range, which quantiles over all documents of that
language describe.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from airledger.llm import text_groups as tg
from airledger.llm.stored import saved, shared_folder
from airledger.llm.text_arrays import by_bytes, mixed, utf8, words

#: Bytes of trusted text behind one block of the model.
BLOCK_BYTES = 8 << 20
#: Bytes of documents for which a task goes through the model's blocks at once.
HELD_BYTES = 8 << 20
#: Distances from the median to the upper quartile beyond which a document is dropped.
REACH = 5.0
_START = np.uint64(0x57A27)
_PAIRS = "block int, before binary, word binary, n binary"
_ENDINGS = "block int, word binary, n binary"


def _pairs(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each word, the word, and where each text begins."""
    w = words(*utf8(texts), lower=True)
    before = np.concatenate([[_START], w.codes[:-1]]).astype(np.uint64) if len(w.codes) else w.codes
    before[w.first[:-1][np.diff(w.first) > 0]] = _START
    return before, w.codes, w.first


def _distinct(before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One index for each distinct pair, in the order of the word before and the word; each pair's place there."""
    _, at, place = np.unique(mixed(before * np.uint64(3) + word), return_index=True, return_inverse=True)
    order = np.lexsort((word[at], before[at]))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return at[order], rank[place]


class Model(NamedTuple):
    """Where the counts lie, how many blocks they have, the discounts of pairs seen 1, 2 and 3 times or more, and all pair types."""

    pairs: str
    endings: str
    blocks: int
    cuts: np.ndarray
    types: float


def learned(trusted: DataFrame, block_bytes: int = BLOCK_BYTES) -> Model:
    """Count the word pairs of the column ``text``, and for each word how many different words it follows."""
    spark, size = trusted.sparkSession, trusted.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, pairs_at, endings_at = size // block_bytes + 1, shared_folder(trusted), shared_folder(trusted)
    raw = lambda parts: pa.array([p.tobytes() for p in parts], pa.binary())

    def pairs(batches):
        for b in by_bytes(batches, 0, HELD_BYTES):
            before, word, _ = _pairs(b.column(0))
            at, place = _distinct(before, word)
            n, cut = np.bincount(place, minlength=len(at)).astype(np.int32), tg.by_shard(before[at], blocks)[1:-1]
            yield pa.record_batch([pa.array(range(blocks), pa.int32()), *(raw(np.split(x, cut)) for x in (before[at], word[at], n))], ["block", "before", "word", "n"])

    def add(table: pa.Table) -> pa.Table:
        before, word = (tg.joined(table[c].to_pylist()) for c in ("before", "word"))
        at, place = _distinct(before, word)
        n = np.bincount(place, tg.joined(table["n"].to_pylist(), np.int32), len(at)).astype(np.int64)
        return pa.table([table["block"][:1], *(raw([x]) for x in (before[at], word[at], n))], names=["block", "before", "word", "n"])

    def endings(batches):
        for b in batches:
            for held in b.column(2):
                word, n = np.unique(np.frombuffer(held.as_buffer(), np.uint64), return_counts=True)
                cut = tg.by_shard(word, blocks)[1:-1]
                yield pa.record_batch([pa.array(range(blocks), pa.int32()), raw(np.split(word, cut)), raw(np.split(n, cut))], ["block", "word", "n"])

    def add_endings(table: pa.Table) -> pa.Table:
        word, place = np.unique(tg.joined(table["word"].to_pylist()), return_inverse=True)
        n = np.bincount(place, tg.joined(table["n"].to_pylist(), np.int64), len(word)).astype(np.int64)
        return pa.table([table["block"][:1], raw([word]), raw([n])], names=["block", "word", "n"])

    def seen(batches):
        for b in batches:
            for held in b.column(0):
                n = np.frombuffer(held.as_buffer(), np.int64)
                yield pa.record_batch([pa.array([int(x)]) for x in (*((n == i).sum() for i in (1, 2, 3, 4)), len(n))], ["n1", "n2", "n3", "n4", "n"])

    stored = lambda path, kind: spark.read.schema(kind).parquet(path)
    trusted.select("text").mapInArrow(pairs, _PAIRS).groupBy("block").applyInArrow(add, _PAIRS).write.partitionBy("block").parquet(pairs_at)
    counts = stored(pairs_at, _PAIRS).select("block", "before", "word").mapInArrow(endings, _ENDINGS)
    counts.groupBy("block").applyInArrow(add_endings, _ENDINGS).write.partitionBy("block").parquet(endings_at)
    sums = stored(pairs_at, _PAIRS).select("n").mapInArrow(seen, "n1 long, n2 long, n3 long, n4 long, n long")
    *n, every = (x or 0 for x in sums.groupBy().sum().first())
    vocabulary = stored(endings_at, _ENDINGS).select(F.sum(F.octet_length("word"))).first()[0] or 0
    base = n[0] / max(1, n[0] + 2 * n[1])
    cuts = [min(i, max(0.0, i - (i + 1) * base * n[i] / n[i - 1])) if n[i - 1] else 0.5 for i in (1, 2, 3)]
    # half of one pair type goes to each word, seen or not, so that no word is impossible
    return Model(pairs_at, endings_at, blocks, np.array([0.0, *cuts]), every + 0.5 * (vocabulary // 8 + 1))


def _block(folder: str, block: int, columns: list[str]) -> list[np.ndarray]:
    """The columns of one stored block, the last one as counts."""
    files, root = fs.FileSystem.from_uri(folder)
    found = files.get_file_info(fs.FileSelector(f"{root}/block={block}", allow_not_found=True))
    tables = [pq.ParquetFile(files.open_input_file(f.path)).read(columns) for f in found if f.path.endswith(".parquet")]
    return [tg.joined([x for t in tables for x in t[c].to_pylist()], np.int64 if c == "n" else np.uint64) for c in columns]


def _shares(model: Model, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The probability of each word after the word before it; pairs come in the order of the latter."""
    words_, place = np.unique(word, return_inverse=True)
    follows, share, left = np.zeros(len(words_)), np.zeros(len(word)), np.ones(len(word))
    cut, word_cut = tg.by_shard(before, model.blocks), tg.by_shard(words_, model.blocks)
    for i in range(model.blocks):
        a, b = word_cut[i : i + 2]
        if b > a:
            known, n = _block(model.endings, i, ["word", "n"])
            follows[a:b] = np.append(n, 0)[tg.found(words_[a:b], known)]
        a, b = cut[i : i + 2]
        if b > a:
            first, second, n = _block(model.pairs, i, ["before", "word", "n"])
            if not len(n):
                continue
            off, new = model.cuts[np.minimum(n, 3)], np.concatenate([[True], first[1:] != first[:-1]])
            start = np.flatnonzero(new)
            total, freed = np.add.reduceat(n, start), np.add.reduceat(off, start)
            context = tg.found(before[a:b], first[start])
            # the context's number and the word's upper bits are in the stored order already
            key = lambda number, w: number.astype(np.uint64) << np.uint64(40) | w >> np.uint64(24)
            at = tg.found(key(context, word[a:b]), key(np.cumsum(new) - 1, second))
            share[a:b] = np.where((at >= 0) & (context >= 0), (n - off)[at], 0.0) / total[context]
            left[a:b] = np.where(context >= 0, freed[context] / total[context], 1.0)
    return share + left * ((follows + 0.5) / model.types)[place]


def judged(docs: DataFrame, labels: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document: doc_id, lang, n_words, perplexity and kept.

    The model learns from all documents with quality 1 that are not toxic. Words are runs without ASCII
    white space, A-Z lowered. A null or empty text has no perplexity and is dropped; a null language
    is a language of its own. Without trusted documents all words are equally likely and only empty
    texts are dropped. Other columns of ``docs`` are ignored.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").dropna().distinct()
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    model = learned(plain.join(F.broadcast(good), "doc_id", "left_semi"), block_bytes)

    def score(batches):
        for b in by_bytes(batches, 1, HELD_BYTES):
            before, word, first = _pairs(b.column(1))
            at, place = _distinct(before, word)
            logs = np.log(_shares(model, before[at], word[at]))[place]
            n = np.diff(first)
            total = np.diff(np.concatenate([[0], np.cumsum(logs)])[first])
            mean = pa.array(np.exp(-total / np.maximum(n, 1)), mask=n == 0)
            yield pa.record_batch([b.column(0), b.column(2), pa.array(n), mean], ["doc_id", "lang", "n_words", "perplexity"])

    scores = saved(plain.mapInArrow(score, "doc_id long, lang string, n_words long, perplexity double"))
    level = F.percentile_approx(F.log("perplexity"), [0.5, 0.75], 10_000)
    usual = scores.groupBy(F.col("lang").alias("of")).agg(level.alias("q")).select("of", (F.get("q", F.lit(0)) + REACH * (F.get("q", F.lit(1)) - F.get("q", F.lit(0)))).alias("most"))
    kept = F.coalesce(F.log("perplexity") <= F.col("most") + 1e-9, F.lit(False))
    return scores.join(usual, F.col("lang").eqNullSafe(F.col("of")), "left").select("doc_id", "lang", "n_words", "perplexity", kept.alias("kept"))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under trusted text, and whether it is usual for its language."""
    return judged(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
