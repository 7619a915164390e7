"""Packs tokenised documents into training windows, next to documents with similar words.

Documents are sorted by which of some sampled documents they resemble most, second most and so on,
and cut into shards of equal size, so similar ones share a shard and a large group of them fills
several. Each shard holds an inverted index of its documents' words with BM25 weights; how rare a
word is, is counted over all documents. Documents longer than a window fill whole windows of their own; what is left of each
is a seed or a neighbour. Going from long to short, a seed asks the index with all its words and
takes the nearest unused neighbours that fit; pieces that share no word with it fill what remains.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from airledger.llm.stored import saved
from airledger.llm.text_arrays import mixed, owners, utf8, words
from airledger.llm.text_groups import found, shard_count

WINDOW_TOKENS = 2048
END_ID = 1
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 2_000_000
_seen: dict[str, tuple | None] = {}
_K1, _B = 1.2, 0.75
#: Words share this many counters of documents, as a power of two, sent in so many parts.
_COUNTER_BITS, _PARTS = 22, 64
#: Sampled documents that others are compared with, and how many of the most alike order a document.
PIVOTS, _RANKS = 256, 4
#: Numbers that sum up a document's words for this comparison.
_SKETCH = 256
_ROWS = "doc_id long, doc_tokens long, checks binary, terms binary, counts binary"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    _seen.clear()
    return Tokenizer.from_str(definition)


def token_ids(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all texts with the end id after each, where each text begins, and its words.

    The tokenizer splits at white space, so each distinct word is encoded once and remembered.
    """
    data, offsets = utf8(texts)
    w = words(data, offsets)
    codes, at, place = np.unique(w.codes, return_index=True, return_inverse=True)
    known, begin, sizes, pool = _seen.get("words") or (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.array([END_ID], np.uint32))
    new = found(codes, known) < 0
    if new.any():
        plain = [data[a:b].tobytes().decode() for a, b in zip(w.starts[at[new]].tolist(), w.ends[at[new]].tolist(), strict=True)]
        lists = [e.ids for e in tokenizer.encode_batch_fast(plain, add_special_tokens=False)]
        more = np.array([len(x) for x in lists])
        known, begin, sizes = np.concatenate([known, codes[new]]), np.concatenate([begin, len(pool) + np.cumsum(more) - more]), np.concatenate([sizes, more])
        pool, order = np.concatenate([pool, np.array([i for x in lists for i in x], np.uint32)]), np.argsort(known, kind="stable")
        known, begin, sizes = known[order], begin[order], sizes[order]
        _seen["words"] = (known, begin, sizes, pool) if len(known) < REMEMBERED_WORDS else None
    which = found(codes, known)
    order = np.insert(place, w.first[1:], len(codes))
    size = np.append(sizes[which], 1)[order]
    total = np.concatenate([[0], np.cumsum(size)])
    ids = pool[np.repeat(np.append(begin[which], 0)[order] - total[:-1], size) + np.arange(total[-1])]
    return ids, total[w.first + np.arange(len(w.first))], w.codes, w.first


class Corpus(NamedTuple):
    """How many documents there are, their mean number of words, and how many hold the words of each counter."""

    documents: int
    mean_words: float
    holders: np.ndarray

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        """BM25's inverse document frequency of each word."""
        df = np.minimum(self.holders[terms >> np.uint32(32 - _COUNTER_BITS)], self.documents)
        return np.log(1 + (self.documents - df + 0.5) / (df + 0.5))


def _held(batches):
    """This task's counters in parts, with its numbers of documents and words."""
    holders, documents, total = np.zeros(1 << _COUNTER_BITS, np.int32), 0, 0
    for b in batches:
        terms = np.frombuffer(b"".join(b.column(0).to_pylist()), np.uint32)
        np.add.at(holders, terms >> np.uint32(32 - _COUNTER_BITS), 1)
        documents, total = documents + len(b), total + int(np.frombuffer(b"".join(b.column(1).to_pylist()), np.uint8).sum(dtype=np.int64))
    for part, counters in enumerate(holders.reshape(_PARTS, -1) if documents else []):
        at = np.flatnonzero(counters).astype(np.int32)
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([at.tobytes()]), pa.array([counters[at].tobytes()]), pa.array([documents]), pa.array([total])], ["part", "at", "n", "documents", "words"])


def _added(table: pa.Table) -> pa.Table:
    at, n = (np.frombuffer(b"".join(table[c].to_pylist()), np.int32) for c in ("at", "n"))
    sums = np.minimum(np.bincount(at, n, (1 << _COUNTER_BITS) // _PARTS), np.iinfo(np.int32).max).astype(np.int32)
    return pa.table({"part": table["part"][:1], "at": [b""], "n": [sums.tobytes()], "documents": [sum(table["documents"].to_pylist())], "words": [sum(table["words"].to_pylist())]})


def corpus_counts(measured: DataFrame) -> Corpus:
    """Counts over the words of all documents."""
    schema = "part int, at binary, n binary, documents long, words long"
    rows = sorted(measured.select("terms", "counts").mapInArrow(_held, schema).groupBy("part").applyInArrow(_added, schema).collect())
    if not rows:
        return Corpus(0, 0.0, np.zeros(1 << _COUNTER_BITS, np.int32))
    return Corpus(rows[0].documents, rows[0].words / rows[0].documents, np.concatenate([np.frombuffer(r.n, np.int32) for r in rows]))


def sketches(terms: list[bytes], counts: list[bytes], corpus: Corpus) -> np.ndarray:
    """One unit vector for each document; their products estimate how alike the documents' weighted words are."""
    doc = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
    words, tf = np.frombuffer(b"".join(terms), np.uint32), np.frombuffer(b"".join(counts), np.uint8).astype(float)
    spread = mixed(words.astype(np.uint64))
    weight = corpus.rarity(words) * tf * (_K1 + 1) / (tf + _K1) * np.where(spread >> np.uint64(63), 1, -1)
    out = np.bincount(doc * _SKETCH + (spread % np.uint64(_SKETCH)).astype(np.int64), weight, len(counts) * _SKETCH).reshape(-1, _SKETCH)
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _chained(pivots: np.ndarray) -> np.ndarray:
    """The pivots in a row, each followed by the one left that is most like it."""
    alike, chain = pivots @ pivots.T, [0]
    alike[:, 0] = -2
    while len(chain) < len(pivots):
        chain.append(int(alike[chain[-1]].argmax()))
        alike[:, chain[-1]] = -2
    return pivots[chain]


def _ordered(known):
    """Add each document's place in the order of likeness, and a number that parts equal places."""

    def run(batches):
        corpus, pivots = known.value
        seen = TaskContext.get().partitionId() << 32
        for whole in batches:
            for at in range(0, len(whole), 2000):
                b = whole.slice(at, 2000)
                alike = sketches(b.column(3).to_pylist(), b.column(4).to_pylist(), corpus) @ pivots.T
                place = np.zeros(len(b), np.int64)
                for _ in range(_RANKS):
                    best = alike.argmax(axis=1)
                    alike[np.arange(len(b)), best] = -2
                    place = place * len(pivots) + best
                salt = mixed(np.arange(seen, seen + len(b), dtype=np.uint64)).view(np.int64)
                seen += len(b)
                yield pa.record_batch([*b.columns, pa.array(place), pa.array(salt)], [*b.schema.names, "place", "salt"])

    return run


def sampled(measured: DataFrame, corpus: Corpus) -> np.ndarray:
    """Sketches of the documents with which all others are compared."""
    one_in = max(1, corpus.documents // PIVOTS)
    rows = measured.where(F.pmod(F.xxhash64("doc_id", "doc_tokens"), F.lit(one_in)) == 0).select("terms", "counts").limit(2 * PIVOTS).collect()
    return _chained(sketches([r.terms for r in rows], [r.counts for r in rows], corpus)) if rows else np.zeros((1, _SKETCH), np.float32)


def by_likeness(measured: DataFrame, known, shards: int) -> DataFrame:
    """The documents dealt into shards of about equal size, similar ones together.

    ``known`` is a broadcast pair of the corpus counts and the sampled sketches.
    """
    return measured.mapInArrow(_ordered(known), f"{_ROWS}, place long, salt long").repartitionByRange(shards, "place", "salt")


def _measured(definition, window: int):
    def run(batches):
        tokenizer = _tokenizer(definition.value)
        for whole in batches:
            for at in range(0, len(whole), 2000):
                b = whole.slice(at, 2000)
                ids, first, codes, word_first = token_ids(tokenizer, b.column(1))
                raw, checks = ids.astype("<u4").tobytes(), []
                for s, e in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                    checks.append(np.array([zlib.crc32(raw[4 * i : 4 * min(i + window, e)]) for i in range(s, e, window)], np.uint32).tobytes())
                keys = (owners(word_first).astype(np.uint64) << np.uint64(32)) | (codes >> np.uint64(32))
                keys, counts = np.unique(keys, return_counts=True)
                cut = np.searchsorted(keys, np.arange(len(b) + 1, dtype=np.uint64) << np.uint64(32)).tolist()
                terms, counts = keys.astype(np.uint32), np.minimum(counts, 255).astype(np.uint8)
                spans = list(zip(cut[:-1], cut[1:], strict=True))
                yield pa.record_batch(
                    [b.column(0), pa.array(np.diff(first)), pa.array(checks, pa.binary()), pa.array([terms[x:y].tobytes() for x, y in spans], pa.binary()), pa.array([counts[x:y].tobytes() for x, y in spans], pa.binary())],
                    ["doc_id", "doc_tokens", "checks", "terms", "counts"],
                )

    return run


def _index(terms: list[bytes], counts: list[bytes], corpus: Corpus) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """BM25 postings: where each word's begin, their documents and weights; each document's words."""
    sizes = np.array([len(c) for c in counts])
    doc = np.repeat(np.arange(len(sizes)), sizes)
    tf = np.frombuffer(b"".join(counts), np.uint8).astype(float)
    known, word, df = np.unique(np.frombuffer(b"".join(terms), np.uint32), return_inverse=True, return_counts=True)
    norm = _K1 * (1 - _B + _B * np.bincount(doc, tf, len(sizes)) / max(corpus.mean_words, 1e-9))
    idf = corpus.rarity(known)
    weight = idf[word] * tf * (_K1 + 1) / (tf + norm[doc])
    order = np.argsort(word, kind="stable")
    return np.concatenate([[0], np.cumsum(df)]), doc[order], weight[order], np.split(word, np.cumsum(sizes)[:-1])


def fill_windows(lengths: list[int], terms: list[bytes], counts: list[bytes], window: int, corpus: Corpus) -> list[list[int]]:
    """Put pieces shorter than a window together: a seed, its nearest unused neighbours, then what fits.

    Seeds look only among documents that are unused and short enough. The index is narrowed to these
    again whenever a fifth of them are used or seeds have room for longer ones.
    """
    *index, queries = _index(terms, counts, corpus)
    size_of = np.array(lengths, np.int64)
    free, stacks, present, out = size_of > 0, [[] for _ in range(window + 1)], 0, []
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    for i in reversed(order):
        if free[i]:
            stacks[lengths[i]].append(i)
            present |= 1 << lengths[i]
    longest = indexed = -1
    for seed in order:
        if not free[seed]:
            continue
        if window - lengths[seed] > longest or np.count_nonzero(fits & free) < 0.8 * indexed:
            longest = window - lengths[seed] + window // 16
            fits = free & (size_of <= longest)
            indexed, kept = np.count_nonzero(fits), fits[index[1]]
            first, doc, weight = np.concatenate([[0], np.cumsum(kept)])[index[0]], index[1][kept], index[2][kept]
        free[seed], row, room = False, [seed], window - lengths[seed]
        if room and len(queries[seed]):
            begin, end = first[queries[seed]], first[queries[seed] + 1]
            some = end > begin
            spans = [slice(a, b) for a, b in zip(begin[some].tolist(), end[some].tolist(), strict=True)] or [slice(0)]
            score = np.bincount(np.concatenate([doc[s] for s in spans]), np.concatenate([weight[s] for s in spans]), len(lengths))
            score[~free] = 0
            while room:
                score[size_of > room] = 0
                i = int(score.argmax())
                if score[i] <= 0:
                    break
                free[i], score[i], room = False, 0, room - lengths[i]
                row.append(i)
        while room and (size := (present & ((2 << room) - 1)).bit_length() - 1) > 0:
            stack = stacks[size]
            while stack and not free[stack[-1]]:
                stack.pop()
            if not stack:
                present &= ~(1 << size)
                continue
            free[stack[-1]], room = False, room - size
            row.append(stack.pop())
        out.append(row)
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_TOKENS) -> DataFrame:
    """One row for each piece: its document and place there, the window that holds it and its place there.

    Every document is its token ids followed by the end id, so an empty or null text is one token.
    Each id lies in exactly one piece. Windows hold at most ``window`` ids. A null id stays null and
    repeated rows are packed once each. Other columns of ``docs`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    measured = saved(plain.mapInArrow(_measured(definition, window), _ROWS))
    corpus = corpus_counts(measured)
    known = docs.sparkSession.sparkContext.broadcast((corpus, sampled(measured, corpus)))

    def pack(batches):
        table = pa.Table.from_batches(parts) if (parts := list(batches)) else None
        if not table:
            return
        table = table.take(pa.array(np.lexsort([table["salt"].to_numpy(), table["place"].to_numpy()])))
        total = table["doc_tokens"].to_numpy()
        whole, left = total // window, (total % window).tolist()
        checks = [np.frombuffer(c, np.uint32) for c in table["checks"].to_pylist()]
        rows, sequence = [], TaskContext.get().partitionId() << 40
        for i in np.flatnonzero(whole).tolist():
            for k in range(whole[i]):
                rows.append((i, k * window, window, checks[i][k], sequence, 0))
                sequence += 1
        for row in fill_windows(left, table["terms"].to_pylist(), table["counts"].to_pylist(), window, known.value[0]):
            offset = 0
            for i in row:
                rows.append((i, whole[i] * window, left[i], checks[i][-1], sequence, offset))
                offset += left[i]
            sequence += 1
        i, start, length, check, sequences, offset = np.array(rows, np.int64).reshape(-1, 6).T
        pieces = pa.table([table["doc_id"].take(pa.array(i)), *map(pa.array, (start, length, check, total[i], sequences, offset))], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        yield from pieces.to_batches(10_000)

    return by_likeness(measured, known, shard_count(docs)).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training windows with the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
