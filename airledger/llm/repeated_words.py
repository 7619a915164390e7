"""Removes passages of words that an earlier document already holds.

Every document is a reference for the later ones. Its words are cut into fixed blocks that do not
overlap and are indexed; every rolling window of a block's length, in every document, probes that
index. A block of half a window always lies whole inside any repeated window, whatever the two
alignments, so no repeat is missed. Around each hit the windows are extended and compared in full:
the first document that holds a window keeps its words, later ones lose them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from airledger.llm import text_groups as tg
from airledger.llm.text_arrays import grams, owners, utf8, words

WINDOW_WORDS = 13


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row for each document: its id, n_words, n_removed and the kept words joined by one space.

    Words are runs of characters other than ASCII white space, compared as they are. A word goes if
    a window of ``window`` consecutive words covers it whose words also stand in a row in a document
    with a smaller id. A null or empty text has no words and gives an empty text. A null id counts
    as the largest; rows that repeat an id are one document when compared, so they never remove each
    other's words. Other columns of ``docs`` are ignored.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    shards, block = tg.shards_for(plain), max(1, (window + 1) // 2)
    texts = tg.grouped(plain, "doc_id", shards)

    def probes(table: pa.Table) -> pa.Table:
        w = words(*utf8(table["text"]))
        keys, at = grams(w.codes, w.first, block)
        owner = owners(w.first)[at]
        anchor = (at - w.first[owner]) % block == 0
        keys >>= np.uint64(16)
        keys <<= np.uint64(16)
        anchors = np.unique(keys[anchor])
        keys, _, several = tg.first_ids(keys, owner)
        marks = ((tg.found(keys, anchors) >= 0) + 2 * several).astype(np.uint8)
        cut, group = tg.by_shard(keys, shards), table[tg.GROUP][0].as_py()
        return tg.packed([(i, group, tg.short(keys[a:b]), marks[a:b].tobytes()) for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if b > a])

    def extended(table: pa.Table, keys: list[bytes], _: list[bytes]) -> pa.Table:
        if not len(table) or not keys:
            return tg.packed([])
        w, hits = words(*utf8(table["text"])), np.sort(tg.unshort(b"".join(keys)))
        short, at = grams(w.codes, w.first, block)
        hit = np.zeros(len(w.codes) + 1, np.int64)
        hit[at + 1] = tg.found((short >> np.uint64(16)) << np.uint64(16), hits) >= 0
        hit = np.cumsum(hit)
        full, at = grams(w.codes, w.first, window)
        near = hit[at + window - block + 1] > hit[at]
        keys, low, _ = tg.first_ids(full[near], tg.ids(table, "doc_id")[owners(w.first)[at[near]]])
        cut, group = tg.by_shard(keys, shards), table[tg.GROUP][0].as_py()
        return tg.packed([(i, group, keys[a:b].tobytes(), low[a:b].tobytes()) for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if b > a])

    out = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.binary())])

    def cleaned(table: pa.Table, keys: list[bytes], marks: list[bytes]) -> pa.Table:
        if not len(table):
            return out.empty_table()
        data, offsets = utf8(table["text"])
        w, own = words(data, offsets), tg.ids(table, "doc_id")
        full, at = grams(w.codes, w.first, window)
        owner = own[owners(w.first)[at]]
        local, low, several = tg.first_ids(full, owner)
        local, low = local[several], low[several]
        known, first = tg.joined(keys), tg.joined(marks, np.int64)
        order = np.argsort(known)
        known, first = known[order], first[order]
        covered = np.zeros(len(full), bool)
        for table_keys, table_low in ((local, low), (known, first)):
            i = tg.found(full, table_keys)
            covered |= (i >= 0) & (np.append(table_low, tg.NO_ID)[i] < owner)
        gone = tg.spans_to_mask(at[covered], at[covered] + window, len(w.codes))
        s, e = w.starts[~gone], w.ends[~gone]
        keep = tg.spans_to_mask(s, np.minimum(e + 1, len(data)), len(data))
        edge = np.isin(e, offsets)
        keep[e[edge & (e < len(data))]] = False
        keep[s] = True
        spaced = data.copy()
        spaced[e[e < len(data)]] = np.where(edge[e < len(data)], spaced[e[e < len(data)]], 32)
        kept, cut = tg.rebuilt(spaced, keep, offsets)
        n_words, removed = np.diff(w.first), np.diff(np.concatenate([[0], np.cumsum(gone)])[w.first])
        texts = [t.rstrip(b" ") for t in tg.slices(kept, cut)]
        return pa.table([table["doc_id"].cast(pa.int64()), pa.array(n_words), pa.array(removed.astype(np.int64)), pa.array(texts, pa.binary())], schema=out)

    shared = tg.exchange(tg.per_group(texts, probes), tg.answer_shared)
    first = tg.exchange(tg.with_answers(texts, shared, extended, tg.PACKED), tg.answer_first)
    result = tg.with_answers(texts, first, cleaned, "doc_id long, n_words long, n_removed long, kept_text binary")
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document earlier documents already hold, with a digest of the rest."""
    kept = remove_repeated_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
