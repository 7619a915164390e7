"""Finds and removes passages of benchmark items in training documents.

The items' normalised words form a generalised suffix automaton. Each document streams its words
through it, which gives the longest match that ends at every word; where that reaches a window, the
window's words are a leak. Items lie in blocks of bounded size in the shared folder. Each task reads
one block after the other and has one automaton at a time, so neither the driver nor a task
holds more when the benchmark grows. Documents are not shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from airledger.llm.stored import shared_folder
from airledger.llm.text_arrays import PUNCTUATION, by_bytes, owners, utf8, words
from airledger.llm.text_groups import spans_to_mask

WINDOW_WORDS = 10
#: Bytes of item texts in one automaton.
BLOCK_BYTES = 1 << 20
#: Bytes of documents that a task streams through one automaton before it builds the next.
HELD_BYTES = 64 << 20
#: Bytes of documents whose words are taken apart at a time.
_SLICE_BYTES = 1 << 21
#: Documents whose words are leaked beyond this share are dropped whole.
COVERAGE_LIMIT = 0.5
FOUND = "__leaks"


class Automaton(NamedTuple):
    """Transitions, suffix links and longest lengths by state; the items of each window; the vocabulary."""

    steps: list[dict[int, int]]
    links: list[int]
    lengths: list[int]
    windows: dict[int, dict[tuple[int, ...], set[str]]]
    vocabulary: np.ndarray


def automaton(items: list[tuple[str, str]], window: int) -> Automaton:
    """The generalised suffix automaton of the items' words, with the items that hold each window."""
    w = words(*utf8(pa.array([t for _, t in items], pa.string())), PUNCTUATION, lower=True)
    vocabulary, codes = np.unique(w.codes, return_inverse=True)
    steps, links, lengths, windows = [{}], [-1], [0], defaultdict(lambda: defaultdict(set))
    for (name, _), a, b in zip(items, w.first[:-1], w.first[1:], strict=True):
        item, last = codes[a:b].tolist(), 0
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            windows[size][tuple(item[i : i + size])].add(name)
        for c in item:
            known = steps[last].get(c)
            if known is not None and lengths[known] == lengths[last] + 1:
                last = known
                continue
            split_only = known is not None
            new = None
            if not split_only:
                new = len(steps)
                steps.append({}), links.append(0), lengths.append(lengths[last] + 1)
            p = last
            while p >= 0 and c not in steps[p]:
                steps[p][c] = new
                p = links[p]
            if p >= 0:
                q = steps[p][c]
                if lengths[q] != lengths[p] + 1:
                    copy = len(steps)
                    steps.append(dict(steps[q])), links.append(links[q]), lengths.append(lengths[p] + 1)
                    links[q] = copy
                    while p >= 0 and steps[p].get(c) == q:
                        steps[p][c] = copy
                        p = links[p]
                    q = copy
                if new is not None:
                    links[new] = q
                last = q if split_only else new
            else:
                last = new
    return Automaton(steps, links, lengths, {k: dict(v) for k, v in windows.items()}, vocabulary)


def _matches(auto: Automaton, codes: list[int]):
    """Each window that occurs in the words: where it ends, its length and its items."""
    state = length = 0
    for i, c in enumerate(codes):
        while state and c not in auto.steps[state]:
            state = auto.links[state]
            length = auto.lengths[state]
        if c in auto.steps[state]:
            state, length = auto.steps[state][c], length + 1
        for size, known in auto.windows.items():
            if length >= size and (items := known.get(tuple(codes[i - size + 1 : i + 1]))):
                yield i + 1, size, items


def _hits(auto: Automaton, codes: np.ndarray, first: np.ndarray, items: list[set[str]]) -> np.ndarray:
    """Mark the leaked words and note each text's items; only stretches of known words are streamed."""
    hit = np.zeros(len(codes), bool)
    if not len(auto.vocabulary) or not len(codes):
        return hit
    at = np.minimum(np.searchsorted(auto.vocabulary, codes), len(auto.vocabulary) - 1)
    known, edge = auto.vocabulary[at] == codes, np.zeros(len(codes) + 1, bool)
    edge[first] = True
    begin, end = known & edge[:-1], known & edge[1:]
    begin[1:] |= known[1:] & ~known[:-1]
    end[:-1] |= known[:-1] & ~known[1:]
    a, b = np.flatnonzero(begin), np.flatnonzero(end) + 1
    long = b - a >= min(auto.windows)
    text = np.searchsorted(first, a[long], "right") - 1
    for s, e, t in zip(a[long].tolist(), b[long].tolist(), text.tolist(), strict=True):
        for stop, size, names in _matches(auto, at[s:e].tolist()):
            hit[s + stop - size : s + stop] = True
            items[t] |= names
    return hit


def _stored_blocks(items: DataFrame, block_bytes: int) -> tuple[str, int]:
    """Write the distinct items to the shared folder, one subfolder for each block; the folder and the number of blocks."""
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    folder, blocks = shared_folder(items), size // block_bytes + 1
    dealt = items.distinct().withColumn("block", F.pmod(F.xxhash64("name", "text"), F.lit(blocks)))
    dealt.repartition("block").write.partitionBy("block").parquet(folder)
    return folder, blocks


def _stored_items(folder: str, block: int) -> list[tuple[str, str]]:
    files, root = fs.FileSystem.from_uri(folder)
    found = files.get_file_info(fs.FileSelector(f"{root}/block={block}", allow_not_found=True))
    tables = [pq.ParquetFile(files.open_input_file(f.path)).read(["name", "text"]) for f in found if f.path.endswith(".parquet")]
    return sorted((r["name"], r["text"]) for t in tables for r in t.to_pylist())


def _held(batches, limit: int):
    """Lists of consecutive batches of at least ``limit`` bytes, the last one aside."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The documents with one more column at the end, a struct of n_words, n_hit, items and clean_text.

    Words are runs of letters, digits and characters beyond ASCII, A-Z lowered. A word is hit inside
    any occurrence of ``window`` consecutive words of an item; an item of fewer words is one window,
    one without words none. ``items`` lists the ids of the items found, as text and in its order;
    ``clean_text`` is the text without hit words and what stands between them. A null text has no
    words and stays null. Items without an id are left out; items that repeat an id count once.
    Without items nothing is hit. All columns of ``docs`` come back, whatever their names; the new one
    is named ``__leaks``, with as many underscores after it as no other column has.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col(item_text_col).alias("text")).dropna()
    folder, blocks = _stored_blocks(items, block_bytes)
    taken, name = {c.lower() for c in docs.columns}, FOUND
    while name in taken:
        name += "_"
    found = T._parse_datatype_string("n_words long, n_hit long, items array<string>, clean_text string")
    schema = T.StructType([*docs.schema.fields, T.StructField(name, found)])
    column = docs.columns.index(text_col)

    def cleaned(batch, w, hit, names):
        texts = batch.column(column)
        counts = np.diff(np.concatenate([[0], np.cumsum(hit)])[w.first]).astype(np.int64)
        if hit.any():
            data, offsets = utf8(texts)
            joined = np.flatnonzero(hit[1:] & hit[:-1] & (np.diff(owners(w.first)) == 0))
            gone = spans_to_mask(np.concatenate([w.starts[hit], w.ends[joined]]), np.concatenate([w.ends[hit], w.starts[joined + 1]]), len(data))
            clean = texts.to_pylist()
            for t in np.flatnonzero(counts):
                a, b = offsets[t], offsets[t + 1]
                clean[t] = data[a:b][~gone[a:b]].tobytes().decode()
            texts = pa.array(clean, pa.string())
        leaks = pa.StructArray.from_arrays([pa.array(np.diff(w.first)), pa.array(counts), pa.array([sorted(n) for n in names], pa.list_(pa.string())), texts.cast(pa.string())], ["n_words", "n_hit", "items", "clean_text"])
        return pa.RecordBatch.from_arrays([*batch.columns, leaks], [*batch.schema.names, name])

    def run(batches):
        built, auto = -1, None
        for held in _held(by_bytes(batches, column, _SLICE_BYTES), HELD_BYTES if blocks > 1 else 0):
            streams = [words(*utf8(b.column(column)), PUNCTUATION, lower=True) for b in held]
            hits = [np.zeros(len(w.codes), bool) for w in streams]
            found_items = [[set() for _ in range(len(b))] for b in held]
            for i in range(blocks):
                if built != i:
                    auto = None  # frees the last one first
                    built, auto = i, automaton(_stored_items(folder, i), window)
                if auto.windows:
                    for w, hit, names in zip(streams, hits, found_items, strict=True):
                        hit |= _hits(auto, w.codes, w.first, names)
            for batch, w, hit, names in zip(held, streams, hits, found_items, strict=True):
                yield cleaned(batch, w, hit, names)

    return docs.mapInArrow(run, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, limit: float = COVERAGE_LIMIT) -> DataFrame:
    """The documents with leaked passages cut out, without those that are leaked beyond the limit."""
    found = with_leaks(docs, benchmark)
    leaks = F.col(found.columns[-1])
    kept = found.where(leaks["n_hit"] <= limit * leaks["n_words"])
    return kept.select(*(leaks["clean_text"].alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and a digest of those items' ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id", f"{FOUND}.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
