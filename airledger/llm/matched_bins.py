"""Packs tokenised documents into as few training windows as possible by matching large pieces.

At most two pieces above a third of the window fit together. Going from long to short, each takes
the longest partner that still fits; shorter pieces then go, again from long to short, where they
leave the least room. Which pieces go together depends only on how many there are of each length,
so the plan is made from these counts, no more than the window has tokens. A piece finds its place by
its number among all pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from airledger.llm.packing import _tokenizer, token_ids
from airledger.llm.stored import saved
from airledger.llm.text_arrays import by_bytes

WINDOW_TOKENS = 2048
END_ID = 0
_RANK_BITS = 48
_MEASURED = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


class Run(NamedTuple):
    """Pieces of one length from number ``first`` on: ``each`` of them to a window, from ``offset`` on."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


def plan_windows(counts: dict[int, int], window: int) -> list[Run]:
    """Where all pieces go, given how many there are of each length."""
    left, used, runs, sequences = [counts.get(n, 0) for n in range(window + 1)], [0] * (window + 1), [], 0
    open_windows, present = defaultdict(list), 0

    def put(length: int, n: int, sequence: int, each: int, room: int) -> None:
        runs.append(Run(length, used[length], sequence, each, window - room))
        used[length] += n
        left[length] -= n

    def leave(room: int, sequence: int, n: int) -> int:
        if room:
            open_windows[room].append((sequence, n))
        return present | (1 << room if room else 0)

    large = window // 3
    for length in range(window, large, -1):
        while left[length]:
            partner = next((p for p in range(min(length, window - length), large, -1) if left[p] > (p == length)), None)
            n = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            put(length, n, sequences, 1, window)
            room = window - length
            if partner:
                put(partner, n, sequences, 1, room)
                room -= partner
            present = leave(room, sequences, n)
            sequences += n
    for length in range(large, 0, -1):
        while n := left[length]:
            fits = present >> length << length
            if fits:
                room = (fits & -fits).bit_length() - 1
                sequence, free = open_windows[room].pop()
                if not open_windows[room]:
                    present &= ~(1 << room)
            else:
                room, sequence, free = window, sequences, -(-n // (window // length))
                sequences += free
            each = min(room // length, n)
            taken = min(free, n // each)
            put(length, taken * each, sequence, each, room)
            present = leave(room - each * length, sequence, taken)
            if free > taken:
                present = leave(room, sequence + taken, free - taken)
    return runs


def _measured(definition, window: int):
    """The pieces of each document, numbered by length within the task."""

    def run(batches):
        tokenizer, task, seen = _tokenizer(definition.value), TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for b in by_bytes(batches, 1):
            ids, first, _, _ = token_ids(tokenizer, b.column(1))
            ids[first[1:] - 1] = END_ID
            raw, total = ids.astype("<u4").tobytes(), np.diff(first)
            pieces = -(-total // window)
            doc = np.repeat(np.arange(len(b)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * window
            length = np.minimum(total[doc] - start, window)
            begin = first[doc] + start
            checks = [zlib.crc32(raw[4 * s : 4 * e]) for s, e in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            order = np.argsort(length, kind="stable")
            sizes = np.bincount(length, minlength=window + 1)
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(seen, sizes)
            seen += sizes
            columns = [pa.array(piece, pa.int32()), *map(pa.array, (start, length)), pa.array(checks, pa.int64()), pa.array(np.full(len(doc), task, np.int32)), pa.array(nth)]
            yield pa.record_batch([b.column(0).take(pa.array(doc)), *columns], ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return run


def _placed(runs: list[Run]):
    """Give each numbered piece its window and its place there."""
    length, first, sequence, each, offset = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    begins = (length << _RANK_BITS) | first

    def run(batches):
        for b in batches:
            size, number = (b.column(c).to_numpy() for c in ("length", "number"))
            r = np.searchsorted(begins, (size << _RANK_BITS) | number, "right") - 1
            window, place = np.divmod(number - first[r], each[r])
            placed = [pa.array(sequence[r] + window), pa.array(offset[r] + place * size)]
            yield pa.record_batch([*b.columns[:5], *placed], [*b.schema.names[:5], "sequence_id", "offset"])

    return run


def pack_matched(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_TOKENS) -> DataFrame:
    """One row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Every document is its token ids followed by the end id, so an empty or null text is one token.
    Documents longer than ``window`` are cut into pieces of that many ids and a rest. A null id stays
    null, repeated rows are packed once each, and an empty table gives no rows. Other columns of
    ``docs`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = saved(plain.mapInArrow(_measured(definition, window), _MEASURED))
    counts = saved(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    runs = plan_windows({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, window)
    numbered = pieces.join(before, ["length", "task"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("number"))
    return numbered.mapInArrow(_placed(runs), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def matched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few windows as possible with the tokenizer in ``TOKENIZER_DIR``."""
    return pack_matched(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
