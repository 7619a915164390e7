"""Texts dealt into groups, and packed key lists that groups exchange through shards.

Finding what repeats across a corpus needs every position of every text compared with all others.
Rather than one row for each position, each group of texts sends one packed list of distinct keys
to each shard, so a passage that a third of the texts share costs at most one entry for each
group. The shards answer in the same form, and the groups go through their texts again. The texts
are shuffled once: each later step reads the same exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

GROUP = "__group"
#: One packed list on its way from a group to a shard or back.
PACKED = f"__shard int, {GROUP} int, keys binary, marks binary"
_PACKED_ARROW = pa.schema([("__shard", pa.int32()), (GROUP, pa.int32()), ("keys", pa.binary()), ("marks", pa.binary())])
#: Text for each shard, at most: a group or shard is held in memory at once, so larger tables get more of them.
SHARD_BYTES = 16 << 20
NO_ID = np.iinfo(np.int64).max


def shard_count(df: DataFrame) -> int:
    """As many shards as shuffle partitions, which the user sizes to the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def shards_for(df: DataFrame, text_col: str = "text") -> int:
    """As many shards as shuffle partitions, or more if one would get over ``SHARD_BYTES`` of text."""
    size = df.select(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(shard_count(df), -(-size // SHARD_BYTES))


def grouped(df: DataFrame, id_col: str, shards: int) -> DataFrame:
    """The rows dealt into groups by id, two for each shard, shuffled once for all later steps."""
    return df.withColumn(GROUP, F.pmod(F.xxhash64(F.col(id_col)), F.lit(2 * shards)).cast("int")).repartition(shards, GROUP)


def ids(table: pa.Table, id_col: str) -> np.ndarray:
    """The ids as integers; a null id counts as the largest."""
    return table[id_col].cast(pa.int64()).fill_null(NO_ID).to_numpy()


def by_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """For sorted keys, where each shard's range of keys begins and ends."""
    width = (1 << 64) // shards + 1
    return np.searchsorted(keys, np.array([min(i * width, (1 << 64) - 1) for i in range(shards)] , np.uint64)).tolist() + [len(keys)]


def packed(rows: list[tuple[int, int, bytes, bytes]]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else ([], [], [], [])
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, _PACKED_ARROW.types, strict=True)], schema=_PACKED_ARROW)


def short(keys: np.ndarray) -> bytes:
    """The upper six bytes of each key; its shard tells about the rest of what distinguishes it."""
    return (keys >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unshort(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def first_ids(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the smallest id of each, and whether it has several ids."""
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if not len(at):
        return keys, owner, np.zeros(0, bool)
    low = np.minimum.reduceat(owner, at)
    return keys[at], low, np.maximum.reduceat(owner, at) != low


def found(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Index of each key in the sorted known keys, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def exchange(requests: DataFrame, answer) -> DataFrame:
    """Bring each shard's lists together and run ``answer`` on them; it gives lists for the groups."""

    def run(table: pa.Table) -> pa.Table:
        return packed(answer(table[GROUP].to_pylist(), table["keys"].to_pylist(), table["marks"].to_pylist()))

    return requests.groupBy("__shard").applyInArrow(run, PACKED)


def _runs(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    every = every[order]
    at = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    return order, at, np.diff(np.append(at, len(every)))


def answer_shared(groups: list[int], keys: list[bytes], marks: list[bytes]) -> list[tuple[int, int, bytes, bytes]]:
    """Keys that several texts hold, at least one of them as an anchor; to each group those it sent.

    Marks: bit 0, some text of the group holds the key as an anchor; bit 1, several texts hold it.
    """
    lists = [unshort(k) for k in keys]
    order, at, size = _runs(lists)
    bits = np.bitwise_or.reduceat(np.frombuffer(b"".join(marks), np.uint8)[order], at)
    hit = np.empty(len(order), bool)
    hit[order] = np.repeat(((bits & 1) > 0) & ((size > 1) | ((bits & 2) > 0)), size)
    ends = np.cumsum([0, *map(len, lists)])
    return [(0, g, short(k[hit[a:b]]), b"") for g, k, a, b in zip(groups, lists, ends[:-1], ends[1:], strict=True) if hit[a:b].any()]


def answer_first(groups: list[int], keys: list[bytes], marks: list[bytes]) -> list[tuple[int, int, bytes, bytes]]:
    """The smallest id that holds each key, to each group that has only larger ones."""
    lists, own = [np.frombuffer(k, np.uint64) for k in keys], np.frombuffer(b"".join(marks), np.int64)
    order, at, size = _runs(lists)
    low = np.empty(len(order), np.int64)
    low[order] = np.repeat(np.minimum.reduceat(own[order], at), size)
    later, ends = low < own, np.cumsum([0, *map(len, lists)])
    return [(0, g, k[m].tobytes(), low[a:b][m].tobytes()) for g, k, a, b in zip(groups, lists, ends[:-1], ends[1:], strict=True) if (m := later[a:b]).any()]


def per_group(texts: DataFrame, make, schema: str = PACKED) -> DataFrame:
    """Run ``make`` on each group of texts."""
    return texts.groupBy(GROUP).applyInArrow(make, schema)


def with_answers(texts: DataFrame, answers: DataFrame, make, schema: str) -> DataFrame:
    """Run ``make`` on each group of texts together with the lists that came back to it."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return make(left, right["keys"].to_pylist(), right["marks"].to_pylist())

    return texts.groupBy(GROUP).cogroup(answers.groupBy(GROUP)).applyInArrow(run, schema)


def joined(parts: list[bytes], dtype=np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(parts), dtype)


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """True wherever a position lies in one of the spans."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1], dtype=np.int32, out=change[:-1]) > 0


def rebuilt(data: np.ndarray, keep: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept bytes of all texts and where each text now begins."""
    total = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], total[offsets]


def slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        yield data[a:b].tobytes()
