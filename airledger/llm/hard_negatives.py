"""Mines hard negatives with Fagin's threshold algorithm over integer vectors.

Rows are dealt into cells, each some anchors against some candidates. A cell sorts its candidates once by
every dimension. An anchor reads these lists in step, from the high end where its own component is
positive and from the low end where it is negative, and scores each candidate when it first turns
up. What the last entries read would score together bounds all candidates not yet seen; once that bound
falls strictly below the last score that each of its windows still needs, the anchor is done. One search finds
the positives; their scores set the windows of the search for negatives. Each cell's few best are
then ranked across cells.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from airledger.llm.stored import saved

#: Anchors and candidates of a cell, on average.
CELL_ROWS = 4096
_POSITIVES = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES = f"{_POSITIVES}, negative_id long, negative_score long"


class Lists(NamedTuple):
    """Candidates and, for each dimension, their order and values from the highest component down."""

    vectors: np.ndarray
    order: np.ndarray
    values: np.ndarray


def sorted_lists(vectors: np.ndarray) -> Lists:
    order = np.argsort(-vectors, axis=0, kind="stable").T
    return Lists(vectors, np.ascontiguousarray(order), np.take_along_axis(vectors.T, order, axis=1))


def threshold_search(lists: Lists, anchor: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that may be among the ``k`` best scores from lows[i] to highs[i] of any window i, and their scores.

    ``seen`` marks candidates that take no part; it is changed.
    """
    n, up, down = len(seen), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
    rows, scores, depth, step = [], [], 0, max(1, n // max(1, len(anchor)))
    need = lows.astype(float)
    while depth < n and not seen.all():
        end = min(n, depth + step)
        met = np.zeros(n, bool)
        met[lists.order[up, depth:end]] = True
        met[lists.order[down, n - end : n - depth]] = True
        if not len(up) and not len(down):
            met[:] = True
        new = np.flatnonzero(met & ~seen)
        seen[new] = True
        rows.append(new)
        scores.append(lists.vectors[new] @ anchor)
        bound = lists.values[up, end - 1] @ anchor[up] + lists.values[down, n - end] @ anchor[down]
        if bound < highs.min():
            every = np.concatenate(scores)
            for i, (low, high) in enumerate(zip(lows, highs, strict=True)):
                inside = every[(every >= low) & (every <= high)]
                if len(inside) >= k:
                    need[i] = np.partition(inside, len(inside) - k)[len(inside) - k]
        if bound < need.min():
            break
        depth, step = end, 2 * step
    return (np.concatenate(rows), np.concatenate(scores)) if rows else (np.zeros(0, np.int64), np.zeros(0))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k highest scores, the smaller id first at equal scores."""
    if len(scores) > k:
        few = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return few[np.lexsort((ids[few], -scores[few]))[:k]]
    return np.lexsort((ids, -scores))


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Vectors as rows of equal width, short ones filled up with zeros, in a type that keeps all products exact."""
    parts = []
    for c in columns:
        arrays = c.combine_chunks()
        sizes = np.diff(arrays.offsets.to_numpy()) if len(arrays) else np.zeros(0, np.int64)
        parts.append((sizes, arrays.flatten().to_numpy(zero_copy_only=False)))
    width = max((int(s.max(initial=0)) for s, _ in parts), default=0)
    largest = np.prod([float(np.abs(v).max(initial=0)) for _, v in parts]) * max(width, 1)
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    out = []
    for sizes, values in parts:
        m = np.zeros((len(sizes), width), kind)
        m[np.arange(width) < sizes[:, None]] = values
        out.append(m)
    return out


def _positives(k: int):
    """The best candidates of each anchor's own label in one cell."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(anchors) and len(rows):
            mine, vectors = _matrices(anchors["vector"], rows["vector"])
            (own, own_label), (ids, labels) = ((t["id"].to_numpy(), t["label"].to_numpy()) for t in (anchors, rows))
            for label in np.unique(own_label):
                some = np.flatnonzero(labels == label)
                if not len(some):
                    continue
                lists, low, high = sorted_lists(vectors[some]), np.array([-np.inf]), np.array([np.inf])
                for a in np.flatnonzero(own_label == label):
                    at, scores = threshold_search(lists, mine[a], low, high, k, ids[some] == own[a])
                    best = _best(ids[some[at]], scores, k)
                    for column, values in zip(found, (np.full(len(best), own[a]), ids[some[at[best]]], scores[best]), strict=True):
                        column.append(values)
        return pa.table({n: pa.array(np.concatenate([np.zeros(0, np.int64), *c]).astype(np.int64)) for n, c in zip(("anchor_id", "positive_id", "positive_score"), found, strict=True)})

    return run


def _negatives(k: int, low_percent: int, high_percent: int):
    """The best candidates of other labels in one cell, for each positive's window of scores."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [[], [], [], [], []]
        if len(anchors) and len(rows):
            mine, vectors = _matrices(anchors["vector"], rows["vector"])
            ids, labels, lists = rows["id"].to_numpy(), rows["label"].to_numpy(), sorted_lists(vectors)
            for anchor, own, label, positives in zip(mine, anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist(), strict=True):
                lows = np.array([-(-low_percent * p["score"] // 100) for p in positives])
                highs = np.array([high_percent * p["score"] // 100 for p in positives])
                some = lows <= highs
                if not some.any():
                    continue
                at, scores = threshold_search(lists, anchor, lows[some], highs[some], k, labels == label)
                for p, low, high in zip(positives, lows, highs, strict=True):
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    best = inside[_best(ids[at[inside]], scores[inside], k)]
                    for column, values in zip(found, (*(np.full(len(best), x) for x in (own, p["id"], p["score"])), ids[at[best]], scores[best]), strict=True):
                        column.append(values)
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table({n: pa.array(np.concatenate([np.zeros(0, np.int64), *c]).astype(np.int64)) for n, c in zip(names, found, strict=True)})

    return run


def _in_cells(anchors: DataFrame, rows: DataFrame, search, schema: str) -> DataFrame:
    """Run ``search`` on every cell, so that each anchor meets each row once."""
    chunks, blocks = (max(1, -(-df.count() // CELL_ROWS)) for df in (anchors, rows))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("chunk", part(chunks)).withColumn("block", each(blocks))
    right = rows.withColumn("block", part(blocks)).withColumn("chunk", each(chunks))
    return left.groupBy("chunk", "block").cogroup(right.groupBy("chunk", "block")).applyInArrow(search, schema)


def hard_negatives(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    every: int = 50, scale: int = 256, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
) -> DataFrame:
    """One row for each negative: anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Components become floor(scale * x) and scores are integer inner products. Anchors are rows whose id
    ``every`` divides, their positives the best ``positives`` other rows of their label. For each positive the
    best ``negatives`` rows of other labels count whose scores lie between the two percentages of its own.
    Higher scores come first, then smaller ids. Rows with a null id, label or vector, or a component that
    is null or not finite, take no part; a shorter vector counts as filled up with zeros. Of rows that repeat
    an id one takes part, that with the smallest label, then vector. Other columns are ignored.
    """
    whole = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    plain = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    known = plain.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & whole)
    rows = known.select("id", F.struct("label", F.transform("v", lambda x: F.floor(x * scale)).alias("vector")).alias("row"))
    rows = saved(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    anchors = rows.where(F.col("id") % every == 0)
    near = _in_cells(anchors, rows, _positives(positives), _POSITIVES)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives)
    lists = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    hard = _in_cells(saved(anchors.join(lists, "id")), rows, _negatives(negatives, low_percent, high_percent), _NEGATIVES)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
