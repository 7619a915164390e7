"""Scores texts with a hidden Markov model of words, trained on the corpus.

Words fall into a fixed number of classes by fingerprint. Latent states emit classes, and a class
emits its words by their smoothed counts. Baum-Welch trains the states: every partition of the
training texts yields expected counts, which are summed by block of classes. A text's likelihood is
exact: each stretch of words becomes a scaled transfer matrix, and the matrices are chained.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from airledger.llm import text_groups as tg
from airledger.llm.stored import saved
from airledger.llm.text_arrays import by_bytes, utf8, words

STATES = 6
CLASSES = 1 << 16
ROUNDS = 5
_STRETCH = 64
_BLOCKS = 16
#: For each block of classes, the counts of so many tasks are summed first, in so many sums at most, then these.
_TASKS_A_SUM = 8
_FIRST_SUMS = 8
_SLICE_BYTES = 1 << 21
_END = np.uint64(0x5EED5EED5EED5EED)
_SHIFT = np.uint64(48)


def _sequences(texts) -> tuple[np.ndarray, np.ndarray]:
    """Word fingerprints of each text, A-Z lowered, with the end token after each."""
    w = words(*utf8(texts), lower=True)
    return np.insert(w.codes, w.first[1:], _END), w.first + np.arange(len(w.first))


def _stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of stretches of words within one text, and each text's first stretch."""
    count = -(-np.diff(first) // _STRETCH)
    head = np.concatenate([[0], np.cumsum(count)])
    start = np.repeat(first[:-1], count) + _STRETCH * (np.arange(head[-1]) - np.repeat(head[:-1], count))
    return start, np.minimum(_STRETCH, np.repeat(first[1:], count) - start), head


def _expected(classes: np.ndarray, start: np.ndarray, size: np.ndarray, heads: np.ndarray, begin: np.ndarray, usual: np.ndarray, steps: np.ndarray, emit: np.ndarray):
    """Expected emissions, transitions and first states of stretches under the current model.

    Only stretches at the head of a text tell about first states; the others start from the usual ones.
    """
    emissions, moves, firsts = np.zeros((CLASSES, len(begin))), np.zeros_like(steps), np.zeros_like(begin)
    order = np.argsort(-size, kind="stable")
    start, size, heads = start[order], size[order], heads[order]
    live = np.searchsorted(-size, -np.arange(1, _STRETCH + 1), "right")
    ahead, seen = [], []
    for t in range(int(size[0]) if len(size) else 0):
        c = classes[start[: live[t]] + t]
        a = (ahead[-1][: live[t]] @ steps if t else np.where(heads[:, None], begin, usual)) * emit[c]
        a /= a.sum(axis=1, keepdims=True)
        ahead.append(a), seen.append(c)
    back, shares = None, []
    for t in reversed(range(len(ahead))):
        later = np.ones((live[t], len(begin)))
        if back is not None and len(back):
            later[: len(back)] = back @ steps.T
            joint = ahead[t][: len(back)]
            scale = (joint * later[: len(back)]).sum(axis=1, keepdims=True)
            moves += (joint / scale).T @ back * steps
        share = ahead[t] * later
        share /= share.sum(axis=1, keepdims=True)
        shares.append(share)
        back = emit[seen[t]] * later
        back /= back.sum(axis=1, keepdims=True)
        firsts = share[heads].sum(axis=0) if t == 0 else firsts
    if shares:
        seen, share = np.concatenate(seen[::-1]), np.concatenate(shares)
        emissions = np.stack([np.bincount(seen, share[:, k], CLASSES) for k in range(len(begin))], axis=1)
    return emissions, moves, firsts


def _first_sum(task: int) -> int:
    """Neighbouring tasks share a sum, so that a few tasks leave one sum and not as many as there are tasks."""
    return task // _TASKS_A_SUM % _FIRST_SUMS


def train(texts: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First-state, transition and class-emission probabilities from the column ``text``.

    The model has a fixed size, whatever the corpus; the expected counts behind it cover every word.
    """
    sc, random = texts.sparkSession.sparkContext, np.random.default_rng(7)
    begin, steps = np.full(states, 1 / states), np.full((states, states), 0.05 / max(1, states - 1))
    np.fill_diagonal(steps, 0.95 if states > 1 else 1.0)
    emit, usual = np.exp(random.normal(0, 0.5, (CLASSES, states))), begin
    for _ in range(rounds):
        model = sc.broadcast((begin, usual, steps, emit / emit.sum(axis=0)))

        def count(batches, model=model):
            total = None
            for batch in by_bytes(batches, 0, _SLICE_BYTES):
                codes, first = _sequences(batch.column(0))
                start, size, _ = _stretches(first)
                part = _expected((codes >> _SHIFT).astype(np.int64), start, size, np.isin(start, first), *model.value)
                total = part if total is None else tuple(a + b for a, b in zip(total, part, strict=True))
            if total is not None:
                blocks = [b.tobytes() for b in np.split(total[0], _BLOCKS)] + [np.vstack([total[1], total[2]]).tobytes()]
                some = _first_sum(TaskContext.get().partitionId())
                yield pa.record_batch([pa.array(range(_BLOCKS + 1), pa.int32()), pa.array([some] * (_BLOCKS + 1), pa.int32()), pa.array(blocks, pa.binary())], ["block", "some", "counts"])

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(raw.as_buffer()) for raw in table["counts"])
            return pa.table([table["block"][:1], table["some"][:1], pa.array([total.tobytes()], pa.binary())], names=["block", "some", "counts"])

        sums, kind = texts.select("text"), "block int, some int, counts binary"
        sums = sums.mapInArrow(count, kind).groupBy("block", "some").applyInArrow(add, kind).groupBy("block").applyInArrow(add, kind)
        got = {r.block: np.frombuffer(bytes(r.counts)) for r in sums.collect()}
        if not got:
            break
        emit = np.concatenate([got[i] for i in range(_BLOCKS)]).reshape(CLASSES, states) + 0.01
        usual = emit.sum(axis=0) / emit.sum()
        moves = got[_BLOCKS].reshape(states + 1, states) + 0.01
        steps, begin = moves[:-1] / moves[:-1].sum(axis=1, keepdims=True), moves[-1] / moves[-1].sum()
    return begin, steps, emit / emit.sum(axis=0)


def log_likelihood(classes: np.ndarray, first: np.ndarray, begin: np.ndarray, steps: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """Exact natural log probability of each text's classes, by a scaled forward recursion."""
    states, (start, size, head) = len(begin), _stretches(first)
    order = np.argsort(-size, kind="stable")
    start, live = start[order], np.searchsorted(-size[order], -np.arange(1, _STRETCH + 1), "right")
    matrix, logs = np.tile(np.eye(states), (len(start), 1, 1)), np.zeros(len(start))
    for t in range(int(size.max()) if len(size) else 0):
        n = live[t]
        m = (matrix[:n].reshape(-1, states) @ steps).reshape(n, states, states) * emit[classes[start[:n] + t]][:, None, :]
        if t == 0:  # a text's first word follows no transition
            m = np.where(np.isin(start, first)[:, None, None], np.eye(states) * emit[classes[start]][:, None, :], m)
        scale = m.max(axis=(1, 2))
        matrix[:n] = m / scale[:, None, None]
        logs[:n] += np.log(scale)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    state = np.tile(begin, (len(first) - 1, 1))
    out = np.zeros(len(first) - 1)
    for j in range(int(np.diff(head).max()) if len(first) > 1 else 0):
        on = np.flatnonzero(np.diff(head) > j)
        at = place[head[on] + j]
        state[on] = np.einsum("ni,nij->nj", state[on], matrix[at])
        scale = state[on].sum(axis=1)
        state[on] /= scale[:, None]
        out[on] += logs[at] + np.log(scale)
    return out


def _totals(groups: list[int], keys: list[bytes], marks: list[bytes]) -> list[tuple[int, int, bytes, bytes]]:
    """Training counts of the shard's words to each group, and to group -1 the sums by class."""
    lists, counts = [np.frombuffer(k, np.uint64) for k in keys], np.frombuffer(b"".join(marks), np.int64)
    every, place = np.unique(np.concatenate(lists), return_inverse=True)
    total = np.bincount(place, counts, len(every)).astype(np.int64)
    ends, of = np.cumsum([0, *map(len, lists)]), (every >> _SHIFT).astype(np.int64)
    classes = np.unique(of)
    n, v = np.bincount(of, total, CLASSES)[classes], np.bincount(of, total > 0, CLASSES)[classes]
    rows = [(0, g, k.tobytes(), total[place[a:b]].tobytes()) for g, k, a, b in zip(groups, lists, ends[:-1], ends[1:], strict=True)]
    return [*rows, (0, -1, b"", np.stack([classes, n, v]).astype(np.int64).tobytes())]


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under the hidden Markov model and under word counts alone.

    ``held_out`` is a condition on ``docs``; where it does not hold, a text is learned from. A null
    text is empty, which leaves the end token. A null id is held out if the condition is null. If
    nothing is learned from, all words are unknown. Other columns of ``docs`` are ignored.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    begin, steps, emit = train(plain.where("not held_out"))
    shards = tg.shards_for(plain)
    texts = tg.grouped(plain, "doc_id", shards)

    def vocabulary(table: pa.Table) -> pa.Table:
        codes, first = _sequences(table["text"])
        learned = np.repeat(~table["held_out"].to_numpy(), np.diff(first))
        keys, place = np.unique(codes, return_inverse=True)
        counts, cut, group = np.bincount(place, learned, len(keys)).astype(np.int64), tg.by_shard(keys, shards), table[tg.GROUP][0].as_py()
        return tg.packed([(i, group, keys[a:b].tobytes(), counts[a:b].tobytes()) for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if b > a])

    answers = saved(tg.exchange(tg.per_group(texts, vocabulary), _totals))  # read twice, counted once
    by_class = np.zeros((2, CLASSES), np.int64)
    for r in answers.where(F.col(tg.GROUP) == -1).select("marks").collect():
        c, n, v = np.frombuffer(bytes(r.marks), np.int64).reshape(3, -1)
        by_class[:, c] += np.stack([n, v])
    total, kinds = (int(x) for x in by_class.sum(axis=1))
    model = docs.sparkSession.sparkContext.broadcast((begin, steps, emit, by_class.sum(axis=0) + 1))
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]

    def scored(table: pa.Table, keys: list[bytes], marks: list[bytes]) -> pa.Table:
        parts, (start, move, out, room) = [], model.value
        known, counts = tg.joined(keys), tg.joined(marks, np.int64)
        order = np.argsort(known)
        known, counts = known[order], counts[order]
        for rows in by_bytes(table.to_batches(), table.schema.get_field_index("text"), _SLICE_BYTES):
            codes, first = _sequences(rows["text"])
            classes, c = (codes >> _SHIFT).astype(np.int64), counts[tg.found(codes, known)]
            per_text = lambda x: np.add.reduceat(x, first[:-1])
            base = per_text(np.log10((c + 1) / (total + kinds + 1)))
            score = log_likelihood(classes, first, start, move, out) / np.log(10) + per_text(np.log10((c + 1) / room[classes]))
            parts.append([rows["doc_id"], rows["held_out"], np.diff(first), per_text((c > 0).astype(np.int64)), np.full(len(rows), total), base, score])
        columns = zip(*parts, strict=True) if parts else [[] for _ in names]
        return pa.table([pa.chunked_array([pa.array(x, t) if isinstance(x, np.ndarray) else x for x in c], t) for c, t in zip(columns, types, strict=True)], names=names)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return tg.with_answers(texts, answers.where(F.col(tg.GROUP) >= 0), scored, schema)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; one in seven, by the checksum of its id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out)
