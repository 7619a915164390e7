"""Repeated words, repeated bytes and near copies against brute force on small, odd rows."""

import random
import re

import numpy as np

from airledger.llm import near_copies, repeated_bytes, text_groups
from airledger.llm.near_copies import group_near_copies
from airledger.llm.repeated_bytes import remove_repeated_bytes, without_repeated_bytes
from airledger.llm.repeated_words import remove_repeated_words

SCHEMA = "doc_id long, text string, keys string, __group string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> list[str]:
    return [f"w{(seed * 7919 + i * i * 31 + i) % 997}" for i in range(n)]


def odd_rows() -> list[tuple]:
    shared, accents = prose(1, 40), "é" * 60
    rows = [
        (5, " ".join(prose(2, 30) + shared)), (3, "\n ".join(shared + prose(3, 25))), (9, " ".join(shared[3:20])), (1, None), (2, ""),
        (4, " \t\n"), (6, " ".join(shared) + " "), (7, "a" * 300), (8, "a" * 120 + " b"), (10, accents), (11, "x" + accents),
        (12, " ".join(prose(4, 3000) + shared)), (12, " ".join(prose(4, 3000) + shared)), (None, " ".join(shared)), (13, "one two"), (14, "One two"),
    ]
    return [(i, t, "clash", "clash") for i, t in rows]


def covered(sequences: list[tuple], n: int) -> list[list[bool]]:
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, s in sequences:
        for k in range(len(s) - n + 1):
            first[s[k : k + n]] = min(first.get(s[k : k + n], float("inf")), order(i))
    out = []
    for i, s in sequences:
        gone = [False] * len(s)
        for k in range(len(s) - n + 1):
            if first[s[k : k + n]] < order(i):
                gone[k : k + n] = [True] * n
        out.append(gone)
    return out


def as_sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


def test_repeated_words(spark):
    rows = odd_rows()
    words = [(r[0], tuple(WORD.findall(r[1] or ""))) for r in rows]
    want = [(i, len(w), sum(g), " ".join(x for x, y in zip(w, g) if not y)) for (i, w), g in zip(words, covered(words, 13))]
    got = remove_repeated_words(spark.createDataFrame(rows, SCHEMA)).collect()
    assert as_sorted(tuple(r) for r in got) == as_sorted(want)
    assert remove_repeated_words(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_bytes(spark):
    rows = odd_rows()
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    want = []
    for (i, t), g in zip(texts, covered(texts, 50)):
        runs = sum(y and not (k and g[k - 1]) for k, y in enumerate(g))
        want.append((i, len(t), sum(g), runs, bytes(x for x, y in zip(t, g) if not y)))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = remove_repeated_bytes(docs).collect()
    assert as_sorted((*r[:4], bytes(r[4])) for r in got) == as_sorted(want)
    clean = without_repeated_bytes(docs.drop("__group"))
    assert clean.columns == ["doc_id", "text", "keys"] and clean.count() == len(rows)
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_strings_are_sorted_by_their_bytes():
    draw = random.Random(4)
    data = np.frombuffer(bytes(draw.choice(b"ab\xff") for _ in range(300)) + b"abab" * 60, np.uint8)
    at = np.array([draw.randrange(len(data) - 50) for _ in range(900)])
    order, heads = repeated_bytes._sorted_strings(data, at, 50)
    strings = [data[a : a + 50].tobytes() for a in at[order]]
    assert strings == sorted(strings)
    assert heads.tolist() == [i for i, x in enumerate(strings) if i == 0 or strings[i - 1] != x]
    assert repeated_bytes._sorted_strings(data, at[:0], 50)[1].tolist() == []


def test_a_leading_string_of_most_documents_is_spread_and_loses_no_repeat(spark):
    # made-up texts around one common phrase; every fourth text shares its surroundings with another
    draw, phrase = random.Random(5), " for more details see the terms of use "
    letters = lambda seed, n: "".join(random.Random(seed).choices("abcdefgh ", k=n))
    rows = [(i, letters(i if i % 4 else i % 40, 60) + phrase + letters(1000 + (i if i % 4 else i % 40), 60)) for i in range(400)]
    draw.shuffle(rows)
    texts = [(i, t.encode()) for i, t in rows]
    want = {i: bytes(x for x, y in zip(t, g) if not y) for (i, t), g in zip(texts, covered(texts, 50))}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_bytes(docs).collect()} == want
    _, frequent = repeated_bytes._splitters(docs, 50, 20, 8)
    assert len(frequent)

    data = np.frombuffer("".join(t for _, t in rows).encode(), np.uint8)
    at = np.arange(len(rows)) * len(rows[0][1]) + 60
    lead = repeated_bytes._leading(data, at[:1])
    runs = repeated_bytes._dealt(data, np.stack([at - 30, at, at]), np.arange(7, dtype=np.uint64), lead & ~np.uint64(1), 50, 20)
    assert (runs[1] - runs[0] + 1).sum() == 31 * len(rows)
    assert np.bincount(runs[2], minlength=8).max() < runs.shape[1] / 4
    buckets = {}
    for a, b, bucket in runs.T.tolist():
        for k in range(a, b + 1):
            assert buckets.setdefault(data[k : k + 50].tobytes(), bucket) == bucket


def test_larger_tables_get_more_groups_and_shards_and_the_same_results(spark, monkeypatch):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    few = [as_sorted(tuple(map(str, r)) for r in f(docs).collect()) for f in (remove_repeated_bytes, remove_repeated_words)]
    size = sum(len((r[1] or "").encode()) for r in odd_rows())
    monkeypatch.setattr(text_groups, "SHARD_BYTES", size // 30)
    assert text_groups.shards_for(docs) >= 30
    assert [as_sorted(tuple(map(str, r)) for r in f(docs).collect()) for f in (remove_repeated_bytes, remove_repeated_words)] == few


def test_few_splitters_still_fill_all_buckets():
    # made-up letters; one splitter alone leaves two ranges
    data = np.frombuffer("".join(random.Random(6).choices("abcdefgh", k=20_000)).encode(), np.uint8)
    at = np.arange(0, 19_000, 19)
    none = np.zeros(0, np.uint64)
    runs = repeated_bytes._dealt(data, np.stack([at, at, at]), repeated_bytes._leading(data, at[:1]), none, 50, 20, 20)
    assert sorted(runs[0]) == at.tolist() and len(np.unique(runs[2])) == 20 and runs[2].max() == 19


def test_near_copies(spark):
    base = prose(5, 200)
    near = [" ".join(base[:k] + ["other"] + base[k + 1 :]) for k in range(0, 120, 2)]
    rows = [(100 + i, t) for i, t in enumerate(near)] + [(r[0], r[1]) for r in odd_rows()]
    sets = []
    for i, t in rows:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    part = [i for i, _ in rows]
    for _ in range(4):
        for x, a in enumerate(sets):
            for y, b in enumerate(sets):
                if part[x] is not None and part[y] is not None and a and b and 100 * len(a & b) >= 80 * len(a | b):
                    part[x] = part[y] = min(part[x], part[y])
    want = [(i, len(s), p, p is None or p == i) for (i, _), s, p in zip(rows, sets, part)]
    got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert as_sorted(tuple(r) for r in got) == as_sorted(want)
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_group_with_strays_around_the_threshold(spark):
    # made-up variants of one text: each changes up to five words, so pairs lie just above and just below 80 in 100
    draw, base = random.Random(6), prose(5, 150)
    rows = []
    for i in range(900):
        words = list(base)
        for k in draw.sample(range(150), draw.choice([1, 2, 3, 4, 5])):
            words[k] = f"v{i}x{k}"
        rows.append((i, " ".join(words)))
    sets = [np.array(sorted({hash(tuple(t.split()[k : k + 5])) for k in range(146)})) for _, t in rows]
    every, place = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros((len(rows), len(every)), np.float32)
    held[np.repeat(np.arange(len(rows)), [len(s) for s in sets]), place] = 1
    both, size = held @ held.T, held.sum(axis=1)
    linked = 100 * both >= 80 * (size[:, None] + size - both)
    part = np.arange(len(rows))
    for _ in range(20):
        part = np.where(linked, part, len(rows)).min(axis=1)
    assert 3 < len(set(part.tolist())) < 900
    got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == part.tolist()


def test_large_nodes_are_stored_and_documents_too_far_from_all_leave_them(spark, monkeypatch):
    # made-up texts: eight near copies, and two that share half of their words
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join([*base, f"end{i}"]) for i in range(8)] + [" ".join([*base[:40], *(f"own{i}x{k}" for k in range(40))]) for i in (8, 9)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    run, schema = near_copies._signatures(3, 2 * near_copies.LEVELS)
    signatures = near_copies.saved(df.mapInArrow(run, schema))
    monkeypatch.setattr(near_copies, "NODE_DOCUMENTS", 3)
    members, _, _ = near_copies.branched(signatures, 2)
    assert "LeftSemi" not in members._jdf.queryExecution().analyzed().toString()
    node = spark.createDataFrame([(1, i) for i in range(10)], "node long, doc_id long")
    links = spark.createDataFrame([(i, 0) for i in range(8)], "doc_id long, component_id long")
    members, large = near_copies.branched_on(df, signatures, node, links, 3, 0.8, 2)
    assert members.count() == large.count() == 0


def test_a_task_takes_large_nodes_apart_as_joins_do(spark, monkeypatch):
    # made-up variants of one text that all stay in one node for some levels
    draw, base, rows = random.Random(9), prose(7, 120), []
    for i in range(150):
        words = list(base)
        for k in draw.sample(range(120), draw.choice([1, 2, 4])):
            words[k] = f"v{i}x{k}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    run, schema = near_copies._signatures(5, 2 * near_copies.LEVELS)
    members, _, _ = near_copies.branched(near_copies.saved(df.mapInArrow(run, schema)), 2)
    assert members.count() == 2 * len(rows)  # once for each tree: no large node was branched by a join
    alone = as_sorted(tuple(r) for r in group_near_copies(df).collect())
    monkeypatch.setattr(near_copies, "TASK_DOCUMENTS", 60)
    assert as_sorted(tuple(r) for r in group_near_copies(df).collect()) == alone
