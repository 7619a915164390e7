"""Matched windows, importance resampling and hard negatives against plain Python on small, odd rows."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from airledger.llm.hard_negatives import hard_negatives
from airledger.llm.matched_bins import pack_matched, plan_windows
from airledger.llm.resampling import radix_sorted, resample

ODD_TEXTS = [(1, None, 0), (2, "", 1), (3, " \n", 2), (4, "Ünï it's <|endoftext|> x", 3), (None, "no id here", 4), (5, "big " * 5000, 5), (5, "big " * 5000, 5)]


def test_planned_windows_are_full_and_whole():
    draw = random.Random(4)
    for window in (1, 2, 3, 10, 64, 2048):
        counts = {draw.randint(1, window): draw.choice([1, 2, 7, 1000]) for _ in range(200)}
        runs, windows = sorted(plan_windows(counts, window)), {}
        for length, n in counts.items():
            own = [r for r in runs if r.length == length]
            for r, end in zip(own, [*(o.first for o in own[1:]), n], strict=True):
                for i in range(end - r.first):
                    windows.setdefault(r.sequence + i // r.each, []).append((r.offset + i % r.each * length, length))
        assert sum(map(len, windows.values())) == sum(counts.values())
        for pieces in windows.values():
            assert [at for at, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:k]) for k in range(len(pieces))]
            assert sum(n for _, n in pieces) <= window


def test_large_pieces_are_matched_before_small_ones_fill_gaps():
    # 60+40, 55+45 and 50+50 leave no room; taken as they come, 50+45 would waste windows
    assert max(r.sequence for r in plan_windows({60: 1, 55: 1, 50: 2, 45: 1, 40: 1}, 100)) == 2
    # two gaps of 20 and 25: the piece of 20 goes where nothing is left over
    runs = {r.length: r for r in plan_windows({80: 1, 75: 1, 20: 1, 25: 1}, 100)}
    assert runs[20].sequence == runs[80].sequence and runs[25].sequence == runs[75].sequence


def test_matched_pieces_hold_every_token_once(spark):
    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(file)
    rows = [*ODD_TEXTS, *((100 + i, "one two three " * (i % 40 * 10), i) for i in range(200))]
    df = spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(5)
    pieces = pack_matched(df, file).collect()
    for doc, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own, copies = [p for p in pieces if p.doc_id == doc], sum(r[0] == doc for r in rows)
        assert sorted((p.piece, p.start, p.length) for p in own) == sorted([(k, s, min(2048, len(ids) - s)) for k, s in enumerate(range(0, len(ids), 2048))] * copies)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)
    windows = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= 2048 and len(windows) <= -(-sum(windows.values()) // 2048) + 1
    assert pack_matched(df.limit(0), file).count() == 0


def features(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return words, [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force_resample(docs, target, longest, buckets, least, percent, seed):
    found = [(i, *features(t, longest)) for i, t, *_ in docs]
    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, (f for _, _, f in found)), (t, (features(x, longest)[1] for (x,) in target))):
        for f in texts:
            for x in f:
                counts[zlib.crc32(x) % buckets] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    rows = []
    for i, words, f in found:
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(x) % buckets] for x in f)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    known = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for n, r in enumerate(known[: len(known) * percent // 100]):
        r[4] = n + 1
    return sorted((r[:5] for r in rows), key=str)


def test_resampling_equals_brute_force(spark):
    draw = random.Random(9)
    docs = [*ODD_TEXTS, *((i * 7001 - 50_000, " ".join(f"W{draw.randrange(30)}" for _ in range(draw.randrange(12))), i) for i in range(300))]
    docs += [(None, docs[9][1], 0), docs[12], docs[12]]
    target = [("w1 w2, w3 w1",), (None,), ("w1",)]
    df, wanted = spark.createDataFrame(docs, "doc_id long, text string, place long"), spark.createDataFrame(target, "text string")
    for longest, buckets, least, percent in ((1, 50, 3, 30), (2, 300, 0, 100), (3, 70_000, 5, 0)):
        got = resample(df, wanted, longest=longest, buckets=buckets, least_words=least, percent=percent, seed=5)
        assert sorted(map(list, got.collect()), key=str) == brute_force_resample(docs, target, longest, buckets, least, percent, 5)
    assert resample(df.limit(0), wanted).count() == 0
    assert resample(df, wanted.limit(0)).count() == len(docs)


def test_radix_sort_orders_all_digits(spark):
    draw = random.Random(3)
    values = [(draw.choice([0, 1, 1 << 40, (1 << 63) - 1]), draw.getrandbits(62)) for _ in range(3000)] + [(1, 5)] * 5
    places = {r.place: (r.a, r.b) for r in radix_sorted(spark.createDataFrame(values, "a long, b long").repartition(7), ["a", "b"]).collect()}
    assert [places[i] for i in range(len(values))] == sorted(values)


def brute_force_negatives(rows, every, positives, negatives):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, v in rows:
        if i % every:
            continue
        order = sorted((-score(v, w), j, other) for j, other, w in rows if j != i)
        for s, j, _ in [r for r in order if r[2] == label][:positives]:
            hard = [r for r in order if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:negatives]
            out += [(i, j, rank + 1, n, -s, -t) for rank, (t, n, _) in enumerate(hard)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    draw = random.Random(11)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.1, 0.25, 0.5]) if draw.random() < 0.5 else draw.gauss(0.1, 0.3) for _ in range(6)], draw.randrange(3)) for i in range(-40, 400)]
    rows += [(500 + i, [0.5, 0.0, 0.0, 0.0, 0.0, 0.0], i % 2) for i in range(60)]  # many ties
    rows += [(600, None, 1), (605, [1.0, None], 1), (610, [float("nan")] * 6, 1), (615, [float("inf")] * 6, 1), (620, [0.1] * 6, None), (None, [0.1] * 6, 1), (625, [0.0] * 6, 1), (630, [0.4, 0.4], 1), (635, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as id", "2 as vector", "3 as chunk")
    want = brute_force_negatives(rows, 5, 5, 3)
    assert len(want) > 300
    for cell in (4096, 37):
        monkeypatch.setattr("airledger.llm.hard_negatives.CELL_ROWS", cell)
        assert sorted(map(tuple, hard_negatives(df, every=5).collect())) == want
    assert sorted(map(tuple, hard_negatives(df.union(df), every=5).collect())) == want
    assert hard_negatives(df.limit(0)).count() == 0
