"""Leaks, quality, packing, scores, URLs and archives on small, odd rows."""

import io
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from airledger.llm import benchmark_leaks, hidden_states, packing, perplexity, quality_rules, url_filters, warc

TEXTS = "doc_id long, text string, lang string"


def prose(seed: int, n: int) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 997}" for i in range(n))


def odd_texts() -> list[tuple]:
    return [(1, None, "en"), (2, "", None), (3, " \n", "en"), (4, prose(1, 900), "en"), (5, prose(2, 5000), "de"), (5, prose(2, 5000), "de"), (None, "Ünï it's <|endoftext|> x", "de")]


def test_leaks_are_found_and_cut_out(spark):
    item = [f"i{k}" for k in range(15)]
    docs = [(1, "Keep " + ", ".join(item[2:13]).upper() + " this", "x"), (2, " ".join(item[:9]), "x"), (3, None, "x"), (4, "tiny item", "x"), (5, "a tiny item b c d", "x")]
    items = [(7, " ".join(item)), (8, "Tiny  item!"), (9, None), (None, "keep"), (10, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: tuple(r[benchmark_leaks.FOUND]) for r in benchmark_leaks.with_leaks(df, bench).collect()}
    assert got[1] == (13, 11, ["7"], "Keep  this") and got[2] == (9, 0, [], docs[1][1]) and got[3] == (0, 0, [], None)
    assert got[4][1:3] == (2, ["8"]) and got[5][1:3] == (2, ["8"])
    assert {r.doc_id for r in benchmark_leaks.without_leaks(df, bench).collect()} == {2, 3, 5}
    assert benchmark_leaks.with_leaks(df, bench.limit(0)).where(f"{benchmark_leaks.FOUND}.n_hit > 0").count() == 0


def test_leaks_in_blocks_equal_a_plain_search(spark):
    draw, word = random.Random(3), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(f"q{i}", " ".join(f"w{draw.randrange(400)}" for _ in range(draw.choice([0, 3, 10, 25])))) for i in range(60)]
    docs = []
    for i in range(120):
        cut = draw.choice(items)[1].split()[draw.randrange(3) :]
        docs.append((i, " ".join([*(f"w{draw.randrange(400)}" for _ in range(draw.randrange(30))), *cut, "W1, w2"]), "clash"))
    windows = {}
    for name, text in items:
        w = word.findall(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(name)
    want = {}
    for i, text, _ in docs:
        w, hit, names = word.findall(text.lower()), set(), set()
        for a in range(len(w)):
            for b in range(a + 1, min(len(w), a + 10) + 1):
                if tuple(w[a:b]) in windows:
                    hit |= set(range(a, b))
                    names |= windows[tuple(w[a:b])]
        want[i] = (len(w), len(hit), sorted(names))
    df = spark.createDataFrame(docs, f"doc_id long, text string, {benchmark_leaks.FOUND} string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    for size in (500, 1 << 20):  # several blocks, then a single one
        found = benchmark_leaks.with_leaks(df, bench, block_bytes=size)
        assert {r[0]: tuple(r[-1])[:3] for r in found.collect()} == want
    assert benchmark_leaks.without_leaks(df, bench).columns == df.columns
    assert {r[2] for r in benchmark_leaks.without_leaks(df, bench).collect()} == {"clash"}


def test_pieces_hold_every_token_once(spark):
    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer, rows = Tokenizer.from_file(file), odd_texts()
    pieces = packing.pack_documents(spark.createDataFrame(rows, TEXTS), file).collect()
    for doc, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)
        assert sum(p.length for p in own) == len(ids) * sum(r[0] == doc for r in rows)
    windows = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= 2048


def test_similar_documents_share_windows(spark):
    # 40 made-up subjects with words of their own; eight documents of each fill one window or two
    def text(i: int) -> str:
        draw = random.Random(i)
        return " ".join(f"s{i % 40}x{draw.randrange(60)}" if draw.random() < 0.5 else f"w{draw.randrange(300)}" for _ in range(60))

    docs = spark.createDataFrame([(i, text(i)) for i in range(320)], "doc_id long, text string")
    windows = {}
    for p in packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").collect():
        windows.setdefault(p.sequence_id, []).append(p.doc_id % 40)
    alike = [a == b for w in windows.values() for k, a in enumerate(w) for b in w[:k]]
    assert sum(alike) / len(alike) > 0.5


def test_seeds_look_for_neighbours_with_all_their_words():
    # made-up word codes: documents 0 and 1 share 40 common words, 0 and each of the others one rare word
    common = list(range(100, 140))
    terms = [[*range(1, 13), *common], common, *([i, 200 + i] for i in range(1, 13)), *(common[k % 2 :: 2] for k in range(10))]
    packed = [np.array(t, np.uint32) << 10 for t in terms]
    holders = np.bincount(np.concatenate(terms), minlength=1 << 22)
    corpus = packing.Corpus(len(terms) * 10, float(np.mean([len(t) for t in terms])), holders)
    windows = packing.fill_windows([60] + [40] * (len(terms) - 1), [t.tobytes() for t in packed], [bytes([1] * len(t)) for t in terms], 100, corpus)
    assert windows[0] == [0, 1]


def test_quality_counts_and_empty_tables(spark):
    rows = [*odd_texts(), (6, "a b c x a b c\nline | one\nline | one\n\n", "en")]
    labels = spark.createDataFrame([(4, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, TEXTS)
    got = {r.doc_id: r for r in quality_rules.judged(docs, labels).collect()}
    assert (got[6].n_words, got[6].n_symbols, got[6].n_dup_lines, got[6].n_repeat_words) == (13, 2, 1, 12)
    assert got[1].n_words == 0 and got[1].base_failed and got[4].kept
    assert quality_rules.good_documents(docs, labels).columns == docs.columns
    assert quality_rules.judged(docs.limit(0), labels.limit(0)).count() == 0
    assert perplexity.judged(docs, labels).where("kept").where("n_words = 0").count() == 0


def test_toxic_documents_in_good_prose_are_dropped(spark):
    # texts and labels are made up for this test; zork and blarg stand for abusive words
    texts = [" ".join(f"w{(i * 31 + k * k) % 997}" for k in range(200)) + (" zork blarg" if i % 4 == 0 else "") for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_rules.good_documents(docs, labels).collect()}
    assert kept == {i for i in range(80) if i % 4}


def test_forward_recursion_equals_the_sum_over_all_paths():
    random_state = np.random.default_rng(3)
    begin, steps = random_state.dirichlet(np.ones(3)), random_state.dirichlet(np.ones(3), 3)
    emit, classes = random_state.random((50, 3)), random_state.integers(0, 50, 205)
    first = np.array([0, 1, 5, 205])
    got = hidden_states.log_likelihood(classes, first, begin, steps, emit)
    for a, b, score in zip(first[:-1], first[1:], got):
        state, total = begin * emit[classes[a]], 0.0
        for c in classes[a + 1 : b]:
            total += np.log(state.sum())
            state = (state / state.sum()) @ steps * emit[c]
        assert abs(total + np.log(state.sum()) - score) < 1e-8


def test_urls(spark):
    urls = ["http://A.example.NET/en/1", "http://x.net/a?b", "http://x.net", "no host", None, "http://a.org/fr/#x", "https://b.example.com/de/5"]
    got = {r.page_id: tuple(r)[1:] for r in url_filters.judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and got[1] == ("x.net", "/a", "net/", "block")
    assert got[2][:3] == ("x.net", "", None) and got[3] == got[4] == ("", "", None, "allow")
    assert got[5][2:] == ("org/fr/", "allow") and got[6][2:] == ("example.com/de/", "block")


def test_labels_reach_templates_of_other_sites(spark):
    # hosts and paths are made up for this test
    known = [f"http://a{i % 3}.net/offers/{100 + i}" for i in range(9)] + [f"http://b.example.net/en/{100 + i}" for i in range(9)]
    asked = ["http://shop.test/offers/777", "http://shop.test/offers/777/more", "http://shop.test/en/778", "http://shop.test/new/779", None]
    rows = spark.createDataFrame(list(enumerate(asked + known)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filters.judged_urls(rows).collect()}
    assert [got[i] for i in range(5)] == [(None, v) for v in ("block", "block", "allow", "allow", "allow")]


def test_templates_tell_deep_paths_apart(spark):
    # made-up hosts whose pages differ only far below the first segments
    deep = "/a/b/c/d/e"
    known = [f"http://a{i % 3}.net{deep}/offers/{100 + i}" for i in range(9)] + [f"http://x{i % 3}.org/fr/b/c/d/e/news/{100 + i}" for i in range(9)]
    asked = [f"http://shop.test{deep}/offers/777", "http://shop.test/fr/b/c/d/e/news/778"]
    got = {r.page_id: r.verdict for r in url_filters.judged_urls(spark.createDataFrame(list(enumerate(asked + known)), "page_id long, url string")).collect()}
    assert got[0] == "block" and got[1] == "allow"


def test_reader_recovers_after_damage():
    # the archive is damaged on purpose, for this test only
    records = [warc.record(i, f"http://a/{i}", random.Random(i).randbytes(500), None) for i in range(6)]
    plain = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    data = bytearray(b"".join(records[:3]) + plain + b"".join(records[3:]))
    hurt = len(records[0]) + 200
    data[hurt : hurt + 40] = bytes(40)
    found = list(warc.read_records(io.BytesIO(data), len(data)))
    assert [re.sub(r"\D", "", r.headers.get("warc-record-id", "gap")) for r in found] == ["0", "", "2", "", "3", "4", "5"]
    assert (found[1].at, found[1].size) == (len(records[0]), len(records[1])) and found[3].payload == b"abc"
    assert sum(r.size for r in found) == len(data)


def test_leaks_are_sought_in_a_slice_of_the_documents_at_a_time(spark, monkeypatch):
    docs, bench = spark.createDataFrame([("a",)], "text string"), spark.createDataFrame([("q", prose(1, 40))], "item_id string, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    run, text = benchmark_leaks.with_leaks(docs, bench), prose(2, 5000)
    batch = pa.record_batch([pa.array([text] * 1000)], ["text"])
    tracemalloc.start()
    assert sum(len(b) for b in run([batch])) == 1000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * batch.nbytes


def test_used_and_too_long_documents_are_not_scored_again(monkeypatch):
    draw, n, read = np.random.default_rng(5), 400, []
    terms = [np.unique(draw.integers(0, 60, 20)).astype(np.uint32) << 10 for _ in range(n)]
    holders = np.bincount(np.concatenate(terms) >> 10, minlength=1 << 22)
    lengths = draw.integers(5, 95, n).tolist()
    args = [t.tobytes() for t in terms], [bytes([1] * len(t)) for t in terms], 100, packing.Corpus(n, 17.0, holders)
    postings, count = sum(map(len, terms)), np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, *a, **k: (read.append(len(x)), count(x, *a, **k))[1])
    windows = packing.fill_windows(lengths, *args)
    assert sorted(i for w in windows for i in w) == list(range(n)) and all(sum(lengths[i] for i in w) <= 100 for w in windows)
    assert sum(read) < 0.15 * postings * len(windows)
