"""Text scores of the hidden Markov and the Kneser-Ney model against plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from airledger.llm import hidden_states, perplexity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n: int) -> list:
    draw = random.Random(8)
    return [" ".join(f"W{min(draw.randrange(40), draw.randrange(40))}" for _ in range(draw.choice([1, 2, 30, 150]))) for _ in range(n)] + [None, "", "once"]


def test_hidden_state_scores_equal_a_plain_forward_recursion(spark):
    rows = [(i, t, i % 3 == 0) for i, t in enumerate(made_up_texts(60))]
    df = spark.createDataFrame(rows, "doc_id long, text string, hold boolean")
    begin, steps, emit = hidden_states.train(df.where("not hold"))
    tokens = [[*WORD.findall((t or "").lower()), None] for _, t, _ in rows]
    counts = Counter(x for t, (_, _, hold) in zip(tokens, rows) if not hold for x in t)
    total, kinds = sum(counts.values()), len(counts)
    codes = [hidden_states._sequences(pa.array([t]))[0] >> np.uint64(48) for _, t, _ in rows]
    room = Counter()
    for x, c in {x: int(c) for t, cs in zip(tokens, codes) for x, c in zip(t, cs)}.items():
        room[c] += counts[x] + (counts[x] > 0)
    got = {r.doc_id: r for r in hidden_states.score_texts(df, F.col("hold")).collect()}
    for (i, _, hold), words, classes in zip(rows, tokens, codes):
        state, score = begin, 0.0
        for k, (x, c) in enumerate(zip(words, classes)):
            state = (state @ steps if k else state) * emit[int(c)]
            score += math.log10(state.sum() * (counts[x] + 1) / (room[int(c)] + 1))
            state = state / state.sum()
        base = sum(math.log10((counts[x] + 1) / (total + kinds + 1)) for x in words)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (hold, len(words), sum(counts[x] > 0 for x in words), total)
        assert abs(r.base_score - base) < 1e-6 and abs(r.score - score) < 1e-6


def test_word_counts_are_stored_before_texts_are_scored(spark):
    df = spark.createDataFrame(list(enumerate(made_up_texts(20))), "doc_id long, text string")
    plan = hidden_states.score_texts(df, F.lit(False))._jdf.queryExecution().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "FlatMapGroupsInArrow" not in plan


def test_counts_of_few_tasks_are_summed_at_once_and_of_many_in_even_parts():
    shares = lambda tasks: sorted(Counter(map(hidden_states._first_sum, range(tasks))).values())
    assert shares(1) == [1] and shares(8) == [8] and shares(20) == [4, 8, 8]
    assert shares(6400) == [800] * 8


def test_hidden_states_learn_from_empty_and_long_texts(spark):
    for texts in ([None, ""], ["one"], [None, "long " * 40_000], []):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
        got = hidden_states.score_texts(df, F.lit(False)).collect()
        assert len(got) == len(texts) and all(math.isfinite(r.score) and r.score <= 1e-9 for r in got)


def test_perplexity_equals_plain_kneser_ney(spark):
    texts = made_up_texts(60)
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, None if i % 4 else 1) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    words = [WORD.findall((t or "").lower()) for t in texts]
    pairs = Counter(p for i in range(0, 60, 2) if i % 4 for p in zip([None, *words[i][:-1]], words[i]))
    n = [sum(c == k for c in pairs.values()) for k in (1, 2, 3, 4)]
    base = n[0] / (n[0] + 2 * n[1])
    cut = lambda c: [min(k, max(0.0, k - (k + 1) * base * n[k] / n[k - 1])) if n[k - 1] else 0.5 for k in (1, 2, 3)][min(c, 3) - 1]
    total, freed, before = Counter(), Counter(), Counter()
    for (a, b), c in pairs.items():
        total[a] += c
        freed[a] += cut(c)
        before[b] += 1
    kinds = len(pairs) + 0.5 * (len(before) + 1)

    def share(a, b):
        low = (before[b] + 0.5) / kinds
        return (pairs[a, b] - cut(pairs[a, b]) if pairs[a, b] else 0.0) / total[a] + freed[a] / total[a] * low if total[a] else low

    for r in perplexity.judged(docs, labels).collect():
        own = words[r.doc_id]
        assert r.n_words == len(own)
        if own:
            want = math.exp(-sum(math.log(share(a, b)) for a, b in zip([None, *own[:-1]], own)) / len(own))
            assert abs(r.perplexity / want - 1) < 1e-6
        else:
            assert r.perplexity is None and not r.kept
    assert all(r.kept == (r.n_words > 0) for r in perplexity.judged(docs, labels.limit(0)).collect())


def test_perplexity_learns_from_all_trusted_documents_in_any_number_of_blocks(spark):
    n = 21_000
    docs = spark.range(n).selectExpr("id as doc_id", "concat('w', id) as text", "'en' as lang")
    labels = spark.range(n).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    want = (n + 0.5 * (n + 1)) / 1.5  # each word follows the start once, so all are equally likely
    for block_bytes in (perplexity.BLOCK_BYTES, 30_000):
        got = perplexity.judged(docs, labels, block_bytes).agg(F.min("perplexity"), F.max("perplexity"), F.count("perplexity")).first()
        assert abs(got[0] / want - 1) < 1e-9 and abs(got[1] / want - 1) < 1e-9 and got[2] == n


def test_perplexity_is_the_same_in_one_block_and_in_many(spark):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(made_up_texts(60))], "doc_id long, text string, lang string")
    labels = spark.range(0, 60, 2).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    one, many = ({r.doc_id: r.perplexity for r in perplexity.judged(docs, labels, size).collect()} for size in (perplexity.BLOCK_BYTES, 500))
    assert one.keys() == many.keys() and all(one[i] == many[i] or abs(one[i] / many[i] - 1) < 1e-9 for i in one)
