"""Keeps documents whose wording resembles trusted text, with SQL functions only.

Single words and word pairs are hashed into a fixed number of buckets. Two multinomials over these
buckets are counted: one on trusted documents, one on the whole corpus. A document's score is the
mean log ratio of the two over all its words and pairs, so length does not matter, and every
document is held against the same threshold. Plain rules on length and repetition come first.
A few abusive words hardly move a mean, so toxic documents are told by single words instead: those
whose buckets are far more frequent in labelled toxic text than in trusted text.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BUCKETS = 1 << 16
#: Labelled documents that the trusted counts use at most: those whose ids hash lowest.
TRUSTED_DOCUMENTS = 20_000
#: Occurrences that each bucket has in advance, in trusted text as in the corpus.
PRIOR_COUNT = 5
#: Mean log ratio below which a document reads unlike trusted text.
LEAST_SCORE = -0.11
#: Log ratio of a bucket's frequency in toxic text to that in trusted text from which its words count as toxic.
TOXIC_RATIO = 1.75
#: Different toxic words with which a document is dropped.
TOXIC_WORDS = 2
_BLANK = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), _BLANK), lambda w: w != "")


def _buckets(words: Column) -> Column:
    """Buckets of all single words, then of all pairs of neighbours."""
    at = lambda *w: F.pmod(F.xxhash64(*w), F.lit(BUCKETS)).cast("int")
    return F.transform(words, lambda w, i: F.array(at(w), at(w, F.get(words, i + 1))))


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``words`` and the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs of characters other than ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words inside a window of three words that
    the text holds more than once. A null text counts as empty. The new columns replace others of
    their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({"words": _words(F.col(text_col)), "__lines": lines})
    windows = "transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))"
    # sorted windows bring equal ones together; their places, sorted, tell which words they cover
    placed = "sort_array(transform(__windows, (h, i) -> struct(h, i)))"
    again = "transform(filter(__placed, (x, k) -> x.h <=> get(__placed, k - 1).h or x.h <=> get(__placed, k + 1).h), x -> x.i)"
    covered = "aggregate(sort_array(__again), struct(0L as n, -3 as last), (a, i) -> struct(a.n + least(3, i - a.last) as n, i as last), a -> a.n)"
    some = "if(size(array_distinct(__windows)) < size(__windows), {}, {})"
    out = out.withColumn("__windows", F.expr(windows)).withColumn("__placed", F.expr(some.format(placed, "array()")))
    out = out.withColumn("__again", F.expr(again))
    return out.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.expr(covered),
    }).drop("__lines", "__windows", "__placed", "__again")


def bucket_weights(docs: DataFrame, trusted: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> list[float]:
    """Log ratio of each bucket's count in trusted documents to what its share of the corpus predicts.

    ``PRIOR_COUNT`` is added to both, so a bucket with little evidence weighs little.

    At most ``TRUSTED_DOCUMENTS`` ids are broadcast; every document counts towards the corpus.
    """
    ids = trusted.select(F.col(id_col).alias("__id")).dropna().distinct().orderBy(F.xxhash64("__id"), "__id").limit(TRUSTED_DOCUMENTS)
    marked = docs.select(F.col(id_col).alias("__id"), _words(F.col(text_col)).alias("words")).join(F.broadcast(ids.withColumn("__good", F.lit(True))), "__id", "left")
    grams = marked.select("__good", F.explode(F.flatten(_buckets(F.col("words")))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("__good").alias("good"), F.count(F.lit(1)).alias("n"))
    rows = {r.bucket: (r.good, r.n) for r in counts.collect()}
    share = sum(r[0] for r in rows.values()) / max(1, sum(r[1] for r in rows.values()))
    return [log((g + PRIOR_COUNT) / (n * share + PRIOR_COUNT)) for g, n in (rows.get(i, (0, 0)) for i in range(BUCKETS))]


def toxic_buckets(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> list[int]:
    """Buckets of single words that are far more frequent in labelled toxic text than in trusted text.

    At most ``TRUSTED_DOCUMENTS`` ids of each kind are broadcast.
    """
    some = lambda toxic: labels.where("toxic = 1" if toxic else "quality = 1 and coalesce(toxic, 0) = 0").select(F.col(id_col).alias("__id"), F.lit(toxic).alias("toxic")).dropna().distinct().orderBy(F.xxhash64("__id"), "__id").limit(TRUSTED_DOCUMENTS)
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text")).join(F.broadcast(some(1).union(some(0))), "__id")
    found = texts.select("toxic", F.explode(_words(F.col("text"))).alias("word")).select("toxic", F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int").alias("bucket"))
    rows = found.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()
    toxic = sum(r.toxic for r in rows)
    share = toxic / max(1, sum(r.n for r in rows) - toxic)
    return [r.bucket for r in rows if share and log((r.toxic + 1) / ((r.n - r.toxic) * share + 1)) > TOXIC_RATIO]


def judged(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Add the counts of ``text_counts``, base_failed, score and kept to every document.

    Labels with quality 1 that are not toxic name the trusted documents; without any, every score is
    0. ``base_failed`` holds for fewer than 50 words or if more than half the words repeat. A document
    is kept unless it fails that, its score is below ``LEAST_SCORE`` or it holds ``TOXIC_WORDS``
    different toxic words. Documents with a null id are
    judged like the others. The new columns replace others of their names.
    """
    weights = bucket_weights(docs, labels.where("quality = 1 and coalesce(toxic, 0) = 0"), text_col, id_col)
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    toxic = F.lit(toxic_buckets(docs, labels, text_col, id_col)).cast("array<int>")
    out = text_counts(docs, text_col).withColumn("__buckets", _buckets(F.col("words")))
    n_toxic = F.size(F.array_intersect(F.transform("__buckets", lambda b: b[0]), toxic))
    total = F.aggregate("__buckets", F.lit(0.0), lambda a, b: a + F.get(table, b[0]) + F.get(table, b[1]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    out = out.withColumns({"base_failed": failed, "score": total / F.greatest(F.lit(1), 2 * F.col("n_words")), "__toxic": n_toxic}).drop("words", "__buckets")
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE) & (F.col("__toxic") < TOXIC_WORDS)).drop("__toxic")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judged`` keeps, with their own columns."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    # a filter would be pushed below the counts and compute them once more for each use
    kept = F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")
    return judged(docs.select("doc_id", "text", row), labels).select(kept).select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it reads like trusted text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = judged(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
