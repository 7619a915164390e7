"""Removes strings of bytes that an earlier document already holds, with a distributed suffix array.

Sorting every suffix of the corpus would shuffle each byte dozens of times. Instead each document
names the suffixes that matter: among the short strings inside any window, the one with the least
fingerprint marks a suffix, so two equal windows always name the same one. Suffixes whose leading
string stands in one document only cannot repeat and drop out, and of equal ones in a group of texts
only the smallest id's goes on. The others are range-partitioned by their leading bytes, with splitters
taken from a sample; each bucket sorts its strings byte by byte with a multikey quicksort, which brings
equal ones together. A splitter never parts suffixes that share their leading bytes, so no repeat lies
across a boundary. Leading bytes too frequent for one bucket are dealt by what surrounds them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from airledger.llm import text_groups as tg
from airledger.llm.text_arrays import mixed, powers, sums, utf8

WINDOW_BYTES = 50
#: Leading bytes that two suffixes must share before they are compared.
LEAD_BYTES = 20
#: Documents whose leading bytes give the splitters; they set the balance of buckets, not results.
SPLITTER_DOCUMENTS = 2000
#: Windows around frequent leading bytes are dealt in slices of so many neighbouring starts.
SLICE_STARTS = 8
#: Buckets for each range between splitters, at least.
RANGE_BUCKETS = 4
_RANGE = 1 << 17
#: Strings that a bucket sorts at a time, about.
_SORTED = 1 << 20
_PLACE = np.uint64((1 << 20) - 1)


def _marked(data: np.ndarray, offsets: np.ndarray, size: int, lead: int):
    """For each range of bytes: the runs of window starts that name one suffix, and its fingerprint.

    Yields the first and last start of each run, the suffix's start and the leading fingerprint.
    """
    for lo in range(0, max(0, len(data) - size + 1), _RANGE):
        raw = data[lo : lo + _RANGE + size - 1].astype(np.uint64) + np.uint64(1)
        running, n = sums(raw), len(raw)
        keys = mixed((running[lead:] - running[:-lead]) * powers(n + 1)[1][: n + 1 - lead])
        least, width, want = (keys & ~_PLACE) | np.arange(len(keys), dtype=np.uint64), 1, size - lead + 1
        while width < want:
            step = min(width, want - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        least = (least & _PLACE).astype(np.int64)
        ok = np.ones(len(least), bool)
        inner = offsets[np.searchsorted(offsets, lo, "right") : np.searchsorted(offsets, lo + n, "left")] - lo
        ok &= ~tg.spans_to_mask(np.clip(inner - size + 1, 0, len(ok)), np.clip(inner, 0, len(ok)), len(ok))
        begin, end = ok.copy(), ok.copy()
        differs = least[1:] != least[:-1]
        begin[1:] &= differs | ~ok[:-1]
        end[:-1] &= differs | ~ok[1:]
        s, e = np.flatnonzero(begin), np.flatnonzero(end)
        yield s + lo, e + lo, least[s] + lo, keys[least[s]]


def _leading(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as a number that sorts as they do."""
    if not len(at):
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[at].astype(np.uint64)


def _splitters(texts: DataFrame, size: int, lead: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading bytes that cut the repeating suffixes into buckets of like size, and those that fill more than one.

    They come from a bounded sample, without the last bit.
    """

    def sampled(batches):
        for b in batches:
            data, offsets = utf8(b.column(0))
            found = [(k, _leading(data, at)) for _, _, at, k in _marked(data, offsets, size, lead)]
            keys, leads = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64),) * 2
            _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
            leads = leads[times[which] > 1]
            yield pa.record_batch([pa.array((leads[:: max(1, len(leads) // 20_000)] >> np.uint64(1)).astype(np.int64))], ["lead"])

    sample = texts.select("text").limit(SPLITTER_DOCUMENTS).mapInArrow(sampled, "lead long")
    steps = [i / buckets for i in range(1, buckets)]
    cuts = sample.select(F.percentile_approx("lead", steps, 10_000)).first()[0] if steps else None
    values, times = np.unique(np.array(cuts or [], np.uint64) << np.uint64(1), return_counts=True)
    return values[::RANGE_BUCKETS], values[times > 1]


def _dealt(data: np.ndarray, runs: np.ndarray, splitters: np.ndarray, frequent: np.ndarray, size: int, lead: int, buckets: int | None = None) -> np.ndarray:
    """The runs (first start, last start, suffix) with the bucket of each; equal windows always meet in one.

    A range between splitters has several buckets, and a suffix's ``lead`` bytes choose one of them: ranges
    that the sample leaves too large are spread, and few splitters still fill all buckets. By default each has one.
    Windows that name a frequent suffix are cut into slices by their distance from it. All windows of
    a slice share the bytes from its nearest start to the end of its farthest, and these choose the bucket.
    """
    leading = _leading(data, runs[2])
    often = tg.found(leading & ~np.uint64(1), frequent) >= 0
    buckets = buckets or len(splitters) + 1
    parts = buckets // (len(splitters) + 1)
    part = mixed(mixed(leading[~often]) ^ _leading(data, runs[2, ~often] + max(0, lead - 8))) % np.uint64(parts)
    out = [np.stack([*runs[:2, ~often], np.searchsorted(splitters, leading[~often], "right") * parts + part.astype(np.int64)])]
    s, e, at = runs[:, often]
    for near in range(0, size - lead + 1, SLICE_STARTS):
        far = min(near + SLICE_STARTS - 1, size - lead)
        a, b = np.maximum(s, at - far), np.minimum(e, at - near)
        some = a <= b
        around = mixed(_leading(data, at[some] - near)) ^ _leading(data, at[some] - far + size - 8)
        out.append(np.stack([a[some], b[some], (mixed(around) % np.uint64(buckets)).astype(np.int64)]))
    return np.concatenate(out, axis=1)


def _sorted_strings(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``size`` bytes at these places: their order, and where each run of equal ones begins.

    A multikey quicksort with eight bytes as one key: strings are sorted by their first key, then only those
    that are still equal to others by the next.
    """
    order, head = np.arange(len(at)), np.zeros(len(at), bool)
    tied, group = order.copy(), np.zeros(len(at), np.int64)
    for depth in [*range(0, size - 8, 8), size - 8]:
        if not len(tied):
            break
        keys = _leading(data, at[order[tied]] + depth)
        by = np.lexsort((keys, group)) if depth else np.argsort(keys)
        order[tied], keys = order[tied][by], keys[by]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])])
        head[tied[new]] = True
        several = ~(new & np.append(new[1:], True))
        tied, group = tied[several], np.cumsum(new)[several]
    return order, np.flatnonzero(head)


def _covered(counts: np.ndarray, context: np.ndarray, own: np.ndarray, size: int) -> np.ndarray:
    """Sort all windows of the suffixes and mark those that a smaller id also holds."""
    lengths, small = counts + size - 1, np.int32 if len(context) < 1 << 31 else np.int64
    run = np.repeat(np.arange(len(own), dtype=small), counts)
    at = np.arange(len(run), dtype=small)
    at += np.repeat((np.cumsum(lengths) - lengths - np.cumsum(counts) + counts).astype(small), counts)
    # pivots part the strings by their first key, so that only some are sorted at a time
    pieces = len(at) // _SORTED + 1
    sample = np.sort(_leading(context, at[:: max(1, len(at) // (100 * pieces))]))
    pivots = np.unique(sample[np.arange(1, pieces) * len(sample) // pieces])
    piece, out = np.empty(len(at), np.uint16), np.empty(len(at), bool)
    for a in range(0, len(at), _SORTED):
        piece[a : a + _SORTED] = np.searchsorted(pivots, _leading(context, at[a : a + _SORTED]), "right")
    for i in range(len(pivots) + 1):
        some = np.flatnonzero(piece == i)
        if len(some):
            order, heads = _sorted_strings(context, at[some], size)
            whose = own[run[some[order]]]
            low = np.repeat(np.minimum.reduceat(whose, heads), np.diff(np.append(heads, len(order))))
            out[some[order]] = low < whose
    return out


def _held_before(data: np.ndarray, s: np.ndarray, e: np.ndarray, own: np.ndarray, size: int) -> np.ndarray:
    """Mark the runs of windows that a text of these with a smaller id holds in the same form."""
    raw, first, before = data.tobytes(), {}, np.zeros(len(s), bool)
    order = np.argsort(own, kind="stable")
    for i, a, b, o in zip(order.tolist(), s[order].tolist(), (e[order] + size).tolist(), own[order].tolist(), strict=True):
        before[i] = first.setdefault(raw[a:b], o) < o
    return before


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_BYTES, lead: int = LEAD_BYTES, carry: bool = False
) -> DataFrame:
    """One row for each document: its id, n_bytes, n_removed, n_spans and the kept bytes.

    A byte of the text's UTF-8 form goes if a string of ``size`` bytes covers it that also stands in
    a document with a smaller id. Spans are the longest runs of removed bytes. A null text is empty.
    A null id counts as the largest; rows that repeat an id are one document when compared. Texts
    shorter than ``size`` bytes stay whole. With ``carry`` all columns of ``docs`` come along in a
    struct named ``row``; otherwise the others are ignored. Ids should be unique: a row that repeats
    an id with another text loses the spans found in either.
    """
    row = [F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row")] if carry else []
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *row)
    buckets = tg.shards_for(plain)
    texts = tg.grouped(plain, "doc_id", buckets)
    splitters, frequent = _splitters(plain, size, lead, buckets)

    def leads(table: pa.Table) -> pa.Table:
        data, offsets = utf8(table["text"])
        found = [(k, a) for _, _, a, k in _marked(data, offsets, size, lead)]
        if not found:
            return tg.packed([])
        keys, at = (np.concatenate(x) for x in zip(*found, strict=True))
        keys, _, several = tg.first_ids((keys >> np.uint64(16)) << np.uint64(16), np.searchsorted(offsets, at, "right"))
        marks, cut, group = (1 + 2 * several).astype(np.uint8), tg.by_shard(keys, buckets), table[tg.GROUP][0].as_py()
        return tg.packed([(i, group, tg.short(keys[a:b]), marks[a:b].tobytes()) for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if b > a])

    def suffixes(table: pa.Table, keys: list[bytes], _: list[bytes]) -> pa.Table:
        if not len(table) or not keys:
            return tg.packed([])
        data, offsets = utf8(table["text"])
        own, hits, parts = tg.ids(table, "doc_id"), np.sort(tg.unshort(b"".join(keys))), []
        for s, e, at, key in _marked(data, offsets, size, lead):
            hit = tg.found((key >> np.uint64(16)) << np.uint64(16), hits) >= 0
            parts.append((s[hit], e[hit], at[hit]))
        s, e, at = (np.concatenate(x) for x in zip(*parts, strict=True))
        group, place_of = table[tg.GROUP][0].as_py(), lambda x: np.searchsorted(offsets, x, "right") - 1
        owner = place_of(s)
        before = _held_before(data, s, e, own[owner], size)
        known = np.stack([own[owner], s - offsets[owner], e - offsets[owner] + size])[:, before]
        rows = [(group % buckets, group, b"", known.tobytes())] if before.any() else []
        s, e, bucket = _dealt(data, np.stack([s, e, at])[:, ~before], splitters, frequent, size, lead, buckets)
        order = np.argsort(bucket, kind="stable")
        s, e, bucket = s[order], e[order], bucket[order]
        owner = place_of(s)
        ends = np.searchsorted(bucket, np.arange(buckets + 1))
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            if b > a:
                length = e[a:b] - s[a:b] + size
                take = np.repeat(s[a:b] - np.cumsum(length) + length, length) + np.arange(length.sum())
                place = np.stack([own[owner[a:b]], s[a:b] - offsets[owner[a:b]], e[a:b] - s[a:b] + 1])
                rows.append((i, group, data[take].tobytes(), place.astype(np.int64).tobytes()))
        return tg.packed(rows)

    def compared(groups: list[int], keys: list[bytes], marks: list[bytes]) -> list[tuple[int, int, bytes, bytes]]:
        known = [(0, g, m, b"") for g, k, m in zip(groups, keys, marks, strict=True) if not k]
        sent = [(g, np.frombuffer(m, np.int64).reshape(3, -1)) for g, k, m in zip(groups, keys, marks, strict=True) if k]
        if not sent:
            return known
        groups, places = zip(*sent, strict=True)
        own, start, count = np.concatenate(places, axis=1)
        hit = _covered(count, np.frombuffer(b"".join(keys), np.uint8), own, size)
        at, ends, rows = np.flatnonzero(hit), np.cumsum(count), known
        run = np.searchsorted(ends, at, "right")
        whose, first = own[run], start[run] + at - (ends - count)[run]
        cut = np.searchsorted(at, np.cumsum([0, *(p[2].sum() for p in places)]))
        for g, a, b in zip(groups, cut[:-1], cut[1:], strict=True):
            o, f = whose[a:b], first[a:b]
            if len(o):
                new = np.concatenate([[True], (o[1:] != o[:-1]) | (f[1:] != f[:-1] + 1)])
                heads = np.flatnonzero(new)
                last = np.append(heads[1:], len(o)) - 1
                rows.append((0, g, np.stack([o[heads], f[heads], f[last] + size]).tobytes(), b""))
        return rows

    out = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cleaned(table: pa.Table, keys: list[bytes], _: list[bytes]) -> pa.Table:
        if not len(table):
            return out.empty_table() if not carry else out.append(table.schema.field("row")).empty_table()
        data, offsets = utf8(table["text"])
        own = tg.ids(table, "doc_id")
        gone = np.zeros(len(data), bool)
        if keys:
            whose, a, b = np.concatenate([np.frombuffer(k, np.int64).reshape(3, -1) for k in keys], axis=1)
            order = np.argsort(own, kind="stable")
            low, high = np.searchsorted(own[order], whose), np.searchsorted(own[order], whose, "right")
            row = np.repeat(low, high - low) + np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - high + low, high - low)
            a, b, at = np.repeat(a, high - low), np.repeat(b, high - low), order[row]
            fits = b <= (offsets[1:] - offsets[:-1])[at]
            gone = tg.spans_to_mask(offsets[at[fits]] + a[fits], offsets[at[fits]] + b[fits], len(data))
        kept, cut = tg.rebuilt(data, ~gone, offsets)
        edge = gone.copy()
        edge[1:] &= ~gone[:-1]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        edge[heads] = gone[heads]
        spans = np.diff(np.concatenate([[0], np.cumsum(edge)])[offsets])
        size_in, size_out = np.diff(offsets), np.diff(cut)
        result = pa.table([table["doc_id"].cast(pa.int64()), pa.array(size_in), pa.array(size_in - size_out), pa.array(spans.astype(np.int64)), pa.array(list(tg.slices(kept, cut)), pa.binary())], schema=out)
        return result.append_column("row", table["row"]) if carry else result

    shared = tg.exchange(tg.per_group(texts, leads), tg.answer_shared)
    spans = tg.exchange(tg.with_answers(texts, shared, suffixes, tg.PACKED), compared)
    schema = T._parse_datatype_string("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return tg.with_answers(texts, spans, cleaned, T.StructType([*schema.fields, *(plain.schema["row"] for _ in row)]))


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """The documents with repeated strings cut out; a character cut in two goes whole."""
    kept = remove_repeated_bytes(docs, carry=True)
    whole = F.expr("make_valid_utf8(cast(kept as string))")
    clean = F.when(F.col("n_removed") > 0, F.replace(whole, F.lit("\ufffd"), F.lit(""))).otherwise(F.col("kept").cast("string"))
    named = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"}
    return kept.select(*(clean.alias(c) if c == "text" else named[c].alias(c) for c in docs.columns))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document earlier documents already hold, with a digest of the rest."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
