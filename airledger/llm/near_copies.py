"""Groups near copies of documents with a chosen-path similarity join over word shingles.

In each of several independent trees a document follows the path that its own minwise tokens
choose, so two documents stay together at every step with a probability equal to their
similarity. A node with few documents compares all of them; a larger one branches again, and if it
is still large after the last level, compares each document with the smallest id. Comparisons in nodes use short sketches with a wide
margin. Every pair they let through is then confirmed on the two full shingle sets: first each
document's pair with its smallest partner, then, of all others, those that still lie in different
components. Nodes that stay large and hold several components branch on, in more trees, until each part is
small or all of one component, so that no node ever compares all its documents with each other.

A task takes a node apart by itself, down to the last level. Only nodes with too many documents for one
task are first branched by joins.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from airledger.llm import text_groups as tg
from airledger.llm.stored import saved
from airledger.llm.text_arrays import by_bytes, grams, mixed, owners, utf8, words

LEVELS = 4
NODE_DOCUMENTS = 48
#: Share of pairs right at the threshold that meet in some tree although they branch through all levels.
RECALL = 0.999
#: Levels at which large nodes of several components are looked at again, and how many of their documents
#: are compared at once. ``RECALL`` holds down to the fourth of these levels.
_DEPTHS = (5, 7, 9, 12, 16, 22, 30)
_DEEP_DOCUMENTS = 256
#: Documents of one node that a task may hold at once, at about 200 bytes each.
TASK_DOCUMENTS = 1 << 14
#: Samples in a sketch, and in the sketches of documents in nodes that stay large, where most pairs lie near the threshold.
_SKETCH, _DEEP_SKETCH = 64, 256
#: How far below the threshold a sketch may lie: over four standard errors of 64 samples; half of it for 256.
_MARGIN = 0.2


def trees_for(recall: float, similarity: float, levels: int) -> int:
    """How many trees it takes for this share of pairs to stay together through all levels of one."""
    return math.ceil(math.log(1 - recall) / math.log(1 - min(similarity, 0.999) ** levels))


def shingle_sets(texts: pa.Array | pa.ChunkedArray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of each text, and where each text's set begins.

    Words are runs without ASCII white space, A-Z lowered. A text with fewer words than a shingle
    has its whole sequence as one; a text without words has none.
    """
    w = words(*utf8(texts), lower=True)
    sizes = np.diff(w.first)
    codes, at = grams(w.codes, w.first, shingle)
    owner = owners(w.first)[at]
    for i in np.flatnonzero((sizes > 0) & (sizes < shingle)):
        codes = np.append(codes, grams(w.codes[w.first[i] : w.first[i + 1]], np.array([0, sizes[i]]), int(sizes[i]))[0] + np.uint64(sizes[i]))
        owner = np.append(owner, i)
    order = np.argsort(owner, kind="stable")
    codes, first = codes[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1))
    sets = [np.unique(codes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return (np.concatenate(sets) if sets else codes), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _signatures(shingle: int, tokens: int):
    """Size, fingerprint and minwise tokens of each document's set; the sketch holds their low bytes."""
    count = max(tokens, _SKETCH)
    factors = mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

    def run(batches):
        for b in by_bytes(batches, 1, 1 << 20):
            codes, first = shingle_sets(b.column(1), shingle)
            size, some = np.diff(first), np.flatnonzero(np.diff(first) > 0)
            least = np.zeros((len(size), count), np.uint64)
            whole = np.zeros(len(size), np.uint64)
            if len(some):
                whole[some] = np.add.reduceat(mixed(codes.copy()), first[some])
                for i, f in enumerate(factors):
                    least[some, i] = np.minimum.reduceat(codes * f, first[some])
            low = mixed(least[:, :_SKETCH].copy()).astype(np.uint8)
            paths = mixed(least[:, :tokens].copy()).view(np.int64)
            yield pa.record_batch(
                [b.column(0), pa.array(size), pa.array(whole.view(np.int64)), pa.array([r.tobytes() for r in low], pa.binary()), pa.FixedSizeListArray.from_arrays(pa.array(paths.ravel()), tokens).cast(pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "whole", "sketch", "tokens"],
            )

    return run, "doc_id long, n_shingles long, whole long, sketch binary, tokens array<long>"


def _alike(a: np.ndarray, b: np.ndarray, na: np.ndarray, nb: np.ndarray, floor: float) -> np.ndarray:
    return ((a == b).mean(axis=1) >= floor - _MARGIN * math.sqrt(_SKETCH / a.shape[1])) & (np.minimum(na, nb) >= (floor - 1e-9) * np.maximum(na, nb))


def _stops(nodes: np.ndarray, level: np.ndarray, part: np.ndarray, most: int) -> np.ndarray:
    """The level at which each document's node is small enough to be compared; -1 if all of it is one component.

    ``level`` says from where on a node is complete. What is still large at the last level gets the number of levels.
    """
    stop, left = np.full(len(nodes), -1), np.arange(len(nodes))
    for i in range(nodes.shape[1]):
        rows, later = left[level[left] <= i], left[level[left] > i]
        if len(rows):
            rows = rows[np.argsort(nodes[rows, i], kind="stable")]
            node = nodes[rows, i]
            at = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
            size = np.diff(np.append(at, len(rows)))
            several = np.minimum.reduceat(part[rows], at) != np.maximum.reduceat(part[rows], at)
            stop[rows[np.repeat(several & (size <= most), size)]] = i
            rows = rows[np.repeat(several & (size > most), size)]
        left = np.concatenate([rows, later])
    stop[left] = nodes.shape[1]
    return stop


def _pairs_in_nodes(floor: float, most: int):
    """Pairs of small nodes that lie in different components and may be linked; a shard holds many nodes.

    Their sketches must be alike, and the shingles that no other document holds must leave enough to share.
    Nodes with more than ``most`` documents branch on. Members of those that are large at the last level come
    with their node and its smallest id.
    """

    def run(table: pa.Table) -> pa.Table:
        doc, n, own, part, level = (table[c].to_numpy() for c in ("doc_id", "n_shingles", "own", "part", "level"))
        nodes = table["nodes"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        stop = _stops(nodes, level, part, most)
        large = np.flatnonzero(stop == nodes.shape[1])
        crowd, leader = nodes[large, -1], np.zeros(0, np.int64)
        if len(large):
            known, at = np.unique(crowd, return_inverse=True)
            leader = np.full(len(known), np.iinfo(np.int64).max)
            np.minimum.at(leader, at, doc[large])
            leader = leader[at]
        some = np.flatnonzero((stop >= 0) & (stop < nodes.shape[1]))
        node = nodes[some, stop[some]]
        order = np.lexsort((doc[some], node))
        node, some = node[order], some[order]
        sketch = _rows_of_bytes(table["sketch"].take(pa.array(some)))
        members, doc, n, own, part = doc[large], doc[some], n[some], own[some], part[some]
        left, right, step = [], [], 1
        while step < len(node) and (same := np.flatnonzero(node[step:] == node[:-step])).size:
            same = same[part[same] != part[same + step]]
            shared = np.minimum(n[same] - own[same], n[same + step] - own[same + step])
            same = same[shared >= (floor - 1e-9) * (shared + own[same] + own[same + step])]
            hit = same[_alike(sketch[same], sketch[same + step], n[same], n[same + step], floor)]
            left.append(doc[hit])
            right.append(doc[hit + step])
            step += 1
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
        pairs = np.unique(np.stack([a, b]), axis=1) if len(a) else np.stack([a, b])
        a, b = np.concatenate([pairs, np.stack([leader, members])], axis=1)
        crowd = pa.concat_arrays([pa.nulls(pairs.shape[1], pa.int64()), pa.array(crowd, pa.int64())])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "node": crowd})

    return run


def _rows_of_bytes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1 if len(column) else _SKETCH)


def for_tasks(rows: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Each document's node from which on one task can go on, and members of nodes too large for that at the last level.

    What goes on to the next level is stored, so that no level is joined again for those below it.
    """
    members = None
    for level in range(levels):
        rows = rows.withColumn("node", F.get("nodes", F.lit(level)))
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("part").alias("low"), F.max("part").alias("high"))
        crowds = saved(sizes.where(F.col("n") > TASK_DOCUMENTS))
        none = crowds.isEmpty()
        small = (rows if none else rows.join(crowds, "node", "left_anti")).withColumn("level", F.lit(level))
        members = small if members is None else members.unionByName(small)
        if none:
            return members, rows.where("false").select("node", "doc_id")
        rows = saved(rows.join(crowds.where("low != high").select("node"), "node", "left_semi"))
    return members, rows.select("node", "doc_id")


def branched(signatures: DataFrame, trees: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Members of nodes for tasks, pairs with the leaders of nodes too large for a task, members of these."""
    tree = F.posexplode(F.expr(f"transform(sequence(0, {trees - 1}), t -> slice(tokens, t * {LEVELS} + 1, {LEVELS}))")).alias("tree", "way")
    nodes = F.expr(f"transform(sequence(1, {LEVELS}), i -> xxhash64(tree, slice(way, 1, i)))").alias("nodes")
    rows = signatures.select("doc_id", "n_shingles", "sketch", tree)
    members, large = for_tasks(rows.select("doc_id", "n_shingles", "sketch", F.lit(0).cast("long").alias("own"), F.col("doc_id").alias("part"), nodes), LEVELS)
    leaders = large.groupBy("node").agg(F.min("doc_id").alias("a"))
    return members, large.join(leaders, "node").select("a", F.col("doc_id").alias("b")).where("a < b").distinct(), large


def parted(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs whose two documents lie in different components."""
    for c in ("a", "b"):
        named = links.select(F.col("doc_id").alias(c), F.col("component_id").alias(f"{c}_part"))
        pairs = pairs.join(named, c, "left").withColumn(f"{c}_part", F.coalesce(f"{c}_part", c))
    return pairs.where("a_part != b_part").select("a", "b")


def _deep_nodes(shingle: int, trees: int):
    """The node that holds each document at each of the deeper levels of new trees, and a sketch of what it chose there."""

    def run(batches):
        for b in by_bytes(batches, 1, 1 << 20):
            codes, first = shingle_sets(b.column(1), shingle)
            some = np.flatnonzero(np.diff(first) > 0)
            nodes = np.zeros((len(some), trees, len(_DEPTHS)), np.uint64)
            chosen = []
            for tree in range(trees if len(some) else 0):
                node = np.full(len(some), tree, np.uint64)
                for level in range(_DEPTHS[-1]):
                    factor = mixed(np.array([(tree + 1) << 32 | level], np.uint64))[0] | np.uint64(1)
                    least = np.minimum.reduceat(codes * factor, first[some])
                    node = mixed(node * np.uint64(31) + least)
                    if len(chosen) < _DEEP_SKETCH:
                        chosen.append(mixed(least).astype(np.uint8))
                    if level + 1 in _DEPTHS:
                        nodes[:, tree, _DEPTHS.index(level + 1)] = node
            lists = pa.FixedSizeListArray.from_arrays(pa.array(nodes.view(np.int64).ravel()), len(_DEPTHS)).cast(pa.list_(pa.int64()))
            sketch = pa.array([r.tobytes() for r in np.stack(chosen, axis=1)] if chosen else [], pa.binary())
            yield pa.record_batch([b.column(0).take(pa.array(np.repeat(some, trees))), lists, sketch.take(pa.array(np.repeat(np.arange(len(some)), trees)))], ["doc_id", "nodes", "sketch"])

    return run


def _shingle_rows(shingle: int):
    def run(batches):
        for b in by_bytes(batches, 1, 1 << 20):
            codes, first = shingle_sets(b.column(1), shingle)
            yield pa.record_batch([b.column(0).take(pa.array(owners(first))), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return run


def branched_on(texts: DataFrame, signatures: DataFrame, crowded: DataFrame, links: DataFrame, shingle: int, floor: float, trees: int) -> tuple[DataFrame, DataFrame]:
    """Nodes for tasks below those that stayed large, and members of those too large for a task at the last level.

    A node whose documents all belong to one component has nothing left to link, and neither has a document
    with so many shingles that no other holds that it cannot share ``floor`` of them.
    """
    part = links.select("doc_id", F.col("component_id").alias("part"))
    of = lambda rows: rows.join(part, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    several = F.col("low") != F.col("high")
    sides = (F.min("part").alias("low"), F.max("part").alias("high"))
    placed = saved(of(crowded))

    def undecided(placed: DataFrame) -> DataFrame:
        nodes = placed.groupBy("node").agg(*sides).where(several).select("node")
        return placed.join(nodes, "node").select("doc_id", "part").distinct()

    docs = saved(signatures.join(undecided(placed), "doc_id").select("doc_id", "n_shingles", "part"))
    own = texts.join(docs.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    own = saved(own.select("doc_id", "text").repartition(tg.shard_count(texts)))
    held = own.mapInArrow(_shingle_rows(shingle), "doc_id long, code long").groupBy("code").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"))
    docs = docs.join(held.where("n = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("own")), "doc_id", "left").fillna(0, ["own"])
    docs = saved(docs.where(F.col("n_shingles") - F.col("own") >= (floor - 1e-9) * F.col("n_shingles")))
    docs = saved(docs.join(undecided(placed.join(docs.select("doc_id"), "doc_id")).select("doc_id"), "doc_id"))
    own = own.join(docs.select("doc_id"), "doc_id", "left_semi")
    placed = own.mapInArrow(_deep_nodes(shingle, trees), "doc_id long, nodes array<long>, sketch binary")
    return for_tasks(saved(placed.join(docs, "doc_id")), len(_DEPTHS))


def stray_pairs(large: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of members of one node that lie in different components, one of them outside the main one.

    Documents that stayed together through the last level share nearly all tokens, so nearly all of them
    are linked by now; each of the few others meets every member.
    """
    named = large.join(links, "doc_id", "left").select("node", "doc_id", F.coalesce("component_id", "doc_id").alias("part"))
    main = named.groupBy("node", "part").count().groupBy("node").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    stray = named.join(main, "node").where("part != main").select("node", F.col("doc_id").alias("stray"), F.col("part").alias("stray_part"))
    met = stray.join(named, "node").where("part != stray_part")
    return met.select(F.col("stray").alias("a"), F.col("doc_id").alias("b")).distinct()


def _requests(sets: bytes, marks: list[int]):
    """Take apart what one group sent: an id, its packed set and the partners to compare it with."""
    at = i = 0
    while i < len(marks):
        a, size, n = marks[i : i + 3]
        yield a, sets[at : at + size], marks[i + 3 : i + 3 + n]
        at, i = at + size, i + 3 + n


def confirmed_links(texts: DataFrame, shards: int, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full sets meet the threshold: 100 * intersection >= percent * union.

    The texts are dealt into groups, two for each shard. The group of the first document sends its set
    once to each group that holds partners.
    """
    texts, n = tg.grouped(texts, "doc_id", shards), 2 * shards
    group = lambda c: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    asked = pairs.groupBy(group("a").alias(tg.GROUP), group("b").alias("other"), "a").agg(F.collect_list("b").alias("partners"))

    def send(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return tg.packed([])
        wanted = {a for a in right["a"].to_pylist()}
        ids = left["doc_id"].to_pylist()
        rows = [i for i, d in enumerate(ids) if d in wanted]
        codes, first = shingle_sets(left["text"].take(pa.array(rows, pa.int64())), shingle)
        sets = {ids[r]: tg.short(codes[first[i] : first[i + 1]]) for i, r in enumerate(rows)}
        lists = defaultdict(lambda: ([], []))
        for other, a, partners in zip(right["other"].to_pylist(), right["a"].to_pylist(), right["partners"].to_pylist(), strict=True):
            if a in sets:
                lists[other][0].append(sets[a])
                lists[other][1].extend([a, len(sets[a]), len(partners), *partners])
        return tg.packed([(0, other, b"".join(k), np.array(m, np.int64).tobytes()) for other, (k, m) in lists.items()])

    def confirm(left: pa.Table, keys: list[bytes], marks: list[bytes]) -> pa.Table:
        links = [np.zeros((2, 0), np.int64)]
        if len(left) and keys:
            asked = [request for k, m in zip(keys, marks, strict=True) for request in _requests(k, np.frombuffer(m, np.int64).tolist())]
            wanted, ids = {b for _, _, partners in asked for b in partners}, left["doc_id"].to_pylist()
            rows = [i for i, d in enumerate(ids) if d in wanted]
            codes, first = shingle_sets(left["text"].take(pa.array(rows, pa.int64())), shingle)
            codes, place = (codes >> np.uint64(16)) << np.uint64(16), {ids[r]: i for i, r in enumerate(rows)}
            for a, packed_set, partners in asked:
                one = tg.unshort(packed_set)
                for b in partners:
                    if b in place:
                        other = codes[first[place[b]] : first[place[b] + 1]]
                        both = int((tg.found(one, other) >= 0).sum())
                        if 100 * both >= percent * (len(one) + len(other) - both):
                            links.append(np.array([[a], [b]]))
        a, b = np.concatenate(links, axis=1)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    sets = texts.groupBy(tg.GROUP).cogroup(asked.groupBy(tg.GROUP)).applyInArrow(send, tg.PACKED)
    return tg.with_answers(texts, sets, confirm, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, by alternating large and small stars."""
    links, before = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()), None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(down, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        links = saved(small.union(down.select("u", F.col("m").alias("v"))).distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
        before = state


def group_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of ``shingle``-word shingles overlap by ``percent`` of their
    union; a component is all that links reach, named by its smallest id, which alone is kept. A
    null or empty text has no shingles and stands alone. Rows with a null id come back unlinked, with
    a null component, and are kept. Rows that repeat an id share its component. Other columns of
    ``docs`` are ignored.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    trees, shards = trees_for(RECALL, percent / 100, LEVELS), tg.shards_for(plain)
    run, schema = _signatures(shingle, trees * LEVELS)
    signatures = saved(plain.mapInArrow(run, schema))
    sets = signatures.where("doc_id is not null and n_shingles > 0").groupBy("whole", "n_shingles").agg(F.min_by(F.struct("doc_id", "sketch", "tokens"), "doc_id").alias("first"))
    distinct = saved(sets.select("first.doc_id", "n_shingles", "first.sketch", "first.tokens"))

    def alike(members: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
        """Pairs that may be linked, and members of nodes that stay large with their leaders."""
        dealt = members.withColumn("shard", F.pmod("node", F.lit(shards))).groupBy("shard")
        found = saved(dealt.applyInArrow(_pairs_in_nodes(percent / 100, most), "a long, b long, node long"))
        return found.where("node is null").select("a", "b"), found.where("node is not null")

    def linked(pairs: DataFrame) -> DataFrame:
        """Links among pairs of different components, confirmed on the texts they name."""
        asked = saved(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
        return confirmed_links(plain.join(asked, "doc_id", "left_semi"), shards, pairs, shingle, percent)

    members, led, crowded = branched(distinct, trees)
    pairs, large = alike(members, NODE_DOCUMENTS)
    pairs = saved(pairs.union(large.where("a < b").select("a", "b")).union(led).distinct())
    crowded = saved(crowded.union(large.select("node", "b")))
    nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = components(confirmed_links(plain, shards, nearest, shingle, percent))
    more = linked(saved(parted(pairs.join(nearest, ["a", "b"], "left_anti"), links)))
    links = components(more.union(links.select("doc_id", "component_id")))
    if not crowded.isEmpty():
        members, strays = branched_on(plain, distinct, crowded, links, shingle, percent / 100, trees_for(RECALL, percent / 100, _DEPTHS[3]))
        pairs, large = alike(members, _DEEP_DOCUMENTS)
        strays = strays.union(large.select("node", "b"))
        for step in (lambda: pairs.distinct(), lambda: stray_pairs(strays, links)):
            if not (pairs := saved(step())).isEmpty():
                links = components(linked(pairs).union(links.select("doc_id", "component_id")))
    same = signatures.select("doc_id", "n_shingles", "whole").join(sets.select("whole", "n_shingles", F.col("first.doc_id").alias("first_id")), ["whole", "n_shingles"], "left")
    named = same.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("first_id", "doc_id")).otherwise(F.col("doc_id")).alias("first_id"))
    out = named.join(links.select(F.col("doc_id").alias("first_id"), "component_id"), "first_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "first_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component.isNull() | (component == F.col("doc_id"))).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with its own columns."""
    copies = saved(group_near_copies(docs).where("not kept").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: three-word shingles that overlap by 85 of 100."""
    return group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=3, percent=85)
