"""Exact Jaccard join of documents by their word shingles, through a token-group matrix.

Documents that surely belong together are put into groups first: those that
share their smallest shingle hashes meet in one task, and each joins a group whose
first document it links to. For every group the union of its members' tokens is
stored, one column of a matrix of tokens and groups. A query document can only
link to a member if it overlaps enough with the union, so few groups are ever opened
and compared member by member. The union also stands as a bit map of about four
bits a token: bits of one group that the other lacks are tokens which surely
differ, and too many of them rule a pair out before any text is read.

Of each document only its rarest shingles need to stand in the matrix: two
sets with a Jaccard similarity of t share one of the first (1 - t) n + 1 of their
n elements in any fixed order. Shingles known to be frequent come last in that
order. So passages that many documents share rarely bring groups together, nor do
copies of one text that have each been changed too much: what was changed is rare and
comes first. The order changes the work, never the result.

Many versions of one text, each changed a little too much to link with most others,
would still share tokens in all their pairs. Such a family is compared by what sets each
version apart from the tokens that most of them have: see `_family_links`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.text import distinct_sorted, mix, shingle_sets, slices
from segmenta.operators.graph import connected_components
from segmenta.session import materialize

# Sets link when 100 * shared >= 75 * union.
PERCENT = 75
GROUP_MEMBERS = 256       # a group holds no more; the next alike document starts another of the same root
OPEN_GROUPS = 8           # groups of one bucket that a document is held against; the matrix finds the rest
COUNTED_SHINGLES = 1 << 20
FREQUENT_FROM, FREQUENT_MOST = 8, 1 << 20
CROWDED, CROWDED_PART = 1000, 500   # a bucket with so many documents is split into parts of about this size
SHARED_BITS = 26          # the table of buckets with several documents has 2 to this many bits
# Groups meet a hub with which they share so many of the smallest hashes of their first documents.
SKETCH, SKETCH_SHARED = 8, 3
BROADCAST_BYTES = 8 << 20
FAMILY_GROUPS = 32        # so many groups around the same hubs are compared by their differences


def links(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity; empty sets link with nothing."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if len(small) == 0 or 100 * len(small) < PERCENT * len(large):
        return False
    at = np.searchsorted(large, small)
    shared = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def bit_map(shingles: np.ndarray, size: int) -> np.ndarray:
    """`size` bytes (a power of two) with the bit of every shingle set."""
    bits = np.zeros(8 * size, bool)
    bits[(shingles & np.uint64(8 * size - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little")


def _folded(bits: np.ndarray, size: int) -> np.ndarray:
    return bits if len(bits) == size else np.bitwise_or.reduce(bits.reshape(-1, size))


def surely_apart(core: np.ndarray, union: np.ndarray) -> int:
    """A number of tokens that every set behind `core` has and no set behind `union`: never too large."""
    size = min(len(core), len(union))
    return int(np.bitwise_count(_folded(core, size) & ~_folded(union, size)).sum())


def _bucket_key(shingles: np.ndarray) -> int:
    """What alike documents mostly share: their two smallest shingle hashes."""
    return int(mix(shingles[:2] * np.uint64(3)).sum(dtype=np.uint64).view(np.int64))


def _text_sets(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[np.ndarray], pa.RecordBatch]]:
    for part, data, offsets in slices(batch):
        yield part.column("doc_id").to_pylist(), shingle_sets(data, offsets), part


def _frequencies(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """(frequent shingles, sorted; bit table of buckets with several documents; (key, parts, first) of crowded buckets).

    All documents are counted; the two arrays are bounded in size. A task reports the shingles that it
    saw twice or more; the sums rank them by frequency, and only the most frequent are kept.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, keys, held = [], {}, 0

        def report() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64),) * 2
            often = counts >= 2
            buckets = np.array([(k, n, d) for k, (n, d) in keys.items()], np.int64).reshape(-1, 3)
            none = np.zeros(int(often.sum()), np.int64)
            return pa.record_batch({
                "bucket": pa.array([False] * len(none) + [True] * len(buckets), pa.bool_()),
                "key": np.concatenate([found[often].view(np.int64), buckets[:, 0]]),
                "n": np.concatenate([counts[often].astype(np.int64), buckets[:, 1]]),
                "doc_id": np.concatenate([none, buckets[:, 2]])})

        for batch in batches:
            for ids, found, _ in _text_sets(batch):
                for doc, shingles in zip(ids, found):
                    if len(shingles):
                        key = _bucket_key(shingles)
                        n, first = keys.get(key, (0, doc))
                        keys[key] = n + 1, min(first, doc)
                sets += found
                held += sum(map(len, found))
                if held > COUNTED_SHINGLES:
                    yield report()
                    sets, keys, held = [], {}, 0
        yield report()

    seen = materialize(docs.mapInArrow(counted, "bucket boolean, key long, n long, doc_id long")
                       .groupBy("bucket", "key").agg(F.sum("n").alias("n"), F.min("doc_id").alias("first"))
                       .where(F.col("n") >= F.when(F.col("bucket"), 2).otherwise(FREQUENT_FROM)), "frequent")
    frequent = (seen.where(~F.col("bucket")).orderBy(F.desc("n"), "key").limit(FREQUENT_MOST)
                .select("key").toArrow())
    slot = F.pmod("key", F.lit(1 << SHARED_BITS))
    words = (seen.where("bucket").groupBy((slot / 64).cast("long").alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))).alias("bits"))
             .toArrow())   # at most 2 ** SHARED_BITS / 64 rows
    shared = np.zeros(1 << SHARED_BITS - 6, np.int64)
    shared[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    crowded = seen.where(F.col("bucket") & (F.col("n") >= CROWDED)).select(
        "key", F.ceil(F.col("n") / CROWDED_PART).alias("parts"), "first")
    return np.sort(frequent.column("key").to_numpy().view(np.uint64)), shared, crowded


class _Group:
    """A group being filled: its first document's set, and the matrix column of all members."""

    def __init__(self, doc: int, root: int | None, shingles: np.ndarray):
        self.doc, self.root, self.first = doc, doc if root is None else root, shingles
        self.members, self.near, self.far = 0, [], []
        self.least = self.most = len(shingles)
        self.union = self.core = None

    def add(self, shingles: np.ndarray, frequent: np.ndarray) -> None:
        """Note the member's first tokens: `near` suffice if it is the smaller of two sets, `far` come on top."""
        self.members += 1
        n = len(shingles)
        self.least, self.most = min(self.least, n), max(self.most, n)
        if self.union is None:
            self.union = self.core = bit_map(shingles, max(8, 1 << (n // 2).bit_length()))
        else:
            bits = bit_map(shingles, len(self.union))
            self.union, self.core = self.union | bits, self.core & bits
        at = np.searchsorted(frequent, shingles)
        often = frequent[np.minimum(at, len(frequent) - 1)] == shingles if len(frequent) else np.zeros(n, bool)
        ordered = np.concatenate([shingles[~often], shingles[often]])
        smaller = n - -(-2 * PERCENT * n // (100 + PERCENT)) + 1
        larger = n - -(-PERCENT * n // 100) + 1
        self.near.append(ordered[:smaller])
        self.far.append(ordered[smaller:larger])

    def column(self) -> tuple:
        near = distinct_sorted(np.concatenate(self.near)) if self.near else np.zeros(0, np.uint64)
        far = distinct_sorted(np.concatenate(self.far)) if self.far else near
        return (None, self.members, self.doc, self.root, self.least, self.most, near.view(np.int64),
                np.setdiff1d(far, near, assume_unique=True).view(np.int64), self.first[:SKETCH].view(np.int64),
                self.union.tobytes(), self.core.tobytes() if self.members > 1 else None)


# `size` is the number of a document's shingles, or of a group's members.
GROUPED = ("doc_id long, size long, group long, root long, least long, most long, "
           "near array<long>, far array<long>, sketch array<long>, union_bits binary, core_bits binary")


def _grouped_rows(out: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.list_(pa.int64())] * 3 + [pa.binary()] * 2
    names = ["doc_id", "size", "group", "root", "least", "most", "near", "far", "sketch", "union_bits", "core_bits"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def _grouped(docs: DataFrame, frequent: np.ndarray, shared: np.ndarray, crowded: DataFrame) -> DataFrame:
    """One row per document with its group and root, and one per group (without doc_id) with its matrix column.

    Only texts whose bucket holds others are shuffled; a document alone in its bucket is a group where it lies.
    """

    def has_company(shingles: np.ndarray) -> bool:
        slot = _bucket_key(shingles) % (1 << SHARED_BITS) if len(shingles) else 0
        return len(shingles) > 0 and bool(int(shared[slot >> 6]) >> (slot & 63) & 1)

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sets, _ in _text_sets(batch):
                out = []
                for doc, shingles in zip(ids, sets):
                    if not has_company(shingles):
                        out.append((doc, len(shingles), doc, doc, *[None] * 7))
                        if len(shingles):
                            group = _Group(doc, None, shingles)
                            group.add(shingles, frequent)
                            out.append(group.column())
                if out:
                    yield _grouped_rows(out)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets, part in _text_sets(batch):
                rows = [row for row, shingles in enumerate(sets) if has_company(shingles)]
                keys = pa.array([_bucket_key(sets[row]) for row in rows], pa.int64())
                yield pa.record_batch([keys, *part.select(["doc_id", "text"]).take(pa.array(rows, pa.int64())).columns],
                                      ["key", "doc_id", "text"])

    def grouping(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, open_groups, out = None, [], []
        for batch in batches:
            for part, data, offsets in slices(batch):
                places = zip(part.column("key").to_pylist(), part.column("part").to_pylist())
                for place, guest, doc, shingles in zip(places, part.column("guest").to_pylist(),
                                                       part.column("doc_id").to_pylist(), shingle_sets(data, offsets)):
                    if place != last:
                        out += [g.column() for g in open_groups if g.members]
                        last, open_groups = place, []
                    group = next((g for g in open_groups if links(g.first, shingles)), None)
                    if group is None:
                        group = _Group(doc, None, shingles)
                        open_groups.append(group)
                    elif group.members >= GROUP_MEMBERS or group.members == 0:
                        # A full group, or a visitor's: the next one has the same root and first set.
                        if group.members:
                            out.append(group.column())
                        open_groups[open_groups.index(group)] = group = _Group(doc, group.root, group.first)
                    if len(open_groups) > OPEN_GROUPS:
                        # The first stays, as crowded buckets share it, and so does the one in use.
                        closed = open_groups.pop(2 if open_groups[1] is group else 1)
                        if closed.members:
                            out.append(closed.column())
                    if not guest:
                        group.add(shingles, frequent)
                        out.append((doc, len(shingles), group.doc, group.root, *[None] * 7))
                if len(out) >= 2000:
                    yield _grouped_rows(out)
                    out = []
        out += [g.column() for g in open_groups if g.members]
        if out:
            yield _grouped_rows(out)

    # The first document of a crowded bucket visits all its parts, so that they share a root.
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("doc_id"), parts)
    visited = F.when(F.col("doc_id") == F.col("first"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(own))
    # One row at most for each CROWDED documents, so it is sent to the texts, which are shuffled once.
    dealt = (docs.mapInArrow(keyed, "key long, doc_id long, text string").join(F.broadcast(crowded), "key", "left")
             .select("key", "doc_id", "text", own.alias("own"), F.explode(visited).alias("part"))
             .select("key", "part", (F.col("part") != F.col("own")).alias("guest"), "doc_id", "text"))
    return docs.mapInArrow(alone, GROUPED).unionByName(
        dealt.repartition("key", "part").sortWithinPartitions("key", "part", F.desc("guest"), "doc_id")
        .mapInArrow(grouping, GROUPED))


def _hub_pairs(columns: DataFrame) -> DataFrame:
    """Each group with the smallest root among those that share enough of its sketch: at most a few pairs a group."""
    sketch = columns.select("group", "root", "size", F.explode("sketch").alias("token"))
    hubs = sketch.groupBy("token").agg(F.min("root").alias("hub"), F.max("root").alias("last")).where("hub < last")
    return (sketch.join(hubs, "token").where(F.col("root") != F.col("hub"))
            .groupBy("group", "root", "hub").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= SKETCH_SHARED)
            .select(F.col("group").alias("query"), F.col("root").alias("query_root"),
                    F.col("hub").alias("target"), F.col("hub").alias("target_root")))


def _checked_broadcast(rows: DataFrame) -> DataFrame:
    """The written table `rows` of whole numbers, to be broadcast if it is small."""
    return F.broadcast(rows) if 8 * len(rows.columns) * rows.count() <= BROADCAST_BYTES else rows


def _components(edges: DataFrame) -> DataFrame:
    """(root, label) of the roots that have a link."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return connected_components(both).withColumnRenamed("vertex", "root")


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of groups whose bit maps leave room for two members that link.

    Linking sets a and b differ in at most (100 - p) / (100 + p) of |a| + |b| tokens.
    Groups without a bit map (ids that stand on several rows) always pass.
    """
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("most", "query_union_bits", "query_core_bits",
                                                         "target_union_bits", "target_core_bits")]
        kept = []
        for most, a, a_core, b, b_core in zip(*columns):
            if a is None or b is None:
                kept.append(True)
                continue
            a, a_core, b, b_core = (np.frombuffer(x, np.uint8) for x in (a, a_core or a, b, b_core or b))
            differ = surely_apart(a_core, b) + surely_apart(b_core, a)
            kept.append((100 + PERCENT) * differ <= (100 - PERCENT) * most)
        yield batch.select(["query", "query_root", "target", "target_root"]).filter(pa.array(kept, pa.bool_()))


def _families(columns: DataFrame, hub_pairs: DataFrame) -> DataFrame:
    """(group, family) of the groups that stand around the same hubs with many others, linked or not."""
    labels = _components(hub_pairs.select(F.col("query_root").alias("src"), F.col("target_root").alias("dst")))
    placed = materialize(columns.select("group", "root").distinct().join(labels, "root")
                         .select("group", F.col("label").alias("family")).distinct(), "families")
    large = placed.groupBy("family").count().where(F.col("count") >= FAMILY_GROUPS)
    return placed.join(large, "family", "left_semi").select("group", "family")


def _mostly_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(family, token, n): the tokens that most of the n texts of a family have, of those that lie together.

    What a version has alone is not passed on, so the rows don't grow with the versions.
    """
    for batch in batches:
        for part, data, offsets in slices(batch):
            versions: dict[int, list[np.ndarray]] = {}
            for family, shingles in zip(part.column("family").to_pylist(), shingle_sets(data, offsets)):
                versions.setdefault(family, []).append(shingles)
            for family, sets in versions.items():
                tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
                tokens = tokens[2 * counts > len(sets)].view(np.int64)
                yield pa.record_batch({"family": np.full(len(tokens), family), "token": tokens,
                                       "n": np.full(len(tokens), len(sets))})


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's tokens that its family's `common` ones lack, then those that it lacks of them, and its excess."""
    for batch in batches:
        for part, data, offsets in slices(batch):
            tokens, excess = [], []
            for shingles, common in zip(shingle_sets(data, offsets), part.column("common")):
                common = np.sort(common.values.to_numpy().view(np.uint64))
                differ = np.concatenate([np.setdiff1d(shingles, common, True), np.setdiff1d(common, shingles, True)])
                tokens.append(differ.view(np.int64))
                excess.append((100 + PERCENT) * len(differ) - (100 - PERCENT) * len(shingles))
            yield pa.record_batch([*part.select(["family", "group", "root"]).columns, pa.array(excess, pa.int64()),
                                   pa.array(tokens, pa.list_(pa.int64()))], ["family", "group", "root", "excess", "tokens"])


def _family_links(docs: DataFrame, members: DataFrame, columns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((src, dst) roots that surely link, (query, target) groups that may) within the families of `columns`.

    Let D(x) be the tokens in which x differs from those that most of its family have, by the votes of
    versions that lie together; the links are the same for any such set of tokens. Then x and y
    differ in |D(x)| + |D(y)| - 2 |D(x) & D(y)| tokens, so with the similarity p in percent and
    excess(x) = (100 + p) |D(x)| - (100 - p) |x|, they link exactly if
    excess(x) + excess(y) <= 2 (100 + p) |D(x) & D(y)|. The version of the least excess thus links to
    all whose excess its own makes up for. Any other link needs shared differences, and
    these are few, as the changes that a version alone has come first.
    """
    inside = materialize(columns.where("family is not null").select("group", "family", "root").distinct()
                         .join(members.select("group", "doc_id"), "group"), "family_members")
    texts = docs.join(_checked_broadcast(inside), "doc_id")

    firsts = F.col("doc_id") == F.col("group")
    sizes = inside.where(firsts).groupBy("family").agg(F.count(F.lit(1)).alias("size"))
    common = (texts.where(firsts).select("family", "text").mapInArrow(_mostly_shared, "family long, token long, n long")
              .groupBy("family", "token").agg(F.sum("n").alias("n")).join(sizes, "family")
              .groupBy("family").agg(F.collect_list(F.when(2 * F.col("n") > F.col("size"), F.col("token"))).alias("common")))
    common = materialize(common, "common")
    if 8 * (common.agg(F.sum(F.size("common"))).first()[0] or 0) <= BROADCAST_BYTES:
        common = F.broadcast(common)   # else all texts of a large family would meet in one task
    differing = materialize(texts.join(common, "family").select("family", "group", "root", "text", "common")
                            .mapInArrow(_differences, "family long, group long, root long, excess long, tokens array<long>"),
                            "differences")
    centres = differing.groupBy("family").agg(F.min(F.struct("excess", "root")).alias("centre"))
    placed = differing.join(_checked_broadcast(materialize(centres, "centres")), "family")
    excess, least = F.col("excess"), F.col("centre.excess")
    sure = placed.where(excess + least <= 0).select(F.col("root").alias("src"), F.col("centre.root").alias("dst"))

    def first_tokens(other: F.Column) -> F.Column:
        """The tokens of which one is shared with any linking version that has an excess of `other` or more."""
        shared = F.greatest(F.ceil((excess + other) / (2 * (100 + PERCENT))), F.lit(1))
        return F.explode(F.slice("tokens", F.lit(1), F.greatest(F.size("tokens") - shared + 1, F.lit(0)).cast("int")))

    # Of two versions one has no less excess than the other, and more than the centre makes up for.
    less = placed.select("family", "group", "root", first_tokens(F.greatest(excess, 1 - least)).alias("token")).distinct()
    more = placed.where(excess + least > 0).select("family", "group", "root", first_tokens(least).alias("token")).distinct()
    a, b = less.alias("a"), more.alias("b")
    pairs = (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.family") == F.col("b.family"))
                    & (F.col("a.root") != F.col("b.root")))
             .select(F.least("a.group", "b.group").alias("query"), F.greatest("a.group", "b.group").alias("target")))
    return sure.where("src != dst").distinct(), pairs.distinct()


def _group_pairs(columns: DataFrame, family_pairs: DataFrame | None) -> DataFrame:
    """(query, target): groups of different roots that share tokens of their columns; within a family, `family_pairs`."""
    # Without lambda functions both sides of the join are the same plan, so the tokens are shuffled once.
    tokens = (columns.select("group", "root", "family", F.size("near").alias("nears"),
                             F.posexplode(F.concat("near", "far")).alias("place", "token"))
              .select("group", "root", "family", "token", (F.col("place") < F.col("nears")).alias("near")))
    a, b = tokens.alias("a"), tokens.alias("b")
    pairs = (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.root") < F.col("b.root"))
                    & (F.col("a.near") | F.col("b.near"))
                    & F.coalesce(F.col("a.family") != F.col("b.family"), F.lit(True)))
             .select(F.col("a.group").alias("query"), F.col("b.group").alias("target")).distinct())
    return pairs if family_pairs is None else pairs.unionByName(family_pairs)


def _candidate_groups(columns: DataFrame, pairs: DataFrame) -> DataFrame:
    """(query, query_root, target, target_root): those of the `pairs` whose sizes and bit maps leave room for a link."""
    sizes = columns.groupBy("group").agg(F.first("root").alias("root"), F.min("least").alias("least"),
                                         F.max("most").alias("most"), F.sum("size").alias("size"))
    bits = columns.groupBy("group").agg(*[F.when(F.count(F.lit(1)) == 1, F.first(c)).alias(c)
                                          for c in ("union_bits", "core_bits")])
    side = lambda table, name: table.select(F.col("group").alias(name), *[F.col(c).alias(f"{name}_{c}")
                                                                          for c in table.columns[1:]])
    few = F.col("query_size") <= F.col("target_size")
    pick = lambda a, b, name: F.when(few, F.col(a)).otherwise(F.col(b)).alias(name)
    # Sizes rule out most pairs before the bit maps are fetched.
    alike = (pairs.join(side(sizes, "query"), "query").join(side(sizes, "target"), "target")
             .where((100 * F.col("query_most") >= PERCENT * F.col("target_least"))
                    & (100 * F.col("target_most") >= PERCENT * F.col("query_least")))
             .select(pick("query", "target", "query"), pick("query_root", "target_root", "query_root"),
                     pick("target", "query", "target"), pick("target_root", "query_root", "target_root"),
                     (F.col("query_most") + F.col("target_most")).alias("most"))
             .join(side(bits, "query"), "query").join(side(bits, "target"), "target")
             .select("query", "query_root", "target", "target_root", "most",
                     "query_union_bits", "query_core_bits", "target_union_bits", "target_core_bits"))
    return alike.mapInArrow(_may_link, "query long, query_root long, target long, target_root long")


def _linked_roots(docs: DataFrame, members: DataFrame, candidates: DataFrame) -> DataFrame:
    """(src, dst) roots with linking documents: those of the smaller group are held against the opened target."""
    wanted = (candidates.select("target", F.lit(0).alias("role"), F.col("target").alias("group"),
                                F.col("target_root").alias("root")).distinct()
              .unionByName(candidates.select("target", F.lit(1).alias("role"), F.col("query").alias("group"),
                                             F.col("query_root").alias("root"))))
    wanted = materialize(wanted.join(members.select("group", "doc_id"), "group")
                         .select("target", "role", "root", "doc_id"), "opened")
    texts = docs.join(_checked_broadcast(wanted), "doc_id").select("target", "role", "root", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sets, union, root, found = None, [], None, 0, set()
        for batch in batches:
            for part, data, offsets in slices(batch):
                before = len(found)
                out = []
                for target, role, own, shingles in zip(part.column("target").to_pylist(), part.column("role").to_pylist(),
                                                       part.column("root").to_pylist(), shingle_sets(data, offsets)):
                    if target != last:
                        last, sets, union, found = target, [], None, set()
                    if role == 0:
                        sets.append(shingles)
                        root = own
                        continue
                    if union is None:
                        union = distinct_sorted(np.concatenate(sets))
                    if own in found:
                        continue
                    at = np.searchsorted(union, shingles)
                    overlap = int((union[np.minimum(at, len(union) - 1)] == shingles).sum())
                    if 100 * overlap >= PERCENT * len(shingles) and any(links(s, shingles) for s in sets):
                        found.add(own)
                        out.append((own, root))
                if out:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], ["src", "dst"])

    return (texts.repartition("target").sortWithinPartitions("target", "role")
            .mapInArrow(compare, "src long, dst long").distinct())


def link_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id reachable over links from each document.

    Null texts count as empty; texts without words link with nothing and keep their own id.
    Rows without an id are left out. Equal texts always end in one component.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    grouped = materialize(_grouped(docs, *_frequencies(docs)), "grouped")
    members = (grouped.where(F.col("doc_id").isNotNull())
               .select("doc_id", F.col("size").alias("n_shingles"), "group", "root"))
    columns = grouped.where(F.col("doc_id").isNull())
    firsts = columns.select("group", F.col("group").alias("doc_id")).distinct()
    hub_pairs = materialize(_hub_pairs(columns), "hubs")
    near = materialize(_linked_roots(docs, firsts, hub_pairs), "links")
    joined = materialize(_components(near), "labels")
    families = materialize(_families(columns, hub_pairs), "families")
    relabelled = (columns.join(_checked_broadcast(joined), "root", "left")
                  .withColumn("root", F.coalesce("label", "root"))
                  .join(_checked_broadcast(families), "group", "left"))
    family_pairs = None
    if not families.isEmpty():
        sure, family_pairs = _family_links(docs, members, relabelled)
        near = near.unionByName(materialize(sure, "links"))
    candidates = materialize(_candidate_groups(relabelled, _group_pairs(relabelled, family_pairs)), "candidates")
    edges = near.unionByName(materialize(_linked_roots(docs, members, candidates), "links"))
    labels = _components(edges)
    roots = (members.groupBy("root").agg(F.min("doc_id").alias("least")).join(labels, "root", "left")
             .select("root", "least", F.coalesce("label", "root").alias("label")))
    named = roots.groupBy("label").agg(F.min("least").alias("component_id"))
    return (members.join(roots.join(named, "label").select("root", "component_id"), "root")
            .select("doc_id", "n_shingles", "component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """One row of each component, with all columns as they were: that of its smallest id.

    Rows without an id stay. Texts that share an id are judged each on its own, and of rows
    equal in id and text one counts; which text of a component stays is then open.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    several = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    rows = (docs.join(repeated, "doc_id", "left_anti").withColumn(key, F.col("doc_id").cast("long"))
            .unionByName(several.withColumn(key, F.xxhash64("doc_id", "text"))))
    extra = (link_components(rows.select(F.col(key).alias("doc_id"), "text"))
             .where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(key)))
    return rows.join(extra, key, "left_anti").select(docs.columns)
