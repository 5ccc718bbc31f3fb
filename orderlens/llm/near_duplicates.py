"""Documents whose sets of word shingles have a high Jaccard similarity.

The join works on count vectors.  Shingles are hashed into groups, and a
document is the point of its group counts.  Two documents share at most
the sum of the smaller counts, so most pairs are refuted without comparing
shingles; the points lie in an R-tree, so most refutations cover whole boxes of points.
Surviving pairs are verified on the shingle sets themselves.

To spread the join over a cluster, only documents that could be linked meet.
Linked documents differ in few shingles.  Hashing shingles into more groups
than that leaves at least one group the same in both, so a document is sent
to one bucket for the content of each of its groups.  This loses no link, and
unrelated documents hardly ever agree on a whole group.

Documents that meet form families.  A large family is split into blocks.  Each block is compared
with itself and the family's hub, which joins most copies into one component; only
documents outside the family's main component then meet the other blocks.  Every comparison
starts with the points, and shingle sets are sent only for documents with a possible partner.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import word_arrays as wa
from orderlens.llm.batches import limit_batches
from orderlens.llm.components import connected_components
from orderlens.session import materialize

BLOCK = 256
"""Documents of a large family are compared in pairs of blocks of about this many, each pair a task's work."""

BROADCAST_ROWS = 500_000
"""Tables of a few ids a row are broadcast up to this many rows (some tens of MB); longer ones are joined by a shuffle."""

_CLASS_RATIO = 1.6
_COUNT_GROUPS = 64
_POINT_BITS = 4, 10
_LEAF = 32


def near_duplicate_components(
    documents: DataFrame, words: int = 5, similarity: Fraction | str = "0.8", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents that are linked by similarity, directly or through others.

    A document's set holds its distinct runs of ``words`` words (words are
    separated by ASCII white space, A-Z count as a-z; a shorter text is one
    run).  Documents are linked if the Jaccard similarity of their sets
    is at least ``similarity``.  Returns one row per row of ``documents``: the id,
    ``n_shingles`` (set size) and ``component_id``, the smallest id reachable by links.

    NULL and blank texts have no shingles and are linked with nothing.  Rows
    without an id take part but never name a component unless no member
    has an id (then it is NULL).  Repeated ids are separate rows.
    """
    limit = Fraction(similarity)
    if not 0 < limit <= 1:
        raise ValueError("similarity must be over 0 and at most 1")
    limit_batches()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sets = materialize(texts.mapInArrow(_signer(words), f"id {id_type}, n bigint, node bigint, point binary"))

    # Each bucket's documents are tied to its smallest one; a family is all documents tied to one hub.
    # Buckets take about as much room as the texts, so they go from a second pass straight into the shuffle.
    ties = (
        texts.select("text")
        .mapInArrow(_bucketer(words, limit), "bucket bigint, node bigint")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
        .mapInArrow(_ties, "hub bigint, node bigint")
    )
    ties = _widest_families(materialize(ties.distinct()))
    links = materialize(_links(texts, sets, _in_own_block(ties), words, limit))
    component = connected_components(links, "a", "b")
    apart = materialize(_across_blocks(ties, component))
    if not apart.isEmpty():
        more = materialize(_links(texts, sets, apart, words, limit))
        if not more.isEmpty():
            component = connected_components(more.unionByName(component.toDF("a", "b")), "a", "b")
    of_node = sets.groupBy("node").agg(F.min("id").alias("lowest")).join(component, "node", "left")
    of_node = of_node.select("node", "lowest", F.coalesce("component", "node").alias("component"))
    named = of_node.groupBy("component").agg(F.min("lowest").alias("component_id"))
    of_node = of_node.join(named, "component").select("node", "component_id")
    empty = F.col("n") == 0
    return (
        sets.join(of_node, "node", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(empty, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
    )


def _widest_families(ties: DataFrame) -> DataFrame:
    """Leave out each family whose documents all belong to another family of its hub, where they are compared anyway.

    Copies of one text mostly form one family and some smaller ones inside it, for the places where the hub was changed.
    """
    wider = ties.where("hub != node").select(F.col("node").alias("hub"), F.col("hub").alias("wider"))
    sizes = ties.groupBy("hub").agg(F.count(F.lit(1)).alias("size"))
    shared = ties.join(wider, "hub").join(ties.select(F.col("hub").alias("wider"), "node"), ["wider", "node"], "left_semi")
    inside = shared.groupBy("hub", "wider").agg(F.count(F.lit(1)).alias("shared")).join(sizes, "hub").where("shared = size")
    return materialize(ties.join(inside.select("hub").distinct(), "hub", "left_anti"))


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks).cast("int")


def _in_own_block(ties: DataFrame) -> DataFrame:
    """Places where each document is compared with its own block of a family and with the family's hub."""
    families = ties.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.when(F.col("hub") == F.col("node"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(_block(F.col("blocks"))))
    places = ties.join(families, "hub").select("hub", F.explode(own).alias("low"), "node")
    return places.select("hub", "low", F.col("low").alias("high"), F.col("low").alias("block"), "node", F.col("node").alias("component"))


def _across_blocks(ties: DataFrame, component: DataFrame) -> DataFrame:
    """Places where documents of large families meet those of other components.

    The members of a family's main component are linked already and don't meet again.  So a family of copies
    costs as many places as it has members, for each block of documents outside the main component.
    """
    large = ties.groupBy("hub").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK).select("hub")
    members = ties.join(large, "hub").join(component, "node", "left").select("hub", "node", F.coalesce("component", "node").alias("component"))
    parts = members.groupBy("hub", "component").agg(F.count(F.lit(1)).alias("size"))
    split = parts.groupBy("hub").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.max("size").alias("linked"), F.sum("size").alias("all"))
    split = split.where("linked < all").select(
        "hub", "main", F.ceil((F.col("all") - F.col("linked")) / BLOCK).cast("int").alias("others"), F.ceil(F.col("linked") / BLOCK).cast("int").alias("blocks")
    )
    # Documents outside the main component lie in the first blocks; every pair of blocks has one of these.
    linked = F.col("component") == F.col("main")
    block = F.when(linked, F.col("others") + _block(F.col("blocks"))).otherwise(_block(F.col("others")))
    partners = F.col("others") + F.when(linked, 0).otherwise(F.col("blocks"))
    places = members.join(split, "hub").select("hub", "node", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), partners - 1)).alias("other"))
    return places.select("hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "component")


def _links(texts: DataFrame, sets: DataFrame, places: DataFrame, words: int, limit: Fraction) -> DataFrame:
    """Links that connect the similar documents of each place (``hub``, ``low``, ``high``), as pairs of nodes."""
    points = sets.join(places.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("n").alias("n"), F.first("point").alias("point"))
    possible = places.join(points, "node").groupBy("hub", "low", "high")
    possible = materialize(possible.applyInArrow(_refuter(limit), "hub bigint, low int, high int, block int, node bigint, component bigint"))
    shingles = _shingles(texts, sets, possible.select("node").distinct(), words)
    return shingles.join(possible, "node").groupBy("hub", "low", "high").applyInArrow(_linker(limit), "a bigint, b bigint")


def _shingles(texts: DataFrame, sets: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The shingle sets of some documents.

    Shingle sets are about as large as the texts, so they are not kept from the first pass but
    made again for the few documents with a possible partner.
    """
    one_text = sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("id").alias("id"), F.count_if(F.col("id").isNull()).alias("unnamed"))
    ids = one_text.select("id").unionByName(one_text.where("unnamed > 0").select(F.lit(None).alias("id"))).distinct()
    ids = _small(ids)
    again = texts.join(ids, texts["id"].eqNullSafe(ids["id"]), "left_semi").select("text")
    return again.mapInArrow(_shingler(words), "node bigint, shingles binary")


def _batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, wa.Words, np.ndarray]]:
    """Slices of the batches with each text's distinct shingles and the name of each set."""
    for batch in batches:
        data, offsets = wa.text_buffers(batch["text"])
        for i, j in wa.slices(offsets):
            part = offsets[i : j + 1]
            found = wa.find_words(data[part[0] : part[-1]], part - part[0], wa.SPACE_SEPARATED)
            sets = wa.distinct(wa.shingles(found, words))
            yield batch.slice(i, j - i), sets, _sums(wa.mix(sets.hashes), sets.bounds)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each range of ``values`` (modulo 2**64)."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return wa.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def size_class(sizes: np.ndarray) -> np.ndarray:
    """Classes of set sizes, each reaching to 1.6 times the size where it starts."""
    return np.floor(np.log(np.maximum(sizes, 1)) / np.log(_CLASS_RATIO) + 1e-9).astype(np.int64)


def most_differing(sizes: np.ndarray, partners: np.ndarray, limit: Fraction) -> np.ndarray:
    """How many shingles can be in only one of two linked sets, given their largest possible sizes."""
    return np.floor(float((1 - limit) / (1 + limit)) * (sizes + partners) + 1e-9).astype(np.int64)


def bucket_keys(sets: wa.Words, limit: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each set, as (set, bucket) arrays.

    A pair of linked sets meets in the class of the larger one, so a set that
    may have a partner in a higher class is also sent there.  Sets
    that can differ in nothing need no bucket: equal sets share their name.
    """
    sizes = np.diff(sets.bounds)
    own = size_class(sizes)
    largest_partner = np.floor(sizes / float(limit) + 1e-9).astype(np.int64)
    highest = size_class(largest_partner)
    members, buckets = [], []
    for step in range(int((highest - own).max(initial=0)) + 1):
        classes = own + step
        top = np.ceil(_CLASS_RATIO ** (classes + 1)).astype(np.int64)
        # Some groups stay empty by chance and prove nothing; a few more make up for them.
        groups = most_differing(top, top, limit)
        groups = np.where(groups > 0, np.ceil(1.05 * groups).astype(np.int64) + 2, 0)
        groups = np.where((classes <= highest) & (sizes > 0), groups, 0)
        text = np.repeat(np.arange(len(sizes)), np.where(groups > 0, sizes, 0))
        if not len(text):
            continue
        hashes = sets.hashes[np.repeat(groups > 0, sizes)]
        # Hashes ascend within a set, and so do their groups.
        group = ((hashes >> np.uint64(32)) * groups[text].astype(np.uint64)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (text[1:] != text[:-1])]))
        content = np.add.reduceat(wa.mix(hashes ^ np.uint64(0x5BD1E995)), first)
        place = classes[text[first]].astype(np.uint64) << np.uint64(32) | group[first]
        members.append(text[first])
        buckets.append(wa.mix(content ^ wa.mix(place)))
        # One of two linked sets with more filled groups than differences proves that they meet.
        # Sets without that proof also meet those that lack the same group.
        filled = np.bincount(text[first], minlength=len(sizes))
        differing = most_differing(sizes, np.minimum(largest_partner, top), limit)
        for t in np.flatnonzero((groups > 0) & (filled <= differing)):
            i, j = np.searchsorted(text[first], [t, t + 1])
            lacking = np.setdiff1d(np.arange(groups[t]), group[first[i:j]].astype(np.int64))
            members.append(np.full(len(lacking), t))
            buckets.append(wa.mix(wa.mix(classes[t].astype(np.uint64) << np.uint64(32) | lacking.astype(np.uint64)) + np.uint64(1)))
    if not members:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(members), np.concatenate(buckets)


def _signer(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets, names in _batches(batches, words):
            columns = [rows["id"], pa.array(np.diff(sets.bounds)), pa.array(names.view(np.int64)), _points(sets)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "node", "point"])

    return sign


def _points(sets: wa.Words) -> pa.Array:
    """How many shingles of each set fall into each group of hashes, a byte for each; 255 stands for that many or more.

    Sets have a group for two to four shingles, within bounds.  The number is a power of two, so points are comparable
    after adding up neighbouring groups of the longer one.
    """
    sizes = np.diff(sets.bounds)
    bits = np.clip(np.ceil(np.log2(np.maximum(sizes, 1) / 4)), *_POINT_BITS).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(1 << bits)])
    group = sets.hashes >> np.repeat(64 - bits, sizes).astype(np.uint64)
    counts = np.bincount(np.repeat(ends[:-1], sizes) + group.astype(np.int64), minlength=ends[-1])
    counts = np.minimum(counts, 255).astype(np.uint8)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(counts)])


def _bucketer(words: int, limit: Fraction):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)  # sets of this partition that have been sent to their buckets
        for _, sets, names in _batches(batches, words):
            _, first = np.unique(names, return_index=True)
            fresh = np.zeros(len(names), dtype=bool)
            fresh[first] = True
            fresh &= ~np.isin(names, seen)
            seen = np.union1d(seen, names)
            member, bucket = bucket_keys(sets, limit)
            keep = fresh[member]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[keep].view(np.int64)), pa.array(names[member[keep]].view(np.int64))], ["bucket", "node"])

    return send


def _shingler(words: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets, names in _batches(batches, words):
            held = [sets.hashes[i:j].tobytes() for i, j in zip(sets.bounds[:-1], sets.bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(held, pa.binary())], ["node", "shingles"])

    return shingle


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the documents of each bucket to the first; rows come sorted by bucket and node.

    Only the last row's bucket is remembered from one batch to the next, whatever the size of a bucket.
    """
    last_bucket = last_node = hub = None
    for batch in batches:
        bucket, node = batch["bucket"].to_numpy(), batch["node"].to_numpy()
        if not len(bucket):
            continue
        starts = np.concatenate([[bucket[0] != last_bucket], bucket[1:] != bucket[:-1]])
        first = np.maximum.accumulate(np.where(starts, np.arange(len(bucket)), -1))
        hubs = np.where(first >= 0, node[first], node[0] if hub is None else hub)
        before = np.concatenate([[node[0] if last_node is None else last_node], node[:-1]])
        tied = ~starts & (node != before)
        last_bucket, last_node, hub = bucket[-1], node[-1], hubs[-1]
        tied &= hubs != node
        roots = np.unique(hubs[tied])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([hubs[tied], roots])), pa.array(np.concatenate([node[tied], roots]))], ["hub", "node"])


def _refuter(limit: Fraction):
    """Keeps the documents of a place that may be similar to one of another component, by their points."""

    def refute(table: pa.Table) -> pa.Table:
        points = [np.frombuffer(x, np.uint8) for x in table["point"].to_pylist()]
        shortest = min(map(len, points))
        counts = np.stack([np.where(p == 255, 1 << 20, p.astype(np.int32)).reshape(shortest, -1).sum(axis=1) for p in points]).astype(np.int32)
        keep = possible_partners(counts, table["n"].to_numpy(), limit, _sides(table), table["component"].to_numpy())
        return table.select(["hub", "low", "high", "block", "node", "component"]).filter(pa.array(keep))

    return refute


def _sides(table: pa.Table) -> np.ndarray:
    """0 and 1 for the two blocks of a place; all 0 where a block is compared with itself."""
    high = table["high"].to_numpy()
    return ((table["block"].to_numpy() == high) & (table["low"].to_numpy() != high)).astype(int)


def _linker(limit: Fraction):
    def link(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        pairs = similar_pairs(sets, limit, _sides(table), table["component"].to_numpy())
        return pa.table({"a": pa.array([nodes[a] for a, _ in pairs], pa.int64()), "b": pa.array([nodes[b] for _, b in pairs], pa.int64())})

    return link


class _Node:
    """A box of the R-tree: the range of each coordinate over its points, and the smallest set size."""

    def __init__(self, members: np.ndarray, counts: np.ndarray, sizes: np.ndarray):
        self.members, self.high, self.least = members, counts[members].max(axis=0), sizes[members].min()
        self.parts: list[_Node] = []
        if len(members) > _LEAF:
            points = np.column_stack([counts[members], sizes[members]])
            axis = np.argmax(points.max(axis=0) - points.min(axis=0))
            order = members[np.argsort(points[:, axis], kind="stable")]
            self.parts = [_Node(half, counts, sizes) for half in np.array_split(order, 2)]


def _enough(overlap, total, limit: Fraction):
    """Whether an overlap reaches the limit for two sets of ``total`` members in all."""
    share = limit / (1 + limit)
    return overlap * share.denominator >= share.numerator * total


def _search(counts: np.ndarray, sizes: np.ndarray, limit: Fraction, visit: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> None:
    """Walk the R-tree of the points and visit pairs of leaves that may hold similar sets, with a matrix of the possible pairs."""

    def meet(x: _Node, y: _Node) -> None:
        if not _enough(np.minimum(x.high, y.high).sum(), x.least + y.least, limit):
            return
        if not x.parts and not y.parts:
            a, b = x.members, y.members
            bound = np.minimum(counts[a][:, None], counts[b][None]).sum(axis=2)
            visit(a, b, _enough(bound, sizes[a][:, None] + sizes[b][None], limit))
        elif x is y:
            for i, part in enumerate(x.parts):
                for other in x.parts[i:]:
                    meet(part, other)
        elif x.parts and (not y.parts or len(x.members) >= len(y.members)):
            for part in x.parts:
                meet(part, y)
        else:
            for part in y.parts:
                meet(x, part)

    if sizes.any():
        root = _Node(np.flatnonzero(sizes > 0), counts, sizes)
        meet(root, root)


def possible_partners(counts: np.ndarray, sizes: np.ndarray, limit: Fraction, side: np.ndarray, component: np.ndarray) -> np.ndarray:
    """Which sets may be similar to one of another component (and side, if there are two), judged by their points alone."""
    found = np.zeros(len(sizes), dtype=bool)
    apart = len(np.unique(side)) > 1

    def visit(a: np.ndarray, b: np.ndarray, possible: np.ndarray) -> None:
        possible &= component[a][:, None] != component[b][None]
        if apart:
            possible &= side[a][:, None] != side[b][None]
        found[a] |= possible.any(axis=1)
        found[b] |= possible.any(axis=0)

    _search(counts, sizes, limit, visit)
    return found


def similar_pairs(sets: list[np.ndarray], limit: Fraction, side: np.ndarray | None = None, component: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets, as index pairs: a forest, so fewer links than sets.

    ``sets`` are ascending arrays of distinct hashes.  With two ``side`` values, only
    sets of different sides are compared.  Sets of one ``component`` are linked already.
    """
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    hashes = np.concatenate(sets)
    counts = np.bincount(owner * _COUNT_GROUPS + (hashes >> np.uint64(58)).astype(np.int64), minlength=len(sets) * _COUNT_GROUPS)
    counts = counts.reshape(len(sets), _COUNT_GROUPS).astype(np.int32)
    side = np.zeros(len(sets), int) if side is None else side
    apart = len(np.unique(side)) > 1
    group = np.arange(len(sets)) if component is None else np.unique(component, return_inverse=True)[1]
    links: list[tuple[int, int]] = []

    def verify(a: np.ndarray, b: np.ndarray, possible: np.ndarray) -> None:
        possible &= group[a][:, None] != group[b][None]
        if apart:
            possible &= side[a][:, None] != side[b][None]
        for i in np.flatnonzero(possible.any(axis=1)):
            others = b[possible[i]]
            others = others[group[others] != group[a[i]]]
            if not len(others):
                continue
            joined = np.concatenate([sets[o] for o in others])
            at = np.searchsorted(sets[a[i]], joined)
            at[at == sizes[a[i]]] = 0
            ends = np.cumsum(sizes[others])
            same = np.concatenate([[0], np.cumsum(sets[a[i]][at] == joined)])
            overlap = same[ends] - same[ends - sizes[others]]
            for o in others[_enough(overlap, sizes[a[i]] + sizes[others], limit)]:
                if group[o] != group[a[i]]:
                    links.append((int(a[i]), int(o)))
                    group[group == group[o]] = group[a[i]]

    _search(counts, sizes, limit, verify)
    return links


def keep_one_of_each(documents: DataFrame, words: int = 5, similarity: Fraction | str = "0.8", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Documents without shingles (NULL and blank texts) and rows without an id stay.  Rows that share an id stay or go together.
    """
    groups = near_duplicate_components(documents, words, similarity, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return documents.join(_small(dropped), id_col, "left_anti").select(*documents.columns)


def _small(rows: DataFrame) -> DataFrame:
    """Rows to be broadcast if there are few enough."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
