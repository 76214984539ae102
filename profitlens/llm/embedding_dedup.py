"""Near-duplicate vectors by nearest-neighbour descent.

Every vector keeps a short list of its most similar vectors. The lists start from neighbours in a
few random orders, where similar vectors tend to stand together. Then each round joins the
neighbours of every vector with one another, since neighbours of a neighbour are often neighbours
too, and keeps what improves a list. The rounds work on vectors rounded to bytes; links are checked
in double precision.

A list is saturated when all its entries are near-duplicates: there may be more. Its vector is then
compared with everything it is connected to, in blocks, which enlarges the list as far as needed and
gives exact numbers of links. As such lists have no room for links to other groups, the vectors of
larger groups then search once more, with lists that admit only vectors of other groups, until no new
link joins two of them.

The number of orders follows from how often two vectors just within the threshold stand together in
one, which gets rarer as vectors get more. An audit measures what is found: some vectors get a made-up
partner barely above the threshold, which is searched for like any other vector and then forgotten. As
long as too many of them are missed, the search runs again from other orders and adds what it finds. So
recall is known even where hardly any vector has a link.

Vectors are only compared if their labels are equal. A vector that is null or zero, has a null or
non-finite component, or has no label links with nothing. Equal vectors are searched for as one.
Vectors of different lengths never link. Columns that aren't named are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.llm.components import connected_components

#: Vectors to either side that a vector is first compared with, in each order.
BESIDE = 3
#: Length of the neighbour lists, and members of a neighbourhood that are joined with one another.
NEIGHBOURS, MEMBERS = 8, 16
ROUNDS = 6
#: What rounding to bytes can take from a cosine.
ROUNDING = 0.03
BLOCK = 1024
#: Members of a group that share what they found in other groups.
SHARING = 32
#: About how many vectors get a made-up partner in each search.
PLANTED = 500
#: Bits of a vector's place in an order.
PLACE_BITS = 62


NODE = "node long, group string, weight long, unit binary, rounded binary, places array<long>"


def _rows(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    return pa.array([row.tobytes() for row in values], pa.binary())


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """The rows of a binary column as one array; all must have the same length."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _prepare(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """Usable vectors: ``unit`` length in doubles, the ``group`` of those they are compared with, and a
    ``digest`` that only equal vectors of one group share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lists, labels = batch.columns
            lengths = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            starts, flat = np.cumsum(lengths) - lengths, lists.flatten().to_numpy(zero_copy_only=False).astype(float)
            for size in np.unique(lengths[lengths > 0]):
                at = np.flatnonzero((lengths == size) & labels.is_valid().to_numpy(zero_copy_only=False))
                x = flat[starts[at][:, None] + np.arange(size)]
                largest = np.abs(x).max(axis=1, initial=0)
                good = np.isfinite(largest) & (largest > 0)
                at, x = at[good], x[good] / largest[good, None]
                x /= np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
                groups = [f"{size}:{name}" for name in labels.take(pa.array(at)).to_pylist()]
                unit = [row.tobytes() for row in x]
                digests = [hashlib.blake2b(g.encode() + u, digest_size=16).digest() for g, u in zip(groups, unit)]
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(at)), pa.array(groups, pa.string()), pa.array(digests, pa.binary()),
                     pa.array(unit, pa.binary())], ["key", "group", "digest", "unit"])

    return vectors.select(F.col(key).cast("long"), vector, label).where(F.col(key).isNotNull()).mapInArrow(
        run, "key long, group string, digest binary, unit binary")


def _orders(n: int, threshold: float, recall: float) -> int:
    """In how many random orders two vectors at ``threshold`` stand together at least once, with
    probability ``recall``, among ``n`` vectors."""
    apart = math.acos(min(max(threshold, -1.0), 1.0)) / math.pi
    together = (1 - apart) ** max(0.0, math.log2(max(n, 1) / BESIDE))
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(together, 1 - 1e-9))))


def _searchable(nodes: DataFrame, n: int, orders: int, threshold: float, seed: int) -> DataFrame:
    """``nodes`` with the vector ``rounded`` to bytes and its ``places`` in random orders, and a partner for
    about ``PLANTED`` of them.

    A place is made of the sides of random planes that the vector lies on. A real node gets twice its
    number, and its partner the odd number behind.
    """
    chosen = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(max(n, 1))) < PLANTED
    cosine = threshold + (1 - threshold) / 10

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(PLACE_BITS - 1, -1, -1)

        def described(node: np.ndarray, group: pa.Array, weight: pa.Array, x: np.ndarray) -> pa.RecordBatch:
            size = x.shape[1]
            if size not in planes:
                planes[size] = np.random.default_rng(seed).standard_normal((size, orders * PLACE_BITS))
            places = ((x @ planes[size] > 0).reshape(-1, PLACE_BITS) @ weights)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * orders, pa.int32()), pa.array(places))
            rounded = np.round(x * 127).astype(np.int8)
            return pa.RecordBatch.from_arrays([pa.array(node), group, weight, _rows(x), _rows(rounded), lists],
                                              ["node", "group", "weight", "unit", "rounded", "places"])

        for batch in batches:
            sizes = pc.binary_length(batch.column(3)).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                for low in range(0, part.num_rows, BLOCK):
                    node, group, weight, unit, partner = part.slice(low, BLOCK).columns
                    node, x = 2 * node.to_numpy(), _matrix(unit, np.float64)
                    yield described(node, group, weight, x)
                    at = np.flatnonzero(partner.to_numpy(zero_copy_only=False))
                    if size > 8 and len(at):
                        other = np.random.default_rng(abs(int(node[at[0]])) + seed).standard_normal((len(at), size // 8))
                        other -= np.einsum("ij,ij->i", other, x[at])[:, None] * x[at]
                        other /= np.sqrt(np.einsum("ij,ij->i", other, other))[:, None]
                        made_up = cosine * x[at] + math.sqrt(1 - cosine ** 2) * other
                        yield described(node[at] + 1, group.take(pa.array(at)), weight.take(pa.array(at)), made_up)

    return nodes.select("node", "group", "weight", "unit", chosen.alias("partner")).mapInArrow(run, NODE)


def _beside(component: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places up to ``BESIDE`` apart."""
    at = np.arange(len(component))
    for step in range(1, min(BESIDE + 1, len(at))):
        yield at[:-step], at[step:]


def _next_component(component: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every place with the nearest ones, before and after it, that another component has."""
    at = np.arange(len(component))
    starts = np.flatnonzero(np.diff(component, prepend=component[0] - 1))
    run = np.searchsorted(starts, at, "right") - 1
    later, earlier = run > 0, run < len(starts) - 1
    yield starts[run[later]] - 1, at[later]
    yield at[earlier], starts[run[earlier] + 1]


def _first_pairs(nodes: DataFrame, partners: Callable[[np.ndarray], Iterator[tuple]]) -> DataFrame:
    """Pairs ``a``, ``b`` of vectors near each other in one of the orders, with their cosine.
    ``partners`` tells from the components in an order which places to compare."""
    placed = (nodes.select("node", "group", "rounded", "component", F.posexplode("places").alias("order", "place"))
              .repartitionByRange("order", "group", "place", "node")
              .sortWithinPartitions("order", "group", "place", "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes_, order = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            component = batch.column(4).to_numpy()
            codes = batch.column(1).dictionary_encode().indices.to_numpy()
            values = batch.column(2).to_pylist()
            for low in range(0, batch.num_rows, 1 << 14):
                for code in np.unique(codes[low: low + (1 << 14)]):
                    at = low + np.flatnonzero(codes[low: low + (1 << 14)] == code)
                    x = np.array([np.frombuffer(values[i], np.int8) for i in at], np.float32) / 127
                    for i, j in partners(component[at]):
                        same = order[at[i]] == order[at[j]]
                        i, j = i[same], j[same]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(nodes_[at[i]]), pa.array(nodes_[at[j]]),
                             pa.array(np.einsum("ij,ij->i", x[i], x[j]))], ["a", "b", "cosine"])

    return placed.select("node", "group", "rounded", "order", "component").mapInArrow(
        run, "a long, b long, cosine float")


def _best(pairs: DataFrame, most: int) -> DataFrame:
    """For each ``a``, its ``most`` nearest in ``near``. Ties are broken at random, so that one of
    many equally near vectors isn't everybody's neighbour."""
    entry = F.struct("cosine", F.xxhash64("a", "b").alias("tie"), "b")
    return pairs.groupBy("a").agg(
        F.slice(F.sort_array(F.collect_set(entry), asc=False), 1, most).alias("near"))


def _flat(lists: DataFrame) -> DataFrame:
    return lists.select("a", F.explode("near").alias("n")).select("a", "n.b", "n.cosine")


def _turned(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")


def _neighbourhoods(lists: DataFrame) -> DataFrame:
    """The members ``a`` of the neighbourhood of every ``centre``."""
    pairs = _flat(lists)
    return _flat(_best(pairs.union(_turned(pairs)), MEMBERS)).select(F.col("a").alias("centre"),
                                                                     F.col("b").alias("a"))


def _better(around: DataFrame, lists: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different components that would improve the list of ``a``, among those that share a
    ``centre`` in ``around``."""
    worst = F.when(F.size("near") < NEIGHBOURS, -1.0).otherwise(F.element_at("near", -1)["cosine"])
    # A list of near-duplicates only is saturated; the comparison in blocks completes it.
    bars = lists.select("a", F.when(worst >= threshold + ROUNDING, 2.0).otherwise(worst).alias("bar"))
    known = nodes.select(F.col("node").alias("a"), "rounded", "component").join(bars, "a", "left")
    gathered = around.join(known, "a").groupBy("centre").agg(
        F.collect_list("a").alias("a"), F.collect_list("rounded").alias("x"),
        F.collect_list(F.coalesce("bar", F.lit(-1.0))).alias("bar"),
        F.collect_list("component").alias("component")).where(F.size("a") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for ids, values, bars_, components in zip(*(c.to_pylist() for c in batch.columns)):
                x = np.frombuffer(b"".join(values), np.int8).reshape(len(ids), -1).astype(np.float32) / 127
                cosine = x @ x.T
                components = np.array(components)
                cosine[components[:, None] == components] = -2
                i, j = np.nonzero(cosine > np.array(bars_)[:, None])
                ids = np.array(ids)
                found.append((ids[i], ids[j], cosine[i, j]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "cosine"])

    return gathered.select("a", "x", "bar", "component").mapInArrow(run, "a long, b long, cosine float")


def _descend(nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs of vectors that seem to be linked, ``a`` and ``b``."""
    nodes = nodes.withColumn("component", F.col("node"))
    return _improved(_first_pairs(nodes, _beside), nodes, threshold, lambda lists, _: _neighbourhoods(lists))


def _between(grouped: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Pairs of vectors that seem to link two components, ``a`` and ``b``.

    Only components with more vectors than a list has places can have lost such links.
    """
    sizes = grouped.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") > NEIGHBOURS)
    nodes = grouped.join(sizes, "component").checkpoint()

    def shared(lists: DataFrame, number: int) -> DataFrame:
        """Random parts of the components, each with all that its members have in their lists."""
        part = F.pmod(F.xxhash64("node", F.lit(seed), F.lit(number)), F.ceil(F.col("size") / SHARING))
        parts = nodes.select(F.xxhash64("component", part).alias("centre"), F.col("node").alias("a"))
        partners = _flat(lists).join(parts, "a").select("centre", F.col("b").alias("a")).distinct()
        return parts.union(partners)

    return _improved(_first_pairs(nodes, _next_component), nodes, threshold, shared)


def _improved(pairs: DataFrame, nodes: DataFrame, threshold: float,
              around: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Pairs that seem to be linked, from lists that begin with ``pairs`` and get better by joining
    the vectors that ``around`` brings together in each round."""
    near = F.col("cosine") >= threshold - ROUNDING
    pairs = pairs.checkpoint()
    lists = _best(pairs.union(_turned(pairs)), NEIGHBOURS).checkpoint()
    total = -math.inf
    for number in range(0 if lists.isEmpty() else ROUNDS):
        better = _better(around(lists, number), lists, nodes, threshold)
        lists = _best(_flat(lists).union(better), NEIGHBOURS).checkpoint()
        reached = _flat(lists).agg(F.sum("cosine")).first()[0] or 0.0
        if reached <= total + 0.01 * abs(total):
            break
        total = reached
    return pairs.where(near).union(_flat(lists).where(near)).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _checked(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose cosine reaches ``threshold`` in double precision."""
    units = nodes.select("node", "unit")
    both = (pairs.join(units.toDF("a", "x"), "a").join(units.toDF("b", "y"), "b")
            .select("a", "b", "x", "y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            keep = pa.array([bool(np.frombuffer(x) @ np.frombuffer(y) >= threshold) for x, y in units],
                            pa.bool_())
            yield pa.RecordBatch.from_arrays([c.filter(keep) for c in batch.columns[:2]], ["a", "b"])

    return both.mapInArrow(run, "a long, b long")


def _grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return nodes.join(connected_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))


def _joined(grouped: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """``grouped`` with the components joined between which a further search finds links."""
    nodes, seed = grouped.drop("component"), 0
    while True:
        found = _checked(_between(grouped, threshold, seed), nodes, threshold).checkpoint()
        if found.isEmpty():
            return grouped
        links, seed = links.union(found).checkpoint(), seed + 1
        grouped = _grouped(nodes, links).checkpoint()


def _audited_recall(searched: DataFrame, pairs: DataFrame, grouped: DataFrame) -> float:
    """The share of made-up partners that were found: linked to their vector or to one of its component.

    It is 1 if there are none, as for vectors of a single component, whose links need no search.
    """
    partners = searched.where(F.col("node") % 2 != 0).select(
        F.col("node").alias("partner"), (F.col("node") - 1).alias("origin"))
    both = pairs.union(pairs.select("b", "a")).toDF("partner", "other").where("partner % 2 != 0 and other % 2 = 0")
    component = grouped.select("node", "component")
    found = (both.join(partners, "partner").join(component.toDF("other", "c"), "other")
             .join(component.toDF("origin", "own"), "origin").where("c = own").select("partner").distinct())
    planted, reached = partners.count(), found.count()
    return reached / planted if planted else 1.0


def _link_counts(grouped: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``links``: how many vectors of its component each vector is linked to.

    Components are compared in pairs of blocks, so none has to fit into a task.
    """
    sizes = grouped.groupBy("component").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = grouped.join(sizes, "component").select(
        "component", "node", "weight", "unit", blocks.alias("blocks"),
        F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"))
    paired = members.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    # Small components share a task; each pair of blocks of a large one has its own.
    pair = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    bucket = F.when(F.col("blocks") > 1, pair)
    paired = paired.withColumn("bucket", F.coalesce(bucket, F.pmod("component", F.lit(64)))).select(
        "bucket", "component", "node", "weight", "unit", "own", "other")

    def count(part: pa.Table) -> pa.Table:
        component, node, weight = (part[c].to_numpy() for c in ("component", "node", "weight"))
        own, other = part["own"].to_numpy(), part["other"].to_numpy()
        x = part["unit"].to_pylist()
        links = np.zeros(len(node), np.int64)
        order = np.argsort(component, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(component[order])) + 1):
            values = np.array([np.frombuffer(x[i], np.float64) for i in at])
            for low in range(0, len(at), BLOCK):
                rows = at[low: low + BLOCK]
                near = values[low: low + BLOCK] @ values.T >= threshold
                near &= own[at][None, :] == other[rows][:, None]
                near &= node[at][None, :] != node[rows][:, None]
                links[rows] = near @ weight[at]
        return pa.table({"node": node, "links": links})

    return paired.groupBy("bucket").applyInArrow(count, "node long, links long").groupBy("node").agg(
        F.sum("links").alias("links"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float, key: str = "vec_id",
                           vector: str = "embedding", label: str = "label", recall: float = 0.95) -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` of every vector, one row for each different key.

    ``n_links`` counts the other vectors with a cosine of ``threshold`` or more; ``component_id``
    is the smallest key reachable over such links. The search runs until ``recall`` of the links barely
    above the threshold are found; closer vectors are found more surely. Keys must be integers below
    2**62. Exact repeats of a row count once; of different vectors with the same key, any one counts.
    Rows without a key are left out.
    """
    usable = _prepare(vectors, key, vector, label).groupBy("key").agg(
        F.min(F.struct("digest", "group", "unit")).alias("v")).select("key", "v.*").checkpoint()
    nodes = usable.groupBy("digest").agg(
        F.min("key").alias("node"), F.count("*").alias("weight"), F.first("group").alias("group"),
        F.first("unit").alias("unit")).checkpoint()
    n, links, missed = nodes.count(), None, 1.0
    doubled = nodes.withColumn("node", 2 * F.col("node"))
    for seed in count():
        searched = _searchable(nodes, n, _orders(n, threshold, recall), threshold, seed).checkpoint()
        pairs = _checked(_descend(searched, threshold), searched, threshold).checkpoint()
        found = pairs.where("a % 2 = 0 and b % 2 = 0")
        links = found if links is None else links.union(found).distinct().checkpoint()
        grouped = _grouped(doubled, links).checkpoint()
        # Each search begins from other orders, so what one misses another may find.
        missed *= 1 - _audited_recall(searched, pairs, grouped)
        if missed <= 1 - recall:
            break
    real = searched.where("node % 2 = 0").drop("group", "weight", "unit")
    grouped = _joined(grouped.join(real, "node"), links, threshold)
    counted = grouped.join(_link_counts(grouped, threshold), "node", "left").select(
        "digest", F.expr("component div 2").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"))
    found = usable.select("key", "digest").join(counted, "digest").select(
        F.col("key").alias("found_key"), "links", "component")
    keys = vectors.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.join(found, F.col(key) == F.col("found_key"), "left").select(
        key, F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", F.col(key).cast("long")).alias("component_id"))
