"""Near-duplicate documents by MinHash with tensored banding.

Banding needs many hash tables to find nearly all similar pairs, and each table key needs its own
minima. Here a document has only 2 x HALVES short keys of two minima each, in two collections;
every pair of one key from either collection is a table key. So 40 minima serve 100 tables that
would otherwise need 400. Two documents with a similarity of 0.75 miss all tables with a
probability of 0.0005.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwatch.llm.components import connected
from stockwatch.llm.words import Splitter, mix, pieces, random_odd, shingle_sets
from stockwatch.sources.store import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMILARITY_PERCENT = 75
HALVES = 10
_MINIMA = 4 * HALVES
# Three bits of every minimum tell from two numbers whether documents resemble each other; 16 bits of a hash of
# every half tell from five numbers which tables they share.
_MINIMUM_BITS = ["low_bits", "high_bits"]
_HALF_BITS = [f"halves_{i}" for i in range(2 * HALVES // 4)]
_SKETCH = _MINIMUM_BITS + _HALF_BITS
# By these bits, two documents with a similarity of 0.75 agree in 31 of 40 minima, and in fewer than 20
# only once in 46,000 pairs.
_LEAST_AGREEING = 20
#: A bucket is compared in full if at most so many of its nodes are outside its largest component. In others, each
#: of these meets about so many nodes at first, and WIDER times as many in each further turn.
FEW_STRAYS, WIDER = 8, 16
# From so many agreeing minima on, a match is as good as sure to be confirmed.
_SURE = 33


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to the size, a 128-bit digest, the short keys and a sketch of each shingle set.

    The sketch has some bits of every minimum and short key.
    """
    splitter, multipliers, block = Splitter(), random_odd(_MINIMA, 11), 1 << 12
    places = np.uint64(3) * np.arange(_MINIMA // 2, dtype=np.uint64)
    for batch in batches:
        size, digests, halves, sketches = [], [], [], []
        for _, _, data, bounds in pieces(batch.column(1)):
            for shingles in shingle_sets(splitter.split(data, bounds)):
                minima = np.full(_MINIMA, (1 << 64) - 1, np.uint64)
                for at in range(0, len(shingles), block):
                    hashed = shingles[at:at + block, None] * multipliers
                    np.minimum(minima, hashed.min(axis=0), out=minima)
                size.append(len(shingles))
                digests.append((mix(shingles).sum(), mix(~shingles).sum()))
                minima >>= np.uint64(32)
                halves.append(minima[::2] << np.uint64(32) | minima[1::2])
                sketches.append(np.concatenate([((minima & np.uint64(7)).reshape(2, -1) << places).sum(axis=1),
                                                mix(halves[-1]).astype("<u2").view("<u8")]))
        keys = np.array(halves, np.uint64).reshape(len(size), 2 * HALVES).view(np.int64)
        digests = np.array(digests, np.uint64).reshape(len(size), 2).view(np.int64)
        sketches = np.array(sketches, np.uint64).reshape(len(size), len(_SKETCH)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
             pa.ListArray.from_arrays(np.arange(len(size) + 1, dtype=np.int32) * 2 * HALVES, pa.array(keys.ravel())),
             *(pa.array(column) for column in sketches.T)],
            ["doc_id", "n_shingles", "set_a", "set_b", "halves", *_SKETCH])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) to (node, shingles)."""
    splitter = Splitter()
    for batch in batches:
        for start, end, data, bounds in pieces(batch.column(1)):
            sets = list(shingle_sets(splitter.split(data, bounds)))
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))],
                ["node", "shingles"])


def _table_keys(nodes: DataFrame) -> DataFrame:
    """(key, node, table) for every table key that two nodes or more have, table being its number.

    A table key can only be shared where both of its halves are, so halves of one node alone go
    before they are combined. In most corpora that leaves few documents with any key at all. Near copies
    share dozens of keys; of those with the same nodes, only that of the first table is kept.
    """
    halves = nodes.select("node", F.posexplode("halves").alias("place", "half"))
    shared = halves.groupBy("place", "half").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    live = (halves.join(shared, ["place", "half"]).groupBy("node")
            .agg(F.collect_list(F.struct("place", "half")).alias("live")))
    side = lambda upper: F.filter("live", lambda x: (x["place"] >= HALVES) if upper else (x["place"] < HALVES))
    keys = (live.select("node", F.explode(side(False)).alias("u"), side(True).alias("others"))
            .select("node", "u", F.explode("others").alias("v"))
            .select(F.xxhash64("u", "v").alias("key"), "node", (F.col("u.place") * HALVES + F.col("v.place") - HALVES).alias("table")))
    same_nodes = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"nodes_{i}") for i in range(2)]
    common = (keys.groupBy("key", "table").agg(F.count("*").alias("n"), *same_nodes).where("n > 1")
              .groupBy("n", "nodes_0", "nodes_1").agg(F.min(F.struct("table", "key")).alias("first")).select("first.key"))
    return keys.join(common, "key")


def _agreeing(other: str) -> Column:
    """How many minima of a node seem to agree with those of another one, by their sketches."""
    ones = F.lit(sum(1 << 3 * i for i in range(_MINIMA // 2)))
    count = F.lit(_MINIMA)
    for bits in _MINIMUM_BITS:
        differing = F.col(bits).bitwiseXOR(F.col(f"{other}.{bits}"))
        differing = differing.bitwiseOR(F.shiftright(differing, 1)).bitwiseOR(F.shiftright(differing, 2))
        count -= F.bit_count(differing.bitwiseAND(ones))
    return count


def _first_meeting(other: str) -> Column:
    """Whether no table before this one holds both nodes, so that they meet only once.

    Halves count as equal if their 16 bits in the sketches are. For one pair in some 40,000 that is wrong, and it never meets.
    """
    table = F.col("table")
    met_before = F.lit(False)
    for i, bits in enumerate(_HALF_BITS):
        differing = F.col(bits).bitwiseXOR(F.col(f"{other}.{bits}"))
        for k in range(4):
            place = 4 * i + k
            later = table >= (place + 1) * HALVES if place < HALVES else table % HALVES > place - HALVES
            met_before |= later & (differing.bitwiseAND(F.lit(0xFFFF << 16 * k if k < 3 else -1 << 48)) == 0)
    return ~met_before


def _placed(members: DataFrame, roots: DataFrame) -> DataFrame:
    """`members` with the component `root` of each node."""
    return members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _divided(placed: DataFrame) -> DataFrame:
    """The buckets with nodes of several components: key, its largest component `main`, and how many are outside it."""
    largest = F.max(F.struct("n", (-F.col("root")).alias("low"), "root"))
    return (placed.groupBy("key", "root").agg(F.count("*").alias("n"))
            .groupBy("key").agg(F.sum("n").alias("n"), largest.alias("largest"))
            .select("key", F.col("largest.root").alias("main"), (F.col("n") - F.col("largest.n")).alias("strays")).where("strays > 0"))


def _met(placed: DataFrame, divided: DataFrame, breadth: int, also: Column | None = None) -> DataFrame:
    """Pairs (a, b) of nodes that share a bucket, are in different components and resemble each other.

    Nodes that share several buckets meet in the first one only.

    One of two such nodes is always outside the bucket's largest component, so only these strays look for
    others. They meet all nodes of the bucket if there are at most `breadth` strays, else about as many drawn
    ones as keep the work at `breadth` comparisons for each of the bucket's rows, and those for which `also`
    holds. Each pair comes with `node`, the one that met another, the other's component `other`, and `agreeing`.
    """
    sketch = ["node", "n_shingles", *_SKETCH, "root"]
    rows = placed.join(divided, "key")
    drawn = F.pmod(F.xxhash64("node", F.lit(breadth)), F.col("strays")) < breadth
    pivots = rows.where(drawn if also is None else (F.col("strays") <= breadth) | also).select("key", F.struct(*sketch).alias("pivot"))
    smaller, larger = (f("n_shingles", "pivot.n_shingles") for f in (F.least, F.greatest))
    return (rows.where("root != main").join(pivots, "key")
            .where((F.col("root") != F.col("pivot.root")) & (100 * smaller >= SIMILARITY_PERCENT * larger)
                   & (_agreeing("pivot") >= _LEAST_AGREEING) & _first_meeting("pivot"))
            .select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b"), "node",
                    F.col("pivot.root").alias("other"), _agreeing("pivot").alias("agreeing")).distinct())


def _ranked(met: DataFrame, *by: str) -> DataFrame:
    """(a, b, rank): how well each pair agrees among those of its node, or of its node and component; of sure
    ones, that with the lowest node is first, so that most of a group links to the same one."""
    order = Window.partitionBy(*by).orderBy(F.least("agreeing", F.lit(_SURE)).desc(), "a", "b")
    return met.withColumn("rank", F.row_number().over(order)).groupBy("a", "b").agg(F.min("rank").alias("rank"))


def _verified(likely: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    united = F.size("set_a") + F.size("set_b") - shared
    return (likely.join(side("a"), "a").join(side("b"), "b")
            .where(100 * shared >= SIMILARITY_PERCENT * united).select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents (doc_id, text) linked by a Jaccard similarity of at least 0.75.

    Returns doc_id, n_shingles (distinct five-word shingles), component_id (the lowest doc_id that
    links lead to, the document's own included) and kept (true for that document alone).

    Documents with equal sets become one node first, so copies cost no pairs. Nodes that share a table key
    are candidates. Listing all pairs of a large bucket would take the square of its size, but pairs within
    a component need no check. So nodes first meet the bucket's lowest node, which joins most of a group,
    then more and more nodes of other components, until every candidate pair is either within a component
    or was checked on the full sets. Only nodes that stay apart from their bucket's largest component are
    compared with all of it.

    Null and blank texts have no shingles and stay alone. Repeated rows give one row. Rows without a
    doc_id are linked with nothing: component_id is null and kept is true. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long, halves array<long>, "
                              + ", ".join(f"{name} long" for name in _SKETCH)).checkpoint()
    identity = ["n_shingles", "set_a", "set_b"]
    nodes = (signed.where("doc_id is not null and n_shingles > 0").groupBy(*identity, *_SKETCH)
             .agg(F.min("doc_id").alias("node"), F.first("halves").alias("halves")).checkpoint())
    members = _table_keys(nodes).join(nodes.select("node", "n_shingles", *_SKETCH), "node").checkpoint()

    # Small buckets are compared in full at once, so their nodes go on only if they resemble another one.
    alone = members.withColumn("root", F.col("node"))
    divided = _divided(alone).checkpoint()
    met = _met(alone, divided, FEW_STRAYS, F.col("node") == F.col("main")).checkpoint()
    wanted = (met.select(F.explode(F.array("a", "b")).alias("node"))
              .union(members.join(divided.where(F.col("strays") > FEW_STRAYS), "key").select("node")).distinct().checkpoint())
    members = members.join(wanted, "node").checkpoint()
    sets = docs.withColumnRenamed("doc_id", "node").join(wanted, "node").mapInArrow(
        _sets, "node long, shingles array<long>").checkpoint()
    tried = _ranked(met, "node").where("rank = 1").select("a", "b").checkpoint()
    links = _verified(tried, sets).checkpoint()
    roots, breadth, depth, complete = connected(links), FEW_STRAYS, 1, False
    while not complete:
        placed = _placed(members, roots)
        divided = _divided(placed).checkpoint()
        most = divided.agg(F.max("strays")).first()[0] or 0
        ranked = _ranked(_met(placed, divided, breadth).join(tried, ["a", "b"], "left_anti"), "node", "other").checkpoint()
        likely = ranked.where(F.col("rank") <= depth).select("a", "b")
        found = _verified(likely, sets).checkpoint()
        complete = most <= breadth and ranked.where(F.col("rank") > depth).isEmpty()
        tried, breadth, depth = tried.union(likely), breadth * WIDER, depth * WIDER
        if not found.isEmpty():
            links = links.union(found)
            roots = connected(links)

    grouped = nodes.join(roots, "node", "left").select(*identity, F.coalesce("root", "node").alias("component_id"))
    own = signed.select("doc_id", *identity).distinct()
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (own.join(grouped, identity, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
