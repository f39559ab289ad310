"""A manifest that proves which documents a corpus holds, and that their texts are unchanged.

Every document is a leaf: the SHA-256 digest of its columns. Leaves are hashed in runs of 16 until one
digest is left for each source, and these in the same way until one is left for the corpus, the root.
Whoever knows the root can check a single document with its path: the digests beside it in each run on
the way up.

Nodes are numbered in their tree and cut into aligned blocks of 256, so that a block always makes up two
levels of whole runs. A block keeps each level as one string of joined digests, 64 characters each: parents
are the digests of its fixed-width parts, and what a document needs of a run is the text left and right of its
own digest. The tops of the blocks are the nodes of the next round. A source of any size is so spread over
many tasks, and each round has 256 times fewer nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatch.operators.ids import assign_ids
from stockwatch.sources.store import checkpoint_root

RUN = 16
BLOCK = RUN * RUN
HEX = 64
#: A source's size and beginning are looked up for this many documents at a time, so a very large one is split.
CHUNK = BLOCK * BLOCK

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column | str) -> Column:
    """The digest of a row's values, each with its length in bytes, so that no two rows read the same; null is `-`."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to: at each level, the digest of what lies left of it, itself, and what lies right."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def _parents(level: Column) -> Column:
    last = F.floor((F.length(level) - 1) / (RUN * HEX)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.substring(level, i * (RUN * HEX) + 1, F.lit(RUN * HEX)), 256)), "")


def _beside(level: Column, place: Column) -> Column:
    """The digests left and right of a place, within its run."""
    own = place % RUN * HEX
    run = (place - place % RUN) * HEX
    return F.struct(F.substring(level, run + 1, own).alias("left"),
                    F.substring(level, run + own + HEX + 1, (RUN - 1) * HEX - own).alias("right"))


def _climb(nodes: DataFrame, largest: int, sources: bool) -> DataFrame:
    """Nodes (tree, size, place, digest, item) with their path, the root, and the top of their own tree.

    `size` is the number of nodes in the tree, `largest` the highest of these. With `sources`, the tops of
    all trees go on as the nodes of one more tree.
    """
    blocks = (nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes"))
              .select("tree", "size", "block", F.col("nodes.item").alias("items"), F.array_join("nodes.digest", "").alias("low"))
              .withColumn("high", _parents(F.col("low")))
              .withColumn("top", F.when(F.col("size") == 1, F.col("low")).when(F.col("size") <= RUN, F.col("high"))
                          .otherwise(_parents(F.col("high"))))
              .checkpoint())
    tops = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"),
                         F.col("top").alias("digest"), F.struct(F.col("top").alias("own"), "tree").alias("item"))
    if largest > BLOCK:
        above = _climb(tops, -(-largest // BLOCK), sources)
    elif sources:
        ordered = assign_ids(tops.select("tree", "digest", "item"), "number", ["tree"])
        trees = ordered.count()
        above = _climb(ordered.select(F.lit("").alias("tree"), F.lit(trees).cast("long").alias("size"),
                                      (F.col("number") - 1).alias("place"), "digest", "item"), trees, False)
        above = above.select("item.tree", F.lit(0).cast("long").alias("place"), "path", "root", F.col("item.own").alias("own_root"))
    else:
        above = tops.select("tree", "place", F.expr("cast(array() as array<struct<left:string, right:string>>)").alias("path"),
                            F.col("digest").alias("root"), F.col("digest").alias("own_root"))
    above = above.select("tree", F.col("place").alias("block"), F.col("path").alias("rest"), "root", "own_root")
    levels = F.when(F.col("size") == 1, 0).when(F.col("size") <= RUN, 1).otherwise(2)
    at = F.col("at").cast("long")
    near = F.array(_beside(F.col("low"), at), _beside(F.col("high"), F.floor(at / RUN)))
    return (blocks.join(above, ["tree", "block"])
            .select("*", F.posexplode("items").alias("at", "item"))
            .select("tree", (F.col("block") * BLOCK + at).alias("place"), "item", "root", "own_root",
                    F.concat(F.slice(near, F.lit(1), levels), "rest").alias("path")))


def manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """One row per row of `docs`: doc_id, leaf, path, subroot (of its source), root, received.

    Leaves ascend by doc_id within a source and sources by their bytes, null first in both; rows with the
    same doc_id by their digests, and each repeated row is a leaf of its own. Null and empty values differ. Columns
    other than LEAF_COLUMNS don't matter. Without documents there is no row. `received` may give a further leaf of
    each document, to be checked against the manifest.
    """
    checkpoint_root(docs.sparkSession)
    leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), leaf_digest(*LEAF_COLUMNS).alias("leaf"),
                         (F.lit(None).cast("string") if received is None else received).alias("received")).checkpoint()
    numbered = assign_ids(leaves, "number", ["tree", "doc_id", "leaf"])
    chunk = lambda number: F.floor(number / CHUNK)
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    largest = trees.agg(F.max("size")).first()[0] or 0
    chunks = trees.select("*", F.explode(F.sequence(chunk(F.col("first")), chunk(F.col("first") + F.col("size") - 1))).alias("chunk"))
    nodes = numbered.withColumn("chunk", chunk(F.col("number"))).join(chunks, ["tree", "chunk"]).select(
        "tree", "size", (F.col("number") - F.col("first")).alias("place"), F.col("leaf").alias("digest"),
        F.struct("doc_id", "leaf", "received").alias("item"))
    return _climb(nodes, largest, True).select("item.doc_id", "item.leaf", "path", F.col("own_root").alias("subroot"), "root", "item.received")


def verify_texts(docs: DataFrame, received_text: str) -> DataFrame:
    """Whether each document still leads to the root with the text in column `received_text`.

    Returns doc_id, leaf, subroot, root, proof_sha256 (the digest of all that its path holds, to compare
    paths without keeping them), folded_root (what the received text leads to) and verified. Odd rows are treated as
    `manifest` states.
    """
    received = leaf_digest(*[received_text if c == "text" else c for c in LEAF_COLUMNS])
    proof = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return (manifest(docs, received)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), fold(F.col("received"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
