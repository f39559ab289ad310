"""Repeated passages, found as runs of consecutive sentences that occur more than once in a corpus.

A run starts at each sentence and takes in the following ones until it has at least MIN_SENTENCES sentences
and MIN_WORDS words. Where it ends depends only on what it holds, so equal passages give equal runs wherever
they stand. All runs but the first of their kind are removed, sentence by sentence.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwatch.llm.words import Splitter, Words, mix, pieces
from stockwatch.sources.store import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SENTENCES, MIN_WORDS = 2, 20


def _sentences(data: np.ndarray, words: Words) -> np.ndarray:
    """The first word of each sentence. One ends with a word that ends in . ! or ?, with a line, or with a text."""
    if not len(words.hashes):
        return np.zeros(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    ends = np.isin(data[words.ends - 1], list(b".!?"))[:-1] | (lines[words.starts[1:]] > lines[words.ends[:-1]])
    first = np.concatenate([[True], ends])
    first[words.bounds[words.bounds < len(first)]] = True
    return np.flatnonzero(first)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, version, text) to a row for each run: a digest, its first byte and its end."""
    splitter = Splitter()
    for batch in batches:
        for row, _, data, bounds in pieces(batch.column(2)):
            words = splitter.split(data, bounds)
            starts = _sentences(data, words)
            if not len(starts):
                continue
            ends = np.append(starts[1:], len(words.hashes))
            last = np.maximum(np.arange(len(starts)) + MIN_SENTENCES - 1, np.searchsorted(ends, starts + MIN_WORDS))
            owner = np.searchsorted(words.bounds, starts, "right") - 1
            whole = np.flatnonzero(last < len(starts))
            whole = whole[owner[last[whole]] == owner[whole]]
            # A run's digest is the sum of its words, weighted by their distance from its beginning.
            splitter.grow(len(words.hashes))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * splitter.powers[:len(words.hashes)])])
            a, b = starts[whole], ends[last[whole]]
            digest = mix((sums[b] - sums[a]) * splitter.inverses[a])
            base = bounds[owner[whole]]
            own = pa.array(row + owner[whole])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(own), batch.column(1).take(own), pa.array(digest.view(np.int64)),
                 pa.array(words.starts[a] - base), pa.array(words.ends[b - 1] - base)],
                ["doc_id", "version", "run", "start", "end"])


def _cut(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Each text without the given byte ranges and the white space after them."""
    kept = []
    for value, first, last in zip(text.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        data, at, left = value.encode(), 0, b""
        for a, b in [*sorted(zip(first, last)), (len(value.encode()), 0)]:
            part = data[at:a]
            left += part.lstrip() if at and (not left or left[-1:].isspace()) else part
            at = max(at, b)
        kept.append(left.decode())
    return pa.array(kept, pa.string())


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents (doc_id, text) that hold repeated passages, with these taken out.

    Returns doc_id, text (what is left), n_removed (runs of sentences found elsewhere before) and first_in
    (the documents where they stay). A run stays where it stands first, by doc_id and place in the text; a
    passage repeated within one document goes from its second place on. Documents not returned are unchanged.

    Texts with fewer words or sentences than a run never change, nor do null texts and rows without a
    doc_id. Repeated rows count as one document and are returned as often as they occur. Two texts under one doc_id are told apart by their content.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").where("doc_id is not null and text is not null")
    runs = docs.mapInArrow(_runs, "doc_id long, version long, run long, start long, end long")
    firsts = (runs.groupBy("run").agg(F.min(F.struct("doc_id", "version", "start")).alias("first"),
                                      F.max(F.struct("doc_id", "version", "start")).alias("last"))
              .where("first != last").select("run", "first")
              .checkpoint())  # apart from the join below, so that Spark can split a very common run there
    repeated = (runs.join(firsts, "run").where(F.struct("doc_id", "version", "start") != F.col("first"))
                .groupBy("doc_id", "version")
                .agg(F.collect_set(F.struct("start", "end")).alias("ranges"), F.collect_set("first.doc_id").alias("first_in")))
    cut = F.arrow_udf(_cut, "string")("text", F.col("ranges.start"), F.col("ranges.end"))
    return (docs.join(repeated, ["doc_id", "version"])
            .select("doc_id", cut.alias("text"), F.size("ranges").alias("n_removed"), F.array_sort("first_in").alias("first_in")))
