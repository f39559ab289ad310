"""Benchmark passages in training documents, found by spaced-seed hashing.

A hash of a run of words misses a passage as soon as one of the words was changed. Here a hash covers only
some places of a run, given by a fixed mask, and several masks leave out different places. So a passage
with a changed word here and there still has many runs whose hashes agree. Around each agreement, the
document and the benchmark item are compared word by word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatch.llm.words import Splitter, Words, pieces, random_odd, windows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Which words of a run are hashed: six each. Wherever the changed words stand in an overlap of ten words or more, one of
#: these masks fits between them, as long as enough words agree.
MASKS = ("111111", "1101111", "1110111", "1111011", "10110111", "11001111", "111010011", "1010001111", "1100010111", "1100101011", "1110100101")
#: An overlap has at least so many words, or the whole item if that is shorter, and at least this share of
#: them agrees. Items below the six words of a mask are too short to tell from chance, and never match.
MIN_OVERLAP, MIN_AGREEING = 12, 0.75
#: Benchmark words that are held in memory at once; a larger benchmark is compared in several blocks.
BLOCK_WORDS = 150_000
_FILTER_BITS = 20

LEAKS = "array<struct<item_id: bigint, start: int, n_words: int, n_agreeing: int>>"


def _seeds(hashes: np.ndarray, mask: int) -> np.ndarray:
    places = np.array([c == "1" for c in MASKS[mask]])
    return windows(hashes, random_odd(len(places), 100 + mask) * places)


class Block:
    """Benchmark items as word hashes, with the places of every seed hash."""

    def __init__(self, items: pa.Table):
        self.ids, hashes, lengths = items.column("item_id").to_pylist(), [], []
        splitter = Splitter()
        for _, _, data, bounds in pieces(items.column("text")):
            words = splitter.split(data, bounds)
            hashes.append(words.hashes)
            lengths.extend(np.diff(words.bounds).tolist())
        self.hashes = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        self.bounds = np.cumsum([0, *lengths])
        item = np.repeat(np.arange(len(lengths)), lengths)
        self.seeds = []
        for mask, places in enumerate(MASKS):
            seeds = _seeds(self.hashes, mask)
            at = np.flatnonzero(item[:len(seeds)] == item[len(places) - 1:]) if len(seeds) else np.zeros(0, np.int64)
            order = at[np.argsort(seeds[at], kind="stable")]
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[seeds[at] >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((seeds[order], order, item[order], known))

    def hits(self, words: Words) -> np.ndarray:
        """Rows (text, item, place where the item would begin) for all equal seeds, without repeats."""
        found = []
        for mask, (seeds, at, item, known) in enumerate(self.seeds):
            own = _seeds(words.hashes, mask)
            place = np.flatnonzero(known[own >> np.uint64(64 - _FILTER_BITS)])
            row, last = (np.searchsorted(words.bounds, place + k, "right") - 1 for k in (0, len(MASKS[mask]) - 1))
            place, row = place[row == last], row[row == last]
            low, high = (np.searchsorted(seeds, own[place], side) for side in ("left", "right"))
            count = high - low
            which = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            begin = np.repeat(place, count) - (at[which] - self.bounds[item[which]])
            found.append(np.stack([np.repeat(row, count), item[which], begin], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def overlap(self, text: np.ndarray, item: int, begin: int) -> tuple[int, int, int] | None:
        """(start, words, agreeing words) of the longest stretch where enough words agree, if it's long enough."""
        own = self.hashes[self.bounds[item]:self.bounds[item + 1]]
        first, last = max(0, -begin), min(len(own), len(text) - begin)
        same = text[begin + first:begin + last] == own[first:last]
        # A stretch qualifies if its words gain more than they lose, so the best sum marks the longest dense one.
        gained = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - MIN_AGREEING, -MIN_AGREEING))])
        lowest = np.minimum.accumulate(gained)
        end = int(np.argmax(gained - lowest))
        start = int(np.argmin(gained[:end + 1]))
        if end - start < min(MIN_OVERLAP, len(own)):
            return None
        return begin + first + start, end - start, int(same[start:end].sum())


def _leaks_in(block: Block, text: Column) -> Column:
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = Splitter()
        for column in texts:
            leaks = []
            for _, _, data, bounds in pieces(column):
                words = splitter.split(data, bounds)
                rows = [{} for _ in bounds[1:]]
                for row, item, begin in block.hits(words).tolist():
                    a, b = words.bounds[row], words.bounds[row + 1]
                    overlap = block.overlap(words.hashes[a:b], item, begin - a)
                    if overlap and overlap[2] > rows[row].get(item, (0, 0, 0))[2]:
                        rows[row][item] = overlap
                leaks.extend([{"item_id": block.ids[item], "start": start, "n_words": n, "n_agreeing": agreeing}
                              for item, (start, n, agreeing) in sorted(row.items())] for row in rows)
            kind = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("n_words", pa.int32()), ("n_agreeing", pa.int32())])
            yield pa.array(leaks, pa.list_(kind))

    return F.arrow_udf(found, LEAKS)(text)


def leaks(benchmark: DataFrame, text: str = "text") -> Column:
    """For each text, the items of `benchmark` (item_id, text) that it holds, as an array of structs.

    start is the overlap's first word in the text, n_words its length and n_agreeing how many words agree;
    an item counts once per text, with its best overlap. The benchmark is a set of queries that every text
    is held against, in blocks of about BLOCK_WORDS words, so the documents are never shuffled and memory
    is bounded for any benchmark. Null and short texts and items match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    n_words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = 1 + n_words // BLOCK_WORDS
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return F.concat(*(_leaks_in(Block(items.where(part == k).toArrow()), F.col(text)) for k in range(blocks)))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each benchmark item found in a document: doc_id, item_id, start, n_words, n_agreeing.

    Repeated documents give repeated rows; a document without a doc_id gives rows with a null one.
    """
    return docs.select("doc_id", F.explode(leaks(benchmark)).alias("leak")).select("doc_id", "leak.*")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.where(F.size(leaks(benchmark)) == 0)
