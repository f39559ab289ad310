"""Masked pseudo-likelihood of documents under a small bidirectional network.

The network predicts each word from the two words on either side of it, as if the word itself were hidden.
The sum of the log-probabilities tells how well a document fits the corpus. Training goes over the whole
corpus once: each partition trains a copy of the network on its own documents, and the copies are averaged
by the number of words they saw. The networks are plain numpy.

Frequent words have an identity of their own, and the number of these grows with the corpus; the others share
identities by hash. The output is a probability of the identity's group times that of the identity in its
group, which takes twice the square root of the vocabulary in outputs instead of all of it. A word that shares
its identity gets its part of that probability by its count in the corpus, so every word has one of its own.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatch.llm.sums import sum_over_partitions
from stockwatch.llm.words import Splitter, pieces
from stockwatch.sources.store import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The most frequent of every so many distinct words has an identity of its own, and at least so many words have.
WORDS_PER_OWN, LEAST_OWN = 400, 768
WINDOW, WIDTH = 2, 24
MINIBATCH, RATE = 2048, 0.15
_PLACES = [k for k in range(-WINDOW, WINDOW + 1) if k]


def _groups(own: int) -> int:
    """Groups, and identities in each, so that at least a quarter of all identities are shared ones."""
    return math.ceil(math.sqrt(own * 4 / 3))


def _shapes(groups: int) -> dict[str, tuple[int, ...]]:
    return {"context": (len(_PLACES), groups * groups + 1, WIDTH), "group": (WIDTH + 1, groups), "member": (groups, WIDTH + 1, groups)}


def _views(parameters: np.ndarray, groups: int) -> dict[str, np.ndarray]:
    """The network's arrays, as views of one vector."""
    found, at = {}, 0
    for name, shape in _shapes(groups).items():
        found[name] = parameters[at:at + math.prod(shape)].reshape(shape)
        at += found[name].size
    return found


def _exponentials(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Softmax of each row before it is divided by its sum, in place, and these sums."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    return logits, logits @ np.ones(logits.shape[1], np.float32)


@dataclass
class Network:
    """Sorted hashes of the frequent words, their identities, how many identities aren't shared, the logarithm of
    how often words of each shared one occur, and all parameters."""

    known: np.ndarray
    identities: np.ndarray
    own: int
    log_shared: np.ndarray
    parameters: np.ndarray

    @property
    def groups(self) -> int:
        return _groups(self.own)

    def texts(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of texts as identities with edges between them, the places of the words, words per text, and their hashes."""
        edge = self.groups ** 2
        splitter = Splitter()
        for _, _, data, bounds in pieces(column):
            words = splitter.split(data, bounds)
            identity = self.own + _shared(words.hashes, edge - self.own)
            if len(self.known):
                at = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
                identity = np.where(self.known[at] == words.hashes, self.identities[at], identity)
            lengths = np.diff(words.bounds)
            places = np.arange(len(identity)) + WINDOW * (1 + np.repeat(np.arange(len(lengths)), lengths))
            spaced = np.full(len(identity) + WINDOW * (len(lengths) + 1), edge, np.min_scalar_type(-edge - 1))  # short numbers sort fastest
            spaced[places] = identity
            yield spaced, places, lengths, words.hashes

    def forward(self, spaced: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer at the given places, with a constant 1 in front."""
        context = _views(self.parameters, self.groups)["context"]
        hidden = np.ones((len(places), WIDTH + 1), np.float32)
        hidden[:, 1:] = np.tanh(sum(context[i].take(spaced[places + k], axis=0) for i, k in enumerate(_PLACES)))
        return hidden

    def _member_logits(self, hidden: np.ndarray, runs: list[tuple[int, int, int]]) -> np.ndarray:
        """For each row, the outputs of all identities in its group."""
        weights, found = _views(self.parameters, self.groups)["member"], np.empty((len(hidden), self.groups), np.float32)
        for g, first, end in runs:
            np.matmul(hidden[first:end], weights[g], out=found[first:end])
        return found

    def log_probabilities(self, spaced: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Of the word at each place, given its neighbours."""
        order = np.argsort(spaced[places], kind="stable")
        places, found = places[order], np.empty(len(places), np.float32)
        hidden, rows = self.forward(spaced, places), np.arange(len(places))
        group, member = np.divmod(spaced[places], self.groups)
        chosen, total = _exponentials(hidden @ _views(self.parameters, self.groups)["group"])
        probability = chosen[rows, group] / total
        chosen, total = _exponentials(self._member_logits(hidden, _runs(group)))
        found[order] = probability * (chosen[rows, member] / total)
        return np.log(np.maximum(found, np.finfo(np.float32).tiny))

    def learn(self, spaced: np.ndarray, places: np.ndarray) -> None:
        """One step of gradient descent on the words at the given places."""
        places = places[np.argsort(spaced[places], kind="stable")]  # so each group's words are neighbours
        views, hidden, rows = _views(self.parameters, self.groups), self.forward(spaced, places), np.arange(len(places))
        group, member = np.divmod(spaced[places], self.groups)
        error, total = _exponentials(hidden @ views["group"])
        error /= total[:, None]
        error[rows, group] -= 1
        back = error @ views["group"].T
        views["group"] -= RATE / len(places) * (hidden.T @ error)
        runs = _runs(group)
        error, total = _exponentials(self._member_logits(hidden, runs))
        error /= total[:, None]
        error[rows, member] -= 1
        sizes = np.bincount(group, minlength=self.groups)[group]
        steps = hidden * (RATE / np.sqrt(sizes * len(places))).astype(np.float32)[:, None]
        from_members = np.empty_like(back)
        for g, first, end in runs:
            weights, wrong = views["member"][g], error[first:end]
            np.matmul(wrong, weights.T, out=from_members[first:end])
            # For a single row, numpy multiplies elements faster than matrices.
            weights -= steps[first:end].T @ wrong if end - first > 1 else steps[first:end].T * wrong
        back += from_members
        back = (back * (1 - hidden * hidden))[:, 1:]
        for i, k in enumerate(_PLACES):
            word = spaced[places + k]
            order = np.argsort(word, kind="stable")
            first = np.flatnonzero(np.diff(word[order], prepend=-1))
            counts = np.diff(first, append=len(order))
            step = (RATE / np.sqrt(counts)).astype(np.float32)[:, None] * np.add.reduceat(back[order], first, axis=0)
            views["context"][i][word[order[first]]] -= step

    def score(self, text: str = "text") -> Column:
        """A struct: n_words, log_probability, the sum over the words of a text, 0 for empty and null ones, and `rare`.

        `rare` has the hashes of the words that share an identity. Each counts here as if it occurred once in the
        corpus, so the logarithm of its count is still to be added.
        """
        def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in texts:
                counts, sums, rare, n_rare = [], [], [], []
                for spaced, places, lengths, hashes in self.texts(column):
                    logs = np.concatenate([[0.0], *(self.log_probabilities(spaced, places[at:at + 8 * MINIBATCH])
                                                    for at in range(0, len(places), 8 * MINIBATCH))])
                    bounds, shared = np.cumsum([0, *lengths]), spaced[places] >= self.own
                    logs[1:][shared] -= self.log_shared[spaced[places][shared] - self.own]
                    counts.append(lengths)
                    sums.append(np.diff(np.cumsum(logs)[bounds]))
                    rare.append(hashes[shared])
                    n_rare.append(np.diff(np.cumsum([0, *shared])[bounds]))
                offsets = np.cumsum(np.concatenate([[0], *n_rare])).astype(np.int32)
                yield pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([*counts, []]).astype(np.int64)), pa.array(np.concatenate([*sums, []])),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*rare, np.zeros(0, np.uint64)]).view(np.int64)))],
                    ["n_words", "log_probability", "rare"])

        return F.arrow_udf(scored, "n_words long, log_probability double, rare array<long>")(text)


def _shared(hashes: np.ndarray, n: int) -> np.ndarray:
    """Which of n shared identities each word has."""
    return ((hashes >> np.uint64(1)) % np.uint64(n)).astype(np.int64)


def _runs(group: np.ndarray) -> list[tuple[int, int, int]]:
    """Each group in a sorted array, with its first row and the one after its last."""
    first = np.flatnonzero(np.diff(group, prepend=-1))
    return list(zip(group[first].tolist(), first.tolist(), [*first[1:].tolist(), len(group)]))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splitter = Splitter()
    for batch in batches:
        hashes = [splitter.split(data, bounds).hashes for _, _, data, bounds in pieces(batch.column(0))]
        words, n = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): the hash of every word in the texts, and how often it occurs."""
    return docs.select("text").mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train_network(docs: DataFrame, counts: DataFrame) -> Network:
    """Learn from all texts, whose words are counted in `counts`. Without any words, every word gets the same probability."""
    texts = docs.select("text")
    own = max(LEAST_OWN, counts.count() // WORDS_PER_OWN)
    groups = _groups(own)
    frequent = counts.orderBy(F.desc("n"), "word").limit(own).toArrow()
    known = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    # The same identities as in _shared; frequent words are taken off again.
    identity = F.shiftrightunsigned("word", 1) % (groups * groups - own)
    sums = counts.groupBy(identity.alias("identity")).agg(F.sum("n").alias("n")).toArrow()
    shared = np.zeros(groups * groups - own)
    shared[sums["identity"].to_numpy()] = sums["n"].to_numpy()
    np.subtract.at(shared, _shared(known, len(shared)), frequent["n"].to_numpy().astype(float))
    start = np.zeros(sum(map(math.prod, _shapes(groups).values())), np.float32)
    views = _views(start, groups)
    for name in views:
        views[name][:] = np.random.default_rng(3).normal(0, 0.1, views[name].shape)
    network = Network(known[order], order, own, np.log(np.maximum(shared, 1)), start)

    def train(total: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        own, rng, seen = replace(network, parameters=network.parameters.copy()), np.random.default_rng(5), 0
        for batch in batches:
            for spaced, places, *_ in own.texts(batch.column(0)):
                places = rng.permutation(places)
                for at in range(0, len(places), MINIBATCH):
                    own.learn(spaced, places[at:at + MINIBATCH])
                seen += len(places)
        total[:-1], total[-1] = own.parameters * float(seen), seen

    total = sum_over_partitions(texts, train, len(start) + 1)
    if total[-1]:
        network.parameters = (total[:-1] / total[-1]).astype(np.float32)
    return network


def score_documents(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with n_words, log_probability and its mean per word, under a network trained on them.

    One row per input row, null ids and repeated rows included. Null and empty texts have no words, a
    log_probability of 0 and a null mean.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_words(docs).checkpoint()
    scored = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), train_network(docs, counts).score().alias("found"))
              .select("doc_id", "row", "found.*").checkpoint())
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("log_counts")))
    return (scored.join(rare, "row", "left")
            .select("doc_id", "n_words", (F.col("log_probability") + F.coalesce("log_counts", F.lit(0.0))).alias("log_probability"))
            .withColumn("mean_log_probability", F.try_divide("log_probability", "n_words")))
