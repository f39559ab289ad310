"""Secrets in texts: known shapes by pattern, others because they look random.

Passwords, keys and tokens of a known shape are found by patterns. For the rest, two Markov models read the long
character runs of a text: one has learnt how random strings go on from character to character, the other ordinary
identifiers and words. A run is reported if the log-likelihood ratio of the two outweighs how rare secrets are.

Both models are trained on labelled samples (`train`), which `samples` takes from a corpus: values that
a pattern marks as secret, and digests of the corpus' words in the usual encodings, are random strings; all other runs are
ordinary ones.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
#: Pattern, kind, group whose length counts, and the least length; in the order in which spans of one start are listed.
KNOWN = [(ASSIGNED, "assign", 1, 12), (ACCESS_KEY, "access", 0, 18), (HEX_RUN, "hex", 0, 16)]
LEARNT = "random"

CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: The runs that the models judge; shorter ones say too little.
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: How many sampled texts train the models, at most, and how many ordinary runs there are for one secret.
MAX_SAMPLED_TEXTS, ORDINARY_PER_SECRET = 5_000, 1_000_000

_CODES = np.full(128, -1)
_CODES[[ord(c) for c in CHARACTERS]] = np.arange(len(CHARACTERS))


def _codes(run: str) -> np.ndarray:
    return _CODES[np.frombuffer(run.encode("ascii"), np.uint8)]


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, place of the kind in KNOWN, kind:start:end) of every pattern's matches, in that order."""
    spans = []
    for rank, (pattern, kind, group, least) in enumerate(KNOWN):
        spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}", m.end()) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return sorted(spans)


def samples(docs: DataFrame, most: int = MAX_SAMPLED_TEXTS) -> DataFrame:
    """Labelled samples (run string, secret boolean) from the `most` documents with the lowest hash.

    Words become identifiers as people write them: joined by underscores or hyphens, and also in capitals. Each text's
    digest in three encodings gives random strings. Only hashes are sorted, and the texts stay in their partitions.
    """
    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, secret = [], []
            for text in batch.column("text").to_pylist():
                marked = {m.group(group) for pattern, _, group, least in KNOWN[:2] for m in pattern.finditer(text)
                          if m.end(group) - m.start(group) >= least}
                words = [w for w in re.findall(r"[A-Za-z0-9+/_=-]{2,}", text) if w not in marked]
                joined = "_".join(words), "-".join(words)
                digest = hashlib.sha256(text.encode())
                marked |= {digest.hexdigest(), digest.hexdigest().upper(), base64.b64encode(digest.digest()).decode()}
                runs += [*marked, *words, *joined, *(j.upper() for j in joined)]
                secret += [True] * len(marked) + [False] * (len(words) + 4)
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.string()), pa.array(secret, pa.bool_())], ["run", "secret"])

    texts = docs.where(F.col("text").isNotNull()).select("text", F.xxhash64("doc_id", "text").alias("hash"))
    highest = texts.select("hash").orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    return texts.where(F.col("hash") <= F.lit(highest)).select("text").mapInArrow(labelled, "run string, secret boolean")


def train(labelled: DataFrame) -> np.ndarray:
    """Log-likelihood ratios [previous character, character] of random strings to ordinary ones.

    `labelled` has run (string) and secret (boolean); nulls and unknown characters are left out. The last row is for
    a run's first character. Spark adds up the pairs, so what reaches the driver is bounded by the alphabet. Without
    samples all ratios are 0.
    """
    n = len(CHARACTERS)
    codes_of = np.full(256, -1)
    codes_of[:128] = _CODES
    codes_of[ord("\n")] = n

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, (n + 1) * n), np.int64)
        for batch in batches:
            for secret in (0, 1):
                runs = batch.filter(pc.equal(batch.column("secret"), bool(secret))).column("run").to_pylist()
                codes = codes_of[np.frombuffer("\n".join(["", *runs]).encode(), np.uint8)]
                codes = codes[codes >= 0]
                follows = codes[1:] < n
                counts[secret] += np.bincount((codes[:-1] * n + codes[1:])[follows], minlength=(n + 1) * n)
        cell = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(counts.ravel()[cell])], ["cell", "times"])

    rows = (labelled.select("run", "secret").dropna().mapInArrow(pairs, "cell long, times long")
            .groupBy("cell").agg(F.sum("times")).collect())
    counts = np.zeros(2 * (n + 1) * n)
    for cell, times in rows:
        counts[cell] = times
    counts = counts.reshape(2, n + 1, n)
    overall = (counts.sum(1, keepdims=True) + 1) / (counts.sum((1, 2), keepdims=True) + n)
    # A pair that was hardly ever seen is as likely as its second character.
    likely = np.log((counts + 5 * overall) / (counts.sum(2, keepdims=True) + 5))
    return likely[1] - likely[0]


def find_secrets(text: Column, ratios: np.ndarray, ordinary_per_secret: int = ORDINARY_PER_SECRET) -> Column:
    """All secrets of a text: struct(n_assign, n_access, n_hex: long, known, spans: string).

    A span is kind:start:end in code points, end exclusive; spans are joined by commas, in the order of their
    starts, then of their kinds. `known` holds those found by pattern, `spans` also the runs that look random and
    overlap none of these. Null and empty texts have no spans.
    """
    least = float(np.log(ordinary_per_secret))
    n = len(CHARACTERS)

    def judged(text: str, known: list) -> list:
        found = []
        for m in LONG_RUN.finditer(text):
            codes = _codes(m.group())
            ratio = ratios[n, codes[0]] + ratios[codes[:-1], codes[1:]].sum()
            if ratio > least and not any(start < m.end() and m.start() < end for start, _, _, end in known):
                found.append((m.start(), len(KNOWN), f"{LEARNT}:{m.start()}:{m.end()}", m.end()))
        return found

    @F.arrow_udf("struct<n_assign: long, n_access: long, n_hex: long, known: string, spans: string>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            known = known_spans(text)
            ranks = [rank for _, rank, _, _ in known]
            rows.append({"n_assign": ranks.count(0), "n_access": ranks.count(1), "n_hex": ranks.count(2),
                         "known": ",".join(s[2] for s in known), "spans": ",".join(s[2] for s in sorted(known + judged(text, known)))})
        return pa.array(rows, pa.struct([("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
                                         ("known", pa.string()), ("spans", pa.string())]))

    return find(text)


def secrets_in_documents(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id and the fields of `find_secrets`, with models trained on samples of `docs`.

    Repeated rows and null ids each give a row of their own; other columns don't matter.
    """
    ratios = train(samples(docs))
    return docs.select("doc_id", find_secrets(F.col("text"), ratios).alias("found")).select("doc_id", "found.*")
