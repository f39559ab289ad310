"""The trained scorers on held-out documents, and the whole pipeline."""

from __future__ import annotations

import os
import random
import tracemalloc

import corpus_pipeline
import numpy as np
from llm.corpora import no_documents, odd_documents
from pyspark.sql import functions as F
from stockwatch.llm import queries
from stockwatch.llm.lm_scoring import WIDTH, Network, score_documents
from stockwatch.llm.quality_classifier import train_quality_model
from stockwatch.llm.sums import sum_over_partitions
from stockwatch.llm.toxicity import maximal_segments, train_toxicity_model


def _ranked(rows, label):
    """The share of pairs of different labels that the score puts in the right order."""
    good, bad = ([r.score for r in rows if r[label] == k] for k in (1, 0))
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


def test_quality_and_toxicity_of_held_out_documents(spark, data_dir):
    folder = os.path.join(os.path.dirname(data_dir), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    by_quality = queries.documents_by_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert _ranked(by_quality, "quality") > 0.9
    by_toxicity = queries.documents_by_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert _ranked(by_toxicity, "toxic") > 0.7


def test_toxic_documents_are_caught(spark, data_dir):
    """Held-out labels: most toxic documents are found at the usual cutoff, and hardly any clean one is.

    Languages with few toxic labels are only part of the total.
    """
    folder = os.path.join(os.path.dirname(data_dir), "sf0.1")
    labels, docs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("labels", "documents"))
    rows = (queries.documents_by_toxicity(spark, folder).where("held_out").join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
            .groupBy("lang", "toxic").agg(F.sum("predicted").alias("found"), F.count("*").alias("n")).collect())
    found = {(r.lang, r.toxic): (r.found, r.n) for r in rows}
    total = lambda toxic: [sum(x) for x in zip(*(v for k, v in found.items() if k[1] == toxic))]
    (caught, toxic), (wrong, clean) = total(1), total(0)
    assert caught / toxic > 0.85 and caught / (caught + wrong) > 0.95 and wrong / clean < 0.01
    assert all(n / of > 0.75 for (_, label), (n, of) in found.items() if label == 1 and of > 15)


def test_copies_of_toxic_documents_do_not_hide_the_toxic_words(spark):
    # Made-up texts: each toxic one has two made-up insults. Half of the toxic texts are copies of a few long ones with rare words.
    rng = random.Random(8)
    syllables = ["mor", "tel", "sa", "vin", "ku", "ra", "bo", "lin", "de", "fu"]
    plain = lambda n: [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else "".join(rng.choices(syllables, k=4)) for _ in range(n)]

    def toxic(n):
        words = plain(n)
        for at in rng.sample(range(n), 2):
            words[at] = rng.choice(["snotgrub", "wormface", "mudbrain", "filthbag"])
        return " ".join(words)

    texts = [(toxic(900), 1) for _ in range(8)] * 30 + [(toxic(150), 1) for _ in range(240)] + [(" ".join(plain(300)), 0) for _ in range(3000)]
    known = len(texts)
    texts += [(toxic(300), 1) for _ in range(60)] + [(" ".join(plain(300)), 0) for _ in range(300)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, toxic int").repartition(8)
    model = train_toxicity_model(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.col("doc_id") < known)
    new = docs.where(F.col("doc_id") >= known).select("toxic", model.judge()["score"].alias("score")).collect()
    assert _ranked(new, "toxic") > 0.98


def test_classifiers_on_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0), (5, 0, 1), (6, None, None)], "doc_id long, quality int, toxic int")
    for docs in (odd_documents(spark), no_documents(spark)):
        for known in (labels, labels.where("false")):
            scores = [r.s for r in docs.select(train_quality_model(docs, known).score().alias("s")).collect()]
            scores += [r.s for r in docs.select(train_toxicity_model(docs, known).judge()["score"].alias("s")).collect()]
            assert len(scores) == 2 * docs.count() and all(0 <= s <= 1 for s in scores)


def test_maximal_segments_against_all_runs():
    rng = random.Random(4)

    def best(scores, low, high):
        """The maximal runs by definition: the best one, then the same on either side of it."""
        runs = [(sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
        total, _, a, b = max(runs, default=(0, 0, 0, 0))
        return [*best(scores, low, a), (a, b - 1, total), *best(scores, b, high)] if total > 0 else []

    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, -1.0, rng.uniform(0.5, 4)]) for _ in range(14)]
        places = [i for i, s in enumerate(scores) if s > 0]
        found = maximal_segments([scores[i] for i in places], places, 1.0)
        assert [(places[a], places[b], round(t, 9)) for a, b, t in found] == [(a, b, round(t, 9)) for a, b, t in best(scores, 0, 14)]


def test_language_model_prefers_the_corpus_to_shuffled_words(spark):
    pattern = "the small dog sees a large cat and then it runs away from the house "
    docs = [(i, pattern * 40) for i in range(40)]
    words = pattern.split()
    docs += [(1000 + i, " ".join(words[(7 * k * k + i) % len(words)] for k in range(200))) for i in range(4)]
    found = score_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    means = {r.doc_id: r.mean_log_probability for r in found}
    assert min(means[i] for i in range(40)) > max(means[1000 + i] for i in range(4))


def test_language_model_tells_rare_words_apart(spark):
    # Made-up words: 800 frequent ones, and rare ones that occur nine times or once.
    docs = [(-1 - i, " ".join(f"often{(i * 40 + k) % 800}" for k in range(40))) for i in range(400)]
    docs += [(i, f"often1 often2 some{i % 300} often3 often4") for i in range(2700)]
    docs += [(5000 + i, f"often1 often2 single{i} often3 often4") for i in range(300)]
    found = score_documents(spark.createDataFrame(docs, "doc_id long, text string")).where("doc_id >= 0")
    some, single = (r[0] for r in found.groupBy(F.col("doc_id") >= 5000).agg(F.avg("log_probability").alias("mean"))
                    .orderBy(F.col("(doc_id >= 5000)")).select("mean").collect())
    assert 1.5 < some - single < 3


def test_probabilities_of_words_one_by_one_and_together():
    rng, groups = np.random.default_rng(1), 3
    sizes = [4 * (groups ** 2 + 1) * WIDTH, (WIDTH + 1) * groups, groups * (WIDTH + 1) * groups]
    network = Network(np.zeros(0, np.uint64), np.zeros(0, int), 6, np.zeros(3), rng.normal(0, 0.5, sum(sizes)).astype(np.float32))
    context, group, member = (part.reshape(shape) for part, shape in zip(
        np.split(network.parameters, np.cumsum(sizes[:2])), [(4, -1, WIDTH), (WIDTH + 1, groups), (groups, WIDTH + 1, groups)]))
    words, places = rng.integers(0, groups ** 2, 60).astype(np.int8), rng.permutation(np.arange(2, 58))

    def probability(at):
        hidden = np.append(1, np.tanh(sum(context[i][words[at + k]] for i, k in enumerate((-2, -1, 1, 2)))))
        softmax = lambda x: np.exp(x) / np.exp(x).sum()
        g, m = divmod(int(words[at]), groups)
        return softmax(hidden @ group)[g] * softmax(hidden @ member[g])[m]

    before = network.log_probabilities(words, places)
    assert np.allclose(before, [np.log(probability(at)) for at in places], atol=1e-4)
    for _ in range(20):
        network.learn(words, places)
    assert network.log_probabilities(words, places).mean() > before.mean() + 0.1


def test_summed_vectors_take_little_memory_on_arrival(spark):
    size = 200_000

    def add(total, batches):
        for batch in batches:
            total += np.arange(size) * batch.num_rows

    arrow = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    tracemalloc.start()
    try:
        assert (sum_over_partitions(spark.range(10).repartition(2), add, size) == 10 * np.arange(size)).all()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
    assert peak < 8 * 8 * size


def test_language_model_on_odd_rows(spark):
    found = score_documents(odd_documents(spark))
    assert found.count() == 8 and found.where("n_words = 0 and log_probability = 0 and mean_log_probability is null").count() == 3
    assert score_documents(no_documents(spark)).count() == 0


def test_pipeline_keeps_one_clean_copy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = corpus_pipeline.run(spark, data_dir)
    assert mixed.columns[:len(docs.columns)] == docs.columns
    ids = mixed.select("doc_id").distinct()
    assert 0.5 * docs.count() < ids.count() < docs.count()
    assert mixed.groupBy("doc_id", "epoch").count().where(F.col("count") > 1).isEmpty()


def test_stages_on_odd_rows(spark, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd_documents(spark), no_documents(spark)):
            found = stage(spark, docs, data_dir)
            assert found.count() <= 2 * docs.count(), name
            assert name == "mixing" or found.columns == docs.columns
