"""Pseudonyms, licence notices, quality rules and mixing on small rows."""

from __future__ import annotations

import re
from collections import Counter

from llm.corpora import no_documents, odd_documents, prose
from pyspark.sql import functions as F
from stockwatch.llm.licences import licence_notices
from stockwatch.llm.mixing import mix_sources
from stockwatch.llm.pseudonyms import _permuted, pseudonymise
from stockwatch.llm.quality_rules import COUNTS, apply_rules, binomial_tail, counted


def _luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10


def test_pseudonyms_keep_format_and_links(spark):
    # All of this personal data is made up for the test.
    values = ["+1 (017) 555-7713", "ann.9@mail7.example.com", "97.51.17.173", "4539148803436467", "9807915762804490",
              "1987-02-28", "28/02/1987", "123-45-6789", "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"]
    docs = spark.createDataFrame([(i, f"before {v}, after") for i, v in enumerate(values)] + [(99, "Again: " + " ".join(values))],
                                 "doc_id int, text string")
    found = {r.doc_id: r.text for r in pseudonymise(docs, "key").collect()}
    fresh = [found[i].removeprefix("before ").removesuffix(", after") for i in range(len(values))]
    assert found[99] == "Again: " + " ".join(fresh)
    shape = lambda v: re.sub(r"[a-z0-9]", "x", v)
    for old, new in zip(values, fresh):
        assert old != new and (shape(old) == shape(new) or old.count(".") == 3)
    assert _luhn(fresh[3]) == _luhn(values[3]) == 0 and _luhn(fresh[4]) == _luhn(values[4])
    assert pseudonymise(docs, "other key").where("doc_id = 0").first().text != found[0]


def test_pseudonyms_are_permutations(spark):
    for radixes, numbers in (((10, 10), 1000), ((17, 43), 17 * 43)):
        split = F.array((F.col("id") / radixes[1]).cast("int") % 100, (F.col("id") % radixes[1]).cast("int"))
        digits = F.array(*((F.col("id") / 10**k).cast("int") % 10 for k in range(3))) if numbers == 1000 else split
        found = spark.range(numbers).select(_permuted(digits, radixes, "test", "key").alias("x"))
        assert found.distinct().count() == numbers


def test_texts_without_personal_data_stay(spark):
    docs = odd_documents(spark)
    assert Counter(map(str, pseudonymise(docs, "key").collect())) == Counter(map(str, docs.collect()))
    plain = spark.createDataFrame([("Version 3.4.1 of 12 May, 2023-02-30, 10 of 250 and 1.2.3.4.5 @home",)], "text string")
    assert pseudonymise(plain, "key").first() == plain.first()
    assert pseudonymise(no_documents(spark), "key").count() == 0


def test_licence_notices_by_family(spark):
    notices = {"MIT": "Released under the MIT License.", "Apache": "Licensed under the Apache License, Version 2.0.",
               "CC-BY-NC": "Licensed under CC BY-NC 4.0.", "GPL": "This work is licensed under the GNU General Public License, version 3.",
               "unknown": "You need a fishing licence from the village council."}
    docs = spark.createDataFrame([(i, prose(i, 60) + "\n" + text + "\n" + prose(i + 90, 9)) for i, text in enumerate(notices.values())]
                                 + [(50 + i, prose(i, 80)) for i in range(20)], "doc_id long, text string")
    found = licence_notices(docs).collect()
    assert {r.doc_id: r.family for r in found} == dict(enumerate(notices)) and all(r.place == 1 for r in found)


def _counts(text):
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_are_those_of_plain_python(spark):
    texts = [None, "", " \n ", "a b", "a b c a b c", "x x x x x", "a\nb\na\n\n \na", "é# ñ$$ 漢字 |<>", "a b c d e a b c d e f a b",
             prose(3, 400) + "\n" + prose(3, 100), "one two three\r\none two three\r\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r[c] for c in COUNTS) for r in counted(docs).collect()}
    assert found == {i: _counts(t) for i, t in enumerate(texts)}


def test_rules_spare_good_documents(spark):
    good = [(i, prose(i, 80), "en", "a") for i in range(1500)]
    bad = [(2000 + i, " ".join(w + "###" for w in prose(i, 80).split(" ")), "en", "a") for i in range(200)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string")
    labels = docs.select("doc_id", (F.col("doc_id") < 2000).cast("int").alias("quality"))
    kept = {r.doc_id for r in apply_rules(docs, labels).where("kept").collect()}
    assert len([i for i in kept if i < 2000]) >= 0.95 * len(good) and not [i for i in kept if i >= 2000]
    assert abs(binomial_tail(2, 10, 0.3) - 0.3827827864) < 1e-9 and binomial_tail(0, 0, 0.1) == 1


def test_rules_spare_a_small_stratum_unlike_the_others(spark):
    docs = [(i, prose(i, 80), f"l{i % 4}", "a") for i in range(1800)] + [(2000 + i, prose(i, 80).upper(), "xx", "a") for i in range(4)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    judged = apply_rules(docs, docs.select("doc_id", F.lit(1).alias("quality"))).where("doc_id >= 2000")
    assert judged.where("kept").count() == judged.where("not base_failed").count() == 4


def test_rules_on_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    found = apply_rules(odd_documents(spark), labels)
    assert found.count() == 8 and {r.doc_id for r in found.where("base_failed").collect()} >= {2, 3, 4, 5}
    assert apply_rules(no_documents(spark), labels).count() == 0


def test_mix_repeats_small_sources(spark):
    docs = spark.createDataFrame([(i, prose(i, 50), None, "big" if i < 800 else "small" if i < 900 else None) for i in range(950)],
                                 "doc_id long, text string, lang string, source string")
    mixed = mix_sources(docs, max_repeats=3.0)
    read = {r.source: (r.n, r.different, r.most) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("different"), (F.max("epoch") + 1).alias("most")).collect()}
    assert read["big"] == (800, 800, 1) and read["small"][1] == 100 and read[None][1] == 50
    assert 145 <= read[None][0] <= 151 and read["small"][0] < 300 and read[None][2] == 3
    half = mix_sources(docs, budget=20_000)
    assert abs(half.agg(F.sum("n_words")).first()[0] - 20_000) <= 150


def test_mix_of_odd_rows(spark):
    assert {r.doc_id for r in mix_sources(odd_documents(spark)).collect()} == {1, 5, 6, None}
    assert mix_sources(no_documents(spark)).count() == 0
    assert mix_sources(odd_documents(spark).where("doc_id = 3")).count() == 0
