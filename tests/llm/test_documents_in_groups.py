"""Near duplicates, repeated passages and benchmark leaks against plain Python versions."""

from __future__ import annotations

import itertools
import random

import pytest
from llm.corpora import edited, no_documents, odd_documents, prose
from stockwatch.llm.decontamination import MASKS, MIN_AGREEING, contaminated, decontaminate
from stockwatch.llm.near_duplicates import near_duplicates
from stockwatch.llm.sentence_dedup import without_repeats


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(docs):
    root = {i: i for i, _ in docs}
    sets = [(i, _shingles(t)) for i, t in docs]
    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if a and b and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((root[i], root[j]))
            root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets}


def test_near_duplicates_are_those_of_all_pairs(spark):
    docs = []
    for family in range(12):
        base = prose(family, 150)
        docs += [(100 * family + 7 * k, edited(base, [(13 * k + 31 * e) % 150 for e in range(k % 6)])) for k in range(10)]
    docs += [(5000 + i, prose(900 + i, 40 + i)) for i in range(40)] + [(6001, "two words"), (6002, "Two  WORDS"), (6003, "")]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_with_few_partners_in_a_large_group(spark):
    rng, base = random.Random(5), prose(77, 150)
    docs = [(i, edited(base, rng.sample(range(150), 3 + i % 2), f"w{i}x")) for i in range(400)]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(docs)


def test_near_duplicates_of_odd_rows(spark):
    found = {r.doc_id: r for r in near_duplicates(odd_documents(spark)).collect()}
    assert set(found) == {1, 2, 3, 4, 5, 6, None}
    assert [found[i].n_shingles for i in (2, 3, 4, 5)] == [0, 0, 0, 1] and all(r.kept for r in found.values())
    assert found[None].component_id is None and found[4].component_id == 4
    assert near_duplicates(no_documents(spark)).count() == 0


def test_second_copies_of_passages_go(spark):
    passage = "Here is a made up sentence for the test. It has a second one of several words. And then a third one follows it."
    docs = spark.createDataFrame(
        [(1, f"First of all. {passage} The end of one."), (2, f"Another start here.\n{passage}\nAnother end."),
         (3, "Here is a made up sentence for the test. Nothing else is the same in this one, nothing whatever at all."),
         (4, f"{passage} Between the two. {passage}")], "doc_id long, text string")
    found = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert set(found) == {2, 4}
    assert found[2].text == "Another start here.\nAnother end." and found[2].first_in == [1]
    assert found[4].text.strip() == "Between the two."


def test_repeated_passages_of_odd_rows(spark):
    assert {r.doc_id for r in without_repeats(odd_documents(spark)).collect()} <= {6}
    assert without_repeats(no_documents(spark)).count() == 0


def test_leaks_are_found_despite_changed_words(spark):
    items = spark.createDataFrame([(i, prose(700 + i, 14 + 3 * i)) for i in range(12)] + [(90, None), (91, "too short")], "item_id long, text string")
    texts = {r.item_id: r.text for r in items.collect()}
    docs = [(i, f"{prose(i, 50)} {edited(texts[i], [6] if i < 6 else [4, 15, 25])} {prose(i + 50, 40)}") for i in range(12)]
    docs += [(100 + i, prose(3000 + i, 200)) for i in range(60)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = contaminated(frame, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(12)}
    assert all(r.start == 50 for r in found if r.doc_id > 0)
    assert {r.doc_id for r in decontaminate(frame, items).collect()} == {100 + i for i in range(60)}


@pytest.mark.parametrize("length", [10, 11, 12, 13, 16, 20])
def test_masks_fit_every_choice_of_changed_words(length):
    places = [[{k + i for i, c in enumerate(mask) if c == "1"} for k in range(length - len(mask) + 1)] for mask in MASKS]
    for changed in itertools.combinations(range(length), int(length * (1 - MIN_AGREEING))):
        assert any(run.isdisjoint(changed) for runs in places for run in runs), changed


def test_leaks_with_every_fifth_word_changed(spark):
    items = spark.createDataFrame([(i, prose(700 + i, 15 + 11 * i)) for i in range(5)], "item_id long, text string")
    docs = [(r.item_id, f"{prose(r.item_id, 50)} {edited(r.text, range(4, len(r.text.split()) - 1, 5))} {prose(90, 40)}") for r in items.collect()]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(5)}


def test_leaks_of_odd_rows(spark):
    items = spark.createDataFrame([(1, " ".join(prose(1, 120).split(" ")[20:60]))], "item_id long, text string")
    found = contaminated(odd_documents(spark), items).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "None"] and {r.n_agreeing for r in found} == {40}
    assert decontaminate(odd_documents(spark), items).columns == odd_documents(spark).columns
    assert contaminated(no_documents(spark), items).count() == 0
    assert contaminated(odd_documents(spark), items.where("false")).count() == 0
