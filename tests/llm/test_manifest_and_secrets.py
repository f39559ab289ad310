"""The manifest against a tree built in plain Python, and the secret scan."""

from __future__ import annotations

import base64
import hashlib
from itertools import groupby

from llm.corpora import no_documents, odd_documents, prose
from pyspark.sql import functions as F
from stockwatch.llm import secrets
from stockwatch.llm.manifest import LEAF_COLUMNS, verify_texts


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row, text):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in [*(row[c] for c in LEAF_COLUMNS[:-1]), text]))


def _tree(digests):
    """The root, and for each digest the (left, right) neighbours of its run at every level."""
    paths, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for k, (_, members) in enumerate(run):
                for i in members:
                    paths[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            above.append((_sha("".join(d for d, _ in run)), [i for _, members in run for i in members]))
        nodes = above
    return nodes[0][0], paths


def _expected(rows):
    key = lambda r: (r.source is not None, (r.source or "").encode())
    rows = sorted(rows, key=lambda r: (*key(r), r.doc_id is not None, r.doc_id or 0, _leaf(r, r.text)))
    trees = [(list(group), None) for _, group in groupby(rows, key)]
    trees = [(group, *_tree([_leaf(r, r.text) for r in group])) for group, _ in trees]
    root, upper = _tree([top for _, top, _ in trees])
    for (group, top, paths), rest in zip(trees, upper):
        for r, path in zip(group, paths):
            path = path + rest
            folded = _leaf(r, r.received)
            for left, right in path:
                folded = _sha(left + folded + right)
            yield (r.doc_id, _leaf(r, r.text), top, root, _sha("".join(a + b for a, b in path)), folded, folded == root)


def _checked(docs):
    key = lambda t: tuple(str(v) for v in t)
    expected = sorted(_expected(docs.select(*LEAF_COLUMNS, "received").collect()), key=key)
    assert sorted((tuple(r) for r in verify_texts(docs, "received").collect()), key=key) == expected
    return expected


def test_manifest_against_a_plain_tree(spark):
    # Sources of one document, of whole and broken runs, and of more than one and more than 16 blocks.
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "ä": 257, "z": 4200, **{f"s{i:02d}": 2 for i in range(20)}}
    rows = [(n * 7, source, "en" if n % 3 else None, n, f"Text {n} É", f"Text {n} É" if n % 5 else f"text {n} É")
            for source, size in sizes.items() for n in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string")
    result = _checked(docs.repartition(5))
    assert sum(not r[-1] for r in result) == sum(n % 5 == 0 for size in sizes.values() for n in range(size))


def test_manifest_of_odd_rows(spark):
    odd = odd_documents(spark).selectExpr("*", "cast(null as long) as n_chars", "text as received", "1 as tree", "2 as place")
    assert all(r[-1] for r in _checked(odd))
    one = odd.where("doc_id = 5")
    assert _checked(one)[0][4] == _sha("")
    assert verify_texts(no_documents(spark).selectExpr("*", "1L as n_chars", "text as received"), "received").count() == 0


# The keys and passwords below are made up for the tests.
KNOWN = [
    ('my PassWord = "abcdefghijkl" end', "assign:3:27"),
    ("Über api_key: 0123456789abc", "assign:5:27"),
    ("secret: token = abcdefghijkl", ""),
    ("token=short", ""),
    ("AKIAABCDEFGHIJKLMN AKIASHORT", "access:0:18"),
    ("0123456789abcdef 0123456789abcde", "hex:0:16"),
    ('token="0123456789abcdef"', "assign:0:23,hex:7:23"),
    ("ſecret=abcdefghijklm", ""),
]


def test_known_secrets(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(KNOWN)], "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.secrets_in_documents(docs).collect()}
    assert [found[i].known for i in range(len(KNOWN))] == [spans for _, spans in KNOWN]
    assert (found[6].n_assign, found[6].n_access, found[6].n_hex) == (1, 0, 1)


def test_learnt_secrets_of_held_out_samples(spark):
    """Random strings in unseen encodings and lengths are found, words and identifiers are not."""
    docs = spark.createDataFrame([(i, prose(i, 300)) for i in range(40)], "doc_id long, text string")
    ratios = secrets.train(secrets.samples(docs))
    digests = [hashlib.sha512(str(i).encode()).digest() for i in range(200)]
    random = [base64.urlsafe_b64encode(d).decode().replace("-", "7").replace("_", "x")[:20 + i % 30] for i, d in enumerate(digests)]
    plain = ["_".join(prose(1000 + i, 4).replace(".", "").split()) for i in range(200)]
    texts = spark.createDataFrame([(s, True) for s in random] + [(s, False) for s in plain], "text string, secret boolean")
    rows = texts.select("secret", secrets.find_secrets(F.concat(F.lit("see é "), "text"), ratios)["spans"].alias("spans"), F.length("text").alias("n")).collect()
    assert all(r.spans == f"random:6:{6 + r.n}" for r in rows if r.secret)
    assert not any(r.spans for r in rows if not r.secret)


def test_secrets_of_odd_rows(spark):
    for docs in (odd_documents(spark), no_documents(spark)):
        rows = secrets.secrets_in_documents(docs).collect()
        assert len(rows) == docs.count() and all(r.spans == r.known == "" for r in rows)
