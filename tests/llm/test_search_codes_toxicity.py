"""Lexical search and vector codes against brute force, the toxicity model on labels it has not seen."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadlens.llm import lexical_search, toxicity, vector_codes
from tests.llm.conftest import odd_texts, prose

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(A_TO_Z)))


def best_documents(docs, items, most=10):
    """Expected (item, rank, id, score) by scoring every document for every item."""
    counts = [(i, terms(text)) for i, text in docs]
    some, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    found = []
    for item in {i for i, _ in items}:
        asked = set().union(*(terms(text) for i, text in items if i == item))
        scores = []
        for i, c in counts:
            norm = 10 + 90 * sum(c.values()) * some // total
            score = sum(math.floor(1000 * math.log((2 * some + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * norm))
                        for t in asked if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return Counter(found)


@pytest.mark.parametrize("limits", [{}, {"block_items": 2, "most": 3}])
def test_ranked_search(spark, odd_docs, limits):
    items = [(1, prose(1, 12)), (2, "one, THREE; Ñ"), (2, "der a1"), (3, ""), (4, None), (None, "little words"), (5, "?!"), (6, prose(3, 3000))]
    table = spark.createDataFrame([(i, text, "r") for i, text in items], "item_id long, text string, id string")
    got = lexical_search.rank_documents(odd_docs, table, **limits)
    assert Counter(map(tuple, got.collect())) == best_documents(odd_texts(), items, limits.get("most", 10))


def test_ranked_search_of_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.rank_documents(no_docs, items).count() == 0
    assert lexical_search.rank_documents(odd_docs, items.where("false")).count() == 0


def coded(vectors, parts, entries, rounds, scale=256):
    """Expected (codes, errors, codebooks) by comparing every part with every entry."""
    whole = np.floor(np.array(vectors) * scale).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        squares = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        index = squares.argmin(axis=2)
        for part in range(parts if left else 0):
            for entry in set(index[:, part]):
                mine = whole[index[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    return index, squares.min(axis=2).sum(axis=1), books


def test_vector_codes(spark):
    random = np.random.default_rng(3)
    vectors = (np.round(random.normal(0, 1, (400, 8)) * 4) / 4).tolist()  # coarse, so that many distances tie
    vectors[5] = vectors[9] = vectors[0]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [math.nan] * 8, 1), (1003, [math.inf] * 8, 1), (1004, [None] * 8, 1), (1005, [1.0], 1)]
    rows = [(i, [float(x) for x in v], i % 3 or None) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(odd + rows[::-1], "vec_id long, embedding array<float>, label int").repartition(5)
    codes, books = vector_codes.encode_vectors(table, parts=4, entries=40)
    index, errors, expected = coded(vectors, 4, 40, 2)
    assert (books == expected).all()
    assert {r.id: (r.code, r.error, r.label) for r in codes.collect()} == {
        i: (index[i].astype(np.uint8).tobytes().hex(), errors[i], rows[i][2]) for i in range(400)}


def test_vector_codes_of_few_rows(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0, 3.0], 1), (4, [1e30, 0.0, 0.0], None), (4, [1.0, 2.0, 3.0], None)],
                                  "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.encode_vectors(table, parts=2)
    assert books.shape == (2, 1, 2) and codes.count() == 3  # an odd length is filled up with a zero
    assert vector_codes.encode_vectors(table.where("vec_id is null"), parts=2)[0].count() == 1
    assert vector_codes.encode_vectors(table.where("false"))[0].count() == 0


def test_tree_search_visits_every_nearest_entry():
    random = np.random.default_rng(5)
    for size, width in ((1, 2), (9, 1), (64, 4), (200, 3)):
        entries, rows = random.integers(-9, 9, (size, width)), random.integers(-12, 12, (500, width))
        index, best = vector_codes.nearest_entries(rows, vector_codes.EntryTree(entries))
        squares = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (index == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


def labelled_texts():
    """Made up for the test: texts with at least two of twenty invented insults are toxic."""
    random = np.random.default_rng(7)
    rows = []
    for i in range(900):
        words, toxic = prose(1000 + i, 60).split(), int(i % 5 == 0)
        for place in random.choice(60, 3 * toxic, replace=False):
            words[place] = f"grumf{'abcdefghijklmnopqrst'[random.integers(20)]}x"
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxicity_of_unseen_texts(spark, odd_docs, no_docs):
    rows = labelled_texts()
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(3, None), (4, 7)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 3 != 0"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).select("row.doc_id", "score").collect()}
    unseen = [(scores[i] >= 0.3, toxic) for i, _, toxic in rows if i % 3 == 0]
    assert np.mean([hit for hit, toxic in unseen if toxic]) > 0.95
    assert np.mean([hit for hit, toxic in unseen if not toxic]) < 0.02
    scored = toxicity.score_toxicity(odd_docs, model)
    assert scored.select("row.*").columns == odd_docs.columns and scored.count() == len(odd_texts())
    assert scored.where((F.col("score") >= 0) & (F.col("score") <= 1)).count() == len(odd_texts())
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_without_labels_nothing_is_toxic(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for docs in (odd_docs, no_docs):
        assert toxicity.fit_toxicity(docs, none).score(pa.array(["any text", ""])).max() < 0.01


def test_voters_that_say_the_same_share_their_weight():
    random = np.random.default_rng(1)
    truth = random.random(4000) < 0.2
    votes = np.where(truth[:, None], random.random((4000, 6)) < 0.6, random.random((4000, 6)) < 0.05).astype(float)
    copied = np.concatenate([votes] + [votes[:, :1]] * 8, axis=1)  # eight more voters repeat the first
    labels = np.where(np.arange(4000) % 10 == 0, truth, np.nan)
    assert ((toxicity.posterior(copied, labels) > 0.5) == truth).mean() > 0.95
