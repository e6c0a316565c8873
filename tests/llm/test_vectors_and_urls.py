"""Vector links against all pairs, and URL lists against a plain loop."""

import datetime as dt
import math

import numpy as np

from roadlens.llm.embedding_links import hadamard, link_vectors
from roadlens.llm.url_lists import judge_captures


def test_hadamard_keeps_lengths_and_undoes_itself():
    x = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(hadamard(hadamard(x)), x) and np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 64))
    rows = [(i, (centres[i % 12] + rng.normal(size=64) * rng.choice([0.01, 0.1, 0.15])).astype(np.float32).tolist(), i % 3 if i % 17 else None)
            for i in range(400)]
    rows += [(1000, None, 1), (1001, [0.0] * 64, 1), (1002, [math.nan] * 64, 1), (1003, [math.inf] + [1.0] * 63, 1),
             (1004, [None] + [1.0] * 63, 1), (1005, [], 1), (1006, [1.0, 2.0], 1), (1007, [2.0, 4.0], 1), (None, rows[1][1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in link_vectors(table, slice_rows=20, bin_rows=500).collect()}
    x = np.array([r[1] for r in rows[:400]], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([-i - 1 if r[2] is None else r[2] for i, r in enumerate(rows[:400])])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 500
    assert [got[i].n_links for i in range(400)] == linked.sum(axis=1).tolist()
    least = np.arange(400)
    for _ in range(400):
        least = np.where(linked | np.eye(400, dtype=bool), least, 400).min(axis=1)
    assert [got[i].component_id for i in range(400)] == least.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (*range(1000, 1006), None))
    assert got[1007].component_id == 1006 and not got[1007].kept
    assert link_vectors(table.limit(0)).count() == 0


def test_equal_vectors_are_merged(spark):
    rng = np.random.default_rng(2)
    one = rng.normal(size=64)
    near, far = (one + rng.normal(size=64) * 0.01).tolist(), rng.normal(size=64).tolist()
    rows = [(i, one.tolist(), 1) for i in range(100, 1100)] + [(50, near, 1), (50, near, 1), (7, far, 1), (8, far, 2), (9, [0.0] * 64, 1), (10, [0.0] * 64, 1)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), slice_rows=20, bin_rows=500).collect()
    assert len(got) == len(rows)
    assert {(r.n_links, r.component_id) for r in got if r.vec_id >= 50} == {(1000, 50)}
    assert all(r.n_links == 0 and r.kept for r in got if r.vec_id < 50)


def test_lists_are_judged_as_of_the_fetch(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("spam", "Bad.com", True, day(5)), ("spam", "bad.com", False, day(10)), ("spam", "bad.com", True, day(20)),
               ("spam", "bad.com", True, day(20)), ("phish", "x.bad.com", True, day(8)), ("phish", "com", None, day(1)), (None, "com", True, day(1))]
    captures = [(1, "http://u@X.bad.com:80/a", day(4)), (2, "https://x.bad.com/a", day(5)), (3, "//x.bad.com.", day(9)),
                (4, "http://bad.com", day(10)), (5, "http://notbad.com", day(25)), (6, "http://a.b.bad.com?q", day(25)),
                (7, None, day(25)), (8, "http://bad.com", None), (9, "no url", day(25)), (2, "https://x.bad.com/a", day(5))]
    got = judge_captures(spark.createDataFrame(captures, "page_id int, url string, at timestamp"),
                         spark.createDataFrame(entries, "list string, domain string, listed boolean, since timestamp"), "page_id", "url", "at")
    assert sorted((r.page_id, r.list, r.domain, r.n_listings) for r in got.where("blocked").collect()) == [
        (2, "spam", "bad.com", 1), (2, "spam", "bad.com", 1), (3, "phish", "x.bad.com", 2), (6, "spam", "bad.com", 1)]
    assert got.count() == len(captures)
