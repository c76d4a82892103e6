"""Vector and link-graph operators against plain versions, on small made-up rows with odd ones."""

from __future__ import annotations

import math

import numpy as np
import pytest

from roamrank.llm import cap_filters, graph, host_trust, neighbours


@pytest.fixture(scope="module")
def vectors() -> dict[int, list | None]:
    rng = np.random.default_rng(5)
    found = {i: rng.normal(size=24) for i in range(300)}
    found |= {300 + i: found[i % 7] * rng.uniform(0.1, 9) + rng.normal(size=24) * 0.05 for i in range(120)}
    rows: dict[int, list | None] = {i: v.tolist() for i, v in found.items()}
    return rows | {500: None, 501: [], 502: [0.0] * 24, 503: [math.nan] * 24, 504: [None, *[1.0] * 23], 505: [math.inf] * 24, 506: [1.0, 2.0]}


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<double>").repartition(3).cache()


def test_cap_filters_find_close_vectors(table, vectors):
    ids = [i for i in vectors if i < 500]
    x = np.array([vectors[i] for i in ids])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.9
    np.fill_diagonal(close, False)
    got = {r.vec_id: r for r in cap_filters.near_duplicates(table).collect()}
    assert set(got) == set(vectors)
    found = np.array([got[i].n_links for i in ids])
    assert (found <= close.sum(1)).all() and found.sum() >= 0.97 * close.sum()
    for i in range(7):
        assert got[300 + i].component_id == i
    for i in range(500, 507):
        assert (got[i].n_links, got[i].component_id) == (0, i)
    assert cap_filters.near_duplicates(table.where("false")).count() == 0


@pytest.mark.parametrize("size", [4, 16, 64, 96, 128, 768])
def test_pairs_at_the_least_cosine_share_a_filter_at_any_length(size):
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(2, 1000, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y = 0.9 * x + math.sqrt(1 - 0.9**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    shared = [len(np.intersect1d(a, b)) > 0 for a, b in zip(cap_filters.filters_of(x), cap_filters.filters_of(y))]
    assert np.mean(shared) >= 0.98


def test_links_are_counted_once_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(cap_filters, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(6)
    centre = rng.normal(size=16)
    rows = [(i, (centre + 0.01 * rng.normal(size=16)).tolist()) for i in range(90)]
    got = cap_filters.near_duplicates(spark.createDataFrame(rows, "vec_id long, vector array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(89, 0)}


def test_copies_count_as_links(spark):
    rows = [(i, [1.0, 2.0]) for i in range(5, 30)] + [(40, [1.0, 2.1]), (2, [2.0, 4.0]), (50, [-1.0, 2.0]), (50, [-1.0, 2.0]), (60, [0.0, 0.0])]
    got = cap_filters.near_duplicates(spark.createDataFrame(rows, "vec_id long, vector array<double>")).collect()
    linked = {i: (26, 2) for i in [*range(5, 30), 40, 2]}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == linked | {50: (0, 50), 60: (0, 60)}
    assert len(got) == len(linked) + 2


def test_neighbours_equal_brute_force(table, vectors):
    ids = np.array([i for i in vectors if i < 500])
    x = np.array([vectors[i] for i in ids])
    found = neighbours.search(table, table.where("vec_id % 20 = 0"), k=5).toPandas().sort_values(["query_id", "rank"])
    right = 0
    for query, rows in found.groupby("query_id"):
        if query == 500:
            continue
        distance = np.sqrt(((x - vectors[query]) ** 2).sum(1))
        distance[ids == query] = np.inf
        order = np.lexsort((ids, distance))[:5]
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5]
        assert rows.score.is_monotonic_increasing
        right += len(set(ids[order]) & set(rows.vec_id))
    assert right >= 0.95 * 5 * len([i for i in ids if i % 20 == 0])
    assert found[found.query_id >= 500].empty


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_pages_are_judged_by_rule_then_by_host(spark):
    link = '<a href="https://{}/x">'
    pages = [
        (1, "https://A.example.org/en/9?q", "", "a.example.org", "/en/9", "org/", "allow"),
        (2, "http://example.org/en/1#top", "", "example.org", "/en/1", "example.org/en/1", "block"),
        (3, "http://bad.com/de/1", "", "bad.com", "/de/1", "com/de/", "block"),
        (4, "http://friend.net/", link.format("BAD.com"), "friend.net", "/", None, "block"),
        (5, "http://fine.net", "", "fine.net", "", None, "allow"),
        (6, "http://a.example.org/", link.format("fine.net"), "a.example.org", "/", "org/", "allow"),
        (7, None, None, "", "", None, "allow"),
        (8, "no address", "", "", "", None, "allow"),
        (9, "x://xcom/de/", None, "xcom", "/de/", None, "allow"),
    ]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    got = {tuple(r) for r in host_trust.judge(table).collect()}
    assert got == {(p[0], *p[3:]) for p in pages}
    assert host_trust.judge(table.where("false")).count() == 0


def test_distrust_passes_domains_without_pages(spark):
    pages = [(1, "http://bad.net/de/1", ""), (2, "http://www.a.b.bad.net/1", ""), (3, "http://www.a.b.fine.net/1", "")]
    pages += [(4, "http://10.1.2.3/1", ""), (5, "http://10.9.2.3/1", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in host_trust.judge(table, {"bad.net/de/": "block", "10.1.2.3/": "block"}).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "allow"}
