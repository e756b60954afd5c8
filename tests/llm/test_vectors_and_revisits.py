"""Vector searches against brute force, and revisits of archived pages."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from creditwh.llm import revisits
from creditwh.llm.projected_search import nearest_by_projection
from creditwh.llm.segment_search import exact_top_vectors, segment_statistics

COLUMNS = "vec_id long, embedding array<float>, score double"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors around a few centres, with copies and unusable ones."""
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((8, 16))[rng.integers(0, 8, 600)] + 0.3 * rng.standard_normal((600, 16))
    rows[100:160] = rows[100]
    rows = [(i, row.astype(np.float32).tolist(), 0.0) for i, row in enumerate(rows)]
    bad = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, vector, 0.0) for i, vector in enumerate(bad)] + [(2000, [0.0] * 16, 0.0), (None, rows[0][1], 0.0)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def expected(vectors, change, zeros: bool, k: int):
    rows = sorted((r.vec_id, r.embedding) for r in vectors.collect() if r.vec_id is not None and r.vec_id < 1000 or r.vec_id == 2000)
    ids = np.array([i for i, _ in rows if zeros or i != 2000])
    matrix = change(np.array([v for i, v in rows if zeros or i != 2000], float))
    out = {}
    for at in np.flatnonzero(ids % 20 == 0):
        scores = (matrix * matrix[at]).sum(axis=1)
        order = [n for n in np.lexsort((ids, -scores)) if n != at][:k]
        out[int(ids[at])] = [(int(ids[n]), scores[n]) for n in order]
    return out


def found(result):
    out: dict[int, list] = {}
    for r in result.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_exact_search_equals_brute_force(vectors):
    got = found(exact_top_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20))
    got.pop(1000 + 5, None)
    assert got == expected(vectors, lambda x: np.floor(64 * x), True, 20)


def test_projected_search_finds_nearly_all(vectors):
    got = found(nearest_by_projection(vectors, vectors.filter("vec_id % 20 = 0"), k=20))
    want = expected(vectors, lambda x: x, False, 20)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)


def test_repeated_rows_take_no_places(spark):
    # Made-up vectors: every row stands there three times, and id 7 also has 40 vectors close to the query.
    rng = np.random.default_rng(6)
    rows = [(i, [10.0 - 0.125 * i, *rng.integers(-1, 2, 3).astype(float).tolist()], 0.0) for i in range(60)]
    rows += [(7, [20.0 + i, 0.0, 0.0, 0.0], 0.0) for i in range(40)]
    rows += [(100 + i, [9.0, 0.0, 0.0, 0.0], 0.0) for i in range(30)]
    vectors = spark.createDataFrame(3 * rows, COLUMNS).coalesce(1)
    asked = np.array(rows[0][1])
    best: dict[int, float] = {}
    for i, row, _ in rows[1:]:
        best[i] = max(best.get(i, -np.inf), float(np.array(row) @ asked))
    want = sorted(best.items(), key=lambda item: (-item[1], item[0]))[:20]
    query = vectors.filter("vec_id = 0")
    assert found(exact_top_vectors(vectors, query, k=20, scale=8)) == {0: [(i, 64 * score) for i, score in want]}
    assert found(nearest_by_projection(vectors, query, k=20)) == {0: want}


def test_searches_of_nothing(vectors):
    for search in (exact_top_vectors, nearest_by_projection):
        assert search(vectors.limit(0), vectors).count() == 0
        assert search(vectors, vectors.limit(0)).count() == 0


def test_segment_statistics_bound_the_inner_product():
    rows = np.random.default_rng(1).standard_normal((50, 13))
    for segments in (1, 4, 16):
        statistics = segment_statistics(rows, segments)
        assert (statistics @ statistics.T >= rows @ rows.T - 1e-9).all()


def test_revisits_take_the_latest_earlier_response(spark):
    def record(i, kind, url, day, etag, body=None, status=None):
        headers = f"ETag: {etag}\r\nContent-Type: text/html\r\nDate: {day}\r\nX-A: {i}\r\n" if etag else None
        date = datetime(2024, 1, day) if day else None
        return (i, kind, url, date, status or (200 if kind == "response" else 304), headers, body, "extra")

    # Made-up archive records.
    rows = [
        record(1, "response", "HTTP://A.com:80", 1, '"v1"', "old"),
        record(2, "response", "http://a.com/", 3, '"v2"', "new"),
        record(3, "response", "http://a.com/", 4, '"v3"', None, 500),
        record(4, "revisit", "http://a.com/#top", 2, 'W/"v1"'),
        record(5, "revisit", "http://a.com/", 9, '"v2"'),
        record(6, "revisit", "http://a.com/", 9, '"v1"'),
        record(7, "revisit", "http://a.com/", 1, '"v1"'),
        record(8, "revisit", None, 5, '"v1"'),
        record(9, "revisit", "http://a.com/", None, '"v1"'),
        record(10, "revisit", "http://a.com/", 9, None),
    ]
    schema = "record_id long, type string, url string, date timestamp, status int, headers string, payload string, response_id string"
    records = spark.createDataFrame(rows, schema)
    got = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    none = "no earlier response"
    assert {i: (r.outcome, r.response_id, r.payload) for i, r in got.items()} == {
        4: ("resolved", 1, "old"),
        5: ("resolved", 2, "new"),
        6: ("validators differ", 2, None),
        7: (none, None, None),
        8: (none, None, None),
        9: (none, None, None),
        10: ("no validator", 2, None),
    }
    assert got[5].headers == {"etag": '"v2"', "content-type": "text/html", "date": "9", "x-a": "2"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0
