"""Graph, sketch and text jobs checked against brute-force versions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb

from marquee.functions.text import fold_title
from marquee.operators import similarity
from marquee.plans import sketch_reports


def _casts(folder):
    rows = duckdb.connect().execute(
        f"SELECT movie_id, cast_raw FROM read_parquet('{folder}/credits.parquet')").fetchall()
    return [(m, [e["name"] for e in json.loads(c)]) for m, c in rows]


def _components(casts):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, names in casts:
        for n in names:
            find(n)
        for a, b in zip(names, names[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _small_casts(credits_of, table_folder, movies_of):
    # Two clusters joined through film 2, a separate pair, and a loner.
    casts = {1: ["a", "b"], 2: ["b", "c"], 3: ["c", "d"], 4: ["x", "y"], 5: ["z"], 6: ["d", "a"]}
    credits = credits_of([{"movie_id": m, "cast_raw": json.dumps([{"name": n, "order": i}
                                                                  for i, n in enumerate(ns)])}
                          for m, ns in casts.items()])
    return table_folder(credits=credits, movies=movies_of([{"movie_id": 1}])), casts


def test_approx_percentiles_within_rank_tolerance(spark, small_dir):
    values = sorted(v for (v,) in duckdb.connect().execute(
        f"SELECT vote_average FROM read_parquet('{small_dir}/movies.parquet') "
        "WHERE vote_count > 500 AND vote_average IS NOT NULL").fetchall())
    n = len(values)
    rows = sketch_reports.approx_rating_percentiles(spark, small_dir).collect()
    assert len(rows) == 99
    for r in rows:
        p = float(r.p)
        below = sum(1 for v in values if v < r.vote_average)
        equal = sum(1 for v in values if v == r.vote_average)
        assert r.vote_average in values
        assert below <= p * n + 0.01 * n and below + equal >= p * n - 0.01 * n


def test_approx_distinct_people_within_five_percent(spark, small_dir):
    con = duckdb.connect()
    exact = dict(con.execute(f"""
        WITH g AS (SELECT DISTINCT movie_id, CAST(e.id AS INTEGER) AS gid, e.name AS gname FROM
                   (SELECT movie_id, unnest(from_json(genres_raw, '[{{"id":"VARCHAR","name":"VARCHAR"}}]')) AS e
                    FROM read_parquet('{small_dir}/movies.parquet'))),
             names AS (SELECT gid, min(gname) AS genre_name FROM g GROUP BY gid),
             c AS (SELECT movie_id, e.name AS actor FROM
                   (SELECT movie_id, unnest(from_json(cast_raw, '[{{"name":"VARCHAR"}}]')) AS e
                    FROM read_parquet('{small_dir}/credits.parquet')))
        SELECT genre_name, count(DISTINCT actor) FROM c JOIN g USING (movie_id) JOIN names USING (gid)
        GROUP BY genre_name""").fetchall())
    got = {r.genre_name: r.approx_people
           for r in sketch_reports.approx_distinct_people_per_genre(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for g, true in exact.items():
        assert abs(got[g] - true) <= 0.05 * true


def test_frequent_actors_guarantees(spark, small_dir):
    items = Counter()
    seen = set()
    for m, raw in duckdb.connect().execute(
            f"SELECT movie_id, cast_raw FROM read_parquet('{small_dir}/credits.parquet')").fetchall():
        if (m, raw) in seen:
            continue
        seen.add((m, raw))
        for e in json.loads(raw):
            order = e.get("order")
            if order is not None and int(order) < 3:
                items[e["name"]] += 1
    n = sum(items.values())
    got = {r.actor_name: r.estimated_credits
           for r in sketch_reports.approx_frequent_actors(spark, small_dir).collect()}
    for name, count in items.items():
        if count > 0.001 * n:
            assert name in got
        if count < 0.0005 * n:
            assert name not in got
    for name, est in got.items():
        assert items[name] - 0.0005 * n <= est <= items[name]


def test_title_folding_laws():
    assert fold_title("  The  Quiet\tMirror ") == fold_title("the quiet mirror")
    assert fold_title("STRASSE") == fold_title("straße")
    assert fold_title("Café") != fold_title("Cafe")
    assert fold_title("Café") == fold_title("Café")


def test_title_duplicates_small(spark, movies_of, table_folder):
    folder = table_folder(movies=movies_of([
        {"movie_id": 1, "title": "The  Film"}, {"movie_id": 2, "title": "the film "},
        {"movie_id": 2, "title": "the film "}, {"movie_id": 3, "title": "Thé Film"},
        {"movie_id": 4, "title": "Other"}]))
    rows = [tuple(r) for r in sketch_reports.title_duplicates(spark, folder).collect()]
    assert rows == [("the film", 2, [1, 2])]


def test_percentile_values_are_decimals(spark, small_dir):
    row = sketch_reports.approx_rating_percentiles(spark, small_dir).first()
    assert isinstance(row.p, Decimal) and isinstance(row.vote_average, Decimal)


def _keyword_sets(rows):
    """Brute-force keyword sets: distinct integer ids per film, empty lists left out."""
    sets = defaultdict(set)
    for movie_id, raw in rows:
        if raw is None:
            continue
        for e in json.loads(raw):
            if e.get("id") is not None:
                sets[movie_id].add(int(e["id"]))
    return {m: s for m, s in sets.items() if s}


def _similar_by_brute_force(sets, threshold=0.5):
    ids = sorted(sets)
    pairs = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(sets[a] & sets[b])
            union = len(sets[a] | sets[b])
            if shared >= threshold * union:
                jaccard = (Decimal(shared) / Decimal(union)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
                pairs[(a, b)] = (shared, jaccard)
    return pairs


def _keyword_pairs(spark, folder):
    rows = sketch_reports.similar_movies_by_keywords(spark, folder).collect()
    got = {(r.movie_id_a, r.movie_id_b): (r.shared, r.jaccard) for r in rows}
    assert len(got) == len(rows)
    assert all(a < b for a, b in got)
    return got


def test_keyword_similarity_small(spark, movies_of, table_folder):
    def kw(*ids):
        return json.dumps([{"id": i, "name": f"k{i}"} for i in ids])
    rows = [
        (1, kw(1, 2, 3, 4)),
        (2, kw(1, 2, 3, 5)),          # 3 shared of 5: 0.6
        (3, kw("1", "2", 2)),         # ids as text and a repeated id: {1, 2}, exactly 0.5 with 1 and 2
        (4, "[]"), (5, None),         # no keywords: no pairs
        (6, kw(7, 8)), (6, kw(7, 8)), (7, kw(8, 7)),   # a repeated film row; identical sets
        (8, kw(9)),
        (9, kw(1, 9, 10)),            # 1/4 with film 3: below the threshold
        (10, kw(7, 8, 11)),           # 2/3 with films 6 and 7
        (11, kw(11, 8, 7)),           # the same set as film 10, listed in another order
    ]
    folder = table_folder(movies=movies_of([{"movie_id": m, "keywords_raw": k} for m, k in rows]))
    expected = _similar_by_brute_force(_keyword_sets(rows))
    assert {(1, 3), (6, 7), (10, 11), (6, 11), (7, 10)} <= set(expected)
    assert _keyword_pairs(spark, folder) == expected


def test_keyword_similarity_matches_brute_force(spark, mid_dir):
    folder = mid_dir
    rows = duckdb.connect().execute(
        f"SELECT movie_id, keywords_raw FROM read_parquet('{folder}/movies.parquet')").fetchall()
    expected = _similar_by_brute_force(_keyword_sets(rows))
    got = _keyword_pairs(spark, folder)
    assert all(expected.get(pair) == value for pair, value in got.items())
    assert len(got) >= 0.95 * len(expected)


def _walk_pagerank_by_solve(casts, damping=0.85):
    """Exact ranks of the actor -> film -> co-star walk, by a dense linear solve."""
    import numpy as np
    members = defaultdict(set)
    for m, names in casts:
        members[m].update(names)
    films = {m: sorted(names) for m, names in members.items() if len(names) > 1}
    actors = sorted({a for names in films.values() for a in names})
    index = {a: i for i, a in enumerate(actors)}
    shared = Counter(a for names in films.values() for a in names)
    n = len(actors)
    step = np.zeros((n, n))
    for names in films.values():
        for u in names:
            for v in names:
                if u != v:
                    step[index[u], index[v]] += 1.0 / (shared[u] * (len(names) - 1))
    ranks = np.linalg.solve(np.eye(n) - damping * step.T, np.full(n, (1 - damping) / n))
    return {a: (ranks[index[a]], shared[a]) for a in actors}


def _assert_ranks_close(got, want):
    assert set(got) == set(want)
    assert abs(sum(r for r, _ in got.values()) - 1) < 1e-9
    for name, (rank, films) in want.items():
        assert got[name][1] == films
        assert abs(got[name][0] - rank) <= 1e-6 * rank


def test_similar_pairs_verifies_candidates_before_they_are_shuffled(spark, monkeypatch):
    """Two similar sets held by many items, in several blocks, give every pair once."""
    monkeypatch.setattr(similarity, "BLOCK_ITEMS", 7)
    members = {i: [1, 2, 3] if i % 2 else [1, 2, 3, 4] for i in range(40)} | {40: [8, 9]}
    found = similarity.similar_pairs(spark.createDataFrame(list(members.items()), "id long, members array<int>"), "id", "members", 0.5)
    assert sorted((r.id_a, r.id_b, r.shared, r.union) for r in found.collect()) == [
        (a, b, 4 if a % 2 + b % 2 == 0 else 3, 3 if a % 2 and b % 2 else 4) for a in range(40) for b in range(a + 1, 40)]
    pairs = similarity._similar_set_pairs(spark.createDataFrame([(1, [1, 2]), (2, [1, 3])], "set_id long, members array<int>"), 0.5, 25, 2)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and pairs.count() == 0
