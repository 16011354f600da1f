"""Clusters, fingerprint groups and source comparisons against brute force."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import xxhash

from vintagepanel.llm import golay_simhash, pivot_clusters, source_divergence

#: Made-up words for made-up documents.
WORDS = "ba ke lo mi tu ran sel dor vi ga pon tir".split()


def made_up(pick: random.Random, words: int) -> str:
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(words))


# ------------------------------------------------------------ clusters


def brute_clusters(rows, k, rounds, d):
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == d and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(points, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [p for _, p in first]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, p in points:
            groups.setdefault(nearest(p)[1], []).append(p)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    out = [(i, *nearest(p)) for i, p in points]
    inertia = Counter()
    for _, distance, n in out:
        inertia[n] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, distance, inertia[n], sum(inertia.values()), digest[n]) for i, distance, n in out)


def test_clusters_equal_plain_k_means(spark):
    pick = np.random.default_rng(1)
    x = pick.standard_normal((300, 8)) * 0.3 + pick.integers(0, 4, 300)[:, None]
    # Made-up odd rows: copies, a repeated row, ties between centroids, and vectors that take no part.
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400 + i, x[5].tolist()) for i in range(40)] + [(7, x[7].tolist())]
    rows += [(500, [0.0] * 8), (501, None), (502, [None] + [0.1] * 7), (503, [float("nan")] * 8), (504, [float("inf")] * 8), (505, [0.5] * 9), (506, [])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = sorted(map(tuple, pivot_clusters.cluster(vectors, k=12, rounds=4, dimensions=8).collect()))
    assert found == brute_clusters(rows, 12, 4, 8)


def test_fewer_vectors_than_clusters_and_none(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25]), (3, [-1.0, 2.0])], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in pivot_clusters.cluster(vectors, dimensions=2).collect()}
    assert found[1].cluster == found[2].cluster != found[3].cluster and {r.inertia for r in found.values()} == {0}
    assert pivot_clusters.cluster(vectors.limit(0), dimensions=2).columns == pivot_clusters.cluster(vectors, dimensions=2).columns
    assert pivot_clusters.cluster(vectors, dimensions=3).count() == 0


def test_bounds_never_skip_the_nearest_centroid():
    pick = np.random.default_rng(2)
    for spread in (3, 300, 1 << 26):
        points, centroids = pick.integers(-spread, spread, (500, 6)), pick.integers(-spread, spread, (30, 6))
        pivots = pivot_clusters.choose_pivots(centroids, 5)
        to_pivots = pivot_clusters.pivot_distances(points, pivots), pivot_clusters.pivot_distances(centroids, pivots)
        label, best = pivot_clusters.nearest_centroids(points, to_pivots[0], centroids, to_pivots[1])
        exact = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (label == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()


# -------------------------------------------------------- fingerprints


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + size]).encode(), 42) for k in range(len(words) - size + 1)] if words else []
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64)) if hashes else 0


def components(ids: list[int], linked) -> dict[int, int]:
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in itertools.combinations(ids, 2):
            if linked(a, b):
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints_within_three_bits_always_share_a_key():
    pick = np.random.default_rng(3)
    wrong = [sum(1 << b for b in bits) for n in range(4) for bits in itertools.combinations(range(64), n)]
    base = pick.integers(0, 1 << 63, len(wrong), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    near = base ^ np.array(wrong, dtype=np.uint64)
    sets = []
    for prints in (base, near):
        rows, key = golay_simhash.keys(prints)
        sets.append(set(zip(rows.tolist(), key.tolist())))
    assert {row for row, _ in sets[0] & sets[1]} == set(range(len(wrong)))


def test_similar_fingerprints_equal_brute_force(spark, monkeypatch):
    pick = random.Random(4)
    texts = {i: made_up(pick, pick.choice((1, 2, 3, 40, 300))) for i in range(60)}
    for i in range(60, 130):  # near copies: one word of a long text changed
        words = texts[7 if i < 100 else 9].split() or ["x"]
        words = (words * 300)[:300]
        words[pick.randrange(300)] = "new"
        texts[i] = "\t".join(words).upper()
    texts |= {200: None, 201: "", 202: " \n", 203: texts[3], 204: "Ünï  x", 205: "ÜNï  X", 206: "a " * 70_000}
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    root = components(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, key string")
    want = sorted((i, f"{prints[i]:016x}", root[i]) for i in texts)
    assert sorted(map(tuple, golay_simhash.near_duplicates(rows).collect())) == want
    assert len({r for r in root.values()}) < 100
    # The same where nearly every key counts as large.
    monkeypatch.setattr(golay_simhash, "SMALL_GROUP", 1)
    monkeypatch.setattr(golay_simhash, "BLOCK", 10)
    assert sorted(map(tuple, golay_simhash.near_duplicates(rows).collect())) == want
    assert golay_simhash.near_duplicates(rows.limit(0)).count() == 0


# -------------------------------------------------- source divergence


def brute_divergence(rows):
    docs = [tuple(v or "" for v in row) for row in rows]
    out = []
    for lang in {d[1] for d in docs}:
        terms = [(source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))) for text, held, source in docs if held == lang]
        seen = Counter(t for _, found in terms for t in set(found))
        kept = [t for t, n in seen.items() if n >= 10]
        count = {source: Counter() for source, _ in terms}
        for source, found in terms:
            count[source].update(t for t in found if seen[t] >= 10)

        def shares(counts):
            return {t: 1 + 10**9 * (counts[t] + 2) // (sum(counts.values()) + 2 * len(kept)) for t in kept}

        of = {source: shares(c) for source, c in count.items()}
        whole = shares(sum(count.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in of.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other) for other, q in of.items() if other != source]
            top = [(-apart(p[t], whole[t]), t) for t in kept if count[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(top)[:10])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_source_divergence_equals_brute_force(spark):
    pick = random.Random(5)
    rows = [(made_up(pick, pick.choice((0, 5, 60))), pick.choice(("en", "de")), pick.choice("abcd")) for _ in range(200)]
    rows += [(rows[0][0] + " Ünï-ba_ke 12x", "en", pick.choice(("a", "e"))) for _ in range(30)]
    rows += [(None, "en", "f"), ("ba", None, None), ("ba", None, "x"), (None, None, "y"), ("12 !", "fr", "a"), ("!", "fr", "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(4)
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == brute_divergence(rows)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0
