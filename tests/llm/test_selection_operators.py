"""Neighbour search, resampling and the source audit on small made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from millrace.llm import divergence, neighbours, resampling

VECTORS = "vec_id BIGINT, embedding ARRAY<FLOAT>, rank STRING, query STRING, cell INT"
TEXTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, score STRING, row INT, term STRING"
ODD_TEXTS = ["", None, " \n", "É", "-- 12 --", "word " * 9000, "Über über ÜBER x1y2", "tail" * 3000, "tail" * 3000]


def lower(text: str | None) -> str:
    """Lower-cases A to Z only."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(count: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = [f"w{'abcdefghij'[i % 10]}{i // 10}é" if i % 7 == 0 else f"Word{i}" if i % 5 == 0 else "xyzuv"[i % 5] * (i // 5 + 1) for i in range(60)]
    return [rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.choice([3, 30, 80]))) for _ in range(count)] + ODD_TEXTS


def test_hilbert_keys_step_to_adjacent_cells():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * axes), -1).reshape(-1, axes)
        keys = neighbours.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_of_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 128)  # many blocks for few rows
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12))
    found = (centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 12)) * 0.05).astype("f4").tolist()
    found[100:1000] = [found[100]] * 900  # copies fill several blocks
    odd = [None, [], [0.0] * 12, [math.nan] * 12, [math.inf] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]
    rows = [(i, v, "r", "q", 1) for i, v in enumerate(found + odd)] + [(None, found[0], "r", "q", 1), (5, found[5], "r", "q", 1)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(6)
    result = neighbours.nearest_neighbours(spark, vectors, vectors.where("vec_id % 50 = 0")).collect()
    exact, hits, lists = np.array(found, float), 0, defaultdict(dict)
    for r in result:
        lists[r.query_id][r.rank] = (r.vec_id, r.score)
    assert set(lists) == set(range(0, 3000, 50))
    for query, near in lists.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        assert sorted(near) == list(range(1, 11)) and query not in {i for i, _ in near.values()}
        assert [near[k] for k in sorted(near)] == sorted(near.values(), key=lambda x: (x[1], x[0]))
        assert all(abs(score - distance[i]) < 1e-12 for i, score in near.values())
        distance[query] = math.inf
        hits += len({i for i, _ in near.values()} & set(np.lexsort((np.arange(3000), distance))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(lists)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(i, [float(i), 1.0], "r", "q", 1) for i in range(4)], VECTORS)
    found = neighbours.nearest_neighbours(spark, few, few.where("vec_id = 1")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 0, 1.0), (2, 2, 1.0), (3, 3, 2.0)]
    assert neighbours.nearest_neighbours(spark, few.limit(0), few).count() == 0
    assert neighbours.nearest_neighbours(spark, few, few.limit(0)).count() == 0


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def test_resampling_matches_brute_force(spark):
    texts, target = made_up_texts(300, 2), made_up_texts(20, 3)
    rows = [(i if i != 7 else None, t) for i, t in enumerate(texts)] + [(3, texts[3])] * 40
    docs = spark.createDataFrame([(i, t, "l", "s", "x", 1, "t") for i, t in rows], TEXTS).repartition(5)
    found = resampling.resample(spark, docs, spark.createDataFrame([(t,) for t in target], "text STRING"))
    corpus, wanted = (Counter(b for t in ts for b in features(t)[1]) for ts in ([t for _, t in rows], target))
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in range(10000)]
    scored = []
    for doc, text in rows:
        n_words, buckets = features(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        drawn = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        scored.append((n_words >= 20, (doc, len(buckets), weight, score)))
    eligible = sorted((r for long, r in scored if long), key=lambda r: (-r[3], r[0] is None, r[0]))
    chosen = eligible[: 25 * len(eligible) // 100]
    rest = Counter(r for _, r in scored) - Counter(chosen)
    want = Counter((*r, k + 1) for k, r in enumerate(chosen)) + Counter({(*r, None): n for r, n in rest.items()})
    assert Counter(map(tuple, found.collect())) == want


def test_cutoff_splits_ties_by_id_and_row(spark):
    rows = [(i // 3, 5 if i < 60 else 4, i) for i in range(90)] + [(None, 5, 90)]
    scored = spark.createDataFrame(rows, "doc_id BIGINT, score BIGINT, row BIGINT")
    order = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0], r[2]))
    for wanted in (0, 1, 31, 61, 62, 91, 100):
        assert {tuple(r) for r in scored.where(resampling.highest_rows(scored, wanted)).collect()} == set(order[:wanted])


def test_resampling_without_documents(spark):
    none = spark.createDataFrame([], TEXTS)
    assert resampling.resample(spark, none, none).count() == 0


def test_source_divergence_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    rng = random.Random(4)
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", None])) for i, t in enumerate(made_up_texts(200, 9))]
    rows += [(500, None, "en", "silent"), (501, "one", "fr", "only"), (502, "two", "it", "x"), (503, "two", "it", "y"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x", 1, "t") for r in rows], TEXTS).repartition(5)
    spread, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        spread[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)

    def difference(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    want = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in spread[lang].items() if n >= 10]
        groups = {source: c for (of, source), c in counts.items() if of == lang}
        share = {}
        for source, c in [*groups.items(), ("all", sum(groups.values(), Counter()))]:
            total = sum(c[t] for t in kept) + 2 * len(kept)
            share[source] = {t: 1 + 1_000_000_000 * (c[t] + 2) // total for t in kept}
        for source, c in groups.items():
            mine = share[source]
            pairs = [(-sum(difference(mine[t], share[o][t]) for t in kept), o.encode()) for o in groups if o != source]
            more = [(-difference(mine[t], share["all"][t]), t.encode()) for t in kept if c[t] and mine[t] > share["all"][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:10])):
                want += [(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)]
    assert Counter(map(tuple, divergence.source_divergence(spark, docs).collect())) == Counter(want)
    assert divergence.source_divergence(spark, docs.limit(0)).count() == 0
