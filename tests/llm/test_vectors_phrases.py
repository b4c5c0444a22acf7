"""Whitening, near-duplicate embeddings and collocations against versions that look at everything at once."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tremorflow.llm import collocations, vector_dedup, whitening

VECTORS = "vec_id bigint, embedding array<float>, label int, key string, x string"


def table(spark, rows):
    """Vectors with two columns that bear the names of working columns."""
    return spark.createDataFrame([(i, v, label, "other", None) for i, v, label in rows], VECTORS).repartition(5)


def near_copies(rng, vector, cosine):
    side = rng.standard_normal(len(vector))
    side -= (side @ vector) * vector
    return cosine * vector + np.sqrt(1 - cosine ** 2) * side / np.linalg.norm(side)


def unit(rng, width=64):
    v = rng.standard_normal(width)
    return v / np.linalg.norm(v)


ODD = [(9_001, None, 1), (9_002, [0.5, None] + [0.1] * 62, 1), (9_003, [float("nan")] * 64, 1), (9_004, [float("inf")] + [0.0] * 63, 1)]


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.standard_normal(64) * np.linspace(2, 0.5, 64)).tolist(), 1) for i in range(400)]
    rows += [(i + 1_000, rows[0][1], 1) for i in range(150)] + [(5_000, [1.0] * 60, 1), (None, rows[3][1], None)]
    got = whitening.whiten(table(spark, rows + ODD)).toPandas()
    x = np.array([np.floor(256 * np.float32(v + [0.0] * (64 - len(v))).astype(float)) for _, v, _ in rows])
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(rows) and set(got["n"]) == {len(fit)} and got["identity_error"].max() < 1e-9
    want = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    sums = fit.sum(axis=0)
    for component in range(4):
        part = got[got["component"] == component + 1].set_index("vec_id")
        found = part["whitened"].loc[[r[0] for r in rows[:-1]]].to_numpy()
        assert min(abs(found - want[:-1, component]).max(), abs(found + want[:-1, component]).max()) < 1e-9
        assert part["explained"].iloc[0] == pytest.approx(values[::-1][component] / values.sum(), rel=1e-9)
        assert [int(d) for d in part["deviation"].loc[[r[0] for r in rows[:-1]]]] == [int(((len(fit) * v - sums) ** 2).sum()) for v in x[:-1]]


def test_whitening_without_variance_and_with_huge_components(spark):
    assert whitening.whiten(table(spark, ODD)).count() == 0
    assert whitening.whiten(table(spark, [(1, [], 1)])).count() == 0
    same = whitening.whiten(table(spark, [(i, [0.25, 0.5], 1) for i in range(3)])).collect()
    assert len(same) == 6 and all(r.whitened is None and r.explained is None and r.deviation == 0 for r in same)
    flat = whitening.whiten(table(spark, [(i, [float(i), 1.0, 1.0], 1) for i in range(4)])).collect()
    assert {(r.component, r.whitened is None) for r in flat} == {(1, False), (2, True), (3, True)}
    huge = whitening.whiten(table(spark, [(1, [3e15, 0.0], 1), (2, [0.0, 0.0], 1)])).collect()
    assert {int(r.deviation) for r in huge} == {(256 * int(np.float32(3e15))) ** 2}


@pytest.mark.parametrize("matrix", [np.eye(6), np.diag([5.0, 5, 5, 1, 1, 0]), np.zeros((4, 4)), np.array([[2.0]]),
                                    np.array([[2.0, 1], [1, 2]]), np.ones((5, 5)) + np.diag([0, 0, 0, 1e-9, 2e-9])])
def test_leading_components_of_special_matrices(matrix):
    count = min(4, len(matrix))
    values, vectors = whitening.leading_components(matrix, count)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13) and np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)


def all_links(rows, least=0.93):
    """Links of every vector by comparing all pairs."""
    links = {i: set() for i, _, _ in rows}
    usable = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows
              if v is not None and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    for n, (i, v, label) in enumerate(usable):
        for j, w, other in usable[n + 1:]:
            if label == other and v @ w / np.sqrt((v @ v) * (w @ w)) >= least:
                links[i].add(j)
                links[j].add(i)
    return links


@pytest.mark.parametrize("piece", [vector_dedup.PIECE, 16])
def test_near_duplicate_vectors_match_all_pairs(spark, piece):
    rng = np.random.default_rng(5)
    centre, rows = unit(rng), []
    rows += [(i, (near_copies(rng, centre, 0.99) * (1 + i % 3)).tolist(), 1) for i in range(120)]
    rows += [(200 + i, centre.tolist(), 1 + i % 2) for i in range(40)]
    rows += [(300 + i, unit(rng).tolist(), 1) for i in range(150)]
    rows += [(500 + i, near_copies(rng, np.array(rows[200 + i][1]), 0.97).tolist(), 1) for i in range(60)]
    rows += [(700, centre.tolist(), None), (701, [0.0] * 64, 1), (702, [0.0] * 64, 1), *ODD]
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table(spark, rows), piece=piece).collect()}
    links = all_links(rows)
    assert {i: r.n_links for i, r in got.items()} == {i: len(found) for i, found in links.items()}
    for i in links:
        group, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - group
            group |= new
        assert got[i].component_id == min(group) and got[i].kept == (i == min(group))


def test_near_duplicate_vectors_recall_just_above_the_least_cosine(spark):
    rng = np.random.default_rng(8)
    rows = [(i, unit(rng).tolist(), 1) for i in range(1_500)]
    rows += [(i + 10_000, near_copies(rng, np.array(v), 0.931).tolist(), 1) for i, v, _ in rows]
    found = vector_dedup.near_duplicate_vectors(table(spark, rows)).filter("n_links > 0").count()
    assert 0.93 * len(rows) < found <= len(rows)


def test_near_duplicate_vectors_of_odd_tables(spark):
    assert vector_dedup.near_duplicate_vectors(table(spark, [])).count() == 0
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0], 1), (None, None, None)]
    got = vector_dedup.near_duplicate_vectors(table(spark, rows)).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id, r.kept) for r in got) == Counter(
        {(1, 2, 1, True): 2, (None, 2, 1, False): 1, (None, 0, None, True): 1})


def phrases_by_counting(rows, least, longest=5, top=2_000):
    """Every phrase counted on its own."""
    counts, total = defaultdict(Counter), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inner = {p[i:i + size] for p, n in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                 if n >= f[p[i:i + size]]}
        found = []
        for p, a in frequent.items():
            if p not in inner:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out[lang, rank] = (p.decode(), -a, left, right, total[lang], -score)
    return out


def phrase_rows(found):
    return {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in found.collect()}


def test_collocations_match_plain_counts(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vocabulary = ["the", "The", "ground", "shook", "a\x00b", "ÄRGER", "über", "地震", "of", "x", " ", "\x85y"]
    signs = [" ", "  ", "\t", " ", " ", " ", ". ", ",", "\n", "\r\n", "! "]
    def text(size):
        return "".join(w + s for w, s in zip(rng.choice(vocabulary, size), rng.choice(signs, size)))
    rows = [(text(int(rng.integers(0, 60))), str(lang)) for lang in rng.choice(["en", "de"], 150)]
    rows += [("one two three four five six seven eight nine ten", "en")] * 12 + [("the " * 3_000, "en"), (None, "en"), ("", None), ("ab cd " * 9, None), ("...,,", "fr")]
    docs = spark.createDataFrame([(t, lang, "clash", 1) for t, lang in rows], "text string, lang string, phrase string, n int").repartition(4)
    want = phrases_by_counting(rows, 5)
    assert phrase_rows(collocations.collocations(docs, least=5)) == want and len(want) > 100
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 64)
    assert phrase_rows(collocations.collocations(docs, least=5, top=7)) == {k: v for k, v in want.items() if k[1] <= 7}


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
