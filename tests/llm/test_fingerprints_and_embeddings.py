"""SimHash groups, hard negatives and whitening on small rows, against plain comparisons."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quayside.llm import hard_negatives as H
from quayside.llm.fingerprints import fingerprint_groups, similar_fingerprints
from quayside.llm.graph import connected_components
from quayside.llm.whitening import Spectrum, fit_whitening, whiten


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 4] for i in range(len(words) - 3)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, radius):
    """The smallest id that links lead to, for each id."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= radius and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_fingerprint_groups_equal_a_full_comparison(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(6)]
    texts = [None, "", " \t\n", "One", "one", "ÄB two\x0bthree", "a b c d", "a b c d a b c d", "long " * 30_000]
    for text in base:
        near = text.split()
        near[200] = "changed"
        texts += [text, text.upper(), " ".join(near), text + " end"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = {r.doc_id: (r.bits & (2**64 - 1), r.component_id) for r in fingerprint_groups(spark, frame).collect()}
    prints = {i: _simhash(t) for i, t, _ in rows}
    root = _groups(prints, 4)
    assert got == {i: (prints[i], root[i]) for i in prints}
    assert len(set(root.values())) < len(rows) - 6


def test_fingerprint_groups_of_odd_rows(spark):
    schema = "doc_id long, text string"
    assert fingerprint_groups(spark, spark.createDataFrame([], schema), 4).count() == 0
    rows = fingerprint_groups(spark, spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (None, "other words here")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 7), (7, 7), (7, 7)]


def test_tiles_miss_no_pair_within_the_radius(spark):
    rng = random.Random(5)
    prints = [0, 2**64 - 1] + [rng.getrandbits(64) for _ in range(60)]
    for p in prints[:40]:
        prints.append(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints})
    links = similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "bits long"))
    got = {p: p for p in prints} | {r.node: r.root for r in connected_components(spark, links).collect()}
    assert got == {p: r for p, r in _groups_signed(prints).items()}


def _groups_signed(prints):
    unsigned = {p: p & (2**64 - 1) for p in prints}
    return _groups(unsigned, 4)


def test_components_with_a_hub(spark):
    edges = [(0, i) for i in range(1, 700)] + [(i, i + 1) for i in range(1000, 1040)] + [(699, 1000), (2000, 2001), (5, 5)]
    got = {r.node: r.root for r in connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in [*range(700), *range(1000, 1041)]} | {2000: 2000, 2001: 2000}


def _expected_negatives(rows, is_anchor, k=5):
    out = set()
    for a, label, vector in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(near)}
    return out


@pytest.mark.parametrize("width", [2, 12])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, width):
    monkeypatch.setattr(H, "BUCKET_ROWS", 40)
    rng = random.Random(width)
    rows = [(i, i % 3, [int(rng.gauss(0, 60) * (1 + i % 7)) for _ in range(width)]) for i in range(300)]
    rows += [(300 + i, 1, rows[4][2]) for i in range(8)] + [(308, 2, rows[4][2]), (309, 0, [0] * width), (310, 77, rows[9][2])]
    odd = [(400, None, rows[0][2]), (401, 1, None), (None, 1, rows[0][2]), rows[3]]
    frame = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>").repartition(5)
    got = [tuple(r) for r in H.hard_negatives(spark, frame, F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected_negatives(rows, lambda i: i % 10 == 0)


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert H.hard_negatives(spark, empty, F.col("id") > 0).count() == 0
    alone = spark.createDataFrame([(1, 1, [3])], empty.schema)
    assert H.hard_negatives(spark, alone, F.col("id") > 0).count() == 0


@pytest.mark.parametrize("case", ["plain", "constant columns", "equal columns", "few distinct rows", "one column"])
def test_rank_one_updates_follow_the_scatter(case):
    rows = np.floor(np.random.default_rng(2).normal(size=(120, 1 if case == "one column" else 9)) * 50)
    if case == "constant columns":
        rows[:, 2:5] = 7
    if case == "equal columns":
        rows[:, 3] = rows[:, 4]
    if case == "few distinct rows":
        rows = np.repeat(rows[:3], 40, axis=0)
    held = Spectrum.empty(rows.shape[1])
    for row in rows:
        held.add(1, row, [])
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    assert np.allclose(held.mean, rows.mean(axis=0))
    assert np.allclose((held.basis * held.values) @ held.basis.T, scatter, atol=1e-9 * scatter.max())
    assert np.allclose(held.basis.T @ held.basis, np.eye(len(scatter)), atol=1e-12)


def test_whitened_vectors_equal_a_direct_decomposition(spark):
    rng = random.Random(8)
    vectors = [[int(rng.gauss(0, 10 * (k + 1))) for k in range(5)] + [4] for _ in range(200)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300 + i, vectors[0]) for i in range(50)] + [(400, None), (401, vectors[1][:4])]
    got = whiten(spark, spark.createDataFrame(rows, "id long, vector array<long>").repartition(4)).collect()
    padded = {i: np.array(v + [0] * (6 - len(v))) for i, v in rows if v is not None}
    fit = np.array(sorted({tuple(v) for _, v in rows if v is not None and len(v) == 6}) + [tuple(padded[401])])
    n, sums = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(padded)
    signs = {}
    for r in got:
        expected = (padded[r.id] - sums / n) @ basis[:, -r.component] / np.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, np.sign(expected * r.whitened))
        assert abs(sign * expected - r.whitened) < 1e-9
        assert r.n == n and r.deviation == int(((n * padded[r.id] - sums) ** 2).sum())
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_whitening_without_spread(spark):
    schema = "id long, vector array<long>"
    assert whiten(spark, spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whiten(spark, spark.createDataFrame([(1, [2, 3]), (2, [2, 3])], schema)).count() == 0
    line = fit_whitening(spark, spark.createDataFrame([(1, [2, 3]), (2, [4, 3])], schema), 4)
    assert len(line.variances) == 1 and abs(line.variances[0] - 1) < 1e-12
