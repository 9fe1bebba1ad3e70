import re
from itertools import combinations

import numpy as np
import pytest

from ledgerline.llm.components import connected_components
from ledgerline.llm.ngram_join import similar_documents
from ledgerline.llm.vector_join import CAPS_PER_VECTOR, caps_of, similar_vectors


def smallest_reachable(nodes, links):
    least = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(201, 200), (200, 202), (202, 201), (300, 300)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    nodes = {x for link in links[:-1] for x in link}
    assert got == smallest_reachable(nodes, links[:-1])


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (2, 60)])
def test_similar_documents_equal_all_pairs(docs, texts, n, percent):
    def grams(text):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()

    sets = [grams(text) for text in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least = smallest_reachable(range(len(sets)), links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, n, percent).collect()}
    assert got == {k: (len(s), least[k]) for k, s in enumerate(sets)}


def test_no_documents(no_docs):
    assert similar_documents(no_docs).count() == 0


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((30, 16))
    rows = [(k, (base[k % 30] + 0.04 * rng.standard_normal(16) * (k % 3)).tolist(), k % 2) for k in range(240)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, rows[0][1], None), (304, [], 1), (305, [1.0, 2.0], 1), (306, [None] * 16, 0)]
    usable = [r for r in rows[:240]]
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in usable}
    links = [(a, b) for (a, _, x), (b, _, y) in combinations(usable, 2) if x == y and unit[a] @ unit[b] >= 0.98]
    least = smallest_reachable([r[0] for r in rows], links)
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows) and sum(r.n_links for r in got.values()) >= 0.98 * 2 * len(links)
    assert all(got[k].component_id == k and got[k].n_links == 0 and got[k].kept for k in range(300, 307))
    assert np.mean([got[k].component_id == least[k] for k in got]) > 0.98


@pytest.mark.parametrize("words", [28, 274, 867])
def test_close_vectors_share_a_cap_in_labels_of_any_size(words):
    """The codebooks of labels with 2,000, 200,000 and 2 million vectors."""
    rng = np.random.default_rng(11)
    x, y = rng.standard_normal((2, 400, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    caps = caps_of(np.concatenate([x, 0.982 * x + np.sqrt(1 - 0.982**2) * y]), words)
    assert min(map(len, caps)) >= CAPS_PER_VECTOR
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(caps[:400], caps[400:])]) > 0.99


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
