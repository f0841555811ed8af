"""Vector links and benchmark leaks against plain versions that compare everything. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from citelink.llm import decontaminate, near_vectors


def test_vector_links_equal_all_cosines(spark):
    own = np.random.default_rng(5)
    centres = own.standard_normal((150, 24))
    # Clusters of very different widths, one with more vectors than a block has, and copies.
    x = np.concatenate([centres[own.integers(0, 150, 1200)] + own.uniform(0, 0.35, (1200, 1)) * own.standard_normal((1200, 24)),
                        centres[0] + 0.02 * own.standard_normal((1300, 24))])
    x[100:110] = x[100]
    labels = own.integers(0, 2, len(x))
    labels[1200:] = 0
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()

    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    while True:
        lower = np.minimum(group, np.where(linked, group, len(x)).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    links = np.array([r.n_links for r in sorted(found)])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.999 * linked.sum()
    assert np.mean([r.component_id == group[r.vec_id] for r in found]) > 0.995


def test_benchmark_leaks_equal_all_windows(spark):
    own = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    opening = own.choices(words, k=8)  # many items begin alike
    items = {i: (opening if i % 2 else []) + own.choices(words, k=own.randint(12, 40)) for i in range(40)}
    docs = {}
    for i in range(160):
        item = list(items[i % 40])
        for _ in range(i // 40):  # no, one, two or three words differ
            item[own.randrange(len(item))] = own.choice(words)
        docs[i] = own.choices(words, k=own.randint(0, 60)) + item + own.choices(words, k=own.randint(0, 60))
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in rows.items()], f"{name} long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.contaminated(table(docs, "doc_id"), table(items, "item_id")).collect()}

    runs = lambda t: {tuple(t[i:i + 5]) for i in range(len(t) - 4)}
    of_items = {i: runs(t) for i, t in items.items()}
    having = Counter(r for own_runs in of_items.values() for r in own_runs)
    total = lambda some: sum(math.log1p(len(items) / having.get(r, 1)) for r in some)
    plain = {}
    for d, text in docs.items():
        for i, wanted in of_items.items():
            size = len(items[i])
            windows = (runs(text[a:a + size]) for a in range(max(len(text) - size, 0) + 1)) if wanted & runs(text) else ()
            best = max((total(w & wanted) / total(w | wanted) for w in windows), default=0)
            if best >= 0.8:
                plain[d, i] = best
    assert len(plain) >= 40 and found.keys() == plain.keys()
    assert all(abs(found[k] - plain[k]) < 1e-9 for k in plain)
