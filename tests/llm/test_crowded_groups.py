"""Near duplicates within a large group of texts that are nearly, but mostly not quite, similar enough."""

import numpy as np

from citelink.llm.near_duplicates import _alike, near_duplicates, overlaps, shingle_sets


def test_overlaps_counts_shared_values():
    random = np.random.default_rng(3)
    sets = [np.unique(random.integers(0, 60, n)).astype(np.uint64) for n in (0, 1, 20, 50, 70, 90)]
    found = overlaps(sets[:3], sets[3:], columns=7)
    assert found.tolist() == [[len(np.intersect1d(a, b)) for b in sets[3:]] for a in sets[:3]]


def test_sketches_rule_out_only_pairs_far_from_the_target(spark):
    bits = lambda n: [sum(1 << 2 * i for i in range(min(max(n - at, 0), 32))) for at in range(0, 128, 32)]
    rows = spark.createDataFrame([(n, bits(0), bits(n)) for n in (0, 19, 35, 60)], "n int, a array<long>, b array<long>")
    assert sorted(r["n"] for r in rows.where(_alike("a", "b", 0.8)).collect()) == [0, 19, 35]  # 19 are expected at 0.8


def test_crowded_group_matches_brute_force(spark):
    random = np.random.default_rng(5)
    base = [f"word{i}" for i in range(100)]
    texts = []
    for i in range(120):  # made-up texts: most change 9 or 10 words of one text, every tenth only 3
        words = list(base)
        for at in random.choice(100, 3 if i % 10 == 0 else random.integers(9, 11), replace=False):
            words[at] = f"other{i}-{at}"
        texts.append(" ".join(words))
    sets = shingle_sets(texts, 2)
    group = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(group)
        for a in range(len(texts)):
            for b in range(a):
                both = len(np.intersect1d(sets[a], sets[b]))
                if group[a] != group[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    assert 1 < len(set(group)) < len(texts)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=2)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))
