"""Near-duplicate groups against a comparison of all pairs of sets."""

from __future__ import annotations

import numpy as np

from iterlytics.llm import near_duplicates


def plain_groups(texts: dict[int, str], length: int = 2) -> dict[int, tuple[int, int]]:
    """{id: (set size, smallest id that links lead to)} by comparing every pair."""
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + length]) for k in range(max(len(words) - length + 1, 1))} if words else set()
    codes = {}
    held = np.zeros((len(sets), sum(map(len, sets.values())) + 1), np.float32)
    for row, own in enumerate(sets.values()):
        held[row, [codes.setdefault(s, len(codes)) for s in own]] = 1
    shared, size = (held @ held.T).astype(int), held.sum(1).astype(int)
    linked = (100 * shared >= 80 * (size[:, None] + size - shared)) & (shared > 0)
    ids = np.array(list(sets))
    root = ids.copy()
    while True:
        least = np.minimum(root, np.where(linked, root, ids.max() + 1).min(1))
        if (least == root).all():
            return {int(i): (int(n), int(r)) for i, n, r in zip(ids, size, root)}
        root = least


def found(docs) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}


def template_texts(n: int, shared: int) -> dict[int, str]:
    """Made-up documents that share a template of 300 words and differ in the rest.

    Any two are about 0.78 alike, too little for a link. Each also has a partner that shares some of its own words.
    """
    rng = np.random.default_rng(n)
    template, ids, texts = [f"t{k}" for k in range(300)], rng.permutation(10 * n)[:n].tolist(), {}
    for k in range(0, n, 2):
        own = [f"o{k}-{j}" for j in range(42)]
        other = own[:shared] + [f"p{k}-{j}" for j in range(42 - shared)]
        texts |= {ids[k]: " ".join(template + own), ids[k + 1]: " ".join(template + other)}
    return texts


def test_partners_in_a_crowded_template_are_found(spark):
    texts = template_texts(1200, 12)
    expected = plain_groups(texts)
    assert len({c for _, c in expected.values()}) == 600
    assert found(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)) == expected


def test_random_small_tables(spark):
    """Made-up texts cut from few sentences, so that sets of all likenesses occur, near the limit too."""
    for seed in range(3):
        rng = np.random.default_rng(seed)
        parts = [" ".join(f"w{x}" for x in rng.integers(0, 60, 9)) for _ in range(14)]
        texts = {int(i): " ".join(parts[k] for k in rng.integers(0, 14, rng.integers(0, 12))) for i in rng.permutation(400)}
        texts |= {1000 + i: t + " more" for i, t in texts.items() if i % 3 == 0}
        assert found(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == plain_groups(texts)


def test_repeated_ids_give_a_row_each(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(1, text), (1, text), (1, text), (2, text + " x"), (3, "b c"), (3, "a"), (None, text), (4, None)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, 39, 1)] * 3 + [(2, 40, 1), (3, 1, 3), (3, 1, 3), (4, 0, 4), (None, 0, None)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
