import random
import re
from itertools import combinations

import numpy as np
import pytest

from bidwright.llm import near_duplicates
from bidwright.llm.components import connected_components
from bidwright.llm.minmax_hashing import MinMaxHasher, Similarity
from bidwright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from bidwright.sources.tables import small_table
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import settings, to_sorted_tuples


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        old_root, new_root = max(roots[a], roots[b]), min(roots[a], roots[b])
        if old_root != new_root:
            roots = {
                node: new_root if root == old_root else root
                for node, root in roots.items()
            }
    return roots


def brute_force_duplicate_groups(texts):
    shingle_sets = []
    for text in texts:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [(i, len(shingle_sets[i]), root, i == root) for i, root in roots.items()]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def collect_duplicate_groups(spark, texts):
    return to_sorted_tuples(
        near_duplicate_groups(documents(spark, texts)).drop("n_rows")
    )


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHasher(Similarity())
    rng = np.random.default_rng(1)
    estimates = []
    for _ in range(3000):
        hashes = rng.integers(1 << 64, size=4, dtype=np.uint64)
        estimates.append(
            (hasher.signature(hashes[:3]) == hasher.signature(hashes[1:])).mean()
        )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.85 * 0.25 / 200


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = list(zip(chain, chain[1:])) + [(250, leaf) for leaf in range(100, 300)]
    edges += [
        (rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(150)
    ] * 2
    components_df = connected_components(
        small_table(spark, edges, {"x": "bigint", "y": "bigint"})
    )
    expected = reference_connected_components(range(500), edges)
    assert to_sorted_tuples(components_df) == [
        (node, root) for node, root in expected.items() if node != root
    ]


@pytest.mark.parametrize(
    "small_bucket, conf", [(1, NO_BROADCAST_CONF), (8, {}), (1000, {})]
)
def test_groups_match_brute_force_near_similarity_threshold(
    spark, as_if_huge, monkeypatch, small_bucket, conf
):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small_bucket)
    rng = random.Random(small_bucket)
    texts = [
        apply_random_edits(prose(i % 5, 70), rng.randint(1, 3), rng) for i in range(150)
    ]
    texts += [f"{prose(7, 60)} {prose(100 + i, rng.randint(8, 16))}" for i in range(60)]
    source_words = prose(8, 200).split()
    texts += [" ".join(source_words[start : start + 74]) for start in range(0, 120, 10)]
    texts += [text.upper() for text in texts[::10]]
    rng.shuffle(texts)
    expected = brute_force_duplicate_groups(texts)
    assert 40 < sum(is_representative for *_, is_representative in expected) < 200
    with settings(spark, conf):
        assert collect_duplicate_groups(spark, texts) == expected


def test_comparison_count_is_linear_for_large_groups(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    exact_copies = [prose(1, 100)] * 1000
    near_copies = [f"{prose(2, 100)} variant{i}" for i in range(1000)]
    partial_overlaps = [f"{prose(3, 80)} {prose(10 + i, 30)}" for i in range(1000)]
    groups = collect_duplicate_groups(
        spark, exact_copies + near_copies + partial_overlaps
    )
    assert [root for _, _, root, _ in groups] == [0] * 1000 + [1000] * 1000 + [
        *range(2000, 3000)
    ]
    assert sum(pair_counts) < 8000


def test_groups_match_brute_force_on_edge_cases(spark):
    long_text = prose(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é İ K ß 😀\u00a0x\u2028y",
        long_text,
        long_text + " more",
    ]
    texts += ["a b c d e f g", "a b c d e f g h"]
    assert collect_duplicate_groups(spark, texts) == brute_force_duplicate_groups(texts)


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF], ids=["few keys", "many keys"])
def test_deduplication_keeps_one_row_per_group(spark, conf):
    first_text = prose(1, 50)
    second_text = prose(2, 50)
    rows = [
        (1, first_text),
        (1, first_text),
        (2, first_text),
        (3, second_text),
        (4, second_text),
        (4, second_text),
    ]
    rows += [(5, None), (6, None), (None, first_text)]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "id", "size", "component_id")
    with settings(spark, conf):
        deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row[0] for row in to_sorted_tuples(deduplicated_df)] == [None, 1, 3, 5, 6]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
