"""Test the Jaccard similarity join and connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from sharetide.llm import queries, voronoi
from sharetide.llm.components import connected_components
from sharetide.llm.jaccard_join import drop_near_duplicates, jaccard_join
from sharetide.llm.metric_join import join_regions
from sharetide.runtime import BROADCAST_ROWS, ROWS_PER_TASK
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_words,
    documents,
    apply_random_edits,
    with_doc_ids,
    random_text,
)
from tests.panels import make_df, settings

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def build_adjacency_list(sets: list[set], threshold: Fraction) -> list[list[int]]:
    return [
        [
            j
            for j, b in enumerate(sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]


def find_component_roots(neighbours: list[list[int]]) -> list[int]:
    roots = {}
    for start_node in range(len(neighbours)):
        stack = [start_node]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start_node
                stack += neighbours[node]
    return [roots[node] for node in range(len(neighbours))]


def brute_force_jaccard_join(
    rows: list[tuple], threshold: Fraction = Fraction(4, 5), shingle_size: int = 5
) -> list[tuple]:
    tokenized = [ascii_words(text, r"[^\x20\x09-\x0D]+") for _, text in rows]
    sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
        }
        - {()}
        for w in tokenized
    ]
    neighbours = build_adjacency_list(sets, threshold)
    roots = find_component_roots(neighbours)
    ids_by_root = {
        root: [
            i
            for (i, _), r in zip(rows, roots, strict=True)
            if r == root and i is not None
        ]
        for root in roots
    }
    return [
        (
            row[0],
            len(sets[i]),
            min(ids_by_root[roots[i]], default=None),
            len(neighbours[i]),
        )
        for i, row in enumerate(rows)
    ]


def generate_similar_sets(seed: int, n_sets: int) -> list[set]:
    """Generate clusters of sets by slightly mutating earlier ones, covering the full range of Jaccard distances."""
    rng, sets = random.Random(seed), []
    for _ in range(n_sets):
        random_set = set(rng.sample(range(3_000), rng.choice([1, 3, 40])))
        base = (
            [x for x in rng.choice(sets[-25:]) if rng.random() > 0.04]
            if sets and rng.random() > 0.03
            else random_set
        )
        sets.append({*base, *rng.sample(range(3_000), rng.randint(not base, 3))})
    return sets


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(19, 20), Fraction(3, 10), Fraction(1)]
)
@pytest.mark.parametrize("seed", range(3))
def test_region_join_finds_each_pair_exactly_once(seed, threshold):
    sets = generate_similar_sets(seed, 400)
    copy_counts = np.arange(400) % 3 + 1
    join = voronoi.RegionJoin(
        voronoi.ShingleSets.of([np.array(sorted(s)) for s in sets]),
        np.arange(400),
        copy_counts,
        threshold,
    )
    join.run(np.ones(400, bool), np.ones(400, bool))
    neighbours = build_adjacency_list(sets, threshold)
    assert join.links.tolist() == [
        copy_counts[adjacent].sum() for adjacent in neighbours
    ]
    assert join.root.tolist() == find_component_roots(neighbours)


def test_dense_cluster_is_linked_without_all_pairs_comparison(monkeypatch):
    comparison_counts = []
    original_overlaps = voronoi.overlaps

    def overlaps_spy(
        left: voronoi.ShingleSets, right: voronoi.ShingleSets
    ) -> np.ndarray:
        comparison_counts.append(len(left.sizes) * len(right.sizes))
        return original_overlaps(left, right)

    monkeypatch.setattr(voronoi, "overlaps", overlaps_spy)
    sets = voronoi.ShingleSets.of(
        [np.append(np.delete(np.arange(100), i % 100), 100 + i) for i in range(5_000)]
    )
    join = voronoi.RegionJoin(
        sets, np.arange(5_000), np.ones(5_000, np.int64), Fraction(4, 5)
    )
    join.run(np.ones(5_000, bool), np.ones(5_000, bool))
    assert set(join.links) == {4_999} and set(join.root) == {0}
    assert sum(comparison_counts) < 10_000


@pytest.mark.parametrize("rows_per_task", [700, 250_000], ids=["cells", "tiles"])
def test_splitting_regions_across_tasks_preserves_links(spark, rows_per_task):
    sets = generate_similar_sets(7, 500)
    rows = [("all", i, 1 + i % 2, sorted(shingles)) for i, shingles in enumerate(sets)]
    with settings(spark, {ROWS_PER_TASK: rows_per_task}):
        regions_df = make_df(
            spark, rows, "region string, node long, copies long, shingles array<long>"
        )
        results = join_regions(regions_df, Fraction(4, 5), total_mass=0).collect()
    neighbours = build_adjacency_list(sets, Fraction(4, 5))
    edges = [[] for _ in sets]
    link_counts = [0] * len(sets)
    for node, root, n_links in results:
        edges[node].append(root)
        edges[root].append(node)
        link_counts[node] += n_links
    assert link_counts == [sum(1 + j % 2 for j in adjacent) for adjacent in neighbours]
    assert find_component_roots(edges) == find_component_roots(neighbours)


@pytest.mark.parametrize("limits", [{}, {ROWS_PER_TASK: 600, BROADCAST_ROWS: 6}])
def test_matches_brute_force_on_clusters_chains_and_boilerplate(spark, limits):
    original = random_text(1, 150)
    boilerplate = random_text(2, 40)
    words = random_text(3, 400).split()
    texts = [
        *[apply_random_edits(original, seed % 6, seed) for seed in range(90)],
        *[" ".join(words[start : start + 100]) for start in range(0, 300, 7)],
        *[
            f"{boilerplate} {random_text(100 + seed, 1 + seed % 30)}"
            for seed in range(70)
        ],
        *[random_text(200 + seed, 60) for seed in range(30)],
        original.upper().replace("É", "é").replace(" ", "\n\t"),
    ]
    rows = list(
        zip(random.Random(0).sample(range(10_000), len(texts)), texts, strict=True)
    )
    with settings(spark, limits):
        assert_same_rows(
            jaccard_join(documents(spark, rows)).select(RESULT_COLUMNS),
            brute_force_jaccard_join(rows),
        )


def test_handles_edge_cases_and_threshold_boundary(spark):
    words = random_text(5, 14).split()
    texts = [
        *(" ".join(words[:n]) for n in (14, 12, 9, 8, 4, 3)),
        "ONE",
        apply_random_edits(EDGE_CASE_ROWS[-1][1], 500, 1),
    ]
    rows = [*EDGE_CASE_ROWS, *with_doc_ids(texts)]
    assert_same_rows(
        jaccard_join(documents(spark, rows)).select(RESULT_COLUMNS),
        brute_force_jaccard_join(rows),
    )


def test_supports_custom_threshold_and_shingle_size(spark):
    rows = with_doc_ids(
        [
            apply_random_edits(random_text(seed % 5, 20), seed % 9, seed)
            for seed in range(60)
        ]
    )
    joined_df = jaccard_join(documents(spark, rows), threshold=0.35, shingle_words=2)
    assert_same_rows(
        joined_df.select(RESULT_COLUMNS),
        brute_force_jaccard_join(rows, Fraction(7, 20), 2),
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(1, 100)
    expected = [
        (1, text),
        (4, random_text(2, 9)),
        (5, None),
        (5, None),
        (6, ""),
        (None, random_text(3, 9)),
    ]
    docs_df = documents(
        spark,
        [
            *expected,
            (1, text),
            (2, apply_random_edits(text, 1, 1)),
            (None, text),
            (None, random_text(3, 9)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df, documents(spark, expected))


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.usefixtures("tight_limits")
def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
    ]
    expected = [
        *((node, 0) for node in path),
        *((node, 100) for node in [*range(100, 300), 500]),
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a long, b long")), expected
    )


def test_similar_documents_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.similar_documents(spark, medium_dir),
        queries.SIMILAR_DOCUMENTS_SQL,
        medium_dir,
    )
