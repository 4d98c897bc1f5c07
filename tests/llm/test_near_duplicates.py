from itertools import combinations
from random import Random

from muster.llm import joins, near_duplicates, queries
from muster.llm.components import connected_components
from muster.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from muster.workspace import create_small_dataframe
from tests.llm.corpus import (
    create_edge_case_df,
    collect_sorted,
    create_documents_df,
    random_text,
    write_documents,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 180 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in range(len(texts))
    ]


def replace_words(text, positions, prefix):
    return " ".join(
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def test_groups_match_brute_force_pairwise_comparison(spark, corpus, tmp_path):
    words = random_text(1, 103).split()
    threshold_texts = [" ".join(words), " ".join(words[:83]), " ".join(words[21:])]
    chained_texts = [
        " ".join(random_text(2, 400).split()[start : start + 100])
        for start in range(240, -1, -8)
    ]
    edge_case_texts = [
        "a b",
        "A\tB ",
        "b a",
        "a b c",
        "É",
        "é",
        random_text(3).upper(),
        random_text(3),
    ]
    texts = corpus[1] + threshold_texts + chained_texts + edge_case_texts
    assert collect_sorted(
        queries.near_duplicate_report(spark, write_documents(tmp_path, texts))
    ) == reference_near_duplicates(texts, 4)


def test_splitting_skewed_group_into_blocks_preserves_edges(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    rng, original = Random(4), random_text(4, 150)
    variants = [
        replace_words(original, rng.sample(range(150), i % 7), f"m{i}x")
        for i in range(140)
    ]
    outlier_near_duplicates = [
        replace_words(variant, [149], "twin") for variant in variants[6::7]
    ]
    templated_texts = [
        f"{random_text(5, 100)} {random_text(100 + i, 20)}" for i in range(60)
    ]
    texts = [original] * 80 + variants + outlier_near_duplicates + templated_texts
    rng.shuffle(texts)
    assert collect_sorted(
        find_near_duplicate_groups(create_documents_df(spark, texts).repartition(4))
    ) == reference_near_duplicates(texts, 5)


def test_connected_components_handles_path_star_and_degenerate_edges(spark):
    path = Random(5).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 701),
        (701, 700),
    ]
    edges_df = create_small_dataframe(
        spark, [*edges, (800, 800), (None, 801)], "a long, b long"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(connected_components(edges_df).collect()) == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    base_df = create_edge_case_df(
        spark, random_text(6), "id", "kept", "place", "signature"
    )
    duplicated_df = base_df.union(base_df.filter("doc_id = 1").replace(1, 2, "doc_id"))
    assert sorted(drop_near_duplicates(duplicated_df).collect(), key=str) == sorted(
        base_df.distinct().collect(), key=str
    )


def test_duplicate_doc_id_combines_edges_from_both_texts(spark):
    rows = [
        (5, random_text(7)),
        (5, random_text(8)),
        (6, f"{random_text(7)} more"),
        (4, f"{random_text(8)} more"),
        (None, random_text(7)),
    ]
    groups = find_near_duplicate_groups(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    ).collect()
    assert len(groups) == 5
    assert {row.doc_id: row[2:] for row in groups} == {
        4: (4, True),
        5: (4, False),
        6: (4, False),
        None: (None, True),
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
