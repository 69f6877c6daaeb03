import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    collect_sql_by_id,
    with_dirty_rows,
)
from tillflow.llm import near_duplicates as grouping
from tillflow.llm import queries, queries_sql
from tillflow.llm.components import connected_components
from tillflow.llm.minhash import MinHash
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.sources.scratch import Steps


def brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts: list[str | None], min_percent: int) -> dict:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized
    ]
    pairs = combinations([n for n, shingles in enumerate(shingle_sets) if shingles], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= min_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = brute_force_components(range(len(texts)), edges)
    return {
        n: {
            "n_shingles": len(shingle_sets[n]),
            "component_id": component_ids[n],
            "kept": component_ids[n] == n,
        }
        for n in component_ids
    }


def test_dirty_rows_chains_and_pairs_at_threshold_match_brute_force(spark):
    words = generate_text("chain", 400).split()
    long_text = generate_text("long", 60_000)
    chain = [" ".join(words[start : start + 104]) for start in range(0, 200, 8)]
    unique_words = [f"w{n}" for n in range(24)]
    threshold_texts = [
        " ".join(unique_words),
        " ".join(unique_words[:21]),
        " ".join(unique_words[4:]),
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É a",
        "é a",
        "a a a a a",
        "a a a a a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *threshold_texts,
        *short_texts,
        long_text,
        replace_random_words(long_text, 1, 50),
    ]
    random.Random(0).shuffle(texts)
    assert collect_by_id(
        near_duplicates(with_dirty_rows(documents(spark, texts)), MinHash(85))
    ) == brute_force_near_duplicates(texts, 85)


@pytest.mark.parametrize("few_blocks", [0, 1_000], ids=["sifted", "unsifted"])
def test_sparse_group_spanning_many_blocks_matches_brute_force(
    spark, monkeypatch, few_blocks
):
    monkeypatch.setattr("tillflow.llm.near_duplicates._FEW_BLOCKS", few_blocks)
    monkeypatch.setattr("tillflow.llm.near_duplicates._SMALL_BLOCK", 8)
    monkeypatch.setattr("tillflow.llm.near_duplicates._LARGE_BLOCK", 32)
    monkeypatch.setattr("tillflow.llm.near_duplicates._MAX_FAMILY", 3)
    monkeypatch.setattr("tillflow.llm.frames._MAX_BROADCAST_IDS", 0)
    base_text = generate_text("base", 200)
    variants = [replace_random_words(base_text, n, 1 + n % 9) for n in range(90)]
    texts = [
        *variants,
        *(replace_random_words(text, 100 + n, 4) for n, text in enumerate(variants)),
        *[variants[7]] * 300,
    ]
    assert collect_by_id(
        near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 80)


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record each `_link_tiles` call's input row count, shrinking blocks so a few hundred texts form a large group."""
    original_link_tiles = grouping._link_tiles
    row_counts = []

    def link_tiles_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_link_tiles(tiles_df, *args)

    monkeypatch.setattr(grouping, "_link_tiles", link_tiles_spy)
    monkeypatch.setattr(grouping, "_LARGE_BLOCK", 8)
    return row_counts


def test_templated_pages_avoid_all_pairs_comparison(spark, seats):
    template = generate_text("template", 204)
    texts = [
        f"{template} page{n} {generate_text(n, 29 if n % 2 else 59)}"
        for n in range(600)
    ]
    texts += [f"{texts[n]} again" for n in (3, 4)]
    assert collect_by_id(
        near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 80)
    first_pass_count, *later_pass_counts = seats
    assert 0 < sum(later_pass_counts) < 2 * first_pass_count


def test_templated_pages_with_revisions_avoid_all_pairs_comparison(spark, seats):
    template = generate_text("template", 204)
    pages = [
        f"{template} page{n} {generate_text(n, 34 if n % 2 else 59)}"
        for n in range(200)
    ]
    texts = [
        *pages,
        *(f"{page} again" for page in pages),
        *(replace_random_words(page, n, 1) for n, page in enumerate(pages)),
    ]
    assert collect_by_id(
        near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 80)
    first_pass_count, *later_pass_counts = seats
    assert 0 < sum(later_pass_counts) < 2 * first_pass_count


def test_page_unmatched_in_large_candidate_group_links_to_duplicate_in_another(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "_SMALL_BLOCK", 1)
    monkeypatch.setattr(grouping, "_LARGE_BLOCK", 4)
    texts = [generate_text(n, 100) for n in range(80)] + [
        f"{generate_text(59, 100)} again"
    ]
    docs = documents(spark, texts)
    leaders = F.expr(
        "array_compact(array(if(doc_id <= 59, 0L, NULL), if(doc_id >= 59, 60L, NULL)))"
    )
    members_df = grouping._compute_sketches(docs, MinHash()).join(docs, "doc_id")
    with Steps(spark) as steps:
        members_df = steps.keep(
            members_df.withColumns({"leaders": leaders, "weight": F.lit(1)})
        )
        edges = (
            grouping._link_candidate_groups(members_df, MinHash(), steps)
            .filter("one != other")
            .collect()
        )
    assert {(edge.one, edge.other) for edge in edges} == {(80, 59)}


def test_empty_input_returns_no_rows(spark):
    assert collect_by_id(near_duplicates(documents(spark, []))) == {}


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 500)),
        *((n, 1_000) for n in range(1_000, 1_400)),
    ]
    edges += [(50, 50), (60, 61), (61, 60)]
    component_ids = brute_force_components(
        {node for edge in edges for node in edge}, edges
    )
    with Steps(spark) as steps:
        actual = connected_components(
            spark.createDataFrame(edges, "one long, other long"), steps
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_query_matches_sql(spark, corpus_dir):
    expected = collect_sql_by_id(queries_sql.NEAR_DUPLICATE_GROUPS, corpus_dir)
    assert collect_by_id(queries.near_duplicate_groups(spark, corpus_dir)) == expected
