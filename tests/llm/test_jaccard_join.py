"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from sensorlake.llm import jaccard_join, queries, shingles, statements
from sensorlake.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.builders import sorted_values
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import find_connected_components, make_documents, generate_words


def build_shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_pairs(sets, threshold_percent):
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in pairs
        if union and 100 * overlap >= threshold_percent * union
    }


@pytest.fixture
def texts(monkeypatch):
    """Return successively mutated copies, texts sharing a passage, pairs at the threshold and edge cases.

    Also reduces the block and tile sizes.
    """
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(jaccard_join, "TILE_PARTS", 4)
    rng, word_lists = random.Random(4), []
    for length in (6, 14, 30, 60, 120):
        variants = [generate_words(rng, length, vocabulary=40)]
        for _ in range(30):
            variant = list(rng.choice(variants))
            position = rng.randrange(length)
            variant[position : position + rng.randrange(3)] = generate_words(
                rng, rng.randrange(3), vocabulary=3
            )
            variants.append(variant)
        word_lists += variants
    passage = generate_words(rng, 50)
    borderline = generate_words(rng, 13)
    word_lists += [
        passage + generate_words(rng, rng.randrange(20)) for _ in range(30)
    ] + [borderline[:10], borderline[:12], borderline[3:]]
    edge_cases = [
        None,
        "",
        " \n",
        "One two",
        " one\tTWO ",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    return rng.sample(
        [*map(" ".join, word_lists), *edge_cases], len(word_lists) + len(edge_cases)
    )


@pytest.fixture
def verified(monkeypatch):
    """Record every candidate pair that the join verifies."""
    pairs = []
    original_links = jaccard_join._PrefixJoin.links

    def record_pairs(join, candidates):
        result = original_links(join, candidates)
        pairs.extend(sorted_values(join.tried[-1]))
        return result

    monkeypatch.setattr(jaccard_join._PrefixJoin, "links", record_pairs)
    return pairs


def test_large_group_verifies_few_pairs_even_when_initial_anchors_are_non_members(
    make, verified
):
    rng = random.Random(5)
    passage = generate_words(rng, 100)
    excerpts = [passage[start : start + 8] for start in range(0, 96, 4)]
    texts = map(
        " ".join, [*(passage + generate_words(rng, 5) for _ in range(300)), *excerpts]
    )
    assert sorted_values(
        find_near_duplicate_groups(make_documents(make, texts)), "component_id"
    ) == [0] * 300 + list(range(300, 324))
    assert len(verified) < 1000


def test_groups_match_brute_force_and_no_pair_is_verified_twice(
    make, texts, crowded, verified
):
    sets = [build_shingle_set(text, 5) for text in texts]
    roots = find_connected_components(
        range(len(sets)), brute_force_jaccard_pairs(sets, 75)
    )
    assert sorted_values(find_near_duplicate_groups(make_documents(make, texts))) == [
        (n, len(sets[n]), roots[n]) for n in roots
    ]
    assert len(set(verified)) == len(verified) < 5 * len(texts)


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (40, 2)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(make, texts, percent, width):
    sets = [build_shingle_set(text, width) for text in texts]
    expected = [
        (a, b, similarity)
        for (a, b), similarity in brute_force_jaccard_pairs(sets, percent).items()
        if sets.index(sets[a]) == a and sets.index(sets[b]) in (a, b)
    ]
    assert (
        sorted_values(
            find_similar_pairs(make_documents(make, texts), percent / 100, width)
        )
        == expected
    )


def test_long_texts_are_compared_in_full_and_duplicate_rows_count_once(make):
    rng = random.Random(9)
    prefix = generate_words(rng, 100_000)
    suffix = generate_words(rng, 100_000)
    long_docs = [
        prefix + suffix,
        prefix + generate_words(rng, 100_000),
        generate_words(rng, 10_000) + prefix + suffix,
    ]
    docs = make_documents(
        make, [*map(" ".join, long_docs), None, None, "a"], (5, "a"), (None, "a")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (deduplicated_df.columns, sorted_values(deduplicated_df, "doc_id")) == (
        docs.columns,
        [0, 1, 3, 4, 5],
    )


def test_empty_input_returns_no_rows(make):
    assert not find_near_duplicate_groups(make_documents(make, [])).collect()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, statements.SIMILAR_DOCUMENTS_SQL, ["documents"])
    assert_same_rows(queries.similar_documents(spark, sample_dir), expected)
