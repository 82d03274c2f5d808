"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from broadsheet.llm.jaccard_join import JaccardJoin
from tests.helpers import assert_same_rows, record_calls
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    edited,
    lower_ascii,
    generate_text,
    words_of,
)


def extract_shingles(text, length):
    words = words_of(lower_ascii(text))
    starts = range(max(len(words) - length + 1, bool(words)))
    return {tuple(words[start : start + length]) for start in starts}


def brute_force_jaccard_join(texts, threshold, length):
    """Return each text's (zero-based id, shingle count, component id) and all similarity edges."""
    shingles, roots = [extract_shingles(text, length) for text in texts], list(
        range(len(texts))
    )
    edges = []
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        union_size = len(shingles[left]) + len(shingles[right]) - overlap
        if overlap and Fraction(overlap, union_size) >= Fraction(str(threshold)):
            edges.append((left, right, overlap / union_size))
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root) for doc_id, root in enumerate(roots)
    ], edges


def generate_overlapping_text(seed, n_sentences):
    """Generate a text of eight sentences sampled from a shared pool of ``n_sentences``."""
    sentence_ids = sorted(random.Random(seed).sample(range(n_sentences), 8))
    return " ".join(
        generate_text(40, f"sentence {sentence_id}") for sentence_id in sentence_ids
    )


def generate_near_duplicates():
    """Generate near-duplicates around the threshold, a transitive chain, and short texts."""
    texts = [edited(generate_text(60, seed % 4), seed % 5, seed) for seed in range(160)]
    texts += [
        " ".join(generate_text(150, "chain").split()[start : start + 50])
        for start in range(0, 100, 4)
    ]
    texts += [generate_text(seed % 12 + 1, seed, vocabulary=2) for seed in range(80)]
    texts += [
        f"{generate_text(40, 'common')} {generate_text(seed % 16, seed)}"
        for seed in range(60)
    ]
    texts += [generate_overlapping_text(seed, n_sentences=9) for seed in range(60)]
    random.Random(0).shuffle(texts)
    return (
        texts
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
        + [edited(EDGE_CASE_TEXTS[-1], 300, 1), texts[0].upper()]
    )


@pytest.mark.parametrize(
    "threshold, length, n_orders", [(0.75, 5, 3), (0.4, 2, 5), (1, 3, 1)]
)
def test_groups_and_links_match_brute_force(frame, threshold, length, n_orders):
    texts = generate_near_duplicates()
    join = JaccardJoin(
        frame(DOCUMENT_SCHEMA, enumerate(texts)), threshold, length, n_orders
    )
    groups, edges = brute_force_jaccard_join(texts, threshold, length)
    degrees = Counter(node for edge in edges for node in edge[:2])
    result = join.groups(count_links=True).drop("text", "copy_of")
    assert_same_rows(result, [(*row, degrees[row[0]]) for row in groups])
    canonical_ids = {texts.index(text) for text in texts}
    assert_same_rows(
        join.links(), [edge for edge in edges if canonical_ids >= set(edge[:2])]
    )


def test_similarity_threshold_is_inclusive(frame):
    words = generate_text(12, "tie").split()
    docs = frame(
        DOCUMENT_SCHEMA,
        [(1, " ".join(words)), (2, " ".join(words[:10])), (3, " ".join(words[3:]))],
    )
    assert_same_rows(JaccardJoin(docs).links(), [(1, 2, 0.75)])


def test_handles_null_and_duplicate_ids(frame):
    text_a = generate_text(30, 1)
    text_b = generate_text(30, 2)
    text_c = generate_text(30, 3)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (9, f"{text_b} x"),
        (None, text_c),
    ]
    rows += [(7, ""), (7, ""), (8, ""), (None, None)]
    join = JaccardJoin(frame(DOCUMENT_SCHEMA, rows))
    components = [5, 5, 5, 5, 5, None, 7, 7, 8, None]
    expected = [
        (*row, component) for row, component in zip(rows, components, strict=True)
    ]
    assert_same_rows(join.groups().select("doc_id", "text", "component_id"), expected)
    deduplicated = [
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (7, ""),
        (8, ""),
        (None, None),
    ]
    assert_same_rows(join.one_per_group(), deduplicated)


def test_large_near_duplicate_group_avoids_quadratic_comparisons(frame, monkeypatch):
    verify_calls = record_calls(monkeypatch, JaccardJoin, "_verify")
    monkeypatch.setattr("broadsheet.llm.jaccard_join._PAIRS_PER_TILE", 256)
    n_docs = 3_000
    original = generate_text(200, "hot")
    docs = frame(
        DOCUMENT_SCHEMA, [(seed, edited(original, 2, seed)) for seed in range(n_docs)]
    )
    assert_same_rows(
        JaccardJoin(docs).groups().groupBy("component_id").count(), [(0, n_docs)]
    )
    assert sum(candidates.count() for _, candidates in verify_calls) < 20 * n_docs


def test_additional_orderings_prune_most_candidates_for_overlapping_texts(
    frame, monkeypatch
):
    verify_calls = record_calls(monkeypatch, JaccardJoin, "_verify")
    join = JaccardJoin(
        frame(
            DOCUMENT_SCHEMA,
            [(seed, generate_overlapping_text(seed, 300)) for seed in range(600)],
        )
    )
    assert join.links().isEmpty()
    ((_, candidates),) = verify_calls
    assert 10 * join._pass_other_orders(candidates).count() < candidates.count() > 500
