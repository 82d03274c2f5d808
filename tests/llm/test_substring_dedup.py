"""Test substring deduplication against a brute-force n-gram index."""

import math
import random

import pytest

from broadsheet.llm.substring_dedup import (
    doubling_levels,
    keep_first_occurrences,
    remove_repeats,
    documents_as_passages,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    edited,
    generate_text,
    words_of,
)


def brute_force_substring_dedup(rows, length):
    """Yield (doc_id, word count, removed word count, remaining words) for each row."""

    def enumerate_ngrams(words):
        return enumerate(
            zip(*[words[offset:] for offset in range(length)], strict=False)
        )

    ranked = [
        (math.inf if doc_id is None else doc_id, words_of(text))
        for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, words in sorted(ranked, reverse=True):
        min_ranks.update({ngram: rank for _, ngram in enumerate_ngrams(words)})
    for (doc_id, _), (rank, words) in zip(rows, ranked, strict=True):
        starts = [
            start for start, ngram in enumerate_ngrams(words) if min_ranks[ngram] < rank
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(length)
        }
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), remaining_words


@pytest.mark.parametrize("window_words, first_length", [(13, 4), (8, 1), (1, 4)])
def test_substring_dedup_matches_brute_force(frame, window_words, first_length):
    rng = random.Random(window_words)
    texts = [edited(generate_text(70, seed % 5), seed % 4, seed) for seed in range(60)]
    texts += [
        generate_text(80, seed, vocabulary=2).replace("w0", "ø") for seed in range(40)
    ]
    texts = [text.replace(" ", rng.choice([" ", "\n", " \t "])) for text in texts]
    texts += EDGE_CASE_TEXTS * 2 + [edited(EDGE_CASE_TEXTS[-1], 500, 1)]
    rows = [(rng.choice([None, *range(-20, 60)]), text) for text in texts]
    rows += rows[:10]
    result = remove_repeats(
        frame(DOCUMENT_SCHEMA, rows), window_words, first_length
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
            for row in result
        ],
        brute_force_substring_dedup(rows, window_words),
    )


def test_preserves_whitespace_and_drops_documents_emptied_by_dedup(frame):
    passage = generate_text(13, "shared")
    rows = [
        (1, f"{passage}\n{passage}"),
        (2, f" Før\t{passage}  etter\n\nslutt "),
        (3, f"{passage}\n"),
        (4, "short  copy"),
        (5, "short  copy"),
        (6, None),
        (7, " "),
    ]
    expected = [rows[0], (2, " Før\tetter\n\nslutt "), *rows[3:]]
    assert_same_rows(keep_first_occurrences(frame(DOCUMENT_SCHEMA, rows)), expected)


def test_window_length_doubles_until_no_duplicates_remain(frame):
    long = generate_text(20, "long")
    short = generate_text(5, "short")
    rows = [
        (1, f"a {long} b {short} c"),
        (2, f"d {short} e {long} f"),
        (3, generate_text(50, "own")),
    ]
    levels = list(
        doubling_levels(documents_as_passages(frame(DOCUMENT_SCHEMA, rows)), n_bytes=1)
    )
    passages_by_length = {
        level.length: sorted(row.text.decode() for row in level.passages.collect())
        for level in levels
    }
    assert passages_by_length == {
        4: sorted([long, short] * 2),
        8: [long] * 2,
        16: [long] * 2,
        32: [],
    }
