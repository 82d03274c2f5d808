"""Test benchmark decontamination against brute-force n-gram matching."""

import re

import pytest

from broadsheet.llm.decontamination import Benchmark
from broadsheet.llm.words import ALPHANUMERIC
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    edited,
    lower_ascii,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"


def normalise_and_tokenise(text):
    return tuple(re.findall(f"{ALPHANUMERIC}+", lower_ascii(text)))


def brute_force_contamination(text, items):
    words = normalise_and_tokenise(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        length = min(13, len(item := normalise_and_tokenise(item)))
        ngrams = {
            item[start : start + length] for start in range(len(item) - length + 1)
        }
        for start in range(len(words) if item else 0):
            if words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        words
    )
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        is_contaminated,
    )


@pytest.mark.parametrize(
    "max_pattern_bytes", [2**20, 2_500], ids=["one automaton", "several"]
)
def test_contamination_matches_brute_force(frame, max_pattern_bytes):
    items = [(seed * 3, generate_text(6 * seed, seed)) for seed in range(1, 8)]
    items += [
        (2, "Two-WORDS"),
        (100, "again again"),
        (None, "line"),
        (5, None),
        (7, "..."),
        items[0],
    ]
    items += [(99, items[4][1]), (98, "one one"), (97, "ærlig")]
    texts = [
        f"{generate_text(seed * 9, -seed)}, «x» {edited(items[seed % 7][1], seed % 3, seed).upper()}."
        f" {items[seed % 3][1].replace(' ', ' _ ')}"
        for seed in range(50)
    ]
    texts += EDGE_CASE_TEXTS + texts[:3]
    benchmark = Benchmark(
        frame(ITEM_SCHEMA, items), max_pattern_bytes=max_pattern_bytes
    )
    result = benchmark.find(frame(DOCUMENT_SCHEMA, enumerate(texts)).coalesce(1))
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [
            (doc_id, *brute_force_contamination(text, items))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_question_and_answer_match_offsets_refer_to_original_text(frame):
    items = frame(
        "item_id string, question string, answer string",
        [("q", "Who is it?", "Blå bær")],
    )
    text = "😀 Søt: WHO,  is\nit -- Blå bær! Whole is it, blå bærtur. blå... bær"
    result = (
        Benchmark(items, ["question", "answer"])
        .find(frame(DOCUMENT_SCHEMA, [(1, text)]))
        .first()
    )
    matches = [text[passage.start : passage.end] for passage in result.passages]
    assert matches == ["WHO,  is\nit -- Blå bær", "blå... bær"]


def test_drops_documents_with_at_least_five_percent_overlap(frame):
    benchmark = Benchmark(frame(ITEM_SCHEMA, [(1, "secret")]))
    rows = [
        (1, f"secret {generate_text(19, 0)}"),
        (2, f"secret {generate_text(20, 0)}"),
        (None, None),
    ]
    assert_same_rows(
        benchmark.drop_contaminated(frame(DOCUMENT_SCHEMA, rows)), rows[1:]
    )
