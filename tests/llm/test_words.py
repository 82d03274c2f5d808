"""Test vectorised word tokenisation against regular expressions."""

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm.words import (
    ALPHANUMERIC,
    alphanumeric_words,
    letter_words,
    whitespace_words,
    split_letters,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, lower_ascii, words_of

TEXTS = st.lists(st.text("aAb.1 \n\t\x00éİΣ日😀\u0301\u00a0", max_size=40), max_size=5)


def decode_words(words):
    indices = np.arange(len(words))
    words_by_row = [[] for _ in words.counts]
    for row, word in zip(words.rows, words.quote(indices, indices), strict=True):
        words_by_row[row].append(word.decode())
    return words_by_row


def encode_texts(texts):
    return [(text or "").encode() for text in texts]


@given(TEXTS)
@settings(deadline=None)
def test_whitespace_and_alphanumeric_tokenisation_match_regex(texts):
    assert decode_words(whitespace_words(encode_texts(texts))) == list(
        map(words_of, texts)
    )
    expected = [regex.findall(f"{ALPHANUMERIC}+", lower_ascii(text)) for text in texts]
    assert decode_words(alphanumeric_words(encode_texts(texts))) == expected


@given(TEXTS)
@settings(deadline=None)
def test_offsets_refer_to_original_text(texts):
    words = letter_words(encode_texts(texts))
    offsets = words.locate(np.arange(len(words)), np.arange(len(words)))
    expected = [
        match.span()
        for text in texts
        for match in regex.finditer(r"[\p{L}\p{M}]+", text)
    ]
    assert list(zip(offsets["start"], offsets["end"], strict=True)) == expected


@given(st.lists(st.text("ab ", max_size=60), max_size=4), st.integers(1, 13))
@settings(deadline=None)
def test_hashes_match_iff_ngrams_are_equal(texts, length):
    ngrams = [
        tuple(words[start : start + length])
        for words in map(words_of, texts)
        for start in range(len(words) - length + 1)
    ]
    hashes = whitespace_words(encode_texts(texts)).windows(length)[1]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_no_collisions_on_inputs_adversarial_to_linear_hashes():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(2**14))
    complement = thue_morse.translate(str.maketrans("ab", "ba"))
    words = [
        thue_morse,
        complement,
        "a",
        "a\x00",
        "\x00a",
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    assert len(set(whitespace_words(encode_texts(words)).hashes)) == len(words)


def test_spark_split_letters_matches_letter_words(frame):
    df = frame("text string", [(text,) for text in EDGE_CASE_TEXTS]).select(
        split_letters("text")
    )
    assert [row[0] for row in df.collect()] == decode_words(
        letter_words(encode_texts(EDGE_CASE_TEXTS))
    )
