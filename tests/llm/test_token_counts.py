"""Test the token-counting automaton against greedy longest-match tokenisation."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from broadsheet.llm import jobs
from broadsheet.llm.token_counts import PieceCounter, read_vocabulary
from tests.helpers import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, words_of


def count_greedy_tokens(word, pieces, max_piece_bytes=64):
    """Return the greedy longest-match token count, or 0 if the word cannot be tokenised."""
    word, start, count = b" " + word, 0, 0
    while start < len(word):
        ends = range(min(len(word), start + max_piece_bytes), start, -1)
        start = next((end for end in ends if word[start:end] in pieces), None)
        if start is None:
            return 0
        count += 1
    return count


@given(
    st.sets(st.from_regex(rb" ?[abc]{0,4}", fullmatch=True), max_size=25),
    st.text("abc", min_size=1),
)
@settings(deadline=None, max_examples=500)
def test_counts_match_greedy_tokenisation(pieces, word):
    assert PieceCounter(pieces).count_word(word.encode()) == count_greedy_tokens(
        word.encode(), pieces
    )


def test_wordpiece_counts_match_tokenizers_library(frame, tmp_path):
    pieces = [
        "[UNK]",
        "a",
        "abcdx",
        "##b",
        "##c",
        "##cdy",
        "##dz",
        "blå",
        "##bær",
        "##æ",
    ]
    (tmp_path / "vocabulary.txt").write_text("\n".join(pieces), encoding="utf-8")
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}, unk_token="[UNK]"
    )
    texts = ["abcdz abcd", "abcdx\tabcdy\nabbb", "blåbær blåbæ b", "", None]
    counter = PieceCounter(read_vocabulary(str(tmp_path / "vocabulary.txt")))
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = [
            token.id for word in words_of(text) for token in model.tokenize(word)
        ]
        expected.append(
            (doc_id, text, len(words_of(text)), len(token_ids), token_ids.count(0))
        )
    assert_same_rows(counter.count(frame(DOCUMENT_SCHEMA, enumerate(texts))), expected)


@pytest.mark.parametrize("name", [jobs.DEFAULT_VOCABULARY, "byte_bpe_50k.tiktoken"])
def test_corpus_token_counts_with_pretrained_vocabulary(spark, corpus, name):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    pieces = set(read_vocabulary(path))
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    doc_words = {row.doc_id: words_of(row.text) for row in docs.collect()}
    counts = {
        word: count_greedy_tokens(word.encode(), pieces)
        for word in set().union(*doc_words.values())
    }
    expected = [
        (doc_id, len(words), sum(map(counts.get, words)), 0)
        for doc_id, words in doc_words.items()
    ]
    assert_same_rows(jobs.token_counts(spark, corpus, path), expected)


def test_wordpiece_json_and_text_vocabularies_match(tmp_path):
    pieces = ["[UNK]", "blå", "##bær", "#"]
    text_path = tmp_path / "pieces.txt"
    json_path = tmp_path / "pieces.json"
    text_path.write_text("\n".join(pieces), encoding="utf-8")
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}, unk_token="[UNK]"
    )
    Tokenizer(model).save(str(json_path))
    assert read_vocabulary(str(json_path)) == read_vocabulary(str(text_path))


def test_byte_level_json_and_tiktoken_vocabularies_match():
    stem = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k"
    tiktoken_pieces = read_vocabulary(f"{stem}.tiktoken")
    assert set(read_vocabulary(f"{stem}.json")) == set(tiktoken_pieces)


def test_rejects_vocabulary_with_end_of_word_markers():
    with pytest.raises(ValueError, match="word ends"):
        read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="vocabulary"):
        read_vocabulary("merges.bin")
