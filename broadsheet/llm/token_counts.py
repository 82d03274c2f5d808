"""Linear-time greedy WordPiece token counting (Song et al., 2021).

The vocabulary is stored as a trie. On a mismatch, naive longest-match tokenisation emits some
tokens and rescans the remainder. Here each node stores that token count and a failure link to the
node the remainder would reach, so every byte is read once and no tokens are materialised.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from broadsheet.llm.rows import text_udf, text_of, with_fields
from broadsheet.llm.words import whitespace_words

# The automaton is shipped to every task and has at most one node per vocabulary byte.
MAX_VOCABULARY_BYTES = 8 * 2**20

_ROOT, _NOWHERE = 0, -1


def read_vocabulary(path: str) -> list[bytes]:
    """Read subword pieces from a vocabulary file. Word-initial pieces have a leading space.

    Supports SentencePiece ``.model`` files, ``.tiktoken`` rank files, WordPiece ``.txt`` lists and
    ``.json`` files for WordPiece or byte-level tokenizers.
    """
    file = Path(path)
    if file.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_file=str(file))
        return [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(piece_id)
                else piece.replace("▁", " ").encode()
            )
            for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
            if not (model.is_control(piece_id) or model.is_unknown(piece_id))
        ]
    if file.suffix == ".tiktoken":
        return [base64.b64decode(piece) for piece in file.read_bytes().split()[::2]]
    if file.suffix == ".txt":
        return _from_word_pieces(file.read_bytes().split(), b"##")
    if file.suffix == ".json":
        return _from_tokenizer(json.loads(file.read_bytes()))
    raise ValueError(f"{path} is not a .model, .tiktoken, .txt or .json vocabulary.")


def _from_word_pieces(pieces: Iterable[bytes], prefix: bytes) -> list[bytes]:
    """Strip ``prefix`` from continuation pieces and prepend a space to word-initial pieces."""
    return [
        piece[len(prefix) :] if piece.startswith(prefix) else b" " + piece
        for piece in pieces
    ]


def _from_tokenizer(tokenizer: dict) -> list[bytes]:
    model = tokenizer["model"]
    decoder = tokenizer.get("decoder") or {}
    if prefix := model.get("continuing_subword_prefix"):
        return _from_word_pieces(map(str.encode, model["vocab"]), prefix.encode())
    if model.get("end_of_word_suffix") or decoder.get("type") != "ByteLevel":
        raise ValueError(
            "A .json vocabulary must be WordPiece, or byte-level without word ends."
        )
    # Byte-level files map visible bytes to themselves and the rest to code points from U+0100 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    return [piece.translate(byte_decoder).encode("latin-1") for piece in model["vocab"]]


class PieceCounter:
    """A longest-match automaton that counts tokens using ``pieces`` from ``read_vocabulary``."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        pieces = set(pieces)
        if sum(map(len, pieces)) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"The vocabulary has more than {MAX_VOCABULARY_BYTES:,} bytes."
            )
        self._edges: dict[int, int] = {}
        self._failures, self._n_popped = [_NOWHERE], [0]
        nodes = {b"": _ROOT}
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        # Failure links point to shorter prefixes, so add nodes in order of length.
        for prefix in sorted(prefixes, key=len):
            nodes[prefix] = self._add_node(
                nodes[prefix[:-1]], prefix[-1], prefix in pieces
            )

    def _add_node(self, parent: int, byte: int, is_piece: bool) -> int:
        failure, n_popped = _ROOT, 1
        if not is_piece:
            failure = self._failures[parent]
            n_popped = self._n_popped[parent]
            while failure != _NOWHERE and failure << 8 | byte not in self._edges:
                failure, n_popped = (
                    self._failures[failure],
                    n_popped + self._n_popped[failure],
                )
            failure = self._edges.get(failure << 8 | byte, _NOWHERE)
        node = self._edges[parent << 8 | byte] = len(self._failures)
        self._failures.append(failure)
        self._n_popped.append(n_popped)
        return node

    def count_word(self, word: bytes) -> int:
        """Return the number of tokens in ``word``, or 0 if no piece matches at some position."""
        get_child = self._edges.get
        failures = self._failures
        n_popped = self._n_popped
        node, count = _ROOT, 0
        for byte in b" " + word:
            while (child := get_child(node << 8 | byte)) is None:
                count = count + n_popped[node]
                node = failures[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node > _ROOT:
            count = count + n_popped[node]
            node = failures[node]
        return count if node == _ROOT else 0

    def count(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_tokens`` and ``n_unknown`` counts for each ``text``.

        Words are split on whitespace, with no limit on word or text length. A word that cannot be
        tokenised counts as one unknown token. All counts are 0 for null or empty texts.
        """
        schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
        return with_fields(docs, text_udf(self._count_block, schema)(text_of()))

    def _count_block(self, texts: list[bytes]) -> dict:
        words = whitespace_words(texts)
        unique_words, word_ids = words.vocabulary()
        counts = np.fromiter(
            map(self.count_word, unique_words), np.int64, len(unique_words)
        )[word_ids]
        return {
            "n_words": words.counts,
            "n_tokens": words.sum_by_text(np.maximum(counts, 1)).astype(np.int64),
            "n_unknown": words.count_by_text(counts == 0),
        }
