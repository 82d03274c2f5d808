"""Test text cleaning, TF-IDF and ranking by shared terms or features."""

import random

import numpy as np
import pytest
import regex

from broadsheet.functions.text import letter_tokens, lower_text, strip_html, words
from broadsheet.search.tiles import TilingConfig
from tests.helpers import assert_same_rows

SMALL_TILES = TilingConfig(shard_rows=70, slice_rows=200)
# Synthetic strings with characters that regex engines tend to handle differently.
UNICODE_TEXTS = [
    "Blåbær\u00a0ÆØÅ\u2003x\u0085y end. a,b 2017 x²",
    "İSTANBUL ΟΔΟΣ ẞ e\u0301n 𝒳𝒴 😀a a😀 a_b Ⅷ",
    "<b>a</b> <i\n> <<x>> <\r> 1 < 2 &amp;",
]


def test_text_functions_match_python_reference(frame):
    df = frame("text string", [(text,) for text in UNICODE_TEXTS])
    actual = df.select(
        letter_tokens(lower_text("text")), words("text"), strip_html("text")
    )
    expected = [
        (
            [token for token in text.lower().split() if token.isalpha()],
            regex.findall(r"[\p{L}\p{N}_]+", text),
            regex.sub("<.*?>", "", text),
        )
        for text in UNICODE_TEXTS
    ]
    assert_same_rows(actual, expected)
