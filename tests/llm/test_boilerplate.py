"""Test frequent-line removal and text statistics against hand-computed results."""

from itertools import product

from broadsheet.llm.boilerplate import frequent_lines, remove_frequent_lines
from broadsheet.llm.text_statistics import with_text_statistics
from tests.helpers import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def test_removes_frequent_lines_per_host(frame):
    rows = [
        (1, "Page 1 of 9\nthe first story is long\n---\nPAGE 2 OF 9!", "a"),
        (2, "page 10 of 20\n---\nshort", "a"),
        (None, "Page 3, of 9", "a"),
        (3, "Page 1 of 9\n---\nelsewhere", "b"),
        (4, None, "a"),
        (5, "", "a"),
    ]
    expected = [
        (1, "the first story is long\n---", "a", 2, 28 / 53, False),
        (2, "---\nshort", "a", 1, 10 / 24, True),
        (None, "", "a", 1, 0.0, True),
        *[(*row, 0, 1.0, False) for row in rows[3:]],
    ]
    assert_same_rows(
        remove_frequent_lines(
            frame(DOCUMENT_WITH_SOURCE_SCHEMA, rows), max_documents=2
        ),
        expected,
    )


def test_line_frequency_counts_distinct_documents(frame):
    doc_ids = [1, 1, 3, None]
    rows = [(doc_id, "menu\nmenu\nmenu\nx", None) for doc_id in doc_ids] + [
        (2, "menu\nabcd", None)
    ]
    docs = frame(DOCUMENT_WITH_SOURCE_SCHEMA, rows)
    assert frequent_lines(docs, max_documents=2).isEmpty()
    expected = [(doc_id, "x", None, 3, 2 / 17, True) for doc_id in doc_ids]
    expected.append((2, "abcd", None, 1, 0.5, False))
    assert_same_rows(remove_frequent_lines(docs, max_documents=1), expected)


def test_frequency_threshold_is_an_absolute_count(frame):
    rows = [(n, f"rare {n}" if n < 10 else f"common {n}", "a") for n in range(100)]
    result = frequent_lines(frame(DOCUMENT_WITH_SOURCE_SCHEMA, rows))
    assert_same_rows(result.select("host", "n_documents"), [("a", 10), ("a", 90)])


def test_unrelated_documents_on_same_host_do_not_affect_results(frame):
    words = ["".join(letters) for letters in product("abcdefghij", repeat=4)]
    rows = [(n, f"{words[n]}\nshared by six", "a") for n in range(6)]
    rows += [(n, f"{words[n]}\nshared by five", "a") for n in range(6, 11)]
    expected = [(n, words[n], "a", 1, 5 / 19, True) for n in range(6)]
    expected += [(*row, 0, 1.0, False) for row in rows[6:]]
    for unrelated_rows in ([], [(None, word, "a") for word in words]):
        result = remove_frequent_lines(
            frame(DOCUMENT_WITH_SOURCE_SCHEMA, rows + unrelated_rows)
        )
        assert_same_rows(result.dropna(subset="doc_id"), expected)


def test_text_statistics(frame):
    texts = ["a b c ø a b c\n \n \nx # <y>\nx # <y>\nx # <y> ", None, "a b a b a"]
    result = with_text_statistics(
        frame(DOCUMENT_SCHEMA, enumerate(texts)), 5, max_repeat_percent=94
    )
    expected = [
        (0, 16, 22, 9, 1, 15, False),
        (1, 0, 0, 0, 0, 0, True),
        (2, 5, 5, 0, 0, 5, True),
    ]
    assert_same_rows(result.drop("text"), expected)
