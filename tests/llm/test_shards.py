"""Test the distributed primitives: cross-shard aggregation, connected components, checkpoints."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from broadsheet.llm import shards
from broadsheet.llm.components import connected_components
from broadsheet.llm.rows import as_bytes, checkpoint, text_udf
from broadsheet.llm.words import whitespace_words
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import generate_text


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_global_word_counts_shuffle_text_only_once(frame, tiny_batches, monkeypatch):
    def build_request(shard):
        words = whitespace_words(as_bytes(shard["text"]))
        word_bytes = words.quote(np.arange(len(words)), np.arange(len(words)))
        ones = np.ones(len(words), dtype=np.int64)
        return shards.AggregationRequest(
            words.hashes, words.hashes, ones, lambda n: {"word": word_bytes, "n": n}
        )

    monkeypatch.setattr(shards, "_MAX_UNFOLDED", 5)
    texts = [
        f"hot {generate_text(20, seed, vocabulary=300)} hot" for seed in range(200)
    ] + [""]
    df = frame("text string", [(text,) for text in texts * 2])
    result = shards.aggregate_across_shards(
        df, 0, build_request, shards.COUNT_AT_MOST, "word string, n bigint"
    )
    counts = Counter(" ".join(texts).split())
    assert_same_rows(result, [(word, counts[word]) for word in counts.elements()])
    assert "ReusedExchange" in get_executed_plan(result)


def test_connected_components_handles_long_chain_star_and_self_loop(frame):
    chain = random.Random(3).sample(range(100, 400), 300)
    star_edges = [(999, leaf) for leaf in range(500, 800)]
    edges = [*zip(chain, chain[1:], strict=False), *star_edges, (7, 7), (1, 2), (2, 1)]
    expected = [(node, 100) for node in range(101, 400)] + [(2, 1), (999, 500)]
    expected += [(leaf, 500) for leaf in range(501, 800)]
    assert_same_rows(connected_components(frame("a bigint, b bigint", edges)), expected)


def test_checkpoint_is_reliable_and_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    result = checkpoint(spark.range(100).groupBy((col("id") % 3).alias("key")).count())
    assert_same_rows(result, [(0, 34), (1, 33), (2, 33)])
    assert result._jdf.queryExecution().analyzed().rdd().getCheckpointFile().isDefined()
    assert all(
        original_conf.get(key, "false") == value
        for key, value in spark.conf.getAll.items()
    )


def test_text_udf_passes_whole_texts_in_bounded_blocks(frame):
    def compute_sizes(texts):
        return {
            "own": list(map(len, texts)),
            "block": [sum(map(len, texts[:-1]))] * len(texts),
        }

    lengths = [3, 50, 0, 4, 4, 4, 4, 9, 1]
    df = frame("text string", [("x" * length,) for length in lengths]).coalesce(1)
    result = df.select(
        text_udf(compute_sizes, "own int, block int", block_bytes=10)("text")
    ).collect()
    assert [row[0].own for row in result] == lengths
    assert max(row[0].block for row in result) < 10
