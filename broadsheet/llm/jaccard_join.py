"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Under any global ordering of shingles, two sufficiently similar sets must share a shingle in their
prefixes (their first few elements). Ordering by ascending frequency gives the shortest posting
lists, so it is used to generate candidate pairs. A pair is verified by set intersection only if its
prefixes also overlap under each additional ordering: descending frequency, then random orderings
(Rong et al., 2013).

Identical texts are deduplicated to one node, and shingles unique to one text are only counted.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_prepend,
    array_sort,
    arrays_overlap,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    stack,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from broadsheet.functions.hashing import seeded_uniform
from broadsheet.llm.components import connected_components
from broadsheet.llm.rows import (
    as_bytes,
    checkpoint,
    digest,
    distinct_texts,
    id_rank,
    lists_of,
    restore_columns,
    stash_columns,
    text_of,
)
from broadsheet.llm.shards import (
    COUNT_AT_MOST,
    AggregationRequest,
    aggregate_across_shards,
)
from broadsheet.llm.words import (
    NOT_SPACE,
    Words,
    hash_pairs,
    group_positions,
    whitespace_words,
)
from broadsheet.operators.relational import lookup, top_k

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
N_ORDERS = 3

# Number of probes per posting list in the first round, and its growth factor per round.
_FIRST_PROBES, _PROBE_GROWTH = 2, 16
_PAIRS_PER_TILE = 2**16


class JaccardJoin:
    """Find near duplicates in ``docs``, which must have ``doc_id`` and ``text`` columns.

    Each text is represented by its set of shingles of ``shingle_words`` words, with A-Z
    lower-cased; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is greater than or equal to ``min_similarity``. Texts are never truncated.

    A text that is null or has no words has an empty set and is never linked. Links depend only on
    the text: repeated rows are exact duplicates, and sharing an id does not link different texts.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_similarity: float = MIN_SIMILARITY,
        shingle_words: int = SHINGLE_WORDS,
        n_orders: int = N_ORDERS,
    ) -> None:
        if not 0 < min_similarity <= 1 or shingle_words < 1 or n_orders < 1:
            raise ValueError(
                "Needs a similarity in (0, 1], and at least one word and one order."
            )
        self._docs = docs
        self._threshold = Fraction(min_similarity).limit_denominator(10**6)
        self._prefixes = [f"prefix_{order}" for order in range(1, n_orders)]
        self._texts, n_bytes = distinct_texts(docs)
        prefix_schema = "".join(f", {name} array<int>" for name in self._prefixes)
        sets = aggregate_across_shards(
            docs.select(digest(text_of()).alias("digest"), text_of().alias("text")),
            n_bytes,
            partial(
                _build_shingle_count_request,
                length=shingle_words,
                threshold=self._threshold,
                prefixes=self._prefixes,
            ),
            COUNT_AT_MOST,
            f"digest binary, size bigint, shared array<bigint>{prefix_schema}",
        )
        self._sets = checkpoint(sets.withColumn("node", monotonically_increasing_id()))

    def groups(self, count_links: bool = False) -> DataFrame:
        """Return the documents with ``n_shingles``, ``copy_of`` and ``component_id`` added.

        ``copy_of`` is the smallest id with the same text, and ``component_id`` is the smallest id
        in the connected component. Both include the document itself, and are null if all those ids
        are null. ``count_links`` adds ``n_links`` to each row and is as expensive as ``links``.
        """
        df = stash_columns(self._docs, doc_id=_doc_id(), digest=digest(text_of()))
        df = lookup(df, self._components(), ["digest"], "left")
        own_id_if_empty = when(col("size") == 0, col("doc_id"))
        output_columns = {
            "n_shingles": col("size"),
            "component_id": own_id_if_empty.otherwise(col("keeper.first_id")),
            "copy_of": own_id_if_empty.otherwise(col("first_id")),
        }
        if count_links:
            df = lookup(df, self._link_counts(), ["digest"], "left")
            output_columns["n_links"] = col("n_links")
        return restore_columns(
            df.withColumns(output_columns), self._docs, *output_columns
        )

    def one_per_group(self) -> DataFrame:
        """Return the row with the smallest id in each group unchanged, breaking ties by content."""
        df = stash_columns(
            self._docs,
            digest=digest(text_of()),
            id_rank=id_rank(_doc_id()),
            has_words=text_of().rlike(NOT_SPACE),
        )
        # Including the id avoids skew from duplicates, and the window and join share one shuffle.
        join_keys = ["digest", "id_rank"]
        deduplicated = top_k(df, join_keys, [xxhash64(to_json(struct("*")))], 1)
        canonical = self._components().filter(col("digest") == col("keeper.digest"))
        canonical = canonical.select(
            "digest", "keeper.id_rank", lit(True).alias("is_keeper")
        )
        result = deduplicated.join(canonical, join_keys, "left").filter(
            col("is_keeper") | ~col("has_words")
        )
        return restore_columns(result, self._docs)

    def links(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for all links between distinct texts.

        Each text is identified by its ``copy_of``. A group of n near duplicates has O(n^2) links,
        so prefer ``groups`` unless the individual links are needed.
        """
        links = _join_pair_attributes(self._all_links(), self._by_node("first_id"))
        ids = array_sort(array("first_id", "other_first_id"))
        return links.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def _all_links(self) -> DataFrame:
        probe_all = {"probes": lit(True), "n_probes": col("n_listed")}
        return self._verify(
            _candidates(_candidate_postings(self._postings()).withColumns(probe_all))
        )

    def _by_node(self, *columns: str) -> DataFrame:
        nodes = self._sets.select("digest", "node", "size")
        return lookup(nodes, self._texts, ["digest"]).select("node", *columns)

    def _link_counts(self) -> DataFrame:
        """For each digest, count the other rows linked to a row with that text."""
        links = _join_pair_attributes(self._all_links(), self._by_node("n_copies"))
        endpoints = stack(lit(2), "node", "other_n_copies", "other_node", "n_copies")
        degrees = (
            links.select(endpoints.alias("node", "n"))
            .groupBy("node")
            .agg(F.sum("n").alias("n"))
        )
        texts = lookup(
            self._by_node("digest", "size", "n_copies"), degrees, ["node"], "left"
        )
        n_links = when(
            col("size") > 0, col("n_copies") - 1 + zeroifnull("n")
        ).otherwise(0)
        return texts.select("digest", n_links.alias("n_links"))

    def _components(self) -> DataFrame:
        """Return ``size``, ``first_id`` and the group's canonical text (``keeper``) per digest."""
        texts = self._sets.select("digest", "size", col("node").alias("group"))
        for merges in self._merge_rounds():
            texts = _merge_groups(texts, merges)
        texts = checkpoint(lookup(texts, self._texts, ["digest"]))
        first_text = F.min(
            struct(id_rank("first_id").alias("id_rank"), "digest", "first_id")
        )
        canonical = texts.groupBy("group").agg(first_text.alias("keeper"))
        return lookup(texts, canonical, ["group"]).drop("group")

    def _merge_rounds(self) -> list[DataFrame]:
        """Return each round's group merges, iterating until no candidate pair spans two groups.

        Each round compares a few probes from every posting list with the rest of that list, then
        removes them from it. Near duplicates quickly merge into one group and their lists are
        pruned, so a large group costs only a few comparisons per member. Lists that still span
        multiple groups are eventually searched exhaustively.
        """
        rounds = []
        postings = self._postings()
        n_probes = _FIRST_PROBES
        while True:
            active_postings = checkpoint(
                _choose_probes(_candidate_postings(postings), n_probes)
            )
            max_outside_main_group = active_postings.agg(F.max("n_outsiders")).first()[
                0
            ]
            if max_outside_main_group is None:
                return rounds
            links = self._verify(_candidates(active_postings))
            rounds.append(connected_components(links.select("group", "other_group")))
            if max_outside_main_group <= n_probes:
                return rounds
            remaining = active_postings.filter(
                (col("n_outsiders") > n_probes) & ~col("probes")
            )
            postings = _merge_groups(remaining.select(*postings.columns), rounds[-1])
            n_probes *= _PROBE_GROWTH

    def _linkable(self) -> DataFrame:
        """Return the sets that share enough shingles (``n_shared``) with other texts to link."""
        sets = self._sets.withColumn("n_shared", size("shared").cast("bigint"))
        return sets.filter(col("n_shared") > 0)

    def _postings(self) -> DataFrame:
        """Build an inverted index with one row per text and prefix shingle (token), rarest first.

        ``before`` is the text's previous token. ``reach`` is the maximum size of a set that the
        text can link to if the two share no earlier token.
        """
        num = self._threshold.numerator
        denom = self._threshold.denominator
        min_overlap = expr(f"(size * {num} + {denom - 1}) div {denom}")
        prefix = F.slice("shared", 1, (col("n_shared") - min_overlap + 1).cast("int"))
        sets = self._linkable().select(
            "node", "size", "n_shared", prefix.alias("token")
        )
        # Use the node id as a sentinel predecessor for the first token, as it is unique per text.
        prev_tokens = F.slice(array_prepend("token", col("node")), 1, size("token"))
        exploded = posexplode(arrays_zip("token", prev_tokens.alias("before")))
        return sets.select("node", "size", "n_shared", exploded).select(
            "col.token",
            "col.before",
            "node",
            col("node").alias("group"),
            "size",
            expr(f"(n_shared - pos) * {num + denom} div {num} - size").alias("reach"),
        )

    def _pass_other_orders(self, candidates: DataFrame) -> DataFrame:
        """Keep pairs whose prefixes, truncated using both set sizes, overlap in every ordering."""
        num = self._threshold.numerator
        denom = self._threshold.denominator
        min_overlap = expr(
            f"((size + other_size) * {num} + {num + denom - 1}) div {num + denom}"
        )

        def truncate(side: str, prefix: str) -> Column:
            return F.slice(
                side + prefix, 1, (col(f"{side}n_shared") - min_overlap + 1).cast("int")
            )

        attributes = self._linkable().select(
            "node", "size", "n_shared", *self._prefixes
        )
        pairs = _join_pair_attributes(candidates, attributes)
        for prefix in self._prefixes:
            pairs = pairs.filter(
                arrays_overlap(truncate("", prefix), truncate("other_", prefix))
            )
        return pairs.select(*candidates.columns)

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that pass the other prefix filters and the exact similarity check.

        Filtering on the much shorter prefixes first avoids shuffling full sets for rejected pairs.
        """
        sets = self._linkable().select("node", "size", "shared")
        pairs = _join_pair_attributes(self._pass_other_orders(candidates), sets)
        overlap = size(array_intersect("shared", "other_shared")).cast("bigint")
        # A generator stops Catalyst from recomputing the intersection wherever its size is used.
        pairs = pairs.withColumn("n_both", explode(array(overlap)))
        intersection_size = col("n_both")
        union_size = col("size") + col("other_size") - intersection_size
        is_link = (
            intersection_size * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
        similarity = (intersection_size / union_size).alias("similarity")
        return pairs.filter(is_link).select(*candidates.columns, similarity)


def _doc_id() -> Column:
    return col("doc_id").cast("bigint")


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join ``attributes`` on ``node`` and, with columns prefixed ``other_``, on ``other_node``."""
    other_attributes = attributes.toDF(
        *[f"other_{name}" for name in attributes.columns]
    )
    return lookup(lookup(pairs, other_attributes, ["other_node"]), attributes, ["node"])


def _merge_groups(df: DataFrame, merges: DataFrame) -> DataFrame:
    merged = lookup(df, merges.withColumnRenamed("node", "group"), ["group"], "left")
    return merged.withColumn("group", coalesce("root", "group")).drop("root")


def _typicality() -> Column:
    """Return a score that is highest for the text with the fewest shingles rarer than the token."""
    return col("reach") / col("size") + 1e-4 * seeded_uniform(0, "tie", "node")


def _candidate_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that can still link two groups, with their posting list's statistics.

    ``n_outsiders`` counts the texts in a posting list outside its largest group, ``main_group``.
    """
    group_stats = postings.groupBy("token", "group").agg(
        count("*").alias("n_listed"),
        F.min("before").alias("low_before"),
        F.max("before").alias("high_before"),
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
        F.max(_typicality()).alias("max_typicality"),
    )
    size_with_tiebreak = col("n_listed") + seeded_uniform(0, "tie", "group")
    token_stats = group_stats.groupBy("token").agg(
        F.sum("n_listed").alias("n_listed"),
        (F.sum("n_listed") - F.max("n_listed")).alias("n_outsiders"),
        max_by("group", size_with_tiebreak).alias("main_group"),
        (F.min("low_before") < F.max("high_before")).alias("has_new_pairs"),
        F.min("min_size").alias("min_size"),
        F.max("max_reach").alias("max_reach"),
        F.max("max_typicality").alias("max_typicality"),
    )
    token_stats = token_stats.filter((col("n_outsiders") > 0) & col("has_new_pairs"))
    can_link = (col("reach") >= col("min_size")) & (col("size") <= col("max_reach"))
    active_postings = lookup(postings, token_stats, ["token"]).filter(can_link)
    return active_postings.drop("has_new_pairs", "min_size", "max_reach")


def _choose_probes(postings: DataFrame, n_probes: int) -> DataFrame:
    """Flag the texts outside each posting list's main group as probes.

    If there are more than ``n_probes``, sample about that many and add the most typical text.
    """
    sample_key = seeded_uniform(n_probes, "probe", "node") * col("n_outsiders")
    is_sampled = (col("group") != col("main_group")) & (sample_key <= n_probes)
    is_typical = (col("n_outsiders") > n_probes) & (
        _typicality() == col("max_typicality")
    )
    probe_columns = {
        "probes": is_sampled | is_typical,
        "n_probes": least("n_outsiders", lit(n_probes)),
    }
    return postings.withColumns(probe_columns).drop("main_group", "max_typicality")


def _candidates(postings: DataFrame) -> DataFrame:
    """Pair each posting with its list's probes from other groups, skipping incompatible sizes.

    Long posting lists are salted into tiles, and their probes are replicated to every tile.
    """
    n_tiles = ceil(col("n_listed") / _PAIRS_PER_TILE * col("n_probes"))
    n_tiles = least(n_tiles, col("n_listed"))
    fields = ["before", "node", "group", "size", "reach"]
    tile_id = pmod(xxhash64("node"), n_tiles).alias("tile")
    tiled = postings.select("token", tile_id, "probes", *fields)
    probes = postings.filter("probes").select(
        "token",
        explode(sequence(lit(0), n_tiles - 1)).alias("tile"),
        *[col(name).alias(f"other_{name}") for name in fields],
    )
    pairs = lookup(tiled, probes, ["token", "tile"]).filter(
        (col("group") != col("other_group"))
        & (col("size") <= col("other_reach"))
        & (col("other_size") <= col("reach"))
        # Skip pairs covered by a shared previous token, and emit each pair of probes only once.
        & (col("before") != col("other_before"))
        & (~col("probes") | (col("node") < col("other_node")))
    )
    return pairs.select("node", "group", "other_node", "other_group").distinct()


def _shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each distinct shingle in each text."""
    first_words, hashes = words.windows(length)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < length))
    _, positions = group_positions(words.counts[short_rows])
    positional_hashes = hash_pairs(
        words.hashes[words.counts[words.rows] < length], ~positions
    )
    rows = np.concatenate([words.rows[first_words], short_rows])
    hashes = np.concatenate(
        [hashes, np.add.reduceat(positional_hashes, np.flatnonzero(positions == 0))]
    )
    unique_keys, inverse = np.unique(hash_pairs(hashes, rows), return_inverse=True)
    unique_indices = np.empty(len(unique_keys), dtype=np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return rows[unique_indices], hashes[unique_indices]


def _build_shingle_count_request(
    shard: pa.Table, length: int, threshold: Fraction, prefixes: list[str]
) -> AggregationRequest:
    """Build a request that computes shingle document frequencies and sorts each set by them.

    Shingles unique to one text come first in every ordering and are omitted. A text with too many
    of them to reach the threshold gets empty arrays. Prefixes for the additional orderings keep
    only 32 bits of each hash, so collisions can admit extra candidates but never drop a match.
    """
    words = whitespace_words([text.lower() for text in as_bytes(shard["text"])])
    rows, shingles = _shingle_sets(words, length)
    sizes = np.bincount(rows, minlength=len(shard))

    def build_sorted_sets(doc_freqs: np.ndarray) -> dict:
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        n_shared = np.bincount(rows[doc_freqs > 1], minlength=len(shard))
        n_shared[n_shared < min_overlap] = 0
        keep_mask = (doc_freqs > 1) & (n_shared[rows] > 0)
        token_rows = rows[keep_mask]
        tokens = shingles[keep_mask]
        doc_freqs = doc_freqs[keep_mask]
        prefix_lengths = np.where(n_shared > 0, n_shared - min_overlap + 1, 0)
        sorted_rows, positions = group_positions(n_shared)
        in_prefix = positions < prefix_lengths[sorted_rows]

        rarest_first = tokens[np.lexsort((tokens, doc_freqs, token_rows))]
        array_columns = {"shared": lists_of(n_shared, rarest_first.view(np.int64))}
        for seed, name in enumerate(prefixes):
            ranks = hash_pairs(tokens, seed) if seed else -doc_freqs
            ordered = tokens[np.lexsort((~tokens, ranks, token_rows))]
            array_columns[name] = lists_of(
                prefix_lengths, ordered[in_prefix].astype(np.int32)
            )
        return {"digest": shard["digest"], "size": sizes, **array_columns}

    return AggregationRequest(
        shingles, shingles, np.ones(len(shingles), dtype=np.int64), build_sorted_sets
    )
