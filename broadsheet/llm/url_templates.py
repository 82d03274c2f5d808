"""URL filtering using manual rules and a learned per-host tree of path templates.

The tree grows one split per iteration, to any depth and for all hosts at once. Numbers and IDs are
replaced with placeholders. Under each node, segments that are rare or whose bad-page rate does not
differ from their siblings' merge into a wildcard branch; the rest are grouped by purity. Templates
whose labelled pages are nearly all bad are blocked, including their unlabelled pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from broadsheet.llm.rows import (
    checkpoint,
    digest,
    restore_columns,
    stash_columns,
    text_of,
)
from broadsheet.operators.relational import lookup, ordered_list, union_all

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_ID_PATTERN = r"(?i)(?<![a-z0-9])(?=[a-f-]{0,40}[0-9])(?=[0-9-]{0,40}[a-f])[0-9a-f]{8}[0-9a-f-]*+(?![a-z])"
_PURITY_BANDS = 5
_NODE_KEYS = ["host", "template"]
_LEVEL_KEYS = ["node_key", "step"]
_COUNT_COLUMNS = ["n_paths", "n_labelled", "n_bad"]


class Rule(NamedTuple):
    """An allow or block rule matching a host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    """Parameters for growing and classifying templates.

    A segment in fewer than ``min_support`` paths is treated as variable. A branch splits from its
    siblings if its bad-page rate is at least ``min_z`` standard errors from theirs. A template's
    rate is smoothed towards its host's, and the host's towards the corpus rate, each with
    ``prior_pages`` pseudocounts. A template is blocked if its smoothed rate reaches ``min_purity``.
    """

    min_support: int = 3
    min_z: float = 1.96
    prior_pages: float = 2.0
    min_purity: float = 0.8


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return translate(regexp_extract(url, _URL_PATTERN, 1), uppercase, uppercase.lower())


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(url, _URL_PATTERN, 2)


def longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the longest match's ``rule`` and ``verdict``, or null if none. Block wins ties."""
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.host + rule.path), rule)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias(
            "verdict"
        )
        best_match = when(is_match, struct(*fields)).otherwise(best_match)
    return best_match


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings | None = None,
) -> DataFrame:
    """Assign each ``url`` a ``verdict`` from its ``rule``, falling back to its ``template``.

    ``is_bad`` labels the pages, with null for unknown; a matching rule overrides it. Rows with the
    same host and path count once and are labelled by majority vote, with ties treated as unknown.
    Also adds ``host``, ``path`` and the template's ``purity``.

    A URL that is null or lacks ``://`` gets an empty host and path. Paths may have any length.
    If no page is labelled bad, every URL not blocked by a rule is allowed.
    """
    settings = settings or TreeSettings()
    url = text_of("url")
    df = stash_columns(
        pages, host=url_host(url), path=url_path(url), is_bad=is_bad.cast("boolean")
    )
    matched_rule = longest_matching_rule(rules, col("host"), col("path"))
    df = df.withColumns({"ruling": matched_rule, "shape": _normalise_path(col("path"))})

    label = coalesce(col("ruling.verdict") == BLOCK, "is_bad")
    vote = F.sum(2 * label.cast("int") - 1).alias("vote")
    votes = df.groupBy("host", "path", "shape").agg(vote)
    paths = votes.groupBy("host", "shape").agg(
        count("*").alias("n_paths"),
        count_if(col("vote") != 0).alias("n_labelled"),
        count_if(col("vote") > 0).alias("n_bad"),
    )
    templates = _with_purity(_grow_tree(paths, settings), settings.prior_pages)

    predicted = when(col("purity") >= settings.min_purity, BLOCK).otherwise(ALLOW)
    result_cols = {
        "rule": col("ruling.rule"),
        "verdict": coalesce("ruling.verdict", predicted),
    }
    classified = lookup(df, templates, ["host", "shape"], "left").withColumns(
        result_cols
    )
    return restore_columns(
        classified, pages, "host", "path", "rule", "verdict", "template", "purity"
    )


def _normalise_path(path: Column) -> Column:
    """Split a path into non-empty segments, replacing IDs and numbers with placeholders."""
    masked = regexp_replace(
        regexp_replace(path, r"([*{\\])", r"\\$1"), _ID_PATTERN, "{id}"
    )
    return array_remove(split(regexp_replace(masked, "[0-9]++", "{n}"), "/"), "")


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _grow_tree(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Assign a ``template`` to each host's normalised paths, iterating only on unfinished ones."""
    # Use hash keys for paths and nodes to avoid repeating a long path for each of its segments.
    path_key = digest(concat_ws("/", "host", "shape"))
    node_key = digest(concat(*_NODE_KEYS))
    paths = paths.withColumns(
        {"shape_key": path_key, "template": lit(""), "depth": lit(0)}
    )
    is_finished = col("depth") == size("shape")
    finished = []
    while True:
        paths = checkpoint(paths.withColumn("node_key", node_key))
        finished.append(
            paths.filter(is_finished).select(*_NODE_KEYS, "shape", *_COUNT_COLUMNS)
        )
        pending = paths.filter(~is_finished)
        if pending.isEmpty():
            return union_all(finished)
        paths = _grow_to_next_split(pending, settings)


def _grow_to_next_split(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template through its node's next split, or to the end of the path if none.

    A node's paths share one branch down to that level, so all levels can be named at once. The
    number of iterations therefore depends on the splits along a path rather than on its length.
    """
    remaining = posexplode(F.slice("shape", col("depth") + 1, size("shape")))
    segments = paths.select(
        "shape_key", "node_key", *_COUNT_COLUMNS, remaining.alias("step", "segment")
    )
    names = checkpoint(_name_branches(segments, settings))
    levels = names.groupBy(*_LEVEL_KEYS).agg(
        (F.min("name") != F.max("name")).alias("is_fork")
    )
    splits = (
        levels.filter("is_fork").groupBy("node_key").agg(F.min("step").alias("fork"))
    )
    is_in_prefix = col("fork").isNull() | (col("step") <= col("fork"))
    prefix_names = lookup(names, splits, ["node_key"], "left").filter(is_in_prefix)

    named_segments = lookup(segments, prefix_names, [*_LEVEL_KEYS, "segment"])
    extensions = named_segments.groupBy("shape_key").agg(
        ordered_list("name", "step").alias("names")
    )
    updates = {
        "template": concat_ws("/", "template", "names"),
        "depth": col("depth") + size("names"),
    }
    return lookup(paths, extensions, ["shape_key"]).withColumns(updates).drop("names")


def _name_branches(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each segment at each level to the ``name`` of its merged branch."""
    branches = segments.groupBy(*_LEVEL_KEYS, "segment").agg(*_sum_counts())
    branches = lookup(
        branches, branches.groupBy(*_LEVEL_KEYS).agg(*_sum_counts("node_")), _LEVEL_KEYS
    )

    n_labelled = col("n_labelled")
    rate = try_divide("node_n_bad", "node_n_labelled")
    variance = (
        n_labelled * rate * (1 - rate) * (1 - try_divide(n_labelled, "node_n_labelled"))
    )
    z = try_divide(col("n_bad") - n_labelled * rate, sqrt(variance))
    is_significant = (col("n_paths") >= settings.min_support) & (
        F.abs(z) >= settings.min_z
    )
    band = F.round(try_divide("n_bad", n_labelled) * (_PURITY_BANDS - 1))
    banded = branches.withColumn(
        "band", when(is_significant, band).otherwise(-1).cast("int")
    )

    first, last = F.min("segment"), F.max("segment")
    name = (
        when((first == last) & (F.sum("n_paths") >= settings.min_support), first)
        .when(col("band") < 0, "*")
        .otherwise(format_string("{%s..%s}", first, last))
    )
    names = banded.groupBy(*_LEVEL_KEYS, "band").agg(name.alias("name"))
    return lookup(banded, names, [*_LEVEL_KEYS, "band"]).select(
        *_LEVEL_KEYS, "segment", "name"
    )


def _with_purity(paths: DataFrame, prior_pages: float) -> DataFrame:
    def smooth_rate(prior_rate: Column | float) -> Column:
        n_bad = col("n_bad") + prior_pages * prior_rate
        return try_divide(n_bad, col("n_labelled") + prior_pages)

    global_rate = paths.agg(*_sum_counts()).select(smooth_rate(0.0)).first()[0] or 0.0
    hosts = (
        paths.groupBy("host")
        .agg(*_sum_counts())
        .select("host", smooth_rate(global_rate).alias("of_host"))
    )
    templates = lookup(paths.groupBy(*_NODE_KEYS).agg(*_sum_counts()), hosts, ["host"])
    templates = templates.select(
        *_NODE_KEYS, smooth_rate(col("of_host")).alias("purity")
    )
    return lookup(paths.select(*_NODE_KEYS, "shape"), templates, _NODE_KEYS)
