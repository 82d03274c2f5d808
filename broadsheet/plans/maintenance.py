"""Jobs that backfill log fields, derive entity tables and incrementally update stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from broadsheet.frames import materialize
from broadsheet.models.als import DEFAULT_SETTING, RESUMED_ITERATIONS, AlsRun, Setting
from broadsheet.operators.events import (
    derive_catalogue,
    derive_profiles,
    upsert_events,
    restore_fields,
)
from broadsheet.operators.ratings import scaled_dwell_ratings
from broadsheet.operators.relational import anti_join, last_per_key, drop_superseded
from broadsheet.recommenders.audience import DEFAULT_K
from broadsheet.recommenders.collaborative import CollaborativeRecommender
from broadsheet.schemas import (
    ARTICLE_SCHEMA,
    EVENT_SCHEMA,
    READER_SCHEMA,
    WIDE_EVENT_SCHEMA,
)
from broadsheet.sources.dataset import Dataset
from broadsheet.sources.deliveries import (
    delivered_articles,
    delivered_events,
    last_records,
)
from broadsheet.sources.incremental import UpsertTable, merge_delivery
from broadsheet.sources.output import Output, Table


def restore_wide_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match_on: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Backfill the wide export's missing category and publish time from the event log.

    Writes ``restored_log``. Event IDs are unique only within a user, so the join can fan out unless
    ``match_on`` includes user_id.
    """
    dataset = Dataset(spark, data_dir)
    restored = restore_fields(dataset["wide_views"], dataset["page_views"], match_on)
    projected = restored.select("export_seq", "seq", *WIDE_EVENT_SCHEMA)
    return Output(spark, output_dir).publish("restored_log", projected)


def build_article_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an article catalogue from the logs alone, using the first record of each article.

    Writes ``derived_catalogue``. Later edits of a title or URL are ignored, so the result is stable
    as the log grows.
    """
    dataset = Dataset(spark, data_dir)
    catalogue = derive_catalogue(dataset["wide_views"], dataset["page_views"])
    return Output(spark, output_dir).publish("derived_catalogue", catalogue)


def build_reader_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the wide log into one profile per user for clustering.

    Writes ``derived_profiles``, with each user's first device and location and activity totals.
    """
    profiles = derive_profiles(Dataset(spark, data_dir)["wide_views"])
    return Output(spark, output_dir).publish("derived_profiles", profiles)


def _merge_target(table: Table, fields: Mapping[str, str], *keys: str) -> UpsertTable:
    return UpsertTable(table, {**fields, "outcome": "string"}, keys)


def merge_event_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Upsert new log files into the stored log, so that a replayed event replaces its old version.

    The target, ``merged_events``, is initialised from the stored log and merges one delivery per
    run. The merge key is (user_id, event_id). Invalid lines are written to ``quarantine``.
    """
    dataset = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    target = _merge_target(
        output.table("merged_events"), EVENT_SCHEMA, "user_id", "event_id"
    )
    events = delivered_events(dataset, output, log_dir)
    return merge_delivery(
        target,
        stored=drop_superseded(dataset["page_views"], target.keys, "seq"),
        delivered=last_per_key(events, target.keys, struct("file_name", "line_no")),
    )


def upsert_article_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert delivered article files into the catalogue.

    The target, ``merged_catalogue``, is initialised from the stored catalogue. An article's latest
    record, ordered by file name and position, overwrites all its fields.
    """
    dataset = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    target = _merge_target(
        output.table("merged_catalogue"), ARTICLE_SCHEMA, "document_id"
    )
    article_updates = last_records(
        delivered_articles(dataset, output, csv_dir), "document_id"
    )
    return merge_delivery(target, stored=dataset.catalogue, delivered=article_updates)


def refresh_reader_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert reader profiles derived from the latest wide log.

    The target, ``merged_readers``, is initialised from the stored readers. Cluster labels are
    preserved, so that serving does not change until readers are reclustered.
    """
    dataset = Dataset(spark, data_dir)
    target = _merge_target(
        Output(spark, output_dir).table("merged_readers"), READER_SCHEMA, "user_id"
    )
    labels = dataset["readers"].select("user_id", "stored_cluster")
    profiles = derive_profiles(dataset["wide_views"]).join(labels, "user_id", "left")
    return merge_delivery(target, stored=dataset["readers"], delivered=profiles)


def retrain_on_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    csv_dir: str | None = None,
    k: int = DEFAULT_K,
    n_factors: int = DEFAULT_SETTING.n_factors,
    penalty: float = DEFAULT_SETTING.penalty,
    n_iterations: int = RESUMED_ITERATIONS,
    save_every: int = 5,
) -> DataFrame:
    """Ingest new events and articles, warm-start ALS training and publish new recommendations.

    This recurring job writes ``page_views``, ``articles`` and both factor tables, so ``output_dir``
    can be the next run's ``data_dir``. Invalid input is written to ``quarantine`` and
    ``article_quarantine``. An interrupted run resumes from its last checkpointed iteration, and
    ``recommendations`` is published atomically.
    """
    dataset = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    dataset.require("page_views", "articles", "article_factors")
    events = delivered_events(dataset, output, log_dir)
    views = output.publish("page_views", upsert_events(dataset["page_views"], events))
    article_updates = last_records(
        delivered_articles(dataset, output, csv_dir), "document_id"
    )
    unchanged_articles = anti_join(dataset.catalogue, article_updates, ["document_id"])
    catalogue = output.publish(
        "articles", unchanged_articles.unionByName(article_updates)
    )

    ratings = materialize(scaled_dwell_ratings(views))
    settings = [Setting(n_factors, penalty)]
    initial_factors = dataset["article_factors"]
    with AlsRun(
        ratings, output, settings, start=initial_factors, save_every=save_every
    ) as run:
        factors = run.factors(n_iterations)
    recommendations = CollaborativeRecommender(
        factors.users, ratings, catalogue
    ).recommend(k)
    return output.publish("recommendations", recommendations)
