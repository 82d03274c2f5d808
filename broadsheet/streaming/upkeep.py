"""Tables maintained incrementally from streams.

No stream uses a watermark, so late data is never dropped and results are independent of arrival
order, batch sizes and restarts. Each micro-batch writes only the rows it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    count,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    min_by,
    pmod,
    size,
    struct,
    unix_millis,
    when,
)

from broadsheet.frames import materialize
from broadsheet.functions.text import category_labels
from broadsheet.models.factors import Factors
from broadsheet.operators.events import (
    RESTORED_FIELDS,
    first_views,
    interactions,
    total_dwell,
)
from broadsheet.operators.relational import (
    broadcast_if_small,
    lookup,
    union_all,
    with_titles,
)
from broadsheet.recommenders.audience import (
    DEFAULT_K,
    join_recommendations_to_requests,
    get_requesting_users,
)
from broadsheet.recommenders.clusters import most_viewed
from broadsheet.schemas import EVENT_SCHEMA, USER_ARTICLE_KEY
from broadsheet.sources.event_log import bad_lines_of, events_of, validate_lines
from broadsheet.sources.incremental import AppendTable, UpsertTable
from broadsheet.sources.output import Output, Table
from broadsheet.streaming.runner import (
    StreamingTableWriter,
    preaggregate_counts,
    deduplicate_stream,
)

_SECONDS_PER_HOUR = 3600
_EVENT_KEY = ["event_id", "user_id"]

EXPORT_COLUMNS = ["export_seq", *_EVENT_KEY, "unix_time", "document_id"]
LOG_COLUMNS = [*_EVENT_KEY, "seq", *RESTORED_FIELDS]
REQUEST_COLUMNS = ["request_id", "user_id", "top_k"]

_QUARANTINE = dict.fromkeys(["file_name", "line_text", "reason"], "string")
_CLUSTER_LISTS = {
    "cluster_id": "int",
    "rank": "int",
    "document_id": "string",
    "n_views": "bigint",
}
_ANSWERS = {
    "request_id": "bigint",
    "rank": "int",
    "user_id": "string",
    "document_id": "string",
    "title": "string",
    "score": "double",
}


def ingest_events(lines: DataFrame, output: Output) -> StreamingTableWriter:
    """Append deduplicated events from incoming log lines and quarantine invalid lines."""
    events = AppendTable(output.table("events"), EVENT_SCHEMA)
    quarantine = AppendTable(output.table("quarantine"), _QUARANTINE)
    # Duplicate events may arrive in different files, so keep the file name only for invalid lines.
    source = when(col("status") == "bad", col("file_name"))
    validated = (
        validate_lines(lines)
        .filter(col("status") != "null")
        .withColumn("file_name", source)
    )

    def prepare_batch(batch_df: DataFrame, batch_name: str) -> DataFrame:
        batch_df = materialize(batch_df)
        quarantine.write(bad_lines_of(batch_df), batch_name)
        return events_of(batch_df)

    return StreamingTableWriter(deduplicate_stream(validated), events, prepare_batch)


def restore_export(
    export: DataFrame, log: DataFrame, output: Output
) -> StreamingTableWriter:
    """Enrich each export row with the first log row for its event and user, in any arrival order.

    A stream-stream join would compute the Cartesian product of an event's duplicates in a single
    task. Instead, the state stores each event's first log row and emits it whenever the event
    arrives on either side. The state also tracks which batches exported the event, so a late match
    only needs to read the export rows of those batches.
    """
    export, log = export.select(*EXPORT_COLUMNS), log.select(*LOG_COLUMNS)
    combined = union_all([export, log])
    now = unix_millis(current_timestamp())
    table = UpsertTable(
        output.table("restored_log"), dict(combined.dtypes), ["export_seq"]
    )
    is_export = isnotnull("export_seq")
    pending_batch_times = when(
        col("batch_time") == now, array_remove("exported_in", now)
    )
    first_log_rows = (
        combined.withColumn("batch_time", now)
        .groupBy(*_EVENT_KEY)
        .agg(
            min_by(struct("seq", *RESTORED_FIELDS, "batch_time"), "seq").alias("first"),
            collect_set(when(is_export, col("batch_time"))).alias("exported_in"),
        )
        .select(*_EVENT_KEY, "first.*", "exported_in")
        .select(*LOG_COLUMNS, pending_batch_times.alias("waiting_in"))
    )

    def get_export_table(batch_time: int) -> Table:
        return output.table(f"export_batches/{batch_time}")

    def enrich(df: DataFrame, matches: DataFrame, how: str) -> DataFrame:
        return lookup(
            df.select(*EXPORT_COLUMNS), matches, _EVENT_KEY, how, match_nulls=True
        )

    def prepare_batch(batch_df: DataFrame, _: str) -> DataFrame:
        batch_df = materialize(batch_df)
        matches = batch_df.filter(isnotnull("seq")).select(*LOG_COLUMNS)
        export_rows = batch_df.filter(is_export)
        if first_row := export_rows.first():
            get_export_table(first_row.batch_time).publish(
                export_rows.select(*EXPORT_COLUMNS)
            )
        new_rows = enrich(export_rows, matches, "left")
        late_matches = batch_df.filter(size("waiting_in") > 0)
        batch_times = late_matches.select(explode("waiting_in")).distinct().collect()
        if not batch_times:
            return new_rows
        paths = [
            get_export_table(batch_time).latest().path for (batch_time,) in batch_times
        ]
        pending_df = batch_df.sparkSession.read.schema(export.schema).parquet(*paths)
        return new_rows.unionByName(
            enrich(pending_df, late_matches.select(*LOG_COLUMNS), "inner")
        )

    timestamped = export.withColumn("batch_time", now)
    return StreamingTableWriter(
        union_all([timestamped, first_log_rows]), table, prepare_batch
    )


def track_first_views(views: DataFrame, output: Output) -> StreamingTableWriter:
    """Maintain each user's first view of each article, ordered by ``seq`` rather than arrival."""
    earliest = first_views(
        views.select(*USER_ARTICLE_KEY, "seq", "unix_time", "active_time")
    )
    table = UpsertTable(
        output.table("first_interactions"), dict(earliest.dtypes), USER_ARTICLE_KEY
    )
    return StreamingTableWriter(earliest, table)


def track_reader_activity(views: DataFrame, output: Output) -> StreamingTableWriter:
    """Maintain each user's dwell time, event count, exact article count and latest event time.

    Distinct articles are counted by deduplicating user-article pairs. The state is therefore one
    small row per pair rather than a set per user, which would grow too large for very active users.
    """
    new_pairs = deduplicate_stream(interactions(views).select(*USER_ARTICLE_KEY))
    events = views.filter(isnotnull("user_id")).select(
        "user_id", "active_time", "unix_time"
    )
    totals = (
        union_all([events, new_pairs])
        .groupBy("user_id")
        .agg(
            total_dwell().alias("active_time"),
            count("unix_time").alias("number_events"),
            count("document_id").alias("number_of_articles_visited"),
            F.max("unix_time").alias("last_seen"),
        )
    )
    table = UpsertTable(
        output.table("reader_activity"), dict(totals.dtypes), ["user_id"]
    )
    return StreamingTableWriter(totals, table)


def count_labels_by_hour(views: DataFrame, output: Output) -> StreamingTableWriter:
    """Maintain view counts per category label and event-time hour."""
    event_time = col("unix_time")
    labels = views.select(
        (event_time - pmod(event_time, lit(_SECONDS_PER_HOUR))).alias("hour_start"),
        explode(category_labels("category")).alias("label"),
    )
    counts = labels.groupBy(*labels.columns).agg(count("*").alias("n_views"))
    table = UpsertTable(
        output.table("category_counts"), dict(counts.dtypes), labels.columns
    )
    return StreamingTableWriter(counts, table)


def track_cluster_lists(
    views: DataFrame, members: DataFrame, output: Output, k: int = DEFAULT_K
) -> StreamingTableWriter:
    """Maintain each cluster's top ``k`` articles by exact view count.

    The streaming state holds the counts for all articles. Counts only increase, so the new top-k
    can be computed from the previous top-k and the updated counts.
    """
    keys = ["cluster_id", "document_id"]
    table = UpsertTable(
        output.table("cluster_lists"), _CLUSTER_LISTS, ["cluster_id", "rank"]
    )
    assignments = broadcast_if_small(members.select("user_id", "cluster_id").dropna())
    pairs = preaggregate_counts(interactions(views).select(*USER_ARTICLE_KEY))
    counts = (
        pairs.join(assignments, "user_id")
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_views"))
    )

    def prepare_batch(updated_counts: DataFrame, _: str) -> DataFrame:
        candidates = updated_counts.unionByName(table.read().drop("rank"))
        return most_viewed(
            candidates.groupBy(*keys).agg(F.max("n_views").alias("n_views")), k
        )

    return StreamingTableWriter(counts, table, prepare_batch)


def serve_requests(
    requests: DataFrame, factors: Factors, catalogue: DataFrame, output: Output
) -> StreamingTableWriter:
    """Append the top recommendations once per request, ignoring retries however late they arrive.

    The article index and title lookup are built once and reused across batches.
    """
    titles = broadcast_if_small(catalogue.select("document_id", "title"))

    def prepare_batch(batch_df: DataFrame, _: str) -> DataFrame:
        batch_df = materialize(batch_df)
        recs = with_titles(
            factors.top_predictions(get_requesting_users(batch_df)), titles
        )
        return join_recommendations_to_requests(batch_df, recs).withColumnRenamed(
            "prediction", "score"
        )

    new_requests = deduplicate_stream(requests.select(*REQUEST_COLUMNS))
    return StreamingTableWriter(
        new_requests, AppendTable(output.table("answers"), _ANSWERS), prepare_batch
    )
