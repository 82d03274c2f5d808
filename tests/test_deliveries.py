"""End-to-end retraining tests, checked against a dense ALS reference and hand-computed cases."""

import numpy as np
import pytest
from broadsheet.plans.ingestion_sql import INGEST_EVENT_LOG
from broadsheet.plans.maintenance import retrain_on_delivery, upsert_article_catalogue
from broadsheet.plans.maintenance_sql import MERGE_EVENT_DELIVERY
from broadsheet.plans.ratings_sql import DWELL_RATINGS
from broadsheet.schemas import EVENT_SCHEMA, USER_ARTICLE_KEY
from broadsheet.sources.output import Output
from tests.helpers import (
    assert_same_rows,
    rank_top_k,
    to_dense_matrix,
    fit_dense_als,
    open_database,
)
from tests.sites import make_event_line, write_site


def resume_dense_als(db, ratings, reg_params=(0.01, 0.01)):
    saved_factors = dict(db.sql("FROM article_factors").fetchall())
    initial_factors = np.array(
        [saved_factors.get(article, [0.0] * 5) for article in ratings.columns]
    )
    return fit_dense_als(ratings.to_numpy(), initial_factors, 10, reg_params)


def test_retraining_recommends_from_merged_log_and_catalogue(spark, site, db, output):
    recommendations = retrain_on_delivery(spark, site, output.path).collect()
    log_df = output.read("page_views")
    assert_same_rows(
        log_df.select(*EVENT_SCHEMA),
        [row[:-1] for row in db.sql(MERGE_EVENT_DELIVERY).fetchall()],
    )

    merged_db = open_database(site)
    merged_db.register("page_views", log_df.toArrow())
    ratings = to_dense_matrix(
        merged_db.sql(DWELL_RATINGS).df(), *USER_ARTICLE_KEY, "rating"
    )
    user_factors = dict(
        zip(ratings.index, resume_dense_als(db, ratings)[0], strict=True)
    )
    unit_vectors = {
        user: vector / np.linalg.norm(vector)
        for user, vector in user_factors.items()
        if vector.any()
    }
    titles = dict(
        upsert_article_catalogue(spark, site).select("document_id", "title").collect()
    )
    nearest_neighbours = {
        user: rank_top_k(
            {
                other: unit_vectors[other] @ vector
                for other in unit_vectors
                if other != user
            },
            10,
        )
        for user, vector in unit_vectors.items()
    }
    assert (
        len({row[:2] for row in recommendations})
        == len(recommendations)
        == 10 * len(unit_vectors)
    )
    for user, rank, neighbour, similarity, article, title in recommendations:
        cosines = (
            unit_vectors[user] @ unit_vectors[neighbour],
            nearest_neighbours[user][rank - 1][2],
        )
        assert cosines == pytest.approx((similarity, similarity), abs=1e-8)
        assert article == ratings.loc[neighbour].idxmax() and title == titles.get(
            article
        )


def test_retraining_resumes_from_previous_run_and_orders_events_by_latest_record(
    spark, tmp_path
):
    # The deliveries are synthetic, and one line is intentionally malformed.
    defaults = {"unix_time": 0, "user_id": "ann", "document_id": "a"}
    existing_views = [
        {"seq": 10 * n, "event_id": n, "active_time": n, **defaults} for n in (1, 2, 3)
    ]
    saved_factors = [{"document_id": "a", "factors": [1.0] * 5}]
    site = write_site(
        tmp_path / "site", page_views=existing_views, article_factors=saved_factors
    )
    replayed_line = make_event_line(1, userId="ann")
    files_by_day = {
        "monday": {"b": [replayed_line, "{"], "a": [make_event_line(4), replayed_line]},
        "tuesday": {
            "a": [make_event_line(2, userId="bo", documentId="a", activeTime=9)]
        },
    }
    for day, files in files_by_day.items():
        (tmp_path / day / "log").mkdir(parents=True)
        (tmp_path / day / "csv").mkdir()
        (tmp_path / day / "csv" / "new.csv").write_text(f"document_id,title\n{day},x\n")
        for name, lines in files.items():
            (tmp_path / day / "log" / name).write_text("\n".join(lines))
        run_dirs = [str(tmp_path / day / name) for name in ("out", "log", "csv")]
        retrain_on_delivery(spark, site, *run_dirs, n_iterations=1)
        site = run_dirs[0]
    final_output = Output(spark, site)
    events = (
        final_output.read("page_views")
        .orderBy("seq")
        .select("user_id", "event_id")
        .collect()
    )
    assert events == [("ann", 2), ("ann", 3), (None, 4), ("ann", 1), ("bo", 2)]
    assert_same_rows(
        final_output.read("articles").select("document_id"), [("monday",), ("tuesday",)]
    )
    assert (
        Output(spark, str(tmp_path / "monday" / "out")).read("quarantine").count() == 1
    )
