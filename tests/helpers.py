"""Assertion helpers and single-machine reference implementations of the jobs."""

import math

import duckdb
import numpy as np

from broadsheet.schemas import TABLE_SCHEMAS


def open_database(data_dir):
    """Return a DuckDB connection with every input table in ``data_dir`` loaded by name."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def _sort_key(row):
    return [
        f"{round(cell, 6) + 0:.5g}" if isinstance(cell, float) else repr(cell)
        for cell in row
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert rows match in any order, floats to nine digits. ``actual`` may be a DataFrame."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected, strict=True):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def rank_top_k(scores, k):
    """Return the top ``k`` as (rank, id, score), breaking ties at nine decimals by lowest id."""
    ranked = sorted(
        scores.items(), key=lambda item: (-round(float(item[1]), 9), item[0])
    )
    return [
        (rank, key, float(score))
        for rank, (key, score) in enumerate(ranked[: max(k, 0)], 1)
    ]


def to_dense_matrix(long_df, row, column, value):
    """Pivot a long-format pandas DataFrame to a zero-filled matrix with sorted labels."""
    return long_df.pivot(index=row, columns=column, values=value).fillna(0.0)


def fit_dense_als(ratings, article_factors, n_iterations, reg_params=(0.01, 0.01)):
    """Fit L2-regularised ALS on a dense ratings matrix and return user and article factors."""

    def solve_ridge(targets, fixed_factors, reg_param):
        normal_matrix = fixed_factors.T @ fixed_factors + reg_param * np.eye(
            fixed_factors.shape[1]
        )
        return targets @ fixed_factors @ np.linalg.pinv(normal_matrix, 1e-12)

    for _ in range(n_iterations):
        user_factors = solve_ridge(ratings, article_factors, reg_params[0])
        article_factors = solve_ridge(ratings.T, user_factors, reg_params[1])
    return user_factors, article_factors


def collect_factor_matrix(df, id_col):
    """Collect the ``factors`` column into a matrix ordered by ``id_col``."""
    return np.array(
        [row.factors for row in sorted(df.collect(), key=lambda row: row[id_col])]
    )


def get_executed_plan(df):
    """Return the physical plan as a string. It is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_stats(df):
    """Collect the DataFrame and return the column types and records written for each shuffle."""

    def walk(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            column_types = [
                field.dataType().simpleString() for field in node.schema().fields()
            ]
            yield column_types, node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def record_calls(monkeypatch, target, name):
    """Spy on a function and return a list that records each call's positional arguments."""
    original, calls = getattr(target, name), []

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls
