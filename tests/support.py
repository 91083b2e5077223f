"""Helpers shared by the tests."""

import math
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd

from bidwright.session import SLICE_ROWS, build_session, run_concurrently
from bidwright.sources.schemas import TABLES

# Force the large-input code paths by using tiny slices and disabling automatic broadcast joins.
LARGE_INPUT_CONF = {SLICE_ROWS: "16", "spark.sql.autoBroadcastJoinThreshold": "-1"}
# Spark's default codegen settings, which the test session disables for speed.
CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


def start_session():
    """Start a SparkSession tuned for many small queries, where codegen costs more than it saves."""
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def settings(spark, values):
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_as_pandas(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def to_sorted_tuples(data):
    """Convert a DataFrame or Arrow table to tuples, sorted with tolerance for float rounding."""
    table = data.toArrow() if hasattr(data, "toArrow") else data
    values = zip(*(column.to_pylist() for column in table.columns))
    return sorted(values, key=lambda row: [_sort_key(value) for value in row])


def assert_rows_equal(actual, expected, tolerance=1e-9, where=""):
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} != {len(expected)} rows {where}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row} {where}"


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected, where=data_dir)


def assert_no_rows(spark, queries, data_dir):
    results = run_concurrently(
        spark, [lambda query=query: query(spark, data_dir) for query in queries]
    )
    assert [query.__name__ for query, df in zip(queries, results) if df.collect()] == []


def roc_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs; ties count 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else math.nan


def mean_supplier_auc(scored_pdf, score_column):
    groups = scored_pdf.groupby("supplier")
    return pd.Series(
        [roc_auc(group["target"], group[score_column]) for _, group in groups]
    ).mean()


def get_executed_plan(df):
    """Execute the DataFrame and return its final adaptive (AQE) physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_columns(df):
    """Return the set of column names in each executed shuffle, counting reused exchanges once."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


def _sort_key(value):
    if isinstance(value, float):
        return (1, f"{value:.6e}")
    return (0, "") if value is None or isinstance(value, list) else (1, value)


def _is_close(left, right, tolerance):
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    if isinstance(left, list | tuple) and right is not None:
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    return left == right
