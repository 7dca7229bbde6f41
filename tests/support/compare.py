"""Helpers for comparing results regardless of row order and running SQL statements in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir, sql):
    """Query the Parquet tables in ``data_dir`` with DuckDB and return rows as dictionaries."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(result):
    """Collect a DataFrame or an iterable of rows into a list of dictionaries."""
    if isinstance(result, DataFrame):
        return [row.asDict(recursive=True) for row in result.collect()]
    return list(result)


def collect_sorted_values(result, *columns):
    """Collect the given columns as a sorted list of tuples."""
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)), key=repr
    )


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert _align_close_floats(actual_row, expected_row) == expected_row
    assert len(actual) == len(expected)


def _sort_key(row):
    return repr([value for value in row.values() if not isinstance(value, float)])


def _align_close_floats(actual_row, expected_row):
    close_values = {
        name: expected_row[name]
        for name, value in actual_row.items()
        if isinstance(value, float)
        and isinstance(expected_row[name], float)
        and math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9)
    }
    return actual_row | close_values


def evaluate_expr(spark, expression, texts):
    """Evaluate a SQL expression over the ``text`` column for each input string, in order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [row[0] for row in df.coalesce(1).selectExpr(expression).collect()]


def frame(spark, rows):
    """Create a DataFrame from dictionaries."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
