"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import FEED_SCHEMAS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the feeds in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for feed in FEED_SCHEMAS:
            path = Path(data_dir) / f"{feed}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(feed)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> int:
    """Assert that ``df`` matches the query, ignoring ``loaded_at`` unless selected, and return the row count."""
    expected = run_sql(query, data_dir)
    assert_same_table(
        (
            df if "loaded_at" in expected.schema.names else df.drop("loaded_at")
        ).toArrow(),
        expected,
    )
    return expected.num_rows


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, within floating-point tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.null_count == right.null_count, field.name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not left.equals(right):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(
                    zip(left.to_pylist(), right.to_pylist(), strict=True)
                )
                if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _normalize_table(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return (
            pa.timestamp("us", "UTC")
            if pa.types.is_timestamp(data_type) and data_type.tz
            else data_type
        )

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
