import duckdb
import pytest

from eventmart.llm import queries
from tests.compare import assert_same_table


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
    ],
    ids=["exact_copies", "deduplicated_lines"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        assert_same_table(
            query(spark, str(data_dir)).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )
