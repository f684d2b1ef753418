import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.llm import plans, plans_sql
from tests.llm.corpus import sort_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    ("plan", "query", "name", "content"),
    [
        (plans.deduplicated_lines, plans_sql.LINES_KEPT_SQL, "documents", "text"),
        (plans.warc_round_trip, plans_sql.ARCHIVED_PAGES_SQL, "pages", "html"),
    ],
    ids=["lines", "archive"],
)
def test_plan_matches_reference_sql_with_duplicates_and_nulls(
    spark, samples, tmp_path, plan, query, name, content
):
    sample_table = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
    rows, key_column = sample_table.to_pylist(), sample_table.column_names[0]
    rows += [rows[i % 7] | {key_column: 10**6 + i} for i in range(30)]
    rows += [rows[0] | {key_column: -i, content: None} for i in (1, 2)]
    input_table = pa.Table.from_pylist(rows, sample_table.schema)
    pq.write_table(input_table, tmp_path / f"{name}.parquet")
    expected = duckdb.connect().register(name, input_table).sql(query).fetchall()
    assert collect_sorted_tuples(plan(spark, tmp_path)) == sort_rows(expected)
