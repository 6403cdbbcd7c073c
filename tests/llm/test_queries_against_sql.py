"""Tests that the deduplication queries match their reference SQL run in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, words
from tests.support import collect_rows
from wattloom.llm import queries, query_sql

SQL_BY_QUERY = {
    queries.texts_without_boilerplate: query_sql.TEXTS_WITHOUT_BOILERPLATE_SQL,
    queries.near_duplicate_components: query_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
}


@pytest.fixture(scope="module")
def awkward_folder(tmp_path_factory):
    # Synthetic boilerplate covering every whitespace and field type.
    pages = [
        f" Page\x0b{n}/9\tof  a@b.c\r\n{generate_text(n // 2, 200)}\n\n{n} {n}\n1 2\né{n} ß\n"
        f"Posted by {name} in the old general forum\n"
        for n, name in enumerate(words(99, 8))
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *pages,
        *pages[:2],
        pages[2].upper(),
        "1 2",
        "É",
        "é",
    ]
    folder = tmp_path_factory.mktemp("awkward-documents")
    table = pa.table({"doc_id": range(-5, len(texts) - 5), "text": texts})
    pq.write_table(table, folder / "documents.parquet")
    return str(folder)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("folder_fixture", ["larger_folder", "awkward_folder"])
def test_query_matches_reference_sql(spark, request, query, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    result = query(spark, folder)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(SQL_BY_QUERY[query])
        assert result.columns == expected.columns
        assert sorted(collect_rows(result)) == sorted(expected.fetchall())
