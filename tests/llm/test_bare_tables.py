"""Test every corpus query on empty tables and on tables whose non-ID columns are all null."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from quotemill.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    near_dedup,
    packing,
    sharding,
    token_counts,
    toxicity,
)
from quotemill.schemas import column_names
from tests.builders import make_arrow_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, get_tokenizer_path

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
QUERIES = [
    near_dedup.near_duplicate_documents,
    toxicity.document_severity,
    decontamination.benchmark_overlap,
    html_extraction.page_texts,
    token_counts.document_token_counts,
    exact_dedup.exact_copies,
    packing.packed_documents,
    language_id.document_languages,
    sharding.document_shards,
]


@pytest.mark.parametrize("ids", [[], [None, -(2**63), 0, 2**63 - 1]])
def test_each_query_returns_one_row_per_id(spark, tmp_path, ids):
    assert get_tokenizer_path()
    for name, schema in TABLE_SCHEMAS.items():
        nulls = [None] * (len(column_names(schema)) - 1)
        table = make_arrow_table(schema, [(row_id, *nulls) for row_id in ids])
        pq.write_table(table, tmp_path / f"{name}.parquet")

    def collect_ids(query):
        return (
            query(spark, str(tmp_path))
            .toArrow()[0]
            .sort(null_placement="at_start")
            .to_pylist()
        )

    with ThreadPoolExecutor(len(QUERIES)) as pool:
        assert list(pool.map(collect_ids, QUERIES)) == [ids] * len(QUERIES)
