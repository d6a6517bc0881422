"""Corpus test fixtures. TOKENIZER_DIR must point to the directory of vocabulary files."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import NEAR_DUPLICATES, EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_source(tmp_path_factory):
    """Copy the smallest sample tables, adding edge-case and near-duplicate documents."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "pages", "conversations"):
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        if name == "documents":
            edge_case_rows = [
                {"doc_id": -1 - n, "text": text, "source": None if n % 2 else "src0"}
                for n, text in enumerate(EDGE_CASE_TEXTS + NEAR_DUPLICATES)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            )
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=64)
    return str(data_dir)


@pytest.fixture(scope="session")
def corpus_rows(corpus_source):
    """Return the documents in `corpus_source` as dictionaries."""
    return pq.read_table(f"{corpus_source}/documents.parquet").to_pylist()
