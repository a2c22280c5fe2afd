import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, EDGE_CASE_PAGES, read_rows

TABLES = ("documents", "labels", "benchmark", "pages")

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = """
    words lines windows votes quality kept n_words role block score predicted label leaks more doc
    spans redacted class_id buckets size detections licenses n_tokens token_ids decoded start digest
    payload content file host path rule verdict key salt a b n
""".split()


@pytest.fixture(scope="session")
def clean_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus_dir(clean_dir, tmp_path_factory):
    """Write the sample corpus with edge-case rows, duplicate rows and colliding column names."""
    tmp_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = {
        "documents": [{"doc_id": n, "text": text} for n, text in EDGE_CASE_DOCUMENTS],
        "pages": [
            {"page_id": n, "url": url, "html": html} for n, url, html in EDGE_CASE_PAGES
        ],
        "labels": [
            {"doc_id": None, "quality": 1},
            {"doc_id": 5000},
            {"doc_id": 0, "quality": 7},
        ],
        "benchmark": [
            {"item_id": 900},
            {"item_id": 901, "text": ""},
            {"text": "of the"},
        ],
    }
    for name in TABLES:
        table = pq.read_table(f"{clean_dir}/{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_cases[name], table.schema), table[:3]]
        )
        for column in sorted(set(CLASHING_COLUMNS) - set(table.column_names)):
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, tmp_dir / f"{name}.parquet")
    return str(tmp_dir)


@pytest.fixture(scope="session")
def empty_dir(clean_dir, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{clean_dir}/{name}.parquet")[:0],
            tmp_dir / f"{name}.parquet",
        )
    return str(tmp_dir)


@pytest.fixture(scope="session")
def texts(corpus_dir):
    """Return the edge-case corpus as ``(doc_id, text)`` pairs, treating null text as empty."""
    return [
        (row["doc_id"], row["text"] or "") for row in read_rows(corpus_dir, "documents")
    ]
