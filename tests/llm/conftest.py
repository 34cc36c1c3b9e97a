"""Fixtures for corpus data directories."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from halfwave.llm.tables import SCHEMAS
from halfwave.sources.tables import table_path
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("empty-corpus"))
    for table, schema in (SCHEMAS | {"embeddings": "embeddings"}).items():
        pq.write_table(make_arrow_table(schema, []), table_path(base_dir, table))
    return base_dir
