import os
from collections.abc import Callable

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cohortrisk.llm.vocabulary import BPE_FILE
from tests.llm.builders import (
    make_documents_df,
    edge_case_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BPE_FILE))


@pytest.fixture(scope="session")
def ids_of(library) -> Callable[[str | None], list[int]]:
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(make_documents_df(spark, edge_case_documents()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [], ", lang string, source string, n_chars long")


@pytest.fixture(scope="session")
def small_texts(small_data) -> dict[int, str]:
    table = pq.read_table(f"{small_data}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def on_documents(medium_data) -> Callable[[str], list[tuple]]:
    """Return a function that runs DuckDB SQL against the medium dataset's ``documents`` table."""

    def run_query(sql: str) -> list[tuple]:
        with duckdb.connect() as connection:
            connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
                "documents"
            )
            return connection.sql(sql).fetchall()

    return run_query
