"""Token store tests: lossless round trips, lookup by document ID and corruption detection."""

import itertools
import random
import shutil
import zlib
from pathlib import Path

import pytest
import zstandard

from cohortrisk.errors import InputError
from cohortrisk.llm import queries
from cohortrisk.llm.token_store import TokenStore
from tests.llm.builders import (
    make_documents_df,
    edge_case_documents,
    pack_ids,
    generate_text,
    unpack_ids,
)
from tests.support import assert_same_rows


def token_files(store: TokenStore) -> list[Path]:
    return sorted(Path(store.version.path, "tokens").glob("*.tok"))


def test_edge_case_documents_round_trip_in_id_order(
    spark, odd_docs, ids_of, tmp_path, as_if_large
):
    store_dir = f"{tmp_path}/odd name%41"
    assert len(token_files(TokenStore.write(odd_docs, store_dir))) > 1
    store = TokenStore.open(spark, store_dir)
    rows = store.read().orderBy("start").collect()
    expected = [
        (doc_id, pack_ids([*ids_of(text), 2])) for doc_id, text in edge_case_documents()
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    sorted_ids = sorted(doc_id for doc_id, _ in expected if doc_id is not None)
    assert [row.doc_id for row in rows] == [*sorted_ids, None]
    lengths = (len(unpack_ids(row.ids)) for row in rows[:-1])
    assert [row.start for row in rows] == [0, *itertools.accumulate(lengths)]
    assert_same_rows(
        store.read([0, 10, 77, 999]), [r for r in rows if r.doc_id in (0, 10, 77)]
    )


def test_heavily_duplicated_row_is_written_by_multiple_tasks(
    spark, tmp_path, as_if_large
):
    docs = spark.range(0, 6000, 1, 12).selectExpr(
        "IF(id % 3 = 0, id, 1) doc_id", "'Same' text"
    )
    store = TokenStore.write(docs, str(tmp_path))
    assert max(row.n_docs for row in store.manifest().collect()) < 1500
    rows = store.read().orderBy("start").collect()
    assert [row.doc_id for row in rows] == [0, *[1] * 4000, *range(3, 6000, 3)]
    assert [row.start for row in rows] == list(range(0, 12_000, 2))
    assert store.read([1]).count() == 4000


def test_dictionary_improves_compression_of_short_documents(spark, tmp_path):
    rng = random.Random(5)
    sentence_pool = [generate_text(rng, 1) for _ in range(40)]
    docs = make_documents_df(
        spark,
        [(doc_id, " ".join(rng.sample(sentence_pool, 4))) for doc_id in range(500)],
    )
    trained = TokenStore.write(docs, f"{tmp_path}/trained", dictionary_bytes=4096)
    plain = TokenStore.write(docs, f"{tmp_path}/plain", sample_docs=0)
    assert_same_rows(trained.read(), plain.read())
    trained_size, plain_size = (
        sum(file.stat().st_size for file in token_files(store))
        for store in (trained, plain)
    )
    assert trained_size < 0.6 * plain_size


def test_dictionary_training_requires_enough_data_and_records_outcome(spark, tmp_path):
    rng = random.Random(26)
    long_texts = [generate_text(rng, 200) for _ in range(100)]
    for texts, expect_trained in ((long_texts, True), (["Hardly any."], False)):
        version = TokenStore.write(
            make_documents_df(spark, enumerate(texts)), str(tmp_path)
        ).version
        dictionary = zstandard.ZstdCompressionDict(
            Path(version.path, "dictionary.zstd").read_bytes()
        )
        assert (
            version.facts["dictionary_trained"]
            == bool(dictionary.dict_id())
            == expect_trained
        )


def test_read_ignores_orphan_files_and_detects_dictionary_mismatch(spark, tmp_path):
    store = TokenStore.write(
        make_documents_df(spark, [(1, "One."), (2, "Two.")]), str(tmp_path)
    )
    file = token_files(store)[0]
    shutil.copy(file, file.with_name("000000-abandoned.tok"))
    assert store.read().count() == 2
    store.version.facts["dictionary_sha256"] = "0" * 64
    with pytest.raises(InputError, match="dictionary"):
        store.read()


def test_empty_input_yields_empty_store(no_docs, tmp_path):
    assert TokenStore.write(no_docs, str(tmp_path)).read().count() == 0


def test_query_matches_reference_tokenizer(spark, small_data, small_texts, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(small_texts.items()):
        ids = [*ids_of(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_ids(ids))))
        start += len(ids)
    assert_same_rows(queries.token_files(spark, small_data), expected)
