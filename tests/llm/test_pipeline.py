"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random
import zlib
from collections import defaultdict

from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from cohortrisk.sources.outputs import read_table
from cohortrisk.workspace import materialize
from tests.llm.builders import (
    make_documents_df,
    generate_text,
    unpack_ids,
    with_clashing_columns,
)
from tests.support import assert_same_rows, simulate_executor_loss


def test_each_stage_is_correct_after_executor_loss(
    spark, library, monkeypatch, tmp_path
):
    rng = random.Random(19)
    clean_texts = {
        i: generate_text(rng, 3000 if i == 0 else 20, ["en", "de"][i % 2])
        for i in range(30)
    }
    unique_text = generate_text(rng, 20)
    dirty_texts = {
        **{30: None, 31: "", 32: "1234 5678"},
        **{33: clean_texts[2], 34: clean_texts[4].replace(". ", ".")},
        35: clean_texts[6] + " One more.",
        36: f"{unique_text} {clean_texts[8]}",
    }
    rows = [
        (doc_id, text, ["en", "de"][doc_id % 2], "web", len(text))
        for doc_id, text in clean_texts.items()
    ]
    rows += [(doc_id, text, None, None, None) for doc_id, text in dirty_texts.items()]
    rows += [rows[1], (None, null_id_text := generate_text(rng, 9), "en", "web", 0)]
    docs = with_clashing_columns(
        make_documents_df(spark, rows, ", lang string, source string, n_chars long")
    )

    def checkpoint_with_executor_loss(df, checkpoint=DataFrame.checkpoint):
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    remaining_ids = {row[0] for row in rows}
    input_dtypes = docs.dtypes
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        dropped_ids.append(
            remaining_ids - {row.doc_id for row in docs.select("doc_id").collect()}
        )
        remaining_ids -= dropped_ids[-1]
    assert dropped_ids == [{30, 31, 32}, {33, 34}, {35}, set()]

    expected = clean_texts | {36: f"{unique_text} ", None: null_id_text}
    assert {row.doc_id: row.text for row in docs.collect()} == expected
    assert docs.where("n_chars = length(text)").count() == len(expected)
    layout = corpus_pipeline.packing(spark, docs, "", str(tmp_path))
    sequences = read_table(spark, str(tmp_path)).collect()
    pieces_by_doc = defaultdict(dict)
    placements = []
    for row in sequences:
        assert len(row.ids) == 4 * sum(piece.length for piece in row.pieces) <= 4 * 1024
        for doc_id, piece, start, offset, length in row.pieces:
            piece_bytes = row.ids[4 * offset : 4 * (offset + length)]
            pieces_by_doc[doc_id][piece] = piece_bytes
            placements.append(
                (
                    doc_id,
                    piece,
                    start,
                    length,
                    zlib.crc32(piece_bytes),
                    row.sequence_id,
                    offset,
                )
            )
    assert_same_rows(layout.drop("shard"), placements)
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    token_ids = {
        doc_id: unpack_ids(b"".join(map(pieces.get, sorted(pieces))))
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert {ids.pop() for ids in token_ids.values()} == {2}
    assert {
        doc_id: library.decode(ids) for doc_id, ids in token_ids.items()
    } == expected


def test_substring_dedup_stage_preserves_input_columns(spark):
    docs = make_documents_df(spark, [(1, "Some text.")])
    assert corpus_pipeline.substring_dedup(spark, docs, "").columns == docs.columns


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
