"""Bin-pack tokenised documents into training sequences, splitting only those that do not fit.

Planning needs only a histogram of piece lengths, which has at most ``capacity`` entries. A single
plan is therefore computed for the whole corpus (``linear_grouping``), and each piece is assigned a
slot by its rank among pieces of the same length. Partitioning does not affect packing quality.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.llm import corpus, tasks
from cohortrisk.llm.linear_grouping import BinRun, plan_bins
from cohortrisk.llm.tokenizing import END_ID, ID_TYPE, document_ids
from cohortrisk.llm.vocabulary import TokenizerFile
from cohortrisk.operators.ordering import with_position
from cohortrisk.operators.skew import hint_shuffle_join, repartition_small_scan
from cohortrisk.session import create_small_table
from cohortrisk.workspace import materialize

CAPACITY = 1024
# Pairs of (number of groups, small-piece threshold as a fraction of capacity). The more pieces a
# bin configuration can hold, the fewer sizes are tractable. The plan with the fewest bins is used.
GROUPINGS = ((512, 1 / 3), (256, 1 / 4), (64, 1 / 8))

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PART_STRUCT_SQL = "struct(offset, length, doc_id, piece, start, ids)"
_SLOT_SCHEMA = "length long, from_rank long, to_rank long, per_bin long, sequence_id long, offset long"


def _split_batches(
    tokenizer: TokenizerFile, capacity: int, end_id: int, batches: tasks.Batches
) -> tasks.Batches:
    for batch in tasks.split_batches_by_bytes(batches, "text"):
        ids, bounds = document_ids(tokenizer, batch["text"], end_id)
        n_pieces = -(-np.diff(bounds) // capacity)
        row = np.repeat(np.arange(len(batch)), n_pieces)
        piece = np.arange(len(row)) - (np.cumsum(n_pieces) - n_pieces)[row]
        offsets = np.append(0, bounds[row + 1] - (n_pieces[row] - 1 - piece) * capacity)
        columns = {
            "doc_id": batch["doc_id"].take(row),
            "piece": piece.astype(np.int32),
            "start": offsets[:-1] - bounds[row],
            "length": np.diff(offsets),
            "ids": tasks.binary_array(ids, offsets * ID_TYPE.itemsize),
        }
        yield pa.record_batch(columns)


def split_into_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise documents into pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Every document ends with ``end_id``; null or empty text yields only that token. A document
    longer than ``capacity`` is split into full-length pieces, except that the first may be shorter.
    Rows are processed independently, so null ids and duplicates are kept. Other columns are
    ignored, and an empty table gives no pieces.
    """
    split_fn = partial(
        _split_batches,
        TokenizerFile.read(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
    )
    return tasks.map_batches(
        repartition_small_scan(corpus.select_texts(docs)), split_fn, _PIECE_SCHEMA
    )


def _iter_slots(runs: list[BinRun]) -> Iterator[tuple]:
    """Yield ``_SLOT_SCHEMA`` rows that map each piece length and rank range to its slots."""
    n_assigned, sequence_id = Counter(), 0
    for run in runs:
        offset = 0
        for length, per_bin in run.contents:
            from_rank = n_assigned[length]
            n_assigned[length] += run.n_bins * per_bin
            yield length, from_rank, n_assigned[length], per_bin, sequence_id, offset
            offset += length * per_bin
        sequence_id += run.n_bins


def assign_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    groupings: Sequence[tuple[int, float]] = GROUPINGS,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    Pieces of equal length are assigned in order of ``doc_id`` and ``piece``. All other columns are
    carried through the shuffle, so drop ``ids`` first if only the layout is needed.
    """
    row = F.struct("*").dropFields("sequence_id", "offset").alias("row")
    materialized = materialize(
        pieces.select("length", row, F.monotonically_increasing_id().alias("tie"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise InputError(f"Pieces must have a length from 1 to {capacity}")
    plans = (plan_bins(counts, capacity, *grouping) for grouping in groupings)
    plan = min(plans, key=lambda runs: sum(run.n_bins for run in runs))
    slots = create_small_table(pieces.sparkSession, _iter_slots(plan), _SLOT_SCHEMA)
    return (
        with_position(materialized, ["row.doc_id", "row.piece", "tie"], by=["length"])
        .join(F.broadcast(slots), "length")
        .where("position >= from_rank AND position < to_rank")
        .selectExpr(
            "row.*",
            "sequence_id + (position - from_rank) DIV per_bin AS sequence_id",
            "offset + (position - from_rank) % per_bin * length AS offset",
        )
    )


def _parts_to_sequences(df: DataFrame) -> DataFrame:
    metadata_sql = "struct(p.doc_id, p.piece, p.start, p.offset, p.length)"
    return df.selectExpr(
        "sequence_id",
        "reduce(parts.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids",
        f"transform(parts, p -> {metadata_sql}) AS pieces",
    )


def assemble_sequences(assigned: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its ordered ``pieces`` for attention masks.

    ``assigned`` comes from ``assign_pieces``, so no sequence exceeds its capacity or has duplicate
    offsets. Pieces with a null or duplicate ``doc_id`` are treated like any other. Extra columns
    are ignored, and empty input gives an empty result.
    """
    sorted_parts = F.expr(f"sort_array(collect_list({_PART_STRUCT_SQL})) AS parts")
    return _parts_to_sequences(assigned.groupBy("sequence_id").agg(sorted_parts))


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into ``assemble_sequences`` rows. See ``split_into_pieces`` for edge cases.

    A full-length piece is already a sequence, so only shorter pieces are assigned and shuffled.
    Their sequences are numbered from 0; full-length pieces get negative, non-consecutive ids.
    """
    raw_pieces = split_into_pieces(docs, capacity, end_id, tokenizer_path)
    pieces = materialize(
        raw_pieces.withColumn("serial", F.monotonically_increasing_id())
    )
    full = pieces.where(F.col("length") == capacity).withColumn("offset", F.expr("0L"))
    full_sequences = _parts_to_sequences(
        full.selectExpr(
            "-1 - serial AS sequence_id", f"array({_PART_STRUCT_SQL}) AS parts"
        )
    )
    short = pieces.where(F.col("length") < capacity)
    layout = assign_pieces(short.drop("ids"), capacity)
    assigned = layout.join(hint_shuffle_join(short.select("serial", "ids")), "serial")
    return full_sequences.union(assemble_sequences(assigned))
