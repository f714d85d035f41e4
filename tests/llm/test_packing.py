"""Test vector best-fit against a reference implementation, and sequence packing by round trip."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    unpacked,
)
from tests.support import MEDIUM_DATA_DIR, collect_sorted_tuples
from volspark.llm import jobs
from volspark.llm.packing import VectorBestFit, pack_documents
from volspark.llm.tokenizing import TextEncoder, resolve_tokenizer_path

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, resolve_tokenizer_path(WORD_LEVEL_TOKENIZER), end_id=1)


def reference_best_fit(packer: VectorBestFit, lengths: list[int]) -> list[int]:
    residuals, assignments = [], {}
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        fraction = lengths[piece] / packer.max_tokens
        demand = np.array(
            [
                fraction,
                1 / packer.max_documents,
                min(fraction**2 / packer.max_attention, 1),
            ]
        )
        costs = {
            bin_id: packer.weights
            @ (
                (residual - demand) ** 2
                if packer.rule == "norm"
                else -residual * demand
            )
            for bin_id, residual in enumerate(residuals)
            if all(residual >= demand)
        }
        assignments[piece] = min(costs, key=costs.get, default=len(residuals))
        if not costs:
            residuals.append(np.ones(3))
        residuals[assignments[piece]] -= demand
    return [assignments[piece] for piece in range(len(lengths))]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_assignments_match_reference_and_respect_capacities(rule):
    packer = VectorBestFit(
        64, max_documents=4, max_attention=0.25, weights=(1, 0.5, 2), rule=rule
    )
    lengths = np.minimum(np.random.default_rng(0).geometric(0.07, 400), 64)
    sequence_ids = packer.assign(lengths)
    assert sequence_ids.tolist() == reference_best_fit(packer, lengths.tolist())
    counts = np.bincount(sequence_ids)
    assert counts.max() == 4 and np.bincount(sequence_ids, lengths).max() == 64
    assert np.bincount(sequence_ids, lengths**2)[counts > 1].max() <= 0.25 * 64**2


def test_rejects_invalid_settings():
    for settings in ({"rule": "first"}, {"max_documents": 0}):
        with pytest.raises(ValueError):
            VectorBestFit(**settings)


def test_edge_case_and_duplicate_rows_round_trip(spark, small_pieces, encoder):
    rows = [
        *((n, generate_text(n, n)) for n in range(150)),
        *[(7, "One copy.")] * 400,
        *EDGE_CASE_ROWS,
    ]
    packer = VectorBestFit(max_tokens=256, max_documents=16)
    sequences = pack_documents(
        documents(spark, rows), encoder, packer, pool_documents=100
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    actual = Counter()
    for row in sequences:
        ids, offset = unpacked(row.ids), 0
        for piece in row.pieces:
            assert (piece.offset, piece.start) == (offset, 256 * piece.piece)
            actual[
                piece.doc_id, piece.start, tuple(ids[offset : offset + piece.length])
            ] += 1
            offset += piece.length
        assert offset == len(ids) <= 256 and len(row.pieces) <= 16
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + 256]))
        for (doc_id, _), ids in zip(
            rows,
            reference_token_ids(WORD_LEVEL_TOKENIZER, (text for _, text in rows), 1),
        )
        for start in range(0, len(ids), 256)
    )


def test_packing_is_independent_of_input_order_and_partitioning(spark, encoder):
    rows = [(n % 50, generate_text(n % 7, n)) for n in range(200)]
    input_dfs = (documents(spark, rows), documents(spark, rows[::-1]).repartition(3))
    first, second = (
        pack_documents(df, encoder, VectorBestFit(40), 60) for df in input_dfs
    )
    assert collect_sorted_tuples(first, "sequence_id", "ids") == collect_sorted_tuples(
        second, "sequence_id", "ids"
    )
    assert pack_documents(documents(spark, []), encoder).isEmpty()


def test_job_packs_sample_documents_near_optimally(spark):
    table = (
        pq.read_table(f"{MEDIUM_DATA_DIR}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected = [
        [
            doc_id,
            start,
            zlib.crc32(np.array(ids[start : start + 4096], "<u4").tobytes()),
        ]
        for doc_id, ids in zip(
            table["doc_id"], reference_token_ids(WORD_LEVEL_TOKENIZER, table["text"], 1)
        )
        for start in range(0, len(ids), 4096)
    ]
    actual = (
        jobs.packed_pieces(spark, MEDIUM_DATA_DIR)
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    assert actual[["doc_id", "start", "ids_crc32"]].values.tolist() == expected
    assert actual.sequence_id.nunique() <= math.ceil(actual.length.sum() / 4096) + 1
