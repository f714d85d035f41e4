"""Test importance resampling against a reference that hashes every n-gram of each full text."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pandas as pd
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import MEDIUM_DATA_DIR, collect_sorted_tuples
from volspark.llm import jobs
from volspark.llm.importance import (
    SamplingConfig,
    HashedNgrams,
    SegmentedCorpus,
    rank_by_importance,
    resample,
)
from volspark.runtime import create_small_dataframe


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_buckets(text: str | None, ngrams: HashedNgrams) -> list[int]:
    words = reference_words(text)
    return [
        zlib.crc32(b" ".join(words[start : start + size])) % ngrams.buckets
        for size in range(1, ngrams.longest + 1)
        for start in range(len(words) - size + 1)
    ]


def reference_ranks(
    rows, target_texts, config=SamplingConfig(), ngrams=HashedNgrams()
) -> Counter:
    features = [reference_buckets(text, ngrams) for _, text in rows]
    source_counts = Counter(
        bucket for doc_buckets in features for bucket in doc_buckets
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in reference_buckets(text, ngrams)
    )
    totals = [
        counts.total() + ngrams.buckets for counts in (source_counts, target_counts)
    ]
    log_ratios = {
        bucket_id: math.floor(
            1000
            * math.log(
                (target_counts[bucket_id] + 1) * totals[0] / ((count + 1) * totals[1])
            )
        )
        for bucket_id, count in source_counts.items()
    }
    results, eligible = [], []
    for (doc_id, text), doc_buckets in zip(rows, features):
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        id_hash = int(
            hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        results.append(
            [doc_id, len(doc_buckets), weight, None if doc_id is None else score, None]
        )
        if doc_id is not None and len(reference_words(text)) >= config.min_words:
            eligible.append(results[-1])
    eligible.sort(key=lambda result: (-result[3], *result[:2]))
    for rank, result in enumerate(
        eligible[: config.percent * len(eligible) // 100], start=1
    ):
        result[4] = rank
    return Counter(map(tuple, results))


def make_targets_df(spark, texts):
    return with_conflicting_columns(
        create_small_dataframe(spark, zip(texts), "text string")
    )


def generate_multiline_texts(count: int) -> list[str]:
    """Generate texts by sampling from a small pool of lines.

    One line makes up a third of the pool, and some lines have one word or none.
    """
    rng = random.Random(0)
    lines = [generate_text(size, size) for size in range(1, 30)] + [
        "",
        " -- ",
        "Ö",
        "x_Y\r",
        "a b 😀",
    ]
    lines += ["Ul ka, ski!"] * 17
    return ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize(
    "ngrams", [HashedNgrams(), HashedNgrams(1, 200), HashedNgrams(4, 70_000)], ids=str
)
def test_line_and_boundary_ngrams_match_full_text_reference(
    spark, small_pieces, ngrams
):
    rows = [
        *enumerate(generate_multiline_texts(300)),
        *EDGE_CASE_ROWS,
        (7, generate_text(40, 7)),
        (7, generate_text(40, 7)),
    ]
    target_texts = [generate_text(9, 9), generate_text(9, 9), "ul\nka", None, ""]
    config = SamplingConfig(percent=90, seed=3)
    result_df = rank_by_importance(
        documents(spark, rows), make_targets_df(spark, target_texts), config, ngrams
    )
    assert Counter(collect_sorted_tuples(result_df)) == reference_ranks(
        rows, target_texts, config, ngrams
    )


def test_duplicate_lines_are_hashed_and_stored_once(spark):
    corpus = SegmentedCorpus.of(
        documents(spark, [(n, f"ul ka ski\nown{n}") for n in range(50)])
    )
    assert Counter(collect_sorted_tuples(corpus.lines, "count", "n_words")) == {
        (50, 3): 1,
        (1, 1): 50,
    }
    assert corpus.bucket_counts().sum() == 50 * (4 + 3)


def test_score_ties_are_broken_by_smallest_id(spark, small_pieces):
    rows = [(n, generate_text(20, 0)) for n in range(1000)]
    actual = collect_sorted_tuples(
        rank_by_importance(documents(spark, rows), make_targets_df(spark, []))
    )
    sampled_scores = [score for *_, score, rank in actual if rank]
    assert len(set(sampled_scores)) < len(sampled_scores) == 250
    assert Counter(actual) == reference_ranks(rows, [])


def test_resample_favors_target_distribution_and_preserves_columns(spark):
    df = documents(
        spark,
        [(n, generate_text(60, n, ("north", "south")[n % 2])) for n in range(400)],
    )
    sampled_df = resample(
        df, make_targets_df(spark, [generate_text(20_000, -1, "south")])
    )
    assert sampled_df.columns == df.columns
    language_counts = Counter(
        doc_id % 2 for (doc_id,) in collect_sorted_tuples(sampled_df, "doc_id")
    )
    assert (
        language_counts.total() == 100 and language_counts[1] > 2 * language_counts[0]
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert rank_by_importance(
        documents(spark, []), make_targets_df(spark, ["ul"])
    ).isEmpty()
    for make_config in (
        lambda: SamplingConfig(percent=101),
        lambda: HashedNgrams(longest=0),
    ):
        with pytest.raises(ValueError):
            make_config()


def test_job_matches_python_reference(spark):
    rows = pd.read_parquet(f"{MEDIUM_DATA_DIR}/documents.parquet")[
        ["doc_id", "text"]
    ].values.tolist()
    result_df = jobs.importance_sample(spark, MEDIUM_DATA_DIR)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    target_texts = pd.read_parquet(f"{MEDIUM_DATA_DIR}/benchmark.parquet").text
    assert Counter(collect_sorted_tuples(result_df)) == reference_ranks(
        rows, target_texts
    )
