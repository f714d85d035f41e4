"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Each text is a bag of hashed word n-grams. Duplicate lines are far more common than duplicate texts,
so texts are split on newlines and each distinct line is hashed once. Its counts are multiplied by
its frequency, and the n-grams that span a line break are added per document.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.functions.expressions import double
from volspark.llm.batches import (
    as_binary,
    sizes_to_offsets,
    get_text_buffers,
    slice_by_text_bytes,
)
from volspark.llm.frames import (
    DIGEST_COLUMNS,
    Batches,
    digest,
    filter_by_keys,
    select_texts,
    with_text_fields,
)
from volspark.ml.partials import reduce_partitions
from volspark.operators.joins import lookup_join
from volspark.operators.longseries import with_running
from volspark.operators.rows import aggregate_by, union_all
from volspark.runtime import checkpoint, run_concurrently

# Logarithms are stored as integer thousandths, so sums are exact regardless of order.
LOG_RATIO_SCALE = 1000
# Lowercases A-Z and replaces non-alphanumeric ASCII characters, except newlines, with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) == "\n" else ord(" ")
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to ``longest`` words, hashed into ``buckets`` with CRC-32.

    A word is a sequence of digits, lowercased ASCII letters and non-ASCII characters.
    """

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if min(self.longest, self.buckets) < 1:
            raise ValueError("longest and buckets must be positive")

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold a bucket index."""
        return np.min_scalar_type(self.buckets - 1)

    def within_lines(self, lines: pa.Array) -> list:
        """Return the word count and n-gram buckets of each line."""
        line_words = [
            line.translate(_NORMALISATION_TABLE).split()
            for line in lines.cast(pa.binary()).to_pylist()
        ]
        words = list(chain.from_iterable(line_words))
        n_words = np.array([*map(len, line_words)])
        line_offsets = sizes_to_offsets(n_words)
        n_remaining = np.repeat(line_offsets[1:], n_words) - np.arange(len(words))
        buckets = np.zeros((len(words), self.longest), self.dtype)
        checksums = list(map(crc32, words))
        for shift in range(self.longest):
            if shift:
                # CRC-32 is incremental, so the n-gram strings never need to be built.
                checksums = list(
                    map(crc32, words[shift:], map(crc32, repeat(b" "), checksums))
                )
            buckets[: len(checksums), shift] = (
                np.array(checksums, np.int64) % self.buckets
            )
        fits_in_line = np.arange(self.longest) < n_remaining[:, None]
        offsets = sizes_to_offsets(np.minimum(n_remaining, self.longest))[line_offsets]
        return [n_words, as_binary(buckets[fits_in_line], offsets)]

    def across_lines(self, texts: pa.Array) -> list:
        """Return the buckets of the n-grams that span a line break in each text."""
        text_buckets = [
            list(self._seams(text)) for text in texts.cast(pa.binary()).to_pylist()
        ]
        buckets = np.fromiter(chain.from_iterable(text_buckets), self.dtype)
        return [as_binary(buckets, sizes_to_offsets([*map(len, text_buckets)]))]

    def unpacked(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode binary ``features`` into bucket indices and row offsets."""
        data, offsets = get_text_buffers(features)
        return data.view(self.dtype), offsets // self.dtype.itemsize

    def _seams(self, text: bytes) -> Iterator[int]:
        context_size = self.longest - 1
        prev_words: deque[bytes] = deque(maxlen=context_size)
        for line in text.translate(_NORMALISATION_TABLE).split(b"\n"):
            window = [*prev_words, *line.split(None, context_size)[:context_size]]
            for start in range(len(prev_words)):
                for end in range(
                    len(prev_words), min(start + self.longest, len(window))
                ):
                    yield crc32(b" ".join(window[start : end + 1])) % self.buckets
            prev_words.extend(line.rsplit(None, context_size))


@dataclass(frozen=True)
class SamplingConfig:
    """Sample ``percent`` of the documents with at least ``min_words``, without replacement."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must be from 0 to 100")

    @property
    def noise(self) -> str:
        """SQL for Gumbel noise per ``doc_id``. The top noisy log weights form a weighted sample."""
        hash_expr = (
            f"bigint(conv(left(sha2(concat('{self.seed}:', doc_id), 256), 8), 16, 10))"
        )
        return f"floor(-{LOG_RATIO_SCALE} * ln(-ln(({hash_expr} + 0.5D) / {double(2**32)})))"


@dataclass(frozen=True)
class SegmentedCorpus:
    """Distinct ``lines`` with their ``count``, and ``documents`` that reference them by digest.

    Both are checkpointed with ``features``: within-line n-grams for lines, cross-line n-grams for
    documents. A corpus can be scored against any number of targets without rereading the text.
    """

    lines: DataFrame
    documents: DataFrame
    ngrams: HashedNgrams

    @classmethod
    def of(
        cls, documents: DataFrame, ngrams: HashedNgrams = HashedNgrams()
    ) -> "SegmentedCorpus":
        """Split and hash each ``text``, combining duplicate lines map-side before the shuffle."""
        texts = select_texts(documents)
        lines_expr = r"array_remove(split(text, '\n'), '')"
        line_counts = (
            texts.selectExpr(f"explode({lines_expr}) AS text").groupBy("text").count()
        )
        hashed = with_text_fields(
            line_counts, ngrams.within_lines, "n_words bigint, features binary"
        )
        line_features = hashed.selectExpr(
            *digest("text"), "count", "n_words", "features"
        )
        doc_features = with_text_fields(
            texts, ngrams.across_lines, "features binary"
        ).selectExpr(
            "monotonically_increasing_id() AS row_no",
            "doc_id",
            f"transform({lines_expr}, line -> struct({', '.join(digest('line'))})) AS lines",
            "features",
        )
        checkpointed = run_concurrently(
            lambda: checkpoint(line_features), lambda: checkpoint(doc_features)
        )
        return cls(*checkpointed, ngrams)

    def bucket_counts(self) -> np.ndarray:
        """Count the n-grams in each bucket across the corpus."""
        cross_line = self.documents.selectExpr("1L AS count", "features")
        all_features = self.lines.select("count", "features").union(cross_line)
        counts = reduce_partitions(all_features, partial(_count_buckets, self.ngrams))
        return np.zeros(self.ngrams.buckets, np.int64) if counts is None else counts

    def weigh(self, log_ratios: np.ndarray) -> DataFrame:
        """Compute ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio) per text."""
        line_scores = self._with_gain(self.lines, log_ratios).drop("count")
        occurrences = self.documents.selectExpr("row_no", "inline(lines)")
        line_counts = self.lines.select(*DIGEST_COLUMNS, "count")
        within_line = lookup_join(
            occurrences,
            line_scores,
            DIGEST_COLUMNS,
            "row_no",
            line_counts,
            broadcast_cells=0,
        )
        cross_line = self._with_gain(self.documents.drop("lines"), log_ratios)
        totals = aggregate_by(
            union_all([within_line, cross_line]),
            ["row_no"],
            "max(doc_id) AS doc_id",
            *(
                f"coalesce(sum({name}), 0) AS {name}"
                for name in ("n_words", "n_features", "gain")
            ),
        )
        mean_expr = (
            "if(n_features = 0, 0, (gain - pmod(gain, n_features)) DIV n_features)"
        )
        return totals.selectExpr("* EXCEPT (gain)", f"{mean_expr} AS weight")

    def _with_gain(self, df: DataFrame, log_ratios: np.ndarray) -> DataFrame:
        ngrams = self.ngrams

        @F.arrow_udf("bigint")
        def sum_log_ratios(features: pa.Array) -> pa.Array:
            decoded = (
                ngrams.unpacked(features[chunk])
                for chunk in slice_by_text_bytes(features)
            )
            sums = [
                np.diff(sizes_to_offsets(log_ratios[buckets])[offsets])
                for buckets, offsets in decoded
            ]
            return pa.array(np.concatenate(sums))

        n_features = F.expr(f"length(features) DIV {ngrams.dtype.itemsize}")
        scored = df.withColumns(
            {"n_features": n_features, "gain": sum_log_ratios("features")}
        )
        return scored.drop("features")


def compute_bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's scaled, floored target/source log ratio, using add-one smoothing."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source, target)
    )
    ratios = (target + 1.0) * source_total / ((source + 1.0) * target_total)
    return np.array([math.floor(LOG_RATIO_SCALE * math.log(ratio)) for ratio in ratios])


def rank_by_importance(
    documents: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    ngrams: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, noisy ``score`` and ``rank`` for each row.

    The weight measures how much more likely a text's n-grams are in ``target`` than in
    ``documents``. Sampled rows are ranked from 1 by descending score, with ties going to the
    smaller id; other rows have a null rank. Ranking uses a range-partitioned sort, so no single
    task processes all rows.

    Null or empty texts have no features and weight 0, and long texts are not truncated. Duplicate
    rows are counted and ranked separately. Rows with a null id are counted and weighted, but have
    no score and are never sampled. An empty target is treated as uniform over the buckets. Other
    columns are ignored, and empty input produces no rows.
    """
    target_docs = target.selectExpr("0 AS doc_id", "text")
    corpus, target_counts = run_concurrently(
        lambda: SegmentedCorpus.of(documents, ngrams),
        lambda: SegmentedCorpus.of(target_docs, ngrams).bucket_counts(),
    )
    weighted = corpus.weigh(
        compute_bucket_log_ratios(corpus.bucket_counts(), target_counts)
    )
    ineligible_expr = f"n_words < {config.min_words} OR doc_id IS NULL AS is_barred"
    scored = checkpoint(
        weighted.selectExpr(
            "*", f"-(weight + {config.noise}) AS falling", ineligible_expr
        )
    )
    sample_size = config.percent * scored.where("NOT is_barred").count() // 100
    order_by = ["is_barred", "falling", "doc_id", "n_features", "row_no"]
    return with_running(scored, [], order_by, place=("sum", "1")).selectExpr(
        "doc_id",
        "n_features",
        "weight",
        "-falling AS score",
        f"if(place <= {sample_size}, place, NULL) AS rank",
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    ngrams: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return the rows whose ids are sampled by ``rank_by_importance``, preserving all columns."""
    sampled = rank_by_importance(documents, target, config, ngrams).where(
        "rank IS NOT NULL"
    )
    return filter_by_keys(documents, sampled.select("doc_id"), "semi")


def _count_buckets(ngrams: HashedNgrams, batches: Batches) -> Iterator[np.ndarray]:
    counts = np.zeros(ngrams.buckets, np.int64)
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["features"]):
            buckets, offsets = ngrams.unpacked(batch["features"][chunk])
            np.add.at(
                counts,
                buckets,
                np.repeat(batch["count"][chunk].to_numpy(), np.diff(offsets)),
            )
    yield counts
