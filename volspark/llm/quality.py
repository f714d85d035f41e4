"""A quality classifier that compares compression under dictionaries of good and bad text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from volspark.llm.frames import with_text_fields
from volspark.llm.sampling import sample_binary_examples

# Compress in short chunks, since back-references within a long text would outweigh the dictionary.
CHUNK_BYTES = 1024
# A text of this length gets half weight: one dictionary match can dominate a short text's gain.
HALF_CONFIDENCE_BYTES = 256
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 3
MIN_DICTIONARY_BYTES = 1024
# The dictionary trainer crashes on too little input, so these samples are always prepended. Their
# bytes never occur in valid UTF-8.
PADDING_SAMPLES = [bytes([byte]) * 32 for byte in range(0xF8, 0x100)]
# L2 penalty for each calibration coefficient; the intercept is effectively unregularised.
RIDGE_PENALTIES = np.array([1e-12, 1e-3, 1e-3, 1e-3])
NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionClassifier:
    """Zstandard dictionaries trained on bad and good text, with a logistic calibration of the gain.

    The gain is the compressed size under the bad dictionary minus that under the good one, per byte
    of text. The compression ratio is also a feature, because highly repetitive text needs neither
    dictionary and so has a gain near 0. Both features are down-weighted for short texts, whose
    scores therefore stay near the fraction of short texts that are good.
    """

    dictionaries: tuple[bytes, bytes]
    coefficients: tuple[float, float, float, float]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole ``text`` is good.

        Null or empty texts score 0, long texts are not truncated, and identical texts get the same
        score. All rows and other columns are preserved; an existing ``score`` column is replaced.
        """
        score_batch = partial(_scores, self.dictionaries, self.coefficients)
        return with_text_fields(documents, score_batch, "score double")


def fit_compression_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    dictionary_bytes: int = 1 << 16,
    max_documents: int = 5000,
    max_bytes: int = 8 << 20,
) -> CompressionClassifier:
    """Fit a classifier on up to roughly ``max_documents`` and ``max_bytes`` per class of ``labels``.

    The calibration is fitted on out-of-fold features and reweighted to the original class
    proportions. The same method is used for any amount of text. If only one class is labelled,
    there is no signal and every text scores the smoothed fraction of good labels, which is 0.5
    when there are no labels.
    """
    examples = sample_binary_examples(
        documents, labels, label, max_documents, max_bytes
    )
    sample = examples.rows.selectExpr(
        "label", "binary(text) AS text", "xxhash64(text) AS draw"
    )
    rows = sample.toArrow().sort_by("draw").to_pylist()
    texts_by_class = [
        [row["text"] for row in rows if row["label"] == class_id] for class_id in (0, 1)
    ]
    # Use the same size for both dictionaries, or the larger class would compress everything better.
    size = min(
        dictionary_bytes, *(sum(map(len, texts)) // 4 for texts in texts_by_class)
    )
    features, targets, weights = [], [], []
    for fold in range(CALIBRATION_FOLDS):
        train_texts = [
            [text for n, text in enumerate(texts) if n % CALIBRATION_FOLDS != fold]
            for texts in texts_by_class
        ]
        dictionaries = [_train_dictionary(texts, size) for texts in train_texts]
        for class_id, (texts, prior) in enumerate(
            zip(texts_by_class, (1 - examples.prior, examples.prior))
        ):
            held_out = texts[fold::CALIBRATION_FOLDS]
            features.append(_compute_features(dictionaries, held_out))
            targets += [(class_id * len(texts) + 1) / (len(texts) + 2)] * len(held_out)
            weights += [prior * len(rows) / len(texts) for _ in held_out]
    coefficients = _fit_platt_scaling(
        np.vstack(features), np.array(targets), np.array(weights)
    )
    return CompressionClassifier(
        tuple(_train_dictionary(texts, size) for texts in texts_by_class), coefficients
    )


def _chunks(text: bytes) -> list[bytes]:
    n_chunks = -(-len(text) // CHUNK_BYTES)
    return [
        text[n * len(text) // n_chunks : (n + 1) * len(text) // n_chunks]
        for n in range(n_chunks)
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    chunks = PADDING_SAMPLES + [chunk for text in texts for chunk in _chunks(text)]
    dict_size = max(size, MIN_DICTIONARY_BYTES)
    return zstandard.train_dictionary(
        dict_size, chunks, k=128, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _compute_features(dictionaries, texts: list[bytes]) -> np.ndarray:
    """Return each text's intercept, length-based confidence, and confidence-weighted gain and ratio."""
    sizes = []
    for dictionary in dictionaries:
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        frame_overhead = len(compressor.compress(b""))
        compressed = (map(compressor.compress, _chunks(text)) for text in texts)
        sizes.append(
            [
                sum(len(chunk) - frame_overhead for chunk in chunks)
                for chunks in compressed
            ]
        )
    lengths = np.array([len(text) for text in texts])
    bad_ratio, good_ratio = np.array(sizes) / np.maximum(lengths, 1)
    confidence = lengths / (lengths + HALF_CONFIDENCE_BYTES)
    return np.column_stack(
        [
            np.ones(len(texts)),
            confidence,
            confidence * (bad_ratio - good_ratio),
            confidence * good_ratio,
        ]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple:
    """Fit a weighted logistic regression on smoothed targets using damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        fitted = _logistic(features @ coefficients)
        gradient = (
            features.T @ (weights * (fitted - targets)) + RIDGE_PENALTIES * coefficients
        )
        hessian = features.T * (weights * fitted * (1 - fitted)) @ features
        coefficients -= (
            np.linalg.solve(hessian + np.diag(RIDGE_PENALTIES), gradient) / 2
        )
    return tuple(coefficients.tolist())


def _scores(dictionaries: tuple, coefficients: tuple, texts: pa.Array) -> list:
    contents = texts.cast(pa.large_binary()).to_pylist()
    scores = _logistic(
        (_compute_features(dictionaries, contents) * coefficients).sum(axis=1)
    )
    return [scores * [bool(content) for content in contents]]
