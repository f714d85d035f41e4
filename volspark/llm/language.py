"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

Text is normalised to lowercase letters, with each run of other characters collapsed to one space.
An n-gram of up to four UTF-16 code units is packed losslessly into a 64-bit integer, which also
breaks ties when ranking by frequency.
"""

import math
import unicodedata
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.llm.batches import (
    rebatch_by_text_bytes,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from volspark.llm.frames import Batches, top_n_per_key, with_text_fields
from volspark.llm.sampling import sample_per_label
from volspark.operators.rows import aggregate_by
from volspark.runtime import parallel_map

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_DOCUMENT_NGRAMS = 400
# Hold out one in this many texts to calibrate scores at these excerpt lengths (in characters).
TEXTS_PER_PROBE = 5
EXCERPT_LENGTHS = (4, 16, 64, 256, 1024, 4096, 16384)
WINDOW_CODE_UNITS = 1 << 19
_SPACE = ord(" ")


def _normalise_code_unit(char: str) -> int:
    category = unicodedata.category(char)
    return ord(char.lower()[0]) if category[0] in "LM" or category == "Cs" else _SPACE


_NORMALISATION_TABLE = np.array(
    [_normalise_code_unit(chr(unit)) for unit in range(1 << 16)], np.uint16
)


@dataclass(frozen=True)
class LanguageProfiles:
    """The top ``size`` n-grams for each language, in descending order of frequency.

    ``cutoffs`` optionally maps a language to a threshold curve. Each row holds the log of a text's
    distinct n-gram count and the minimum score required at that length.
    """

    grams: dict[str, np.ndarray]
    size: int
    cutoffs: dict[str, np.ndarray] = field(default_factory=dict)

    def identify(
        self, documents: DataFrame, max_document_ngrams: int = MAX_DOCUMENT_NGRAMS
    ) -> DataFrame:
        """Add the nearest profile's language (``lang_pred``) and ``score`` for each ``text``.

        The distance is the sum of rank differences between the text and the profile over the text's
        top ``max_document_ngrams`` n-grams, with a penalty of ``size`` for each missing n-gram.
        Scores range from 0 (maximum distance) to 1 (zero distance). Ties are broken alphabetically.

        The result is ``und`` with score 0 if the text is null, has no letters or scores below its
        language's cutoff, or if there are no profiles. Long texts are not truncated. All rows and
        other columns are preserved; existing ``lang_pred`` and ``score`` columns are overwritten.
        """
        predict = _RankTable(self, max_document_ngrams).nearest
        schema = "lang_pred string, score double"
        return with_text_fields(documents, lambda texts: predict(texts)[:2], schema)


def fit_language_profiles(
    documents: DataFrame, profile_size: int = 4000, max_documents: int = 5000
) -> LanguageProfiles:
    """Fit a profile for each non-null ``lang`` on up to roughly ``max_documents`` of its texts.

    Any number of languages is supported. ``doc_id`` is used only for sampling, and texts are
    deduplicated. Null texts and texts without letters are ignored. Empty input yields no profiles.
    """
    texts = _sample_per_language(documents, max_documents)
    partial_counts = texts.mapInArrow(
        _count_per_language, "lang string, gram bigint, n bigint"
    )
    totals = aggregate_by(partial_counts, ["lang", "gram"], "sum(n) AS n")
    ranked = top_n_per_key(
        totals, ["lang"], ["n DESC", "gram < 0", "gram"], profile_size, "rank"
    )
    ngrams_by_rank = F.expr("sort_array(collect_list(struct(rank, gram))).gram")
    rows = ranked.groupBy("lang").agg(ngrams_by_rank).collect()
    return LanguageProfiles(
        {lang: np.array(ngrams).view(np.uint64) for lang, ngrams in rows}, profile_size
    )


def fit_language_filter(
    documents: DataFrame,
    cutoff_ratio: float = 0.45,
    profile_size: int = 4000,
    max_documents: int = 5000,
    max_holdout_texts: int = 200,
) -> LanguageProfiles:
    """Fit profiles with cutoffs at ``cutoff_ratio`` times the mean score per language and length.

    A single cutoff would not work because a short text in a large alphabet matches few n-grams in
    any profile. Mean scores are calibrated on excerpts from up to roughly ``max_holdout_texts``
    texts per language, using profiles trained without them. A language too rare to have holdout
    texts gets no cutoff.
    """
    is_holdout = f"pmod(xxhash64(text), {TEXTS_PER_PROBE}) = 0"
    profiles, calibration_profiles = parallel_map(
        lambda df: fit_language_profiles(df, profile_size, max_documents),
        [documents, documents.where(f"NOT {is_holdout}")],
    )
    excerpts_expr = (
        f"array_distinct(transform(array{EXCERPT_LENGTHS}, n -> left(text, n)))"
    )
    holdout_texts = _sample_per_language(documents.where(is_holdout), max_holdout_texts)
    excerpts = holdout_texts.selectExpr("lang", f"explode({excerpts_expr}) AS text")
    predict = _RankTable(calibration_profiles, MAX_DOCUMENT_NGRAMS).nearest
    scored = with_text_fields(
        excerpts, predict, "lang_pred string, score double, length double"
    )
    binned = scored.where("lang_pred = lang AND length > 0").selectExpr(
        "*", "floor(length) class"
    )
    bin_means = aggregate_by(
        binned, ["lang", "class"], "array(avg(length), avg(score)) AS point"
    )
    curves = aggregate_by(
        bin_means, ["lang"], "sort_array(collect_list(point))"
    ).collect()
    return replace(
        profiles,
        cutoffs={lang: np.array(curve) * [1, cutoff_ratio] for lang, curve in curves},
    )


def _sample_per_language(documents: DataFrame, max_documents: int) -> DataFrame:
    labelled = documents.where("lang IS NOT NULL").select("doc_id", "lang", "text")
    sample = sample_per_label(labelled, "lang", "doc_id", "1", max_documents)
    return sample.where("text IS NOT NULL").select("lang", "text").distinct()


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of ``text`` in ascending order, and their counts."""
    code_units = _NORMALISATION_TABLE.take(
        np.frombuffer(f" {text} ".encode("utf-16-le"), "<u2")
    )
    is_letter = code_units != _SPACE
    code_units = code_units[np.append(True, is_letter[1:] | is_letter[:-1])]
    ngrams, counts = _count_window_ngrams(code_units, 0)
    for start in range(WINDOW_CODE_UNITS, len(code_units), WINDOW_CODE_UNITS):
        window_ngrams, window_counts = _count_window_ngrams(code_units, start)
        ngrams, inverse = np.unique(
            np.append(ngrams, window_ngrams), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, window_counts)).astype(np.int64)
    return ngrams, counts


def _count_window_ngrams(
    code_units: np.ndarray, start: int
) -> tuple[np.ndarray, np.ndarray]:
    window = code_units[start : start + WINDOW_CODE_UNITS + MAX_NGRAM_LENGTH].astype(
        np.uint64
    )
    ngrams_by_length = [window]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngrams_by_length.append(ngrams_by_length[-1][:-1] << 16 | window[length:])
    ngrams = np.concatenate([part[:WINDOW_CODE_UNITS] for part in ngrams_by_length])
    return np.unique(ngrams, return_counts=True)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _count_per_language(batches: Batches) -> Batches:
    for batch in rebatch_by_text_bytes(batches, 4 * WINDOW_CODE_UNITS):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            if texts := list(filter(_has_letter, texts)):
                ngrams, counts = count_ngrams(" ".join(texts))
                lang_column = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": lang_column, "gram": ngrams.view(np.int64), "n": counts}
                )


class _RankTable:
    """Inverted index from each n-gram to the languages that contain it and its rank in each."""

    def __init__(self, profiles: LanguageProfiles, max_document_ngrams: int):
        self._languages = sorted(profiles.grams)
        self._cutoffs = profiles.cutoffs
        self._penalty = profiles.size
        self._document_grams = max_document_ngrams
        ngrams_by_language = [profiles.grams[language] for language in self._languages]
        ngrams = np.concatenate([np.zeros(0, np.uint64), *ngrams_by_language])
        order = np.argsort(ngrams)
        offsets = sizes_to_offsets([*map(len, ngrams_by_language)])
        self._grams, counts = np.unique(ngrams, return_counts=True)
        self._starts = sizes_to_offsets(counts)
        self._counts = counts
        self._holders = offsets_to_parent_indices(offsets)[order]
        self._ranks = order - offsets[self._holders]

    def nearest(self, texts: pa.Array) -> list:
        """Return each text's predicted language, score and log of its distinct n-gram count."""
        predictions, (scores, log_lengths) = [UNDETERMINED] * len(texts), np.zeros(
            (2, len(texts))
        )
        for i, text in enumerate(texts.to_pylist()):
            if not self._languages or not _has_letter(text):
                continue
            ngrams, counts = count_ngrams(text)
            sort_keys = np.sort(np.arange(len(ngrams)) - (counts << 32))
            language_scores = self._scores(
                ngrams[sort_keys[: self._document_grams] & 0xFFFFFFFF]
            )
            language, log_lengths[i] = self._languages[
                language_scores.argmax()
            ], math.log(len(ngrams))
            curve = self._cutoffs.get(language)
            if curve is None or language_scores.max() >= np.interp(
                log_lengths[i], *curve.T
            ):
                predictions[i], scores[i] = language, language_scores.max()
        return [pa.array(predictions), scores, log_lengths]

    def _scores(self, top_ngrams: np.ndarray) -> np.ndarray:
        """Score a text's ranked n-grams per language as 1 minus the normalised rank distance."""
        indices = np.searchsorted(self._grams, top_ngrams)
        matched_ranks = np.flatnonzero(
            self._grams.take(indices, mode="clip") == top_ngrams
        )
        counts = self._counts[indices[matched_ranks]]
        postings = concat_ranges(self._starts[indices[matched_ranks]], counts)
        rank_distances = np.abs(
            self._ranks[postings] - np.repeat(matched_ranks, counts)
        )
        similarities = np.maximum(self._penalty - rank_distances, 0)
        totals = np.bincount(
            self._holders[postings], similarities, len(self._languages)
        )
        return totals / (self._penalty * len(top_ngrams))
