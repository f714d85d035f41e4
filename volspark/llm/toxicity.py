"""Toxicity scoring with multiple-instance learning: a document is toxic if any sentence is.

A sentence's probability is a logistic function of its *cues* (word and stem features), shifted to
be 0 when it has none, so that length alone never makes a text toxic. A document's probability is
the noisy-OR of its sentences and a leak term, which accounts for toxic labels that no sentence
explains. Longer texts contain more weak cues by chance, so their sentences get a lower bias, down
to a floor. Training needs only document labels, but the fitted model also scores sentences.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volspark.functions.expressions import comma_separated
from volspark.llm.batches import (
    HashIndex,
    as_binary,
    as_lists,
    rebatch_by_text_bytes,
    sizes_to_offsets,
    offsets_to_parent_indices,
    get_text_buffers,
)
from volspark.llm.frames import Batches, with_text_fields
from volspark.llm.sampling import sample_binary_examples
from volspark.llm.words import Words, split_on_punctuation
from volspark.operators.rows import aggregate_by
from volspark.runtime import checkpoint

SCORE_SCHEMA = (
    "score double,"
    " sentences array<struct<start: bigint, length: bigint, score: double, text: string>>"
)
STEM_BYTES = range(4, 8)
# A cue must occur in at least MIN_SUPPORT toxic texts, and be at least MIN_LIFT times as frequent
# in toxic texts as in clean ones.
MIN_SUPPORT = 2
MIN_LIFT = 3
# The maximum log-likelihood ratio expected by chance among about a million non-toxic words.
_SIGNIFICANCE_THRESHOLD = 14
PENALTIES = (1 / 8, 1 / 16, 1 / 32, 1 / 64, 1 / 128, 1 / 256)
# Folds are zero-indexed, so holding out NO_FOLD trains on the full sample.
FOLDS = NO_FOLD = 5
LEARNING_RATE = 0.3
# Interval, in optimizer steps, at which zero-weight cues are pruned.
STEPS_PER_PRUNING = 100
# The baseline log odds of a sentence in a very long text, and the sentence count at which the odds
# are about twice that baseline.
BIAS = -8.5
LONG_TEXT_THRESHOLD = 128
# Gradients vanish near 0, so weights start high and the L1 penalty removes the uninformative ones.
INITIAL_WEIGHT = 3.5
_PART_NAMES = [f"part_{i}" for i in range(2 * FOLDS)]
_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_FULL_WIDTH_TERMINATORS = re.compile("。|！|？".encode())


@dataclass(frozen=True)
class NoisyOrModel:
    """A fitted model: sorted hashed ``cues``, their ``weights``, and the ``leak`` log odds."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, documents: DataFrame, sentence_threshold: float = 0.3) -> DataFrame:
        """Add the columns ``score``, the probability that ``text`` is toxic, and ``sentences``.

        ``sentences`` lists the sentences scoring at least ``sentence_threshold``, in order, with
        zero-based character offsets. A null or empty text has no sentences and gets the leak
        probability. Long texts are not truncated, and identical texts get identical scores. All
        rows and other columns are preserved; existing columns with those two names are replaced.
        """
        score_fn = partial(self._scores, HashIndex(self.cues), sentence_threshold)
        return with_text_fields(documents, score_fn, SCORE_SCHEMA)

    def _scores(self, index: HashIndex, threshold: float, texts: pa.Array) -> list:
        sentences, offsets = split_sentences(texts)
        doc_idx = offsets_to_parent_indices(offsets)
        sentence_idx, cues = _find_cues(index, sentences)
        evidence = np.bincount(sentence_idx, self.weights[cues], len(sentences))
        hazards = _compute_hazards(evidence, _compute_biases(offsets)[doc_idx])
        doc_hazards = np.logaddexp(0, self.leak) + np.bincount(
            doc_idx, hazards, len(texts)
        )
        toxic_idx = np.flatnonzero(-np.expm1(-hazards) >= threshold)
        char_offsets = sizes_to_offsets(pc.utf8_length(sentences).to_numpy())
        toxic_sentences = pa.record_batch(
            {
                "start": char_offsets[toxic_idx]
                - char_offsets[offsets[doc_idx[toxic_idx]]],
                "length": np.diff(char_offsets)[toxic_idx],
                "score": -np.expm1(-hazards[toxic_idx]),
                "text": sentences.take(toxic_idx),
            }
        )
        toxic_by_doc = as_lists(
            toxic_sentences.to_struct_array(), np.searchsorted(toxic_idx, offsets)
        )
        return [-np.expm1(-doc_hazards), toxic_by_doc]


def fit_noisy_or(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    penalties: Sequence[float] = PENALTIES,
    steps: int = 600,
    max_documents: int = 20_000,
    max_bytes: int = 32 << 20,
) -> NoisyOrModel:
    """Fit a model on a sample capped at about ``max_documents`` and ``max_bytes`` per class.

    Spark counts every word and stem per class and selects those associated with the toxic class.
    Only their occurrences in the sample are collected to the driver. Their weights maximize the
    likelihood of the document labels, with an L1 penalty scaled by the square root of the sample
    size. The penalty shrinks as a cue's statistical significance grows; otherwise it would remove
    an insult that only co-occurs with others. Weights are non-negative, so non-toxic words cannot
    cancel out a toxic one.

    Cross-validation selects the first of ``penalties`` with the lowest class-balanced Brier score.
    Feature selection is repeated for each fold. If the sample lacks either class, the model
    predicts the smoothed prior of the toxic class, or 0 if there are no toxic labels.
    """
    examples = sample_binary_examples(
        documents, labels, label, max_documents, max_bytes
    )
    sample_df = checkpoint(
        examples.rows.selectExpr("*", "xxhash64(label, text) AS draw")
    )
    class_counts = dict(sample_df.groupBy("label").count().collect())
    if len(class_counts) < 2:
        leak = (
            np.log(examples.prior / (1 - examples.prior))
            if examples.n_labelled[1]
            else -np.inf
        )
        return NoisyOrModel(np.zeros(0, np.uint64), np.zeros(0), leak)

    cues, penalty_factors = _select_candidate_cues(sample_df)
    occurrences_df = sample_df.mapInArrow(
        partial(_locate_cues, HashIndex(cues)),
        "draw bigint, label int, bias double, holders array<int>, cues array<int>",
    )
    bags = _Bags.of(
        occurrences_df.toArrow().sort_by("draw"), examples.prior, penalty_factors
    )
    cv_errors = _cross_validate(documents.sparkSession, bags, penalties, steps)
    weights, leak = bags.fit(penalties[cv_errors.argmin()], NO_FOLD, steps)
    return NoisyOrModel(cues[weights > 0], weights[weights > 0], leak)


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of sentences and return it with per-text offsets.

    A sentence ends with a newline, a space after one of ``.!?``, or a full-width terminator.
    """
    data, text_offsets = get_text_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_space = data[1:] == ord(" ")
    for terminator in _SENTENCE_TERMINATORS:
        is_boundary[2:] |= is_space & (data[:-1] == terminator)
    if (data >= 0xE3).any():
        is_boundary[
            [terminator.end() for terminator in _FULL_WIDTH_TERMINATORS.finditer(data)]
        ] = True
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return as_binary(data, split_offsets).view(pa.string()), np.searchsorted(
        split_offsets, text_offsets
    )


def _compute_biases(offsets: np.ndarray) -> np.ndarray:
    """Return the length-adjusted baseline log odds for the sentences of each text."""
    return BIAS + np.log1p(LONG_TEXT_THRESHOLD / (np.diff(offsets) + 4))


def _compute_hazards(evidence: np.ndarray, biases: np.ndarray) -> np.ndarray:
    """Return ``-log P(non-toxic)`` for each sentence. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, biases + evidence) - np.logaddexp(0, biases)


def _features(words: Words) -> list[np.ndarray]:
    return [words.hashes(), *map(words.stems, STEM_BYTES)]


def _find_cues(index: HashIndex, sentences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (sentence, cue) index pairs sorted by sentence, deduplicating words per sentence."""
    words = split_on_punctuation(sentences)
    features = _features(words)
    word_idx, cues = map(np.concatenate, zip(*map(index.find, features)))
    sentence_idx = np.searchsorted(words.offsets, word_idx, "right") - 1
    sentence_idx, cues, _ = np.unique(
        [sentence_idx, cues, features[0][word_idx].view(np.int64)], axis=1
    )
    return sentence_idx, cues


def _select_candidate_cues(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate cues and their penalty factors for each held-out fold.

    A penalty factor is the probability that a cue's association with the toxic class is spurious.
    It is infinite if the cue misses the support or lift threshold on the training folds. Texts are
    counted by stratum, stored in the ``part`` column as ``2 * fold + label``.
    """
    stratified_df = sample_df.selectExpr(
        "text", f"2 * pmod(draw, {FOLDS}) + label AS part"
    )
    stratum_sizes = dict(stratified_df.groupBy("part").count().collect())
    count_cols = _PART_NAMES
    schema = comma_separated(f"{name} bigint" for name in ("cue", *count_cols))
    partial_counts_df = stratified_df.mapInArrow(_count_features, schema)
    counts_df = aggregate_by(
        partial_counts_df, ["cue"], *(f"sum({name}) AS {name}" for name in count_cols)
    )

    def build_factor_expr(holdout_fold: int) -> str:
        class_strata = [
            [2 * fold + label for fold in range(FOLDS) if fold != holdout_fold]
            for label in (0, 1)
        ]
        n_clean, n_toxic = (
            max(sum(stratum_sizes.get(stratum, 0) for stratum in strata), 1)
            for strata in class_strata
        )
        clean_count, toxic_count = (
            f"({' + '.join(count_cols[stratum] for stratum in strata)})"
            for strata in class_strata
        )
        pooled_rate = f"({clean_count} + {toxic_count}) / {n_clean + n_toxic}"
        log_likelihood_ratio = " + ".join(
            f"{observed} * ln(greatest({observed}, 1) / ({class_size} * {pooled_rate}))"
            for observed, class_size in [(clean_count, n_clean), (toxic_count, n_toxic)]
        )
        has_min_lift = (
            f"{toxic_count} * {n_clean} >= {MIN_LIFT * n_toxic} * {clean_count}"
        )
        is_candidate = f"{toxic_count} >= {MIN_SUPPORT} AND {has_min_lift}"
        return f"if({is_candidate}, 1 / (1 + exp({log_likelihood_ratio} - {_SIGNIFICANCE_THRESHOLD})), double('inf'))"

    factors_df = counts_df.selectExpr(
        "cue",
        f"array({comma_separated(map(build_factor_expr, range(FOLDS + 1)))}) AS doubts",
    )
    candidates = factors_df.where("array_min(doubts) <= 1").toArrow()
    cues = candidates["cue"].to_numpy().view(np.uint64)
    penalty_factors = pc.list_flatten(candidates["doubts"])
    order = np.argsort(cues)
    return cues[order], penalty_factors.to_numpy().reshape(-1, FOLDS + 1)[order].T


def _count_features(batches: Batches) -> Batches:
    for batch in rebatch_by_text_bytes(batches, 1 << 21):
        words = split_on_punctuation(batch["text"])
        strata = batch["part"].to_numpy()
        doc_idx = offsets_to_parent_indices(words.offsets)
        for hashes in _features(words):
            cues, cue_idx = np.unique(hashes, return_inverse=True)
            pairs = np.sort(cue_idx << 32 | doc_idx)
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            bin_idx = strata[pairs & 0xFFFFFFFF] * len(cues) + (pairs >> 32)
            counts = np.bincount(bin_idx, minlength=2 * FOLDS * len(cues)).reshape(
                2 * FOLDS, -1
            )
            yield pa.record_batch([cues.view(np.int64), *counts], ["cue", *_PART_NAMES])


def _locate_cues(index: HashIndex, batches: Batches) -> Batches:
    for batch in rebatch_by_text_bytes(batches):
        sentences, offsets = split_sentences(batch["text"])
        sentence_idx, cues = _find_cues(index, sentences)
        cue_offsets = np.searchsorted(sentence_idx, offsets)
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "bias": _compute_biases(offsets),
                "holders": as_lists(
                    (
                        sentence_idx - offsets[offsets_to_parent_indices(cue_offsets)]
                    ).astype("i4"),
                    cue_offsets,
                ),
                "cues": as_lists(cues.astype("i4"), cue_offsets),
            }
        )


class _Bags(NamedTuple):
    """The training sample, with each document represented as a bag of sentences.

    ``labels``, ``folds``, ``biases`` and ``shares`` have one entry per document; ``shares`` are
    sample weights that restore the class prior. ``owners`` maps each sentence to its document.
    ``holders`` and ``cues`` are the sentence and cue indices of each cue occurrence. ``doubts``
    holds the penalty factors, with one row per held-out fold and one column per cue.
    """

    labels: np.ndarray
    folds: np.ndarray
    biases: np.ndarray
    shares: np.ndarray
    owners: np.ndarray
    holders: np.ndarray
    cues: np.ndarray
    doubts: np.ndarray

    @classmethod
    def of(
        cls, occurrences: pa.Table, prior: float, penalty_factors: np.ndarray
    ) -> "_Bags":
        labels = occurrences["label"].to_numpy()
        folds = occurrences["draw"].to_numpy() % FOLDS
        sample_weights = (
            np.array([1 - prior, prior]) * len(labels) / np.bincount(labels)
        )[labels]
        cues, sentence_idx = (
            pc.list_flatten(occurrences[name]).to_numpy()
            for name in ("cues", "holders")
        )
        doc_idx = offsets_to_parent_indices(
            sizes_to_offsets(pc.list_value_length(occurrences["cues"]).to_numpy())
        )
        sentence_keys, sentence_idx = np.unique(
            doc_idx << 32 | sentence_idx, return_inverse=True
        )
        biases = occurrences["bias"].to_numpy()
        return cls(
            labels,
            folds,
            biases,
            sample_weights,
            sentence_keys >> 32,
            sentence_idx,
            cues,
            penalty_factors,
        )

    def fit(
        self, penalty: float, holdout_fold: int, steps: int
    ) -> tuple[np.ndarray, float]:
        """Fit the cue weights and the leak with projected Adam, excluding ``holdout_fold``."""
        sample_weights = self.shares * (self.folds != holdout_fold)
        penalty_factors = self.doubts[holdout_fold]
        bags = self
        penalties = (
            penalty * sample_weights.sum() ** 0.5 * np.minimum(penalty_factors, 1)
        )
        params = INITIAL_WEIGHT * np.append(np.isfinite(penalty_factors), -1)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(1, steps + 1):
            if step % STEPS_PER_PRUNING == 1:
                bags = bags._with_cues(params[:-1] > 0)
            grad = bags._gradient(params[:-1], params[-1], sample_weights) + np.append(
                penalties, 0
            )
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            params -= LEARNING_RATE * (1 - (step - 1) / steps) * direction
            params[:-1] = np.maximum(params[:-1], 0)
        return params[:-1], float(params[-1])

    def error(self, penalty: float, fold: int, steps: int) -> float:
        """Train on the other folds and return the class-balanced squared error on ``fold``."""
        _, doc_hazards = self._forward(*self.fit(penalty, fold, steps))
        errors = (np.expm1(-doc_hazards) + self.labels) ** 2 / np.bincount(self.labels)[
            self.labels
        ]
        return errors[self.folds == fold].sum()

    def _with_cues(self, cue_mask: np.ndarray) -> "_Bags":
        pair_mask = cue_mask[self.cues]
        active_sentences, sentence_idx = np.unique(
            self.holders[pair_mask], return_inverse=True
        )
        return self._replace(
            owners=self.owners[active_sentences],
            holders=sentence_idx,
            cues=self.cues[pair_mask],
        )

    def _forward(
        self, weights: np.ndarray, leak: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed cue weights per sentence and the total hazard per document."""
        evidence = np.bincount(self.holders, weights[self.cues], len(self.owners))
        hazards = _compute_hazards(evidence, self.biases[self.owners])
        return evidence, np.logaddexp(0, leak) + np.bincount(
            self.owners, hazards, len(self.labels)
        )

    def _gradient(
        self, weights: np.ndarray, leak: float, sample_weights: np.ndarray
    ) -> np.ndarray:
        evidence, doc_hazards = self._forward(weights, leak)
        doc_grad = sample_weights * (1 + self.labels / np.expm1(-doc_hazards))
        sentence_grad = doc_grad[self.owners] / (
            1 + np.exp(-self.biases[self.owners] - evidence)
        )
        weight_grad = np.bincount(self.cues, sentence_grad[self.holders], len(weights))
        return np.append(weight_grad, doc_grad.sum() / (1 + np.exp(-leak)))


def _cross_validate(
    spark: SparkSession, bags: _Bags, penalties: Sequence[float], steps: int
) -> np.ndarray:
    """Return each penalty's error summed over all folds, running one Spark task per fit."""
    # The sampling limits also bound the size of this broadcast.
    broadcast_bags = spark.sparkContext.broadcast(tuple(bags))
    n_fits = FOLDS * len(penalties)

    @F.arrow_udf("double")
    def fold_error(fit_ids: pa.Array) -> pa.Array:
        local_bags = _Bags(*broadcast_bags.value)
        grid = (divmod(fit_id, FOLDS) for fit_id in fit_ids.to_pylist())
        return pa.array(
            [
                local_bags.error(penalties[penalty_idx], fold, steps)
                for penalty_idx, fold in grid
            ]
        )

    errors = (
        spark.range(n_fits, numPartitions=n_fits)
        .select("id", fold_error("id"))
        .collect()
    )
    broadcast_bags.destroy()
    return np.reshape([error for _, error in sorted(errors)], (-1, FOLDS)).sum(axis=1)
