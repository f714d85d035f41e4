"""Size-limited sampling of labelled texts for fitting classifiers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.functions.draws import uniform
from volspark.llm.frames import select_texts
from volspark.operators.joins import lookup_join
from volspark.operators.rows import aggregate_by
from volspark.runtime import checkpoint


def sample_per_label(
    df: DataFrame, label: str, key: str, size_expr: str, budget: int
) -> DataFrame:
    """Sample rows so that ``size_expr`` sums to roughly ``budget`` for each label.

    Labels within the budget keep all their rows. Sampling is based on a hash of ``key``, so it is
    deterministic across retries and partitionings.
    """
    totals = aggregate_by(df, [label], f"sum({size_expr}) AS _total")
    with_totals = lookup_join(df, totals, [label], key)
    return with_totals.where(f"{uniform([key], 1)} * _total <= {budget}").select(
        *df.columns
    )


@dataclass(frozen=True)
class Examples:
    """Distinct non-empty texts with a ``label`` of 0 or 1, and the class counts before sampling."""

    rows: DataFrame
    n_labelled: tuple[int, int]

    @property
    def prior(self) -> float:
        """The Laplace-smoothed fraction of positive labels, or 0.5 if there are no labels."""
        return (self.n_labelled[1] + 1) / (sum(self.n_labelled) + 2)


def sample_binary_examples(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_documents: int,
    max_bytes: int,
) -> Examples:
    """Sample up to roughly ``max_documents`` and ``max_bytes`` of text from each of two classes.

    Labels other than 0 and 1 are ignored, and a document with both labels counts as 1. The ids are
    sampled first, so only that bounded list is broadcast and the corpus is not shuffled.
    """
    valid_labels = labels.where(f"doc_id IS NOT NULL AND {label} IN (0, 1)")
    doc_labels = checkpoint(
        aggregate_by(valid_labels, ["doc_id"], f"int(max({label})) AS label")
    )
    counts = dict(doc_labels.groupBy("label").count().collect())
    sampled_ids = sample_per_label(doc_labels, "label", "doc_id", "1", max_documents)
    texts = select_texts(documents).where(
        f"octet_length(text) BETWEEN 1 AND {max_bytes}"
    )
    labelled_texts = checkpoint(
        texts.join(F.broadcast(sampled_ids), "doc_id")
        .select("label", "text")
        .distinct()
    )
    sample = sample_per_label(
        labelled_texts, "label", "text", "octet_length(text)", max_bytes
    )
    return Examples(sample, (counts.get(0, 0), counts.get(1, 0)))
