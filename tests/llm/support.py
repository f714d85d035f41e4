"""Shared helpers for the corpus tests. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from volspark.llm.tokenizing import resolve_tokenizer_path
from volspark.runtime import create_small_dataframe

SYLLABLES = {
    "north": ("ka", "ski", "vor", "ul", "dra", "ny", "sk", "ör"),
    "south": ("la", "mé", "pio", "che", "ta", "ño", "bi", "es"),
    "east": ("жа", "ми", "ро", "ту", "не", "вск"),
}
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "lang_pred",
        "sentences",
        "label",
        "count",
        "tie",
        "hub",
        "root",
        "kept",
        "ids",
    ),
    *(
        "item_id",
        "pool",
        "node",
        "rank",
        "sha1",
        "record_id",
        "document",
        "_total",
        "a.b",
        "c d",
    ),
    *(
        "weight",
        "features",
        "lines",
        "row_no",
        "cluster",
        "distance",
        "cell",
        "copies",
        "digest_0",
    ),
)


def generate_words(count: int, seed: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, language: str = "north") -> str:
    words = generate_words(count, seed, language)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


VERY_LONG_TEXT = generate_text(200_000, seed=-1)
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \n\t "),
    (-2, VERY_LONG_TEXT),
    (-1, "Vorka ul dra <|endoftext|> 😀 \x00 ski."),
    (-1, "Vorka ul dra <|endoftext|> 😀 \x00 ski."),
    (None, "Nyka skiul vor."),
    (None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS``, with values that would corrupt a result if used."""
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.select("*", *(F.lit("clash").alias(name) for name in missing_columns))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )


def embeddings(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "double"
) -> DataFrame:
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, f"vec_id bigint, embedding array<{element_type}>"
        )
    )


def reference_components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def unpacked(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_shingles(tokens: Sequence, width: int) -> set[tuple]:
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }
