"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. Every stage except the last preserves the input columns, including
any extra ones. Empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volspark.llm.decontamination import drop_contaminated
from volspark.llm.jobs import THRESHOLD, build_packed_sequences, explode_pieces
from volspark.llm.language import UNDETERMINED, fit_language_filter
from volspark.llm.near_duplicates import drop_near_duplicates
from volspark.llm.quality import fit_compression_classifier
from volspark.llm.tables import repartition_documents, read_table
from volspark.runtime import resolve_output_dir
from volspark.sources.storage import exists, rename


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest each row in ``document`` to avoid classifier column collisions."""
    return repartition_documents(docs).select("text", F.struct("*").alias("document"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in a language learned from ``lang``, and set ``lang`` to the prediction.

    Drops null texts, texts without letters, and texts that fit their nearest profile far worse
    than that language's own texts of similar length. Long texts are not truncated, and duplicate
    rows are kept or dropped together. If no document has a language label, no profiles can be
    fitted and every document containing a letter is kept.
    """
    profiles = fit_language_filter(docs)
    if not profiles.grams:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions_df = profiles.identify(_nest_documents(docs))
    identified_df = predictions_df.where(f"lang_pred != '{UNDETERMINED}'")
    relabelled_doc = F.col("document").withField("lang", F.col("lang_pred"))
    return identified_df.select(relabelled_doc.alias("document")).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the compression classifier on ``labels`` and keep documents that meet the threshold.

    Drops null and empty texts. Long texts are not truncated, and duplicate rows are kept or
    dropped together. Without labels, all non-empty texts are kept.
    """
    classifier = fit_compression_classifier(docs, read_table(spark, sf_dir, "labels"))
    return (
        classifier.score(_nest_documents(docs))
        .where(f"score >= {THRESHOLD}D")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Keeps one row with the smallest id per group. Rows with a null id or no words belong to no
    group and are kept. Long texts are not truncated.
    """
    return drop_near_duplicates(repartition_documents(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item's five-word shingles.

    Null and empty texts are kept, long texts are not truncated, and rows with the same id are
    kept or dropped together.
    """
    return drop_contaminated(
        repartition_documents(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences and return each chunk's position and token ids.

    A null or empty text yields one chunk containing only the end token. Long texts are split into
    several chunks.
    """
    return explode_pieces(build_packed_sequences(repartition_documents(docs)))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_for_training),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages on ``documents``, writing each output to Parquet and reading it back.

    Each output is written to a staging path and renamed after its stage only once complete. With
    ``resume``, an interrupted run over the same input skips the stages already in ``out_dir``.
    Otherwise, existing output raises ``FileExistsError``.
    """
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_root}/{name}.parquet"
        if not exists(spark, path):
            staging_path = f"{path}.draft-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            rename(spark, staging_path, path)
        elif not resume:
            raise FileExistsError(
                f"{path} exists; resume that run or choose another folder"
            )
        docs = read_table(spark, output_root, name)
    return docs
