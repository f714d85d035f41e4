"""Job entry points that run the corpus operators on the tables in a data directory.

Jobs with large outputs return digests, which are sufficient for auditing. Classifiers exclude a
holdout set from training so that their accuracy can be evaluated from the result.
"""

from pyspark.sql import DataFrame, SparkSession

from volspark.llm.archives import read_records, resolve_revisits, write_archives
from volspark.llm.chat_template import extract_masked_texts, parse_turns
from volspark.llm.clustering import IntegerKMeans
from volspark.llm.decontamination import find_contamination
from volspark.llm.embedding_duplicates import group_similar_embeddings
from volspark.llm.frames import select_texts
from volspark.llm.importance import SamplingConfig, HashedNgrams, rank_by_importance
from volspark.llm.language import fit_language_profiles
from volspark.llm.near_duplicates import JaccardConfig, near_duplicate_groups
from volspark.llm.packing import VectorBestFit, pack_documents
from volspark.llm.projections import CosineConfig
from volspark.llm.quality import fit_compression_classifier
from volspark.llm.reply_trees import turns_to_messages, format_reply_trees
from volspark.llm.tables import read_documents, read_table
from volspark.llm.token_store import read_token_store, write_token_store
from volspark.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from volspark.llm.toxicity import fit_noisy_or
from volspark.llm.vector_search import (
    build_quantized_index,
    to_fixed_point,
    top_inner_products,
)
from volspark.operators.rows import aggregate_by, union_all
from volspark.runtime import resolve_output_dir

# Minimum score at which a classifier predicts label 1.
THRESHOLD = 0.3


def _holdout_predicate(folds: int, fold: int) -> str:
    return f"(crc32(string(doc_id)) % {folds} <=> {fold})"


def token_store_digests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids to Simple-8b files, read them back and return checksums.

    The store is written to ``tokens`` in the output directory.
    """
    store_dir = f"{resolve_output_dir(spark, out_dir)}/tokens"
    encoder = TextEncoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    write_token_store(read_table(spark, data_dir, "documents"), store_dir, encoder)
    stored = read_token_store(spark, store_dir)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and maximum containment."""
    documents = read_documents(spark, data_dir)
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    return aggregate_by(
        union_all([documents.select("doc_id"), matches]),
        ["doc_id"],
        "count(containment) > 0 AS contaminated",
        "count(DISTINCT item_id) AS n_items",
        "coalesce(max(containment), 0) AS containment",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_bytes: int = 0
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back and list the records.

    The WARC files are written to ``archives`` in the output directory.
    """
    archive_dir = f"{resolve_output_dir(spark, out_dir)}/archives"
    captures = read_table(spark, data_dir, "pages").selectExpr(
        "page_id",
        "url",
        "binary(html) AS payload",
        "'text/html; charset=utf-8' AS content_type",
    )
    write_archives(captures, archive_dir, min_bytes)
    records = resolve_revisits(read_records(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    documents = read_documents(spark, data_dir)
    is_holdout = _holdout_predicate(4, 2)
    profiles = fit_language_profiles(documents.where(f"NOT {is_holdout}"))
    predictions = profiles.identify(select_texts(documents))
    return predictions.selectExpr(
        "doc_id", f"{is_holdout} AS held_out", "lang_pred", "score"
    )


def build_packed_sequences(
    documents: DataFrame,
    fit: VectorBestFit = VectorBestFit(),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize ``documents`` with word-level BPE, append end token id 1 to each, and pack them."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return pack_documents(
        documents, TextEncoder(documents.sparkSession, tokenizer_path, end_id=1), fit
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` to one row per piece with its position, ``ids`` and checksum."""
    piece_ids_expr = "substr(ids, 4 * piece.offset + 1, 4 * piece.length)"
    pieces = sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, piece -> struct(piece, {piece_ids_expr} AS ids)))",
    )
    return pieces.selectExpr(
        *(f"piece.{name}" for name in ("doc_id", "piece", "start", "length")),
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "piece.offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    fit: VectorBestFit = VectorBestFit(),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    sequences = build_packed_sequences(
        read_documents(spark, data_dir), fit, tokenizer_dir
    )
    return explode_pieces(sequences).drop("ids")


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, rule: JaccardConfig = JaccardConfig(width=4)
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicate_groups(read_documents(spark, data_dir), rule)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Run an exact top-k inner product search over all embeddings, with every 100th as a query.

    The index is written to ``vector_index`` in the output directory.
    """
    index_path = f"{resolve_output_dir(spark, out_dir)}/vector_index"
    build_quantized_index(
        to_fixed_point(read_table(spark, data_dir, "embeddings"))
    ).write.parquet(index_path)
    index = spark.read.parquet(index_path)
    return top_inner_products(index, index.where("vec_id % 100 = 0"), k)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format linear conversations, parse them back, and hash the turns and loss-masked text."""
    parsed = format_reply_trees(turns_to_messages(turns)).selectExpr(
        "tree_id AS conv_id",
        f"{parse_turns('formatted')} AS turns",
        f"array_join({extract_masked_texts('formatted', 'loss_spans')}, '') AS loss",
        "bigint(length(formatted)) AS formatted_chars",
    )
    lines_expr = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({lines_expr}, ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations with loss masks and return round-trip checksums."""
    return digest_conversations(read_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained on 80% of the labels."""
    documents = select_texts(read_documents(spark, data_dir))
    is_holdout = _holdout_predicate(5, 0)
    train_labels = read_table(spark, data_dir, "labels").where(f"NOT {is_holdout}")
    return _select_predictions(
        fit_compression_classifier(documents, train_labels).score(documents), is_holdout
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate its offending sentences.

    The model is trained on 75% of the labels.
    """
    documents = select_texts(read_documents(spark, data_dir))
    is_holdout = _holdout_predicate(4, 2)
    train_labels = read_table(spark, data_dir, "labels").where(f"NOT {is_holdout}")
    scored = fit_noisy_or(documents, train_labels).score(documents, THRESHOLD)
    worst_sentence_expr = (
        "array_max(transform(sentences, one -> struct(one.score, one.text))).text"
    )
    sentence_columns = (
        "size(sentences) AS n_offending",
        f"{worst_sentence_expr} AS worst_sentence",
    )
    return _select_predictions(scored, is_holdout, *sentence_columns)


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    draw: SamplingConfig = SamplingConfig(),
    ngrams: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Weight each document by its similarity to the benchmark texts and rank a weighted sample."""
    target = read_table(spark, data_dir, "benchmark")
    return rank_by_importance(read_documents(spark, data_dir), target, draw, ngrams)


def embedding_clusters(
    spark: SparkSession, data_dir: str, kmeans: IntegerKMeans = IntegerKMeans()
) -> DataFrame:
    """Cluster all embeddings and annotate each with its cluster's inertia and centroid digest."""
    clusters = kmeans.fit(read_table(spark, data_dir, "embeddings"))
    checksum_expr = (
        "sha2(array_join(centroid::array<string>, ','), 256) AS centroid_sha256"
    )
    return clusters.described("cluster_inertia", "inertia", checksum_expr)


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, rule: CosineConfig = CosineConfig()
) -> DataFrame:
    """Group embeddings by cosine similarity and flag the one to keep in each group."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"), rule)


def _select_predictions(
    scored: DataFrame, is_holdout: str, *extra_columns: str
) -> DataFrame:
    prediction_expr = f"int(score >= {THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{is_holdout} AS held_out", "score", prediction_expr, *extra_columns
    )
