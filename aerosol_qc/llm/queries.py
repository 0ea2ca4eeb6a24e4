"""Report queries that run the operators with production parameters on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.llm import (
    kneser_ney,
    packing,
    piece_coding,
    quality,
    simhash,
    substring_dedup,
    vector_search,
)
from aerosol_qc.llm.tables import (
    PACKING_TOKENIZER,
    PIECE_MODEL,
    UNLABELLED_FOLD,
    in_fold,
    read_corpus_table,
    resolve_tokenizer_path,
    read_trusted_ids,
)

__all__ = [
    "piece_segmentations",
    "repeated_passages",
    "packed_pieces",
    "near_duplicates",
    "quality_scores",
    "nearest_embeddings",
    "language_model_scores",
]

HELD_OUT_FOLD = 1
VECTOR_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor({VECTOR_SCALE} * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, max(list_inner_product(q.vector, v.vector)) AS product
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % {QUERY_STRIDE} = 0
    GROUP BY q.vec_id, v.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY product DESC, vec_id))::INT AS rank, vec_id,
    TRY_CAST(product AS BIGINT) AS score
FROM scores
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best round-trips to its text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return piece_coding.encode_documents(
        documents, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), verify=True
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and the SHA-256 of its deduplicated text."""
    return substring_dedup.remove_duplicate_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences, with a checksum of its token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.unpack_pieces(
        packing.pack_documents(
            documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
        )
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = quality.classify_documents(
        documents,
        quality.train_quality_model(documents, read_trusted_ids(spark, data_dir)),
    )
    return scored.select(
        "doc_id", in_fold(UNLABELLED_FOLD).alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the exact inner-product nearest neighbours of every twentieth `vec_id`."""
    vectors = vector_search.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), VECTOR_SCALE
    )
    return vector_search.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model fitted on the 80% training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(HELD_OUT_FOLD)
    model = kneser_ney.train_language_model(documents.filter(~is_held_out))
    return kneser_ney.score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )
