"""Queries that apply each operator to a full corpus table with production settings.

Table ``x`` is the Parquet file or directory ``x.parquet`` in the corpus directory. Models are
evaluated on a fifth of the documents, which are excluded from training and flagged by ``held_out``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from rollbook.llm import (
    language_id,
    likelihood,
    merge_dropout,
    neighbours,
    packing,
    repeated_passages,
    simhash,
    toxicity,
)
from rollbook.llm.documents import is_in_fold, sanitize_text
from rollbook.llm.vocabulary import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    Vocabulary,
    resolve_tokenizer_path,
)

END_ID = 1


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability over all subword segmentations, for ranking text by fluency."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return likelihood.score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        vocabulary,
        held_out=is_in_fold(1),
    )


def dropout_encoding(
    spark: SparkSession,
    data_dir: str,
    dropout: float = 0.1,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode each document with BPE-dropout and check whether decoding recovers the original text."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "digest", sha2(sanitize_text(), 256)
    )
    encoded_df = merge_dropout.encode(
        documents, vocabulary, dropout, seed, keep=["doc_id", "digest"]
    )
    decoded_df = merge_dropout.decode(encoded_df, vocabulary, keep=encoded_df.columns)
    return decoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_pieces"),
        "decoded_sha256",
        (col("decoded_sha256") == col("digest")).alias("lossless"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_in_fold(0)
    )
    profiles = language_id.fit_language_profiles(documents.filter(~col("held_out")))
    return language_id.identify_languages(
        documents, profiles, keep=["doc_id", "held_out"]
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, returning each document's total and removed word counts and a hash of the remaining words."""
    deduplicated_df = repeated_passages.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window_words=20
    )
    normalised_text = trim(
        regexp_replace(
            sanitize_text("row.text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated_df.select(
        "row.doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels table."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_in_fold(0)
    )
    model = toxicity.train_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_in_fold(0))
    )
    scored_df = toxicity.score_toxicity(documents, model, keep=["doc_id", "held_out"])
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk's position and a checksum of its ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.pack_documents(
        documents, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID, 2048
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
