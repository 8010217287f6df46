"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the corpus table directory. All stages but the last preserve the columns of ``docs``. Handling
of nulls, duplicate rows and extra columns follows each stage's operator. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rollbook.llm.language_id import (
    filter_by_language_confidence,
    fit_language_profiles,
)
from rollbook.llm.packing import pack_documents
from rollbook.llm.queries import END_ID, read_corpus_table
from rollbook.llm.repeated_passages import remove_repeated_passages
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.llm.toxicity import drop_toxic, train_toxicity_model
from rollbook.llm.vocabulary import WORD_TOKENIZER, resolve_tokenizer_path
from rollbook.sources.storage import resolve_job_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a neural classifier trained on the ``labels`` table. Empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or clearly match none of the languages in the ``lang`` column.

    Documents with a null ``lang`` are scored normally. If every ``lang`` is null, all documents with letters are kept.
    """
    return filter_by_language_confidence(docs, fit_language_profiles(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words and update ``n_chars``.

    No rows are dropped, and rows without a repeated passage are unchanged.
    """
    cleaned_df = remove_repeated_passages(docs, window_words=20)
    if "n_chars" in docs.columns:
        length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("row.n_chars"))
        cleaned_df = cleaned_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return cleaned_df.select("row.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and split them into segments packed into 2048-token sequences."""
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID, sequence_length=2048
    )


STAGES = [
    ("toxicity", toxicity),
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments.

    Each stage's output is written as Parquet under ``output_dir`` (by default the shared checkpoint
    directory) and read back by the next stage. Output from earlier runs is never overwritten.
    """
    job_dir = resolve_job_dir(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{job_dir}/{name}")
        docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs
