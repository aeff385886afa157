"""Preprocess raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the
previous stage's full output. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from auditloom.llm import bpe
from auditloom.llm.decontamination import drop_contaminated
from auditloom.llm.exact_dedup import drop_exact_duplicates
from auditloom.llm.jobs import read_corpus_table, compute_token_digests
from auditloom.llm.language import train_language_model
from auditloom.llm.simhash import drop_near_duplicates
from auditloom.workspace import new_scratch_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or where no known language covers half of the letters.

    The model is trained on rows with a ``lang`` label; every row is classified by its text alone.
    """
    return train_language_model(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Clusters are connected components of documents within a SimHash Hamming distance of four.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids, with digests of the ids and the decoded text.

    Null text produces no tokens.
    """
    return compute_token_digests(bpe.round_trip(docs, bpe.Codec.load()), "packed_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet to the shared directory."""
    output_dir = new_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for stage_name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs
