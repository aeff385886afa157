"""Jobs that run each operator on a full table, as functions of ``(spark, data_dir)``.

Reports have one narrow row per input row, with digests in place of texts and lists. Jobs that train
a model hold out a fold of the documents, so their reports can also be used to evaluate it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    sort_array,
    transform,
    unhex,
)

from auditloom.functions.columns import array_literal
from auditloom.llm import bpe
from auditloom.llm.context_mixing import train_context_mixing
from auditloom.llm.decontamination import find_contamination
from auditloom.llm.documents import sanitized_text
from auditloom.llm.exact_dedup import find_exact_duplicates, sha256
from auditloom.llm.language import train_language_model
from auditloom.llm.pii.examples import generate_synthetic_examples
from auditloom.llm.pii.redaction import train_redactor
from auditloom.llm.quality import train_quality_model
from auditloom.llm.sharding import assign_shards, build_links_by_key
from auditloom.llm.simhash import find_near_duplicates
from auditloom.llm.unigrams import UnigramModel
from auditloom.llm.url_filter import apply_url_rules
from auditloom.sources.tables import table_path
from auditloom.storage import FileStore
from auditloom.workspace import materialize

N_SHARDS = 40
# Storage overhead per document, excluding its text.
RECORD_BYTES = 16
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_MIN_TASK_BYTES = 2 << 20
_MAX_REPARTITION_BYTES = 256 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table.

    A small table with fewer files than cores is repartitioned to avoid leaving most cores idle.
    """
    path = table_path(data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    n_bytes = FileStore(spark, path).size()
    if (
        2 * _MIN_TASK_BYTES <= n_bytes <= _MAX_REPARTITION_BYTES
        and len(df.inputFiles()) < n_cores
    ):
        return df.repartition(min(n_cores, n_bytes // _MIN_TASK_BYTES))
    return df


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans. Counts and the base digest cover only ``certain`` spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    redacted_df = train_redactor(generate_synthetic_examples(spark)).redact(
        read_corpus_table(spark, data_dir)
    )
    certain_spans = F.filter("spans", lambda span: span.certain)
    return redacted_df.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha256(format_spans(certain_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha256(col("redacted")).alias("redacted_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    is_held_out = _in_fold(1, of=3)
    docs = read_corpus_table(spark, data_dir)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate group after whitespace normalization, and the row kept."""
    groups_df = find_exact_duplicates(read_corpus_table(spark, data_dir))
    return groups_df.withColumnRenamed("digest", "text_sha256")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in ten-word benchmark matches, and report the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha256(item_ids_csv).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language span count, training on a 75% split."""
    is_held_out = _in_fold(2, of=4)
    docs = read_corpus_table(spark, data_dir)
    predictions_df = train_language_model(docs.filter(~is_held_out)).identify(docs)
    n_spans = size("lang_spans").alias("n_spans")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and decoded text."""
    return compute_token_digests(
        bpe.round_trip(read_corpus_table(spark, data_dir), bpe.Codec.load())
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    metadata_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(sanitized_text()).cast("bigint") + RECORD_BYTES).alias("size"),
        crc32(sanitized_text()).alias("text_crc32"),
        unhex(sha256(sanitized_text())).alias("digest"),
    )
    metadata_df = materialize(metadata_df)
    return assign_shards(
        metadata_df, build_links_by_key(metadata_df, "digest"), N_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report context-mixing and unigram log10 probability per document, training on 80% of them."""
    is_held_out = _in_fold(1, of=5)
    docs = read_corpus_table(spark, data_dir)
    train_df = docs.filter(~is_held_out)
    mixing_model = train_context_mixing(train_df)
    unigram_model = UnigramModel(train_df)
    return unigram_model.score(
        mixing_model.with_scores(docs, "mixing"), "mixing"
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "mixing.*",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and which rule matched."""
    rules_df = spark.tvf.explode(array_literal(URL_RULES, "array<string>")).toDF("rule")
    rules_df = rules_df.selectExpr(
        "rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict"
    )
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages_df, rules_df).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and its connected component's min id (Hamming distance <= 4)."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicates(read_corpus_table(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def compute_token_digests(encoded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Report token counts and digests for :func:`bpe.round_trip` output, then ``extra_columns``."""
    digests = sha256(col("packed_ids")), sha256(col("decoded"))
    digest_columns = digests[0].alias("ids_sha256"), digests[1].alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digest_columns, *extra_columns)


def _in_fold(fold_index: int, of: int) -> Column:
    """Check whether a row's id hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold_index)


JOBS = (
    personal_data,
    quality_scores,
    exact_duplicates,
    benchmark_overlap,
    document_languages,
    token_round_trip,
    document_shards,
    language_model_scores,
    url_verdicts,
    near_duplicates,
)
