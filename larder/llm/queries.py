"""Predefined corpus reports. Each takes a SparkSession and a directory of Parquet tables, and covers every document.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) and ``benchmark`` (item_id, text).
Large results are reported as digests, which are enough to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from larder.llm.bpe import encode_documents
from larder.llm.decontamination import compute_benchmark_overlap
from larder.llm.encoder import resolve_tokenizer_path
from larder.llm.language import fit_filters, identify_languages
from larder.llm.licenses import scan_licenses
from larder.llm.quality import assess_quality, fit_ratio_model, select_trusted_documents
from larder.llm.secret_scan import PATTERN_KINDS, scan_secrets
from larder.llm.similarity import cluster_near_duplicates
from larder.llm.substrings import remove_repeated_passages
from larder.llm.token_files import read_token_files, write_token_files
from larder.sources.workspace import list_files, make_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
_FOLDS = 5
_SINGLE_TASK_BYTE_RANGE = range(4 << 20, 128 << 20)


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning across all cores if it is a single file likely to have one row group."""
    path = f"{corpus_dir}/{table_name}.parquet"
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and sum(file.size for file in list_files(spark, path))
        in _SINGLE_TASK_BYTE_RANGE
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. One fifth are ``held_out`` from training to measure accuracy."""
    documents_df = read_corpus_table(spark, corpus_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(0)
    predictions_df = identify_languages(
        documents_df, fit_filters(documents_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's base counts and filter decision, using those labelled as good as the trusted set."""
    documents_df = read_corpus_table(spark, corpus_dir)
    trusted_df = select_trusted_documents(
        documents_df, read_corpus_table(spark, corpus_dir, "labels")
    )
    return assess_quality(documents_df, fit_ratio_model(documents_df, trusted_df))


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, with a count and digest of those items."""
    overlap_df = compute_benchmark_overlap(
        read_corpus_table(spark, corpus_dir),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _sha256(
            array_join(sort_array(col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_file_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    output_path = make_scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, corpus_dir),
        output_path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    )
    tokens_df = read_token_files(spark, output_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report word counts and a text digest after removing passages of 50 or more words seen in an earlier document."""
    deduplicated_df = remove_repeated_passages(read_corpus_table(spark, corpus_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(col("kept_text")).alias("kept_sha256")
    )


def document_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest for ``PATTERN_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, corpus_dir)).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        _sha256(format_spans(filter_spans(*PATTERN_KINDS))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, corpus_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's licences, comma-separated, and the most restrictive category among them."""
    return scan_licenses(read_corpus_table(spark, corpus_dir)).select(
        "doc_id",
        _count("licenses").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "terms",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report digests of each document's BPE token ids and decoded text."""
    return encode_with_digests(read_corpus_table(spark, corpus_dir)).drop("token_ids")


def encode_with_digests(documents_df: DataFrame) -> DataFrame:
    """Encode documents and return ``doc_id``, ``n_tokens``, digests of the ids and decoded text, and ``token_ids``."""
    return encode_documents(
        documents_df, resolve_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
        "token_ids",
    )


def _count(array: Column | str) -> Column:
    return size(array).cast("long")


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
