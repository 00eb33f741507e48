"""Convert a raw corpus to training token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Every stage takes the session, the previous stage's output, and the corpus directory, which contains
``documents``, ``labels`` and ``benchmark``. All stages but the last preserve their input columns. See each
stage's operator for how it handles malformed rows. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from larder.llm.decontamination import drop_contaminated
from larder.llm.quality import (
    drop_low_quality,
    fit_ratio_model,
    select_trusted_documents,
)
from larder.llm.queries import encode_with_digests, read_corpus_table
from larder.llm.secret_scan import redact_secrets
from larder.llm.similarity import drop_near_duplicates
from larder.session import build_session
from larder.sources.workspace import materialize_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or dissimilar to those labelled as high quality."""
    trusted_docs = select_trusted_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, fit_ratio_model(docs, trusted_docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_docs = redact_secrets(docs)
    return (
        redacted_docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token IDs, with digests of the IDs and of the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scans", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize_as_table(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--corpus", required=True, help="folder that holds the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet table for the token ids"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
