"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage's output is materialized as Parquet in shared storage before the next stage reads it, so
losing an executor only requires rerunning its active tasks. All stages except the last preserve the
input columns, including extra columns with any name. Every stage processes texts of any length without
truncating or shuffling them, treats null text as an empty string, and returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clicklens.llm import (
    merge_dropout,
    mixing,
    places,
    quality,
    queries,
    secret_scan,
    simhash,
    tables,
)
from clicklens.session import build_session, job_group
from clicklens.sources.scratch import materialize, release, temporary_copies


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels in ``sf_dir`` and drop the documents it rejects.

    A score of exactly 0.5 is accepted. Duplicate rows are either all kept or all dropped.
    """
    return quality.drop_rejected(
        docs, queries.train_quality_model(docs, tables.labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest ID in each SimHash group.

    Texts with no words form a single group. Ties on ID are broken by row hash, and exact duplicates are kept only once.
    """
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, merging overlapping or identical spans into one.

    All rows are preserved, including duplicates. Documents without secrets are unchanged.
    """
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the word count.

    Upsampled copies keep their original ID. Texts with no words are dropped, as is a source's last
    document in the case of an exact tie.
    """
    return mixing.mix_documents(
        docs, mixing.cyclic_weights(queries.SOURCE_WEIGHT_CYCLE)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mixed corpus, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``.

    Merge dropout skips different merges for each copy of a document but is deterministic across runs.
    When merges tie, the leftmost is applied first.
    """
    numbered_df = places.number_repeats(docs.select("doc_id", "text"))
    return merge_dropout.encode(numbered_df.select("row.*", "repeat"), repeat="repeat")


STAGES = [
    ("quality_filter", filter_by_quality),
    ("simhash_dedup", drop_near_duplicates),
    ("secret_redaction", redact_secrets),
    ("source_mixing", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's input and temporary tables are released once its output is written.
    """
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        with job_group(
            spark, name, f"corpus pipeline: {name}"
        ), temporary_copies() as temp_tables:
            output_df = materialize(stage(spark, docs, sf_dir), name)
            temp_tables.remove(output_df)
        release(docs)
        docs = output_df
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded corpus")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
