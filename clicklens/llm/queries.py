"""Queries that run the corpus operators on a data directory with production settings."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import (
    class_lm,
    embedding_dedup,
    hard_negatives,
    hash_forest,
    merge_dropout,
    mixing,
    quality,
    secret_scan,
    simhash,
    spelling,
    tables,
    toxicity,
)
from clicklens.llm.boosting import BoostedTrees
from clicklens.llm.rows import assign_fold

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
QUERY_ID_STEP = 100


def _is_language_model_holdout() -> Column:
    return assign_fold(10) == 0


def _is_classifier_holdout() -> Column:
    return assign_fold(3) == 1


def _is_toxicity_model_holdout() -> Column:
    return assign_fold(5) == 0


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based bigram model trained with a 10% holdout."""
    documents = tables.documents(spark, data_dir)
    model = class_lm.train(documents.filter(~_is_language_model_holdout()))
    return class_lm.score(documents, model).select(
        "doc_id",
        _is_language_model_holdout().alias("held_out"),
        *("n_tokens", "n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def dropout_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids with 10% merge dropout, verifying the ids by decoding them."""
    return merge_dropout.encode(tables.documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every 100th embedding."""
    embeddings = tables.embeddings(spark, data_dir)
    return hash_forest.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embedding_dedup.find_near_duplicate_vectors(
        tables.embeddings(spark, data_dir)
    )


def _format_spans(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per generic rule, a digest of those whole-match spans, and all spans."""
    generic = [replace(rule, whole_match=True) for rule in secret_scan.GENERIC_RULES]

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secret_scan.find_secrets(
        tables.documents(spark, data_dir), [*generic, *secret_scan.FORMAT_RULES]
    ).select(
        "doc_id",
        *(count_matches(rule.kind) for rule in generic),
        F.sha2(
            _format_spans(F.filter("spans", lambda span: span["rule"] < len(generic))),
            256,
        ).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Train the quality classifier on two thirds of the labels, holding out the rest for evaluation."""
    return quality.train(documents, labels.filter(~_is_classifier_holdout()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    documents = tables.documents(spark, data_dir)
    model = train_quality_model(documents, tables.labels(spark, data_dir))
    held_out = _is_classifier_holdout().alias("held_out")
    scored = documents.select("doc_id", held_out, quality.score(model).alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.ACCEPT_THRESHOLD).cast("int")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.near_duplicate_groups(tables.documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words to take from each document for a corpus-sized mix, cycling source weights through 1, 2, 3."""
    return mixing.plan_mix(
        tables.documents(spark, data_dir), mixing.cyclic_weights(SOURCE_WEIGHT_CYCLE)
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to a more frequent spelling at edit distance 1, if there is one."""
    return spelling.group_variants(
        spelling.extract_words(tables.documents(spark, data_dir))
    )


def mine_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine five positives for every 100th embedding, and five hard negatives per positive."""
    return hard_negatives.mine_triplets(
        hard_negatives.build_index(embeddings), F.col("vec_id") % QUERY_ID_STEP == 0
    )


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from all embeddings."""
    return mine_hard_negatives(tables.embeddings(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label, holding out 20% of labels for evaluation."""
    documents = tables.documents(spark, data_dir)
    model = toxicity.train(
        documents, tables.labels(spark, data_dir).filter(~_is_toxicity_model_holdout())
    )
    held_out = _is_toxicity_model_holdout().alias("held_out")
    scored = documents.select("doc_id", held_out, toxicity.score(model).alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )
