"""Readers for corpus tables and public tokenizer files."""

import base64
import os
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, SparkSession

from clicklens.sources.tables import table_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
# The published pre-tokenization regex for byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "conversations"))


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: TOKENIZER_DIR). Only the driver reads the file."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"give the path of {filename}, or set TOKENIZER_DIR to its folder"
        )
    return str(Path(directory) / filename)


def read_ranks(path: str | None = None) -> bytes:
    """Read the contents of a byte-level BPE rank file."""
    return Path(path or tokenizer_path(BYTE_PAIR_RANKS)).read_bytes()


def byte_pair_encoding(
    rank_data: bytes, pattern: str = PRE_TOKEN_PATTERN
) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_data.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
