"""The text operators over a folder of Parquet tables, one function per job.

Each takes (spark, folder); the folder holds `documents.parquet`,
`labels.parquet`, `pages.parquet` and `embeddings.parquet`. Tokenizer files are taken from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hrlake.llm.line_dedup import line_dedup_digest
from hrlake.llm.mixing import mixing_digest
from hrlake.llm.near_duplicates import link_documents
from hrlake.llm.quality import quality_digest
from hrlake.llm.repeated_passages import passage_digest
from hrlake.llm.sentencepiece_codec import encode_documents
from hrlake.llm.sharding import sharding_digest
from hrlake.llm.token_files import token_file_digest
from hrlake.llm.vector_codes import codes_digest
from hrlake.llm.warc import warc_digest


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return line_dedup_digest(documents(spark, folder))


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    return encode_documents(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return link_documents(documents(spark, folder))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    return mixing_digest(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return passage_digest(documents(spark, folder))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    return token_file_digest(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality_digest(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return warc_digest(spark.read.parquet(f"{folder}/pages.parquet"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    return codes_digest(spark.read.parquet(f"{folder}/embeddings.parquet"))


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    return sharding_digest(documents(spark, folder))
