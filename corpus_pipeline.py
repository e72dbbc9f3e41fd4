"""Turn raw documents into token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns a table that is written
before the next one reads it. All but the last keep the columns of `documents`
with their types, whatever their names. A null text counts as empty. Rows that
repeat an id are documents of their own, except that near duplicates keep or
drop all rows of an id alike; rows without an id are never near duplicates. An
empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.jobs import documents, tokenizer_file
from hrlake.llm.line_dedup import drop_repeated_lines
from hrlake.llm.mixing import mix_sources
from hrlake.llm.near_duplicates import keep_one_of_each
from hrlake.llm.quality import apply_rules
from hrlake.llm.sentencepiece_codec import encode_documents
from hrlake.llm.tables import stored

READ = ("doc_id", "text", "source")


def keeping_columns(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of `docs` after `work`, which may add columns of the same names."""
    aside = {c: f"kept_{i}" for i, c in enumerate(docs.columns) if c not in READ}
    return work(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return keeping_columns(docs, lambda rows: apply_rules(rows, labels).where("quality.kept"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many others repeat; n_chars follows the text."""
    cleaned = keeping_columns(docs, drop_repeated_lines)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast("long"))
    return cleaned


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, and all others."""
    return keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for, in mixed order."""
    return keeping_columns(docs, mix_sources)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of every document of the mix."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_near_copies),
    ("source mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
