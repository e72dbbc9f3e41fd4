"""Write documents as token ids in compressed files that can be read at any position.

The files are Parquet with one row per block of about a million ids. Each block
is compressed by pairing: the id pairs that occur most are replaced by new
symbols, over and over until no replacement pays. A block keeps its rules, how
many ids each one expands to, and the symbols that are left. The lengths tell
where any range of ids lies, so it can be expanded without the rest.

Files (`shard`) and their blocks follow ascending document id, and `first` is
the position of a block's first id in its file.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hrlake.llm.piece_batches import encode_pieces, kept_by_worker
from hrlake.llm.text_bytes import BASE, BLANK, PieceEncoder, slices
from hrlake.runtime import fresh_folder

BLOCK_IDS = 1_000_000
MAX_PIECES = 3_000_000  # words whose ids a worker keeps
SLICE_BYTES = 1 << 20
LEAST_GAIN = 0.02
SHORT = 1 << 16  # symbols below it take two bytes, others four
BUCKET_BITS = 18
BLOCK_SCHEMA = "shard INT, first BIGINT, vocabulary INT, doc_ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, rules BINARY, lengths BINARY, symbols BINARY"
DOC_SCHEMA = "shard INT, doc_id BIGINT, at BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"

# First bytes of white space beyond ASCII, and separators that a tokenizer may count as white space.
UNSURE = BLANK | np.isin(np.arange(256), [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])


class Block(NamedTuple):
    """Compressed ids: pairs of symbols, the number of ids that each pair expands to, and the symbols that are left."""

    vocabulary: int
    rules: bytes
    lengths: bytes
    symbols: bytes


def compress(ids: np.ndarray, vocabulary: int, least: int = 16) -> Block:
    """Replace frequent pairs by new symbols until a round shortens the block by less than 2%.

    A pair has to occur `least` times to pay for its rule.

    Each round takes the most frequent pairs, at most half of the free symbols. A
    small vocabulary leaves symbols free up to 65,536, a large one as many again.
    """
    left = ids.astype(np.uint64)
    rules, lengths = np.zeros((0, 2), np.uint64), np.ones(vocabulary, np.int64)
    most = SHORT if vocabulary < SHORT else vocabulary + SHORT
    size = np.inf
    while len(left) > 1 and len(lengths) < most and len(left) < (1 - LEAST_GAIN) * size:
        size = len(left)
        pairs = left[:-1] << np.uint64(32) | left[1:]
        bucket = ((pairs * np.uint64(BASE)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        holder = np.zeros(1 << BUCKET_BITS, np.uint64)
        holder[bucket] = pairs  # one pair stands for each bucket
        held = holder[bucket] == pairs
        counts = np.bincount(bucket[held], minlength=1 << BUCKET_BITS)
        best = np.flatnonzero(counts >= least)
        best = best[np.argsort(-counts[best], kind="stable")[: (most - len(lengths) + 1) // 2]]
        if not len(best):
            break
        symbol = np.zeros(1 << BUCKET_BITS, np.uint64)
        symbol[best] = len(lengths) + np.arange(len(best))
        at = np.flatnonzero(held & (symbol[bucket] > 0))
        # Of pairs that overlap in a row, every second one stays.
        new_run = np.diff(at, prepend=-2) > 1
        at = at[(np.arange(len(at)) - np.flatnonzero(new_run)[np.cumsum(new_run) - 1]) % 2 == 0]
        left[at] = symbol[bucket[at]]
        keep = np.ones(len(left), bool)
        keep[at + 1] = False
        left = left[keep]
        new = np.stack([holder[best] >> np.uint64(32), holder[best] & np.uint64(0xFFFFFFFF)], 1)
        rules, lengths = np.concatenate([rules, new]), np.append(lengths, lengths[new.astype(np.int64)].sum(axis=1))
    kind = _width(len(lengths))
    return Block(vocabulary, rules.astype(kind).tobytes(), lengths[vocabulary:].astype("<u4").tobytes(), left.astype(kind).tobytes())


def _width(symbols: int) -> str:
    return "<u2" if symbols <= SHORT else "<u4"


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    while (long := symbols >= vocabulary).any():
        sizes = long + 1
        out = np.repeat(symbols, sizes)
        at = (np.cumsum(sizes) - sizes)[long]
        pairs = rules[symbols[long] - vocabulary]
        out[at], out[at + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def read_ids(block: Block, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from `start` to `stop` of one block."""
    vocabulary, lengths = block.vocabulary, np.frombuffer(block.lengths, "<u4")
    kind = _width(vocabulary + len(lengths))
    rules, left = (np.frombuffer(data, kind).astype(np.uint32) for data in (block.rules, block.symbols))
    rules = rules.reshape(-1, 2)
    if start == 0 and stop is None:
        return expand(left, rules, vocabulary)
    ends = np.cumsum(np.where(left < vocabulary, 1, np.append(lengths, 0)[np.maximum(left, vocabulary) - vocabulary]))
    stop = int(ends[-1]) if stop is None else stop
    first, last = int(np.searchsorted(ends, start, "right")), int(np.searchsorted(ends, stop, "left"))
    before = int(ends[first - 1]) if first else 0
    return expand(left[first : last + 1], rules, vocabulary)[start - before : stop - before]


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer always starts a new word: a space or line feed with plain neighbours."""
    after, before = np.append(data[1:], 32), np.insert(data[:-1], 0, 0)
    cut = (data == 32) & ~UNSURE[after] | (data == 10) & (before > 32) & (before < 127)
    cut = np.append(cut, False)
    cut[offsets] = True
    return np.flatnonzero(cut)


def _block(shard: int, first: int, vocabulary: int, docs: list[int | None], sizes: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
    block = compress(np.concatenate(ids), vocabulary)
    row = [shard, first, vocabulary, docs, sizes, *block[1:]]
    types = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
    return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], ["shard", "first", "vocabulary", "doc_ids", "sizes", "rules", "lengths", "symbols"])


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encode `docs` (doc_id, text) and write them under `path`, every document followed by `end_id`.

    `tokenizer_json` is the content of a byte-level tokenizer file. Special tokens spelled out in a text are ordinary text. A
    null text is empty. A null doc_id comes first; rows that repeat a doc_id
    stand side by side.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build() -> tuple[int, PieceEncoder]:
            tokenizer = Tokenizer.from_str(shared.value)
            tokenizer.encode_special_tokens = True
            return tokenizer.get_vocab_size(), PieceEncoder(lambda pieces: encode_pieces(tokenizer, pieces), MAX_PIECES)

        vocabulary, encoder = kept_by_worker(key, build)
        shard, first = TaskContext.get().partitionId(), 0
        ids, sizes, names = [], [], []
        for batch in batches:
            at = 0
            for data, offsets in slices(batch.column(1), SLICE_BYTES):
                cuts = _cuts(data, offsets)
                found, lengths = encoder(data, cuts) if len(cuts) > 1 else (np.zeros(0, np.uint16), np.zeros(0, np.int64))
                ends = np.append(0, np.cumsum(lengths))[np.searchsorted(cuts, offsets)]
                ids.append(np.insert(found, ends[1:], end_id))
                sizes += (np.diff(ends) + 1).tolist()
                names += batch.column(0)[at : at + len(offsets) - 1].to_pylist()
                at += len(offsets) - 1
                if sum(map(len, ids)) >= BLOCK_IDS:
                    yield _block(shard, first, vocabulary, names, sizes, ids)
                    first += sum(sizes)
                    ids, sizes, names = [], [], []
        if sizes:
            yield _block(shard, first, vocabulary, names, sizes, ids)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Describe every document in the files: doc_id, start, n_tokens and ids_crc32.

    `start` counts the ids of all documents before it.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = read_ids(Block(*(row[name] for name in Block._fields))).astype("<u4")
                ends = np.cumsum(row["sizes"])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - row["sizes"], ends)]
                columns = [[row["shard"]] * len(ends), row["doc_ids"], row["first"] + ends - row["sizes"], row["sizes"], sums]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.int64()] * 4])], ["shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    length = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    totals = blocks.groupBy("shard").agg(F.max(F.col("first") + length).alias("length"))
    starts = totals.select("shard", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("start"))  # one row per file
    return blocks.mapInArrow(describe, DOC_SCHEMA).join(starts, "shard").select("doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_file_digest(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, then read back where each lies and what it holds."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = fresh_folder(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_json, end_id, path)
    return read_documents(docs.sparkSession, path)
