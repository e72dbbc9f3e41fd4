"""Encode and decode texts with a SentencePiece model through the tokenizers library."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hrlake.llm.piece_batches import encode_pieces, kept_by_worker
from hrlake.llm.sentencepiece_model import BYTE, CONTROL, MARK, PieceModel, build_tokenizer, crosses_words, read_model
from hrlake.llm.text_bytes import PieceEncoder, slices, spread


class Codec:
    """Encodes slices of texts and turns ids back into bytes.

    Where the model leaves texts as they are and no piece spans two words, each
    distinct word is encoded once; otherwise whole texts are.
    """

    def __init__(self, model_file: bytes):
        self.model: PieceModel = read_model(model_file)
        self.tokenizer = build_tokenizer(self.model)
        self.by_word = not (self.model.charsmap or self.model.trim_spaces or crosses_words(self.model))
        parts = build_tokenizer(self.model, whole_texts=False)
        self.words: PieceEncoder | None = PieceEncoder(lambda pieces: encode_pieces(parts, pieces)) if self.by_word else None
        spelled = [b"" if kind == CONTROL else bytes([int(text[3:5], 16)]) if kind == BYTE else text.replace(MARK, " ").encode() for text, _, kind in self.model.pieces]
        self.sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, joined, and where each text's begin."""
        if self.words is None:
            raw = data.tobytes()
            found = [e.ids for e in self.tokenizer.encode_batch([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])], add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.int64), np.append(0, np.cumsum([len(ids) for ids in found])).astype(np.int64)
        filled = np.diff(offsets) > 0
        if self.model.add_prefix:
            data = np.insert(data, offsets[:-1][filled], 32)
            offsets = offsets + np.append(0, np.cumsum(filled))
        before, after_feed = np.insert(data[:-1], 0, 32), np.insert(data[:-1] == 10, 0, False)
        # A new word starts at a space after anything but a space or a mark, and on both sides of a line feed.
        cut = np.append((data == 32) & (before != 32) & (before != MARK.encode()[-1]) | (data == 10) | after_feed, False) if len(data) else np.zeros(1, bool)
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        if len(cuts) < 2:
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        ids, sizes = self.words(data, cuts)
        return ids, np.append(0, np.cumsum(sizes))[np.searchsorted(cuts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of one document's ids, without the space that encoding put in front."""
        ids = ids.astype(np.int64)
        text = self.bytes[spread(self.starts[ids], self.sizes[ids])].tobytes()
        return text[1:] if self.model.add_prefix and text[:1] == b" " else text


def check_parity(codec: Codec, library: sentencepiece.SentencePieceProcessor, texts: list[str]) -> None:
    """Raise unless the codec gives each text the ids of the SentencePiece library."""
    wanted = iter(library.encode(texts, num_threads=1))
    for data, offsets in slices(pa.array(texts, pa.string())):
        found, begins = codec.encode(data, offsets)
        for start, a, b in zip(offsets, begins[:-1], begins[1:]):
            if found[a:b].tolist() != next(wanted):
                raise ValueError(f"the rebuilt tokenizer differs from the model on {data[start : start + 80].tobytes()!r}")


def worker_codec(model_file: bytes) -> tuple[Codec, sentencepiece.SentencePieceProcessor]:
    def build() -> tuple[Codec, sentencepiece.SentencePieceProcessor]:
        return Codec(model_file), sentencepiece.SentencePieceProcessor(model_proto=model_file)

    return kept_by_worker(hashlib.sha256(model_file).hexdigest(), build)


def encode_column(model_file: bytes, text: Column) -> Column:
    """A struct of the `ids` of each text and whether they decode to `exact`ly it; a null text is empty.

    A text of every batch is also encoded by the SentencePiece library; the job fails if the ids differ.
    """

    @F.arrow_udf("struct<ids:array<int>,exact:boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec, library = worker_codec(model_file)
        for batch in batches:
            found, begins, exact, total = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [], 0
            check_parity(codec, library, [t.as_py() or "" for t in batch[:1]])
            for data, offsets in slices(batch):
                ids, at = codec.encode(data, offsets)
                exact += [codec.decode(ids[a:b]) == data[c:d].tobytes() for a, b, c, d in zip(at[:-1], at[1:], offsets[:-1], offsets[1:])]
                found.append(ids.astype(np.int32))
                begins.append(at[1:] + total)
                total += len(ids)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(begins), pa.int32()), pa.array(np.concatenate(found)))
            yield pa.StructArray.from_arrays([lists, pa.array(exact, pa.bool_())], ["ids", "exact"])

    return encode(text)


def decode_column(model_file: bytes, ids: Column) -> Column:
    """The text of each array of ids; null for null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec, _ = worker_codec(model_file)
        for batch in batches:
            yield pa.array([None if row is None or not row.is_valid else codec.decode(row.values.to_numpy()).decode(errors="replace") for row in batch], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_tokens, ids, and whether the ids decode to exactly its text.

    A null text counts as empty. The rebuilt tokenizer is held against the
    SentencePiece library on a few texts of each kind before the work starts, and
    on texts of `docs` while it runs.
    """
    with open(model_path, "rb") as file:
        model_file = file.read()
    check_parity(Codec(model_file), sentencepiece.SentencePieceProcessor(model_proto=model_file), PARITY_TEXTS)
    coded = docs.select(docs[id_col].alias("doc_id"), encode_column(model_file, docs[text_col]).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids", "coded.exact")


PARITY_TEXTS = ["", "a", " a  b ", "two words\nnext line", "  leading, trailing  ", "tab\tand\r\nreturn", "É déjà übermäßig", "日本語 😀", "<s> </s> <0x41>", "x" * 300, "1234567890 3.14", " " * 40 + "deep"]
