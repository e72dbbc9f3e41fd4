"""Read a SentencePiece model file and rebuild it with the tokenizers library.

The file is a protocol-buffer message. Only the fields named below are read,
by their numbers in the published message definition.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARK = "▁"  # stands for a space inside pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, type
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_prefix: bool = True
    trim_spaces: bool = True


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        if byte < 128:
            return value, at
        shift += 7


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Every field of one message: its number and its value."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        if tag & 7 == 0:
            value, at = _varint(data, at)
        else:
            size, at = {1: (8, at), 5: (4, at)}.get(tag & 7) or _varint(data, at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


def read_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0" * 4))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap, model.add_prefix, model.trim_spaces = rules.get(2, b""), bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model


def crosses_words(model: PieceModel) -> bool:
    """Whether some piece holds a space after another character, so words can't be encoded apart."""
    return any(MARK in text.lstrip(MARK) for text, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED))


def build_tokenizer(model: PieceModel, whole_texts: bool = True) -> Tokenizer:
    """The model as a tokenizer with the same ids.

    With `whole_texts` false it takes parts of an already normalised text, in
    which a space begins every word, and adds nothing in front.
    """
    ids = {text: i for i, (text, _, _) in enumerate(model.pieces)}
    unknown = next(i for i, piece in enumerate(model.pieces) if piece[2] == UNKNOWN)
    if model.kind == BPE:
        # The pair whose joined piece scores highest is merged first.
        scored = ((-score, i, text) for i, (text, score, kind) in enumerate(model.pieces) if kind == NORMAL and len(text) > 1)
        merges = [(text[:k], text[k:]) for _, _, text in sorted(scored) for k in range(1, len(text)) if text[:k] in ids and text[k:] in ids]
        core = models.BPE(ids, merges, unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    elif model.kind == UNIGRAM:
        core = models.Unigram([(text, score) for text, score, _ in model.pieces], unknown, model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps: list[normalizers.Normalizer] = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if whole_texts and model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if whole_texts and model.add_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if model.add_prefix else [])])
    tokenizer.add_special_tokens([AddedToken(text, normalized=False) for text, _, kind in model.pieces if kind == CONTROL])
    tokenizer.encode_special_tokens = True  # a text may spell a control piece; it stays text
    return tokenizer
