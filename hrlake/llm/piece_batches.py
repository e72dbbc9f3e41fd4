"""Feed distinct words to a tokenizer in large batches, and keep encoders between tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
from tokenizers import Tokenizer

WORDS_PER_TEXT = 2000
_kept: dict[str, Any] = {}


def encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> list[list[int]]:
    """Ids of each piece. Plain words are encoded many at a time, apart by line feeds.

    The tokenizer must give a line feed one id of its own, which no word holds.
    """
    feed = tokenizer.encode("\n", add_special_tokens=False).ids
    out: list[list[int]] = [[] for _ in pieces]
    plain = [i for i, p in enumerate(pieces) if len(feed) == 1 and p.isprintable() and p[-1:] != " "]
    chosen = set(plain)
    rest = [i for i in range(len(pieces)) if i not in chosen]
    groups = [plain[k : k + WORDS_PER_TEXT] for k in range(0, len(plain), WORDS_PER_TEXT)]
    found = tokenizer.encode_batch_fast(["\n".join(pieces[i] for i in g) for g in groups], add_special_tokens=False)
    for group, encoding in zip(groups, found):
        ids = encoding.ids
        ends = [*np.flatnonzero(np.asarray(ids) == feed[0]).tolist(), len(ids)]
        if len(ends) != len(group):
            raise ValueError("the tokenizer joins line feeds with words")
        start = 0
        for i, end in zip(group, ends):
            out[i] = ids[start:end]
            start = end + 1
    for i, encoding in zip(rest, tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
        out[i] = encoding.ids
    return out


def kept_by_worker(key: str, make: Callable[[], Any]) -> Any:
    """What `make` returns, kept between the tasks of this worker, so that it is built and words are encoded once."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
