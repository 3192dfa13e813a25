"""Token ids of whole texts, with the ids of known words kept between texts."""

from __future__ import annotations

import functools
import os
import struct

import numpy as np

from ledgerflow.llm.words import Slice, words

# Words a worker remembers before it starts over; about 150 bytes each, which it holds long after its last text.
MEMO_WORDS = 200_000

# Marks that may follow a word; an apostrophe may belong to it.
_MARKS = b".,;:!?)#$%&*"


def _byte_symbols() -> dict[int, int]:
    """The printable stand-in of every byte that byte-level vocabularies use."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in shown)
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class WordTokens(dict):
    """Little-endian unsigned 32-bit ids of lower-case words, filled on demand.

    The tokenizer must lower-case its input and never join two words, so the ids
    of a text are those of its words in a row. Plain words go straight to the BPE
    model; all others take the tokenizer's full path.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = _byte_symbols()

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(_MARKS)
        if core and core != word and core.decode()[-1].isalpha():
            ids = self[core] + self[word[len(core):]]  # a run of marks is a word of its own
        elif word.isascii() and word.isalpha() and len(word) < 200:
            ids = _packed([t.id for t in self.model.tokenize(word.decode())])
        else:
            text = word.decode()
            lower = text.lower()
            if text.isalpha() and max(text) < "\u0250" and len(lower) == len(text) < 200:
                shown = lower.encode().decode("latin-1").translate(self.symbols)
                ids = _packed([t.id for t in self.model.tokenize(shown)])
            else:
                ids = self.whole(text)
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice's rows, one after the other, and the place of each row's first id.

        Each distinct word is looked up once a slice.
        """
        if len(self) > MEMO_WORDS:
            self.clear()
        found = words(part)
        _, at, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
        raw = part.data.tobytes()
        lower = raw.lower()
        ids = [self[lower[a:b]] for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]
        pool = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins = np.cumsum(sizes) - sizes
        counts = sizes[inverse]
        places = np.concatenate([[0], np.cumsum(counts)])
        out = pool[np.repeat(begins[inverse] - places[:-1], counts) + np.arange(places[-1])]
        rows = places[found.rows]
        if b"<|" in raw:  # may name a special token, which counts only as written
            texts = [raw[a:b] for a, b in zip(part.bounds[:-1], part.bounds[1:])]
            parts = [np.frombuffer(self.whole(t.decode()), "<u4") if b"<|" in t else out[a:b]
                     for t, a, b in zip(texts, rows[:-1], rows[1:])]
            return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return out, rows


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One memory per worker process and tokenizer."""
    return WordTokens(path)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
