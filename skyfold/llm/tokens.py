"""Token ids of whole texts, with a per-process cache of encoded words."""

from __future__ import annotations

import os
import re
from itertools import compress, islice
from pathlib import Path

import numpy as np

#: Letters of the Latin blocks; a run of them before white space or sentence
#: punctuation is always a token boundary of the byte-level pre-tokenizer.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_CHUNK = re.compile(
    rf" ?[{_LATIN}]++(?=[\s,.;:!?]|\Z)|[,.;:!?]++(?=\s|\Z)|\n(?=[{_LATIN}])| ?\S++(?= \S|\Z)|.+?(?=(?<=\S) \S|\Z)", re.S
)
#: How byte-level vocabularies write a blank.
_BLANK = "Ġ"
#: Hashes of pieces met before are told apart up to this many.
_MET = 1 << 22
_LOADED: dict[int, "TextEncoder"] = {}


def tokenizer_file(path: str | None = None) -> str:
    """Content of a byte-level BPE tokenizer file; by default the 50k vocabulary of ``TOKENIZER_DIR``.

    The content, not the path, travels to the executors, so they need no
    copy of the file.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes texts to little-endian id arrays of ``width`` bytes an id.

    A text is cut where the pre-tokenizer always cuts, and each distinct
    piece is encoded once: natural text repeats its words, so most pieces
    come from the cache.  Only pieces that came in several texts stay in it, as
    most others never come again; ``cache_size`` bounds their number.  Pieces
    of earlier calls are remembered by a bit of their hash.
    """

    def __init__(self, content: str, cache_size: int = 150_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        vocabulary = self.tokenizer.get_vocab()
        self.after_blank = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.after_blank[[i for token, i in vocabulary.items() if token[:1] == _BLANK]] = True
        self.cache_size = cache_size
        self.cache: dict[str, bytes] = {}
        self.met = np.zeros(_MET, dtype=bool)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces into the cache.

        Words with a blank before them go as one text, which is faster than
        one by one: a token that starts with the blank begins the next word.
        """
        is_word = [piece[0] == " " and piece[1:].isalpha() for piece in pieces]
        words, others = list(compress(pieces, is_word)), [piece for piece, word in zip(pieces, is_word) if not word]
        coded = self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0]
        ids = np.array(coded.ids, dtype=self.dtype)
        self._keep(words, ids, np.flatnonzero(self.after_blank[ids]))
        coded = self.tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
        self._keep(others, np.array(coded.ids, dtype=self.dtype), np.searchsorted(np.array(coded.word_ids), np.arange(len(others))))

    def _keep(self, pieces: list[str], ids: np.ndarray, starts: np.ndarray) -> None:
        raw, cuts = ids.tobytes(), [*(starts * self.width).tolist(), len(ids) * self.width]
        self.cache.update(zip(pieces, [raw[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text (null: none), without added special tokens; those in the text keep their ids."""
        pieces = [_CHUNK.findall(text) if text else [] for text in texts]
        new, shared = set(), set()
        for words in pieces:
            own = set(words).difference(self.cache)
            shared |= new & own
            new |= own
        room = self.cache_size - len(self.cache)
        unseen, again = list(new), []
        if unseen:
            self._learn(unseen)
            if room:
                places = np.fromiter(map(hash, unseen), np.int64, len(unseen)) % _MET
                again = list(compress(unseen, self.met[places]))
                self.met[places] = True
        known = self.cache.__getitem__
        out = [b"".join(map(known, words)) for words in pieces]
        for word in new.difference(islice(shared.union(again), room)):
            del self.cache[word]
        return out


def text_encoder(content: str) -> TextEncoder:
    """The process's encoder for this tokenizer; its cache outlives a task."""
    key = hash(content)
    if key not in _LOADED:
        _LOADED[key] = TextEncoder(content)
    return _LOADED[key]


def forget_encoders() -> None:
    """Free the process's encoders with their caches, for steps that come after all encoding."""
    _LOADED.clear()
