"""Token ids of whole texts from a tokenizer that encodes each word by itself."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from roamrank.llm.arrow import ragged

# Distinct words remembered before the memory is emptied (about 200 bytes each).
MAX_WORDS = 600_000
# Punctuation at a word's end is encoded by itself, so "word" and "word," share an entry.
_PUNCTUATED = re.compile(rb"[.,!?;:|](?<=[a-z0-9].)[.,!?;:|]*(?=\s|$)")
# Lower-case letters up to U+00FF; no normalisation changes them.
_LETTER = rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])"
# Words of these letters and of ASCII, and the pieces that the tokenizer encodes by themselves.
_PLAIN = re.compile(rb"(?:[!-~]++|\xc3[\x9f-\xb6\xb8-\xbf])++")
_PIECES = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|%s++|[0-9]|[!-/:-@\[-`{-~]+" % _LETTER)
# Byte-level vocabularies write the bytes that have no printable character of their own as these.
_BYTE_NAMES = {byte: 256 + 33 + i for i, byte in enumerate([*range(0x7F, 0xA1), 0xAD])}


class WordEncoder(dict):
    """Encodes texts word by word and remembers each distinct word's ids.

    The tokenizer must be a byte-level BPE that ignores white space and case
    and parts texts as ``_PIECES`` does.  Ids then equal those of
    ``Tokenizer.encode(text, add_special_tokens=False)``, at the cost of one
    lookup for a word seen before.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special) or b"(?!)", re.IGNORECASE)
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.fresh: list[bytes] = []
        self.ids = np.zeros(0, dtype=self.dtype)
        self.starts = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int64)

    def __missing__(self, word: bytes) -> int:
        self[word] = at = len(self)
        self.fresh.append(word)
        return at

    def _learn(self) -> None:
        """Encode the words met since the last call."""
        tokenize = self.tokenizer.model.tokenize
        plain = _PLAIN.fullmatch
        others = iter(self.tokenizer.encode_batch_fast([w.decode() for w in self.fresh if not plain(w)], add_special_tokens=False))
        found, lengths = array("L"), []
        for word in self.fresh:
            before = len(found)
            if word.isalpha():
                found.extend([t.id for t in tokenize(word.decode())])
            elif plain(word):
                for piece in _PIECES.findall(word):
                    found.extend([t.id for t in tokenize(piece.decode("latin-1").translate(_BYTE_NAMES))])
            else:
                found.extend(next(others).ids)
            lengths.append(len(found) - before)
        sizes = np.array(lengths, dtype=np.int64)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.lengths = np.concatenate([self.lengths, sizes])
        self.ids = np.concatenate([self.ids, np.array(found, dtype=self.dtype)])
        self.fresh = []

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self) > MAX_WORDS:
            self._forget()
        codes = []
        for text in texts:
            if b"<" in text and self.special.search(text):
                # special tokens are found before the case is dropped, which words by themselves can't tell
                codes.append(np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype=self.dtype))
                continue
            words = _PUNCTUATED.sub(rb" \g<0>", text.lower()).split()
            codes.append(np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words)))
        if self.fresh:
            self._learn()
        return [c if c.dtype == self.dtype else self.ids[ragged(self.starts[c], self.lengths[c])] for c in codes]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process."""
    return WordEncoder(path)
