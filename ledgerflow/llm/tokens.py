"""Token ids of whole batches, encoding each distinct word once.

For tokenizers that never join text across white space: a word's ids do not
depend on its neighbours, so they are kept and looked up by the word's hash.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

from ledgerflow.llm.textarrays import NOT_BLANK, prefix_codes, runs, span_hashes

#: Words that an encoder keeps; beyond it the store starts anew.
MOST_WORDS = 3_000_000

#: A word of Latin letters, perhaps with punctuation behind it.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")

#: Byte-level models write each byte as one printable character: itself where it
#: is printable in Latin-1, else the next free one from U+0100 on.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARACTERS = {b: chr(0x100 + k) for k, b in enumerate(sorted({*range(256)} - {*_SHOWN}))}


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and drops white space.

    Make one for each task: Python workers outlive their tasks, and so would the
    words kept in them.
    """

    def __init__(self, config: str):
        self.tokenizer = Tokenizer.from_str(config)
        self.pieces: dict[str, list[int]] = {}
        self._clear()

    def _clear(self) -> None:
        self.words = np.zeros(0, np.uint64)  # sorted hashes
        self.begins = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _piece(self, text: str) -> list[int]:
        """Ids of letters alone or punctuation alone, straight from the model."""
        if text not in self.pieces:
            if len(self.pieces) > MOST_WORDS // 8:
                self.pieces.clear()
            shown = text.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            self.pieces[text] = [t.id for t in self.tokenizer.model.tokenize(shown)]
        return self.pieces[text]

    def _word(self, word: str) -> list[int]:
        if plain := _PLAIN.fullmatch(word):
            letters, marks = plain.groups()
            return self._piece(letters.lower()) + (self._piece(marks) if marks else [])
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids = [self._word(word.decode()) for word in words]
        lengths = np.array([len(x) for x in ids], np.int64)
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.array([k for x in ids for k in x], np.uint32)])
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.begins = np.insert(self.begins, at, begins)
        self.lengths = np.insert(self.lengths, at, lengths)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and where those of each text start."""
        starts, ends, first = runs(NOT_BLANK[data], offsets)
        hashes, at, inverse = np.unique(
            span_hashes(prefix_codes(data), starts, ends), return_index=True, return_inverse=True
        )
        if not len(hashes):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.words) + len(hashes) > MOST_WORDS:
            self._clear()
        new = np.flatnonzero(~np.isin(hashes, self.words, assume_unique=True))
        text = data.tobytes()
        self._learn(hashes[new], [text[a:b] for a, b in zip(starts[at[new]], ends[at[new]], strict=True)])
        place = np.searchsorted(self.words, hashes)
        lengths, begins = self.lengths[place][inverse], self.begins[place][inverse]
        ahead = np.concatenate([[0], np.cumsum(lengths)])
        index = np.arange(ahead[-1]) + np.repeat(begins - ahead[:-1], lengths)
        return self.ids[index], ahead[first]
