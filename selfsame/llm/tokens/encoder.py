"""Encoding many texts at once, with the same ids as the ``tokenizers`` library gives for each whole text.

Byte-level BPE never merges across the words that its pattern splits off, and most words recur. So a batch of texts is
cut into words, and each distinct word is encoded once: plain words of letters all together, the rest by the library.
That is over ten times faster than the library alone, which spends most of its time on offsets.

Ids are little-endian unsigned 32-bit integers in ``bytes``, the form in which training jobs map them into memory.
"""

import json
import os
import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

ID_BYTES = 4

# So much text is enough for most words to recur, and little enough for the arrays that it needs.
BATCH_BYTES = 4 << 20

# The Latin, Greek and Cyrillic letters lie below this code point, and a plain word has at most so many of them.
_ALPHABETS_END = 0x530
_PLAIN_LETTERS = 32

# The classes of UTF-16 code units; from _BLANK on they are white space.
_OTHER, _LETTER, _MARK, _BLANK, _SPACE, _LINE_BREAK = range(6)

_PROBE_TEXT = "It's McCoy's  naïve Café, isn't it?\nYes.\n\n No: 12345 слов!\n/x İz\t\t \N{NO-BREAK SPACE} é. a-b "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """A byte-level BPE tokenizer with its tables as arrays. The file is read once and travels with the tasks."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(self.tokenizer.to_str())["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.n_ids = max(vocabulary.values()) + 1
        self.pairs = pd.Index(
            [
                vocabulary[left] * self.n_ids + vocabulary[right]
                for left, right in model["merges"]
            ]
        )
        self.merged = np.array(
            [vocabulary[left + right] for left, right in model["merges"]]
        )
        self.at_word_end = np.arange(self.n_ids)
        self.at_word_end[list(vocabulary.values())] = [
            vocabulary.get(token + suffix, -1) for token in vocabulary
        ]

        added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        letters = [code for code in range(_ALPHABETS_END) if self._is_letter(chr(code))]
        self.classes = np.array(
            [_BLANK if chr(code).isspace() else _OTHER for code in range(1 << 16)],
            np.uint8,
        )
        self.classes[letters] = _LETTER
        self.classes[
            [ord(mark) for mark in set(string.punctuation).difference(*added)]
        ] = _MARK
        self.classes[[ord(" "), ord("\n")]] = _SPACE, _LINE_BREAK
        self.spellings = np.full((_ALPHABETS_END, 4), -1, np.int32)
        for code in (ord(" "), *letters):
            symbols = [vocabulary[symbol] for symbol in "".join(self._words(chr(code)))]
            self.spellings[code, : len(symbols)] = symbols

        probe = " ".join([_PROBE_TEXT, *added, _PROBE_TEXT])
        if self.encode([probe]) != [self._by_library(probe)]:
            raise ValueError(f"{tokenizer_path} does not encode each word by itself")

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, without special tokens around them."""
        encoded = [text.encode("utf-16-le") for text in texts]
        units = np.frombuffer(b"".join(encoded), "<u2")
        text_bounds = np.cumsum([0, *map(len, encoded)]) // 2
        cuts = self._cuts(units)
        cuts[text_bounds] = True
        word_bounds = np.flatnonzero(cuts)
        words = _to_binary_array(units, word_bounds).dictionary_encode()
        ids, id_bounds = _from_binary_array(
            self._encode_words(words.dictionary).take(words.indices), "<u4"
        )
        return _to_binary_array(
            ids, id_bounds[np.searchsorted(word_bounds, text_bounds)]
        ).to_pylist()

    def _cuts(self, units: np.ndarray) -> np.ndarray:
        """Where text can always be cut: at a space or line break that begins a gap, between a letter and a
        punctuation mark, and between a lone line break and a letter."""
        classes = self.classes[units]
        cuts = np.zeros(len(units) + 1, bool)
        before, after = classes[:-1], classes[1:]
        cuts[1:-1] = ((before < _BLANK) & (after > _BLANK)) | (
            (before == _LETTER) & (after == _MARK)
        )
        cuts[1:-1] |= cuts[:-2] & (before == _LINE_BREAK) & (after == _LETTER)
        return cuts

    def _encode_words(self, words: pa.Array) -> pa.Array:
        units, bounds = _from_binary_array(words, "<u2")
        letters = np.add.reduceat(
            self.classes[units] == _LETTER, bounds[:-1], dtype=int
        )
        is_plain = letters + (units[bounds[:-1]] == ord(" ")) == np.diff(bounds)
        is_plain &= (letters > 0) & (letters <= _PLAIN_LETTERS)
        others = [
            self._by_library(word.decode("utf-16-le"))
            for word in words.filter(~is_plain).to_pylist()
        ]
        both = pa.concat_arrays(
            [
                pa.array(others, pa.large_binary()),
                self._encode_plain(words.filter(is_plain)),
            ]
        )
        return both.take(
            np.where(is_plain, len(others) + np.cumsum(is_plain), np.cumsum(~is_plain))
            - 1
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Merge the best pair of every word at once, until none is left.

        Words of equal length are the rows of one grid. A merge makes them one shorter, and the next words join them.
        """
        units, unit_bounds = _from_binary_array(words, "<u2")
        spelled = self.spellings.take(units, axis=0).ravel()
        lengths = np.add.reduceat(
            (self.spellings >= 0).sum(axis=1)[units], unit_bounds[:-1]
        )
        symbols = spelled[spelled >= 0].astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        symbols[starts + lengths - 1] = self.at_word_end[symbols[starts + lengths - 1]]

        ids = np.full(len(symbols), -1, "<i4")
        longest = lengths.max(initial=1)
        ids[starts] = symbols[starts]
        rows = np.empty(0, int)
        grid = np.empty((0, longest), int)
        for width in range(longest, 1, -1):
            columns = np.arange(width)
            joining = starts[lengths == width]
            rows = np.append(rows, joining)
            grid = np.concatenate([grid, symbols[joining[:, None] + columns]])
            # A pair that does not merge gets the rank -1, which as an unsigned number comes last.
            ranks = self.pairs.get_indexer(
                (grid[:, :-1] * self.n_ids + grid[:, 1:]).ravel()
            ).reshape(-1, width - 1)
            best = np.arange(len(grid)), ranks.view(np.uint64).argmin(axis=1)
            done = ranks[best] < 0
            ids[rows[done, None] + columns] = grid[done]
            grid[best] = self.merged[ranks[best]]
            rows = rows[~done]
            grid = np.where(
                columns[:-1] <= best[1][:, None], grid[:, :-1], grid[:, 1:]
            )[~done]
        ids[rows] = grid[:, 0]
        return _to_binary_array(
            ids[ids >= 0],
            np.append(0, np.cumsum(np.add.reduceat(ids >= 0, starts, dtype=int))),
        )

    def _by_library(self, text: str) -> bytes:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        ).tobytes()

    def _is_letter(self, char: str) -> bool:
        return char.isalpha() and len(self._words(f"a{char}a")) == 1

    def _words(self, text: str) -> list[str]:
        """The words of a text as the tokenizer's model receives them."""
        normalizer = self.tokenizer.normalizer
        normal = text if normalizer is None else normalizer.normalize_str(text)
        return [
            word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        ]


def _to_binary_array(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The numbers between each two bounds as one binary value, without a copy."""
    buffers = [None, pa.py_buffer(bounds * numbers.itemsize), pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _from_binary_array(values: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``_as_binary``."""
    if not values.total_values_length:
        return np.empty(0, dtype), np.zeros(len(values) + 1, np.int64)
    _, offsets, data = values.buffers()
    bounds = (
        np.frombuffer(offsets, np.int64, len(values) + 1) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(data, dtype, bounds[-1]), bounds
