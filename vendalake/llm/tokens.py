"""Token ids of whole texts, at the cost of the distinct pieces in them.

Byte-pair encoders cut a text into words before they merge anything, so a word's
ids do not depend on its neighbours. An encoder here cuts texts where the
tokenizer's library cuts as well, has the library encode each distinct piece, and
looks repeats up in a table of bounded size that the worker process keeps.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
from pyspark.sql import SparkSession

from vendalake.llm.text import LOWER, SPACE, Texts, Words

_ALNUM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123)])
#: ASCII punctuation without the apostrophe, which encoders join with letters.
_PUNCTUATION = np.isin(np.arange(256), [x for x in range(33, 127) if not chr(x).isalnum() and x != 39])

_TABLE_BITS = 21
#: Ids that the table may hold before it starts afresh.
_STORE_IDS = 12_000_000


class TextEncoder:
    """The table of known pieces. Subclasses say where texts are cut and how a piece is encoded."""

    def __init__(self):
        self._clear()

    def _cuts(self, texts: Texts) -> np.ndarray:
        """For each byte but those that start a text: whether a piece starts there."""
        raise NotImplementedError

    def _library_ids(self, pieces: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _clear(self) -> None:
        self._keys = np.zeros(1 << _TABLE_BITS, np.uint64)
        self._starts = np.zeros(1 << _TABLE_BITS, np.int32)
        self._sizes = np.zeros(1 << _TABLE_BITS, np.int32)
        self._store = np.empty(_STORE_IDS, np.int32)
        self._used = 0

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of new pieces start in the store, and how many they are."""
        ids = self._library_ids(pieces)
        sizes = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())
        if self._used + len(flat) > len(self._store):
            self._clear()
            if len(flat) > len(self._store):
                self._store = np.empty(len(flat), np.int32)
        starts = (self._used + np.cumsum(sizes) - sizes).astype(np.int32)
        self._store[self._used:self._used + len(flat)] = flat
        self._used += len(flat)
        return starts, sizes

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offsets of each text in them."""
        data = texts.data
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        first = self._cuts(texts)
        first[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(data))
        key = Words(texts, data, SPACE).hashes(start, end)
        slot = (key >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        new = np.flatnonzero(self._keys[slot] != key)
        if len(new):
            distinct, example, place = np.unique(key[new], return_index=True, return_inverse=True)
            raw, pick = data.tobytes(), new[example]
            before = self._used
            starts, sizes = self._encode_pieces([raw[a:b].decode() for a, b in zip(start[pick].tolist(), end[pick].tolist())])
            if self._used < before + sizes.sum():  # the table was cleared: earlier places are void
                return self.encode(texts)
            at, size = self._starts[slot], self._sizes[slot]
            at[new], size[new] = starts[place], sizes[place]
            where = slot[pick]
            self._keys[where], self._starts[where], self._sizes[where] = distinct, starts, sizes
        else:
            at, size = self._starts[slot], self._sizes[slot]
        ends = np.cumsum(size, dtype=np.int64)
        ids = self._store[np.repeat(at - ends + size, size) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(start, texts.offsets)]


    def vocabulary_size(self) -> int:
        raise NotImplementedError


class WordEncoder(TextEncoder):
    """A tokenizer of the tokenizers library: pieces start at white space, and between letters or digits and punctuation.

    Texts may hold the names of special tokens. The library gives such a name the
    special id unless ``names_as_text``; a text with one is then a piece of its own.
    """

    def __init__(self, definition: str, names_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = names_as_text
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._names = [] if names_as_text else [LOWER[list(token.content.encode())].tobytes() for token in added]
        super().__init__()

    def _cuts(self, texts: Texts) -> np.ndarray:
        data = texts.data
        space, alnum, mark = SPACE[data], _ALNUM[data], _PUNCTUATION[data]
        first = np.zeros(len(data), bool)
        first[1:] = (space[1:] & ~space[:-1]) | (alnum[1:] & mark[:-1]) | (mark[1:] & alnum[:-1])
        raw = LOWER[data].tobytes() if self._names else b""
        for name in self._names:
            at = raw.find(name)
            while at >= 0:
                text = int(np.searchsorted(texts.offsets, at, "right"))
                first[texts.offsets[text - 1]:texts.offsets[text]] = False
                at = raw.find(name, int(texts.offsets[text]))
        return first

    def _library_ids(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def vocabulary_size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1


class PieceEncoder(TextEncoder):
    """A sentencepiece model. Texts start with the blank that the library would add; pieces start at blanks.

    That holds for models without a piece that has a blank after another character.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self._processor = SentencePieceProcessor(model_proto=model)
        self._blank = [self._processor.piece_to_id("▁")]
        super().__init__()

    def _cuts(self, texts: Texts) -> np.ndarray:
        blank = texts.data == 32
        first = np.zeros(len(blank), bool)
        first[1:] = blank[1:] & ~blank[:-1]
        return first

    def _library_ids(self, pieces: list[str]) -> list[list[int]]:
        found = self._processor.encode([piece[1:] for piece in pieces], num_threads=1)
        return [ids or self._blank for ids in found]  # the library adds no blank to an empty text

    def vocabulary_size(self) -> int:
        return self._processor.get_piece_size()


_encoders: dict[int, TextEncoder] = {}


class SharedEncoder:
    """A tokenizer file, read once by the driver program and kept ready in every worker."""

    def __init__(self, spark: SparkSession, path: str, names_as_text: bool = False):
        with open(path, "rb") as file:
            self._file = spark.sparkContext.broadcast(file.read())
        self._kind = "pieces" if path.endswith(".model") else "plain words" if names_as_text else "words"

    @property
    def id_bytes(self) -> int:
        """Bytes that hold any id: two or four."""
        return 2 if self.get().vocabulary_size() <= 1 << 16 else 4

    def get(self) -> TextEncoder:
        content = self._file.value
        key = hash((content, self._kind))
        if key not in _encoders:
            if len(_encoders) > 1:
                _encoders.clear()
            _encoders[key] = (PieceEncoder(content) if self._kind == "pieces"
                              else WordEncoder(content.decode(), names_as_text=self._kind == "plain words"))
        return _encoders[key]


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
