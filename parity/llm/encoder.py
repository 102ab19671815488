"""Fast whole-text encoding with the ``tokenizers`` library.

Both supported tokenizer families cut a text into pieces that never run from a character
other than white space into a following space, nor from a letter into a closing stop. The
encoder therefore encodes each distinct word once, remembers it, and joins the ids; the result
equals encoding the whole text at once.
"""

from __future__ import annotations

import ctypes
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Kinds of bytes: blanks and control characters, ASCII letters, marks that end a word, and the
#: last two bytes of accented Latin letters and of white space beyond ASCII (and of some others).
_BLANK, _LETTER, _MARK, _LATIN_LEAD, _LATIN_LAST, _WIDE_MIDDLE, _WIDE_LAST = 1, 2, 4, 8, 16, 32, 64
_KINDS = np.zeros(256, np.uint8)
_KINDS[:33] = _BLANK
_KINDS[[c for c in range(128) if chr(c).isalpha()]] = _LETTER
_KINDS[list(b"!#$%&*,;?()")] = _MARK
_KINDS[0xC3] = _LATIN_LEAD
_KINDS[[c for c in range(0x80, 0xC0) if c not in (0x97, 0xB7)]] = _LATIN_LAST
_KINDS[[0xC2, 0x9A, 0x80, 0x81, 0xA0]] |= _WIDE_MIDDLE
_KINDS[[*range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] |= _WIDE_LAST
#: Bytes searched for cuts in one go.
_STRETCH = 1 << 18
#: A word of plain letters, which no tokenizer cuts further before it merges characters.
PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Pieces that one Python worker takes up before it forgets those not seen since as many others;
#: only speed depends on it.
_REMEMBERED = 350_000
#: Bytes of text encoded in one go.
_CHUNK_BYTES = 16 << 20

_encoders: dict[str, "TextEncoder"] = {}


class TextEncoder:
    """Encodes arrays of texts; one instance per worker keeps the ids of pieces it has seen."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Words of plain letters skip normalizing and splitting, which cost as much as merging.
        spec = json.loads(tokenizer_json)
        bytes_only = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self._plain = Tokenizer.from_str(json.dumps({**spec, "normalizer": None, "pre_tokenizer": bytes_only}))
        ids = {t: self._tokenizer.encode(t, add_special_tokens=False).ids for t in ("A", "a", " a")}
        self._lowers, self._drops_space = ids["A"] == ids["a"], ids[" a"] == ids["a"]
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        vocabulary, ending = self._tokenizer.get_vocab(), spec["model"].get("end_of_word_suffix") or ""
        self.largest_id = max(vocabulary.values())
        self._sizes = np.zeros(self.largest_id + 1, np.int64)  # a token has a character for each byte
        self._sizes[list(vocabulary.values())] = [len(token.removesuffix(ending)) for token in vocabulary]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids (uint32) of all texts one after another, and where each text's ids begin
        (one more entry than texts). A null text has no ids."""
        return join_words(texts, self._ids_of)

    def _ids_of(self, words: list[str]) -> list[bytes]:
        known = self._known
        found = list(map(known.get, words))
        missing = [k for k, ids in enumerate(found) if ids is None]
        self._learn([words[k] for k in missing if not self._recalled(words[k])])
        for k in missing:
            found[k] = known[words[k]]
        if len(known) > _REMEMBERED:
            self._known, self._older = {}, known
        return found

    def _recalled(self, piece: str) -> bool:
        """Whether the piece was of use some time ago; it then counts as recent again."""
        ids = self._older.get(piece)
        if ids is not None:
            self._known[piece] = ids
        return ids is not None

    def _learn(self, words: list[str]) -> None:
        """Remember distinct words that are new."""
        plain = list(filter(PLAIN_WORD.fullmatch, words))
        self._run(list(set(words).difference(plain)))
        if self._lowers or self._drops_space:
            alike = [w.lower() for w in plain] if self._lowers else plain
            alike = [w.lstrip(" ") for w in alike] if self._drops_space else alike
            self._run_plain(list({w for w in alike if w not in self._known and not self._recalled(w)}))
            self._known.update(zip(plain, map(self._known.__getitem__, alike)))
        else:
            self._run_plain(plain)

    def _run_plain(self, words: list[str]) -> None:
        """Words of plain letters, told apart by their bytes: the library is faster without places."""
        for a in range(0, len(words), 50_000):
            part = words[a : a + 50_000]
            ids = np.array(self._plain.encode_batch_fast([part], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
            word_ends = np.cumsum(pc.binary_length(pa.array(part, pa.string())).to_numpy(), dtype=np.int64)
            ends = (4 * np.searchsorted(np.cumsum(self._sizes[ids]), word_ends) + 4).tolist()
            self._known.update(zip(part, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))

    def _run(self, pieces: list[str]) -> None:
        for a in range(0, len(pieces), 50_000):
            part = pieces[a : a + 50_000]
            encoding = self._tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            data = np.array(encoding.ids, "<u4").tobytes()
            ends = np.cumsum(4 * np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(part))).tolist()
            self._known.update(zip(part, map(data.__getitem__, map(slice, [0, *ends], ends))))


def join_words(texts: pa.Array, ids_of: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids (uint32) of all texts one after another, and where each text's ids begin (one more
    entry than texts), from the ids that ``ids_of`` gives for distinct words."""
    words, bounds = cut_words(texts)
    words = words.dictionary_encode()
    found = ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    codes = words.indices.to_numpy()
    lengths = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return gather(np.frombuffer(b"".join(found), "<u4"), (np.cumsum(sizes) - sizes)[codes], lengths), ends[bounds]


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts cut into words, and where each text's words begin (one more entry than texts).

    Cuts lie before a space or line break that follows no white space, between a letter and a
    mark or closing stop, and between a single line break and a letter: no split into letters,
    digits, other characters and white space runs across them or depends on what is beyond.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    first, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    if not size:
        return pa.array([], pa.large_string()), np.zeros(len(offsets), np.int64)
    text = np.frombuffer(data, np.uint8)[first : first + size]
    cuts = np.zeros(size + 1, bool)
    for a in range(0, size, _STRETCH):
        # Three bytes before the stretch and one behind it decide with it; blanks stand for none.
        part = text[max(0, a - 3) : a + _STRETCH + 1]
        part = np.concatenate([np.full(max(0, 3 - a), 32, np.uint8), part, np.full(max(0, a + _STRETCH + 1 - size), 32, np.uint8)])
        kind = _KINDS[part]
        # These speak of part[1:].
        solid = (kind[1:] & _BLANK) == 0
        solid &= ((kind[1:] & _WIDE_LAST) == 0) | ((kind[:-1] & _WIDE_MIDDLE) == 0)
        letter = (kind[1:] & _LETTER) != 0
        letter |= ((kind[1:] & _LATIN_LAST) != 0) & ((kind[:-1] & _LATIN_LEAD) != 0)
        line, mark = part == 10, (kind & _MARK) != 0
        gap = line | (part == 32)
        found = gap[3:-1] & solid[1:-2]
        found |= (mark[3:-1] | (part[3:-1] == 46) & (gap | mark)[4:]) & letter[1:-2]
        found |= ((kind[3:-1] & (_LETTER | _LATIN_LEAD)) != 0) & line[2:-2] & solid[:-3]
        cuts[a : min(a + _STRETCH, size)] = found[: size - a]
    cuts[offsets - first] = True
    places = np.flatnonzero(cuts)  # the end of all is the last
    words = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places + first), data])
    return words, np.searchsorted(places, offsets - first)


def gather(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.empty(0, np.uint32)
    place = np.repeat(starts - ends + lengths, lengths)
    place += np.arange(ends[-1])
    return ids[place]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def ship_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file (a few MB) as a broadcast, so that executors need no copy of it."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def worker_encoder(shipped: Broadcast) -> TextEncoder:
    """This Python worker's encoder for a shipped tokenizer, kept between tasks."""
    key = hashlib.sha1(shipped.value.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = TextEncoder(shipped.value)
    return _encoders[key]


def in_chunks(batch: pa.RecordBatch, column: str, size: int = _CHUNK_BYTES, rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text and at most about ``rows`` rows
    each; a longer text is never cut. Afterwards the worker gives back the memory that they took."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    groups = np.maximum(np.cumsum(sizes) // size * len(sizes), 0) + np.arange(len(sizes)) // rows
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
    return_memory()


def return_memory() -> None:
    """Hand freed memory back to the system: Python workers live on from one task to the next, and
    share an executor's memory with the JVM."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)
