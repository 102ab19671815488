"""Byte-level BPE by dynamic programming over prefixes, and decoding.

Each prefix of a piece of text has one valid last token: the one that byte-pair merging would
end it with. A table of these tokens is the encoding of the piece and of all its prefixes at
once. More bytes only add entries, so an append is exact; an edit leaves the entries before it
as they are. Reading the table from its end gives the ids.
"""

from __future__ import annotations

import base64
import itertools
import uuid
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.encoder import PLAIN_WORD, gather, in_chunks, join_words

#: How texts are split for the vocabularies of GPT-2 and its kin.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of pieces (each counts as so many more), pairs of tokens and steps from byte to byte
#: that one worker remembers, and characters of the longest word that is remembered whole; only
#: speed depends on it.
_REMEMBERED, _OVERHEAD, _PAIRS, _STEPS, _WORD = 80_000_000, 200, 1_000_000, 250_000, 64
#: Bytes of text encoded in one go, and characters from which a text's pieces come in stretches.
_LONG = 2 << 20
#: How far behind its own end a match of a split pattern may look (``'re`` needs three characters).
_LOOKAHEAD = 3
_NONE = 1 << 62
#: Ids decoded in one go.
_STRETCH = 1 << 17


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a rank file: lines of a base64 token and its id."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def stand_ins(pattern: str) -> dict[int, str]:
    """Characters that ``regex`` and ``tiktoken`` put into different classes, as they know
    different versions of Unicode, and for each one of the class that ``tiktoken`` sees."""
    characters = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    found = {}
    for name, example in ((r"\p{L}", "a"), (r"\p{N}", "0")):
        if name in pattern:
            theirs = set(bytes(tiktoken.Encoding(name, pat_str=name, mergeable_ranks=single, special_tokens={}).encode_ordinary(characters)).decode())
            ours = set(regex.findall(name, characters))
            found |= {ord(c): "\uffff" for c in ours - theirs if ord(c) not in found}
            found |= {ord(c): example for c in theirs - ours}
    return found


class PrefixEncoder:
    """Encodes pieces and whole texts with the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, unlike: dict[int, str]) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self._beginnings = {token[:n] for token in ranks for n in range(len(token) + 1)}
        self._steps: dict[bytes, tuple[bytes, list[tuple[int, int]]]] = {}
        self._split = regex.compile(pattern)
        self._by_words = pattern == SPLIT_PATTERN
        self._unlike = unlike
        self._odd = np.zeros(0x110000, bool)
        self._odd[list(unlike)] = True
        self._valid: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._room = _REMEMBERED

    def extend(self, last: list[int], data: bytes) -> list[int]:
        """Complete the table ``last`` of a prefix of ``data``; ``[-1]`` is that of no bytes."""
        step, valid = self._steps.get, self._valid.get
        begun = self._begun(data[max(0, len(last) - 1 - self._longest) : len(last) - 1])
        for end in range(len(last), len(data) + 1):
            seen = begun + data[end - 1 : end]
            begun, tokens = step(seen) or self._step(seen)
            for size, token in tokens:
                before = last[end - size]
                follows = valid((before, token))
                if follows or (follows is None and self._follows(before, token)):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a byte")
        return last

    def _begun(self, data: bytes) -> bytes:
        """The longest end of ``data`` that a token begins with."""
        return next(data[i:] for i in range(len(data) + 1) if data[i:] in self._beginnings)

    def _step(self, seen: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """What may go on after ``seen``, and the tokens that end there with their sizes, longest first."""
        if len(self._steps) >= _STEPS:
            self._steps.clear()
        ends = ((len(seen) - i, self._ranks.get(seen[i:])) for i in range(len(seen)))
        found = self._steps[seen] = self._begun(seen), [(size, token) for size, token in ends if token is not None]
        return found

    def ids(self, last: list[int]) -> list[int]:
        """The ids of the whole piece that a table describes."""
        found, at = [], len(last) - 1
        while at:
            found.append(last[at])
            at -= len(self._tokens[last[at]])
        return found[::-1]

    def _follows(self, before: int, token: int) -> bool:
        """Whether merging keeps ``token`` whole after the token ``before`` (-1: at the start)."""
        if len(self._valid) >= _PAIRS:
            self._valid.clear()
        found = self._valid[before, token] = self._stays(self._tokens[before] if before >= 0 else b"", self._tokens[token])
        return found

    def _stays(self, before: bytes, token: bytes) -> bool:
        """Whether byte-pair merging of both together ends with the two as they are."""
        data, edge = before + token, len(before)
        cuts = list(range(len(data) + 1))
        ranks = [self._rank(data[i : i + 2]) for i in cuts[:-2]]
        while ranks and (rank := min(ranks)) < _NONE:
            at = ranks.index(rank)
            if cuts[at + 1] == edge:
                return False
            del cuts[at + 1], ranks[at]
            for i in (at - 1, at):
                if 0 <= i < len(ranks):
                    ranks[i] = self._rank(data[cuts[i] : cuts[i + 2]])
        return len(cuts) == (3 if edge else 2)

    def _rank(self, data: bytes) -> int:
        return self._ranks.get(data, _NONE)

    def pieces(self, text: str, start: int = 0) -> Iterator[str]:
        """The matches of the split pattern from ``start`` on, where one begins."""
        if not text.isascii() and self._odd[np.frombuffer(text.encode("utf-32-le"), "<u4")].any():
            alike = text.translate(self._unlike)
            return (text[m.start() : m.end()] for m in self._split.finditer(alike, start))
        if len(text) - start > _LONG:
            return (m.group() for m in self._split.finditer(text, start))
        return iter(self._split.findall(text, start))

    def piece_ids(self, piece: str, last: list[int]) -> list[int]:
        """The ids of one piece with its table; a piece that is a token is never split."""
        rank = self._ranks.get(piece.encode())
        return [rank] if rank is not None else self.ids(last)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids (uint32) of all texts one after another, and where each text's ids begin
        (one more entry than texts). A null text has no ids."""
        if self._by_words:
            return join_words(texts, self._words)
        found = self._split_up([text or "" for text in texts.to_pylist()])
        return np.frombuffer(b"".join(found), "<u4"), np.cumsum([0, *map(len, found)]) // 4

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; one of plain letters is a single piece."""
        self._learn({w for w in words if w not in self._known and (w in self._older or PLAIN_WORD.fullmatch(w))})
        found = list(map(self._known.get, words))
        new = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(new, self._split_up([words[k] for k in new])):
            found[k] = ids
            if len(words[k]) <= _WORD and words[k] not in self._known:
                self._remember(words[k], ids)
        return found

    def _split_up(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts as little-endian 32-bit integers."""
        found: list[bytes] = []
        for text in texts:
            if len(text) > _LONG:
                found.append(b"".join(self._joined([some])[0] for some in itertools.batched(self.pieces(text), _LONG >> 3)))
        long = iter(found)
        short = iter(self._joined([list(self.pieces(text)) for text in texts if len(text) <= _LONG]))
        return [next(long if len(text) > _LONG else short) for text in texts]

    def _joined(self, texts: list[Sequence[str]]) -> list[bytes]:
        known = self._known
        self._learn(set().union(*texts).difference(known))
        found = [b"".join(map(known.__getitem__, pieces)) for pieces in texts]
        if self._room < 0:  # pieces that have been of use since stay
            self._known, self._older, self._room = {}, known, _REMEMBERED
        return found

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in order, so that each goes on from the prefix it shares with the last."""
        for piece in pieces.intersection(self._older):
            self._remember(piece, self._older[piece])
        before, table = b"", [-1]
        for piece in sorted(pieces.difference(self._older)):
            data = piece.encode()
            table = self.extend(table[: _shared(before, data) + 1], data)
            self._remember(piece, array("i", self.piece_ids(piece, table)).tobytes())
            before = data

    def _remember(self, piece: str, ids: bytes) -> None:
        self._known[piece] = ids
        self._room -= len(piece) + _OVERHEAD


def _shared(a: bytes, b: bytes) -> int:
    """The length of the common prefix."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


class LiveText:
    """A text under edit with its exact ids: a change encodes only the pieces it touches, and of
    a piece that begins like the one before, only the bytes from the first change on."""

    def __init__(self, encoder: PrefixEncoder, text: str = "") -> None:
        self._encoder, self.text = encoder, ""
        self._pieces: list[str] = []
        self._tables: list[list[int]] = []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in the place of the characters from ``start`` to ``end``."""
        cuts = [0, *itertools.accumulate(map(len, self._pieces))]
        first = max(0, int(np.searchsorted(cuts, start - _LOOKAHEAD, "right")) - 1)
        first = min(first, max(0, len(self._pieces) - 1))
        moved = len(text) - (end - start)
        # Matches depend only on what follows them, so from a common cut behind the edit all is as before.
        later = {cut + moved: i for i, cut in enumerate(cuts) if cut >= end}
        self.text = self.text[:start] + text + self.text[end:]
        at, pieces = cuts[first], []
        rest = len(self._pieces)
        for piece in self._encoder.pieces(self.text, at):
            if at >= start + len(text) and at in later:
                rest = later[at]
                break
            pieces.append(piece)
            at += len(piece)
        old = [(self._pieces[first].encode(), self._tables[first])] if first < len(self._pieces) else []
        tables = []
        for piece in pieces:
            data, table = piece.encode(), [-1]
            if old:
                before, known = old.pop()
                table = known[: _shared(before, data) + 1]
            tables.append(self._encoder.extend(table, data))
        self._pieces[first:rest] = pieces
        self._tables[first:rest] = tables

    @property
    def ids(self) -> list[int]:
        return [i for piece, table in zip(self._pieces, self._tables) for i in self._encoder.piece_ids(piece, table)]


#: The encoder of the run that this Python worker serves.
_encoders: dict[str, PrefixEncoder] = {}


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every whole text; each match of ``pattern`` is
    encoded separately. Null and empty texts have no ids; strings of special tokens are ordinary
    text; repeated rows and rows without an id are encoded each; other columns are left out."""
    shipped = docs.sparkSession.sparkContext.broadcast((read_ranks(ranks_path), stand_ins(pattern)))
    run = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _encoders:
            _encoders.clear()
            ranks, unlike = shipped.value
            _encoders[run] = PrefixEncoder(ranks, pattern, unlike)
        encoder = _encoders[run]
        for batch in batches:
            for chunk in in_chunks(batch, "text", _LONG):
                flat, bounds = encoder.encode(chunk["text"])
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.view(np.int32)))
                yield pa.RecordBatch.from_arrays([chunk["doc_id"], ids], names=["doc_id", "ids"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # A file's row groups are never split, so texts are dealt out: encoding costs far more than that.
    return texts.hint("rebalance").mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``data``, the bytes that the ids stand for."""
    by_id = {rank: token for token, rank in read_ranks(ranks_path).items()}
    shipped = encoded.sparkSession.sparkContext.broadcast([by_id.get(i, b"") for i in range(max(by_id) + 1)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.frombuffer(b"".join(shipped.value), np.uint8)
        sizes = np.array([len(token) for token in shipped.value])
        starts = np.cumsum(sizes) - sizes

        def text(ids: np.ndarray) -> bytes:
            stretches = (ids[a : a + _STRETCH] for a in range(0, len(ids), _STRETCH))
            return b"".join(gather(tokens, starts[some], sizes[some]).tobytes() for some in stretches)

        for batch in batches:
            flat, ends = batch["ids"].flatten().to_numpy(), np.cumsum([0, *pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_pylist()])
            data = [text(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(data, pa.binary())], names=["doc_id", "ids", "data"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, data binary")
