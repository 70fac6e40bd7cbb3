"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

A batch's texts are cut into words, and every distinct word is encoded once.
Words of equal length advance together: at each position the hashes of all
substrings that end there probe the sorted keys of the pieces, and the best
predecessor of every word is one vectorised maximum, kept as a backpointer.

In a unigram model the best path has the highest sum of piece scores.  In a
byte-pair model the result of merging is the only path whose neighbouring
pieces stay apart when merged by themselves, so there a step also has to pass
that test; the search then returns exactly what merging would.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandtree.session import ship_package

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
ROOT = np.uint64(0x9E3779B97F4A7C15)
SLOT = np.uint64(44)
#: Distinct words whose pieces a worker remembers.
REMEMBERED = 250_000
#: Slots for pairs of pieces whose test a worker remembers; a prime number spreads them.
REMEMBERED_PAIRS = 1_048_573
UNIGRAM = 1
#: A character outside the vocabulary scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol-buffer message."""
    at = 0
    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value
    while at < len(data):
        tag = varint()
        kind = tag & 7
        size = {1: 8, 5: 4}.get(kind)
        if kind == 0:
            yield tag >> 3, varint()
        else:
            size = varint() if kind == 2 else size
            yield tag >> 3, data[at:at + size]
            at += size


class Codec:
    """Pieces of one model file, with the sorted keys that the search probes."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        parts = dict(_fields(model.serialized_model_proto()))
        trainer, rules = (dict(_fields(parts.get(i, b""))) for i in (2, 3))
        # Rules: 2 a table of replaced characters, 3 a space before the text, 4 repeated spaces dropped, 5 spaces as "▁".
        if rules.get(2) or [rules.get(i, 1) for i in (3, 4, 5)] != [1, 0, 1]:
            raise ValueError(f"{path} changes texts before it encodes them")
        self.unigram = trainer.get(3, UNIGRAM) == UNIGRAM
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.plain = {name: i for i, name in enumerate(names)
                      if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.scores = np.array([model.get_score(i) for i in range(size)])
        self.unknown = model.unk_id()
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.text = [b"" if model.is_control(i) else bytes([int(names[i][3:5], 16)]) if model.is_byte(i)
                     else names[i].replace(SPACE, " ").encode() for i in range(size)]
        self.text[self.unknown] = " ⁇ ".encode()
        self.names = names
        self.longest = max(map(len, self.plain))
        # Words can be encoded by themselves if no piece reaches from one into the next.
        within = all(WORD.fullmatch(name) for name in self.plain)
        self.cut = WORD if within else re.compile(".+", re.DOTALL)
        keys = np.zeros(len(self.plain), np.uint64)
        for i, name in enumerate(self.plain):
            for char in name:
                keys[i] = (int(keys[i]) * int(ROOT) + ord(char) + 1) % 2**64
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.fromiter(self.plain.values(), np.int64, len(self.plain))[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces have the same key")
        self.taken = np.zeros(2**20, bool)  # by the keys' highest bits; spares most searches
        self.taken[self.keys >> SLOT] = True
        self.words: dict[str, bytes] = {}
        if not self.unigram:
            self._prepare_merges()

    def _prepare_merges(self) -> None:
        """For each piece: its key, when merging forms it, and from which two pieces."""
        size = len(self.names)
        self.key, self.shift = np.zeros(size, np.uint64), np.ones(size, np.uint64)
        self.key[self.ids] = self.keys
        self.turn, self.halves = np.full(size, -1, np.int64), np.tile(np.arange(size), (2, 1))
        self.pairs = np.full(REMEMBERED_PAIRS, -1, np.int64)
        order = {i: turn for turn, i in enumerate(np.argsort(-self.scores, kind="stable").tolist())}
        self.formed = np.zeros(size, bool)
        for name, i in self.plain.items():
            self.shift[i] = pow(int(ROOT), len(name), 2**64)
            parts, halves = list(name), None
            while len(parts) > 1:
                merges = [(order[self.plain[a + b]], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.plain]
                if not merges:
                    break
                _, at = min(merges)
                halves = parts[at:at + 2]
                parts[at:at + 2] = ["".join(halves)]
            self.formed[i] = len(parts) == 1
            if halves and self.formed[i]:
                self.turn[i] = order[i]
                self.halves[:, i] = [self.plain[half] for half in halves]

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece of each key, and whether there is one."""
        ids, hit = np.zeros(len(keys), np.int64), self.taken[keys >> SLOT]
        likely = np.nonzero(hit)[0]
        found = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
        ids[likely], hit[likely] = self.ids[found], self.keys[found] == keys[likely]
        return ids, hit

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces gives these two again; the answers for recent pairs are remembered."""
        pair = left * len(self.names) + right
        slot = pair % REMEMBERED_PAIRS
        known = self.pairs[slot]
        new = np.nonzero(known >> 1 != pair)[0]
        # Pair and answer are one number, so that pairs which share a slot cannot mix.
        known[new] = pair[new] * 2 + self._merge_apart(left[new], right[new])
        self.pairs[slot[new]] = known[new]
        return known & 1 == 1

    def _merge_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces gives these two again.

        Undoes the merges of both, last one first, and looks whether the pieces
        that then touch would have merged with each other before that.
        """
        good = self.formed[left] & self.formed[right]
        open_ = np.nonzero(good)[0]
        one, two = left[open_], right[open_]
        limit = np.full(len(open_), np.iinfo(np.int64).max)
        while len(open_):
            across, exists = self._probe(self.key[one] * self.shift[two] + self.key[two])
            merged = exists & (self.turn[across] < limit)
            good[open_[merged]] = False
            # Of equal merges the left one comes first, so the right one is undone first.
            from_left = self.turn[one] > self.turn[two]
            going = ~merged & ((self.turn[one] >= 0) | (self.turn[two] >= 0))
            limit = np.where(from_left, self.turn[one], self.turn[two] + 1)[going]
            one, two = (np.where(from_left, self.halves[1][one], one)[going], np.where(from_left, two, self.halves[0][two])[going])
            open_ = open_[going]
        return good

    def _search(self, words: list[str]) -> list[bytes]:
        """Best pieces of words of one length."""
        n, length = len(words), len(words[0])
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, length).astype(np.uint64)
        best = np.zeros((n, length + 1))
        back, piece = np.zeros((n, length + 1), np.int64), np.full((n, length + 1), -1, np.int64)
        hashes = np.zeros((n, min(self.longest, length)), np.uint64)  # of the substrings of each length ending here
        floor, every = self.scores.min() - UNKNOWN_PENALTY, np.arange(n)
        for end in range(1, length + 1):
            longest = min(end, hashes.shape[1])
            hashes[:, 1:longest] = hashes[:, :longest - 1]
            hashes[:, 0] = 0
            # A longer substring's hash is the shorter one's before it, one character on.
            hashes[:, :longest] = hashes[:, :longest] * ROOT + chars[:, end - 1:end] + np.uint64(1)
            row, at = np.nonzero(self.taken[hashes[:, :longest] >> SLOT])
            ids, hit = self._probe(hashes[row, at])
            row, at, ids = row[hit], at[hit], ids[hit]
            step = np.full((n, longest), -np.inf)
            step[:, 0] = best[:, end - 1] + floor
            step[row[at == 0], 0] = -np.inf
            found = np.full((n, longest), -1, np.int64)
            if not self.unigram:
                left = piece[row, end - 1 - at]
                # Nothing merges with the word's start or an unknown character.
                good = np.where(left < 0, self.formed[ids], self._stay_apart(left, ids))
                row, at, ids = row[good], at[good], ids[good]
            step[row, at] = best[row, end - 1 - at] + self.scores[ids]
            found[row, at] = ids
            taken = step.argmax(axis=1)
            best[:, end], back[:, end], piece[:, end] = step[every, taken], end - 1 - taken, found[every, taken]
        return self._followed(words, back, piece)

    def _followed(self, words: list[str], back: np.ndarray, piece: np.ndarray) -> list[bytes]:
        """The pieces along the backpointers, from each word's end to its start, as bytes of 32-bit ids."""
        every, end, path = np.arange(len(words)), np.full(len(words), len(words[0])), []
        while end.any():
            path.append(np.where(end > 0, piece[every, end], -2))
            end = back[every, end]
        ids = np.stack(path[::-1], axis=1).astype(np.int32)
        data = ids[ids != -2].tobytes()
        ends = 4 * np.cumsum((ids != -2).sum(axis=1))
        out = [data[start:stop] for start, stop in zip([0, *ends.tolist()], ends.tolist())]
        for i in np.nonzero((ids == -1).any(axis=1))[0].tolist():
            parts, stop = [], len(words[i])
            while stop:
                start = int(back[i, stop])
                parts.append([piece[i, stop]] if piece[i, stop] >= 0 else self._spelled(words[i][start:stop]))
                stop = start
            out[i] = np.array([x for part in reversed(parts) for x in part], np.int32).tobytes()
        return out

    def _spelled(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        cut = [self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new: dict[int, list[str]] = {}
        for word in {word for words in cut for word in words} - self.words.keys():
            new.setdefault(len(word), []).append(word)
        for words in new.values():
            rows = max(1, 2**20 // len(words[0]) // 16)
            for start in range(0, len(words), rows):
                part = words[start:start + rows]
                self.words.update(zip(part, self._search(part)))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space put before its first word."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(name: str) -> Codec:
    return Codec(SparkFiles.get(name))


def _ship(df: DataFrame, model: str) -> str:
    ship_package(df.sparkSession)
    df.sparkSession.sparkContext.addFile(model)
    return os.path.basename(model)


def _mapped(df: DataFrame, column: str, name: str, kind: T.DataType, change) -> DataFrame:
    """``df`` with a column ``name``, in place of any it has, that ``change`` makes from a batch of ``column``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part.column(0), change(part.column(1))], ["row", name])
    rows = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns if c != name]).alias("row"), df[column].alias("value"))
    schema = rows.select("row").schema.add(name, kind)
    return rows.mapInArrow(run, schema).select("row.*", name)


def encode_texts(docs: DataFrame, model: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the piece ids of each text, as the model's own library gives them.

    An empty text has no ids; a null text gives null.  A column named ``into`` is replaced.
    """
    name = _ship(docs, model)
    def change(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        ids = _codec(name).encode([value or "" for value in values])
        sizes = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        missing = pa.array([*(value is None for value in values), False])
        offsets = pa.array(sizes, mask=missing.to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
    return _mapped(docs, text, into, T.ArrayType(T.IntegerType()), change)


def decode_tokens(docs: DataFrame, model: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of each array of piece ids; null gives null.

    A column named ``into`` is replaced.
    """
    name = _ship(docs, model)
    def change(tokens: pa.Array) -> pa.Array:
        codec = _codec(name)
        return pa.array([None if row is None else codec.decode(np.asarray(row.values)) for row in
                         (value if value.is_valid else None for value in tokens)], pa.string())
    return _mapped(docs, ids, into, T.StringType(), change)
