"""Token ids of documents in compressed shards that decode document by document.

Documents are range-partitioned and sorted by id, encoded with a ``tokenizers`` file and cut
into blocks of about a million ids. Each block is compressed with Re-Pair: rounds that replace
its most frequent pairs of symbols by new symbols (nonterminals). A row of the written table is
one block:

=========  =========================================================================
shard      position of the block's partition in id order
block      position of the block in its shard, from 0
base       first nonterminal; smaller symbols are token ids
pairs      nonterminal ``base + i`` stands for the two symbols at ``2i`` and ``2i + 1``
lengths    number of ids that nonterminal ``base + i`` stands for
symbols    the compressed ids, little-endian, ``width`` bytes each
doc_ids    the block's documents
ends       end of each document in ``symbols``; no symbol spans two documents
n_tokens   ids in the block
=========  =========================================================================

Spark's writer commits the rows, so a lost executor leaves no half-written shard behind.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ids in a block, about; a longer document is a block of its own.
BLOCK = 1 << 20
# Texts whose words are looked up together, and texts in a call of the tokenizer: what it returns
# takes some hundred bytes a token.
TEXTS, CALL = 250, 16
ROUNDS, PAIRS, LEAST = 4, 1024, 16
# Bits of the hash that pairs are counted by.
HASH = 16
END = 0
# Distinct words whose ids a worker remembers, about; beyond that it starts anew.
KEPT = 1 << 21

SCHEMA = (
    "shard int, block int, base int, pairs array<int>, lengths array<int>, width int, symbols binary, "
    "doc_ids array<long>, ends array<int>, n_tokens long"
)
ARROW = pa.schema({
    "shard": pa.int32(), "block": pa.int32(), "base": pa.int32(), "pairs": pa.list_(pa.int32()), "lengths": pa.list_(pa.int32()),
    "width": pa.int32(), "symbols": pa.binary(), "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int32()), "n_tokens": pa.int64(),
})

# Texts are cut before a space or line break that a visible character follows: there a token
# always begins. Texts with other white space, or where one white space follows another, are
# encoded whole.
ODD = r"[\t\r\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|[ \n][ \n]|[ \n]$|^$"
# A word in Latin letters. The tokenizer takes a line break, the letters with a space before them,
# and the punctuation after them each for itself.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN = re.compile(f"(\n?)( ?[{LETTERS}]+)([.,;:!?]*)")
# The character that stands for each byte in a byte-level vocabulary.
PRINTED = np.arange(256, dtype="<u4")
PRINTED[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)


def printed(words: list[str]) -> list[str]:
    """Words as a byte-level vocabulary spells them; none may hold a zero byte."""
    data = np.frombuffer("\0".join(words).encode(), np.uint8)
    return PRINTED[data].tobytes().decode("utf-32-le").split(chr(PRINTED[0]))


class WordStore:
    """The ids of many words in a hash table of a few arrays, some 40 bytes a word.

    Words are told apart by two independent 64-bit hashes: sums over their bytes, each byte's
    random value times that of its place.
    """

    def __init__(self):
        self.random = np.random.default_rng(0)
        self.values, self.places = self._draw(256), self._draw(256)
        self.clear()

    def _draw(self, n: int) -> np.ndarray:
        return self.random.integers(0, 1 << 64, (2, n), np.uint64)

    def clear(self) -> None:
        self.size, self.bits = 0, 16
        self.slots = np.full(1 << self.bits, -1, np.int32)
        self.hashes = np.zeros((2, 1 << self.bits - 1), np.uint64)
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def hash(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Both hashes of the words that begin at ``starts`` and together make up ``data``."""
        lengths = np.diff(starts, append=data.size)
        if lengths.max() > self.places.shape[1]:
            self.places = np.hstack([self.places, self._draw(lengths.max())])
        place = np.arange(data.size) - np.repeat(starts, lengths)
        return np.stack([np.add.reduceat(v[data] * p[place], starts) for v, p in zip(self.values, self.places, strict=True)])

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes[0] >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in the store, or -1."""
        found, left, slot = np.full(hashes.shape[1], -1), np.arange(hashes.shape[1]), self._slot(hashes)
        while left.size:
            at = self.slots[slot]
            same = (at >= 0) & (self.hashes[0, at] == hashes[0, left]) & (self.hashes[1, at] == hashes[1, left])
            found[left[same]] = at[same]
            on = (at >= 0) & ~same
            left, slot = left[on], (slot[on] + 1) % self.slots.size
        return found

    def add(self, hashes: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> None:
        """Store distinct words that are not held yet; ``ends`` tells where each one's ids end."""
        first, self.size = self.size, self.size + len(ends)
        if self.size > self.hashes.shape[1]:
            # at least half of the slots stay free
            self.bits = self.size.bit_length() + 1
            self.slots, first = np.full(1 << self.bits, -1, np.int32), 0
            held, self.hashes = self.hashes[:, : self.size - len(ends)], np.zeros((2, 1 << self.bits - 1), np.uint64)
            hashes = np.hstack([held, hashes])
        self.hashes[:, first : self.size] = hashes
        left, slot = np.arange(first, self.size), self._slot(hashes)
        while left.size:
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            on = self.slots[slot] != left
            left, slot = left[on], (slot[on] + 1) % self.slots.size
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])


class Encoder:
    """Encodes texts with a byte-level ``tokenizers`` file, word by word, remembering the ids
    of words it has met."""

    _loaded: dict[str, Encoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.store = WordStore()
        # a control character that no token but its own contains
        vocabulary = self.tokenizer.get_vocab()
        held = Counter(c for token in vocabulary for c in set(token) if "\u0100" <= c <= "\u0108")
        self.mark = next(chr(ord(c) - 256) for c in sorted(held) if held[c] == 1)
        self.mark_id = vocabulary[chr(ord(self.mark) + 256)]
        # no added token lies inside a word in Latin letters
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.latin = all(re.search(f"[^\n {LETTERS}.,;:!?]", x.content) for x in added)

    @classmethod
    def load(cls, path: str) -> Encoder:
        """The worker's encoder for a tokenizer file."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        calls = (texts[i : i + CALL] for i in range(0, len(texts), CALL))
        return [np.array(x.ids, np.uint32) for c in calls for x in self.tokenizer.encode_batch_fast(c, add_special_tokens=False)]

    def _latin_ids(self, words: list[re.Match]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in Latin letters, one after the other, and where each one's end."""
        ids, ends = [], []
        signs = {s: [x.id for x in self.model.tokenize(*printed([s]))] for s in {m[i] for m in words for i in (1, 3)} if s}
        for word, letters in zip(words, printed([m[2] for m in words]), strict=True):
            if word[1]:
                ids += signs[word[1]]
            ids += [x.id for x in self.model.tokenize(letters)]
            if word[3]:
                ids += signs[word[3]]
            ends.append(len(ids))
        return np.array(ids, np.uint32), np.array(ends)

    def _other_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words, many to a call with a mark between them."""
        # after a mark, the tokenizer would not see that a text begins with 's or 'll
        found = [self._ids([w])[0] if self.mark in w or w[0] == "'" else None for w in words]
        rest = [i for i, ids in enumerate(found) if ids is None]
        groups = [rest[i : i + 500] for i in range(0, len(rest), 500)]
        for group, ids in zip(groups, self._ids([self.mark.join(words[i] for i in g) for g in groups]), strict=True):
            ends = np.flatnonzero(ids == self.mark_id)
            for i, low, high in zip(group, [0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)], strict=True):
                found[i] = ids[low:high]
        return np.concatenate(found), np.cumsum([len(x) for x in found])

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Store the ids of new words, each with the white space before it."""
        matches = [LATIN.fullmatch(w) if self.latin else None for w in words]
        latin = np.array([m is not None for m in matches])
        if latin.any():
            self.store.add(hashes[:, latin], *self._latin_ids([m for m in matches if m]))
        if not latin.all():
            self.store.add(hashes[:, ~latin], *self._other_ids([w for w, m in zip(words, matches, strict=True) if not m]))

    def encode(self, texts: list[str] | pa.Array) -> list[np.ndarray]:
        """The token ids of each text, the same as when encoded whole."""
        texts = texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        odd = pc.match_substring_regex(texts, ODD)
        whole, rest = (np.flatnonzero(x.to_numpy(zero_copy_only=False)).tolist() for x in (odd, pc.invert(odd)))
        found = dict(zip(whole, self._ids(texts.filter(odd).to_pylist()), strict=True))
        if rest:
            found.update(zip(rest, self._by_word(texts.take(pa.array(rest))), strict=True))
        return [found[i] for i in range(len(texts))]

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        cut = (data == ord(" ")) | (data == ord("\n"))
        cut[offsets[:-1]] = True
        starts = np.flatnonzero(cut)
        if self.store.size > KEPT:
            self.store.clear()
        hashes = self.store.hash(data, starts)
        words = self.store.find(hashes)
        while (missing := np.flatnonzero(words < 0)).size:
            new = missing[np.unique(hashes[0, missing], return_index=True)[1]]
            ends = np.append(starts, data.size)[new + 1]
            names = [data[a:b].tobytes().decode() for a, b in zip(starts[new].tolist(), ends.tolist(), strict=True)]
            self._learn(hashes[:, new], names)
            words[missing] = self.store.find(hashes[:, missing])
        low, high = self.store.starts[words], self.store.starts[words + 1]
        ends = np.cumsum(high - low)
        ids = self.store.ids[np.arange(ends[-1]) + np.repeat(high - ends, high - low)]
        return np.split(ids, ends[np.searchsorted(starts, offsets[1:-1]) - 1])


def compress(ids: np.ndarray, last: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair in rounds: (symbols, last, pairs).

    ``last`` marks the last id of each document and is returned for the symbols. Each round
    counts all neighbouring pairs and replaces up to ``PAIRS`` of the most frequent ones.
    """
    symbols, rules = ids.astype(np.uint32), []
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        left, right = symbols[:-1], symbols[1:]
        spot = ((left * np.uint32(0x9E3779B1)) ^ (right * np.uint32(0x85EBCA77))) * np.uint32(0xC2B2AE3D) >> np.uint32(32 - HASH)
        spot[last[:-1]] = 0
        count = np.bincount(spot, minlength=1 << HASH)
        count[0] = 0
        top = np.argpartition(count, -PAIRS)[-PAIRS:]
        top = top[count[top] >= LEAST]
        if not top.size:
            break
        rule = np.full(1 << HASH, -1, np.int32)
        rule[top] = np.arange(top.size)
        # places of the chosen pairs; a rare other pair with the same hash is left alone
        at = np.flatnonzero(rule[spot] >= 0)
        which = rule[spot[at]]
        example = np.zeros((top.size, 2), np.uint32)
        example[which, 0], example[which, 1] = left[at], right[at]
        same = (example[which, 0] == left[at]) & (example[which, 1] == right[at])
        at, which = at[same], which[same]
        # of overlapping places, every other one from the first
        start = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        run = np.repeat(start, np.diff(start, append=at.size))
        free = (np.arange(at.size) - run) % 2 == 0
        at, which = at[free], which[free]
        symbols = symbols.copy()
        symbols[at] = which.astype(np.uint32) + np.uint32(base + sum(map(len, rules)))
        rules.append(example)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        last = last.copy()
        last[at] = last[at + 1]
        symbols, last = symbols[keep], last[keep]
    return symbols, last, np.concatenate([np.zeros((0, 2), np.uint32), *rules])


def expansions(base: int, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, starts, lengths): what each symbol stands for, as slices of one array."""
    whole = [None] * len(pairs)
    for i, (a, b) in enumerate(pairs):
        whole[i] = [*(whole[a - base] if a >= base else (a,)), *(whole[b - base] if b >= base else (b,))]
    lengths = np.concatenate([np.ones(base, np.int64), np.array([len(w) for w in whole], np.int64)])
    ids = np.concatenate([np.arange(base), *map(np.array, whole)]).astype(np.uint32)
    return ids, np.cumsum(lengths) - lengths, lengths


def write_token_shards(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to the new folder ``path``.

    Each document's ids are followed by ``END``; NULL and empty texts are that id alone.
    Documents go in ascending ``doc_id`` order, without an id first; rows that share an id
    are kept, in the order of their texts.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.load(tokenizer)
        base = encoder.tokenizer.get_vocab_size()
        end, shard, block = np.array([END], np.uint32), TaskContext.get().partitionId(), 0
        held, names, size = [], [], 0

        def packed() -> pa.RecordBatch:
            last = np.zeros(size, bool)
            last[np.cumsum([len(x) for x in held]) - 1] = True
            symbols, last, pairs = compress(np.concatenate(held), last, base)
            width = 2 if base + len(pairs) <= 1 << 16 else 4
            row = {
                "shard": shard, "block": block, "base": base, "pairs": pairs.ravel().astype(np.int32),
                "lengths": expansions(base, pairs)[2][base:].astype(np.int32), "width": width,
                "symbols": symbols.astype(f"<u{width}").tobytes(), "doc_ids": names,
                "ends": (np.flatnonzero(last) + 1).astype(np.int32), "n_tokens": size,
            }
            return pa.RecordBatch.from_pydict({k: [v] for k, v in row.items()}, ARROW)

        for batch in batches:
            # Arrow keeps what earlier batches and jobs took, unless asked
            pa.default_memory_pool().release_unused()
            for at in range(0, batch.num_rows, TEXTS):
                keys, texts = batch.slice(at, TEXTS).columns
                for key, ids in zip(keys.to_pylist(), encoder.encode(texts.fill_null("")), strict=True):
                    held.append(np.concatenate([ids, end]))
                    names.append(key)
                    size += len(ids) + 1
                    if size >= BLOCK:
                        yield packed()
                        held, names, size, block = [], [], 0, block + 1
        if held:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, SCHEMA).write.parquet(path)


def expand(symbols: np.ndarray, base: int, pairs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The token ids of a stretch of symbols; only the nonterminals it holds are expanded.

    ``pairs`` has a row and ``lengths`` the number of ids per nonterminal."""
    sizes = np.concatenate([np.ones(base, np.int64), lengths])
    size = sizes[symbols]
    ids, at = np.empty(size.sum(), np.uint32), np.cumsum(size) - size
    while symbols.size:
        inner = symbols >= base
        ids[at[~inner]] = symbols[~inner]
        both, at = pairs[symbols[inner].astype(np.int64) - base], at[inner]
        symbols, at = both.T.ravel(), np.concatenate([at, at + sizes[both[:, 0]]])
    return ids


def read_token_ids(spark: SparkSession, path: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """The token ids of the documents ``doc_ids`` of a written folder, by default of all.

    Columns: ``shard``, ``block``, ``doc_id``, ``at`` (ids before the document in its block),
    ``n_tokens`` (with the end id) and ``ids``, little-endian unsigned 32-bit integers. Blocks
    without a chosen document are passed over, and in the others only the chosen are decoded.
    """
    return _decoded(spark, path, "ids", "binary", bytes, doc_ids)


def _decoded(
    spark: SparkSession, path: str, name: str, kind: str, make: Callable[[memoryview], object], doc_ids: Collection[int] | None = None
) -> DataFrame:
    """What ``read_token_ids`` describes, with the column ``name`` of type ``kind`` in place of
    ``ids``: what ``make`` returns for the ids, which then stay in the task that decodes them."""
    chosen = None if doc_ids is None else set(doc_ids)

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                symbols, names = np.frombuffer(row.symbols, f"<u{row.width}"), pd.array(row.doc_ids, "Int64")
                pairs, lengths = np.asarray(row.pairs, np.int64).reshape(-1, 2), np.asarray(row.lengths, np.int64)
                high = np.asarray(row.ends, np.int64)
                low = np.concatenate([[0], high[:-1]])
                size = np.add.reduceat(np.concatenate([np.ones(row.base, np.int64), lengths])[symbols], low)
                at = np.cumsum(size) - size
                if chosen is not None:
                    pick = np.array([x in chosen for x in names.to_numpy(object, na_value=None)])
                    names, size, at = names[pick], size[pick], at[pick]
                    symbols = np.concatenate([symbols[:0], *(symbols[a:b] for a, b in zip(low[pick], high[pick], strict=True))])
                raw, ends = memoryview(expand(symbols, row.base, pairs, lengths).astype("<u4").tobytes()), np.cumsum(size) * 4
                yield pd.DataFrame({
                    "shard": row.shard, "block": row.block, "doc_id": names, "at": at, "n_tokens": size,
                    name: [make(raw[b - 4 * n : b]) for b, n in zip(ends.tolist(), size.tolist(), strict=True)],
                })

    stored = spark.read.schema(SCHEMA).parquet(path)
    if chosen is not None:
        stored = stored.filter(F.arrays_overlap("doc_ids", F.lit(sorted(chosen)).cast("array<long>")))
    return stored.mapInPandas(documents, f"shard int, block int, doc_id long, at long, n_tokens long, {name} {kind}")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a written folder: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` (with the end id) and ``ids_crc32`` over its ids as little-endian
    unsigned 32-bit integers."""
    stored = spark.read.schema(SCHEMA).parquet(path)
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("ahead"))
    inner = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    places = stored.select("shard", "block", F.coalesce(inner, F.lit(0)).alias("inner")).join(shards, "shard")
    found = _decoded(spark, path, "ids_crc32", "long", zlib.crc32).join(places, ["shard", "block"])
    return found.select("doc_id", (F.col("ahead") + F.col("inner") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
