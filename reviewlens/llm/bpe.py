"""Byte-level BPE: texts to token ids and back, by a table of merge ranks.

A piece of text begins as single bytes in a linked list.  Every neighbouring pair that the table
knows waits in the bucket of its rank, and a hierarchical bitmap tells the lowest rank that has a
bucket.  Merging a pair changes its neighbours' ranks; what waits under an old rank is stale and is
skipped when its turn comes.  Each merge costs the same however long the piece is.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import text_slices

#: What splits a text into pieces: contractions, words, numbers and symbols with a space before
#: them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BITS = [1 << i for i in range(1024)]  # enough for 262,144 ranks
#: Encodings that a worker remembers; the words of a language repeat.
REMEMBERED, SHORT = 500_000, 64
#: Bytes of text whose new words are merged together.
TOGETHER = 1 << 22


class ByteBpe:
    """Encodes texts and decodes ids with ``ranks`` (bytes to rank, which is also the id)."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.pieces = regex.compile(split).findall
        self.names = {i: str(i) for i in ranks.values()}
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])
        splits = {(ranks[t[:i]] << 32 | ranks[t[i:]]): r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(splits)), np.array([splits[k] for k in sorted(splits)])

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece.  The queue is written out here, as a call for each step would cost more than the step."""
        rank_of = self.ranks.get
        whole = rank_of(piece)
        if whole is not None:
            return [whole]
        n = len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n + 1))
        waiting = [rank_of(piece[i : i + 2], -1) for i in range(n - 1)]
        waiting += -1, -1
        buckets: dict[int, list[int]] = {}
        leaves: dict[int, int] = {}
        top = 0  # which leaves have bits; a leaf has a bit for each rank with a bucket
        fresh = range(n - 1)
        while True:
            for left in fresh:
                rank = waiting[left]
                if rank < 0:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], left)
                else:
                    buckets[rank] = [left]
                    leaf = rank >> 8
                    if leaf in leaves:
                        leaves[leaf] |= BITS[rank & 255]
                    else:
                        leaves[leaf] = BITS[rank & 255]
                        top |= BITS[leaf]
            i = -1
            while top:
                leaf = (top & -top).bit_length() - 1
                bits = leaves[leaf]
                rank = leaf << 8 | (bits & -bits).bit_length() - 1
                bucket = buckets[rank]
                i = heappop(bucket) if len(bucket) > 1 else bucket[0]
                if len(bucket) == 1 and bucket[0] == i:
                    del buckets[rank]
                    if bits & (bits - 1):
                        leaves[leaf] = bits & (bits - 1)
                    else:
                        del leaves[leaf]
                        top &= top - 1
                if waiting[i] == rank:
                    break
                i = -1  # stale: the pair has changed since
            if i < 0:
                break
            gone = after[i]
            waiting[gone] = -1
            after[i] = right = after[gone]
            before[right] = i
            waiting[i] = rank_of(piece[i : after[right]], -1) if right < n else -1
            left = before[i]
            if left >= 0:
                waiting[left] = rank_of(piece[left:right], -1)
                fresh = (left, i)
            else:
                fresh = (i,)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def merge_all(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of many short pieces at once: one linked list and one queue for all of them.

        A bucket holds an array of positions.  Each turn merges the first of them in every piece;
        the others wait, as the merge may have brought a lower rank to their piece.
        """
        pairs, merged = self.pairs
        data = [p.encode() for p in pieces]
        lengths = np.array([len(p) + 1 for p in data])
        tokens = self.bytes[np.frombuffer(b"\0".join(data) + b"\0", np.uint8)]
        ends = np.cumsum(lengths) - 1
        tokens[ends] = -1  # what stands between two pieces pairs with nothing
        piece = np.repeat(np.arange(len(data)), lengths)
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)

        def ranks_at(i: np.ndarray) -> np.ndarray:
            left, right = tokens[i], tokens[after[i]]
            keys = left << 32 | right
            at = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
            return np.where((pairs[at] == keys) & (left >= 0) & (right >= 0), merged[at], -1)

        waiting = np.full(len(tokens), -1)
        buckets: dict[int, list[np.ndarray]] = {}
        leaves: dict[int, int] = {}
        top = 0
        fresh = np.arange(len(tokens) - 1)
        while True:
            if len(fresh):
                waiting[fresh] = ranks = ranks_at(fresh)
                fresh, ranks = fresh[ranks >= 0], ranks[ranks >= 0]
                order = np.argsort(ranks, kind="stable")
                fresh, ranks = fresh[order], ranks[order]
                edges = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
                cuts = [0, *edges.tolist(), len(ranks)]
                for rank, a, b in zip(ranks[cuts[:-1]].tolist() if len(ranks) else (), cuts, cuts[1:]):
                    if rank in buckets:
                        buckets[rank].append(fresh[a:b])
                    else:
                        buckets[rank] = [fresh[a:b]]
                        leaves[rank >> 8] = leaves.get(rank >> 8, 0) | BITS[rank & 255]
                        top |= BITS[rank >> 8]
            if not top:
                break
            leaf = (top & -top).bit_length() - 1
            rank = leaf << 8 | (leaves[leaf] & -leaves[leaf]).bit_length() - 1
            held = buckets[rank]
            i = held[0] if len(held) == 1 else np.unique(np.concatenate(held))
            i = i[waiting[i] == rank]  # the others are stale
            first = np.ones(len(i), bool)
            first[1:] = piece[i[1:]] != piece[i[:-1]]
            if first.all():
                del buckets[rank]
                leaves[leaf] &= leaves[leaf] - 1
                if not leaves[leaf]:
                    top &= top - 1
            else:
                buckets[rank] = [i[~first]]
                i = i[first]
            gone = after[i]
            waiting[gone], tokens[gone] = -1, -2
            after[i] = after[gone]
            before[after[i]] = i
            tokens[i] = rank
            left = before[i]
            fresh = np.concatenate([i, left[left >= 0]])
        kept = tokens >= 0
        packed = tokens[kept].astype(np.int32).tobytes()
        stops = (4 * np.cumsum(np.bincount(piece[kept], minlength=len(data)))).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]

    def _packed(self, pieces: list[str]) -> bytes:
        known = self.known
        return b"".join([known[p] if p in known else np.array(self.merge(p.encode()), np.int32).tobytes() for p in pieces])

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        return self.encode_all([text])[0].tolist()

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.

        No piece goes on over a space or line break between two other characters that aren't white
        space.  Where all white space is such, each word is looked up with what stands before it,
        and the new words of all texts are merged together.  Other texts are split as a whole.
        """
        even = [bool(t) and " ".join(t.split()) == t.replace("\n", " ") for t in texts]
        split = [(" " + t).replace("\n", " \n").split(" ")[1:] if e else () for t, e in zip(texts, even)]
        words = self.words
        if len(words) + len(self.known) > REMEMBERED:
            words.clear()
            self.known.clear()
        new = {w: self.pieces(w if w[0] == "\n" else " " + w) for w in set().union(*[x[1:] for x in split]).difference(words)}
        short = [p for p in set(chain.from_iterable(new.values())).difference(self.known) if len(p) <= SHORT]
        if short:
            self.known.update(zip(short, self.merge_all(short)))
        words.update((word, self._packed(pieces)) for word, pieces in new.items())
        packed = [
            self._packed(self.pieces(parts[0])) + b"".join(map(words.__getitem__, parts[1:])) if parts else self._packed(self.pieces(text))
            for text, parts in zip(texts, split)
        ]
        return [np.frombuffer(x, np.int32) for x in packed]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file on the machine that starts the job: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


_coders: dict[tuple[int, bytes], ByteBpe] = {}


def _coder(ranks: dict[bytes, int]) -> ByteBpe:
    """One encoder for each worker process and table, so what it remembers lasts over tasks."""
    key = len(ranks), max(ranks, key=ranks.__getitem__)
    if key not in _coders:
        _coders[key] = ByteBpe(ranks)
    return _coders[key]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs (doc_id, text, ...)``; a null text is empty and has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for part in text_slices(batches, "text", TOGETHER):
            ids = coder.encode_all([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, decoded`` (bytes) for every row of ``encoded (doc_id, ids)``; null ids are none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            texts = [coder.decode(x or ()) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, decoded binary")


def round_trips(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: each text encoded and decoded in one pass.

    The digests are of the decimal ids joined by commas, and of the decoded bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for part in text_slices(batches, "text", TOGETHER):
            found = []
            for ids in map(np.ndarray.tolist, coder.encode_all([t or "" for t in part.column("text").to_pylist()])):
                listed = ",".join(map(coder.names.__getitem__, ids)).encode()
                found.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()))
            columns = [pa.array(x) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
