"""Near-duplicate documents by MinHash signatures and sequential Bayesian verification.

Every text becomes its set of distinct word shingles.  Texts with equal sets form one class and
go on as its smallest id.  MinHash bands propose pairs; signatures of proposed pairs are compared
batch by batch, and a pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below a chosen miss probability.  The rest are decided on their full
shingle sets, so every link is exact.

A bucket of a band may hold a large share of all documents.  Its members are first compared with
one member only, in several rounds with different ones, which joins a large group of copies at a
cost linear in its size.  After that only members of different groups are compared, block by block
and without writing out pairs, so no link between groups is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.words import mix, shingles, split_words, text_slices, word_hashes
from reviewlens.workspace import Workspace, workspace_for

#: Bits of the filter that tells which texts are needed for exact decisions (4 MB when full).
FILTER_BITS = 1 << 25
HUB_ROUNDS = 2
#: Members of a bucket that meet those of another block, or each other, in one step.
BLOCK = 2048


@dataclass(frozen=True)
class NearDedup:
    """What counts as near: ``shingle`` words, similarity of ``percent`` hundredths or more.

    ``bands`` of ``rows`` minimum hashes miss a pair at 0.8 with a probability of 3e-5, and less
    above; ``miss`` is the chance that the Bayesian test drops a true pair at a batch.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 34
    rows: int = 6
    miss: float = 1e-6
    lower: bool = True

    def least_matches(self) -> np.ndarray:
        """Matches needed after each compared band for the posterior to reach ``miss``.

        With a uniform prior, P(match rate >= t | m of n) is P(Binomial(n + 1, t) <= m).  Hashes
        are compared by their lowest byte, which agrees by chance once in 256.
        """
        t = self.percent / 100
        t += (1 - t) / 256
        needed = []
        for n in range(self.rows, self.rows * self.bands + 1, self.rows):
            below, m = 0.0, -1
            while below < self.miss:
                m += 1
                below += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            needed.append(m)
        return np.array(needed)


def _sketches(how: NearDedup):
    """Size, digest, signature and band keys of each text's shingle set."""
    count = how.bands * how.rows
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64))
    factors, shifts = seeds[:count].astype(np.uint32) | np.uint32(1), seeds[count:].astype(np.uint32)
    band = np.arange(how.bands, dtype=np.uint64)

    def least(hashes: np.ndarray) -> np.ndarray:
        short = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
        parts = (short[i : i + 512] * factors + shifts for i in range(0, len(short), 512))
        return np.minimum.reduce([x.min(axis=0) for x in parts])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"), how.lower)
            sets = shingles(word_hashes(words), words.bounds, how.shingle)
            held = [x for x in sets if len(x)]
            minima = np.array([least(x) for x in held], np.uint32).reshape(len(held), how.bands, how.rows)
            keys = np.broadcast_to(band, (len(held), how.bands))
            for k in range(how.rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, :, k])
            rows = iter(zip(keys.view(np.int64), (minima & 255).astype(np.uint8).reshape(len(held), -1)))
            pairs = [next(rows) if len(x) else (None, None) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                    pa.array([None if s is None else s.tobytes() for _, s in pairs], pa.binary()),
                    pa.array([k for k, _ in pairs], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "signature", "keys"],
            )

    return run


def _likely(how: NearDedup):
    """Pairs that no batch of signature comparisons rules out."""
    needed = how.least_matches()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.array(batch.column(c).to_pylist(), f"S{how.bands * how.rows}") for c in ("sig_a", "sig_b"))
            alive = np.arange(len(a))
            a, b = (x.view(np.uint8).reshape(len(x), how.bands, how.rows) for x in (a, b))
            matches = np.zeros(len(a), np.int64)
            for k, least in enumerate(needed):
                matches[alive] += (a[alive, k] == b[alive, k]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            kept = pa.array(alive)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").take(kept), batch.column("b").take(kept), pa.array(matches[alive])], ["a", "b", "matches"]
            )

    return run


def _needed_sets(how: NearDedup, wanted):
    """Full shingle sets of the texts whose slot in the filter ``wanted`` is set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            hit = (bits[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1)
            for part in text_slices([batch.filter(pa.array(hit.astype(bool)))], "text"):
                words = split_words(part.column("text"), how.lower)
                sets = shingles(word_hashes(words), words.bounds, how.shingle)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([x.tobytes() for x in sets], pa.binary())], ["doc_id", "members"]
                )

    return run


def _close(how: NearDedup, a: bytes, b: bytes) -> bool:
    """Whether two full sets reach the threshold."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= how.percent * (len(x) + len(y) - both)


def _similar(how: NearDedup):
    """Pairs whose full sets reach the threshold."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column("set_a"), batch.column("set_b"))
            yield batch.select(["a", "b"]).filter(pa.array([_close(how, x.as_py(), y.as_py()) for x, y in sets], pa.bool_()))

    return run


def _between_groups(how: NearDedup):
    """Links that join different groups, from buckets in blocks, sorted by ``key, low, high``.

    A pair is looked at in the first band that it shares.  Its signatures are compared batch by
    batch, then its full sets, unless its groups are joined already.
    """
    needed = how.least_matches()

    def links(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        key, low, high, block, ids, sizes, groups, keys, signatures, sets = zip(*rows)
        block, n, group = np.array(block), np.array(sizes), np.array(groups)
        bands = np.array(keys)
        signed = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(ids), how.bands, how.rows)
        band = int(np.flatnonzero(bands[0] == key[0])[0])
        found = []
        for top in range(0, len(ids), 256):
            some = slice(top, top + 256)
            open_pairs = np.triu(group[some, None] != group, top + 1)
            open_pairs &= 100 * np.minimum(n[some, None], n) >= how.percent * np.maximum(n[some, None], n)
            if low[0] != high[0]:
                open_pairs &= block[some, None] != block
            for k in range(band):
                open_pairs &= bands[some, None, k] != bands[:, k]
            found.append(np.argwhere(open_pairs) + [top, 0])
        i, j = np.concatenate(found).T
        matches = np.zeros(len(i), np.int64)
        for k, least in enumerate(needed):
            matches += (signed[i, k] == signed[j, k]).sum(axis=1)
            alive = matches >= least
            i, j, matches = i[alive], j[alive], matches[alive]
        joined = {g: g for g in groups}

        def root(g: int) -> int:
            while joined[g] != g:
                g = joined[g]
            return g

        for x in np.argsort(-matches, kind="stable").tolist():
            p, q = int(i[x]), int(j[x])
            one, other = root(groups[p]), root(groups[q])
            if one != other and _close(how, sets[p], sets[q]):
                joined[one] = other
                yield ids[p], ids[q]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, unit in groupby(rows, key=lambda row: row[:3]):
            found = list(links(list(unit)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return run


def _sets_of(texts: DataFrame, ids: DataFrame, how: NearDedup, ws: Workspace, name: str) -> DataFrame:
    """``doc_id, members``: the full shingle sets of the documents in ``ids``, and of a few others."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    slots = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("w"))
    # At most FILTER_BITS / 64 rows, however many documents there are.
    words = slots.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[words.column("w").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    wanted = texts.sparkSession.sparkContext.broadcast(bits)
    return ws.write(texts.withColumn("slot", slot).mapInArrow(_needed_sets(how, wanted), "doc_id long, members binary"), f"{name}-sets")


def _hub_links(texts: DataFrame, heads: DataFrame, pairs: DataFrame, how: NearDedup, ws: Workspace, name: str) -> DataFrame:
    """Of the candidate ``pairs (a, b)``, the most promising one for each b, where it is similar."""
    signed = heads.select("doc_id", "signature")
    both = pairs.join(signed.toDF("b", "sig_b"), "b").join(signed.toDF("a", "sig_a"), "a").select("a", "b", "sig_a", "sig_b")
    likely = both.mapInArrow(_likely(how), "a long, b long, matches long")
    likely = ws.write(likely.groupBy("b").agg(F.max(F.struct("matches", "a")).alias("top")).select("top.a", "b"), f"{name}-likely")
    sets = _sets_of(texts, likely.select(F.explode(F.array("a", "b")).alias("doc_id")), how, ws, name)
    both = likely.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a").select("a", "b", "set_a", "set_b")
    return ws.write(both.mapInArrow(_similar(how), "a long, b long"), f"{name}-links")


def _group_links(texts: DataFrame, heads: DataFrame, members: DataFrame, how: NearDedup, ws: Workspace) -> DataFrame:
    """Links between groups that share a bucket; ``members`` has ``key, doc_id, n, group``."""
    shared = members.groupBy("key").agg(F.min("group").alias("g0"), F.max("group").alias("g1"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rest = ws.write(members.join(shared.where("g0 != g1").select("key", "blocks"), "key"), "unsettled")
    sets = _sets_of(texts, rest.select("doc_id"), how, ws, "unsettled")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    facing = rest.withColumn("block", block).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    units = facing.join(heads.select("doc_id", "keys", "signature"), "doc_id").join(sets, "doc_id").select(
        "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "doc_id", "n", "group", "keys", "signature", "members",
    )
    placed = units.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return ws.write(placed.mapInArrow(_between_groups(how), "a long, b long"), "group-links")


def near_duplicates(docs: DataFrame, how: NearDedup = NearDedup(), workspace: Workspace | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs (doc_id, text, ...)``.

    ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks that document.
    Null and blank texts have no shingles and link with nothing.  Rows without a doc_id can't be
    named by a link; they are returned as kept, with a null component.  Rows that share a doc_id
    are one document to the links and get the same verdict.  Other columns are ignored.
    """
    ws = workspace_for(docs, "near-dedup", workspace)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = ws.write(texts.mapInArrow(_sketches(how), "doc_id long, n_shingles long, digest binary, signature binary, keys array<long>"), "sketches")
    usable = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = ws.write(usable.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n")), "classes")
    heads = usable.join(classes.select("doc_id", "digest"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id"])
    heads = ws.write(heads.select("doc_id", F.col("n_shingles").alias("n"), "signature", "keys"), "heads")

    # Buckets with one member, as nearly all are, end here.
    members = heads.select("doc_id", "n", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = ws.write(members.join(shared.select("key"), "key"), "buckets")

    found: DataFrame | None = None
    grouped = members.withColumn("group", F.col("doc_id"))
    near = f"least(n, o) * 100 >= greatest(n, o) * {how.percent}"
    for step in range(HUB_ROUNDS + 1):
        if step < HUB_ROUNDS:
            order = F.struct(F.xxhash64("doc_id", F.lit(step)).alias("h"), F.col("doc_id").alias("a"), F.col("n").alias("o"), F.col("group").alias("other"))
            hubs = grouped.groupBy("key").agg(F.min(order).alias("hub"), F.min("group").alias("g0"), F.max("group").alias("g1")).where("g0 != g1")
            pairs = grouped.join(hubs.select("key", "hub.*"), "key").where(f"group != other and {near}")
            new = _hub_links(texts, heads, pairs.select("a", F.col("doc_id").alias("b")).distinct(), how, ws, f"round-{step}")
        else:
            new = _group_links(texts, heads, grouped, how, ws)
        found = new if found is None else found.union(new)
        groups = connected_components(found, ws, f"round-{step}")
        grouped = members.join(groups.toDF("doc_id", "found"), "doc_id", "left").select("key", "doc_id", "n", F.coalesce("found", "doc_id").alias("group"))

    of_class = classes.join(groups.toDF("doc_id", "found"), "doc_id", "left").select("digest", F.coalesce("found", "doc_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        sketched.select("doc_id", "n_shingles", "digest")
        .join(of_class, "digest", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
