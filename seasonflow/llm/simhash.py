"""Near duplicates by SimHash, found through rings of fingerprint segments.

A fingerprint has 64 bits, cut into five segments that form a ring. If two
fingerprints differ in at most four bits, then some segment starts a chain in
which every first n segments hold at most n fifths of the allowed difference,
rounded down: none in the first, one in the first two, and so on. So the first
segment is equal and one half of the second is as well. Those bits are the key
under which fingerprints meet. Within a key, the budgets of longer and longer
chains thin out the pairs before all bits are compared.

Equal fingerprints meet as one. What a task returns for a key are links that
connect the same fingerprints as all its pairs would, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.tables import materialise, read_table
from seasonflow.operators.components import connected_components

BITS = 64
#: Words in a shingle, and the seed of its hash.
SHINGLE, SEED = 4, 42
#: Hashes whose bits are counted at a time.
BATCH = 1 << 16
#: Fingerprints of one key that a task compares with each other at most; larger keys are split.
KEY_ROWS = 8192


def fingerprint(text: bytes) -> int:
    """A bit is set if more than half of the shingles' hashes have it; without words no bit is."""
    words = text.lower().split()
    joined = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words), initial=0))
    size = min(SHINGLE, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a : b - 1], SEED) for a, b in zip(ends, ends[size:], strict=False)] if size else [], np.uint64
    )
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BATCH):
        held = np.unpackbits(hashes[start : start + BATCH].astype(">u8").view(np.uint8)).reshape(-1, BITS)
        counts += held.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py() or b"") for text in batch["text"]], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])


def ring(most: int) -> list[list[int]]:
    """For each segment the masks of the chains that it starts, from one segment to all of them.

    With one segment more than differing bits, a chain of n segments holds less than n of them.
    """
    cuts = [BITS * i // (most + 1) for i in range(most + 2)]
    segments = [(1 << high) - (1 << low) for low, high in pairwise(cuts)]
    return [list(accumulate(segments[i:] + segments[:i], int.__or__)) for i in range(len(segments))]


def half(mask: int) -> int:
    """The lower half of a segment's bits."""
    low, high = (mask & -mask).bit_length() - 1, mask.bit_length()
    return mask & ((1 << (low + high) // 2) - 1)


def key_masks(chains: list[list[int]]) -> list[tuple[int, int]]:
    """(chain, bits) of each key: a segment and one half of the next."""
    if len(chains) == 1:
        return [(0, chains[0][0])]
    halves = [(i, chain[0], chain[1] ^ chain[0]) for i, chain in enumerate(chains)]
    return [(i, first | part) for i, first, second in halves for part in (half(second), second ^ half(second))]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_in_runs(key: np.ndarray, chain: np.ndarray, bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) that connect all rows of equal key whose bits differ in ``most`` places at most.

    Rows of equal key are neighbours. Each is compared with the next, the one
    after it and so on. A pair that earlier links connect already is left out.
    """
    chains = ring(most)
    masks = np.array(chains, np.uint64)
    root = np.arange(len(key))
    links: list[tuple[int, int]] = []
    left, step = np.arange(len(key)), 0
    while len(left):
        step += 1
        left = left[left + step < len(key)]
        left = left[key[left] == key[left + step]]
        low = left[root[left] != root[left + step]]
        apart = bits[low] ^ bits[low + step]
        for n in range(1, len(chains)):  # the budget of n + 1 segments is n, that of all is ``most``
            near = np.bitwise_count(apart & masks[chain[low], n]) <= n
            low, apart = low[near], apart[near]
        for a in low.tolist():
            x, y = a, a + step
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((a, a + step))
        while len(low) and (root != root[root]).any():
            root = root[root]
    found = np.array(links, np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _links(most: int):
    names = ["slot", "held", "one", "other", "bits"]
    chain_of = np.array([chain for chain, _ in key_masks(ring(most))])

    def linked(rows: list[np.ndarray]) -> pa.RecordBatch:
        fresh = np.zeros(len(rows[0]), bool)
        for column in rows[:4]:
            fresh[1:] |= column[1:] != column[:-1]
        a, b = near_in_runs(np.cumsum(fresh), chain_of[rows[0]], rows[4].view(np.uint64), most)
        return pa.RecordBatch.from_arrays([pa.array(rows[4][a]), pa.array(rows[4][b])], ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64) for _ in names]
        for batch in batches:
            kept = [np.concatenate([k, batch[n].to_numpy()]) for k, n in zip(kept, names, strict=True)]
            # The last key may go on in the next batch.
            whole = np.count_nonzero(np.any([column != column[-1:] for column in kept[:4]], axis=0))
            if whole:
                yield linked([column[:whole] for column in kept])
                kept = [column[whole:] for column in kept]
        yield linked(kept)

    return links


def fingerprint_links(prints: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``bits`` that differ in ``most`` places at most."""
    slots = [
        F.struct(F.lit(i).cast("long").alias("slot"), F.col("bits").bitwiseAND(_signed(mask)).alias("held"))
        for i, (_, mask) in enumerate(key_masks(ring(most)))
    ]
    members = prints.select("bits", F.inline(F.array(*slots)))
    # A key with more rows than one task should compare is cut into parts, and every two parts meet.
    large = members.groupBy("slot", "held").count().filter(F.col("count") > KEY_ROWS)
    large = large.select("slot", "held", F.ceil(2 * F.col("count") / KEY_ROWS).alias("parts"))
    dealt = (
        members.join(large, ["slot", "held"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("bits"), "parts"))
        .withColumn("beside", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .filter("part <> beside OR parts = 1")
        .select("slot", "held", F.least("part", "beside").alias("one"), F.greatest("part", "beside").alias("other"), "bits")
    )
    key = ["slot", "held", "one", "other"]
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(_links(most), "a long, b long")


def linked_fingerprints(docs: DataFrame, most: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of every row.

    The text's ASCII capitals are lowered, and its words meet in shingles of
    four; a shorter text is one shingle. Fingerprints that differ in ``most``
    bits at most are linked. ``component_id`` is the smallest id reached over
    any number of links, the document's own included.

    Null and empty texts and those without words have the fingerprint zero, and
    are linked like any other. Rows that share an id keep their own fingerprints
    and components. A row without an id takes part, but names no component; if
    no row of a fingerprint has an id, its component is null. Other columns are
    left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    printed = materialise(texts.mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    prints = materialise(printed.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = materialise(fingerprint_links(prints.select("bits"), most), "fingerprint-links")
    joined = connected_components(links).select(F.col("node").alias("bits"), "component")
    grouped = prints.join(joined, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    grouped = materialise(grouped, "fingerprint-components")
    named = grouped.join(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return printed.join(named.select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def documents_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the near duplicates it is linked to."""
    return linked_fingerprints(read_table(spark, data_dir, "documents"))
