"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

The 64 bits are cut into ``d + 3`` blocks. Two fingerprints at most ``d`` bits
apart agree on at least three of them, so each fingerprint is sent to one bucket
for every choice of three blocks, and only fingerprints of one bucket are
compared. A task needs one bucket at a time, however many documents there are.

In a large bucket, as many versions of one text make it, pairs would grow with
the square of its size. There every fingerprint lists all values within ``r =
d / 2`` bits of itself: two that are at most ``d`` bits apart share such a value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import checkpointed
from panelforge.llm.components import connected_components, local_components

#: Blocks that fingerprints of one bucket agree on, and rows of buckets compared at a time.
EQUAL_BLOCKS = 3
ROWS_AT_ONCE = 500_000
#: Buckets up to these sizes are compared together with others, and pair by pair; larger ones by variants.
SMALL_BUCKET, PAIRED_BUCKET = 32, 1024
#: Bits of the hash that deals variants out to parts, and variants listed at a time.
HASH_BITS = 16
VARIANTS_AT_ONCE = 4_000_000


def simhash(text: bytes, words: int) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, repeats included.

    A-Z are lower-cased; words are separated by ASCII white space. A text with
    fewer words counts as one shingle; one without words has fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in
                          zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``bits``, the SimHash as a signed BIGINT, for every row; a NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", words)
                             for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=[id_col, "bits"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, bits bigint")


def flip_masks(radius: int) -> np.ndarray:
    """All 64-bit masks with at most ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)],
                    np.uint64)


def variant_hash(values: np.ndarray) -> np.ndarray:
    """Linear hash: the XOR of one fixed code for every bit set."""
    codes = np.random.default_rng(64).integers(1, 1 << HASH_BITS, 64, dtype=np.uint64)
    out = np.zeros(len(values), np.uint64)
    for bit in range(64):
        out ^= ((values >> np.uint64(bit)) & np.uint64(1)) * codes[bit]
    return out.astype(np.int64)


def links_by_variants(fingerprints_: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that share a variant, each with the smallest one it is linked to."""
    bits = np.unique(fingerprints_)
    masks = flip_masks(radius)
    parts = 1
    while parts < 1 << HASH_BITS and len(bits) * len(masks) / parts > VARIANTS_AT_ONCE:
        parts *= 2
    bits_hash, masks_hash = variant_hash(bits) % parts, variant_hash(masks) % parts
    by_hash = np.argsort(bits_hash, kind="stable")
    grouped = bits[by_hash]
    masks = masks[np.argsort(masks_hash, kind="stable")]
    first_mask = np.searchsorted(np.sort(masks_hash), np.arange(parts + 1))
    present, first = np.unique(bits_hash[by_hash], return_index=True)
    last = np.append(first[1:], len(bits))
    labels = np.arange(len(bits))
    for part in range(parts):
        wanted = present ^ part
        width = first_mask[wanted + 1] - first_mask[wanted]
        blocks, used = [], np.flatnonzero(width)
        for g in used:
            blocks.append((grouped[first[g]:last[g], None] ^ masks[first_mask[wanted[g]]:first_mask[wanted[g] + 1]]).ravel())
        if not blocks:
            continue
        variants = np.concatenate(blocks)
        ordered = np.sort(variants)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(shared):
            continue
        # A small bitmap leaves few variants to look up among the shared ones.
        seen = np.zeros(1 << 22, bool)
        short = lambda v: (v * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)
        seen[short(shared)] = True
        at = np.flatnonzero(seen[short(variants)])
        where = np.minimum(np.searchsorted(shared, variants[at]), len(shared) - 1)
        hit = shared[where] == variants[at]
        at, where = at[hit], where[hit]
        block_ends = np.cumsum([len(b) for b in blocks])
        block = np.searchsorted(block_ends, at, side="right")
        group = used[block]
        owner = by_hash[first[group] + (at - np.append(0, block_ends)[block]) // width[group]]
        order = np.lexsort((owner, where))
        where, owner = where[order], owner[order]
        smallest = owner[np.searchsorted(where, where)]
        near = np.bitwise_count(bits[owner] ^ bits[smallest]) <= 2 * radius
        labels = local_components(labels, owner[near], smallest[near])
    linked = np.flatnonzero(labels != np.arange(len(bits)))
    return bits[linked], bits[labels[linked]]


def block_masks(max_distance: int) -> list[int]:
    """The bits of every choice of ``EQUAL_BLOCKS`` blocks, as signed 64-bit masks."""
    edges = np.linspace(0, 64, max_distance + EQUAL_BLOCKS + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, EQUAL_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links_in_buckets(keys: np.ndarray, bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints of each bucket; rows of a bucket (equal ``keys``) stand together."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    left, right = [], []
    ends = np.repeat(np.where(sizes <= SMALL_BUCKET, starts + sizes, 0), sizes)
    at, step = np.arange(len(keys)), 1
    while len(at := at[at + step < ends[at]]):
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_distance]
        left.append(bits[near])
        right.append(bits[near + step])
        step += 1
    for i in np.flatnonzero(sizes > SMALL_BUCKET):
        bucket = bits[starts[i]:starts[i] + sizes[i]]
        if sizes[i] > PAIRED_BUCKET:
            a, b = links_by_variants(bucket, max_distance // 2)
        else:
            pairs = np.nonzero(np.bitwise_count(bucket[:, None] ^ bucket) <= max_distance)
            labels = local_components(np.arange(len(bucket)), *pairs)
            a, b = bucket, bucket[labels]
        left.append(a[a != b])
        right.append(b[a != b])
    if not left:
        return bits[:0], bits[:0]
    left, right = np.concatenate(left), np.concatenate(right)
    nodes = np.unique(np.concatenate([left, right]))
    labels = local_components(np.arange(len(nodes)), np.searchsorted(nodes, left), np.searchsorted(nodes, right))
    linked = labels != np.arange(len(nodes))
    return nodes[linked], nodes[labels[linked]]


def fingerprint_links(bits: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``src, dst`` that connect all fingerprints (column ``bits``) at most ``max_distance`` bits apart.

    Fingerprints closer than that end up in one component of the links; not
    every such pair is listed. ``max_distance`` is even.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even: variants reach half of it")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            src, dst = links_in_buckets(keys, values, max_distance)
            return pa.record_batch([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], names=["src", "dst"])

        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows += batch.num_rows
            if rows >= ROWS_AT_ONCE and held[0][0][0] != held[-1][0][-1]:
                keys, values = (np.concatenate(c) for c in zip(*held, strict=True))
                # The last bucket may go on in the next batch.
                whole = np.searchsorted(keys, keys[-1])
                yield links(keys[:whole], values[:whole].view(np.uint64))
                held, rows = [[keys[whole:].copy(), values[whole:].copy()]], len(keys) - whole
        if held:
            keys, values = (np.concatenate(c) for c in zip(*held, strict=True))
            yield links(keys, values.view(np.uint64))

    keys = F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(mask).cast("long")))
                     for i, mask in enumerate(block_masks(max_distance))))
    return (bits.select("bits").distinct().select(F.explode(keys).alias("key"), "bits")
            .repartition("key").sortWithinPartitions("key").mapInArrow(meet, "src bigint, dst bigint"))


def near_duplicate_texts(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is the SimHash of the whole text in hexadecimal.
    ``component_id`` is the smallest ``doc_id`` reached over fingerprints that
    differ in at most ``max_distance`` bits, the document's own included.
    NULL and empty texts have fingerprint 0 and are linked like any other.
    A NULL ``doc_id`` takes part but never names a component. Repeated rows stay,
    other columns of ``docs`` are ignored, and an empty table gives an empty result.
    """
    prints = checkpointed(fingerprints(docs, words))
    groups = connected_components(fingerprint_links(prints, max_distance))
    ids = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    members = (ids.join(groups, ids.bits == groups.node, "left")
               .select("bits", "first_id", F.coalesce("component", "bits").alias("component")))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
