"""Near-duplicate documents by SimHash, linked through tables of distances to reference fingerprints."""

from __future__ import annotations

import math
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import components, kept

BITS = 64
REFERENCES = np.random.default_rng(11).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Fingerprints compared at once in a task; larger candidate groups are dealt out in tiles.
TILE = 4096


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """A bit is set if most XXH64 hashes (seed 42) of the text's word shingles have it; no words: zero.

    A-Z count as a-z, words end at ASCII white space, and a text with fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle, len(words)) - 1 :]
    parts = map(joined.__getitem__, map(slice, starts[: len(ends)].tolist(), ends.tolist()))
    found = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64, len(ends))
    bits = np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * np.add.reduce(bits, axis=0, dtype=np.uint32) > len(found)
    return int(np.packbits(most, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and the fingerprint as a signed long, a row for each document."""

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, print long")


def spanning_links(prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Places of linked fingerprints, enough of them to connect all that links of `most` bits connect.

    The table holds each fingerprint's distances to the references. Two fingerprints lie at
    least as far apart as any of these distances differ, so only pairs whose largest
    difference is within `most` are compared bit by bit.
    """
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    links, left, reached = [], np.arange(len(prints)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        x = reached.pop()
        near = np.abs(table[left] - table[x]).max(axis=1, initial=0) <= most
        near[near] = np.bitwise_count(prints[left[near]] ^ prints[x]) <= most
        links += [(x, y) for y in left[near]]
        reached += left[near].tolist()
        left = left[~near]
    return links


def _masks(count: int, most: int) -> list[int]:
    """Bit masks such that fingerprints within `most` bits agree under at least one.

    The bits are cut into `most` + e blocks; `most` differing bits leave e blocks alike. More
    fingerprints take a larger e, so that chance agreements stay rare.
    """
    e = next(e for e in range(2, BITS) if BITS * e / (most + e) >= math.log2(count + 1) + 2 or e + most == BITS)
    edges = [BITS * k // (most + e) for k in range(most + e + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, e)]


def linked(prints: DataFrame, most: int = 4) -> DataFrame:
    """Links (a, b) between the `node`s of different fingerprints (`print`) at `most` or fewer bits.

    The links connect exactly what all such pairs would connect, but a dense group gives about
    one link for each member instead of all pairs. A group over `TILE` members is cut into parts,
    and every two parts meet in a task of their own.
    """
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in _masks(prints.count(), most)]
    keys = F.array(*[F.struct(F.lit(k).alias("k"), F.col("print").bitwiseAND(F.lit(m)).alias("v")) for k, m in enumerate(signed)])
    keyed = prints.select("node", "print", F.explode(keys).alias("key"))
    parts = keyed.groupBy("key").count().where(f"count > {TILE}").select("key", F.ceil(F.col("count") / TILE).alias("parts"))
    part = F.pmod(F.xxhash64("print"), "parts")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda t: F.struct(F.least(t, part), F.greatest(t, part)))
    groups = (
        keyed.join(parts, "key", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)).cast("long"))
        .select("key", F.explode(tiles).alias("tile"), "node", "print")
        .groupBy("key", "tile")
        .agg(F.collect_list("node").alias("nodes"), F.collect_list("print").alias("prints"))
        .where(F.size("nodes") > 1)
        .select("nodes", "prints")
    )

    def run(frames):
        for frame in frames:
            found = [
                (nodes[x], nodes[y])
                for nodes, values in zip(frame["nodes"], frame["prints"])
                for x, y in spanning_links(np.asarray(values, np.int64).view(np.uint64), most)
            ]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return groups.mapInPandas(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links.

    Documents link at `most` or fewer differing bits. Texts without words have fingerprint zero
    and link like others. Rows with a NULL doc_id get a component, and stand for none; a group of
    such rows alone has component_id NULL. Repeated rows are returned as often as they come.
    """
    rows = kept(with_fingerprints(docs, shingle))
    prints = kept(rows.groupBy("print").agg(F.min("doc_id").cast("long").alias("node")))
    roots = components(linked(prints.where("node IS NOT NULL"), most))
    whole = prints.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return rows.join(whole, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
