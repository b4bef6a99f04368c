"""Near-duplicate documents: circulant MinHash signatures, banding, and exact Jaccard verification.

Every text is a set of word shingles.  One permutation places the shingles on a ring of slots; a second
one, shifted by one slot per coordinate, gives all coordinates of the signature.  Bands of coordinates
propose texts that may be alike; texts that share a band are first compared by short sketches, a few bits of each
coordinate.  Only groups that sketches connect exchange their texts, whose full shingle sets are compared.  Links
are kept only if they join two parts of a group, so a group of n copies yields fewer than n.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphkit.llm.graphs import components
from glyphkit.llm.hashing import mix, multipliers, shingle_sets, slices
from glyphkit.llm.sql import bitmap, in_bitmap
from glyphkit.session import fresh_dir, ship_package

RING = 1 << 20
#: Coordinates in a band, and the share of links at the threshold that the bands may miss.
BAND_ROWS, MISSED = 6, 1e-6
#: Texts and shingles of one candidate group that a task compares at once; larger groups are split into blocks.
BLOCK, BLOCK_SHINGLES = 5000, 4_000_000
#: Texts of a split group that every block is compared with first.
GUIDES = 20
#: A sketch has the lowest bits of so many coordinates; texts at the threshold may fall short by so many standard errors.
SKETCHED, SKETCH_BITS, ERRORS = 192, 4, 5


def bands_for(percent: int) -> int:
    """Bands needed so that a pair of ``percent`` similarity shares none with probability ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** BAND_ROWS)))


@lru_cache(maxsize=2)
def _ring(coordinates: int) -> np.ndarray:
    """Row p holds the values that a shingle in slot p has under each shift of the second permutation."""
    second = np.random.default_rng(20).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(second, second[:coordinates]), coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    ring, slots = _ring(coordinates), (mix(shingles) >> np.uint64(44)).astype(np.int64)
    least = np.full(coordinates, RING, np.uint32)
    for k in range(0, len(slots), 4096):
        np.minimum(least, ring[slots[k:k + 4096]].min(axis=0), out=least)
    return least


def sketch(coordinates: np.ndarray) -> bytes:
    """The lowest bits of the first ``SKETCHED`` coordinates, all lowest ones first."""
    first = np.zeros(SKETCHED, np.uint32)
    first[:len(coordinates)] = coordinates[:SKETCHED]
    return np.packbits(first >> np.arange(SKETCH_BITS, dtype=np.uint32)[:, None] & 1, axis=1).tobytes()


def most_apart(percent: int, coordinates: int) -> float:
    """Coordinates in which the sketches of two texts of ``percent`` similarity differ, at most."""
    n, share = min(coordinates, SKETCHED), (1 - percent / 100) * (1 - 0.5 ** SKETCH_BITS)
    return n * share + ERRORS * math.sqrt(n * share * (1 - share))


def _sketches(words: int, bands: int):
    by_row = multipliers(BAND_ROWS + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text").to_pylist()):
                sizes, nodes, keys, short = [], [], [], []
                for s in shingle_sets(texts, words):
                    sizes.append(len(s))
                    if not len(s):
                        nodes.append(None)
                        keys.append(None)
                        short.append(None)
                        continue
                    nodes.append(int(mix((s * mix(s)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]))
                    coordinates = signature(s, BAND_ROWS * bands)
                    short.append(sketch(coordinates))
                    rows = coordinates.reshape(BAND_ROWS, bands).astype(np.uint64)
                    band = (rows * by_row[:BAND_ROWS, None]).sum(axis=0, dtype=np.uint64)
                    keys.append(mix(band + np.arange(bands, dtype=np.uint64) * by_row[-1]).view(np.int64))
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("code"), pa.array(sizes, pa.int64()),
                     pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(short, pa.binary())],
                    ["doc_id", "code", "n_shingles", "node", "bands", "sketch"])

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, text_code, component)`` for every row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked when their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` hundredths.  ``component_id`` is the smallest ``doc_id`` of the texts that links connect.
    Texts without words are linked with nothing: their component is their own id.  A text of fewer words
    than ``words`` is one shingle.  Null ids take part but never name a component that has another id.
    ``kept`` marks the document that names its component; repeated rows with that id are all marked.
    ``text_code`` is a digest of the text, ``component`` one of the whole component, null without words.
    Other columns are ignored.  Sets are identified by a 64-bit digest.
    """
    spark, bands = docs.sparkSession, bands_for(percent)
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    coded = rows.withColumn("code", F.xxhash64("text"))
    stored = fresh_dir(spark, "sketches")
    coded.mapInArrow(_sketches(words, bands), "doc_id long, code long, n_shingles long, node long, bands array<long>, sketch binary") \
        .write.parquet(stored)
    sketches = spark.read.parquet(stored)

    distinct = sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "code", "n_shingles", "bands", "sketch")).alias("sample"))
    sets = distinct.select("node", "least_id", "sample.*").checkpoint()
    links = _links(coded, sets, words, percent)
    roots = components(links)
    named = sets.select("node", "least_id").join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    of_node = named.join(names, "root").select("node", "component_id", F.col("root").alias("component"))
    out = sketches.select("doc_id", F.col("code").alias("text_code"), "n_shingles", "node").join(of_node, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"), "text_code", "component")


def _links(coded: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified links ``(a, b)`` between distinct sets, enough to connect what all links would connect."""
    tasks = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def by_sketch(rows: DataFrame) -> DataFrame:
        dealt = rows.select("grp", "node", "side", "part", "n_shingles", "sketch").repartition(tasks, "grp").sortWithinPartitions("grp")
        return dealt.mapInArrow(_plausible(percent, most_apart(percent, BAND_ROWS * bands_for(percent))), "a long, b long")

    def by_text(rows: DataFrame) -> DataFrame:
        same = F.col("m.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("m.code") == F.col("t.code"))
        pair = F.xxhash64("doc_id", "code")
        wanted = coded.where(in_bitmap(bitmap(rows, pair), pair))
        texts = rows.alias("m").join(wanted.alias("t"), same).select("grp", "node", "side", "part", "text")
        return texts.repartition(tasks, "grp").sortWithinPartitions("grp").mapInArrow(_verified(words, percent), "a long, b long")

    in_band = sets.select(F.explode("bands").alias("root"), "node")
    shared = in_band.groupBy("root").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a <> z").select("root")
    alike = _connected(in_band.join(shared, "root").join(sets.select("node", "n_shingles", "sketch"), "node"), by_sketch, _blocks(BLOCK))
    texts = components(alike).join(sets.select("node", "doc_id", "code", "n_shingles"), "node")
    return _connected(texts, by_text, _blocks(BLOCK, BLOCK_SHINGLES))


def _connected(placed: DataFrame, compared: Callable[[DataFrame], DataFrame], blocks: Column) -> DataFrame:
    """Links that connect what ``compared`` connects within each group ``root`` of ``placed``.

    ``compared`` takes the columns of ``placed`` with ``grp``, ``side`` and ``part``, and returns links among the rows
    of each ``grp``.  A small group is compared in one task.  A large one is split into blocks.  Each block is
    compared within itself and with a few guides, which connects nearly all of a group of copies.  Only rows
    that are still apart from the largest part of their group are then compared with all its blocks.
    """
    own_columns = [c for c in placed.columns if c != "root"]
    sizes = placed.groupBy("root").agg(blocks.alias("blocks"))
    members = placed.join(sizes, "root").withColumn("own", _block_of("blocks")).checkpoint()
    split = members.where("blocks > 1")

    def in_block(rows: DataFrame) -> DataFrame:
        return rows.select(F.xxhash64("root", "own").alias("grp"), F.lit(0).alias("side"), F.col("node").alias("part"), *own_columns)

    if split.isEmpty():
        return compared(in_block(members)).checkpoint()
    first = F.row_number().over(Window.partitionBy("root").orderBy("node"))
    guides = split.withColumn("place", first).where(F.col("place") <= GUIDES) \
        .withColumn("own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = compared(in_block(members).unionByName(in_block(guides))).checkpoint()

    parts = split.join(components(links).withColumnRenamed("root", "part"), "node", "left") \
        .withColumn("part", F.coalesce("part", "node"))
    largest = parts.groupBy("root", "part").agg(F.count("node").alias("n")).groupBy("root").agg(F.max_by("part", "n").alias("largest"))
    apart = parts.join(largest, "root").where("part <> largest").checkpoint()
    rounds = apart.groupBy("root").agg(blocks.alias("rounds"))
    meeting = F.xxhash64("root", "own", "round").alias("grp")
    rest = apart.join(rounds, "root").withColumn("round", _block_of("rounds")) \
        .withColumn("own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    every = parts.join(rounds, "root").withColumn("round", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)))
    sides = [rows.select(meeting, F.lit(side).alias("side"), "part", *own_columns) for side, rows in ((1, rest), (2, every))]
    return links.unionByName(compared(sides[0].unionByName(sides[1]))).checkpoint()


def _blocks(rows: int, shingles: int | None = None) -> Column:
    count = F.count("node") / rows
    return F.ceil(F.greatest(count, F.sum("n_shingles") / shingles) if shingles else count).cast("int")


def _block_of(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")


def _plausible(percent: int, most: float):
    """Links between rows of a group whose sketches differ in at most ``most`` coordinates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            grp, node, side, part, n = (rows.column(c).to_numpy() for c in ("grp", "node", "side", "part", "n_shingles"))
            bits = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64)
            bits = np.ascontiguousarray(bits.reshape(len(grp), -1).T).reshape(SKETCH_BITS, -1, len(grp))

            def near(i: np.ndarray | slice, j: np.ndarray | slice) -> np.ndarray:
                fits = 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
                differ = np.bitwise_or.reduce([plane[:, i] ^ plane[:, j] for plane in bits])
                return fits & (np.bitwise_count(differ).sum(axis=0) <= most)

            starts = np.append(np.flatnonzero(np.diff(grp, prepend=grp[0] - 1)), len(grp))
            first, every = np.repeat(starts[:-1], np.diff(starts)), np.arange(len(grp))
            meets = (first < every) & (side[first] == 0) & (side == 0) & (part[first] != part)
            meets[meets] = near(first[meets], every[meets])
            links, part = [np.stack([first[meets], every[meets]])], np.where(meets, part[first], part)
            for k in np.flatnonzero(np.add.reduceat(~meets, starts[:-1]) > 1):
                links += _rest(slice(starts[k], starts[k + 1]), part, side, near)
            a, b = np.concatenate(links, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    return run


def _rest(group: slice, part: np.ndarray, side: np.ndarray, near: Callable) -> Iterator[np.ndarray]:
    """Links between the parts of a group, one for every two that are joined."""
    part, side = part[group], side[group]
    for i in range(len(part) - 1):
        meets = (part[i + 1:] != part[i]) & ((side[i + 1:] != side[i]) | (side[i] == 0))
        if not meets.any():
            continue
        others = np.flatnonzero(meets & near(slice(group.start + i, group.start + i + 1), slice(group.start + i + 1, group.stop))) + i + 1
        joined, at = np.unique(part[others], return_index=True)
        if len(joined):
            part[np.isin(part, joined)] = part[i]
            yield np.stack([np.full(len(at), i), others[at]]) + group.start


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition sorted by ``grp``, piece by piece, no group in two pieces."""
    waiting = []
    for batch in batches:
        if not len(batch):
            continue
        grp = batch.column("grp").to_numpy()
        last = int(np.searchsorted(grp, grp[-1]))
        if last or waiting and waiting[-1].column("grp")[-1].as_py() != grp[0]:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[tuple[int, int], tuple[int, str]]]:
    """The rows of each group of a sorted partition: part and text by node and side."""
    group, rows = None, {}
    for batch in batches:
        for grp, node, side, part, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if grp != group:
                if len(rows) > 1:
                    yield rows
                group, rows = grp, {}
            rows[node, side] = (part, text)
    if len(rows) > 1:
        yield rows


def _verified(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            nodes, sides = zip(*rows, strict=True)
            parts, texts = zip(*rows.values(), strict=True)
            sets = [s for _, run in slices(list(texts)) for s in shingle_sets(run, words)]
            if links := spanning_links(sets, percent, np.array(parts), np.array(sides)):
                ends = [pa.array([nodes[link[k]] for link in links], pa.int64()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return run


def spanning_links(sets: list[np.ndarray], percent: int, parts: np.ndarray, sides: np.ndarray) -> list[tuple[int, int]]:
    """Links between ``sets`` that connect all that similarity connects.  Sets of one part are connected
    already.  Sets of side 0 are compared with each other, those of side 1 with those of side 2.

    A signature rules out pairs whose estimate is five standard errors short of the threshold; all others
    are compared in full, unless links already connect them.
    """
    n = np.array([len(s) for s in sets])
    order = np.argsort(n, kind="stable")
    n, part, sides = n[order], parts[order].copy(), sides[order]
    share, coordinates = percent / 100, 192
    signs = np.stack([signature(sets[i], coordinates) for i in order]) if len(sets) > 2 else None
    least = share - 5 * math.sqrt(share * (1 - share) / coordinates)
    links = []
    for i in range(len(sets) - 1):
        later = slice(i + 1, np.searchsorted(n, n[i] * 100 // percent, "right"))
        others = np.flatnonzero((part[later] != part[i]) & ((sides[later] != sides[i]) | (sides[i] == 0))) + i + 1
        if signs is not None and len(others):
            others = others[(signs[others] == signs[i]).mean(axis=1) >= least]
        for j in others.tolist():
            if part[j] != part[i] and alike(sets[order[i]], sets[order[j]], percent):
                part[part == part[j]] = part[i]
                links.append((int(order[i]), int(order[j])))
    return links


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``percent`` hundredths."""
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)
