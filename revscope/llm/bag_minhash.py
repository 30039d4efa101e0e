"""Near-duplicate documents by weighted MinHash signatures of their shingles.

A document is the bag of its runs of five words; the likeness of two documents
is the weighted Jaccard similarity of their bags. Signatures follow BagMinHash
(Ertl, 2018): every shingle owns a Poisson process over a strip as wide as its
weight; each point of it has a time and a register, and a register keeps its
earliest time. Two documents agree in a register with a probability equal to
their similarity. Strips of widths 1, 1, 2, 4, ... make up a weight, so a
shingle that occurs a thousand times costs eleven strips; points of the last
strip beyond the weight are skipped. Points later than the latest register
need not be made, so long texts cost little more than one hash per shingle.

Signatures are cut into bands. The texts that share a band are compared with
the most central of them, and the exact similarity of their bags decides. What
is left of the band starts anew with other leaders, until they find nothing; an
exact search by rare shingles then covers what no leader was like.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.bloom import BlockedBloom, build_bloom
from revscope.llm.storage import stored, stored_alone, table
from revscope.llm.text import BASE, LETTERS, column_bytes, mix, pieces, shingles, slices

SHINGLE = 5
SIMILARITY = 0.8
# 25 bands of 5 registers: two texts of similarity 0.8 share none once in 20,000.
BANDS = 25
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
# Pairs whose signatures agree in less than this share are not compared exactly.
# At a similarity of 0.8 that is over five standard deviations too low.
SCREEN = 0.6
# Texts of a band that the others are compared with at once, after round one.
LEADERS = 4
# Bands that still hold so many texts at the end are compared pair by pair; the
# texts of larger ones are compared where they share a rare shingle.
SMALL_BAND = 16
# Counters of shingles by which the rare ones are told: 4 MB.
COUNTERS = 1 << 19


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of the distinct shingles of each row, by row."""
    found = shingles(pieces(column_bytes(texts), LETTERS), SHINGLE)
    key = found.hashes ^ mix(found.rows.astype(np.uint64))
    order = np.argsort(key)
    first = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0]) if len(order) else order
    count = np.diff(np.r_[first, len(order)])
    chosen = order[first]
    by_row = np.argsort(found.rows[chosen], kind="stable")
    return found.rows[chosen][by_row], found.hashes[chosen][by_row], count[by_row]


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def register_times(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int, registers: int = REGISTERS) -> np.ndarray:
    """The earliest time of each register of each row; infinite for empty bags."""
    earliest = np.full(n_rows * registers, np.inf)
    total = np.bincount(rows, weights, minlength=n_rows)
    # Until then all registers of a row have had a point, 49 times in 50.
    limit = registers * (np.log(registers) + 4) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        own = todo[rows]
        _add_points(earliest, rows[own], hashes[own], weights[own], limit, registers)
        # A point later than the limit may be missing where a register is empty.
        todo &= np.isinf(earliest.reshape(n_rows, registers)).any(axis=1)
        limit = limit * 2
    return earliest.reshape(n_rows, registers)


def _add_points(earliest, rows, hashes, weights, limit, registers) -> None:
    level = 0
    while len(rows):
        width = max(1, 1 << max(level - 1, 0))
        low = 0 if level == 0 else width
        state = mix(hashes + np.uint64((level + 1) * BASE % (1 << 64)))
        r, w, time = rows, weights, np.zeros(len(rows))
        while len(r):
            # Time, register and height in the strip of each strip's next point.
            state = mix(state + np.uint64(BASE))
            time = time - np.log(_uniform(state)) / width
            on = time <= limit[r]
            r, w, time, state = r[on], w[on], time[on], state[on]
            where = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
            inside = low + ((where >> np.uint64(32)) % np.uint64(width)).astype(np.int64) < w
            register = (where & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
            np.minimum.at(earliest, (r * registers + register.astype(np.int64))[inside], time[inside])
        more = weights > low + width if level else weights > 1
        rows, hashes, weights = rows[more], hashes[more], weights[more]
        level += 1


def signatures(texts: pa.Array, registers: int = REGISTERS) -> tuple[np.ndarray, np.ndarray]:
    """A byte per register and row, and which rows have a word at all."""
    rows, hashes, counts = bags(texts)
    times = register_times(rows, hashes, counts, len(texts), registers)
    # Single precision forgets the last bits, in which machines may differ.
    bits = times.astype(np.float32).view(np.uint32).astype(np.uint64)
    return (mix(bits) >> np.uint64(56)).astype(np.uint8), np.isfinite(times[:, 0])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        signed, some = signatures(batch["text"])
        values = pa.array([row.tobytes() if ok else None for row, ok in zip(signed, some, strict=True)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], values], names=["doc_id", "text_key", "signature"])


def _bags_of(wanted: BlockedBloom):
    """The bags of texts whose key ``wanted`` passes, as sorted shingle hashes
    with repeats, four bytes each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["node"].to_numpy()
            batch = batch.filter(pa.array(wanted.contains(keys)))
            for part in slices(iter([batch])):
                found = shingles(pieces(column_bytes(part["text"]), LETTERS), SHINGLE)
                short = (found.hashes >> np.uint64(32)).astype(np.uint32)
                ends = np.cumsum(np.bincount(found.rows, minlength=part.num_rows))
                bag = [np.sort(x).tobytes() for x in np.split(short, ends[:-1])]
                yield pa.RecordBatch.from_arrays([part["node"], pa.array(bag, pa.binary())], names=["node", "bag"])

    return write


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two sorted arrays taken as bags."""
    values, first = np.unique(a, return_index=True)
    others, other_first = np.unique(b, return_index=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    count = np.diff(np.r_[first, len(a)])[i]
    shared = np.minimum(count, np.diff(np.r_[other_first, len(b)])[j]).sum()
    return float(shared) / max(1, len(a) + len(b) - int(shared))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["bag"], batch["other_bag"], strict=True)
        found = [weighted_jaccard(*(np.frombuffer(x.as_py(), np.uint32) for x in pair)) for pair in pairs]
        yield pa.RecordBatch.from_arrays([batch["node"], batch["other"], pa.array(found, pa.float64())], names=["node", "other", "similarity"])


def _agreement(a: Column, b: Column) -> Column:
    """Share of equal bytes of two signatures."""
    same = [F.substring(a, i + 1, 1) == F.substring(b, i + 1, 1) for i in range(REGISTERS)]
    return sum(s.cast("int") for s in same) / F.lit(REGISTERS)


def _links(pairs: DataFrame, bagged: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``node``, ``other``) whose bags are at least so similar."""
    other = bagged.select(F.col("node").alias("other"), F.col("signature").alias("other_signature"), F.col("bag").alias("other_bag"))
    close = pairs.join(bagged, "node").join(other, "other").where(_agreement(F.col("signature"), F.col("other_signature")) >= SCREEN)
    compared = close.select("node", "other", "bag", "other_bag").mapInArrow(_compare, "node long, other long, similarity double")
    return stored(compared.where(F.col("similarity") >= similarity).select("node", "other"), "links")


def _components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the labels (``node``, ``label``) of linked nodes; each takes the least.

    Every pass sends each label the least label that it touches and follows it
    one step further.
    """
    while True:
        a = labels.select(F.col("node"), F.col("label").alias("a"))
        b = labels.select(F.col("node").alias("other"), F.col("label").alias("b"))
        touching = links.join(a, "node").join(b, "other").where("a != b").select("a", "b")
        touching = touching.unionByName(touching.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lower = stored(touching.groupBy("a").agg(F.min("b").alias("b")).where("b < a"), "merges")
        if lower.isEmpty():
            return labels
        further = lower.select(F.col("a").alias("b"), F.col("b").alias("c"))
        merges = lower.join(further, "b", "left").select(F.col("a").alias("label"), F.coalesce("c", "b").alias("lower"))
        labels = stored(labels.join(merges, "label", "left").select("node", F.coalesce("lower", "label").alias("label")), "labels")


def _small_band_pairs(members: DataFrame) -> DataFrame:
    """All pairs not connected yet of the bands of at most SMALL_BAND texts."""
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where(F.col("n") <= SMALL_BAND)
    small = members.join(sizes, "band", "left_semi").select("band", "node", "label")
    other = small.select("band", F.col("node").alias("other"), F.col("label").alias("other_label"))
    return small.join(other, "band").where("node < other and label != other_label").select("node", "other").distinct()


def _elements(bag: bytes) -> np.ndarray:
    """The shingles of a sorted bag, each repeat as a value of its own."""
    hashes = np.frombuffer(bag, np.uint32)
    at = np.arange(len(hashes))
    first = np.maximum.accumulate(np.where(np.r_[True, hashes[1:] != hashes[:-1]], at, 0)) if len(at) else at
    return mix((hashes.astype(np.uint64) << np.uint64(32)) | (at - first).astype(np.uint64))


def _counter(elements: np.ndarray) -> np.ndarray:
    return (elements & np.uint64(COUNTERS - 1)).astype(np.int64)


def _count_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for bag in batch["bag"]:
            np.add.at(counts, _counter(_elements(bag.as_py())), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])


def _rarest(counts: np.ndarray, similarity: float):
    """Writes the rarest shingles of each bag, with their place in that order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, label, bag in zip(batch["node"], batch["label"], batch["bag"], strict=True):
                elements = _elements(bag.as_py())
                seen = counts[_counter(elements)]
                size = len(elements)
                order = np.lexsort((elements, seen))[: size - math.ceil(similarity * size - 1e-6) + 1]
                # What was counted once is in no other text, but keeps its place.
                place = np.flatnonzero(seen[order] > 1)
                columns = [np.full(len(place), node.as_py()), np.full(len(place), label.as_py()), np.full(len(place), size), place, elements[order][place].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "label", "size", "place", "element"])

    return write


def _large_band_pairs(members: DataFrame, bagged: DataFrame, similarity: float) -> DataFrame:
    """Pairs not connected yet among the texts of bands of over SMALL_BAND texts,
    with every pair of at least ``similarity``.

    Two bags of a and b shingles that are so similar share s / (1 + s) * (a + b)
    of them. In any order that holds for all texts, the first shingle they share
    must leave room for as many in both, so it is among the first of each. With
    the rarest shingles first, few other texts share it: pages of one template
    meet only if they are nearly similar enough.
    """
    large = members.groupBy("band").agg(F.count("*").alias("n")).where(F.col("n") > SMALL_BAND)
    left = members.join(large, "band", "left_semi").select("node", "label").distinct()
    bags_left = stored(left.join(bagged.select("node", "bag"), "node"), "bags_left")
    counts = np.zeros(COUNTERS, np.int64)
    counted = bags_left.select("bag").mapInArrow(_count_elements, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    rare = stored(bags_left.mapInArrow(_rarest(counts, similarity), "node long, label long, size long, place long, element long"), "rare_shingles")
    apart = rare.groupBy("element").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b").select("element")
    rare = stored(rare.join(apart, "element", "left_semi"), "rare_shingles")
    other = rare.select("element", *(F.col(c).alias(f"other_{c}") for c in ("node", "label", "size", "place")))
    needed = (F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-6
    room = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    met = rare.join(other, "element").where((F.col("node") < F.col("other_node")) & (F.col("label") != F.col("other_label")) & (room >= needed))
    return met.select("node", F.col("other_node").alias("other")).distinct()


def near_duplicate_links(nodes: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Connect texts of at least ``similarity``: ``node`` and ``label``.

    ``nodes`` has a signature for each distinct text, ``texts`` its text. Each
    round compares the leaders of a band with its texts that are not connected
    to them yet. Leaders then leave the band, and the next ones follow until a
    round connects nothing. Copies may be left that are like each other but like
    no leader: small bands are then compared pair by pair, and of larger ones
    all pairs whose rarest shingles allow the similarity. The first leader is the text that meets most others
    in all bands: among edited copies that is the original, which is nearer to
    each than they are to one another. So a group of any size takes about one
    comparison for each text, not one for each pair. Only texts that share a
    band have a row.
    """
    keys = F.array(*(F.concat(F.lit(bytes([i])), F.substring("signature", i * BAND_REGISTERS + 1, BAND_REGISTERS)) for i in range(BANDS)))
    banded = nodes.where("signature is not null").select("node", F.explode(keys).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "band"), "band_members")
    met = stored(members.groupBy("node").agg(F.sum("n").alias("met")), "band_texts")
    members = stored(members.join(met, "node").select("band", "node", "met"), "band_members")
    wanted = build_bloom(met, "node")
    bagged = texts.mapInArrow(_bags_of(wanted), "node long, bag binary").join(met.select("node"), "node", "left_semi").dropDuplicates(["node"])
    bagged = stored(bagged.join(nodes.select("node", "signature"), "node"), "bags")

    labels, leaders = met.select("node", F.col("node").alias("label")), 1
    members = members.withColumn("label", F.col("node"))
    while True:
        first = members.groupBy("band", F.pmod("node", F.lit(leaders)).alias("part")).agg(F.max(F.struct("met", "node", "label")).alias("first"))
        first = stored(first.select("band", F.col("first.node").alias("other"), F.col("first.label").alias("other_label")), "band_leaders")
        pairs = members.join(first, "band").where("label != other_label").select("node", "other").distinct()
        found = _links(pairs, bagged, similarity)
        if found.isEmpty():
            left = _small_band_pairs(members).unionByName(_large_band_pairs(members, bagged, similarity)).distinct()
            return _components(labels, _links(left, bagged, similarity))
        labels = _components(labels, found)
        rest = members.drop("label").join(first.select("band", F.col("other").alias("node")), ["band", "node"], "left_anti").join(labels, "node")
        apart = rest.groupBy("band").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b").select("band")
        members = stored(rest.join(apart, "band", "left_semi"), "band_members")
        leaders = LEADERS


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of every document.

    ``docs`` has ``doc_id`` and ``text``. Documents with equal texts are in one
    class, and so are texts of a similarity of SIMILARITY or more and what is
    connected through them. A text without a word is only like equal texts; a
    null text is like nothing. Returns a row per row of ``docs``: ``doc_id``,
    ``text_key``, ``class_id`` (the least id in the class), ``class_key`` (tells
    classes apart where ids are repeated) and ``n_copies`` (documents of the same
    text, this one included).
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    signed = stored(texts.mapInArrow(_sign, f"doc_id {id_type}, text_key long, signature binary"), "signatures")
    nodes = stored(
        signed.groupBy(F.col("text_key").alias("node")).agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("n_copies"), F.first("signature").alias("signature")
        ),
        "distinct_texts",
    )
    links = near_duplicate_links(nodes, texts.select(F.col("text_key").alias("node"), "text"))
    labelled = nodes.join(links, "node", "left").select("node", "least_id", "n_copies", F.coalesce("label", "node").alias("label"))
    classes = labelled.groupBy("label").agg(F.min("least_id").alias("class_id"))
    by_text = labelled.join(classes, "label").select(F.col("node").alias("text_key"), "class_id", F.col("label").alias("class_key"), "n_copies")
    null_key = F.xxhash64(F.lit(None).cast("string"))
    return signed.select("doc_id", "text_key").join(by_text, "text_key").select(
        "doc_id",
        "text_key",
        F.when(F.col("text_key") == null_key, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        "class_key",
        F.when(F.col("text_key") == null_key, 1).otherwise(F.col("n_copies")).cast("long").alias("n_copies"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: that with the least id.

    Of rows that repeat both id and text one stays. Documents without a text
    are like nothing and all stay.
    """

    def first_of_class() -> DataFrame:
        classes = near_duplicate_classes(docs.where("text is not null"))
        first = classes.groupBy("class_key").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
        return first.select(F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"))

    chosen = stored_alone(first_of_class, "chosen_documents")
    rows = docs.where("text is not null").select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key"))
    kept = rows.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return kept.select("row.*").unionByName(docs.where("text is null"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates and number of equal texts for every document."""
    return near_duplicate_classes(table(spark, tables_dir, "documents")).drop("text_key", "class_key")
