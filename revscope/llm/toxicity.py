"""Toxicity scores learned from many weak votes and few labels.

1. **Voters.** Word lists, habits of writing and the word beginnings that tell
   labelled toxic texts from clean ones each vote on every document.
2. **Label model.** How often each voter speaks up in toxic and in clean texts, and
   which voters speak up together, is estimated from all documents, labelled or
   not: expectation maximisation over two hidden classes, in each of which the
   votes depend on one another along a tree. Known labels hold their class in
   place. The result is a probability for every document.
3. **Classifier.** A logistic regression on word beginnings learns those
   probabilities and scores all documents, also those on which no voter speaks up.

One document in HELD_OUT_PARTS is held out: no step learns from it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column as SqlColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.bloom import BlockedBloom, build_bloom
from revscope.llm.storage import stored, table
from revscope.llm.text import WORDS_ONLY, Column, Pieces, column_bytes, hash_ranges, mix, per_row, pieces, slices

# Common words of abuse by language; a caller can pass lists of their own.
LEXICONS = {
    "en": ("idiot", "moron", "stupid", "dumb", "loser", "pathetic", "worthless", "scum", "trash", "garbage", "clown", "disgusting", "jerk", "fool", "ugly"),
    "de": ("idiot", "trottel", "dumm", "blöd", "versager", "erbärmlich", "wertlos", "abschaum", "müll", "widerlich", "depp", "hässlich"),
    "fr": ("idiot", "crétin", "stupide", "débile", "minable", "pathétique", "ordure", "déchet", "clown", "dégoûtant", "abruti", "moche"),
    "es": ("idiota", "imbécil", "estúpido", "tonto", "perdedor", "patético", "inútil", "escoria", "basura", "payaso", "asqueroso", "feo"),
}

HELD_OUT_PARTS = 5
# Word beginnings have so many characters; whole words count too.
BEGINNING = range(3, 9)
# Labelled documents of either class, about, that word beginnings are picked from.
LABELLED_SAMPLE = 10_000
# Documents, about, that the classifier is fitted on.
TRAINING_SAMPLE = 40_000
# Word beginnings that the classifier sees, and how many of them also vote.
MARKERS = 1024
MARKER_VOTERS = 56
MIN_MARKED = 4
ROUNDS = 8


class Markers(NamedTuple):
    """Hashes of word beginnings, ascending, and the rank of each, best first."""

    hashes: np.ndarray
    rank: np.ndarray


class Beginnings(NamedTuple):
    """Row, hash and number of occurrences of each word beginning of a row."""

    rows: np.ndarray
    hashes: np.ndarray
    count: np.ndarray


def _beginnings(column: Column, words: Pieces, passes) -> Beginnings:
    """The word beginnings of every row whose hashes ``passes`` lets through."""
    _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    order = np.argsort(first)
    first, place = first[order], np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    word = place[word]
    starts, ends = words.starts[first], words.ends[first]
    character = np.r_[np.flatnonzero((column.data & 0xC0) != 0x80), len(column.data)]
    at = np.searchsorted(character, starts)
    owner, hashes = [np.arange(len(first))], [words.hashes[first]]
    for length in BEGINNING:
        end = character[np.minimum(at + length, len(character) - 1)]
        longer = np.flatnonzero(end < ends)
        owner.append(longer)
        hashes.append(hash_ranges(column.data, starts[longer], end[longer], WORDS_ONLY))
    owner, hashes = np.concatenate(owner), np.concatenate(hashes)
    passed = np.flatnonzero(passes(hashes))
    owner, hashes = owner[passed], hashes[passed]
    order = np.argsort(owner, kind="stable")
    hashes, per_word = hashes[order], np.bincount(owner, minlength=len(first))
    # Every occurrence of a word brings the beginnings of that word.
    n = per_word[word]
    upto = np.cumsum(per_word)
    entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - (upto - per_word)[word], n)
    known, name = np.unique(hashes, return_inverse=True)
    pair, count = np.unique(np.repeat(words.rows, n) * max(len(known), 1) + name[entry], return_counts=True)
    return Beginnings(pair // max(len(known), 1), known[pair % max(len(known), 1)], count)


def _several(found: Beginnings, n_words: np.ndarray) -> np.ndarray:
    """Whether a beginning occurs more often than it would by chance in a long text."""
    return found.count > 1 + n_words[found.rows] / 1000


def _sample_counts(known: BlockedBloom | None):
    """Per batch: in how many rows each word beginning occurs, and which rows those are.

    With ``known``, only the beginnings that it passes.
    """
    passes = known.contains if known else lambda hashes: np.ones(len(hashes), bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column = column_bytes(batch["text"])
            words = pieces(column, WORDS_ONLY)
            found = _beginnings(column, words, passes)
            row_key = mix(batch["row_key"].to_numpy(zero_copy_only=False).view(np.uint64))
            order = np.argsort(found.hashes, kind="stable")
            hashes, rows = found.hashes[order], found.rows[order]
            new = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
            rows_key = np.bitwise_xor.reduceat(row_key[rows], new) if len(new) else np.zeros(0, np.uint64)
            columns = [hashes[new].view(np.int64), np.diff(np.r_[new, len(hashes)]), rows_key.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["marker", "n", "rows_key"])

    return count


def pick_markers(toxic: DataFrame, clean: DataFrame) -> Markers:
    """The word beginnings that set ``toxic`` texts apart from ``clean`` ones most.

    Of beginnings that occur in the very same texts one is enough.
    """
    schema = "marker long, n long, rows_key long"
    often = toxic.mapInArrow(_sample_counts(None), schema).groupBy("marker")
    often = often.agg(F.sum("n").alias("toxic"), F.bit_xor("rows_key").alias("toxic_rows")).where(F.col("toxic") >= MIN_MARKED)
    often = stored(often, "toxic_beginnings")
    known = build_bloom(often, "marker")
    rarely = clean.mapInArrow(_sample_counts(known), schema).groupBy("marker")
    rarely = rarely.agg(F.sum("n").alias("clean"), F.bit_xor("rows_key").alias("clean_rows"))
    both = often.join(rarely, "marker", "left").fillna(0, ["clean", "clean_rows"])
    n_toxic, n_clean = toxic.count(), clean.count()
    gain = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * F.lit((n_clean + 1) / (n_toxic + 1)))
    distinct = both.groupBy("toxic", "clean", "toxic_rows", "clean_rows").agg(F.min("marker").alias("marker"))
    best = distinct.select("marker", (F.col("toxic") * gain).alias("gain")).where("gain > 0")
    hashes = best.orderBy(F.desc("gain"), "marker").limit(MARKERS).toArrow()["marker"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Markers(hashes[order], order)


def _marks(markers: Markers, lexicons: Sequence[Sequence[str]]):
    """Writes the votes on each row, one bit a voter, and the classifier's features."""
    lists = [pieces(column_bytes(pa.array(list(words))), WORDS_ONLY).hashes for words in lexicons]

    def marked(hashes: np.ndarray) -> np.ndarray:
        return np.isin(hashes, markers.hashes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column = column_bytes(batch["text"])
            words = pieces(column, WORDS_ONLY)
            found = _beginnings(column, words, marked)
            rank = markers.rank[np.searchsorted(markers.hashes, found.hashes)] if len(found.hashes) else found.rows
            capitals = per_row((column.data >= 65) & (column.data <= 90), column.offsets)
            letters = np.diff(column.offsets)
            said = [np.bincount(words.rows[np.isin(words.hashes, listed)], minlength=len(batch)) > 0 for listed in lists]
            said += [3 * capitals > letters, 50 * per_row(column.data == 33, column.offsets) > words.counts]
            votes = np.zeros(len(batch), np.uint64)
            for i, vote in enumerate(said):
                votes |= vote.astype(np.uint64) << np.uint64(i)
            voting = rank < MARKER_VOTERS
            np.bitwise_or.at(votes, found.rows[voting], np.uint64(1) << (rank[voting] + len(said)).astype(np.uint64))
            several = _several(found, words.counts)
            said_rows = [np.flatnonzero(vote) for vote in said]
            rows = np.concatenate([found.rows, found.rows[several], *said_rows])
            feature = np.concatenate([rank, rank[several] + MARKERS, *(np.full(len(r), 2 * MARKERS + i) for i, r in enumerate(said_rows))])
            order = np.argsort(rows, kind="stable")
            offsets = np.r_[0, np.cumsum(np.bincount(rows, minlength=len(batch)))].astype(np.int32)
            features = pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature[order].astype(np.int64)).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(votes.view(np.int64)), features], names=["doc_id", "votes", "features"])

    return write


class LabelModel(NamedTuple):
    """Share of toxic texts and, per voter, the voter that it depends on and the
    chance of its vote given that one's vote (none or one) and the class."""

    toxic: float
    parent: np.ndarray
    chance: np.ndarray

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """Of being toxic, for rows of 0 and 1 per voter."""
        chance = self.chance[np.arange(votes.shape[1]), votes[:, self.parent]]
        evidence = np.log(np.where(votes[:, :, None] == 1, chance, 1 - chance)).sum(axis=1)
        odds = np.log(self.toxic / (1 - self.toxic)) + evidence[:, 1] - evidence[:, 0]
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _bits(votes: np.ndarray, voters: int) -> np.ndarray:
    return ((votes.view(np.uint64)[:, None] >> np.arange(voters, dtype=np.uint64)) & np.uint64(1)).astype(np.int64)


def _expected_counts(model: LabelModel | None, voters: int):
    """How often each two voters speak up together in either class.

    Labels decide where there are any; without a model, other rows don't count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, voters + 1, voters + 1))
        for batch in batches:
            votes = _bits(batch["votes"].to_numpy(), voters)
            label = batch["label"].to_numpy(zero_copy_only=False).astype(float)
            n, known = batch["n"].to_numpy().astype(float), ~np.isnan(label)
            toxic = np.where(known, label, model.probability(votes) if model else 0)
            n = n if model else n * known
            # The last row and column count the texts themselves.
            votes = np.c_[votes, np.ones(len(votes), np.int64)].astype(float)
            for of_class, share in enumerate((1 - toxic, toxic)):
                total[of_class] += (votes * (n * share)[:, None]).T @ votes
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    return count


def _fitted(counts: np.ndarray) -> LabelModel:
    """The model that explains the counts best, its tree included."""
    voters = counts.shape[1] - 1
    texts = counts[:, -1, -1]
    both = counts[:, :-1, :-1] + 0.25
    own = np.diagonal(counts, axis1=1, axis2=2)[:, :-1] + 0.5
    n = texts[:, None, None] + 1
    # Chances of the four outcomes of two votes, and what one tells about the other.
    cells = {(1, 1): both, (1, 0): own[:, :, None] - both, (0, 1): own[:, None, :] - both}
    cells[0, 0] = n - sum(cells.values())
    told = np.zeros((voters, voters))
    for (a, b), cell in cells.items():
        cell = np.maximum(cell, 1e-9) / n
        one = (own if a else n[:, :, 0] - own) / n[:, :, 0]
        other = (own if b else n[:, :, 0] - own) / n[:, :, 0]
        told += (cell * np.log(cell / (one[:, :, None] * other[:, None, :])) * (texts / texts.sum())[:, None, None]).sum(axis=0)
    # A tree that joins the voters that tell most about each other; voter 0 is its root.
    parent, joined, best = np.zeros(voters, np.int64), np.zeros(voters, bool), told[0].copy()
    joined[0] = True
    while not joined.all():
        new = int(np.argmax(np.where(joined, -np.inf, best)))
        joined[new] = True
        closer = ~joined & (told[new] > best)
        parent[closer], best[closer] = new, told[new][closer]
    chance = np.zeros((voters, 2, 2))
    for voter in range(voters):
        up = parent[voter]
        for of_class in range(2):
            if voter == 0:
                chance[voter, :, of_class] = own[of_class, 0] / (texts[of_class] + 1)
                continue
            together, spoke = both[of_class, voter, up], own[of_class, up]
            chance[voter, 1, of_class] = together / spoke
            chance[voter, 0, of_class] = max(own[of_class, voter] - together, 0.25) / (texts[of_class] + 1 - spoke)
    return LabelModel(float((texts[1] + 0.5) / (texts.sum() + 1)), parent, np.clip(chance, 1e-6, 1 - 1e-6))


def fit_label_model(marked: DataFrame, voters: int) -> LabelModel:
    """Estimate the model from ``votes`` and, where known, ``label`` (0 or 1)."""
    patterns = stored(marked.groupBy("votes", "label").agg(F.count("*").alias("n")), "vote_patterns")
    model = None
    for _ in range(ROUNDS):
        counted = patterns.mapInArrow(_expected_counts(model, voters), "cell long, value double")
        cells = counted.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        counts = np.zeros(2 * (voters + 1) ** 2)
        counts[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        before, model = model, _fitted(counts.reshape(2, voters + 1, voters + 1))
        if before and np.abs(before.chance - model.chance).max() < 1e-3:
            break
    return model


def _probabilities(model: LabelModel, voters: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch["label"].to_numpy(zero_copy_only=False).astype(float)
            toxic = np.where(np.isnan(label), model.probability(_bits(batch["votes"].to_numpy(), voters)), label)
            yield pa.RecordBatch.from_arrays([batch["features"], pa.array(toxic)], names=["features", "toxic"])

    return write


def is_held_out(doc_id: str = "doc_id") -> SqlColumn:
    """One id in HELD_OUT_PARTS, by its text's CRC-32; a null id always is."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(HELD_OUT_PARTS)) == 0, F.lit(True))


def _part(rows: DataFrame, n: int, bound: int) -> DataFrame:
    """All rows or, of more than ``bound``, about so many, chosen by a hash of the id."""
    return rows if n <= bound else rows.where(F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(n)) < bound)


def score_toxicity(docs: DataFrame, labels: DataFrame, lexicons: Mapping[str, Sequence[str]] = LEXICONS) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    ``labels`` has doc_id and toxic (0 or 1). An id labelled more than once is
    toxic if any of its labels is; null labels and ids are skipped. Null and empty
    texts are scored like texts without a marked word. Unless labels of both classes
    remain after holding out, every score is the share of toxic ones among
    them, counting one more clean text. Other columns are not read.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~is_held_out())
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    texts = docs.select("doc_id", "text")
    known = stored(known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"), "known_labels")
    per_class = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(per_class) < 2:
        share = per_class.get(1, 0) / (sum(per_class.values()) + 1)
        return texts.select("doc_id", is_held_out().alias("held_out"), F.lit(share).alias("score"), F.lit(int(share >= 0.5)).alias("predicted"))

    # Two bounded lists of ids; with them the texts are picked without a shuffle.
    some = [F.broadcast(_part(known.where(F.col("label") == c), per_class[c], LABELLED_SAMPLE).select("doc_id")) for c in (1, 0)]
    toxic, clean = (texts.join(ids, "doc_id").select("text", F.xxhash64("doc_id").alias("row_key")) for ids in some)
    markers = pick_markers(toxic, clean)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    lists = list(lexicons.values())
    marked = texts.mapInArrow(_marks(markers, lists), f"doc_id {id_type}, votes long, features array<string>")
    marked = stored(marked, "votes")
    voters = len(lists) + 2 + MARKER_VOTERS
    learned = marked.where(~is_held_out())
    model = fit_label_model(learned.select("doc_id", "votes").join(known, "doc_id", "left"), voters)

    sample = _part(learned, learned.count(), TRAINING_SAMPLE).join(known, "doc_id", "left").select("votes", "label", "features")
    sample = sample.mapInArrow(_probabilities(model, voters), "features array<string>, toxic double")
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("class"), F.col("toxic").alias("weight")), F.struct(F.lit(0.0).alias("class"), (1 - F.col("toxic")).alias("weight"))))
    sample = sample.select("features", sides.alias("side")).select("features", "side.*").where("weight > 0.001")
    vocabulary = [str(i) for i in range(2 * MARKERS + len(lists) + 2)]
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="features", outputCol="vector")
    sample = stored(sample, "training_sample")
    regression = LogisticRegression(featuresCol="vector", labelCol="class", weightCol="weight", regParam=1e-4, standardization=False, maxIter=50)
    classifier = regression.fit(vectors.transform(sample))
    scored = classifier.transform(vectors.transform(marked.select("doc_id", "features")))
    score = F.get(vector_to_array("probability"), 1)
    return scored.select("doc_id", is_held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the table ``documents``, learning from the table ``labels``."""
    return score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
