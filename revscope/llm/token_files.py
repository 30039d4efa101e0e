"""Token counts from flat token files that have no index.

Such a file is nothing but token ids of fixed width, each document followed by
the end-of-document id. Files are cut into blocks that tasks scan on their own.
A document that spans blocks is stitched together by a running maximum over the
blocks of its file: it begins behind the last separator before it.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revscope.llm.storage import file_system, stored
from revscope.llm.text import slices

# Bytes that a task reads at once.
BLOCK_BYTES = 8 << 20


# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe_encoder(rank_file: str) -> Callable[[], Callable[[list[str]], list]]:
    """An encoder for a byte-level BPE file of base64 tokens and their ranks."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    def encoder() -> Callable[[list[str]], list]:
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [encoding.encode_ordinary(text) for text in texts]

    return encoder


def write_token_files(docs: DataFrame, folder: str, encoder: Callable[[], Callable[[list[str]], list]], separator: int, dtype: str = "uint16") -> DataFrame:
    """Write the texts' tokens as flat files, one for each input partition.

    ``encoder`` is called once in each task and returns the function from texts
    to lists of ids. A null text has no tokens. Returns the files' list of
    contents: ``path``, ``place`` (number in the file, from 0), ``doc_id``. Only
    files that it names belong to the result; a task that was lost and run
    again leaves another file behind.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        name, encode, place = f"{uuid.uuid4().hex}.bin", encoder(), 0
        end = np.array([separator], dtype).tobytes()
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in slices(batches):
                for ids in encode([t or "" for t in batch["text"].to_pylist()]):
                    out.write(np.asarray(ids, dtype).tobytes() + end)
                places = pa.array(np.arange(place, place + batch.num_rows))
                place += batch.num_rows
                paths = pa.array([f"{folder}/{name}"] * batch.num_rows)
                yield pa.RecordBatch.from_arrays([paths, places, batch["doc_id"]], names=["path", "place", "doc_id"])

    return stored(docs.select("doc_id", "text").mapInArrow(write, f"path string, place long, doc_id {id_type}"), "token_file_contents")


def document_lengths(paths: DataFrame, separator: int, dtype: str = "uint16", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The number of tokens of each document of the flat files in ``path``.

    Returns ``path``, ``place`` (number of the document in its file, from 0),
    ``first_token`` (its position) and ``n_tokens``, without separators. Tokens
    behind the last separator are a document only if there are any. An empty
    file has no documents.
    """
    width = np.dtype(dtype).itemsize
    block = max(1, block_bytes // width)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch["path"].to_pylist():
                files, plain = file_system(path)
                found.append(files.get_file_info(plain).size // width)
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(found, pa.int64())], names=["path", "size"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(batch[c].to_pylist() for c in ("path", "size", "start")), strict=True):
                files, plain = file_system(path)
                with files.open_input_file(plain) as file:
                    ids = np.frombuffer(file.read_at(width * min(block, size - start), width * start), dtype)
                ends = np.flatnonzero(ids == separator) + start
                if start + len(ids) == size and (not len(ids) or ids[-1] != separator):
                    ends = np.r_[ends, size]
                columns = [pa.array([path]), pa.array([start]), pa.array([ends], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["path", "start", "ends"])

    sized = paths.select("path").distinct().mapInArrow(sizes, "path string, size long").where("size > 0")
    blocks = sized.select("path", "size", F.explode(F.expr(f"sequence(0L, size - 1, {block}L)")).alias("start"))
    n = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scanned = stored(blocks.repartition(n, "path", "start").mapInArrow(scan, "path string, start long, ends array<long>"), "separators")

    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    summed = scanned.select("path", "start", F.try_element_at("ends", F.lit(-1)).alias("last"), F.size("ends").alias("n"))
    carried = summed.select(
        "path",
        "start",
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"),
    )

    def document(end, i):
        first = F.when(i == 0, F.col("last_end")).otherwise(F.get("ends", i - 1)) + 1
        return F.struct((F.col("documents_before") + i).alias("place"), first.alias("first_token"), (end - first).alias("n_tokens"))

    documents = scanned.join(carried, ["path", "start"]).select("path", F.explode(F.transform("ends", document)).alias("document"))
    return documents.select("path", "document.*")
