"""Token ids of a corpus in searchable binary files."""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mcqspark.llm.pieces import PieceTable
from mcqspark.llm.texts import slices
from mcqspark.llm.wavelet import WaveletMatrix

#: Token ids of one segment; a longer document has a segment of its own.
SEGMENT = 1 << 20
#: Bytes of text that one file is meant to hold.
FILE_BYTES = 32 << 20

_FORMAT = ("part int, segment int, doc_ids array<long>, lengths array<long>, n_ids long, "
           "planes binary, ranks binary")


def write_token_files(docs: DataFrame, tokenizer: str, out: str, end_id: int = 2) -> None:
    """Tokenize all texts and write their ids, in doc_id order, below the new folder ``out``.

    ``tokenizer`` is the path of a tokenizer's JSON file on the driver. No special tokens are
    added, except ``end_id`` after every document. A null text is empty and so is only its end id.
    Rows that repeat a doc_id follow each other; rows without one come first.

    Every file is a Parquet file of one shard, and each of its rows a segment of whole documents:
    their ids as a wavelet matrix (``planes``, ``ranks``) with ``doc_ids`` and ``lengths``.
    Spark commits a file once its task has ended, so a lost executor leaves no partial file.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // FILE_BYTES))
    (docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
         .withColumn("part", F.spark_partition_id())
         .mapInArrow(lambda batches: _segments(batches, model.value, end_id), _FORMAT)
         .write.mode("errorifexists").parquet(out))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files below ``path``: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""
    files = spark.read.schema(_FORMAT).parquet(path)
    earlier = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "segment", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    documents = files.mapInArrow(_documents, "part int, segment int, doc_id long, start long, n_tokens long, "
                                             "ids_crc32 long")
    return documents.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every document below ``path`` that holds the id ``token``: ``doc_id`` and ``places``, the token's
    positions in it from 0. The files are searched as they are, by rank and select."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = WaveletMatrix.from_bytes(row["n_ids"], row["planes"], row["ranks"]).occurrences(token)
                ends = np.cumsum(row["lengths"])
                owner = np.searchsorted(ends, at, side="right")
                held, first = np.unique(owner, return_index=True)
                places = np.split(at - (ends - row["lengths"])[owner], first[1:]) if len(held) else []
                yield pa.record_batch([pa.array([row["doc_ids"][k] for k in held], pa.int64()),
                                       pa.array(places, pa.list_(pa.int64()))], names=["doc_id", "places"])

    return spark.read.schema(_FORMAT).parquet(path).mapInArrow(search, "doc_id long, places array<long>")


class TokenIds(PieceTable):
    """Token ids per distinct piece: ``sizes[row]`` ids from ``ids[starts[row]]`` on."""

    def __init__(self, model: str):
        # Spark runs a worker per core; threads within each would only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        super().__init__(limit=500_000)
        self.ids, self.sizes, self.starts = (np.zeros(0, dtype=t) for t in (np.uint32, np.int64, np.int64))

    def trim(self, rows: int) -> None:
        self.ids = self.ids[:self.sizes[:rows].sum()]
        self.starts, self.sizes = self.starts[:rows], self.sizes[:rows]

    def add(self, pieces: list[bytes]) -> None:
        texts = [p.decode("utf-8") for p in pieces]
        # The library returns far more than ids, so only a few pieces are held in its form at a time.
        found = [e.ids for k in range(0, len(texts), 4096)
                 for e in self.tokenizer.encode_batch_fast(texts[k:k + 4096], add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in found], dtype=np.int64)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and their number per text."""
        rows, owner = self.find(texts)
        sizes = self.sizes[rows]
        lengths = np.bincount(owner, weights=sizes, minlength=len(texts)).astype(np.int64)
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0)
        source = np.repeat(self.starts[rows] - (ends - sizes), sizes) + at
        out = np.full(len(at) + len(texts), end_id, dtype=np.uint32)
        out[at + np.repeat(np.arange(len(texts)), lengths)] = self.ids[source]
        return out, lengths + 1


def _table(model: str) -> TokenIds:
    """The worker's table, kept from one task to the next.

    It hangs on the interpreter, because this module's own variables are sent anew with every task.
    """
    kept = getattr(sys, "_token_table", None)
    if kept is None or kept[0] != model:
        sys._token_table = kept = (model, TokenIds(model))
    return kept[1]


def _segments(batches: Iterator[pa.RecordBatch], model: str, end_id: int) -> Iterator[pa.RecordBatch]:
    table = _table(model)
    held, number, part = [], 0, 0
    for texts in slices(batches, size=1 << 20):
        ids, lengths = table.encode(texts.column("text"), end_id)
        part = texts.column("part")[0].as_py()
        held.append((texts.column("doc_id").to_pylist(), lengths, ids))
        if sum(len(h[2]) for h in held) >= SEGMENT:
            yield _segment(part, number, held)
            held, number = [], number + 1
    if held:
        yield _segment(part, number, held)


def _segment(part: int, number: int, held: list) -> pa.RecordBatch:
    lengths, ids = (np.concatenate([h[k] for h in held]) for k in (1, 2))
    planes, ranks = WaveletMatrix.build(ids).to_bytes()
    columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()),
               pa.array([[d for h in held for d in h[0]]], pa.list_(pa.int64())),
               pa.array([lengths], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()),
               pa.array([planes], pa.binary()), pa.array([ranks], pa.binary())]
    return pa.record_batch(columns, names=["part", "segment", "doc_ids", "lengths", "n_ids", "planes", "ranks"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch.column(c)[k] for c in batch.schema.names}
            ids = WaveletMatrix.from_bytes(row["n_ids"].as_py(), row["planes"].as_buffer(),
                                           row["ranks"].as_buffer()).symbols().astype("<u4")
            lengths = np.array(row["lengths"].as_py(), dtype=np.int64)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[end - n:end].data) for n, end in zip(lengths, ends)]
            place = [pa.repeat(row[c], len(lengths)) for c in ("part", "segment")]
            yield pa.record_batch([*place, row["doc_ids"].values, pa.array(ends - lengths), pa.array(lengths),
                                   pa.array(sums, pa.int64())],
                                  names=["part", "segment", "doc_id", "start", "n_tokens", "ids_crc32"])
