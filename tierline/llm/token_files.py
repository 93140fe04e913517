"""Write a corpus as token ids in Arrow files of equal-length sequences, and read it back.

The texts are range-partitioned by id, so that the files, by number, hold them in ascending order.
Each task writes one Arrow file: batches with two fixed-size-list columns, ``ids`` and ``mask``
(false for the padding behind the last token). All values lie side by side, so a memory-mapped
file gives any sequence without a copy; masks take a bit per token, and NumPy gets them unpacked. A second Arrow file lists the documents in it.

A file is written under a passing name and then moved to its own, so a repeated task replaces
nothing half-written. Folders may be on any store that the Arrow library opens by URI.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.components import stored
from tierline.llm.encoding import encoder_for
from tierline.llm.memory import give_back

BATCH_TOKENS = 1 << 19


class _SequenceWriter:
    """Packs token ids into batches of fixed-size sequences."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.rows, self.dtype = length, max(1, BATCH_TOKENS // length), dtype
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held, self.size, self.total = [], 0, 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        self.total += len(ids)
        if self.size >= self.rows * self.length:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate([np.zeros(0, self.dtype), *self.held])
        step = self.rows * self.length
        end = len(ids) if last else len(ids) // step * step
        for start in range(0, end, step):
            part = ids[start : min(start + step, end)]
            padded = np.zeros(-(-len(part) // self.length) * self.length, self.dtype)
            padded[: len(part)] = part
            mask = np.arange(len(padded)) < len(part)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (padded, mask)]
            self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.held, self.size = [ids[end:].copy()], len(ids) - end

    def close(self) -> None:
        self._flush(last=True)
        self.file.close()


def write_token_files(
    spark: SparkSession,
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    length: int = 2048,
) -> DataFrame:
    """Write all texts, each followed by ``end_id``, and return the list of files.

    One row per file: ``file`` (its number, in ascending order of ids), ``path``, ``n_docs`` and
    ``n_tokens``. A NULL text is written as an empty one, a NULL id sorts first, and rows with
    equal ids keep together in the order of their texts. An empty table gives no files.
    ``tokenizer`` is a tokenizer file that every executor can open.
    """

    def run(batches):
        store, base = fs.FileSystem.from_uri(folder)
        number, encoder, writer = TaskContext.get().partitionId(), None, None
        name = f"{base}/{number:06d}"
        passing = f"{name}.{uuid.uuid4().hex}.part"
        ids, sizes = [], []
        for batch in batches:
            if not len(batch):
                continue
            if writer is None:
                give_back()
                store.create_dir(base, recursive=True)
                encoder = encoder_for(tokenizer)
                sink = store.open_output_stream(passing)
                writer = _SequenceWriter(sink, encoder.dtype, length)
                end = np.array([end_id], encoder.dtype)
            ids.extend(batch.column(0).to_pylist())  # a column would keep the texts of its batch in memory
            for text in batch.column(1):
                before = writer.total
                writer.add(encoder.encode(text.as_py() or ""))
                writer.add(end)
                sizes.append(writer.total - before)
        if writer is None:
            return
        writer.close()
        sink.close()
        encoder.forget()
        table = pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(sizes, pa.int64())})
        with store.open_output_stream(f"{passing}.docs") as out, pa.ipc.new_file(out, table.schema) as listing:
            listing.write_table(table)
        store.move(f"{passing}.docs", f"{name}.docs.arrow")
        store.move(passing, f"{name}.arrow")
        yield pa.RecordBatch.from_pylist([{"file": number, "path": f"{folder}/{number:06d}", "n_docs": len(sizes), "n_tokens": writer.total}])

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return stored(spark, ordered.mapInArrow(run, "file long, path string, n_docs long, n_tokens long"), "token-file-list")


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a file of sequences; local ones are memory-mapped, and their batches are not copied."""
    store, name = fs.FileSystem.from_uri(path)
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(f"{name}.arrow") if local else store.open_input_file(f"{name}.arrow"))


def sequence(reader: pa.ipc.RecordBatchFileReader, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and mask of the k-th sequence of a file. All batches but the last are equally long."""
    per_batch = reader.get_batch(0).num_rows
    batch = reader.get_batch(k // per_batch)
    ids, mask = (batch.column(c)[k % per_batch].values for c in ("ids", "mask"))
    return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)


def _read_documents(path: str):
    """Each document of a file: id, number of tokens and CRC-32 of its ids as 32-bit integers."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(f"{name}.docs.arrow") as source:
        docs = pa.ipc.open_file(source).read_all()
    reader, at, ids, used = open_sequences(path), 0, np.zeros(0, np.uint16), 0
    for doc, size in zip(docs["doc_id"].to_pylist(), docs["n_tokens"].to_pylist()):
        crc, left = 0, size
        while left:
            if used == len(ids):
                ids, used = reader.get_batch(at).column("ids").flatten().to_numpy(zero_copy_only=True), 0
                at += 1
            part = ids[used : used + left]
            crc = zlib.crc32(part.astype("<u4"), crc)
            used, left = used + len(part), left - len(part)
        yield doc, size, crc


def read_documents(files: DataFrame) -> DataFrame:
    """Read files written by :func:`write_token_files`: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before this one, over all files.
    """

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = list(_read_documents(row["path"]))
                docs, sizes, sums = (list(c) for c in zip(*found))
                starts = row["before"] + np.concatenate(([0], np.cumsum(sizes[:-1], dtype=np.int64))).astype(np.int64)
                columns = [pa.array(docs, pa.int64()), pa.array(starts), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(F.col("path")).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
