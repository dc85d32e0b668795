"""Token ids in Arrow stream files of equal-length sequences.

A folder holds one stream file per range of documents.  Every row of a file is one sequence:

- ``input_ids``: fixed-size list of token ids, 16 bits wide where the vocabulary allows it
- ``mask``: fixed-size list of booleans, false for the padding behind the last document
- ``doc_ids``, ``doc_starts``: the documents that begin in the sequence, and where

Sequences lie one behind the other without gaps, and all record batches but the last have the same
number of rows, so a reader that maps the file into memory finds sequence k without reading others.
"""

from __future__ import annotations

import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .tokens import Encoder
from .words import slices

SEQUENCE = 2048
END_ID = 2
BATCH_ROWS = 256


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a folder named by a path or a URI such as file:, s3: or hdfs:."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def _writer(folder: str, tokenizer: str, length: int, end_id: int):
    def write(batches):
        encoder = Encoder(tokenizer)
        kind = np.uint16 if len(encoder.token_bytes) <= 1 << 16 else np.uint32
        schema = pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                            ("mask", pa.list_(pa.bool_(), length)),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32()))])
        store, root = open_folder(folder)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex}.arrows"
        ids, names, starts = np.zeros(0, kind), [], np.zeros(0, np.int64)
        documents = tokens = 0
        with store.open_output_stream(path) as sink, pa.ipc.new_stream(sink, schema) as out:

            def put(rows: int, size: int) -> None:
                """Write the first ``rows`` sequences, which hold ``size`` ids, and keep the rest."""
                nonlocal ids, names, starts
                flat = np.zeros(rows * length, kind)
                flat[:size] = ids[:size]
                here = int(np.searchsorted(starts, rows * length))
                ends = pa.array(np.searchsorted(starts[:here], np.arange(rows + 1) * length).astype(np.int32))
                out.write_batch(pa.record_batch([
                    pa.FixedSizeListArray.from_arrays(pa.array(flat), length),
                    pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * length) < size), length),
                    pa.ListArray.from_arrays(ends, pa.array(names[:here], pa.int64())),
                    pa.ListArray.from_arrays(ends, pa.array((starts[:here] % length).astype(np.int32)))], schema=schema))
                ids, names, starts = ids[size:], names[here:], starts[here:] - size

            for batch in slices(batches):
                own, begins = encoder.encode(batch.column("text"))
                count = len(batch)
                more = np.insert(own, begins[1:], end_id).astype(kind)
                starts = np.concatenate([starts, len(ids) + begins[:-1] + np.arange(count)])
                ids = np.concatenate([ids, more])
                names += batch.column("doc_id").to_pylist()
                documents, tokens = documents + count, tokens + len(more)
                while len(ids) >= BATCH_ROWS * length:
                    put(BATCH_ROWS, BATCH_ROWS * length)
            if len(ids):
                put(-(-len(ids) // length), len(ids))
        if documents:
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [path.rpartition("/")[2]],
                                              "documents": [documents], "tokens": [tokens]})
        else:
            store.delete_file(path)
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, length: int = SEQUENCE,
                      end_id: int = END_ID) -> DataFrame:
    """Write every whole text's ids and ``end_id``, in ascending doc_id order, to new files in ``folder``.

    Returns the files that make up the result, in order: ``part, file, documents, tokens,
    first_token``.  Files of tasks that were lost or repeated may lie beside them and are not listed.
    The folder must be one that all executors share.  A null text counts as empty; rows without doc_id
    come first; rows with the same doc_id are ordered by text.
    An empty table writes no files.
    """
    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    written = checkpointed(
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(_writer(folder, tokenizer, length, end_id), "part long, file string, documents long, tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class Sequences:
    """The sequences of one file, which is mapped into memory: ``self[k]`` reads nothing of the others."""

    def __init__(self, path: str):
        self.batches = list(pa.ipc.open_stream(pa.memory_map(path)))

    def __len__(self) -> int:
        return sum(map(len, self.batches))

    def __getitem__(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Sequence k's ids, a view of the file, and its mask."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        row = self.batches[k // BATCH_ROWS].slice(k % BATCH_ROWS, 1)
        return (row.column("input_ids").flatten().to_numpy(),
                row.column("mask").flatten().to_numpy(zero_copy_only=False))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document in the files: ``doc_id, start, n_tokens, ids_crc32``, read one record batch at a time.

    start counts the ids of all documents before it; ids_crc32 is the checksum of its ids, end id
    included, as little-endian unsigned 32-bit integers.
    """
    def read(batches):
        store, root = open_folder(folder)
        for listed in batches:
            for name, first in zip(listed.column("file").to_pylist(), listed.column("first_token").to_pylist()):
                with store.open_input_stream(f"{root}/{name}") as source, pa.ipc.open_stream(source) as stream:
                    yield from _documents(stream, first)

    return (files.select("file", "first_token").repartition(max(files.count(), 1), "file")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _documents(stream: pa.RecordBatchReader, first: int):
    """The documents of one file; one that goes on in the next batch is finished there."""
    doc, start, size, check, opened, at = None, first, 0, 0, False, first
    for batch in stream:
        ids = batch.column("input_ids").flatten().to_numpy()
        ids = ids[:batch.column("mask").flatten().true_count].astype("<u4")
        length = batch.schema.field("input_ids").type.list_size
        lists = batch.column("doc_starts")
        row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
        begins = (row * length + lists.flatten().to_numpy()).tolist()
        names = batch.column("doc_ids").flatten().to_pylist()
        head = begins[0] if begins else len(ids)  # belongs to the document that began in an earlier batch
        size, check = size + head, zlib.crc32(ids[:head], check)
        done = []
        for name, a, b in zip(names, begins, [*begins[1:], len(ids)]):
            if opened:
                done.append((doc, start, size, check))
            doc, start, size, check, opened = name, at + a, b - a, zlib.crc32(ids[a:b]), True
        at += len(ids)
        if done:
            yield _rows(done)
    if opened:
        yield _rows([(doc, start, size, check)])


def _rows(done: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*done)],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])
