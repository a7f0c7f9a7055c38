"""Token ids as Arrow files of equal-length sequences, for zero-copy random access.

Documents are written in ascending id order.  Every file holds one run of
documents: their ids follow each other without gaps, cut into sequences of
``length`` ids (the last one padded), as fixed-size lists in the Arrow file
format.  Two bit masks of equal length go with every sequence: ``real`` (1
for ids of a document, 0 for padding) and ``last`` (1 on a document's last
id).  A memory-mapped file therefore gives sequence ``i`` as a numpy view.  A
second file beside it lists the run's document ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.shared import open_store, shared_folder, stage_table, text_or_empty
from cartlens.llm.tokens import encoder, small_batches

SEQUENCES_PER_BATCH = 512


def sequence_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    mask = pa.list_(pa.uint8(), length // 8)
    return pa.schema([("ids", pa.list_(id_type, length)), ("real", mask), ("last", mask)])


def _sequence_batch(ids: np.ndarray, real: np.ndarray, last: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    flat = [pa.array(ids), *(pa.array(np.packbits(m, bitorder="little")) for m in (real, last))]
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(values, field.type.list_size) for values, field in zip(flat, schema)],
        schema=schema)


def _write_run(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, length: int
               ) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents as one run; report its name and sizes.

    Files appear under their final names only when complete, so a task that is
    lost and run again replaces nothing that a reader could have seen half done.
    """
    task = TaskContext.get()
    part, attempt = task.partitionId(), task.taskAttemptId()
    store, base = open_store(folder)
    store.create_dir(base, recursive=True)
    code = encoder(tokenizer)
    small = len(code.final) <= 1 << 16
    schema = sequence_schema(length, pa.uint16() if small else pa.uint32())
    kind = np.uint16 if small else np.uint32
    step = SEQUENCES_PER_BATCH * length
    held, marks, n_tokens, n_docs = [np.zeros(0, kind)], [np.zeros(0, bool)], 0, 0
    draft = f"{base}/_draft-{part}-{attempt}"
    with store.open_output_stream(f"{draft}.ids") as ids_out, store.open_output_stream(f"{draft}.docs") as docs_out, \
            pa.ipc.new_file(ids_out, schema) as sequences, \
            pa.ipc.new_file(docs_out, pa.schema([("doc_id", pa.int64())])) as names:
        for batch in small_batches(batches, 1):
            ids, first = code.encode(batch.column(1))
            ends = np.zeros(len(ids), bool)
            ends[first[1:] - 1] = True
            held, marks = [np.concatenate([*held, ids.astype(kind)])], [np.concatenate([*marks, ends])]
            n_tokens, n_docs = n_tokens + len(ids), n_docs + batch.num_rows
            whole = len(held[0]) // step * step
            for at in range(0, whole, step):
                sequences.write_batch(_sequence_batch(held[0][at:at + step], np.ones(step, bool),
                                                      marks[0][at:at + step], schema))
            held, marks = [held[0][whole:]], [marks[0][whole:]]
            names.write_batch(pa.RecordBatch.from_arrays([batch.column(0)], ["doc_id"]))
        if left := len(held[0]):
            pad = -left % length
            sequences.write_batch(_sequence_batch(
                np.pad(held[0], (0, pad)), np.arange(left + pad) < left, np.pad(marks[0], (0, pad)), schema))
    for kind_of in ("ids", "docs"):
        store.move(f"{draft}.{kind_of}", f"{base}/run-{part:06d}.{kind_of}.arrow")
    yield pa.RecordBatch.from_pydict({"run": [part], "n_docs": [n_docs], "n_tokens": [n_tokens]},
                                     pa.schema([("run", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))


def write_sequences(docs: DataFrame, tokenizer: str, folder: str | None = None, length: int = 2048,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[str, DataFrame]:
    """Write all documents in id order; returns the folder and a table of its runs.

    ``length`` must be a multiple of 8.  A NULL text is written as empty, so it
    has the end id alone; a NULL id comes first; rows that repeat an id are
    written one after the other, by text.  An empty table writes no documents.
    """
    folder = folder or shared_folder(docs.sparkSession, "sequences")
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), text_or_empty(text_col).alias("_text"))
    ordered = rows.repartitionByRange("_id").sortWithinPartitions("_id", "_text")
    runs = ordered.mapInArrow(lambda b: _write_run(b, folder, tokenizer, length),
                              "run long, n_docs long, n_tokens long")
    return folder, stage_table(runs, "runs")


def open_run(folder: str, run: int) -> tuple[pa.ipc.RecordBatchFileReader, pa.ipc.RecordBatchFileReader]:
    """Readers of a run's sequences and document ids, memory-mapped where the store is a mounted folder."""
    store, base = open_store(folder)
    local = isinstance(store, pa.fs.LocalFileSystem)
    return tuple(pa.ipc.open_file(pa.memory_map(p) if local else store.open_input_file(p))
                 for p in (f"{base}/run-{run:06d}.{kind}.arrow" for kind in ("ids", "docs")))


def sequence(reader: pa.ipc.RecordBatchFileReader, i: int) -> np.ndarray:
    """Sequence ``i`` of a run, as a view of the file."""
    ids = reader.get_batch(i // SEQUENCES_PER_BATCH).column(0)
    length = ids.type.list_size
    at = i % SEQUENCES_PER_BATCH * length
    return ids.flatten().to_numpy()[at:at + length]


def _read_documents(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for runs in batches:
        for run, start in zip(runs.column(0).to_pylist(), runs.column(1).to_pylist()):
            sequences, names = open_run(folder, run)
            crc, length, lengths, crcs = 0, 0, [], []
            for k in range(sequences.num_record_batches):
                batch = sequences.get_batch(k)
                ids = batch.column(0).flatten().to_numpy().astype("<u4")
                real, last = (np.unpackbits(batch.column(c).flatten().to_numpy(), bitorder="little") for c in (1, 2))
                at, stop = 0, int(real.sum())
                for end in (np.flatnonzero(last) + 1).tolist():
                    crcs.append(zlib.crc32(ids[at:end], crc))
                    lengths.append(length + end - at)
                    crc, length, at = 0, 0, end
                crc, length = zlib.crc32(ids[at:stop], crc), length + stop - at
            n_tokens = np.array(lengths, np.int64)
            doc_ids = names.read_all().column(0).combine_chunks() if names.num_record_batches else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [doc_ids if isinstance(doc_ids, pa.Array) else doc_ids.chunk(0),
                 pa.array(start + np.cumsum(n_tokens) - n_tokens), pa.array(n_tokens), pa.array(crcs, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(folder: str, runs: DataFrame) -> DataFrame:
    """Each document as the files hold it: place in the whole id stream, length and checksum."""
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = (runs.where("n_docs > 0")
              .select("run", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")))
    width = max(1, int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return placed.repartition(width, "run").mapInArrow(
        lambda b: _read_documents(b, folder), "doc_id long, start long, n_tokens long, ids_crc32 long")
