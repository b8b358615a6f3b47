"""Token ids as Arrow stream files of equal-length sequences.

Documents are laid end to end in ascending id order and cut into sequences of
one fixed length. A file holds record batches with these columns, whose
fixed-size lists can be memory-mapped and indexed without copying:

* ``ids``: the token ids (16-bit where the vocabulary allows it);
* ``mask``: true for tokens of a document, false for the padding that fills
  the last sequence of a file;
* ``ends``: true at the last token of each document;
* ``doc_ids``: the documents that end in the sequence, in order.

Every task writes one file under a new name and reports it. Only files of
successful tasks reach the manifest, so a retried task leaves nothing double.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.bpe import loaded, tokenizer_file
from timberline.llm.texts import text_slices
from timberline.session import run_dir

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
MANIFEST = "first_doc long, last_doc long, path string, n_documents long, n_tokens long"


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder URI, and the path in it."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def fixed_lists(values: np.ndarray, length: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), length)


def sequence_batches(
    streams: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], length: int
) -> Iterator[pa.RecordBatch]:
    """Pack (ids, position of each document's last id, document ids) into record batches."""
    size = length * BATCH_SEQUENCES
    ids, ends, docs = np.zeros(0, np.uint16), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def pack(n: int) -> pa.RecordBatch:
        rows = -(-n // length)
        full = np.zeros(rows * length, ids.dtype)
        full[:n] = ids[:n]
        closing = ends[: np.searchsorted(ends, n)]
        last = np.zeros(len(full), bool)
        last[closing] = True
        per_row = np.searchsorted(closing, np.arange(rows + 1) * length).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                fixed_lists(full, length),
                fixed_lists(np.arange(len(full)) < n, length),
                fixed_lists(last, length),
                pa.ListArray.from_arrays(per_row, pa.array(docs[: len(closing)])),
            ],
            ["ids", "mask", "ends", "doc_ids"],
        )

    for more, more_ends, more_docs in streams:
        ends = np.concatenate([ends, more_ends + len(ids)])
        ids, docs = np.concatenate([ids, more]) if len(ids) else more, np.concatenate([docs, more_docs])
        while len(ids) >= size:
            yield pack(size)
            done = np.searchsorted(ends, size)
            ids, ends, docs = ids[size:], ends[done:] - size, docs[done:]
    if len(ids):
        yield pack(len(ids))


def write_sequences(
    docs: DataFrame, definition: str, end_id: int, folder: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into sequence files below ``folder``; return the manifest.

    ``folder`` must be reachable from every executor. Texts are shuffled once,
    by ranges of ``doc_id``; rows that share an id are spread and ordered by
    their text. A null text is empty and holds the end id alone; a null
    ``doc_id`` is an error. An empty table gives an empty manifest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    tie = F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        kind = np.uint16 if len(bpe.tokens) <= 1 << 16 else np.uint32
        total = {"documents": 0, "tokens": 0, "first": None, "last": None}

        def streams() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch, data, bounds in text_slices(batches):
                ids, starts = bpe.encode(data, bounds)
                ids = np.insert(ids.astype(kind), starts[1:], end_id)
                keys = batch.column("doc_id").to_numpy()
                total["first"] = int(keys[0]) if total["first"] is None else total["first"]
                total["last"] = int(keys[-1])
                total["documents"] += len(keys)
                total["tokens"] += len(ids)
                yield ids, starts[1:] + np.arange(len(keys)), keys

        packed = sequence_batches(streams(), length)
        head = next(packed, None)
        if head is None:
            return
        system, path = storage(folder)
        system.create_dir(path)
        name = f"{path}/{uuid.uuid4().hex}.arrows"
        with system.open_output_stream(name) as sink, pa.ipc.new_stream(sink, head.schema) as writer:
            writer.write_batch(head)
            for batch in packed:
                writer.write_batch(batch)
        row = [total["first"], total["last"], name.rpartition("/")[2], total["documents"], total["tokens"]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v]) for v in row], ["first_doc", "last_doc", "path", "n_documents", "n_tokens"]
        )

    manifest = f"{folder.rstrip('/')}/manifest"
    ordered.mapInArrow(run, MANIFEST).write.parquet(manifest)
    return docs.sparkSession.read.schema(MANIFEST).parquet(manifest)


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Documents of the sequence files listed in ``files`` (``path``, ``start``).

    One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` over its ids as little-endian 32-bit
    numbers. Files are streamed batch by batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = storage(folder)
        for rows in batches:
            for row in rows.to_pylist():
                start, held, crc = row["start"], 0, 0
                with system.open_input_stream(f"{path}/{row['path']}") as source, pa.ipc.open_stream(source) as reader:
                    for batch in reader:
                        ids = batch.column("ids").flatten().to_numpy().astype("<u4")
                        ends = np.flatnonzero(batch.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
                        used = int(np.count_nonzero(batch.column("mask").flatten().to_numpy(zero_copy_only=False)))
                        found, at = [], 0
                        for end in ends.tolist():
                            n = held + end - at
                            found.append((start, n, zlib.crc32(ids[at:end].tobytes(), crc)))
                            start, held, crc, at = start + n, 0, 0, end
                        crc, held = zlib.crc32(ids[at:used].tobytes(), crc), held + used - at
                        starts, sizes, sums = zip(*found) if found else ((), (), ())
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_ids").flatten(), *(pa.array(c, pa.int64()) for c in (starts, sizes, sums))],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    return files.select("path", "start").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def located(manifest: DataFrame) -> DataFrame:
    """One partition per file, with ``start``: the ids in all files before it.

    The driver holds one short row per file.
    """
    spark, start, files = manifest.sparkSession, 0, []
    for row in manifest.orderBy("first_doc", "last_doc", "path").collect():
        files.append((row.path, start))
        start += row.n_tokens
    rows = spark.createDataFrame(files, "path string, start long")
    return rows.repartition(max(1, len(files)))


def tokenized_documents(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write every document's ids as sequence files and read their place and checksum back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = run_dir(spark, "sequences")
    manifest = write_sequences(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id, folder)
    return read_documents(located(manifest), folder)
