"""Token ids of documents in binary record files, with an index for shuffled reads.

A run writes one data file and one index file per task, in ascending doc_id
order.  A record in a data file is

* the payload's length in bytes (8 bytes) and a masked checksum of those bytes (4 bytes),
* the payload: doc_id (8 bytes; the smallest 64-bit integer stands for NULL), then the token ids,
  2 bytes each for vocabularies of up to 65,536 ids and 4 bytes otherwise,
* a masked checksum of the payload (4 bytes),

all little-endian.  A checksum is CRC-32, rotated right by 15 bits plus a
constant, so that checksums of data that itself holds checksums stay useful.
The index file holds the byte offset of every record (8 bytes each).

Each attempt of a task writes files under names of its own, and only the files
of successful attempts are listed, so a lost executor leaves no half-written
file behind that anyone reads.  NULL and empty texts become records with the
end id only; rows with the same doc_id each get a record, ordered by text.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendstar.llm.arrow_text import blocks, texts_of, word_hashes, word_starts
from lendstar.llm.staging import staged

NULL_ID = -(1 << 63)
READ_BYTES = 8 << 20
_HEAD = struct.Struct("<QI")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return pyarrow.fs.FileSystem.from_uri(path)
    return pyarrow.fs.LocalFileSystem(), path


class WordTokenizer:
    """Encodes texts word by word and remembers words, for tokenizers that drop white space.

    Such a tokenizer treats the parts between white space independently, so
    the ids of a text are those of its words in order.  Frequent words are
    encoded once per worker process; the memory is emptied when it reaches ``max_words``.
    """

    def __init__(self, path: str, max_words: int = 2_000_000):
        self.tokenizer, self.max_words = Tokenizer.from_file(path), max_words
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.ends = [np.empty(0, np.uint32)], np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.ends) + len(words) > self.max_words:
            self._forget()
        # The tokenizer returns far more than ids, so only some words are encoded at a time.
        encoded = [e.ids for i in range(0, len(words), 4096)
                   for e in self.tokenizer.encode_batch_fast(words[i:i + 4096], add_special_tokens=False)]
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32)
        ends = self.ends[-1] + np.cumsum([len(ids) for ids in encoded])
        places = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(words))
        order = np.searchsorted(self.hashes, hashes)
        self.hashes, self.places = np.insert(self.hashes, order, hashes), np.insert(self.places, order, places)
        self.ids, self.ends = [np.concatenate([*self.ids, flat])], np.concatenate([self.ends, ends])

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text of a column."""
        for _, block in blocks(texts_of(column)):
            words, firsts = word_hashes(block, fold_case=False)
            wanted, where, back = np.unique(words, return_index=True, return_inverse=True)
            at = np.searchsorted(self.hashes, wanted)
            known = at < len(self.hashes)
            known[known] = self.hashes[at[known]] == wanted[known]
            if len(self.ends) + np.count_nonzero(~known) > self.max_words:
                known[:] = False
            if not known.all():
                starts = np.append(word_starts(block)[0], len(block.data))
                raw = block.data.tobytes()
                # A slice runs to the next word, possibly into the next text; white space and what follows it is cut off.
                new = [raw[starts[i]:starts[i + 1]].split(None, 1)[0].decode() for i in where[~known].tolist()]
                self._learn(wanted[~known], new)
                at = np.searchsorted(self.hashes, wanted)
            place = self.places[at][back]
            begin, size = self.ends[place], self.ends[place + 1] - self.ends[place]
            stops = np.concatenate([[0], np.cumsum(size)])
            ids = self.ids[0][np.repeat(begin - stops[:-1], size) + np.arange(stops[-1])]
            for lo, hi in zip(stops[firsts[:-1]].tolist(), stops[firsts[1:]].tolist()):
                yield ids[lo:hi]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so its words serve all tasks of the process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core; threads would each keep memory
    return WordTokenizer(path)


def write_records(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Writes the token ids of every document (doc_id, text) under ``path``, each closed by ``end_id``.

    ``path`` must be a folder that all executors share; ``tokenizer_path``
    names a tokenizer file that drops white space, readable on every executor.
    Returns one row per written file pair: (shard, data, index, records,
    tokens), in order.  An empty table writes no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        width = "<u2" if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        files, root = file_system(path)
        shard = TaskContext.get().partitionId()
        name = f"{root}/{shard:06d}-{uuid.uuid4().hex}"
        data, offsets, offset, tokens = None, [], 0, 0
        for batch in batches:
            if data is None and batch.num_rows:
                files.create_dir(root, recursive=True)
                data = files.open_output_stream(f"{name}.records", buffer_size=1 << 20)
            ids = batch.column(0).fill_null(NULL_ID).to_pylist()
            for doc_id, tokens_of in zip(ids, tokenizer.encode(batch.column(1))):
                payload = struct.pack("<q", doc_id) + np.append(tokens_of, end_id).astype(width).tobytes()
                length = struct.pack("<Q", len(payload))
                record = b"".join((length, struct.pack("<I", masked_checksum(length)),
                                   payload, struct.pack("<I", masked_checksum(payload))))
                data.write(record)
                offsets.append(offset)
                offset += len(record)
                tokens += len(tokens_of) + 1
        if data is not None:
            data.close()
            with files.open_output_stream(f"{name}.index") as index:
                index.write(np.array(offsets, "<i8").tobytes())
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "data": f"{name}.records", "index": f"{name}.index",
                "width": int(width[-1]), "records": len(offsets), "tokens": tokens}])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    written = ordered.mapInArrow(write, "shard long, data string, index string, width long, records long, tokens long")
    return staged(written, "record-files").orderBy("shard")


def read_payloads(path: str, index_path: str) -> Iterator[bytes]:
    """The payloads of a data file in order; raises when a length or checksum is wrong."""
    files, data_path = file_system(path)
    with files.open_input_stream(file_system(index_path)[1]) as f:
        offsets = np.frombuffer(f.read(), "<i8")
    with files.open_input_file(data_path) as f:
        stops = np.append(offsets[1:], f.size())
        first = 0
        while first < len(offsets):
            last = max(first + 1, int(np.searchsorted(stops, offsets[first] + READ_BYTES, side="right")))
            chunk = f.read_at(int(stops[last - 1] - offsets[first]), int(offsets[first]))
            for lo, hi in zip((offsets[first:last] - offsets[first]).tolist(), (stops[first:last] - offsets[first]).tolist()):
                yield parse_record(chunk[lo:hi])
            first = last


def read_record(path: str, index_path: str, number: int) -> bytes:
    """The payload of one record, found by its place in the index, for reads in any order."""
    files, data_path = file_system(path)
    with files.open_input_file(file_system(index_path)[1]) as f:
        offset = struct.unpack("<q", f.read_at(8, 8 * number))[0]
    with files.open_input_file(data_path) as f:
        length = _HEAD.unpack(f.read_at(_HEAD.size, offset))[0]
        return parse_record(f.read_at(_HEAD.size + length + 4, offset))


def parse_record(record: bytes) -> bytes:
    length, check = _HEAD.unpack_from(record)
    payload = record[_HEAD.size:-4]
    if (check != masked_checksum(record[:8]) or length != len(payload)
            or struct.unpack("<I", record[-4:])[0] != masked_checksum(payload)):
        raise ValueError("damaged record")
    return payload


def read_documents(spark: SparkSession, written: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every record in the files that ``write_records`` lists.

    ``start`` counts the ids of all records before; ``ids_crc32`` is the CRC-32
    of the ids as unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["start"], []
                for payload in read_payloads(row["data"], row["index"]):
                    doc_id = struct.unpack_from("<q", payload)[0]
                    ids = np.frombuffer(payload, f"<u{row['width']}", offset=8).astype("<u4")
                    rows.append((None if doc_id == NULL_ID else doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    files, start = [], 0
    for row in written.collect():  # one row per file
        files.append((row["data"], row["index"], row["width"], start))
        start += row["tokens"]
    listed = spark.createDataFrame(files, "data string, index string, width long, start long")
    return (listed.repartition(max(1, len(files)))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
