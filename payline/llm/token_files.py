"""Token ids of documents in compact files that open at any document.

A vocabulary with word ends reads a text word by word, so each worker process
encodes a word once and remembers it. The ids of each document are compressed on
their own with one zstandard dictionary, trained on a sample of documents, so even
short documents compress well and can be read alone.

A file holds the compressed documents one after another, then an Arrow table with
one row per document (id, place, size, number of ids), then the table's size. Its
first bytes name the width of an id and the SHA-256 of the dictionary. ``files`` is
a table of the finished files in document order. A file that a lost or repeated task
left behind isn't in that table and is never read.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

MAGIC = b"TOKENS1\n"
#: Words that a worker process remembers at most before it starts afresh.
MEMORY = 1_500_000
#: Longer words are not remembered.
LONGEST = 60
#: Documents whose ids train the dictionary, ids taken of each, and the dictionary's bytes.
SAMPLE_DOCUMENTS, SAMPLE_IDS, DICTIONARY_BYTES = 2_000, 4_096, 65_536
#: A file is closed once it holds this many bytes.
FILE_BYTES = 256 * 2 ** 20
LEVEL = 3


class WordEncoder(dict):
    """Ids of a word as bytes; a dict that encodes what it lacks.

    Fits vocabularies that lower-case words, mark their ends and drop white space:
    there no id covers parts of two words.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 2 ** 16 else 4
        self.pack, self.plain = struct.pack, re.compile(r"([A-Za-z]+)([.,;:!?]*)")

    def packed(self, ids: list[int]) -> bytes:
        return self.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        # Letters alone are one entry of the model; marks after them are encoded once.
        if (parts := self.plain.fullmatch(word)) and (parts[2] or not word.islower()):
            found = self[parts[1].lower()] + (self[parts[2]] if parts[2] else b"")
        elif parts:
            found = self.packed([t.id for t in self.model.tokenize(word)])
        else:
            found = self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[str, WordEncoder] = {}


def _kept_encoder(path: str) -> WordEncoder:
    """The encoder that earlier tasks of this worker process have filled."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def train_dictionary(docs: DataFrame, tokenizer_path: str, text: str) -> bytes:
    """A dictionary from the ids of about SAMPLE_DOCUMENTS documents, spread over the table.

    It decides how small the files are, not what they hold. With too few documents to
    train on, their ids themselves serve as the dictionary.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    sample = docs.select(F.coalesce(text, F.lit("")).alias("text")).sample(share, seed=1)

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _kept_encoder(tokenizer_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([encoder.encode(t)[:SAMPLE_IDS * encoder.width] for t in batch.column(0).to_pylist()], pa.binary())], ["ids"])

    samples = [bytes(r.ids) for r in sample.mapInArrow(ids, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _compressed(docs: DataFrame, id_col: str, text: str, tokenizer_path: str, end_id: int, dictionary: bytes) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _kept_encoder(tokenizer_path)
        pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        end = encoder.packed([end_id])
        for batch in batches:
            frames, counts = [], []
            for words in batch.column("text"):
                ids = encoder.encode(words.as_py()) + end
                counts.append(len(ids) // encoder.width)
                frames.append(pack.compress(ids))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(frames, pa.binary())],
                                             ["id", "n_tokens", "frame"])

    schema = StructType([StructField("id", docs.schema[id_col].dataType)]).add("n_tokens", "long").add("frame", "binary")
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text")).mapInArrow(run, schema)


def _open(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class TokenFileWriter:
    """One file in the making; ``close`` returns its row for the table of files."""

    def __init__(self, folder: str, header: bytes):
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.tokens"
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.out.write(header)
        self.size, self.rows = len(header), []

    def add(self, batch: pa.RecordBatch) -> None:
        frames = batch.column("frame")
        sizes = np.array([len(f) for f in frames.to_pylist()], np.int64)
        self.out.write(b"".join(frames.to_pylist()))
        places = self.size + np.concatenate([[0], sizes.cumsum()[:-1]]).astype(np.int64)
        self.rows.append(pa.RecordBatch.from_arrays([batch.column("id"), pa.array(places), pa.array(sizes), batch.column("n_tokens")],
                                                    ["id", "place", "size", "n_tokens"]))
        self.size += int(sizes.sum())

    def close(self) -> tuple[str, int, int]:
        index = pa.Table.from_batches(self.rows)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_table(index)
        table = sink.getvalue()
        self.out.write(table)
        self.out.write(len(table).to_bytes(8, "little"))
        self.out.close()
        return self.name, len(index), int(np.sum(index.column("n_tokens").to_numpy()))


class TokenFile:
    """An open file of token ids; ``document`` reads a single one."""

    def __init__(self, folder: str, name: str, dictionary: bytes):
        system, path = _open(folder)
        self.source = system.open_input_file(f"{path}/{name}")
        size = self.source.size()
        header = self.source.read_at(len(MAGIC) + 33, 0)
        if header[:len(MAGIC)] != MAGIC or header[len(MAGIC) + 1:] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was not written with this dictionary")
        self.width = header[len(MAGIC)]
        length = int.from_bytes(self.source.read_at(8, size - 8), "little")
        self.index = pa.ipc.open_stream(self.source.read_at(length, size - 8 - length)).read_all().combine_chunks().to_batches()[0]
        self.unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def ids(self, frame: bytes) -> np.ndarray:
        return np.frombuffer(self.unpack.decompress(frame), f"<u{self.width}").astype("<u4")

    def document(self, row: int) -> np.ndarray:
        """Ids of the document in this row of ``index``."""
        return self.ids(self.source.read_at(self.index["size"][row].as_py(), self.index["place"][row].as_py()))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write the token ids of every text, and ``end_id`` after each, in the order of ``id_col``.

    ``folder`` must be new and reachable by all executors. Null texts count as empty
    and have the end id only. Repeated ids are all kept, side by side; null ids come
    first. An empty table makes no file. A very long text is held whole by one task, as
    Spark holds it, and never with others of its length. Returns the table of files.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_path, text)
    spark.createDataFrame([(bytearray(dictionary),)], "dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    _compressed(docs, id_col, text, tokenizer_path, end_id, dictionary).write.parquet(f"{folder}/compressed")
    packed = spark.read.parquet(f"{folder}/compressed")
    width = 2 if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 2 ** 16 else 4
    header = MAGIC + bytes([width]) + hashlib.sha256(dictionary).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, file, number = TaskContext.get().partitionId(), None, 0
        for batch in chain(batches, [None]):
            if file and (batch is None or file.size >= FILE_BYTES):
                name, n_docs, n_tokens = file.close()
                yield pa.RecordBatch.from_pydict({"part": [part], "number": [number], "file": [name], "n_docs": [n_docs],
                                                  "n_tokens": [n_tokens]})
                file, number = None, number + 1
            if batch is not None and batch.num_rows:
                file = file or TokenFileWriter(f"{folder}/data", header)
                file.add(batch)

    order = ("id", F.xxhash64("frame"))
    ordered = packed.repartitionByRange(*order).sortWithinPartitions("id", "n_tokens", "frame")
    written = ordered.mapInArrow(run, "part long, number long, file string, n_docs long, n_tokens long")
    written.write.parquet(f"{folder}/written")
    # One row per file: few enough for one ordered running sum.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/written").select(
        "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_docs", "n_tokens")
    files.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id", only: list | None = None) -> DataFrame:
    """Documents as written: ``id_col``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian 32-bit numbers).

    With ``only``, a list of document ids, no other document is read or unpacked.
    """
    files = spark.read.parquet(f"{folder}/files")
    dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first()[0])
    id_type = spark.read.parquet(f"{folder}/compressed").schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start in ((n, s) for b in batches for n, s in zip(b.column("file").to_pylist(), b.column("start").to_pylist())):
            file = TokenFile(f"{folder}/data", name, dictionary)
            counts = file.index["n_tokens"].to_numpy()
            starts = start + counts.cumsum() - counts
            rows = np.arange(len(counts)) if only is None else np.flatnonzero(
                pa.compute.is_in(file.index["id"], pa.array(only, file.index["id"].type)).to_numpy(zero_copy_only=False))
            for some in np.split(rows, np.flatnonzero(np.diff(counts[rows].cumsum() // 500_000)) + 1):
                if len(some):
                    yield pa.RecordBatch.from_arrays(
                        [file.index["id"].take(pa.array(some)), pa.array(starts[some]), pa.array(counts[some]),
                         pa.array([file.document(r).tobytes() for r in some.tolist()], pa.binary())], [id_col, "start", "n_tokens", "ids"])

    schema = StructType([StructField(id_col, id_type or StringType())]).add("start", "long").add("n_tokens", "long").add("ids", "binary")
    return files.select("file", "start").repartition(max(files.count(), 1)).mapInArrow(run, schema)
