"""Token ids of a corpus in compressed files that can be searched without unpacking them.

Documents are put in order of their id, and every file holds the ids of a run of documents as a wavelet matrix: one plane
of bits for each binary digit of an id, the highest first. Behind each plane the ids are sorted by its bit, keeping their
order otherwise, so the next plane starts with those that had a zero. With counts of ones before every 512 bits a plane
tells how many ones stand before a place (rank) and where the n-th stands (select). Walking down the planes reads the id
at a place or counts an id; walking back up finds its places. No plane depends on another file.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = 0
#: A file is closed once it holds so many ids, 8 to 10 MB.
FILE_IDS = 1 << 22
BLOCK_BITS = 512
ROWS = 256
KEPT_PIECES = 1_000_000
#: New words that are encoded in one go; the tokenizer slows down on longer texts.
GROUP = 32
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words between white space with the space before them, and what other white space there is.
PIECES = re.compile(" ?[^%s]+|[%s]+(?![^%s])|[%s]+" % ((_SPACE,) * 4))


class Plane:
    """Bits with their rank and select: ``packed`` in bytes, ``before`` the ones before every block."""

    def __init__(self, packed: np.ndarray, before: np.ndarray, zeros: int):
        self.packed, self.before, self.zeros = packed, before, zeros

    @classmethod
    def of(cls, bits: np.ndarray) -> Plane:
        packed = np.packbits(np.pad(bits, (0, -len(bits) % BLOCK_BITS)))
        ones = np.bitwise_count(packed).reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.uint32)
        return cls(packed, np.concatenate([[0], np.cumsum(ones)]).astype("<u4"), len(bits) - int(ones.sum()))

    def block(self, at: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.packed.reshape(-1, BLOCK_BITS // 8)[at], axis=-1)

    def bit(self, at: int) -> int:
        return int(self.packed[at >> 3]) >> (7 - (at & 7)) & 1

    def rank(self, bit: int, at: int) -> int:
        """How often ``bit`` stands before ``at``."""
        block, rest = divmod(at, BLOCK_BITS)
        ones = int(self.before[block]) + (int(self.block(block)[:rest].sum()) if rest else 0)
        return ones if bit else at - ones

    def select(self, bit: int, numbers: np.ndarray) -> np.ndarray:
        """The places of the occurrences of ``bit`` with these numbers, from 0."""
        before = self.before if bit else np.arange(len(self.before)) * BLOCK_BITS - self.before.astype(np.int64)
        block = np.searchsorted(before, numbers, side="right") - 1
        seen = np.cumsum(self.block(block) == bit, axis=1)
        return block * BLOCK_BITS + (seen == (numbers - before[block] + 1)[:, None]).argmax(axis=1)


class WaveletMatrix:
    """A sequence of ids below 2 ** (number of planes)."""

    def __init__(self, length: int, planes: list[Plane]):
        self.length, self.planes = length, planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, digits = [], max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(cls._kind(digits))
        for digit in reversed(range(digits)):
            ones = (ids & ids.dtype.type(1 << digit)) != 0
            planes.append(Plane.of(ones))
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return cls(len(ids), planes)

    @staticmethod
    def _kind(digits: int) -> type:
        return np.uint16 if digits <= 16 else np.uint32

    def ids(self) -> np.ndarray:
        """The whole sequence, put back in order from the last plane to the first."""
        ids = np.zeros(self.length, self._kind(len(self.planes)))
        for digit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane.packed, count=self.length).astype(bool)
            earlier = np.empty_like(ids)
            earlier[~ones], earlier[ones] = ids[: plane.zeros], ids[plane.zeros :] | ids.dtype.type(1 << digit)
            ids = earlier
        return ids

    def __getitem__(self, at: int) -> int:
        found = 0
        for plane in self.planes:
            bit = plane.bit(at)
            at = plane.rank(bit, at) + plane.zeros * bit
            found = found << 1 | bit
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie behind the last plane."""
        first, last = 0, end if token < 1 << len(self.planes) else 0
        for digit, plane in zip(reversed(range(len(self.planes))), self.planes):
            bit = token >> digit & 1
            first, last = (plane.rank(bit, at) + plane.zeros * bit for at in (first, last))
        return first, last

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` stands before ``end``, or at all."""
        first, last = self._range(token, self.length if end is None else end)
        return last - first

    def places(self, token: int) -> np.ndarray:
        """All places of ``token`` in order."""
        first, last = self._range(token, self.length)
        at = np.arange(first, max(first, last))
        for digit, plane in enumerate(reversed(self.planes)):
            bit = token >> digit & 1
            at = plane.select(bit, at - plane.zeros * bit)
        return at


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, asking it only once for frequent pieces.

    Such a tokenizer always cuts texts at the ends of ``PIECES``, so these can be encoded one by one. New words are encoded
    together: each stands on a line of its own and ends before the id of the line end.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # text that looks like a special token is ordinary text
        self.line_end, = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [PIECES.findall(t) for t in texts]
        ids = [list(map(self.known.get, own)) for own in pieces]
        open_ = [n for n, own in enumerate(ids) if None in own]
        fresh = {p for n in open_ for p, i in zip(pieces[n], ids[n]) if i is None}
        blank = [p for p in fresh if p.isspace()]
        found = self.tokenizer.encode_batch_fast(blank, add_special_tokens=False)
        new = self._encode_words([p for p in fresh if not p.isspace()])
        new.update((p, array("I", e.ids).tobytes()) for p, e in zip(blank, found))
        for n in open_:
            ids[n] = [new[p] if i is None else i for p, i in zip(pieces[n], ids[n])]
        short = (p for p in fresh if len(p) <= 50)
        self.known.update((p, new[p]) for p in islice(short, max(0, KEPT_PIECES - len(self.known))))
        return [np.frombuffer(b"".join(own), np.uint32) for own in ids]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        lines = [f"{w}\n" for w in words]
        groups = ["".join(lines[at : at + GROUP]) for at in range(0, len(lines), GROUP)]
        found = array("I")
        for group in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False):
            found.extend(group.ids)
        ends = 4 * np.flatnonzero(np.frombuffer(found, np.uint32) == self.line_end)
        data = found.tobytes()
        return {w: data[start:end] for w, start, end in zip(words, [0, *(ends + 4).tolist()], ends.tolist())}


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str) -> PieceEncoder:
    """The encoder of this Python worker, which serves many tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return PieceEncoder(tokenizer)


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str) -> DataFrame:
    """Writes the ids of every text, each with ``END`` after it, in order of doc_id; returns the files as a table.

    One row is one file: ``part`` and ``start``, its run of files and its first place there; ``doc_ids`` and ``lengths``
    of its documents; ``zeros``, ``planes`` and ``before`` of the wavelet matrix. A null text counts as empty. Documents
    without an id come last, and those that share one go by a digest of their text. ``tokenizer_file`` is a few MB, read where this is
    called and sent to the tasks.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    ordered = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]  # a digest, since the driver gets samples of these
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(
        *ordered).sortWithinPartitions(*ordered)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = worker_encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        doc_ids, texts = [], []

        def file(kind: pa.DataType) -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(texts))
            columns = {
                "part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()),
                "length": pa.array([matrix.length], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(kind)),
                "lengths": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                "zeros": pa.array([[p.zeros for p in matrix.planes]], pa.list_(pa.int64())),
                "planes": pa.array([[p.packed.tobytes() for p in matrix.planes]], pa.list_(pa.binary())),
                "before": pa.array([[p.before.tobytes() for p in matrix.planes]], pa.list_(pa.binary()))}
            return pa.RecordBatch.from_pydict(columns)

        held = 0
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                some = batch.slice(at, ROWS)
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    texts.append(np.append(ids, np.uint32(END)))
                    held += len(texts[-1])
                    if held >= FILE_IDS:
                        yield file(batch.schema.field("doc_id").type)
                        start, held = start + held, 0
                        doc_ids.clear(), texts.clear()
        if texts:
            yield file(batch.schema.field("doc_id").type)

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(write, f"part int, start bigint, length bigint, doc_ids array<{doc_type}>, lengths array<bigint>, "
                    "zeros array<bigint>, planes array<binary>, before array<binary>").write.option(
        "compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)
    return spark.read.parquet(path)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for at in range(len(batch)):
            row = {name: batch[name][at] for name in batch.schema.names}
            bits = lambda name, kind: [np.frombuffer(b.as_buffer(), kind) for b in row[name]]
            planes = map(Plane, bits("planes", np.uint8), bits("before", "<u4"), row["zeros"].as_py())
            yield row, WaveletMatrix(row["length"].as_py(), list(planes))


def read_documents(files: DataFrame) -> DataFrame:
    """Every document of the files: (doc_id, start, n_tokens, ids_crc32), start being the ids of all documents before it.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """
    # One row for each task that wrote files.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = files.groupBy("part").agg(F.sum("length").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            lengths, data = row["lengths"].values.to_numpy(), memoryview(matrix.ids().astype("<u4").tobytes())
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(data[4 * (end - n) : 4 * end]) for n, end in zip(lengths.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"].values, pa.array(ends - lengths + row["start"].as_py() + row["first"].as_py()),
                 pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    doc_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    return files.join(F.broadcast(first), "part").mapInArrow(
        read, f"doc_id {doc_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def find_token(files: DataFrame, token: int) -> DataFrame:
    """Every occurrence of ``token``: (doc_id, place), places counted from 0 in each document. Nothing is unpacked."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            places, ends = matrix.places(token), np.cumsum(row["lengths"].values.to_numpy())
            document = np.searchsorted(ends, places, side="right")
            starts = np.concatenate([[0], ends])[document]
            yield pa.RecordBatch.from_arrays([row["doc_ids"].values.take(pa.array(document)), pa.array(places - starts)],
                                             ["doc_id", "place"])

    doc_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    return files.mapInArrow(find, f"doc_id {doc_type}, place bigint")
