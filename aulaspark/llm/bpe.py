"""Byte-level BPE encoding and decoding of whole texts.

The merges of a vocabulary are compiled, as texts need them, into a finite-state transducer. Between two bytes its
state is what the rest of the text can still change: the last token that is certain and the bytes after it. Reading a
byte leads to another state and emits the tokens that every continuation shares. No token is longer than the longest
one in the vocabulary, so a state holds a few bytes however long a word is, and encoding takes time in proportion to
the text. States and transitions are kept once found, up to a limit; what comes first is what comes often.

Texts are first cut by the vocabulary's split pattern; merges never cross a cut.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MAX_STATES = 50_000
MAX_PAIRS = 500_000
MAX_PIECES = 300_000
ROWS = 256
NEVER = 1 << 62

_SPACE = r"\t-\r \x85\xa0  -     　"
#: Contractions, words, numbers, runs of other signs (each with the space before it), and white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^%s\p{L}\p{N}]+|[%s]+(?![^%s])|[%s]+" % ((_SPACE,) * 4))
#: The same cuts for texts of ASCII letters only, which Python's own engine finds faster.
SPLIT_ASCII = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a file of lines "base64 rank"."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class State:
    """What the text so far leaves open.

    ``open`` holds the bytes after the last certain token. ``last`` gives, for each length of ``open`` from 0, the
    last token of the encoding that ends there (-1 before the first token), and ``starts`` the lengths at which a
    token may still begin that is not complete yet.
    """

    __slots__ = ("open", "last", "starts", "following", "rest")

    def __init__(self, open_: bytes, last: list[int], starts: list[int]):
        self.open, self.last, self.starts = open_, last, starts
        self.following: dict[int, tuple[State, tuple[int, ...]]] = {}
        self.rest: tuple[int, ...] | None = None


class Transducer:
    """Encodes pieces of text with ``ranks``, whose lower numbers merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.lengths = {i: len(t) for t, i in ranks.items()}
        self.beginnings = {t[:n] for t in ranks for n in range(1, len(t))}
        self.edges: dict[tuple[int, int], list[tuple[bytes, int, int]]] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.start = State(b"", [-1], [0])
        self.states: dict[tuple[int, bytes], State] = {(-1, b""): self.start}
        self.adjacent: dict[tuple[int, int], bool] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge completes a token; None for a single byte."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """What stands at the left (0) or right (1) edge of a token while its bytes merge.

        Each part comes with its own rank, when it appears, and the rank of the merge that takes it up.
        """
        if (token, side) not in self.edges:
            part, until, out = self.tokens[token], NEVER, []
            while True:
                out.append((part, self.ranks[part] if len(part) > 1 else -1, until))
                halves = self.halves(part)
                if halves is None:
                    break
                part, until = halves[side], self.ranks[part]
            self.edges[token, side] = out
        return self.edges[token, side]

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: nothing).

        It cannot if two parts that face each other at some time have a merge of lower rank than those that take them
        up; of equal ranks, the merge further left comes first.
        """
        if before < 0:
            return True
        key = (before, token)
        if (fit := self.adjacent.get(key)) is None:
            fit = not any(
                (rank := self.ranks.get(left + right)) is not None
                and rank < until and rank <= ends and max(born, appears) < min(until, ends)
                for left, born, until in self.edge(before, 1) for right, appears, ends in self.edge(token, 0)
            )
            if len(self.adjacent) < MAX_PAIRS:
                self.adjacent[key] = fit
        return fit

    def tokens_between(self, last: list[int], begin: int, end: int) -> tuple[int, ...]:
        """The tokens of the encoding that ends at ``end``, from ``begin`` on."""
        out = []
        while end > begin:
            out.append(last[end])
            end -= self.lengths[last[end]]
        return tuple(reversed(out))

    def step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """The state after ``byte`` and the tokens that are certain by then."""
        data, last, token, starts = state.open + bytes((byte,)), state.last, None, []
        for start in state.starts:
            part = data[start:]
            if token is None and part in self.ranks and self.fits(last[start], self.ranks[part]):
                token = self.ranks[part]
            if part in self.beginnings:
                starts.append(start)
        if token is None:
            raise ValueError(f"the vocabulary cannot encode the bytes {data!r}")
        last = [*last, token]
        starts.append(len(data))
        # Every continuation goes on from one of the starts: the cuts that all their encodings share are certain.
        certain = starts[0]
        for cut in starts[1:]:
            while cut != certain:
                if cut > certain:
                    cut -= self.lengths[last[cut]]
                else:
                    certain -= self.lengths[last[certain]]
        key = (last[certain], data[certain:])
        emitted = self.tokens_between(last, 0, certain) if certain else ()
        if (then := self.states.get(key)) is None:
            then = self.states[key] = State(key[1], last[certain:], [i - certain for i in starts])
        state.following[byte] = out = (then, emitted)
        return out

    def follow(self, state: State, more: bytes) -> tuple[int, ...]:
        """The tokens from ``state`` to the end of a piece, without new states.

        Rare pieces go this way once the limit of states is reached. It follows the open starts as ``step`` does, but
        leaves the choice of certain tokens to the end.
        """
        data, last, starts = state.open + more, [*state.last], state.starts
        ranks, beginnings, fits = self.ranks, self.beginnings, self.fits
        for end in range(len(state.open) + 1, len(data) + 1):
            token, still = None, []
            for start in starts:
                part = data[start:end]
                if token is None and (rank := ranks.get(part)) is not None and fits(last[start], rank):
                    token = rank
                if part in beginnings:
                    still.append(start)
            if token is None:
                raise ValueError(f"the vocabulary cannot encode the bytes {data!r}")
            last.append(token)
            still.append(end)
            starts = still
        return self.tokens_between(last, 0, len(data))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of one piece. A piece that is a token itself stays whole."""
        data = piece.encode()
        if (whole := self.ranks.get(data)) is not None:
            return (whole,)
        state, out = self.start, []
        for at, byte in enumerate(data):
            if (known := state.following.get(byte)) is None:
                if len(self.states) >= MAX_STATES:
                    return (*out, *self.follow(state, data[at:]))
                known = self.step(state, byte)
            state, emitted = known
            if emitted:
                out.extend(emitted)
        if state.rest is None:
            state.rest = self.tokens_between(state.last, 0, len(state.open))
        return (*out, *state.rest)

    def encode(self, text: str) -> array:
        """Token ids of a whole text."""
        cut = (SPLIT_ASCII if text.isascii() else SPLIT).findall(text)
        ids = list(map(self.pieces.get, cut))
        if None in ids:
            own = {piece: self.encode_piece(piece) for piece, found in zip(cut, ids) if found is None}
            self.pieces.update(islice(own.items(), MAX_PIECES - len(self.pieces)))
            ids = [own[piece] if found is None else found for piece, found in zip(cut, ids)]
        return array("I", chain.from_iterable(ids))

    def decode(self, ids: Iterable[int], chunk: int = 4096) -> Iterator[str]:
        """The text of ``ids`` in parts. Characters that tokens cut are joined by an incremental UTF-8 decoder."""
        decoder, ids = codecs.getincrementaldecoder("utf-8")("replace"), list(ids)
        for at in range(0, len(ids), chunk):
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, ids[at : at + chunk])))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=1)
def worker_transducer(ranks_file: bytes) -> Transducer:
    """The transducer of this Python worker. Spark gives a worker many tasks; what one finds serves the next."""
    return Transducer(read_ranks(ranks_file))


def little_endian(ids: array) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_documents(documents: DataFrame, ranks_file: str, keep_ids: bool = True) -> DataFrame:
    """Adds to every row of ``documents`` its tokens and what they decode to.

    ``token_ids`` array<int> (only with ``keep_ids``), ``n_tokens`` long, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes) replace earlier columns of these names.
    A null text counts as empty and has no tokens. ``ranks_file`` is read where this is called and sent to the tasks;
    a vocabulary is a few MB at most.
    """
    with open(ranks_file, "rb") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())
    kinds = {"token_ids": "array<int>", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    added = [n for n in kinds if keep_ids or n != "token_ids"]
    kept = documents.select(*[c for c in documents.columns if c not in kinds])
    schema = T.StructType([*kept.schema.fields, *(T.StructField(n, T.DataType.fromDDL(kinds[n])) for n in added)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = worker_transducer(shared.value)
        gc.set_threshold(1_000_000)  # the states stay: looking through them again and again finds nothing to free
        for batch in batches:
            for at in range(0, len(batch), ROWS):  # few rows at a time: their ids take as much memory as their texts
                part = batch.slice(at, ROWS)
                ids, digests = [], []
                for text in part.column("text"):
                    own = transducer.encode(text.as_py() or "")
                    decoded = hashlib.sha256()
                    for piece in transducer.decode(own):
                        decoded.update(piece.encode())
                    ids.append(np.array(own, np.int32) if keep_ids else None)
                    digests.append((len(own), hashlib.sha256(little_endian(own)).hexdigest(), decoded.hexdigest()))
                columns = [pa.array(ids, pa.list_(pa.int32()))] * keep_ids + [
                    pa.array(c, kind) for c, kind in zip(zip(*digests), (pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    return kept.mapInArrow(encode, schema)
