"""Byte-level BPE encoding and decoding with state machines.

Merging pairs by rank gives one result that can also be found from left to right:
tokens stand next to each other exactly if merging the two alone leaves both as they
are. ``Transducer`` follows every token that could still be under way at the current
byte, and hands tokens out as soon as all of these continuations share them, which is
at most the longest token's length later. What it has to know about the past is one
state. States and steps are built when a text first needs them and then kept, so that
most bytes cost one look-up.

Decoding is a state machine as well: its states are the bytes of a character that is
not complete yet, its steps are whole tokens. Text can so be decoded as ids arrive."""

from __future__ import annotations

import base64
import codecs
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_rows, read_table, texts_of
from .encoding import SPACED_CHUNK, tokenizer_path

RANKS = "byte_bpe_multi_50k.tiktoken"
# What the vocabulary's texts are cut into before merging; no token crosses a cut.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The common piece that needs no splitting.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Bounds of what a Python worker keeps: steps between states, and characters of chunks.
# Together they take about 500 MB at most. Longer chunks are not kept.
MAX_STEPS = 1_000_000
MAX_CHUNK_CHARS = 4_000_000
LONGEST_CHUNK = 64


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, which are also the merge order, from a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merges(piece: bytes, ranks: dict[bytes, int]) -> Iterator[tuple[int, list[bytes]]]:
    """The parts of a short piece after each merge, with the merge's rank, by the
    definition: the neighbours of lowest rank merge, the first of equals, until no
    neighbours form a token."""
    parts, rank = [piece[i:i + 1] for i in range(len(piece))], -1
    while parts:
        yield rank, list(parts)
        rank, at = min(((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))),
                       default=(len(ranks), 0))
        if rank == len(ranks):
            return
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


class Transducer:
    """Turns a piece of bytes into token ids (little-endian, 16 or 32 bits), byte by byte.

    A state is a number. It stands for the last token handed out and the continuations
    that are still open: for each the tokens since then and the bytes of the token under
    way. The last continuation has none under way; it is the result if the piece ends."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.dtype = np.dtype("<u2" if max(ranks.values()) < 1 << 16 else "<u4")
        self.codes = {token: rank.to_bytes(self.dtype.itemsize, "little") for token, rank in ranks.items()}
        self.beginnings = frozenset(token[:n] for token in ranks for n in range(1, len(token)))
        self.edges: dict[bytes, tuple[list, list]] = {}
        self.forget()

    def forget(self) -> None:
        """Start again without states."""
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.steps: dict[int, tuple[int, bytes]] = {}
        self.pairs: dict[bytes, dict[bytes, bool]] = {}
        self.state(b"", (((), b""),))

    def ids(self, tokens: Iterable[bytes]) -> bytes:
        return b"".join([self.codes[t] for t in tokens])

    def state(self, before: bytes, continuations: tuple) -> int:
        """The number of a state."""
        key = before, continuations
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
        return number

    def step(self, state: int, byte: int) -> tuple[int, bytes]:
        """The state after one more byte, and the ids that are certain by then."""
        before, continuations = self.states[state]
        after, ended, read = [], None, bytes((byte,))
        for tokens, begun in continuations:
            part = begun + read
            if part in self.beginnings:
                after.append((tokens, part))
            if ended is None and part in self.ranks and self.stand(tokens[-1] if tokens else before, part):
                ended = (*tokens, part)
        if ended is None:
            raise ValueError(f"no token can end after {continuations!r} and {read!r}")
        certain = len(ended)
        for tokens, _ in after:
            certain = min(certain, len(tokens))
            while tokens[:certain] != ended[:certain]:
                certain -= 1
        if certain:
            before = ended[certain - 1]
            after = [(tokens[certain:], part) for tokens, part in after]
        after.append((ended[certain:], b""))
        if all(tokens for tokens, _ in after):
            before = b""
        found = self.steps[state << 8 | byte] = self.state(before, tuple(after)), self.ids(ended[:certain])
        return found

    def stand(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves both tokens as they are when they are neighbours: no
        part at the end of the left one ever merges with one at the start of the right."""
        known = self.pairs.setdefault(left, {})
        if right not in known:
            known[right] = not self.merge_across(left, right)
        return known[right]

    def merge_across(self, left: bytes, right: bytes) -> bool:
        """Whether a part at the end of ``left`` merges with one at the start of ``right``
        while both are there."""
        for a, until_a in self.edge(left)[1]:
            for b, until_b in self.edge(right)[0]:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < until_a and rank <= until_b:
                    return True
        return False

    def edge(self, token: bytes) -> tuple[list, list]:
        """The parts that stand first and last in a token while it is merged, each with
        the rank of the merge that ends it."""
        if token not in self.edges:
            steps = list(merges(token, self.ranks))
            never = len(self.ranks)
            sides = []
            for side in (0, -1):
                parts = []
                for rank, now in steps:
                    if parts and parts[-1][0] != now[side]:
                        parts[-1] = parts[-1][0], rank
                    if not parts or parts[-1][0] != now[side]:
                        parts.append((now[side], never))
                sides.append(parts)
            self.edges[token] = tuple(sides)
        return self.edges[token]

    def encode(self, piece: bytes) -> bytes:
        """The ids of one piece."""
        whole = self.codes.get(piece)
        if whole is not None:
            return whole
        if len(self.steps) > MAX_STEPS:
            self.forget()
        state, out, steps = 0, [], self.steps
        for byte in piece:
            step = steps.get(state << 8 | byte)
            state, certain = step if step else self.step(state, byte)
            if certain:
                out.append(certain)
        out.append(self.ids(self.states[state][1][-1][0]))
        return b"".join(out)


class ChunkTable(dict):
    """Ids of white space and the characters up to the next white space, worked out when
    first asked for. Tokens never reach from one such chunk into the next. The table is
    emptied when its texts exceed a bound, and never keeps long ones."""

    def __init__(self, transducer: Transducer, split: str = SPLIT):
        super().__init__()
        self.transducer, self.pieces, self.chars = transducer, regex.compile(split).findall, 0

    def __missing__(self, chunk: str) -> bytes:
        encode = self.transducer.encode
        ids = encode(chunk.encode("utf-8", "replace")) if PLAIN_WORD.fullmatch(chunk) else b"".join(
            [encode(piece.encode("utf-8", "replace")) for piece in self.pieces(chunk)])
        if len(chunk) <= LONGEST_CHUNK:
            if self.chars > MAX_CHUNK_CHARS:
                self.clear()
                self.chars = 0
            self[chunk] = ids
            self.chars += len(chunk)
        return ids


class Unfinished(dict):
    """The bytes of a character that is not complete yet. Maps a token id to the text that
    it completes and what is unfinished after it."""
    __slots__ = ("decoder", "start")

    def __init__(self, decoder: StreamDecoder, start: bytes):
        self.decoder, self.start = decoder, start

    def __missing__(self, token: int) -> tuple[str, Unfinished]:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        machine.setstate((self.start, 0))
        text = machine.decode(self.decoder.tokens[token])
        step = self[token] = text, self.decoder.unfinished(machine.getstate()[0])
        return step


class StreamDecoder:
    """Decodes ids as they arrive. Bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[bytes, Unfinished] = {}

    def unfinished(self, start: bytes) -> Unfinished:
        if start not in self.known:
            self.known[start] = Unfinished(self, start)
        return self.known[start]

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text that each id completes, and at the end what an unfinished character leaves."""
        state = self.unfinished(b"")
        for token in ids:
            text, state = state[token]
            yield text
        yield state.start.decode("utf-8", "replace")


class ByteEncoder:
    """Token ids of whole texts for one rank file."""

    def __init__(self, path: str):
        self.transducer = Transducer(load_ranks(path))
        self.chunks = ChunkTable(self.transducer)

    def encode(self, text: str) -> np.ndarray:
        ids = b"".join(map(self.chunks.__getitem__, SPACED_CHUNK.findall(text)))
        return np.frombuffer(ids, self.transducer.dtype)


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> ByteEncoder:
    """The encoder of this Python process. Workers are reused, so that later tasks find the
    tables of earlier ones."""
    return ByteEncoder(path)


@lru_cache(maxsize=1)
def worker_decoder(path: str) -> StreamDecoder:
    """The decoder of this Python process."""
    return StreamDecoder(load_ranks(path))


def encode_texts(docs: DataFrame, ranks: str, decoded: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every
    text, by the rank file ``ranks``. Strings of special tokens are ordinary text. NULL and
    empty texts have no ids. Every input row gives one row, with a NULL or repeated id too.
    With ``decoded``, column ``text`` holds what the ids decode to, as a check."""
    def start():
        encoder, decoder = worker_encoder(ranks), worker_decoder(ranks) if decoded else None

        def step(rows: dict) -> dict:
            ids = [encoder.encode(text) for text in rows["text"]]
            out = {"doc_id": rows["doc_id"], "n_tokens": list(map(len, ids)),
                   "ids": [i.astype("<u4").tobytes() for i in ids]}
            return out | {"text": ["".join(decoder.decode(i.tolist())) for i in ids]} if decoded else out
        return step

    return map_rows(texts_of(docs), "doc_id long, n_tokens long, ids binary" + ", text string" * decoded, start)


def decode_texts(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` of rows as ``encode_texts`` gives them.
    NULL ids give an empty text, and bytes that are no UTF-8 give U+FFFD."""
    def start():
        decoder = worker_decoder(ranks)

        def step(rows: dict) -> dict:
            return rows | {"text": ["".join(decoder.decode(np.frombuffer(ids or b"", "<u4").tolist()))
                                    for ids in rows["ids"]]}
        return step

    return map_rows(encoded.select("doc_id", "ids"), "doc_id long, ids binary, text string", start)


def coded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: token counts, with digests of the ids and
    of the decoded bytes that show whether another run or library agrees."""
    coded = encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_path(RANKS), decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
