"""Exact token counts at every prefix of a text.

Questions such as "how many tokens are in the first 3,000 characters?" or "how
much text fits 512 tokens?" are then answered by a lookup, without encoding
the text again.

The count of a prefix follows from a shorter one: in byte-pair encoding, the
last token of a prefix is the one vocabulary entry that ends there and that the
merges would leave standing after the last token of what comes before it. One
pass over the bytes finds it at every position, also in a long run without white
space. Prefix counts of white-space-delimited chunks are remembered in a bounded
table; a text's counts are those of its chunks, one after the other."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_rows, read_table, texts_of
from .encoding import (SPACE, SPACED_CHUNK, TABLE_ENTRIES, byte_letters, chunking, load_tokenizer,
                       tokenizer_path)

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 512
# Parts of a chunk whose tokens depend on nothing else: an apostrophe ending
# such as 's, or white space with the letters, digits or other characters after it.
UNIT = regex.compile(
    rf"(?P<space>(?:[{SPACE}]*[^ \P{{White_Space}}])?)(?P<ending>'(?:s|t|re|ve|m|ll|d))"
    rf"|(?P<space>[{SPACE}]*)(?P<body>\p{{L}}+|\p{{N}}+|[^{SPACE}\p{{L}}\p{{N}}]+)"
    rf"|(?P<space>[{SPACE}]+)")

# The common case of a word with or without a blank before and marks after it.
PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?$%&*#]*)")


class PrefixCounter:
    """Token counts at every character of a text, for byte-level BPE files."""

    def __init__(self, path: str, entries: int = TABLE_ENTRIES):
        self.tokenizer = load_tokenizer(path)
        if chunking(self.tokenizer) != "spaced":
            raise ValueError(f"{path} is no byte-level BPE that keeps white space")
        self.model = self.tokenizer.model
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = frozenset(self.tokenizer.get_vocab(with_added_tokens=False))
        self.longest = max(map(len, self.vocabulary))
        self.letters = byte_letters()
        self.entries = entries
        self.pairs: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.steps: dict[str, bytes] = {}

    def increments(self, text: str) -> np.ndarray:
        """How the count changes with each character; its running sum is the
        token count of every prefix."""
        out = []
        while found := min(((text.find(s), s) for s in self.specials if s in text), default=None):
            end = found[0] + len(found[1])
            out.append(self._to_special(text[:end], found[0]))
            text = text[end:]
        return np.concatenate([*out, self._plain(text)])

    def _plain(self, text: str) -> np.ndarray:
        """The changes in a text without special tokens."""
        for table in (self.steps, self.pieces, self.pairs):
            if len(table) > self.entries:
                table.clear()
        steps, out = self.steps, []
        for chunk in SPACED_CHUNK.findall(text):
            step = steps.get(chunk)
            if step is None:
                step = steps[chunk] = self._chunk(chunk)
            out.append(step)
        return np.frombuffer(b"".join(out), np.int8)

    def _to_special(self, text: str, at: int) -> np.ndarray:
        """The changes in a text that ends with a special token's string, which starts
        at ``at``. It counts as one token once it is complete. Before that its
        characters are ordinary text."""
        before = np.cumsum(self._plain(text[:-1]), dtype=np.int64)
        closed = int(before[at - 1]) + 1 if at else 1
        return np.append(np.diff(before, prepend=0), closed - (before[-1] if len(before) else 0))

    def _chunk(self, chunk: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(chunk)
        if plain:
            return self._piece(plain[1]) + (self._piece(plain[2]) if plain[2] else b"")
        return b"".join(map(self._unit, UNIT.finditer(chunk)))

    def _unit(self, unit: regex.Match) -> bytes:
        space, ending, body = unit["space"] or "", unit["ending"], unit["body"] or ""
        if ending:
            own = b"\x01" * (len(ending) - 1)
            own += signed(tokens_in(self._piece(ending)) - len(own))
        else:
            own = self._piece(body) if body else b""
        if not space or not (ending or body):
            return (self._piece(space) if space else b"") + own
        if space == " ":
            return self._piece(" " + body)
        # White space before text: its last character stands apart from the
        # others, and a blank joins the text.
        run = self._piece(space)
        apart = tokens_in(self._piece(space[:-1])) if len(space) > 1 else 0
        if space[-1] == " ":
            own = self._piece(" " + body)
            first, rest = own[:1], own[1:]
        else:
            first, rest = self._piece(space[-1]), own
        moved = apart + tokens_in(first) - tokens_in(run)
        return run + signed(moved + tokens_in(rest[:1])) + rest[1:]

    def _piece(self, piece: str) -> bytes:
        """Count changes per character of a piece without inner boundaries."""
        known = self.pieces.get(piece)
        if known is not None:
            return known
        letters = "".join([self.letters[b] for b in piece.encode("utf-8", "replace")])
        vocabulary, pairs, longest = self.vocabulary, self.pairs, self.longest
        last, count = [""], [0]
        for end in range(1, len(letters) + 1):
            for at in range(end - longest if end > longest else 0, end):
                token = letters[at:end]
                if token in vocabulary:
                    pair = last[at], token
                    stands = pairs.get(pair)
                    if stands is None:
                        stands = pairs[pair] = self._stands(*pair)
                    if stands:
                        last.append(token)
                        count.append(count[at] + 1)
                        break
        if len(letters) != len(piece):
            ends = accumulate(len(c.encode("utf-8", "replace")) for c in piece)
            count = [0, *(count[e] for e in ends)]
        steps = self.pieces[piece] = bytes([(b - a) & 255 for a, b in pairwise(count)])
        return steps

    def _stands(self, before: str, token: str) -> bool:
        """Whether the merges leave ``token`` as it is right after ``before``."""
        tokens = [t.value for t in self.model.tokenize(before + token)]
        return tokens == ([before, token] if before else [token])


@lru_cache(maxsize=1)
def worker_counter(path: str) -> PrefixCounter:
    """The counter of this Python process, kept for the later tasks of a reused worker."""
    return PrefixCounter(path)


def signed(change: int) -> bytes:
    """One count change as a signed byte."""
    return change.to_bytes(1, signed=True)


def tokens_in(steps: bytes) -> int:
    """The sum of signed bytes."""
    return sum(steps) - 256 * sum(b > 127 for b in steps)


def tokens_before(increments: bytes, n_chars: int) -> int:
    """Token count of the first ``n_chars`` characters, from stored increments."""
    return int(np.frombuffer(increments, np.int8)[:n_chars].sum(dtype=np.int64))


def longest_prefix(increments: np.ndarray, limit: int) -> int:
    """Characters of the longest prefix of at most ``limit`` tokens."""
    fits = np.flatnonzero(np.cumsum(increments, dtype=np.int64) <= limit)
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT,
                        keep_increments: bool = True) -> DataFrame:
    """Token counts of every text and of all its prefixes.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``fitting_chars`` (characters
    of the longest prefix of at most ``limit`` tokens) and, unless switched off,
    ``increments`` (one signed byte per character, see ``tokens_before``). NULL and
    empty texts have no tokens. Every input row gives one row, repeated rows too."""
    def start():
        counter = worker_counter(tokenizer)

        def step(rows: dict) -> dict:
            counts = [counter.increments(t) for t in rows["text"]]
            return {"doc_id": rows["doc_id"],
                    "n_bytes": [len(t.encode("utf-8", "replace")) for t in rows["text"]],
                    "n_tokens": [int(c.sum(dtype=np.int64)) for c in counts],
                    "fitting_chars": [longest_prefix(c, limit) for c in counts],
                    "increments": [c.astype(np.int8).tobytes() if keep_increments else None
                                   for c in counts]}
        return step

    return map_rows(texts_of(docs), "doc_id long, n_bytes long, n_tokens long, "
                    "fitting_chars long, increments binary", start)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a 512-token budget."""
    counts = prefix_token_counts(read_table(spark, tables_dir, "documents"),
                                 tokenizer_path(TOKENIZER), keep_increments=False)
    return counts.select("doc_id", "n_bytes", "n_tokens",
                         (F.col("n_tokens") > LIMIT).alias("over_limit"), "fitting_chars")
