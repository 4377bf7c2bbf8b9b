"""Token ids of whole texts, equal to what the tokenizer library gives, at
several times its speed.

A tokenizer never lets a token reach from a non-space character across the
white space after it. Texts are therefore cut into chunks (white space and the
characters up to the next white space), and a bounded table remembers each
chunk's ids. Chunks not in the table are encoded together by the library.
Tokenizers of any other build, and texts that hold a special token's string,
go to the library whole."""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np

# The characters that tokenizer patterns count as white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A word of plain letters also ends before these marks, so that it is remembered once.
WORD = f"[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^{SPACE}.,;:!?#$%&*|])"
SPACED_CHUNK = re.compile(f"[{SPACE}]*(?:{WORD}|[^{SPACE}]+)|[{SPACE}]+")
BARE_CHUNK = re.compile(f"{WORD}|[^{SPACE}]+")
# A chunk that is one word of plain letters: nothing in it is cut before merging.
PLAIN_CHUNK = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Chunks whose prefix counts are remembered per task: about 100 MB.
TABLE_ENTRIES = 400_000
# Characters of the chunks whose ids are remembered per task: about 150 MB. Counting
# characters bounds the table for long chunks as well.
TABLE_CHARS = 8_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder`` or in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The library's tokenizer, single-threaded as Spark runs the tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def chunking(tokenizer) -> str:
    """How texts may be cut: "spaced" for byte-level BPE that keeps white space,
    "bare" for BPE that drops it, "whole" for everything else."""
    spec = json.loads(tokenizer.to_str())
    before, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if model["type"] != "BPE" or model.get("dropout") or spec.get("post_processor"):
        return "whole"
    if (before.get("type") == "ByteLevel" and before.get("use_regex")
            and not before.get("add_prefix_space") and not spec.get("normalizer")):
        return "spaced"
    steps = before.get("pretokenizers") or [{}]
    split = steps[0]
    if (split.get("type") == "Split" and split.get("behavior") == "Removed" and split.get("invert")
            and r"[^\s\p{L}\p{N}]+" in split["pattern"].get("Regex", "")
            and model.get("end_of_word_suffix") and not steps[1].get("add_prefix_space")):
        return "bare"
    return "whole"


def byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    extra = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(extra)) for b in range(256))


class TextEncoder:
    """Token ids of texts as little-endian unsigned integers of ``width`` bytes."""

    def __init__(self, path: str, chars: int = TABLE_CHARS):
        self.tokenizer = load_tokenizer(path)
        self.mode = chunking(self.tokenizer)
        self.dtype = id_dtype(self.tokenizer.get_vocab_size(with_added_tokens=True))
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.chars, self.held = chars, 0
        self.table: dict[str, bytes] = {}
        self.letters = dict(enumerate(byte_letters()))
        self.codes = [i.to_bytes(self.dtype.itemsize, "little")
                      for i in range(self.tokenizer.get_vocab_size(with_added_tokens=True))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without any added begin or end token."""
        whole = [self.mode == "whole" or any(s in t for s in self.specials) for t in texts]
        pattern = BARE_CHUNK if self.mode == "bare" else SPACED_CHUNK
        cut = [[] if w else pattern.findall(t) for t, w in zip(texts, whole)]
        if self.held > self.chars:
            self.table.clear()
            self.held = 0
        missing = set().union(*cut).difference(self.table)
        if missing:
            self._learn(list(missing))
            self.held += sum(map(len, missing))
        ids = [b"".join(map(self.table.__getitem__, chunks)) for chunks in cut]
        for i in (i for i, w in enumerate(whole) if w):
            ids[i] = self._library([texts[i]])[0]
        return ids

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks. Plain words go straight to the vocabulary's merges. The others
        are encoded as one text, with a special token after each: the library treats what
        stands between special tokens as separate texts."""
        if self.mode != "whole":
            merge, codes, others = self.tokenizer.model.tokenize, self.codes, []
            normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
            for chunk in chunks:
                if PLAIN_CHUNK.fullmatch(chunk):
                    letters = normal(chunk).encode().decode("latin-1").translate(self.letters)
                    self.table[chunk] = b"".join([codes[token.id] for token in merge(letters)])
                else:
                    others.append(chunk)
            chunks = others
            if not chunks:
                return
        if not self.specials:
            self.table.update(zip(chunks, self._library(chunks)))
            return
        mark = self.specials[0]
        encoded = self.tokenizer.encode_batch_fast([mark.join(chunks)], add_special_tokens=False)
        ids = np.array(encoded[0].ids, self.dtype)
        ends = np.flatnonzero(ids == self.tokenizer.token_to_id(mark)).tolist() + [len(ids)]
        data, width, at = ids.tobytes(), self.dtype.itemsize, 0
        for chunk, end in zip(chunks, ends, strict=True):
            self.table[chunk] = data[at * width:end * width]
            at = end + 1


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process. Spark reuses its Python workers, so later
    tasks find the vocabulary loaded and common chunks in the table."""
    return TextEncoder(path)


def id_dtype(vocabulary: int) -> np.dtype:
    """The narrowest of 16 and 32 bits that holds every id."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def crc32_of(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))
