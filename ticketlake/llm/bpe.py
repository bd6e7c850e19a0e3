"""Byte-level BPE encoding and decoding, split at certain token boundaries.

A byte pair that occurs inside no token of the vocabulary can only lie on a
token boundary.  In a byte-level vocabulary a blank after a non-blank is such a
pair, and the splitting into words never joins the two either, so a text can be
cut there.  The fragments are encoded on their own and their ids concatenated:
the result equals encoding the text in one piece, while no call handles more
than one fragment.

A very long run of blanks is one word to the tokenizer.  It is merged directly,
because the pattern that finds words would step back over all of it.

Null and empty texts have no ids; texts may be of any length.  A task holds one
Arrow batch of texts and the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.session import ship_with_tasks

# Characters with the Unicode property White_Space, which end a word.
BLANKS = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
          "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# How byte-level BPE vocabularies split a text into words before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A fragment ends at the first certain cut after this many characters.
FRAGMENT_CHARS = 4_000

# Runs of blanks from this length on are not given to the pattern.
LONG_RUN = 50_000


def read_tokenizer(path: str) -> str:
    """The JSON text of a byte-level BPE tokenizer file, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    in order from code point 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and added tokens of a tokenizer definition.

    Raises ``ValueError`` where ids do not follow the order of the merges,
    because ids then cannot serve as merge ranks.
    """

    def __init__(self, definition: str):
        import tiktoken

        parsed = json.loads(definition)
        symbols, model = byte_symbols(), parsed["model"]
        ranks = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items()
                 if all(c in symbols for c in token)}
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))]
                  for m in model["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("token ids must follow the order of the merges")
        ranks = {token: i for token, i in ranks.items() if i not in added.values()}
        self.tokens, self.added = list(ranks), tuple(added)
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks,
                                          special_tokens=added)

    def certain_cuts(self) -> re.Pattern:
        """Matches between a non-blank and a blank whose bytes meet inside no token."""
        blank_bytes = {b for c in BLANKS for b in c.encode()}
        inside = {b for token in self.tokens
                  for a, b in zip(token, token[1:]) if a not in blank_bytes}
        cuts = "".join(c for c in BLANKS if c.encode()[0] not in inside)
        return re.compile(f"(?<=[^{BLANKS}])(?=[{cuts}])")

    def text_encoder(self) -> Callable[[str | None], np.ndarray]:
        """A function from a text to its ids."""
        cuts, runs = self.certain_cuts(), re.compile(f"[{BLANKS}]{{{LONG_RUN},}}")
        to_ids, merge = self.encoding.encode_to_numpy, self.encoding._encode_single_piece

        def encode(text: str | None) -> np.ndarray:
            text, parts, start = text or "", [], 0
            for run in runs.finditer(text) if len(text) >= LONG_RUN else ():
                # The last blank of a run belongs to the word after it.
                end = run.end() - (run.end() < len(text) and not text.startswith(self.added, run.end()))
                parts += [to_ids(f, allowed_special="all") for f in fragments(text[start:run.start()], cuts)]
                parts.append(merge(text[run.start():end]))
                start = end
            parts += [to_ids(f, allowed_special="all") for f in fragments(text[start:], cuts)]
            return np.concatenate(parts).astype(np.int32)

        return encode


def fragments(text: str, cuts: re.Pattern, least_chars: int = FRAGMENT_CHARS) -> Iterator[str]:
    """``text`` in pieces of at least ``least_chars``, each ending at a certain cut."""
    start = 0
    while len(text) - start > least_chars and (cut := cuts.search(text, start + least_chars)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encoder(definition: str) -> Callable[[Column | str], Column]:
    """A column function from text to token ids (``array<int>``).

    Added tokens written out in a text get their own id.
    """

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        to_ids = Vocabulary(definition).text_encoder()
        for batch in texts:
            yield pd.Series([to_ids(text) for text in batch], dtype=object)

    return encode


def decoder(definition: str) -> Callable[[Column | str], Column]:
    """A column function from token ids to their text, added tokens included.

    Bytes that are no valid UTF-8 become the replacement character; null ids
    give the empty text.
    """

    @F.pandas_udf(T.StringType())
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        to_bytes = Vocabulary(definition).encoding.decode_bytes
        for batch in ids:
            yield pd.Series([to_bytes([] if row is None else row.tolist()).decode("utf-8", "replace")
                             for row in batch], dtype=object)

    return decode


def round_trip(definition: str) -> Callable[[Column | str], Column]:
    """A column function that encodes a text, decodes the ids and returns the size and digests of both.

    The result is a struct of ``n_tokens``, ``ids_sha256`` (ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (UTF-8).  Only these leave
    the Python worker, one for each task.
    """

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def code(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(definition)
        to_ids, to_bytes = vocabulary.text_encoder(), vocabulary.encoding.decode_bytes
        for batch in texts:
            rows = []
            for ids in map(to_ids, batch):
                decoded = to_bytes(ids.tolist()).decode("utf-8", "replace").encode()
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return code


ship_with_tasks(sys.modules[__name__])
