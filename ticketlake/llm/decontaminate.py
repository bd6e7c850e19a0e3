"""Benchmark contamination: test questions and answers that occur in documents.

Both sides are normalised to lower-case words, and words to numbers.  Each item
is cut into blocks half as long as a window, so that every window holds a whole
block.  One Aho-Corasick automaton over the blocks scans each document once; where
a block occurs, its surroundings are compared with the item's to find the
windows.  Places are mapped back to character offsets of the original text.

The automaton has about three states for each word of the benchmark: some 250 MB
for 5 million characters.  It is sent to every task, so a benchmark with more than
``BLOCK_CHARS`` characters is taken in several parts, one scan each.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.session import checkpointed, ship_with_tasks

# Letters A-Z become lower case; digits, a-z and all other scripts stay; the rest separates words.
NORMALISED = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80
                   else 0x20 for b in range(256))
ORIGINAL_WORD = re.compile("[^\\x00-\\x2f\\x3a-\\x40\\x5b-\\x60\\x7b-\\x7f]+")
BLOCK_CHARS = 6_000_000
# Word numbers are written in this base, one character a digit.
DIGIT = 64

SPANS = "array<struct<first_word:bigint,last_word:bigint,start:bigint,end:bigint>>"


def words_of(text: str | None) -> list[bytes]:
    """Normalised words, in UTF-8."""
    return (text or "").encode().translate(NORMALISED).split()


class Passages:
    """All windows of the items, ready to be found in documents.

    An item with fewer words than ``window`` is one window; one without words
    has none.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        from ahocorasick import Automaton

        self.window, self.block = window, (window + 1) // 2
        self.numbers: dict[bytes, int] = {}
        gap = [-1] * window
        words, self.owners, blocks = list(gap), [], {}
        for item, text in items:
            own = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = self.block if len(own) >= window else len(own)
            for at in range(0, len(own) - size + 1, size) if own else ():
                blocks.setdefault(tuple(own[at:at + size]), []).append((len(words) + at, len(self.owners), len(own) < window))
            self.owners.append(item)
            words += own + gap
        self.words = np.array(words, dtype=np.int32)
        # A word is a few characters, each from a range of its own, so that no state has many
        # successors and no match begins inside a word.
        self.digits = next(d for d in range(1, 9) if len(self.numbers) < DIGIT ** d)
        self.codes = {word: self._code(number) for word, number in self.numbers.items()}
        self.automaton = Automaton()
        for block, places in blocks.items():
            self.automaton.add_word("".join(map(self._code, block)), (len(block), np.array(places, dtype=np.int64)))
        if blocks:
            self.automaton.make_automaton()

    def _code(self, number: int) -> str:
        return "".join(chr(DIGIT * place + number // DIGIT ** place % DIGIT) for place in range(self.digits))

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which of a document's words lie inside an occurrence, and the items found."""
        edges, found, code, unknown = None, set(), self.codes.get, self._code(0)
        if not self.codes or not words:
            return np.zeros(0, dtype=bool), found
        reach = self.window - self.block
        for last, (size, places) in self.automaton.iter("".join([code(w, unknown) for w in words])):
            if edges is None:
                padded = np.full(len(words) + 2 * reach, -2, dtype=np.int32)
                padded[reach:reach + len(words)] = [self.numbers.get(w, 0) for w in words]
                edges = np.zeros(len(words) + 1, dtype=np.int64)
            end = last // self.digits
            start, (at, owner, whole) = end - size + 1, places.T
            # Words that agree before and after the block, for all of its places at once.
            before, after = (np.logical_and.accumulate(self.words[at[:, None] + steps] == padded[start + reach + steps], axis=1).sum(axis=1)
                             for steps in (-1 - np.arange(reach), size + np.arange(reach)))
            fits = (whole == 1) | (before + size + after >= self.window)
            for left, right in {(0, 0) if w else (b, a) for b, a, w in zip(before[fits], after[fits], whole[fits])}:
                edges[start - left] += 1
                edges[end + 1 + right] -= 1
            found.update(self.owners[o] for o in owner[fits])
        found.discard(None)
        return (np.zeros(0, dtype=bool) if edges is None else np.cumsum(edges[:-1]) > 0), found


def _spans(hit: np.ndarray, text: str) -> list[dict]:
    """Runs of hit words with their character offsets in the original text."""
    if not hit.any():
        return []
    places = [m.span() for m in ORIGINAL_WORD.finditer(text)]
    change = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"first_word": int(a), "last_word": int(b) - 1, "start": places[a][0], "end": places[b - 1][1]}
            for a, b in zip(change[::2], change[1::2])]


def _scan(batches: Iterator[pd.DataFrame], items: list, window: int, last: bool) -> Iterator[pd.DataFrame]:
    passages = Passages(items, window)
    for batch in batches:
        rows = []
        for text, spans, items in zip(batch["text"], batch["spans"], batch["items"]):
            words = words_of(text)
            hit, found = passages.find(words)
            if len(spans) and not len(hit):
                hit = np.zeros(len(words), dtype=bool)
            for span in spans:
                hit[span["first_word"]:span["last_word"] + 1] = True
            rows.append((len(words), int(hit.sum()), _spans(hit, text or ""), sorted({*items, *found})))
        out = pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])
        out.insert(0, "text", None if last else batch["text"])
        out.insert(0, "id", batch["id"])
        yield out


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(id_col, n_words, n_hit, spans, items)`` per row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of an item's window,
    ``spans`` holds their runs with offsets into the text, and ``items`` the
    ids, as sorted strings, of the items found.  Null texts have no words.
    Items without an id still mark words but are not named; rows with the same
    item id are one item.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).alias("text")).where("text is not null").distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // block_chars))
    block_of = F.pmod(F.xxhash64("text"), F.lit(blocks))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {id_type}, text string, n_words bigint, n_hit bigint, spans {SPANS}, "
              "items array<string>")
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = [(r["item"], r["text"]) for r in items.where(block_of == block).collect()]
        last = block == blocks - 1
        found = found.mapInPandas(lambda batches, part=rows, end=last: _scan(batches, part, window, end), schema)
        if not last:
            found = checkpointed(found)
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "spans", "items")


ship_with_tasks(sys.modules[__name__])
