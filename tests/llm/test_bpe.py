"""Encoding and decoding against the tokenizers library."""

import hashlib
import os
import random
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticketlake.llm import bpe

# Made-up texts of what may go wrong at a cut: blanks of all kinds, contractions, control characters.
PARTS = [" ", "  ", "\n", "\t", "\xa0", "　", " ", "a", "Z", "9", "'s", "'", "!", "é", "日", "\x1c", "\x85",
         "<|endoftext|>", "😀", "́", "the"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fragments_encode_like_the_whole_text(path):
    library = Tokenizer.from_file(path)
    vocabulary = bpe.Vocabulary(bpe.read_tokenizer(path))
    cuts, rng = vocabulary.certain_cuts(), random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 40)))
        pieces = list(bpe.fragments(text, cuts, rng.randint(1, 9)))
        assert "".join(pieces) == text
        ids = [i for p in pieces for i in vocabulary.encoding.encode(p, allowed_special="all")]
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_round_trip_of_odd_rows(spark, path):
    rng = random.Random(4)
    texts = [None, "", " ", "word " * 30_000, *("".join(rng.choices(PARTS, k=3000)) for _ in range(20))]
    definition = bpe.read_tokenizer(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    coded = docs.select("doc_id", "text", bpe.encoder(definition)("text").alias("ids"))
    rows = coded.withColumn("decoded", bpe.decoder(definition)("ids")).collect()
    assert len(rows) == len(texts)
    assert all(r["decoded"] == (r["text"] or "") for r in rows)
    assert coded.where(F.col("doc_id") < 0).count() == 0


def test_sizes_and_digests_are_those_of_the_library(spark, path):
    library, rng = Tokenizer.from_file(path), random.Random(6)
    texts = [None, "", " " * 2_000_000, "a" + "\n" * 2_000_000 + "b", " \t" * 60_000 + "<|endoftext|>" + " " * 60_000 + "b c",
             *("".join(rng.choices(PARTS, k=2000)) for _ in range(20))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", bpe.round_trip(bpe.read_tokenizer(path))("text").alias("coded")).collect()
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(row["coded"]) == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                                       hashlib.sha256(decoded.encode()).hexdigest())


def test_ids_out_of_merge_order_are_refused(path):
    definition = bpe.read_tokenizer(path)
    first, second = definition.index('"Ġt"'), definition.index('"Ġa"')
    swapped = definition[:first] + '"Ġa"' + definition[first + 4:second] + '"Ġt"' + definition[second + 4:]
    with pytest.raises(ValueError):
        bpe.Vocabulary(swapped)
