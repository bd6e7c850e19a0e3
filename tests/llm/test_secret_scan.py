"""Known and random-looking secrets; all credentials here are made up for the test."""

import random
import re

from ticketlake.llm import secret_scan
from ticketlake.llm.corpus import SECRET_RARITY

KINDS = [("assign", re.compile(secret_scan.ASSIGNED), 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
         ("hex", re.compile("[0-9a-f]+"), 0, 32)]


def test_known_spans_match_python(spark):
    rng = random.Random(5)
    parts = ["Token = ", "api_key:", "'password' : \"", "abcdefgh", "abc", "token=token: abcdefghi", " ", "é😀", "\n",
             "AKIAABCDEFGH1234", "AKIAABC", "0123456789abcdef" * 2, "0123456789abcdef", "secret=="]
    docs = [(i, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(300)] + [(300, None), (301, ""), (None, "x")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, known string")
    found = secret_scan.find_secrets(frame, [0.0] * secret_scan.CHARS ** 2)
    texts = dict(docs)
    for row in found.collect():
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, pattern, group, least) in enumerate(KINDS)
                       for m in pattern.finditer(texts[row["doc_id"]] or "") if len(m[group]) >= least)
        assert [tuple(s) for s in row["known"]] == spans and row["random"] == []
    assert secret_scan.find_secrets(frame.limit(0), [0.0] * secret_scan.CHARS ** 2).count() == 0


def test_models_tell_random_strings_from_identifiers(spark):
    words = ["customer", "order", "internal", "configuration", "manager", "response", "handler", "default", "service"]
    rng = random.Random(6)
    name = lambda: "_".join(rng.choices(words, k=4))
    secret = lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=30))
    ordinary = spark.createDataFrame([(name(), 0) for _ in range(500)], "string string, label int")
    weights = secret_scan.train(secret_scan.random_strings(spark, 2000).unionByName(ordinary))
    held_out = [(i, f"é {secret() if i % 2 else name()} end") for i in range(200)]
    found = secret_scan.find_secrets(spark.createDataFrame(held_out, "doc_id long, text string"), weights).collect()
    right = sum((len(r["random"]) == 1) == bool(r["doc_id"] % 2) for r in found)
    assert right >= 198
    assert all((s["start"], s["end"]) == (2, 32) for r in found if r["doc_id"] % 2 for s in r["random"])


def test_identifiers_of_all_documents_are_learnt(spark):
    docs = spark.range(2500).selectExpr("if(id % 5 = 0, null, id) as doc_id", "'name 12' as text")
    assert secret_scan.identifiers(docs).count() == 2500


def test_held_out_strings_of_several_kinds(spark, sf001):
    """Trained on plain prose; paths, names and secrets below are made up for the test."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    weights = secret_scan.train(secret_scan.random_strings(spark, 5000).unionByName(secret_scan.identifiers(docs))
                                .unionByName(secret_scan.numbered_names(spark)))
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    ordinary = ["src/main/java/org/example/App", "/usr/local/share/applications", "getCustomerOrderHistoryById2",
                "backups/2024-05-17/customer_orders", "invoice-2023-11-30-final-version", "AbstractConnectionFactoryBean",
                "reports_2025_q3_summary_table", "home/user/documents/letters2024", "max_number_of_open_connections",
                "this-is-a-rather-long-page-title", "20240517-weekly-status-report", "internal/storage/partition/reader"]
    secrets = ["".join(rng.choices(letters, k=k)) for k in (24, 32, 40) for _ in range(40)]
    rows = [(i, s) for i, s in enumerate(ordinary + secrets)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), weights,
                                     rarity=SECRET_RARITY).collect()
    alarms = [ordinary[r["doc_id"]] for r in found if r["doc_id"] < len(ordinary) and r["random"]]
    missed = [r["doc_id"] for r in found if r["doc_id"] >= len(ordinary) and not r["random"]]
    print(len(alarms), "false alarms", alarms, len(missed), "missed")
    assert len(alarms) <= 1 and len(missed) <= 0.05 * len(secrets)


def test_many_matches_in_one_text(spark):
    """Made-up keys, some of them inside of random strings or around them."""
    rng = random.Random(3)
    parts = ["AKIA" + "A" * 20, "x" * 30, "token=" + "z" * 25, "AKIA" + "B" * 16 + "/" + "c" * 9, "q" * 25 + "AKIA" + "D" * 16,
             "token=aa.bbbbbbbb." + "y" * 22]
    text = " ".join(rng.choices(parts, k=3000))
    # All pairs are likelier in random strings.
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                   [1.0] * secret_scan.CHARS ** 2).first()
    known = [(m.start(), m.end()) for _, pattern, group, least in KINDS for m in pattern.finditer(text) if len(m[group]) >= least]
    covered = bytearray(len(text))
    for start, end in known:
        covered[start:end] = b"x" * (end - start)
    free = [m.span() for m in re.finditer(secret_scan.CANDIDATE, text) if not any(covered[m.start():m.end()])]
    assert len(row["known"]) == len(known) and [(s["start"], s["end"]) for s in row["random"]] == free
