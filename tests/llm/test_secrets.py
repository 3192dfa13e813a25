"""Secret spans against a plain Python version; all credentials are made up for the test."""

import math
import random
import re
import time
from collections import Counter

import pytest

from ledgerflow.llm import secrets


def plain(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text, re.ASCII) if len(m[1]) >= 8]
    found += [(m.start(), kind, m.end()) for kind, p in ((1, r"AKIA[A-Z0-9]+"), (2, r"[0-9a-f]+")) for m in re.finditer(p, text) if len(m[0]) >= 16 * kind]
    known = {i for a, _, b in found for i in range(a, b)}
    for m in re.finditer(r"[A-Za-z0-9+/_=-]{20,}", text):
        if set(range(m.start(), m.end())) <= known or re.search(secrets.ALLOWED, m[0]):
            continue
        entropy = max(-sum(n / 20 * math.log2(n / 20) for n in Counter(m[0][i:i + 20]).values()) for i in range(len(m[0]) - 19))
        if entropy >= next(bits for p, bits in secrets.LEAST_BITS.items() if re.search(p, m[0])) - 1e-9:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def made_up_texts():
    rng = random.Random(4)
    letters = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdefghijklmnopqrstuvwxyzABCDEF0123456789+/_=-", "ab1", "été x1"]
    parts = ["token=", "api_key: '", "AKIA", " ", "\n", "password = ", "/usr/lib/python3/site-packages/x1", "."]
    texts = ["", " ", "é" * 50]
    for _ in range(300):
        texts.append("".join(rng.choice(parts) + "".join(rng.choices(rng.choice(letters), k=rng.choice([3, 9, 19, 20, 21, 33, 70])))
                             for _ in range(rng.randrange(1, 9))))
    return [*texts, " ".join(f"{rng.getrandbits(160):040x}" for _ in range(700))]


def test_spans_equal_a_plain_version(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secrets.find_secrets(rows).collect():
        assert [(s["start"], s["kind"], s["end"]) for s in r["secrets"]] == plain(texts[r["doc_id"]]), texts[r["doc_id"]]


@pytest.mark.parametrize("text", ["".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz0123456789+/ABC", k=100_000)),
                                  " ".join(f"{i * 7919:032x}{i:08x}" for i in range(20_000))], ids=["one long string", "many spans"])
def test_time_grows_with_length_only(spark, text):
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    found.collect()
    start = time.time()
    assert len(found.first()["secrets"]) in (1, 20_000)
    assert time.time() - start < 20  # a step that copies or splits the whole text takes minutes
