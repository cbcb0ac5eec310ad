"""Personal data and secrets against Python's regular expressions. All of them are made up."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from starmart.llm import personal_data, secrets
from starmart.llm.spans import apart


def digits(s):
    return re.sub("[^0-9]", "", s)


def luhn(s):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(s))) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15),
}
SECRET = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[1]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def expected(patterns, text):
    return {(k, m.start(), m.end()) for k, (p, ok) in patterns.items() for m in re.finditer(p, text or "") if ok(m)}


def scrambled(seed):
    parts = ["a@b.c", "+1 2", "555-", "4111111111111111", " ", ".", "1.2.3.4", "255", "_x", "@", "9", "(", "😀", "\n", "token=", "AKIA", "AB12CD34", "abcdef012345"]
    rng = random.Random(seed)
    return "".join(rng.choice(parts) for _ in range(rng.randrange(60)))


def test_random_keys_of_letters_only(spark):
    """Made-up keys without a digit, among long words."""
    rng = random.Random(12)
    keys = ["".join(rng.choice(secrets.ALPHABETS["base64"][:52]) for _ in range(40)) for _ in range(40)]
    keys += ["".join(rng.choice(secrets.ALPHABETS["base32"][:26]) for _ in range(24)) for _ in range(40)]
    words = ["-".join(rng.choice(["letter", "garden", "window", "summer"]) for _ in range(6)) for _ in range(80)]
    table = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + words)], "doc_id long, text string")
    candidates = secrets.with_candidates(table)
    found = {r.doc_id for r in secrets.with_spans(candidates, secrets.dismissal_steps(candidates)).collect() if r.spans}
    assert len(found & set(range(80))) >= 72 and len(found - set(range(80))) <= 8


def test_overlapping_personal_data_goes_whole(spark):
    """A made-up number joined to a made-up address, and texts that are cut into several parts."""
    texts = ["call +49 170-1234567.mueller@firma.example now", "😀é" * 1500 + " a@b.example " + "x" * 2500 + " c@d.example"]
    rows = personal_data.redact_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert rows[0].text == "call <PHONE> now"
    assert rows[1].text == "😀é" * 1500 + " <EMAIL> " + "x" * 2500 + " <EMAIL>"


def test_spans_apart_from_others(spark):
    """Against a comparison of every two spans."""
    rng, rows = random.Random(6), []
    for i in range(200):
        spans = lambda n: [(a, a + rng.randrange(1, 12)) for a in (rng.randrange(300) for _ in range(rng.randrange(n)))]
        rows.append((i, spans(40), spans(20)))
    kind = "array<struct<start: long, end: long>>"
    table = spark.createDataFrame(rows, f"i int, spans {kind}, others {kind}")
    for row in table.withColumn("kept", apart(F.col("spans"), F.col("others"))).collect():
        assert row.kept == [s for s in row.spans if not any(o.start < s.end and s.start < o.end for o in row.others)]


def test_a_long_text_full_of_matches(spark):
    """A megabyte of made-up card numbers and hex strings takes seconds, not hours."""
    rng = random.Random(9)
    numbers = " x ".join("".join(rng.choice("0123456789") for _ in range(16)) for _ in range(50_000))
    strings = " ".join("".join(rng.choice("0123456789abcdef") for _ in range(24)) for _ in range(40_000))
    table = spark.createDataFrame([(0, numbers), (1, strings)], "doc_id long, text string")
    started = time.monotonic()
    for module, patterns in ((personal_data, PERSONAL), (secrets, SECRET)):
        for row in module.with_candidates(table).select("text", "candidates" if module is personal_data else "base").collect():
            spans = row[1] if module is secrets else [s for s in row[1] if s.base]
            assert {(s.kind, s.start, s.end) for s in spans} == expected(patterns, row.text)
    assert "<CARD>" in personal_data.redact_documents(table).first().text
    assert time.monotonic() - started < 120
