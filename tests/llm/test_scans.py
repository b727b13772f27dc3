"""Personal data and secrets. All addresses, numbers and tokens here are made up for the tests."""

import random
import re
import time

import numpy as np

from bakehouse.llm import personal_data as pd
from bakehouse.llm import secret_scan as ss


def plain_personal(text):
    """The always-reported kinds by their patterns as they are usually written."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return found + [("phone", *m.span()) for m in phones if 8 <= len(re.findall("[0-9]", m[0])) <= 15]


def test_sure_spans_equal_plain_patterns():
    draw = random.Random(3)
    parts = ["a", "b.c", "@", "@", ".", "com", "-", "_", "%", "+", "1", "12", "255", "300", "4111 1111 1111 1111", "1.2.3.4", "0007", " ", "(", "é", "²", "٣", "\n", "+1 (743) 555-3824"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 14)))
        assert pd.sure_spans(text) == plain_personal(text), text


def test_reliable_labellers_are_recognised():
    draw = np.random.default_rng(1)
    truth = draw.random(20_000) < 0.4
    votes = np.stack([np.where(draw.random(len(truth)) < right, truth, ~truth) + 1 for right in (0.95, 0.8, 0.6)], 1)
    found, cast = pd.vote_probabilities(np.zeros(len(truth), int), votes, np.ones(len(truth)))
    assert np.allclose(cast[:, 1, pd.YES], (0.95, 0.8, 0.6), atol=0.05)
    assert ((found > 0.5) == truth).mean() > 0.93


def test_context_tells_numbers_of_one_form_apart(spark):
    texts = [f"{word} {300 + i}.555.{1000 + i}" for i in range(40) for word in ("call", "phone", "version", "order")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pd.personal_data(docs).collect():
        assert bool(row["spans"]) == texts[row["doc_id"]].startswith(("call", "phone"))


def test_many_spans_take_no_time():
    text = "10.1.2.3 743-555-3824 jo@shop.example\n" * 7000
    started = time.monotonic()
    sure = pd.sure_spans(text)
    assert len(pd.weak_spans(text, sure)) == 7000
    assert time.monotonic() - started < 1


def test_personal_data_of_odd_documents(spark, odd_docs, no_docs):
    texts = ["mail jo@shop.example now", "call (743) 555-3824", "write to jo (at) shop (dot) com", "version 743.555.3824", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in pd.personal_data(docs).collect()}
    assert found[0] == [("email", 5, 20)] and found[4] == []
    assert found[2] == [("address", 9, 31)]
    assert pd.personal_data(odd_docs).filter("size(spans) = 0").count() == odd_docs.count()
    assert pd.personal_data(no_docs).count() == 0


def plain_secrets(text):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_secrets_equal_plain_patterns():
    draw, find = random.Random(3), ss.secret_finder()
    parts = ["password", "PassWd", ":", "=", " ", '"', "'", "abcdef", "ab", "token", "apikey", "API_KEY", "AKIA", "ABCDEFGHIJKLMNOPQRST", "ſecret", "K", "İ", "é", "0123456789abcdef", "secret", ".", "\n"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 14)))
        assert find(text.encode()) == plain_secrets(text), text


def test_checksums_tell_tokens_from_lookalikes():
    body = "a1B2c3D4e5" * 3
    good = "ghp_" + body + ss.checksum(body)
    assert ss.secret_finder()(f"x {good} ghp_{body}000000".encode()) == [("github", 2, 42)]


def test_secrets_of_odd_documents(odd_docs, no_docs):
    assert ss.secrets(odd_docs).filter("size(spans) = 0").count() == odd_docs.count()
    assert ss.secrets(no_docs).count() == 0
