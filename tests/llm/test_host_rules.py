import random
import re

from bakehouse.llm import host_rules as hr
from tests.llm.conftest import prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(text):
    text = text or ""
    words, windows = WORD.findall(text), {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_brute_force(spark, odd_docs):
    draw = random.Random(2)
    texts = ["".join(draw.choice(["a", "b", "cé", "#", " ", " ", "\n", "\n", "\t"]) for _ in range(draw.randint(0, 120))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for frame in (docs, odd_docs):
        got = [tuple(r[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in hr.host_rules(frame).collect()]
        assert sorted(got) == sorted(brute_force(r["text"]) for r in frame.collect())


def test_bad_hosts_fail_and_small_ones_get_the_benefit_of_the_doubt(spark):
    good, bad = prose(60), "too short"
    data = [(f"good{h}", good) for h in range(20) for _ in range(30)] + [("bad", bad)] * 300 + [("bad", good)] + [("small", bad), ("small", good)]
    docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(data)], "doc_id long, text string, source string")
    judged = hr.host_rules(docs)
    assert {r["host"] for r in judged.filter("host_failed").select("host").distinct().collect()} == {"bad"}
    assert judged.filter("kept").count() == 601
    assert judged.filter("kept and (base_failed or host_failed)").isEmpty()


def test_empty_table(no_docs):
    assert hr.host_rules(no_docs).count() == 0
