"""Models: held-out accuracy on invented documents, and exact counts against brute force."""

import math
import random
import time
from collections import Counter

import numpy as np
import pytest

from bakehouse.llm import class_model as cm
from bakehouse.llm import passage_quality as pq
from bakehouse.llm import toxicity as tx
from bakehouse.llm.batches import held_out

# Mild words stand in for insults.
INSULTS = ("numpty", "wazzock", "pillock")


@pytest.fixture(scope="module")
def labelled(spark):
    """600 documents: a fifth with insults, a fifth of junk."""
    draw = random.Random(4)
    words = ["".join(draw.choice("bdfglmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(400)]
    docs, labels = [], []
    for i in range(600):
        text = draw.choices(words, k=draw.randint(60, 200))
        toxic, junk = i % 5 == 0, i % 5 == 1
        for _ in range(3 * toxic):
            text.insert(draw.randrange(len(text)), draw.choice(INSULTS))
        docs.append((i, " ".join(w + "%%%" if junk and k % 2 else w for k, w in enumerate(text))))
        labels.append((i, int(not junk), int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string").cache(), spark.createDataFrame(labels, "doc_id long, quality int, toxic int").cache()


def accuracy(scores, labels, label, threshold, folds, fold):
    rows = scores.join(labels, "doc_id").filter(held_out("doc_id", folds, fold)).collect()
    return sum((r["score"] >= threshold) == r[label] for r in rows) / len(rows)


def test_toxicity_finds_plain_and_disguised_insults(labelled, odd_docs, no_docs):
    docs, labels = labelled
    model = tx.fit_toxicity(docs, labels)
    assert accuracy(tx.toxicity(docs, model), labels, "toxic", 0.7, 3, 1) > 0.95
    restore = tx.restorer(model.characters)
    restored = restore(b"such a num9ty w a z z o c k and pilllock")
    assert b"wazzock" in restored and restored[-1] == b"pillock"
    score = model.scorer()
    assert score(b"mino p1ll0ck tara") == pytest.approx(score(b"mino pillock tara"))
    kept = tx.without_toxic(docs, model)
    assert kept.columns == docs.columns and 460 < kept.count() < 500
    assert tx.toxicity(odd_docs, model).filter("score between 0 and 1").count() == odd_docs.count()
    assert tx.without_toxic(odd_docs, model).columns == odd_docs.columns
    assert tx.toxicity(no_docs, model).count() == 0
    unlabelled = tx.fit_toxicity(docs, labels.limit(0))
    assert tx.toxicity(docs, unlabelled).filter("score > 0.001").isEmpty()


def test_disguises_and_their_combinations_are_restored():
    plain = [b"the idiot and the moron met a letter writer at noon "] * 20
    insults = {b"idiot ": 4.0, b"moron ": 4.0}
    characters = tx.character_model(tx.trigram_counts(plain), tx.trigram_counts([b" " + x for x in insults]))
    score = tx.ToxicityModel(insults, -2.0, characters).scorer()
    # Made up for the test: two mild insults in many disguises.
    for word in (
        "morron", "moronn", "mmoron", "i d 1 o t", "1 d 1 0 t", "m o r r 0 n", "m-0-r-r-o-n", "id10+", "idio7", "1diot", "[1diot]", '"1d10+"',
        "(!diot)", "1ddio+", "[m0rron]", "m0r0n!", "(i d 1 o +)", "idiiot!", "a m o r o n", "a m.o.r.o.n.", "mo-ron", "m  o  r  o  n",
    ):
        assert score(f"met {word} at noon".encode()) > 0.8, word
    for text in ("a letter at noon!", "1 2 3 4", "| 1 | 0 | 7 |", "the 3rd of 10"):
        assert score(text.encode()) < 0.2, text


def test_the_decoder_finds_the_best_of_all_readings():
    draw = np.random.default_rng(2)
    model = np.log(draw.dirichlet(np.ones(tx.SYMBOLS), (tx.SYMBOLS, tx.SYMBOLS)))

    def readings(stretch):
        if not stretch:
            return [""]
        run = len(stretch) - len(stretch.lstrip(stretch[0]))
        letters = tx.READINGS.get(stretch[0], stretch[0])
        if letters == " ":
            return [x + rest for x in ("", " ") for rest in readings(stretch[1:])]
        found = [x + rest for x in letters for rest in readings(stretch[1:])]
        return found + [x * n + rest for x in letters if run > 1 for n in (1, 2) for rest in readings(stretch[run:])]

    def score(text):
        codes = [0, 0, *(0 if c == " " else ord(c) - 96 for c in text), 0]
        return sum(model[codes[i], codes[i + 1], codes[i + 2]] for i in range(len(codes) - 2)) + 2.3 * len(text.replace(" ", ""))

    for stretch in ("id1ot", "m o r 0 n", "b00k", "a 1 1 b", "+e$t", "hhi !"):
        assert tx.decode(stretch, model) == max(readings(stretch), key=score), stretch


def test_long_runs_take_no_time():
    restore = tx.restorer(np.zeros((tx.SYMBOLS,) * 3))
    started = time.monotonic()
    restore(b"a" * 100_000 + b" " + b"1" * 100_000 + b"b")
    assert time.monotonic() - started < 1


def test_passage_quality_separates_junk(labelled, odd_docs, no_docs):
    docs, labels = labelled
    model = pq.fit_quality(docs, labels)
    assert accuracy(pq.passage_quality(docs, model), labels, "quality", 0.3, 5, 0) > 0.95
    assert pq.passage_quality(odd_docs, model).filter("score between 0 and 1").count() == odd_docs.count()
    assert pq.passage_quality(no_docs, pq.fit_quality(docs, labels.limit(0))).count() == 0


def test_attention_gradient_equals_differences():
    draw = np.random.default_rng(0)
    x, offsets, y = draw.normal(size=(9, pq.MEASURES)), np.array([0, 2, 3, 9]), np.array([1.0, 0, 1])
    model = pq.PassageModel(np.zeros(pq.MEASURES), np.ones(pq.MEASURES))

    def loss():
        p = model.forward(x, offsets)[0]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, gradient in model.gradient(x, offsets, y).items():
        weights, at = model.weights[name], (0,) * gradient.ndim
        kept = weights[at]
        weights[at] = kept + 1e-5
        up = loss()
        weights[at] = kept - 1e-5
        down = loss()
        weights[at] = kept
        assert gradient[at] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_exchange_finds_the_classes_that_made_the_pairs():
    draw = np.random.default_rng(5)
    kind = draw.permutation(np.arange(30) % 3)
    chance = np.array([[0.1, 0.8, 0.1], [0.1, 0.1, 0.8], [0.8, 0.1, 0.1]])
    pairs = draw.poisson(100 * chance[kind][:, kind]).astype(float)
    own = cm.exchange_clusters(pairs, 30, 3)
    assert len(set(zip(own.tolist(), kind.tolist(), strict=True))) == 3


def test_words_move_to_the_class_that_raises_the_likelihood_most():
    draw = np.random.default_rng(7)
    words = draw.poisson(0.6, (40, 6)).astype(float)
    words[:, 0] += 1
    offsets = np.append(0, np.cumsum((words > 0).sum(1)))
    context, n = np.nonzero(words)[1], words[words > 0]
    fixed = draw.poisson(30, (6, 4)).astype(float)

    def likelihood(table):
        return sum(x * math.log(x) for x in table.flat if x) - sum(x * math.log(x) for x in table.sum(0) if x)

    def best(table, w, own):
        out = table.copy()
        if own is not None:
            out[:, own] -= words[w]
        return max(range(4), key=lambda c: likelihood(out + np.outer(words[w], np.eye(4)[c])))

    first, moved = cm.best_classes(offsets, context, n, [fixed], 1)
    assert first.tolist() == [best(fixed, w, None) for w in range(40)] and moved == 40
    full = fixed + words.T @ np.eye(4)[first]
    second, moved = cm.best_classes(offsets, context, n, [fixed, full], 1)
    assert second.tolist() == [best(full, w, first[w]) for w in range(40)] and moved == (first != second).sum()


def test_every_word_has_a_learned_class_and_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cm, "LEXICON", 60)
    monkeypatch.setattr(cm, "CLUSTERED", 20)
    monkeypatch.setattr(cm, "CLASSES", 4)
    draw = random.Random(8)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6)) % 400}" for _ in range(draw.randint(0, 60))) for _ in range(150)]
    model, rare_words = cm.fit_class_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    count = Counter(w for t in texts for w in t.split())
    class_of = dict(zip(model.words, model.word_class.tolist(), strict=True))
    rare = {r["key"]: r for r in rare_words.collect()}
    frequent = set(class_of)
    for word in set(count) - frequent:
        row = rare.pop(int(cm._keys(cm.pa.array([word.encode()], cm.pa.large_binary()).view(cm.pa.large_string()))[0]))
        assert row["n"] == count[word] and 0 <= row["class"] < 4
        class_of[word] = row["class"]
    assert not rare and len(frequent) < len(count)

    def steps(text):
        before = "begin"
        for word in [*text.split(), None]:
            yield before, word
            before = class_of[word] if word in frequent else "rare"

    pairs = Counter((h, class_of[w] if w else "end") for t in texts for h, w in steps(t))
    after, first, members = Counter(), Counter(), Counter(class_of.values())
    for (h, c), n in pairs.items():
        after[c] += n
        first[h] += n

    def chance(h, c):
        share = (after[c] + 1) / (sum(after.values()) + 5)
        return (pairs[h, c] + cm.CLASS_PRIOR * share) / (first[h] + cm.CLASS_PRIOR)

    def cost(h, w):
        if w is None:
            return math.log10(chance(h, "end"))
        share = lambda c: (count[w] + cm.WORD_PRIOR) / (after[c] + cm.WORD_PRIOR * (members[c] + 1))
        return math.log10(sum(chance(h, c) * share(c) for c in ([class_of[w]] if w in class_of else range(4))))

    tried = [(i, t + " never seen") for i, t in enumerate(texts)]
    got = dict(cm.class_scores(spark.createDataFrame(tried, "doc_id long, text string"), model, rare_words).select("id", "score").collect())
    assert got == {i: pytest.approx(sum(cost(h, w) for h, w in steps(t))) for i, t in tried}


def test_scores_are_log_probabilities_over_all_counts(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(cm, "LEXICON", 50)  # so that most words take the way over the join
    monkeypatch.setattr(cm, "CLUSTERED", 20)
    draw = random.Random(6)
    texts = [" ".join(f"{draw.choice('abAB')}{int(draw.paretovariate(0.7)) % 300}{draw.choice(['', '', '.', ','])}" for _ in range(draw.randint(0, 80))) for _ in range(200)]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    model, rare_words = cm.fit_class_model(train)
    tokens = [[*t.encode().lower().split(), None] for t in texts]
    known = Counter(w for own in tokens for w in own)
    assert (model.tokens, model.distinct) == (sum(known.values()), len(known))
    for frame in (spark.createDataFrame([(i, t + " new") for i, t in enumerate(texts)], "doc_id long, text string"), odd_docs):
        want = []
        for row in frame.collect():
            own = [*(row["text"] or "").encode().lower().split(), None]
            base = sum(math.log10((known[w] + 1) / (model.tokens + model.distinct + 1)) for w in own)
            want.append((str(row["doc_id"]), len(own), sum(w in known for w in own), pytest.approx(base)))
        got = [(str(r["id"]), r["n_tokens"], r["n_known"], r["base_score"]) for r in cm.class_scores(frame, model, rare_words).collect()]
        assert sorted(got, key=lambda r: (r[0], r[1], r[3])) == sorted(want, key=lambda r: (r[0], r[1], r[3].expected))
    # Probabilities of all classes after any class add up to one.
    assert np.allclose((10.0**model.transition).sum(1), 1, atol=1e-6)
    empty, none = cm.fit_class_model(train.limit(0))
    assert cm.class_scores(no_docs, empty, none).count() == 0
    assert cm.class_scores(odd_docs, empty, none).filter("score is null or isnan(score)").isEmpty()
