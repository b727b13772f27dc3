"""Personal data in documents, with labels from several weak sources instead of annotators.

Patterns propose spans: e-mail and IP addresses, payment cards and international phone numbers, which
are always reported, and looser candidates: national numbers, spelt-out addresses and names. Three
labellers vote on every span: its form, gazetteers, and the words before it. How reliable each
labeller is follows from how often they agree (expectation-maximisation over the votes of all
documents), and a logistic model of the spans' features, fitted to the resulting probabilities,
decides which candidates are reported too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakehouse.llm import spans
from bakehouse.llm.batches import read, text_slices
from bakehouse.session import materialize

# Kinds that are always reported, and those that the classifier decides on, in the order of listing.
SURE_KINDS = ("email", "ip", "card", "phone")
WEAK_KINDS = ("number", "address", "name")
KINDS = SURE_KINDS + WEAK_KINDS

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Greedy runs never need to be given back, so these stay linear on long runs of digits.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{2,4}[\x20.-][0-9]{4}(?![\w-])")
ADDRESS = re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,64} ?[\[(]dot[\])] ?[A-Za-z]{2,10}\b")

# Common given names.
GIVEN_NAMES = (
    "Anna", "Carlos", "Charles", "David", "Elizabeth", "Hans", "James", "Jennifer", "John", "Jean",
    "Juan", "Karen", "Linda", "Maria", "Marie", "Mary", "Michael", "Patricia", "Peter", "Pierre",
    "Richard", "Robert", "Sarah", "Susan", "Thomas", "William",
)
NAME = re.compile(rf"\b(?:(?:Mr|Mrs|Ms|Dr|Prof)\.|{'|'.join(GIVEN_NAMES)}) [A-Z][a-z]+\b")
# Top-level domains, country calling codes and leading digits of card issuers.
TOP_DOMAINS = {"com", "org", "net", "edu", "gov", "io", "de", "es", "fr", "it", "uk", "eu", "br", "info"}
CALLING_CODES = ("1", "33", "34", "39", "44", "49", "55", "61", "81", "86", "91")
CARD_ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "2")
# Words that announce each kind, and words that announce some other number.
CUES = {
    "email": r"mail|contact|write", "ip": r"\bip\b|host|server|client", "card": r"card|visa|payment|iban",
    "phone": r"phone|tel|call|fax|mobile", "number": r"phone|tel|call|fax|mobile|ssn|social", "address": r"mail|contact|write",
    "name": r"name|contact|dear|signed|author",
}
OTHER_CUES = re.compile(r"version|order|invoice|isbn|\bno\.?\b|\bid\b", re.I)
CUE_WINDOW = 30
CUE_PATTERNS = {kind: re.compile(words, re.I) for kind, words in CUES.items()}

# Votes of a labeller.
ABSTAIN, NO, YES = 0, 1, 2
LABELLERS = 3
# How often a labeller is taken to abstain, object and agree on false and on true spans before any are
# seen. Words before a span that name another kind of number are hardly ever wrong.
USUAL = ((0.4, 0.45, 0.15), (0.4, 0.15, 0.45))
TELLING = ((0.4, 0.55, 0.05), (0.4, 0.05, 0.55))
STARTS = np.array((USUAL, USUAL, TELLING))
# Features of a span: its kind, its length in steps of eight, its share of digits in quarters, brackets,
# and what gazetteers and the words before it say.
LENGTH_STEPS, DIGIT_STEPS = 5, 5
EVIDENCE = len(KINDS) + LENGTH_STEPS + DIGIT_STEPS + 1
FEATURES = EVIDENCE + 6


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def sure_spans(text: str) -> list[spans.Span]:
    """Spans of the kinds that are always reported, by kind and start; those of one kind don't overlap."""
    found: list[spans.Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (c := text[start - 1]).isascii() and (c.isalnum() or c in "._%+-"):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            done = domain.end()
            found.append(("email", start, done))
        else:
            done = at  # nothing before this sign can belong to a later address
        at = text.find("@", max(at + 1, done))
    found += [("ip", *hit.span()) for hit in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in hit[0].split("."))]
    for hit in CARD.finditer(text):
        digits = hit[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *hit.span()))
    found += [("phone", *hit.span()) for hit in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in hit[0]) <= 15]
    return found


def weak_spans(text: str, taken: list[spans.Span]) -> list[spans.Span]:
    """Looser candidates that don't touch the spans already taken."""
    found = []
    taken = sorted((a, b) for _, a, b in taken)
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    for kind, pattern in zip(WEAK_KINDS, (NUMBER, ADDRESS, NAME), strict=True):
        for hit in pattern.finditer(text):
            # Spans that begin before the candidate's end must all end before it begins.
            earlier = bisect_left(starts, hit.end())
            if not earlier or reach[earlier - 1] <= hit.start():
                found.append((kind, *hit.span()))
    return found


def form_vote(kind: str, value: str) -> int:
    """Does the span look as its kind usually does?"""
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "email":
        return YES if value.rpartition(".")[2].isalpha() else NO
    if kind == "ip":
        return NO if any(len(p) > 1 and p[0] == "0" for p in value.split(".")) else YES
    if kind in ("card", "phone", "number") and len(set(digits)) < 3:
        return NO
    if kind == "number":
        # Their pattern lets only this form through, so it tells nothing.
        return ABSTAIN if len(digits) in (9, 10) else NO
    return YES if kind in ("card", "address") or kind == "phone" and len(digits) >= 10 else ABSTAIN


def gazetteer_vote(kind: str, value: str) -> int:
    """Do lists of known domains, codes, issuers or names know it?"""
    digits = re.sub(r"[^0-9]", "", value)
    if kind in ("email", "address"):
        return YES if re.split(r"[^A-Za-z]+", value)[-1].lower() in TOP_DOMAINS else ABSTAIN
    if kind == "ip":
        return NO if value.startswith(("0.", "10.", "127.", "192.168.", "255.")) else YES
    if kind == "card":
        return YES if digits.startswith(CARD_ISSUERS) else NO
    if kind == "phone":
        return YES if digits.startswith(CALLING_CODES) else NO
    if kind == "number":
        return NO if digits[0] in "01" else YES
    return YES if value.split(" ")[0] in GIVEN_NAMES else ABSTAIN


def context_vote(kind: str, before: str) -> int:
    """Do the words before it announce it, or something else?"""
    return YES if CUE_PATTERNS[kind].search(before) else NO if OTHER_CUES.search(before) else ABSTAIN


def features(kind: str, value: str, listed: int, context: int) -> list[int]:
    """The span's features that hold, by number, given the votes of gazetteers and context."""
    share = sum(c.isdigit() for c in value) / len(value)
    held = [KINDS.index(kind), len(KINDS) + min(len(value) // 8, LENGTH_STEPS - 1)]
    held.append(len(KINDS) + LENGTH_STEPS + int(share * (DIGIT_STEPS - 1)))
    held += [EVIDENCE - 1] * any(c in value for c in "()[]")
    return [*held, EVIDENCE + listed, EVIDENCE + 3 + context]


def _propose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([*spans.SPANS_ARROW.value_type, ("votes", pa.int32()), ("features", pa.list_(pa.int32()))]))
    for rows, texts in text_slices(batches):
        found = []
        for text in (t.decode("utf-8", "replace") for t in texts):
            sure = sure_spans(text)
            own = []
            for name, a, b in sure + weak_spans(text, sure):
                value = text[a:b]
                listed, context = gazetteer_vote(name, value), context_vote(name, text[max(0, a - CUE_WINDOW) : a])
                votes = (3 * form_vote(name, value) + listed) * 3 + context
                own.append({"kind": name, "start": a, "end": b, "votes": votes, "features": features(name, value, listed, context)})
            found.append(own)
        yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(found, kind)], ["doc_id", "found"])


def vote_probabilities(kinds: np.ndarray, votes: np.ndarray, n: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The probability that spans with these votes are personal data, and each labeller's reliability.

    ``votes`` has a column for each labeller and ``n`` says how many spans a row stands for.
    Expectation-maximisation: given the probabilities, how often a labeller casts each vote on true
    and false spans; given those, the probabilities. Starts from labellers that are mostly right.
    """
    cast = STARTS.copy()
    prior = np.full(len(KINDS), 0.5)
    true = np.zeros(len(votes))
    for _ in range(rounds):
        odds = np.log(prior[kinds] / (1 - prior[kinds]))
        for k in range(votes.shape[1]):
            odds = odds + np.log(cast[k, 1, votes[:, k]] / cast[k, 0, votes[:, k]])
        true = 1 / (1 + np.exp(-odds))
        for k in range(votes.shape[1]):
            for label, weight in enumerate((n * (1 - true), n * true)):
                # The starting point counts as ten spans, so a vote never cast stays possible.
                counts = np.bincount(votes[:, k], weight, 3) + 10 * STARTS[k, label]
                cast[k, label] = counts / counts.sum()
        # Kept near the middle: a kind whose spans only one labeller tells apart would drift to all or none.
        share = (np.bincount(kinds, n * true, len(KINDS)) + 1) / (np.bincount(kinds, n, len(KINDS)) + 2)
        prior = np.clip(share, 0.35, 0.65)
    return true, cast


def fit_span_classifier(x: np.ndarray, target: np.ndarray, n: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Weights of a logistic model without bias for probabilities as targets; ``n``: how many spans a row stands for."""
    w = np.zeros(x.shape[1])
    share = n / max(1.0, n.sum())
    for _ in range(steps):
        w -= 1.0 * (x.T @ (share * (1 / (1 + np.exp(-(x @ w))) - target)) + 1e-5 * w)
    return w


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, spans) of every document, by kind and start; a null text has none.

    What is gathered to learn from are counts of equal votes and features, whose number is fixed.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    item = "struct<kind:string,start:long,end:long,votes:int,features:array<int>>"
    proposed = materialize(texts.mapInArrow(_propose, f"doc_id {kind}, found array<{item}>"))
    seen = proposed.select(F.inline("found")).groupBy("kind", "votes", "features").count().collect()
    weights = np.zeros(FEATURES)
    if seen:
        kinds = np.array([KINDS.index(row["kind"]) for row in seen])
        votes = np.array([[row["votes"] // 3 ** (LABELLERS - 1 - k) % 3 for k in range(LABELLERS)] for row in seen])
        n = np.array([row["count"] for row in seen], float)
        true, _ = vote_probabilities(kinds, votes, n)
        x = np.zeros((len(seen), FEATURES))
        for i, row in enumerate(seen):
            x[i, row["features"]] = 1
        weights = fit_span_classifier(x, true, n)
    table = F.array(*[F.lit(float(w)) for w in weights])
    score = lambda span: F.aggregate(span["features"], F.lit(0.0), lambda total, i: total + F.get(table, i))
    kept = F.filter("found", lambda span: span["kind"].isin(*SURE_KINDS) | (score(span) > 0))
    return proposed.select("doc_id", F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    found = personal_data(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[spans.count_of("spans", kind).alias(f"n_{kind}") for kind in SURE_KINDS],
        F.sha2(spans.as_text(spans.of_kinds("spans", SURE_KINDS)), 256).alias("base_sha256"),
        spans.as_text("spans").alias("spans"),
    )
