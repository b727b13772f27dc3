import hashlib
import os
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bakehouse.llm import token_alignment as ta

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Invented to trip the tokenizers: special names, byte pieces, the piece sign itself, odd white space.
TEXTS = [
    "It's the 3rd.  of\r\n\tMay", "<|endoftext|> </s> <unk> <0x41>", "▁ a", "a\x00b \x1c\x85 　x", "\U0001f382\U0001f3fd é ﬁ ½",
    "z" * 3000, " " * 12_000 + "x", "the cat sat on the mat " * 300, "the cat", "the cat", " ", "\n",
]


def brute_force(texts):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    signs = {v: k for k, v in ta_characters().items()}
    docs = []
    for text in texts:
        own = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        other = b.encode(text) if text else []
        own = [(i, bytes(signs[c] for c in a.id_to_token(i))) for i in own]
        other = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in other for p in [b.id_to_piece(i)]]
        if not text or b"".join(x for _, x in own) != (" " + text).encode() or b"".join(x for _, x in other) != (" " + text).encode():
            own, other = [], []
        ends = [dict(zip(np.cumsum([len(x) for _, x in side]).tolist(), side, strict=True)) for side in (own, other)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        parts = [[[], []] for _ in cuts]
        for k, side in enumerate(ends):
            for end, (i, _) in side.items():
                parts[bisect_left(cuts, end)][k].append(str(i))
        groups = ["|".join(",".join(side) for side in part) for part in parts]
        docs.append((len(own), len(other), [(ends[0][c][0], ends[1][c][0]) for c in cuts], hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    counts, best = Counter(link for d in docs for link in d[2]), defaultdict(int)
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    return sorted(
        (n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for n_a, n_b, links, groups in docs
    )


def ta_characters():
    """Byte to character, as byte-level vocabularies write them."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


@pytest.mark.parametrize("frequent", [1_000_000, 40])
def test_alignment_equals_brute_force(spark, odd_docs, monkeypatch, frequent):
    monkeypatch.setattr(ta, "FREQUENT_PAIRS", frequent)  # with 40, most pairs take the way over the join
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for frame in (docs, odd_docs):
        got = sorted(tuple(r)[1:] for r in ta.alignment(frame, *FILES).collect())
        assert got == brute_force([r["text"] for r in frame.collect()])


def test_long_texts_are_merged_from_several_places():
    draw = np.random.default_rng(1)
    a, b = (np.unique(np.append(draw.integers(1, 30_000, 12_000), (9_000, 9_001, 30_000))) for _ in range(2))
    starts = np.searchsorted(a, [0, 9_000, 9_001], side="right")
    i, j = ta.common_ends(a, b, starts)
    assert np.array_equal(a[i], np.intersect1d(a, b)) and np.array_equal(a[i], b[j])


def test_empty_table(no_docs):
    assert ta.alignment(no_docs, *FILES).count() == 0
