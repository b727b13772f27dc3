import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bakehouse.llm import token_files as tf
from bakehouse.session import scratch_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def test_word_by_word_encoding_equals_the_tokenizers(tokenizer):
    texts = [
        "", "  x  ", "It's 'S don't. End., (yes).", "İstanbul ΣΑΣ ſ K", "a b c　d", "é é ́x \x00\x1f\x85 y",
        "<|endoftext|> a <|startoftext|>b", "<|ENDOFTEXT|> x", "..,, x.,'re  're 9. 3,", "한국어 日本語 🎉👍🏽 नमस्ते ﬁ Å ½ ²", "a\x0bb\x0cc\x1cd", "z" * 3000,
    ]  # invented to trip the tokenizer
    encoder = tf.WordEncoder(tokenizer)
    for _ in range(2):  # the second time from memory
        ids, counts = encoder.encode([t.encode() for t in texts], 1)
        for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
            assert own.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_files_hold_every_document_in_order(spark, odd_docs, no_docs, tokenizer):
    path = scratch_path(spark, "test-tokens")
    tf.write_tokens(tf.tokenize(odd_docs, VOCABULARY, 1), path)
    stored = tf.read_tokens(spark, path).orderBy("start").collect()
    want = [(r["doc_id"], [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]) for r in odd_docs.collect()]
    assert sorted(((r["doc_id"], list(r["ids"])) for r in stored), key=str) == sorted(want, key=str)
    ids = [r["doc_id"] for r in stored if r["doc_id"] is not None]
    assert ids == sorted(ids)
    assert [r["start"] for r in stored] == [0, *np.cumsum([r["n_tokens"] for r in stored])[:-1].tolist()]
    some = tf.read_tokens(spark, path, 6, 7).collect()
    assert {(r["doc_id"], r["start"]) for r in some} == {(r["doc_id"], r["start"]) for r in stored if r["doc_id"] in (6, 7)}
    sums = {(r["start"], r["ids_crc32"]) for r in tf.token_digest(tf.read_tokens(spark, path)).collect()}
    assert sums == {(r["start"], zlib.crc32(np.array(r["ids"], "<u4").tobytes())) for r in stored}
    assert tf.tokenized_documents(no_docs).count() == 0


def test_pages_are_encoded_and_indexed(spark, odd_docs):
    path = scratch_path(spark, "test-tokens")
    tf.write_tokens(tf.tokenize(odd_docs, VOCABULARY, 1).coalesce(1), path)
    name = next(f for f in os.listdir(path.removeprefix("file:")) if f.endswith(".parquet"))
    group = pq.ParquetFile(os.path.join(path.removeprefix("file:"), name)).metadata.row_group(0)
    columns = [group.column(i) for i in range(group.num_columns)]
    ids = next(c for c in columns if c.path_in_schema.startswith("ids"))
    assert {"RLE_DICTIONARY", "DELTA_BINARY_PACKED"} & set(ids.encodings)
    assert all(c.has_column_index and c.has_offset_index for c in columns)
