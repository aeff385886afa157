"""Test BPE for parity with the tokenizers library and for lossless round trips."""

import os
import random
import struct
import sys
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer

from auditloom.llm import bpe, jobs
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_documents,
    sha256,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec.load()


def reference_tokenizer_report(tokenizer, rows):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            decoded
        )


def test_sample_documents_match_reference_tokenizer(spark, small_site, library):
    expected = list(
        reference_tokenizer_report(library, read_sample_documents(small_site))
    )
    assert_same_rows(collect_rows(jobs.token_round_trip(spark, small_site)), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_round_trips_edge_case_rows(spark, library, codec, rows):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    report_df = jobs.compute_token_digests(bpe.round_trip(docs_df, codec))
    assert_same_rows(
        collect_rows(report_df), list(reference_tokenizer_report(library, rows))
    )
    decoded_df = bpe.decode(bpe.encode(docs_df, codec), codec).select(
        "doc_id", "decoded"
    )
    assert_same_rows(
        collect_rows(decoded_df), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_random_texts_and_long_words_match_reference_tokenizer(library, codec):
    rng = random.Random(2)
    fragments = [
        *"aeths  '\n\t0.é漢🙂\x1c\x85\xa0​²",
        "'ll",
        "'S",
        "<|endoftext|>",
        "<|end",
        "ing",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2_000)]
    texts += [
        "".join(rng.choices("aetionhs", k=rng.randrange(100, 400))) for _ in range(100)
    ]
    texts += [" " * 1_001, "=" * 777]
    for text, packed_ids in zip(
        texts, codec.encode(pa.array(texts)).to_pylist(), strict=True
    ):
        ids = np.frombuffer(packed_ids, "<i4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(
            text
        )
        assert codec.decode(ids) == text


def test_encodes_all_unicode_letters_numbers_and_whitespace(library, codec):
    chars = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe starts a new pre-token unless the preceding character is classified as a symbol.
    texts = ["'s".join(batch) + "'s" for batch in batched(chars, 200)]
    expected = library.encode_batch(texts, add_special_tokens=False)
    for packed_ids, encoding in zip(
        codec.encode(pa.array(texts)).to_pylist(), expected, strict=True
    ):
        assert np.frombuffer(packed_ids, "<i4").tolist() == encoding.ids


def test_decode_handles_truncated_null_and_invalid_token_ids(spark, library, codec):
    truncated_ids = library.encode("a🙂", add_special_tokens=False).ids[:-1]
    rows = [(1, truncated_ids), (2, None), (3, [64, None, 99_999, -1, 65])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "n int, token_ids array<int>"), codec
    )
    expected = [(1, library.decode(truncated_ids)), (2, ""), (3, "ab")]
    assert_same_rows(collect_rows(decoded_df.select("n", "decoded")), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
