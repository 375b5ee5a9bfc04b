import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from slatewise.llm.byte_pairs import BytePairs, decode_ids, encode_texts, load_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
CODER = BytePairs(RANKS)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"])) | st.text("ab '\x1c\x85\n\t st", max_size=30))
def test_ids_equal_the_library_and_decode_back(text):
    ids = np.frombuffer(CODER.encode([text])[0], np.int32)
    assert ids.tolist() == LIBRARY.encode_ordinary(text)
    assert CODER.decode(ids) == text.encode()


def test_columns_nulls_and_long_texts(spark):
    texts = ["", None, "Don't stop  me<|endoftext|>", "naïve 東京 🙂" * 3, "word " * 40_000, "x" * 300]
    docs = spark.createDataFrame([(i, t, [9]) for i, t in enumerate(texts)], "doc_id long, text string, token_ids array<int>")
    rows = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == LIBRARY.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_tables(spark, rows):
    assert encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), RANKS).count() == len(rows)
