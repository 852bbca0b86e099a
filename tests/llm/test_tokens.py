import base64
import random
import string
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit
from tokenizers import Tokenizer

from salesloom.llm import byte_bpe, queries, token_counts
from salesloom.llm.pretokens import PreTokenizer, vocabulary_path
from tests.llm.brute_force import assert_same_rows, sha256
from tests.llm.made_up import EDGE_CASE_TEXTS, edge_case_documents, generate_text

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [*"'s  \n\xa0aé0-", "re", "ll", "the", "<|endoftext|>"]
fragments = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
tricky_texts = st.lists(fragments, max_size=25).map("".join)


def tiktoken_encoding(name):
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def new_codec(name):
    return byte_bpe.Codec(byte_bpe.load_ranks(vocabulary_path(name)), duckdb.connect())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def counter():
    merges = token_counts.load_merges(vocabulary_path("byte_bpe_50k.json"))
    return token_counts.PrefixCounter(merges)


def test_batch_split_matches_regex_when_all_byte_pairs_are_mergeable():
    pretokenizer = PreTokenizer(map(bytes, product(range(256), repeat=2)))
    short_texts = [
        "".join(chars) for n in range(6) for chars in product("'sre \n1é", repeat=n)
    ]
    texts = [
        *short_texts,
        *random.Random(0).sample(short_texts, len(short_texts)),
        EDGE_CASE_TEXTS[6],
        EDGE_CASE_TEXTS[8],
    ]
    assert pretokenizer.split(texts).to_pylist() == list(
        map(regex.compile(PATTERN).findall, texts)
    )
    assert pretokenizer.split([]).to_pylist() == []
    assert pretokenizer.split(["", ""]).to_pylist() == [[], []]


def test_splits_words_only_at_unmergeable_character_boundaries():
    pretokenizer = PreTokenizer([b" ab", "cé".encode()[:2]])
    assert pretokenizer.split([" abcé日"]).to_pylist() == [[" ab", "cé", "日"]]


def test_ids_and_counts_match_tiktoken_for_very_long_words(counter):
    encoding = tiktoken_encoding("byte_bpe_50k.tiktoken")
    rng = random.Random(0)
    alphabets = [string.ascii_lowercase, "ACGT", list(map(chr, range(0x4E00, 0x9000)))]
    texts = ["".join(rng.choices(alphabet, k=30_000)) for alphabet in alphabets]
    expected = [encoding.encode_ordinary(text) for text in texts]
    assert new_codec("byte_bpe_50k.tiktoken").encode(texts).to_pylist() == expected
    totals = [
        token_counts.compute_prefix_counts(steps)[-1] for steps in counter.steps(texts)
    ]
    assert totals == list(map(len, expected))


def test_ids_and_decoded_bytes_match_tiktoken(
    spark, documents, folder_with, sample_documents
):
    encoding = tiktoken_encoding("byte_bpe_50k.tiktoken")

    def expected_row(doc_id, text):
        ids = encoding.encode_ordinary(text or "")
        return doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text or "")

    rows = [*sample_documents, *edge_case_documents()]
    report = queries.encoding_report(spark, folder_with(documents(rows)))
    assert_same_rows(report, [expected_row(*row) for row in rows])


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_codec_matches_tiktoken_on_full_vocabulary_long_words_and_rare_characters(name):
    encoding = tiktoken_encoding(name)
    codec = new_codec(name)
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore") for token in encoding.token_byte_values()]
    alphabets = ["a", "ab", " ", "\n ", "=-", "01", "日本語", string.ascii_lowercase]
    long_words = [
        "".join(rng.choices(alphabet, k=k))
        for alphabet in alphabets
        for k in (127, 129, 1001)
    ]
    rare_char_texts = [
        f"a{chr(code)}1{chr(code)} " for code in range(0xE000, 0x33000, 17)
    ]
    texts = [*tokens, *long_words, *rare_char_texts]
    ids = codec.encode(texts)
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    assert codec.decode(ids) == [text.encode() for text in texts]


def test_encode_decode_round_trip(documents):
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    rows = list(enumerate(EDGE_CASE_TEXTS))
    decoded = byte_bpe.decode(byte_bpe.encode(documents(rows), path), path)
    assert_same_rows(
        decoded, [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )


def test_decode_raises_on_unknown_token_id():
    with pytest.raises(ValueError, match="vocabulary"):
        new_codec("byte_bpe_50k.tiktoken").decode(
            pa.array([[5, 60_000]], pa.list_(pa.int32()))
        )


def test_token_counts_match_reference(
    spark, documents, folder_with, sample_documents, tokenizer
):
    def expected_row(doc_id, text):
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        return doc_id, len((text or "").encode()), n_tokens, n_tokens > 1024

    rows = [
        *sample_documents,
        *edge_case_documents(),
        (-1, " the" * 1024),
        (-2, " the" * 1025),
    ]
    report = queries.token_count_report(spark, folder_with(documents(rows)))
    assert_same_rows(
        report.drop("chars_within_limit"), [expected_row(*row) for row in rows]
    )
    boundary_cases = report.filter("doc_id IN (-1, -2)").select("chars_within_limit")
    assert_same_rows(boundary_cases, [(4096,), (4096,)])


@given(
    text=tricky_texts
    | st.sampled_from([*EDGE_CASE_TEXTS[1:], generate_text(1, 40), "=" * 150])
)
@settings(max_examples=400, deadline=None)
def test_prefix_counts_match_encoding_each_prefix(counter, tokenizer, text):
    expected = [len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)]
    for steps in counter.steps([text, text]):
        assert token_counts.compute_prefix_counts(steps).tolist() == expected


def test_computes_prefix_token_count_and_longest_prefix_from_steps(
    documents, tokenizer
):
    text = "Incomprehensibilities  aren't 日本 rare"
    counts = [len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)]
    steps_df = token_counts.prefix_token_counts(
        documents([(1, text)]), vocabulary_path("byte_bpe_50k.json")
    )
    steps = col("steps")
    limit = col("limit")
    limits = [0, 1, 3, 5, 22, 99]
    actual = steps_df.withColumn("limit", explode(lit([*limits, None]))).select(
        token_counts.count_prefix_tokens(steps, limit),
        token_counts.longest_prefix(steps, limit),
    )
    expected = [
        (
            counts[min(n, len(text))],
            max(end for end, count in enumerate(counts) if count <= n),
        )
        for n in limits
    ]
    assert_same_rows(actual, [*expected, (None, None)])
