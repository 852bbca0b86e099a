"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

Dropping the last token of an encoding gives the encoding of the remaining text. A prefix therefore
has one more token than the prefix before its last token, and that token is the only one ending at
that offset that BPE would keep separate from its predecessor. Counts are delta-encoded in `steps`
as one signed byte per character, so truncation and token budget queries need no re-tokenization.

Vocabularies are byte-level BPE files from the tokenizers library. As in that library, a special
token's string counts as one token. Null and empty texts have zero tokens, and each row is counted
independently.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, starmap, zip_longest
from operator import sub
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length
from pyspark.sql.types import LongType

from salesloom.llm.corpus import doc_id, text_or_empty
from salesloom.llm.pretokens import PreTokenizer
from salesloom.llm.tasks import Batches, Columns, MemoCache, WordCache, map_partitions
from salesloom.runtime.shipping import ship_library

_N_BYTES = 256
# Without their last letter, these contractions pre-tokenize as an apostrophe and a letter.
_LONG_CONTRACTIONS = frozenset({"'re", "'ve", "'ll"})


@dataclass(frozen=True)
class Merges:
    """A BPE vocabulary with token ids assigned in merge order, after the 256 byte tokens."""

    spellings: list[str]
    parts: list[tuple[int, int]]
    merged: dict[tuple[int, int], int]
    specials: list[str]
    splitter: PreTokenizer

    def stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked before `rank_limit` crosses the two tokens' boundary.

        A merge's rank is the id of the token it produces. Undoes the merges at the boundary in
        reverse order, checking whether each adjacent pair would have merged before either side was
        consumed by another merge.
        """
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if left < _N_BYTES and right < _N_BYTES:
                return True
            if left > right:
                rank_limit = left
                left = self.parts[left - _N_BYTES][1]
            else:
                # Merges of equal rank apply left to right, so the one at the boundary goes first.
                rank_limit = right + 1
                right = self.parts[right - _N_BYTES][0]
        return False


def load_merges(path: str) -> Merges:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    if config["normalizer"] or not is_plain_byte_level or model.get("ignore_merges"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    # Tokenizer files map printable bytes to themselves and the rest to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(_N_BYTES) if byte not in printable]
    token_ids = {chr(byte): byte for byte in printable}
    token_ids |= {
        chr(_N_BYTES + index): byte for index, byte in enumerate(non_printable)
    }

    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    vocab = [chr(byte) for byte in range(_N_BYTES)]
    merge_pairs = []
    pair_to_id = {}
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        pair = token_ids[left], token_ids[right]
        pair_to_id[pair] = token_ids[left + right] = len(vocab)
        merge_pairs.append(pair)
        vocab.append(vocab[pair[0]] + vocab[pair[1]])
    splitter = PreTokenizer(
        token.encode("latin-1") for token in [*vocab, *_LONG_CONTRACTIONS]
    )
    return Merges(vocab, merge_pairs, pair_to_id, special_tokens, splitter)


class PrefixCounter:
    """Computes the `steps` of texts: the change in token count at each character."""

    def __init__(self, merges: Merges):
        self._split = merges.splitter.split
        self._space_runs = re.compile(
            f"[{merges.splitter.spaces}][{merges.splitter.spaces}]+"
        )
        special_pattern = "|".join(map(re.escape, merges.specials)) or "(?!)"
        self._specials = re.compile(f"({special_pattern})")
        automaton = ahocorasick.Automaton()
        for token_id, token in enumerate(merges.spellings):
            if token_id < _N_BYTES or merges.stay_apart(
                *merges.parts[token_id - _N_BYTES], token_id
            ):
                automaton.add_word(token, (token_id, len(token)))
        automaton.make_automaton()
        n_tokens = len(merges.spellings)
        may_follow = MemoCache(
            lambda pair_key: merges.stay_apart(*divmod(pair_key, n_tokens), n_tokens)
        )
        self._word_steps = partial(_word_steps, automaton, may_follow, n_tokens)
        self._words, self._run_steps = WordCache(), MemoCache(self._word_steps)

    def steps(self, texts: Sequence[str]) -> list[bytes]:
        """Return each text's token count deltas, as one signed byte per character."""
        segments_by_text = [
            list(zip_longest(parts[::2], parts[1::2], fillvalue=""))
            for parts in map(self._specials.split, texts)
        ]
        # A special token is tokenized as plain text until its last character.
        plain_texts = [
            plain + special[:-1]
            for segments in segments_by_text
            for plain, special in segments
        ]
        word_deltas = self._words.encode(
            self._split(plain_texts), partial(map, self._word_steps)
        )
        adjusted_deltas = map(self._with_whole_runs, plain_texts, word_deltas)

        def finalize_segment(plain: str, special: str) -> bytes:
            deltas = next(adjusted_deltas)
            special_prefix_delta = sum(array("b", deltas[len(plain) :]))
            return (
                deltas + array("b", [1 - special_prefix_delta]).tobytes()
                if special
                else deltas
            )

        return [
            b"".join(starmap(finalize_segment, segments))
            for segments in segments_by_text
        ]

    def _with_whole_runs(self, text: str, word_deltas: bytes) -> bytes:
        """Correct the deltas for prefixes that end with a complete whitespace run.

        Pre-tokenization attaches a run's last space to the next word, but a prefix that ends with
        the run keeps it intact.
        """
        deltas = array("b", word_deltas)
        for run in self._space_runs.finditer(text):
            if run.end() < len(text):
                n_run_tokens = sum(array("b", self._run_steps[run[0]]))
                correction = n_run_tokens - sum(deltas[run.start() : run.end()])
                deltas[run.end() - 1] += correction
                deltas[run.end()] -= correction
        return deltas.tobytes()


def _word_steps(
    endings: ahocorasick.Automaton, may_follow: MemoCache, n_tokens: int, word: str
) -> bytes:
    byte_chars = word.encode().decode("latin-1")
    counts, last_tokens = [0] * (len(byte_chars) + 1), [0] * (len(byte_chars) + 1)
    for last_byte_index, (token_id, length) in endings.iter(byte_chars):
        end = last_byte_index + 1
        if not counts[end]:
            start = end - length
            if not start or may_follow[last_tokens[start] * n_tokens + token_id]:
                counts[end], last_tokens[end] = counts[start] + 1, token_id
    if word in _LONG_CONTRACTIONS:
        counts[2] = 2
    if len(byte_chars) > len(word):
        counts = [
            counts[end]
            for end in accumulate(map(len, map(str.encode, word)), initial=0)
        ]
    return array("b", map(sub, counts[1:], counts)).tobytes()


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens` and the `steps` used for prefix queries."""
    merges = docs.sparkSession.sparkContext.broadcast(load_merges(tokenizer_path))

    def count_tokens(batches: Batches) -> Iterator[Columns]:
        counter = PrefixCounter(merges.value)
        for batch in batches:
            steps = counter.steps(batch["text"].to_pylist())
            yield {
                "doc_id": batch["doc_id"],
                "n_bytes": batch["n_bytes"],
                "n_tokens": [
                    np.frombuffer(row_steps, np.int8).sum() for row_steps in steps
                ],
                "steps": steps,
            }

    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = docs.select(doc_id(), n_bytes, text_or_empty().alias("text"))
    return map_partitions(
        texts, count_tokens, "doc_id long, n_bytes long, n_tokens long, steps binary"
    )


def compute_prefix_counts(steps: bytes) -> np.ndarray:
    """Return an array whose entry `i` is the token count of the text truncated to `i` characters."""
    return np.concatenate(
        ([0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64))
    )


def count_prefix_tokens(steps: Column, n_characters: Column) -> Column:
    """Return the token count of the text truncated to `n_characters`, or null for a null input."""
    return _apply_prefix_udf(
        steps, n_characters, lambda counts, limit: counts[min(limit, len(counts) - 1)]
    )


def longest_prefix(steps: Column, max_tokens: Column) -> Column:
    """Return the length in characters of the longest prefix with at most `max_tokens` tokens.

    Returns null for a null input. A longer prefix can have fewer tokens than a shorter one, so
    binary search cannot be used.
    """
    return _apply_prefix_udf(
        steps, max_tokens, lambda counts, limit: np.flatnonzero(counts <= limit)[-1]
    )


def _apply_prefix_udf(
    steps: Column, limits: Column, func: Callable[[np.ndarray, int], int]
) -> Column:
    def evaluate_batch(steps: pa.Array, limits: pa.Array) -> pa.Array:
        results = [
            (
                None
                if row_steps is None or limit is None
                else func(compute_prefix_counts(row_steps), max(limit, 0))
            )
            for row_steps, limit in zip(steps.to_pylist(), limits.to_pylist())
        ]
        return pa.array(results, pa.int64())

    ship_library(SparkSession.active())
    return arrow_udf(evaluate_batch, LongType())(steps, limits)
