"""Incremental token counting that avoids re-encoding a whole document after an edit.

A byte-pair encoder first splits text into pre-tokens and never merges across them. Each document
is split into short segments of whole pre-tokens, which form the leaves of a segment tree. An edit
locates the affected segments by character count, re-encodes only those, and updates their ancestors.
"""

import base64
import os
import re
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct

from harvane.llm.corpus import get_unused_column_name, encode_utf8
from harvane.llm.tasks import apply_row_udf, broadcast_model, with_struct_fields

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 * 2**20

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Subtree sums in heap order: the root is at index 1, and node n has children 2n and 2n + 1.
TOKEN_TREE_SCHEMA = "STRUCT<chars: ARRAY<INT>, tokens: ARRAY<INT>>"

SEGMENT_CHARS = 256

# Matches the last character of a pre-token where the next character alone determines the boundary.
_SAFE_BOUNDARY_PATTERN = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[,.;:!?/，。、])")

# tiktoken's built-in pre-tokenizer overflows its stack on very long runs of whitespace.
_LONG_SEGMENT_THRESHOLD = 100_000


class Tokenizer:
    """A byte-level BPE tokenizer, loaded from a tiktoken rank file on the driver.

    The default file is `byte_bpe_50k.tiktoken` in the `TOKENIZER_DIR` directory. Special token
    strings are encoded as ordinary text.
    """

    def __init__(self, path: str | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if vocab_path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{vocab_path} is too large to be a vocabulary")
        self._rank_file = vocab_path.read_bytes()

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        if len(text) < _LONG_SEGMENT_THRESHOLD:
            return len(self._splitting.encode_ordinary(text))
        return sum(
            map(
                len,
                map(
                    self._merging.encode_ordinary,
                    regex.findall(PRE_TOKENIZER_PATTERN, text),
                ),
            )
        )

    def __getstate__(self) -> dict:
        return {"_rank_file": self._rank_file}

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(PRE_TOKENIZER_PATTERN)

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        entries = map(bytes.split, self._rank_file.splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, entries)
        }
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


class CountedText:
    """A text with a segment tree of token counts. Rebuilds a tree whose text length does not match."""

    def __init__(self, tokenizer: Tokenizer, text: str, tree: Mapping | None = None):
        self._tokenizer = tokenizer
        self.text = text
        self.encoded_chars = 0
        if tree and tree["chars"][1] == len(text):
            self._chars = tree["chars"]
            self._tokens = tree["tokens"]
        else:
            self._build(self._leaves_of(text))

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    @property
    def tree(self) -> dict[str, list[int]]:
        return {"chars": self._chars, "tokens": self._tokens}

    def edit(self, start: int, deleted: int, inserted: str) -> None:
        """Replace `deleted` characters at `start` with `inserted`, clamping the range to the text."""
        text = self.text
        start = min(max(start, 0), len(text))
        end = min(start + max(deleted, 0), len(text))
        self.text = text[:start] + inserted + text[end:]

        # Include one unchanged character on each side so the outer segment boundaries stay valid.
        first_leaf, span_start = self._leaf_at(max(start - 1, 0))
        last_leaf, last_leaf_start = self._leaf_at(min(end, len(text) - 1))
        span_end = last_leaf_start + self._chars[last_leaf]
        leaves = self._leaves_of(text[span_start:start] + inserted + text[end:span_end])

        free_slots = last_leaf - first_leaf + 1 - len(leaves)
        if free_slots < 0:
            nodes = list(zip(self._chars, self._tokens))
            leaves = (
                nodes[len(nodes) // 2 : first_leaf] + leaves + nodes[last_leaf + 1 :]
            )
            self._build([leaf for leaf in leaves if leaf[0]])
        else:
            self._store(first_leaf, leaves + [(0, 0)] * free_slots)

    def _leaves_of(self, text: str) -> list[tuple[int, int]]:
        """Return `(chars, tokens)` per segment. A short remainder is merged into the last one."""
        self.encoded_chars += len(text)
        leaves, start = [], 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY_PATTERN.search(
                text, start + SEGMENT_CHARS, len(text) - SEGMENT_CHARS // 2
            )
            end = boundary.end() if boundary else len(text)
            leaves.append((end - start, self._tokenizer.count(text[start:end])))
            start = end
        return leaves

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing `position`."""
        node, offset = 1, 0
        while 2 * node < len(self._chars):
            node *= 2
            if position >= offset + self._chars[node] and self._chars[node + 1]:
                offset += self._chars[node]
                node += 1
        return node, offset

    def _build(self, leaves: Sequence[tuple[int, int]]) -> None:
        leaf_capacity = 2 ** max(len(leaves) - 1, 0).bit_length()
        self._chars, self._tokens = [0] * 2 * leaf_capacity, [0] * 2 * leaf_capacity
        self._store(leaf_capacity, leaves)

    def _store(self, first: int, leaves: Sequence[tuple[int, int]]) -> None:
        """Overwrite consecutive leaves from index `first` and recompute only their ancestors."""
        for sums, values in zip((self._chars, self._tokens), zip(*leaves)):
            low, high = first, first + len(leaves) - 1
            sums[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


def with_token_counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the exact token count `n_tokens`, and a `token_tree` to persist for incremental updates.

    Null or empty texts have 0 tokens. Texts may have any length, and each row is counted
    independently of its ID. Does not shuffle.
    """
    tokenizer_broadcast = broadcast_model(docs.sparkSession, tokenizer)

    def count_tokens(text: bytes) -> tuple:
        counted_text = CountedText(
            tokenizer_broadcast.value, text.decode(errors="replace")
        )
        return counted_text.n_tokens, counted_text.tree

    return with_struct_fields(
        docs,
        apply_row_udf(
            count_tokens,
            f"n_tokens BIGINT, token_tree {TOKEN_TREE_SCHEMA}",
            encode_utf8("text"),
        ),
    )


def with_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add each document's `edits` from a table of `(doc_id, edit_no, start, deleted, inserted)`.

    Edits are deduplicated and sorted by `edit_no`, then by their remaining fields. Edits with a
    null or unmatched ID are ignored. `edits` is null for documents that have none.
    """
    join_key_col = get_unused_column_name(docs, "_owner")
    edits_col = get_unused_column_name(docs, "_edits")
    sorted_edits = sort_array(
        collect_set(struct("edit_no", "start", "deleted", "inserted"))
    )
    edits_df = (
        edit_log.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(sorted_edits)
        .toDF(join_key_col, edits_col)
    )
    joined_df = docs.join(edits_df, col("doc_id") == col(join_key_col), "left")
    return joined_df.withColumn("edits", col(edits_col)).drop(join_key_col, edits_col)


def apply_edits(counted_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply each row's `edits` to its `text`, `n_tokens` and `token_tree`, and add `encoded_chars`.

    `edits` is an array of `(start, deleted, inserted)`. Positions are zero-based code point offsets
    into the result of the preceding edits, clamped to its bounds. Null positions are treated as 0,
    null insertions as empty, and null edits are skipped. A null text stays null unless something is
    inserted. Trees must come from the same tokenizer; rows without a tree are encoded in full.
    """
    tokenizer_broadcast = broadcast_model(counted_df.sparkSession, tokenizer)

    def apply_row_edits(
        text: bytes | None, tree: Mapping | None, edits: Sequence | None
    ) -> tuple:
        document = CountedText(
            tokenizer_broadcast.value, (text or b"").decode(errors="replace"), tree
        )
        for edit in filter(None, edits or ()):
            document.edit(
                edit["start"] or 0, edit["deleted"] or 0, edit["inserted"] or ""
            )
        edited_text = None if text is None and not document.text else document.text
        return edited_text, document.n_tokens, document.tree, document.encoded_chars

    result_schema = f"text STRING, n_tokens BIGINT, token_tree {TOKEN_TREE_SCHEMA}, encoded_chars BIGINT"
    text = col("text").cast("string").cast("binary")
    return with_struct_fields(
        counted_df,
        apply_row_udf(
            apply_row_edits, result_schema, text, col("token_tree"), col("edits")
        ),
    )
