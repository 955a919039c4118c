"""Detect benchmark passages in training text, and remove the passages or the affected documents.

The benchmark's word n-gram hashes are broadcast, so documents are scanned without a shuffle. Every
hash match is verified word by word to rule out collisions.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    size,
    substring,
    when,
    xxhash64,
    zip_with,
)

from harvane.functions.columns import array_sum, bind_once
from harvane.llm.corpus import encode_utf8
from harvane.llm.tasks import apply_batch_udf, broadcast_model, with_struct_fields
from harvane.sources.scratch import materialize

# Sorted spans of consecutive matched words. Offsets are zero-based and end-exclusive.
SPANS_SCHEMA = (
    "ARRAY<STRUCT<start_word: INT, end_word: INT, start_byte: INT, end_byte: INT>>"
)

# Word characters are ASCII letters, ASCII digits and all non-ASCII bytes.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ITEM_BUCKETS = 2**14


def with_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    threshold_denominator: int = 20,
    max_broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark of `(item_id, text)` rows.

    An n-gram is `ngram_size` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case and punctuation. A word is a *hit* if it is part of a matched n-gram.
    Adds `n_words`, `n_hit`, the matched `spans`, the matched `item_ids` (distinct, sorted as
    strings) and `contaminated`: whether the hit ratio is at least `1 / threshold_denominator`.

    A benchmark larger than `max_broadcast_bytes` is split into batches of that size, each requiring
    one pass over the documents. Batching does not affect the result, and never splits an item.

    Null texts have no words, and long texts are never truncated. An item with a null id produces
    hits but is not listed. Duplicate items count once, and duplicate documents get equal results.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    )
    empty_matches = {
        "spans": array().cast(SPANS_SCHEMA),
        "item_ids": array().cast("ARRAY<STRING>"),
    }
    annotated_df = docs.withColumns(empty_matches)
    for batch_index, batch in enumerate(
        _batch_items_by_size(items_df.distinct(), max_broadcast_bytes)
    ):
        broadcast_index = broadcast_model(
            docs.sparkSession, _NgramIndex(batch, ngram_size)
        )
        annotated_df = _add_ngram_matches(
            materialize(annotated_df) if batch_index else annotated_df, broadcast_index
        )

    n_hit = col("n_hit")
    return annotated_df.withColumn(
        "n_hit", array_sum("spans", lambda span: span["end_word"] - span["start_word"])
    ).withColumn(
        "contaminated", (n_hit > 0) & (threshold_denominator * n_hit >= col("n_words"))
    )


def drop_contaminated(annotated_df: DataFrame) -> DataFrame:
    """Drop the rows that `with_contamination` flagged, leaving the remaining texts unchanged."""
    return annotated_df.filter(~col("contaminated"))


def remove_contaminated_spans(annotated_df: DataFrame) -> DataFrame:
    """Remove the spans found by `with_contamination` from `text`, keeping the surrounding text."""
    gap_starts = array_prepend(col("spans.end_byte"), 0)
    gap_ends = array_append(col("spans.start_byte"), octet_length("text"))

    def remove_spans(text: Column) -> Column:
        segments = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "")

    cleaned_text = when(size("spans") > 0, bind_once(encode_utf8("text"), remove_spans))
    return annotated_df.withColumn("text", coalesce(cleaned_text, "text"))


class _TokenizedBatch:
    """Normalised words of a batch of texts, concatenated into one buffer for vectorized hashing."""

    def __init__(self, texts: Sequence[bytes]):
        self._bytes = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALISATION_TABLE)
        is_word_byte = np.frombuffer(self._bytes, np.uint8) != 32
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.first_bytes = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first_words = np.searchsorted(self.starts, self.first_bytes)

    def text_no(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_words, positions, side="right") - 1

    def window(self, position: int, length: int) -> list[bytes]:
        return self._bytes[
            self.starts[position] : self.ends[position + length - 1]
        ].split()

    def window_hashes(self, lengths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length with the n-gram hash at every position, even across text boundaries."""
        # Hash only the first and last eight bytes of each word, which is enough to find candidates.
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        n_bytes = np.minimum(self.ends - self.starts, 8)
        prefix, suffix = (
            uint64_view[offsets] & _LOW_BYTE_MASKS[n_bytes]
            for offsets in (self.starts, self.ends - n_bytes)
        )
        word_hashes = (
            prefix * _HASH_MULTIPLIER + (suffix << np.uint64(1))
        ) * _HASH_MULTIPLIER
        word_hashes ^= word_hashes >> np.uint64(32)
        hashes = np.zeros(len(word_hashes) + 1, np.uint64)
        for length in range(1, max(lengths, default=0) + 1):
            hashes = (hashes[:-1] + word_hashes[length - 1 :]) * _HASH_MULTIPLIER
            if length in lengths:
                yield length, hashes


class _NgramIndex:
    """Hash index of benchmark n-grams, which also stores the items' words to verify matches."""

    def __init__(self, items: Sequence[Row], ngram_size: int):
        self._item_ids = [item.item_id for item in items]
        self._words = tokens = _TokenizedBatch([item.text for item in items])
        self._lengths = np.minimum(np.diff(tokens.first_words), ngram_size)

        positions = np.arange(len(tokens.starts))
        item_indices = tokens.text_no(positions)
        hashes = np.zeros(len(positions), np.uint64)
        for length, ngram_hashes in tokens.window_hashes(set(self._lengths.tolist())):
            selected_positions = np.flatnonzero(
                self._lengths[item_indices[: len(ngram_hashes)]] == length
            )
            hashes[selected_positions] = ngram_hashes[selected_positions]
        positions = positions[
            positions + self._lengths[item_indices]
            <= tokens.first_words[item_indices + 1]
        ]
        self._positions = positions[np.argsort(hashes[positions])]
        self._hashes = hashes[self._positions]

        # Prefilter: a sparse bitmap of hash prefixes rejects most n-grams with a single lookup.
        prefix_bits = max(20, (4 * len(positions)).bit_length())
        self._shift = np.uint64(64 - prefix_bits)
        self._is_used = np.zeros(2**prefix_bits, bool)
        self._is_used[self._hashes >> self._shift] = True

    def occurrences(
        self, tokens: _TokenizedBatch
    ) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield `(text_index, position, length, item_ids)` for each n-gram match within one text."""
        item_ids_cache = {}
        for length, hashes in tokens.window_hashes(set(self._lengths.tolist())):
            candidates = np.flatnonzero(
                self._is_used[(hashes >> self._shift).view(np.int64)]
            )
            left, right = (
                self._hashes.searchsorted(hashes[candidates], side)
                for side in ("left", "right")
            )
            text_indices = tokens.text_no(candidates)
            is_match = (left < right) & (
                text_indices == tokens.text_no(candidates + length - 1)
            )
            matches = np.column_stack([text_indices, candidates, left, right])[is_match]
            for text_index, position, *index_range in matches.tolist():
                ngram = tokens.window(position, length)
                if (key := b" ".join(ngram)) not in item_ids_cache:
                    item_ids_cache[key] = self._items_with(
                        ngram, self._positions[slice(*index_range)]
                    )
                if item_ids_cache[key]:
                    yield text_index, position, length, item_ids_cache[key]

    def _items_with(self, ngram: list[bytes], positions: np.ndarray) -> frozenset:
        return frozenset(
            self._item_ids[item_index]
            for position, item_index in zip(positions, self._words.text_no(positions))
            if self._words.window(position, self._lengths[item_index]) == ngram
        )


def _batch_items_by_size(items_df: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield the items in one or more batches, computing sizes before collecting any items."""
    bucket = pmod(xxhash64("item_id", "text"), lit(_ITEM_BUCKETS))
    item_bytes = F.length("text") + coalesce(octet_length("item_id"), lit(0))
    start_bucket, batch_bytes = 0, 0
    for bucket_id, bucket_bytes in sorted(
        items_df.groupBy(bucket).agg(F.sum(item_bytes)).collect()
    ):
        if batch_bytes and batch_bytes + bucket_bytes > max_bytes:
            yield items_df.filter(bucket.between(start_bucket, bucket_id - 1)).collect()
            start_bucket, batch_bytes = bucket_id, 0
        batch_bytes += bucket_bytes
    yield items_df.filter(bucket >= start_bucket).collect()


def _add_ngram_matches(docs: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    """Merge the matches against `broadcast_index` into each row's `spans` and `item_ids`."""

    def match_batch(
        texts: list[bytes], existing_spans: list, existing_ids: list
    ) -> Iterator[tuple]:
        tokens = _TokenizedBatch(texts)
        word_offsets = tokens.first_words.tolist()
        byte_offsets = tokens.first_bytes.tolist()
        spans = [
            [tuple(span.values()) for span in doc_spans] for doc_spans in existing_spans
        ]
        item_id_sets = [{frozenset(ids)} for ids in existing_ids]
        for text_index, position, length, item_ids in broadcast_index.value.occurrences(
            tokens
        ):
            start_word = position - word_offsets[text_index]
            byte_offset = byte_offsets[text_index]
            start = tokens.starts.item(position)
            end = tokens.ends.item(position + length - 1)
            spans[text_index].append(
                (
                    start_word,
                    start_word + length,
                    start - byte_offset,
                    end - byte_offset,
                )
            )
            item_id_sets[text_index].add(item_ids)
        sorted_item_ids = (
            sorted(frozenset().union(*id_sets) - {None}) for id_sets in item_id_sets
        )
        return zip(
            np.diff(word_offsets).tolist(), map(_merge_spans, spans), sorted_item_ids
        )

    result_schema = f"n_words BIGINT, spans {SPANS_SCHEMA}, item_ids ARRAY<STRING>"
    match_columns = (col("spans"), col("item_ids"))
    return with_struct_fields(
        docs,
        apply_batch_udf(
            match_batch, result_schema, encode_utf8("text"), *match_columns
        ),
    )


def _merge_spans(
    spans: Iterable[tuple[int, int, int, int]],
) -> list[tuple[int, int, int, int]]:
    merged = []
    for start_word, end_word, start_byte, end_byte in sorted(spans):
        if merged and start_word <= merged[-1][1]:
            start_word, prev_end_word, start_byte, prev_end_byte = merged.pop()
            end_word = max(end_word, prev_end_word)
            end_byte = max(end_byte, prev_end_byte)
        merged.append((start_word, end_word, start_byte, end_byte))
    return merged
