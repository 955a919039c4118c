"""SimHash near-duplicate detection: similar texts have fingerprints with a low Hamming distance."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col
from xxhash import xxh64_intdigest

from harvane.llm.corpus import doc_id, get_unused_column_name, row_key, encode_utf8
from harvane.llm.tasks import apply_row_udf
from harvane.llm.vantage_tree import find_near_pairs
from harvane.operators.graph import connected_components
from harvane.operators.keyed import top_n_by_key, join_aggregates
from harvane.sources.scratch import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def simhash_fingerprint(column: str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text column as a BIGINT.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Words are
    split on ASCII whitespace, and only A-Z are lowercased. A shingle is `shingle_words` words
    joined by spaces, or all words if there are fewer. Repeated shingles count once per occurrence.
    Null texts and texts without words have fingerprint 0.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()

    return apply_row_udf(compute_simhash, "BIGINT", encode_utf8(column))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row.

    Documents are connected if their fingerprints differ in at most `max_bits` bits. `component_id`
    is the minimum `doc_id` in the connected component. The search is exact. Identical fingerprints
    are deduplicated before the search, and texts without words are grouped like any others. Rows
    with a null ID still connect documents, but a component with only null IDs has a null ID.
    """
    fingerprints_df = materialize(
        docs.select(
            doc_id(), simhash_fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    groups_df = materialize(_group_fingerprints(fingerprints_df, max_bits))
    component_ids_df = groups_df.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    components_df = join_aggregates(groups_df, component_ids_df, ["group"]).select(
        "fingerprint", "component_id"
    )
    return fingerprints_df.join(components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep only the row with the lowest `doc_id` in each group from `find_near_duplicate_groups`.

    Null IDs sort last, a hash of the text breaks ties, and duplicate rows are kept only once.
    """
    key_col = get_unused_column_name(docs, "_key")
    keyed_df = docs.withColumn(key_col, row_key("text"))
    fingerprints_df = materialize(
        keyed_df.select(
            key_col,
            doc_id(),
            simhash_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    members_df = join_aggregates(
        fingerprints_df, _group_fingerprints(fingerprints_df, max_bits), ["fingerprint"]
    )
    retained_keys_df = top_n_by_key(
        members_df, ["group"], [asc_nulls_last("doc_id"), key_col], 1
    ).select(key_col)
    row_number_col = get_unused_column_name(docs, "_repeat_no")
    retained_df = keyed_df.join(materialize(retained_keys_df), key_col, "semi")
    return top_n_by_key(retained_df, [key_col], [key_col], 1, row_number_col).drop(
        key_col, row_number_col
    )


def _group_fingerprints(fingerprints_df: DataFrame, max_bits: int) -> DataFrame:
    """Return `(fingerprint, least_id, group)` for each distinct fingerprint."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    edges_df = materialize(find_near_pairs(distinct_df, max_bits, spanning=True))
    components_df = connected_components(edges_df).select(
        col("node").alias("fingerprint"), "component"
    )
    return distinct_df.join(components_df, "fingerprint", "left").select(
        "fingerprint", "least_id", coalesce("component", "fingerprint").alias("group")
    )
