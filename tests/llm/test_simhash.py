"""Tests for SimHash fingerprints and near-duplicate pairs and groups, checked against brute-force Python."""

from itertools import combinations
from random import Random

from xxhash import xxh64_intdigest

from harvane.llm import simhash
from harvane.llm.vantage_tree import find_near_pairs
from tests.builders import make_df
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, random_text


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_near_duplicate(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 3


def test_pairs_match_brute_force_across_shards_and_in_dense_cluster(spark):
    rng = Random(1)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    values = {
        flip_random_bits(centre, n_bits) for centre in centres for n_bits in range(5)
    }
    values |= {flip_random_bits(centres[0], 2) for _ in range(400)}
    values = sorted(value - 2**63 for value in values)
    fingerprints_df = make_df(
        spark, "fingerprint BIGINT", [(value,) for value in values]
    )
    actual = [
        tuple(sorted(pair))
        for pair in find_near_pairs(fingerprints_df, shard_rows=300).collect()
    ]
    assert sorted(actual) == [
        pair for pair in combinations(values, 2) if is_near_duplicate(*pair)
    ]


def test_groups_match_brute_force_with_edge_case_rows(spark):
    rows = [
        (i, f"{random_text(i % 3, 300)} {random_text(i, i // 3)}", "a")
        for i in range(45)
    ] + EDGE_CASE_ROWS
    fingerprints = [reference_simhash(text) for _, text, _ in rows]
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if is_near_duplicate(left, right):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    assert max(map(len, groups.values())) > 3

    def get_min_doc_id(value):
        member_ids = {
            row[0]
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in groups[value]
        }
        return min(member_ids - {None}, default=None)

    expected = [
        (row[0], value, get_min_doc_id(value)) for row, value in zip(rows, fingerprints)
    ]
    actual = simhash.find_near_duplicate_groups(
        make_documents(spark, rows, "fingerprint", "group")
    ).collect()
    actual_unsigned = [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ]
    assert sorted(actual_unsigned, key=str) == sorted(expected, key=str)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, random_text(1), "a"),
        (1, random_text(1).replace("ba", "BA").replace(" ", "\n"), "b"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents(spark, rows + EDGE_CASE_ROWS, "_key", "group")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "source", "_key", "group"]
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        9001,
        9004,
        9005,
        9005,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).collect() == []
