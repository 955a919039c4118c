"""Toxicity scoring with k-nearest neighbours over labelled texts, by TF-IDF cosine similarity.

Toxicity depends on a few words, while the rest determine a text's topic. With the full vocabulary,
nearest neighbours would only share the topic. The vocabulary is therefore limited to terms
associated with the label (Yang and Pedersen, "A comparative study on feature selection in text
categorization", 1997). Within that vocabulary, similarities and neighbours are exact.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log,
    try_divide,
)

from harvane.functions.columns import make_struct
from harvane.llm.block_max import BlockMaxIndex, SparseVector
from harvane.llm.corpus import encode_utf8
from harvane.llm.labelled import CLASSES, NUM_FOLDS, Calibration, sample_examples
from harvane.llm.tasks import (
    apply_batch_udf,
    apply_row_udf,
    broadcast_model,
    with_struct_fields,
)
from harvane.operators.keyed import top_n_by_key
from harvane.sources.scratch import materialize

EVIDENCE_SCHEMA = "ARRAY<STRUCT<doc_id: BIGINT, label: INT, cosine: DOUBLE>>"

# Minimum ratio of a term's frequency in toxic texts to that in non-toxic texts. Without it,
# benign terms would outweigh the few insults in a long text.
MIN_LIFT = 8

# Out-of-vocabulary words are modelled as one extra dimension unique to each text, weighted as
# this many average terms. This stops a single shared term from making two texts similar.
OTHER_WORDS = 2

# Non-ASCII punctuation blocks: Latin-1, General Punctuation and CJK.
_PUNCTUATION_PATTERN = re.compile(r"[\x80-\xbf\u2000-\u206f\u3000-\u303f]")
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

# Sentinel fold that contains no examples, so holding it out keeps the full training set.
_NO_FOLD = NUM_FOLDS

Neighbour = tuple[int, int, float]


def extract_terms(text: bytes) -> list[bytes]:
    """Split a text into lowercase words."""
    lowered = text.decode(errors="replace").lower()
    return (
        _PUNCTUATION_PATTERN.sub(" ", lowered)
        .encode()
        .translate(_NORMALISATION_TABLE)
        .split()
    )


class ExampleIndex:
    """An index of labelled examples as unit TF-IDF vectors. Terms with an `idf` of 0 are ignored."""

    def __init__(self, examples: Sequence[Row], idf: np.ndarray, k: int):
        self._idf, self._k = idf, k
        self._other_words = OTHER_WORDS * idf[idf > 0].mean() if idf.any() else 1.0
        self._examples = [(example.doc_id, example.label) for example in examples]
        self._index = BlockMaxIndex(
            [self._vector(row.terms) for row in examples], len(idf)
        )

    def neighbours(self, term_ids: Sequence[int]) -> list[Neighbour]:
        """Return `(doc_id, label, cosine)` for the nearest examples sharing a term, nearest first."""
        if not term_ids:
            return []
        positions, cosines = self._index.nearest(self._vector(term_ids), self._k)
        return [
            (*self._examples[position], cosine)
            for position, cosine in zip(positions, cosines.tolist())
        ]

    def _vector(self, term_ids: Sequence[int]) -> SparseVector:
        unique_ids, counts = np.unique(
            np.array(term_ids, dtype=int), return_counts=True
        )
        weights = (1 + np.log(counts)) * self._idf[unique_ids]
        return unique_ids[weights > 0], weights[weights > 0] / math.hypot(
            *weights, self._other_words
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The term-to-ID vocabulary, the example index, and the calibration from votes to score."""

    vocabulary: Mapping[bytes, int]
    examples: ExampleIndex
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    k: int = 10,
    max_terms: int = 1000,
    max_examples: int = 5000,
    max_bytes: int = 16 * 2**20,
) -> ToxicityModel:
    """Fit a k-NN model on documents labelled 1 (toxic) or 0 in `labels`, keyed by `doc_id`.

    The index holds at most `max_examples` texts and `max_bytes` per class, and `max_terms` terms.
    Document frequencies are computed over all of `docs`. With only one class, every text scores
    close to that label. With no labels, every text scores 0.
    """
    sample_df = sample_examples(docs, labels, label, max_examples, max_bytes)
    selected_terms = _select_discriminative_terms(sample_df, max_terms)
    vocabulary = {
        term: term_id
        for term_id, term in enumerate(sorted({term for _, term in selected_terms}))
    }
    idf = _compute_idf(docs, vocabulary)

    term_ids = apply_row_udf(
        lambda text: _to_term_ids(text, vocabulary), "ARRAY<INT>", col("text")
    )
    examples = sample_df.withColumn("terms", term_ids).drop("text").collect()
    # Cluster examples into blocks by their rarest term to keep the block-max bounds tight.
    examples.sort(
        key=lambda row: (max(row.terms, key=idf.item, default=-1), row.draw, row.label)
    )

    def build_index_excluding(fold: int) -> ExampleIndex:
        term_mask = np.zeros(len(idf))
        term_mask[
            [
                vocabulary[term]
                for held_out_fold, term in selected_terms
                if held_out_fold == fold
            ]
        ] = 1
        return ExampleIndex(
            [row for row in examples if row.fold != fold], idf * term_mask, k
        )

    fold_indexes = [build_index_excluding(fold) for fold in range(NUM_FOLDS)]
    vote_shares = [
        _compute_vote_shares(fold_indexes[row.fold].neighbours(row.terms))
        for row in examples
    ]
    calibration = (
        Calibration.fit(vote_shares, examples)
        if vote_shares
        else Calibration.always(0, len(CLASSES))
    )
    return ToxicityModel(vocabulary, build_index_excluding(_NO_FOLD), calibration)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and its nearest neighbours as `evidence`.

    Texts are never truncated and the score depends only on the text, so duplicate rows get the
    same score. Ties between neighbours are broken deterministically by their texts. Null or empty
    texts, and texts with no vocabulary term, have no evidence and get the base rate for such texts.
    Does not shuffle.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: list[bytes]) -> zip:
        model = model_broadcast.value
        evidence = [
            model.examples.neighbours(_to_term_ids(text, model.vocabulary))
            for text in texts
        ]
        return zip(
            model.calibration(
                [_compute_vote_shares(neighbours) for neighbours in evidence]
            ),
            evidence,
        )

    return with_struct_fields(
        docs,
        apply_batch_udf(
            score_batch,
            f"score DOUBLE, evidence {EVIDENCE_SCHEMA}",
            encode_utf8("text"),
        ),
    )


def _to_term_ids(text: bytes, vocabulary: Mapping[bytes, int]) -> list[int]:
    return [
        vocabulary[term]
        for term in filter(vocabulary.__contains__, extract_terms(text))
    ]


def _compute_vote_shares(neighbours: Sequence[Neighbour]) -> list[float]:
    """Return each label's vote share, adding 1 to the total so distant neighbours count little."""
    votes = [0.0, 0.0]
    for _, label, cosine in neighbours:
        votes[label] += cosine**2
    return [vote / (1 + sum(votes)) for vote in votes]


def _compute_idf(docs: DataFrame, vocabulary: Mapping[bytes, int]) -> np.ndarray:
    doc_count_id = len(vocabulary)
    distinct_term_ids = apply_row_udf(
        lambda text: [doc_count_id, *set(_to_term_ids(text, vocabulary))],
        "ARRAY<INT>",
        encode_utf8("text"),
    )
    doc_frequencies = np.zeros(doc_count_id + 1)
    for term_id, count in (
        docs.select(explode(distinct_term_ids)).groupBy("col").count().collect()
    ):
        doc_frequencies[term_id] = count
    return 1 + np.log(
        (1 + doc_frequencies[doc_count_id]) / (1 + doc_frequencies[:doc_count_id])
    )


def _select_discriminative_terms(sample_df: DataFrame, max_terms: int) -> list[Row]:
    """Return `(left_out, term)` rows with the terms the G-test selects for each held-out fold."""
    fold_label_counts = sample_df.groupBy("fold", "label").count().collect()

    def contingency_table_excluding(fold: int) -> Column:
        cells = {}
        for label in CLASSES:
            total = sum(
                count
                for row_fold, row_label, count in fold_label_counts
                if row_fold != fold and row_label == label
            )
            n_with_term = count_if((col("fold") != fold) & (col("label") == label))
            cells |= {
                f"with_{label}": n_with_term,
                f"without_{label}": total - n_with_term,
            }
        return make_struct(left_out=lit(fold), **cells)

    terms = apply_row_udf(
        lambda text: list(set(extract_terms(text))), "ARRAY<BINARY>", col("text")
    )
    term_counts_df = materialize(
        sample_df.select("fold", "label", explode(terms).alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("texts"),
            array(*map(contingency_table_excluding, range(_NO_FOLD + 1))),
        )
        .toDF("term", "texts", "counts")
        .filter(col("texts") > 1)
    )
    # Adjust for multiple comparisons so that only a few unrelated terms pass by chance.
    g_threshold = math.log(1 + term_counts_df.count())
    significant_df = (
        term_counts_df.select("term", inline("counts"))
        .filter(
            _class_document_frequency(label=1)
            >= MIN_LIFT * _class_document_frequency(label=0)
        )
        .select("left_out", "term", _g_test().alias("g"))
        .filter(col("g") >= g_threshold)
    )
    top_terms_df = top_n_by_key(
        significant_df, ["left_out"], [desc("g"), "term"], max_terms
    )
    return top_terms_df.select("left_out", "term").collect()


def _class_document_frequency(label: int) -> Column:
    """Return the fraction of a class's texts that contain the term."""
    return try_divide(f"with_{label}", col(f"with_{label}") + col(f"without_{label}"))


def _g_test() -> Column:
    """Return the log-likelihood ratio statistic for a term's 2x2 contingency table."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    a, b, c, d = map(col, ("with_0", "with_1", "without_0", "without_1"))
    return 2 * (
        sum_xlogx(a, b, c, d, a + b + c + d) - sum_xlogx(a + b, c + d, a + c, b + d)
    )
