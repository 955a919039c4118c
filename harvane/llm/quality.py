"""Compression-based quality scoring: good text compresses better with a dictionary of good text."""

from collections.abc import Sequence
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame, Row

from harvane.llm.corpus import encode_utf8
from harvane.llm.labelled import CLASSES, NUM_FOLDS, Calibration, sample_examples
from harvane.llm.tasks import apply_batch_udf, broadcast_model, with_struct_fields

# Texts are compressed in chunks. In a single long frame the text would soon act as its own
# dictionary, and the difference between the two dictionaries would shrink with text length.
CHUNK_BYTES = 1024

_COMPRESSION_LEVEL = 3

# Dictionary training needs a minimum chunk count and size, so small classes use smaller chunks.
# Below these limits the raw text is used as the dictionary, which then has no entropy tables.
_MIN_TRAINING_PIECES, _MIN_PIECE_BYTES = 32, 16

# A difference of one or two bytes is noise, so savings are smoothed with a prior equivalent to
# this many bytes of average text.
_PRIOR_BYTES = 32


@dataclass(frozen=True)
class QualityModel:
    """Zstandard dictionaries for bad and good text, with the calibration from saving to score."""

    dictionaries: tuple[bytes, ...]
    mean_saving: float
    calibration: Calibration


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 4000,
    max_bytes: int = 8 * 2**20,
    dictionary_bytes: int = 64 * 2**10,
) -> QualityModel:
    """Fit a quality model on documents labelled 1 (good) or 0 (bad) in `labels`, keyed by `doc_id`.

    Training uses at most `max_examples` texts and `max_bytes` per class. With only one class,
    every text scores close to that label. With no labels, every text scores 1.
    """
    sample_df = sample_examples(docs, labels, label, max_examples, max_bytes)
    examples = sorted(
        sample_df.collect(), key=lambda example: (example.draw, example.label)
    )
    examples = [example for example in examples if example.text]
    if not examples:
        return QualityModel((b"", b""), 0.0, Calibration.always(1, n_measures=1))

    evaluated, saved_bytes = [], []
    for fold in range(NUM_FOLDS):
        held_out = [example for example in examples if example.fold == fold]
        training = [example for example in examples if example.fold != fold]
        evaluated += held_out
        saved_bytes += _compute_saved_bytes(
            _train_dictionaries(training, dictionary_bytes),
            [row.text for row in held_out],
        )
    mean_saving = sum(saved_bytes) / sum(len(example.text) for example in evaluated)
    savings = [
        _compute_smoothed_saving(n_bytes, row.text, mean_saving)
        for n_bytes, row in zip(saved_bytes, evaluated)
    ]
    calibration = Calibration.fit([[saving] for saving in savings], evaluated)
    return QualityModel(
        _train_dictionaries(examples, dictionary_bytes), mean_saving, calibration
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a text is good, and the `saving` it is derived from.

    `saving` is the compressed size with the bad dictionary minus that with the good one, per byte
    of text. Texts are never truncated and the score depends only on the text, so duplicate rows
    get the same score. Null or empty texts score 0. Does not shuffle.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: list[bytes]) -> list[tuple[float, float]]:
        model = model_broadcast.value
        saved_bytes = _compute_saved_bytes(model.dictionaries, texts)
        savings = [
            _compute_smoothed_saving(n_bytes, text, model.mean_saving)
            for n_bytes, text in zip(saved_bytes, texts)
        ]
        results = zip(model.calibration(savings), savings)
        return [result if text else (0.0, 0.0) for text, result in zip(texts, results)]

    return with_struct_fields(
        docs,
        apply_batch_udf(
            score_batch, "score DOUBLE, saving DOUBLE", encode_utf8("text")
        ),
    )


def _pieces(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[bytes]:
    return [
        text[start : start + chunk_bytes] for start in range(0, len(text), chunk_bytes)
    ]


def _train_dictionaries(
    examples: Sequence[Row], dictionary_bytes: int
) -> tuple[bytes, ...]:
    def train_for_class(label: int) -> bytes:
        text = b"\n".join(
            example.text for example in examples if example.label == label
        )
        chunk_bytes = min(CHUNK_BYTES, len(text) // _MIN_TRAINING_PIECES)
        if chunk_bytes < _MIN_PIECE_BYTES:
            return text[:dictionary_bytes]
        chunks = _pieces(text, chunk_bytes)
        return zstandard.train_dictionary(
            dictionary_bytes, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()

    return tuple(map(train_for_class, CLASSES))


def _compute_saved_bytes(
    dictionaries: Sequence[bytes], texts: Sequence[bytes]
) -> list[int]:
    """Return the bytes saved per text by using the good dictionary instead of the bad one."""
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in dictionaries
    )
    return [
        sum(
            len(compress_bad(chunk)) - len(compress_good(chunk))
            for chunk in _pieces(text)
        )
        for text in texts
    ]


def _compute_smoothed_saving(
    saved_bytes: int, text: bytes, mean_saving: float
) -> float:
    return (saved_bytes + _PRIOR_BYTES * mean_saving) / (len(text) + _PRIOR_BYTES)
