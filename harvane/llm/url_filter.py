"""Allowing and blocking URLs: fixed rules first, then logistic regression on character n-grams.

Features and scores are built-in functions and MLlib fits the weights, so no Python runs in a task.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from harvane.functions.columns import array_sum
from harvane.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Weights are whole millionths, so a score does not depend on the order in which they are added.
_FIXED_POINT_SCALE = 10**6

_MAX_ITERATIONS = 500
_EXAMPLES_PER_TASK = 5000


class Rule(NamedTuple):
    """The verdict for a host and its subdomains, on all paths that start with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """The log-odds of a block, in millionths: an intercept, and a weight per hash bucket."""

    intercept: int
    weights: Sequence[int]


def extract_host(url: Column) -> Column:
    """From the first `://` to `/`, `?` or `#`, with A to Z in lower case; empty if there is none."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """From the end of the host to `?` or `#`; empty if there is no `://`."""
    return _extract_url_part(url, 2)


def fit_url_model(
    labelled: DataFrame,
    buckets: int = 2**16,
    max_examples: int = 10_000,
    ridge: float = 1e-3,
) -> UrlModel:
    """Learn from a table of `url` and boolean `blocked`, up to `max_examples` of either kind.

    URLs with the same host, path and label count once, and null labels are ignored. If all labels
    are the same, the model gives every URL that label. Without any label, it blocks nothing.
    """
    url, blocked = col("url"), col("blocked")
    known = materialize(
        labelled.select(extract_host(url), extract_path(url), blocked.cast("boolean"))
        .toDF("host", "path", "blocked")
        .dropna()
        .distinct()
    )
    sizes = dict(known.groupBy("blocked").count().collect())
    if len(sizes) < 2:
        return UrlModel(
            10 * _FIXED_POINT_SCALE if True in sizes else -10 * _FIXED_POINT_SCALE, [0]
        )

    def drawn(label: bool) -> DataFrame:
        ordered = known.filter(blocked == label).orderBy(
            xxhash64("host", "path"), "host", "path"
        )
        stands_for = max(1.0, sizes[label] / max_examples)
        return ordered.limit(max_examples).withColumn("weight", lit(stands_for))

    n_examples = sum(min(size, max_examples) for size in sizes.values())
    examples = materialize(
        drawn(False)
        .union(drawn(True))
        .select(
            _hash_ngram_features(buckets).cast("ARRAY<STRING>"),
            blocked.cast("double"),
            "weight",
        )
        .toDF("buckets", "label", "weight")
    ).coalesce(n_examples // _EXAMPLES_PER_TASK + 1)
    used = sorted(
        bucket for (bucket,) in examples.select(explode("buckets")).distinct().collect()
    )
    vectors = CountVectorizerModel.from_vocabulary(
        used, "buckets", "features"
    ).transform(examples)
    fitted = LogisticRegression(
        weightCol="weight",
        regParam=ridge,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    ).fit(vectors)
    if fitted.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError("The URL model did not settle; try a greater ridge")

    weights = [0] * buckets
    for bucket, weight in zip(used, fitted.coefficients.toArray()):
        weights[int(bucket)] = round(weight * _FIXED_POINT_SCALE)
    return UrlModel(round(fitted.intercept * _FIXED_POINT_SCALE), weights)


def with_url_verdict(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Judge every row's `url`. Adds `host`, `path`, `rule`, `block_score` and `verdict`.

    The longest rule that fits decides and is named in `rule`, as host and path. Of equally long
    ones, the first listed wins. Without a rule, a URL is blocked if `block_score`, the model's
    probability, reaches `threshold`. A null URL, or one without `://`, has an empty host and path
    and is judged by the model. URLs may have any length, and repeated rows are judged alike.
    Nothing is shuffled.
    """
    host, path = col("host"), col("path")
    fitting, verdicts = [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        fitting.append(when(fits, rule.host + rule.path))
        verdicts.append(when(col("rule") == rule.host + rule.path, rule.verdict))

    # The optimizer folds this into one constant, where a list would be one expression per weight.
    weights = from_json(lit(json.dumps(list(model.weights))), "ARRAY<BIGINT>")
    log_odds = model.intercept + array_sum(
        _hash_ngram_features(len(model.weights)), lambda at: weights[at]
    )
    by_model = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
        .withColumn("rule", coalesce(*fitting, lit(None).cast("string")))
        .withColumn("block_score", 1 / (1 + exp(-log_odds / _FIXED_POINT_SCALE)))
        .withColumn("verdict", coalesce(*verdicts, by_model))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(
        regexp_extract(url.cast("string"), _HOST_AND_PATH_PATTERN, group), lit("")
    )


def _hash_ngram_features(count: int) -> Column:
    """The distinct hash buckets of the n-grams of `host` and of `path`, with their ends marked."""

    def hashed(part: str, length: int) -> Column:
        marked = concat(lit("^^"), part, lit("$"))
        grams = regexp_extract_all(marked, lit(f"(?s)(?=(.{{{length}}}))."))
        return transform(grams, lambda gram: pmod(F.hash(lit(part), gram), lit(count)))

    parts = [
        hashed(part, length) for part in ("host", "path") for length in NGRAM_LENGTHS
    ]
    return array_distinct(concat(*parts))
