"""Removal of boilerplate: lines that appear on many different sites. Built-in functions only."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from harvane.functions.columns import bind_once
from harvane.llm.corpus import doc_id, get_unused_column_name, row_key
from harvane.sources.scratch import materialize

# An estimate decides on its own only this many standard errors away from the threshold.
_MARGIN_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Cut from `text` every line that is found under `min_sites` or more values of `site`.

    Adds `n_lines` (before) and `n_removed`. Lines end at line feeds, and are compared by a 64-bit
    hash that ignores carriage returns and the spaces around them. The others stay exactly as they
    were. With `keep_first`, a line stays in the document with the least `doc_id` that has it, so
    an article that many sites mirror survives once.

    Every row is returned, even if its text ends up empty. Blank lines always stay, a null text
    stays null, and null and empty texts have no lines. All null sites count as one. Repeated rows
    add no site and are cut alike.
    """
    text = col("text").cast("string")
    identity = row_key("text")
    hashes = transform(_split_lines(text), _line_hash)
    lines = materialize(
        docs.select(identity.alias("key"), doc_id(), xxhash64(site).alias("site"), text)
        .select("key", "doc_id", "site", posexplode(hashes).alias("line_no", "line"))
        .filter(col("line") != _line_hash(lit("")))
    )
    doomed = lines.join(find_boilerplate_lines(lines, min_sites, sketch_bits), "line")
    if keep_first:
        doomed = doomed.filter(
            isnull("doc_id") | (col("doc_id") != col("first_doc_id"))
        )

    key = get_unused_column_name(docs, "_key")
    cut = get_unused_column_name(docs, "_cut")
    cuts = doomed.groupBy("key").agg(collect_set("line_no")).toDF(key, cut)
    changes = {
        "text": when(isnull(cut), text).otherwise(_remove_lines(text, col(cut))),
        "n_lines": when(text != "", size(_split_lines(text))).otherwise(0).cast("long"),
        "n_removed": coalesce(array_size(cut), lit(0)).cast("long"),
    }
    keyed = docs.withColumn(key, identity)
    return (
        keyed.join(materialize(cuts), key, "left").withColumns(changes).drop(key, cut)
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """`(line, first_doc_id)` of the lines on `min_sites` or more sites, from `(line, site, doc_id)`.

    Each task sends one HyperLogLog sketch per line, however many sites have it. Only the lines
    whose estimate is too near the threshold are counted exactly, and those have few sites.
    """
    margin = 1 + min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    first = F.min("doc_id").alias("first_doc_id")
    candidates = materialize(
        lines.groupBy("line")
        .agg(estimate.alias("sites"), first)
        .filter(col("sites") >= min_sites - margin)
    )
    is_certain = col("sites") >= min_sites + margin
    counted = (
        lines.join(candidates.filter(~is_certain), "line", "semi")
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"), first)
        .filter(col("sites") >= min_sites)
    )
    return materialize(candidates.filter(is_certain).union(counted).drop("sites"))


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _line_hash(line: Column) -> Column:
    return xxhash64(trim(replace(line, lit("\r"))))


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(transform(kept, lambda line_no: lines[line_no]), "\n")

    return bind_once(_split_lines(text), remaining)
