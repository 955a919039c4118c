"""Five-stage pipeline that turns a raw corpus into a training data mix.

Each stage takes `(spark, docs, sf_dir)`: the output of the previous stage, and the corpus directory
that holds the labels and benchmark. Stages preserve all input columns, regardless of their names.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from harvane import configure
from harvane.llm import decontamination, line_dedup, mixing, quality, queries, simhash
from harvane.llm.corpus import read_corpus
from harvane.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including null and empty texts."""
    model = queries.quality_model(spark, sf_dir)
    meets_threshold = col("score") >= queries.QUALITY_THRESHOLD
    return _apply_operator(
        docs, lambda df: quality.with_quality(df, model).filter(meets_threshold)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping the first occurrence, and update `n_chars`.

    No rows are dropped. One copy of a mirrored article stays intact and the others become empty.
    """
    configure(spark)

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        cleaned_df = line_dedup.remove_boilerplate(df, keep_first=True)
        if "n_chars" not in df.columns:
            return cleaned_df
        new_length = when(col("n_removed") > 0, length("text"))
        return cleaned_df.withColumn("n_chars", coalesce(new_length, "n_chars"))

    return _apply_operator(docs, deduplicate_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster."""
    configure(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap a benchmark passage."""
    benchmark_df = read_corpus(spark, sf_dir, "benchmark")

    def decontaminate(df: DataFrame) -> DataFrame:
        annotated_df = decontamination.with_contamination(df, benchmark_df)
        return decontamination.drop_contaminated(annotated_df)

    return _apply_operator(docs, decontaminate)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per copy with a 1-based `copy_no`."""
    configure(spark)
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return _apply_operator(
        docs,
        lambda df: mixing.explode_copies(mixing.with_copy_counts(df, weights)),
        "copy_no",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *added_columns: str
) -> DataFrame:
    """Apply an operator and select the columns of `docs` plus `added_columns`.

    Passthrough columns are temporarily aliased so that the operator cannot overwrite them.
    """
    alias_to_name = {
        name if name in DOCUMENT_COLUMNS else f"_further_{index}": name
        for index, name in enumerate(docs.columns)
    }
    result_df = operator(docs.toDF(*alias_to_name))
    original_columns = [
        col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in added_columns
    ]
    return result_df.select(*original_columns, *added_columns)
