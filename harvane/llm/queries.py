"""Queries that run the corpus operators over full tables with their production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from harvane.llm import (
    decontamination,
    line_dedup,
    mixing,
    neighbours,
    quality,
    simhash,
    toxicity,
)
from harvane.llm.corpus import read_corpus
from harvane.llm.main_text import with_main_text
from harvane.llm.token_counts import Tokenizer, apply_edits, with_token_counts
from harvane.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, with_url_verdict

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
QUERY_ID_MODULUS = 20

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, up to 2 copies each."""
    docs = read_corpus(spark, data_dir, "documents")
    mix_plan_df = mixing.with_copy_counts(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return mix_plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with its neighbours as JSON. Holds out 20% of the labels."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.with_toxicity(docs, model).select(
        *_prediction_columns(is_held_out, TOXICITY_THRESHOLD),
        to_json("evidence").alias("evidence")
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier for a corpus, holding out 25% of the labels."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return quality.fit_quality(read_corpus(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out."""
    docs = read_corpus(spark, data_dir, "documents")
    scored_df = quality.with_quality(docs, quality_model(spark, data_dir))
    return scored_df.select(
        *_prediction_columns(_is_quality_holdout(), QUALITY_THRESHOLD), "saving"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a digest of the matched item IDs."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def edited_token_counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return token counts before and after each document's `edits`, and the characters re-encoded."""
    counted_df = with_token_counts(docs.select("doc_id", "text", "edits"), tokenizer)
    return apply_edits(
        counted_df.withColumnRenamed("n_tokens", "before"), tokenizer
    ).select(
        "doc_id",
        col("before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_edited"),
        col("encoded_chars").alias("reencoded_chars"),
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a model fitted on the labels."""
    classified_df = with_url_verdict(pages, fit_url_model(labelled_urls), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines that occur in five or more sources from each document."""
    cleaned_df = line_dedup.remove_boilerplate(
        read_corpus(spark, data_dir, "documents")
    )
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for embeddings whose ID is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    pages = with_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(2, of=4)


def _prediction_columns(is_held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
