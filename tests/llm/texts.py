"""Small test corpora. All words, sources and labels are synthetic."""

from random import Random

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü".split()
WORDS = [first + second for first in _SYLLABLES for second in _SYLLABLES]


def random_text(seed, length=60):
    return " ".join(Random(seed).choices(WORDS, k=length))


# Covers nulls in every column, blank and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n", "b"),
    (None, "Ünï \u00a0 CÖDE 日本語 😀", "a"),
    (9004, random_text("long", 40_000), "b"),
    (9005, "said twice over", "a"),
    (9005, "said twice over", "a"),
    (9005, "another text", "b"),
    (None, None, None),
]


def make_documents(spark, rows, *extra_columns):
    """Build a `DOCUMENTS_SCHEMA` DataFrame, with `extra_columns` set to "mine" to test name collisions."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} STRING" for name in extra_columns)]
    )
    return make_df(
        spark, schema, [(*row, *["mine"] * len(extra_columns)) for row in rows]
    ).coalesce(2)
