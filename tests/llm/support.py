"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

FUNCTION_WORDS = "the of and to in a is it on as".split()
SYLLABLES = "an ber ci do el fa gri hu ix jo ka lé mu nor ña ost pra qui ro sä".split()


def prose(seed, n_words):
    """Generate deterministic text from pseudo-words, function words, punctuation and line breaks."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        is_function_word = rng.random() < 0.35
        word = (
            rng.choice(FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(words).strip()


def make_edge_case_rows(long_text_words=120_000):
    """Return rows covering null, blank and very long texts, exact duplicates, and duplicate, null and extreme IDs."""
    passage = prose("passage", 70)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "\x00 \u00a0\U0001f600 é\u2003É"),
        (904, prose("long", long_text_words) + "\n" + passage),
        (905, passage + " " + prose("twice", 40)),
        (905, passage + " " + prose("twice", 40)),
        (906, prose("one", 60)),
        (906, prose("other", 60)),
        (None, prose("unnamed", 30) + " " + passage),
        (None, None),
        (-(2**63), prose("lowest", 50)),
        (2**63 - 2, prose("lowest", 50)),
    ]


def make_texts_df(spark, rows, *conflicting_columns, num_partitions=3):
    """Build a DataFrame of ``doc_id`` and ``text``.

    If ``conflicting_columns`` are given, add them and ``INTERNAL_COLUMNS`` to test for column name collisions.
    """
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )
    extra_columns = (
        (*conflicting_columns, *INTERNAL_COLUMNS) if conflicting_columns else ()
    )
    return df.select("*", *(lit("mine").alias(name) for name in extra_columns))


INTERNAL_COLUMNS = (
    "rank",
    "version",
    "anchor",
    "blob_id",
    "_rank",
    "_record",
    "_found",
    "_verdicts",
    "_piece",
    "odd.name",
)


def assert_internal_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMNS
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
