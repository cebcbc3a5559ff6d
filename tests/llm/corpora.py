"""Small test corpora. All words and texts are synthetic."""

import random
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = "doc_id long, text string"
LONG_TEXT = " ".join(f"w{i % 5003}" for i in range(250_000))
# Covers nulls, blank texts, duplicate rows and IDs, unusual characters and a text over 1 MB.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9004, "another text under that id"),
    (None, "a text without an id"),
    (None, None),
    (-5, "ÉTÉ été İ 😀 a\x00b 漢字 no break"),
    (2**62, LONG_TEXT),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a b bucket cell cells content count digest epoch fingerprint first held_out id key kept node "
    "original part payload place position rank row row_no score shard size slot spans start "
    "target tie tile verdict weight word words _salt odd.name"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def make_vocabulary(syllables: str, size: int = 400) -> list[str]:
    rng = random.Random(syllables)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(size)
    )
    return list(dict.fromkeys(words))


WORDS = make_vocabulary("ta re mo lin sa ve ro pan di cu")
TOXIC_WORDS = ["grobnik", "zarfhead", "splug", "wretchnoz"]


def generate_text(
    rng: random.Random, length: int, vocabulary: Sequence[str] = WORDS
) -> str:
    weights = [1 / (rank + 5) for rank in range(len(vocabulary))]
    return " ".join(rng.choices(vocabulary, weights, k=length))


def inject_toxic_words(rng: random.Random, text: str) -> str:
    words = text.split()
    for toxic_word in rng.choices(TOXIC_WORDS, k=3):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def degrade_text(rng: random.Random, text: str) -> str:
    words = text.split()
    uppercase_text = "!! ".join(words).upper()
    repetitive_text = " ".join(words[:1] * len(words))
    return rng.choice([" | ".join(words), uppercase_text, repetitive_text])


def compute_component_labels(
    ids: Sequence[int | None], edges: Sequence[tuple[int, int]]
) -> list:
    """Return the minimum ID in each row's connected component; ``edges`` are row index pairs."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
