"""A small test corpus with edge cases. All prose, low-quality text and pages are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from functools import cache
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rooftally.llm.bpe import DEFAULT_VOCABULARY
from tests.support import df_from_tuples

_SYLLABLES = [
    "ka",
    "ré",
    "mo",
    "tun",
    "sil",
    "ve",
    "ña",
    "or",
    "the",
    "ing",
    "bü",
    "ast",
    "pe",
]
_LEXICON = [
    "".join(random.Random(seed).choices(_SYLLABLES, k=1 + seed % 4))
    for seed in range(3000)
]
# Names that collide with the operators' internal columns, plus some that require quoting.
CLASHING_NAMES = [
    *"id node root digest place block bucket size line removed spans first_id members".split(),
    *"run source arc lane rank count point reason draw votes _0 _1 a.b".split(),
    "odd `name`",
]

Row = tuple[int | None, str | None]


def generate_text(num_words: int, rng: random.Random, line_words: int = 40) -> str:
    """Generate sentences of about ten words, with a line break about every `line_words` words."""
    parts, starts_sentence = [], True
    for word in rng.choices(_LEXICON, k=num_words):
        word = word.capitalize() if starts_sentence else word
        starts_sentence = rng.random() < 0.1
        ends_line = starts_sentence and rng.random() < 10 / line_words
        parts.append(word + "." * starts_sentence + ("\n" if ends_line else " "))
    return "".join(parts).rstrip()


def mutate_text(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(_LEXICON[:5])
    return " ".join(words)


@cache
def corpus() -> list[Row]:
    """Return prose rows with exact duplicates, near duplicates, shared passages and edge cases."""
    rng = random.Random(1)
    texts = [generate_text(rng.randint(20, 150), rng) for _ in range(25)]
    texts += [mutate_text(texts[i % 3], rng.randint(0, 3), rng) for i in range(20)]
    passage = generate_text(55, rng)
    texts += [
        f"{generate_text(i * 3, rng)}\n{passage} {generate_text(i, rng)}"
        for i in range(8)
    ]
    long_text = generate_text(25_000, rng, line_words=5000)
    texts += [long_text, mutate_text(long_text, 9, rng), "spam " * 400, "spam " * 300]
    texts += ["é" * 70, "É" + "é" * 40]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t\n",
        "one",
        "ONE",
        "Two\twords",
        "two words\r\n",
        "😀" * 20,
    ]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = list(zip(ids, texts))
    null_id_rows = [(None, texts[7]), (None, generate_text(30, rng))]
    return [*rows, rows[4], rows[4], (ids[5], texts[6]), *null_id_rows]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    return df_from_tuples(spark, rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count rows grouped by `columns`, asserting that the clashing columns are unchanged."""
    rows = df.collect()
    assert all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)
    return Counter(tuple(row[name] for name in columns) for row in rows)


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable
) -> dict[Hashable, set]:
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(list(components), 2):
        if components[a] is not components[b] and has_edge(a, b):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids
