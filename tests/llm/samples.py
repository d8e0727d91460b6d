"""Synthetic documents and vectors, and simple reference implementations for computing expected results."""

import itertools
import random
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.tokenizer import tokenizer_path
from tests.support import make_df

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Output and intermediate column names used by the operators, which may collide with a caller's columns.
CONFLICTING_COLUMNS = "SCORE lang_pred predicted pii ids prefix_tokens node size run key rows vector cell a.b".split()

# Text fragments whose boundaries tokenizers tend to handle differently.
FRAGMENTS = [
    *"  \n\t\r\x00\x1c\x85\xa0\u180e\u2003\u3000'.,!-1aséΣİ漢😀",
    "e\u0301",
    "the",
    "re",
    "ll",
    "<|",
]
edge_case_texts = strategies.lists(
    strategies.lists(
        strategies.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=12
    ).map("".join),
    max_size=20,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta ne ri mo lu sa ke vi do pa"
) -> str:
    """Generate ``num_words`` synthetic words, in sentences averaging ten words."""
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return ordinary, null, empty, blank and very long texts, including duplicate rows and null and duplicate IDs."""
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n ",
        "".join(FRAGMENTS),
        "a<|endoftext|> b",
        "x" * 20_000,
        generate_text(rng, 30_000),
    ]
    texts += [generate_text(rng, rng.randint(1, 200)) for _ in range(30)]
    rows = [
        *enumerate(texts, start=-2),
        (2**40, texts[-1]),
        (None, "No id."),
        (None, None),
        (9, "The same id."),
    ]
    return rng.sample(rows, len(rows)) + [rows[12]] * 2


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit(1), F.lit(2)) for name in CONFLICTING_COLUMNS}
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a (doc_id, text, lang) DataFrame with up to three partitions, plus ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(
        make_df(spark, "doc_id long, text string, lang string", rows).coalesce(3)
    )


def embeddings(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a (vec_id, embedding) DataFrame with up to three partitions, plus ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows).coalesce(3)
    )


def compute_component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the lowest ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for row in components[dst]:
                components[row] = components[src]
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def all_pairs(rows: Sequence) -> Iterable[tuple[int, int]]:
    return itertools.combinations(range(len(rows)), 2)
