"""Small synthetic corpora for tests."""

import random

from tests.helpers import make_df

STOP_WORDS = ["the", "of", "and", "to", "in"]


def generate_text(
    seed: int, num_words: int = 80, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(STOP_WORDS)
            if index % 4 == 0
            else "".join(rng.choices(alphabet, k=rng.randint(3, 8)))
        )
        for index in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(3)}"
    return " ".join(words)


# Null and empty texts, unusual whitespace, a very long text and word, duplicate texts, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (
        5,
        "Élan x ÉLAN\x1cy 𝔘 日本語 \x00 ▁ é\n\nline\nline\r\nline\n <|endoftext|> a#b  c|d",
    ),
    (6, generate_text(1)),
    (7, generate_text(1)),
    (8, generate_text(2)),
    (8, generate_text(2)),
    (None, generate_text(3)),
    (9, generate_text(4, 30_000)),
    (10, "x" * 20_000),
    (11, "a b c a b c d e a b " * 9),
]

# Names that collide with the operators' output and temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "kept",
    "Score",
    "row",
    "id",
    "hash",
    "node",
    "label",
    "_results",
    "_salt",
    "ids",
    "findings",
    "a.b",
]


def make_documents(spark, rows):
    return make_df(spark, "doc_id bigint, text string", *rows)


def documents_from_texts(spark, texts):
    return make_documents(spark, enumerate(texts))
