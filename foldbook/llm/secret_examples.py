"""Synthetic labelled findings for bootstrapping a secret scanner before any reviewed findings exist.

Random strings in public credential formats, along with hard negatives, are inserted between words from the corpus,
so the scanner trains on the contexts it will see at inference time. None of these strings is a real credential.
"""

from __future__ import annotations

import math
import random
import string
import uuid
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.llm.frames import map_values, clean_text_column
from foldbook.llm.sampling import bounded_sample
from foldbook.llm.secret_scan import as_ascii, find_spans
from foldbook.sources.tables import create_local_df
from foldbook.sources.workspace import materialize

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = string.digits + "abcdef"

# Public key and token formats: prefix, alphabet, and minimum and maximum length of the random part.
_KEY_FORMATS = (
    ("", _ALPHANUMERIC, 20, 64),
    ("", _ALPHANUMERIC + "+/", 32, 88),
    ("", _HEX, 16, 64),
    ("", _HEX.upper(), 24, 64),
    ("AIza", _ALPHANUMERIC + "-_", 35, 35),
    ("ASIA", string.ascii_uppercase + "234567", 16, 16),
    ("eyJ", _ALPHANUMERIC + "-_.", 60, 140),
    ("ghp_", _ALPHANUMERIC, 36, 36),
    ("glpat-", _ALPHANUMERIC + "-_", 20, 20),
    ("sk-", _ALPHANUMERIC, 32, 48),
    ("sk_live_", _ALPHANUMERIC, 24, 32),
    ("xoxb-", _ALPHANUMERIC + "-", 40, 50),
)

# Context templates for credentials, non-secret settings and arbitrary values.
_SECRET_TEMPLATES = (
    "password = {}",
    "pwd={}",
    'DB_PASS="{}"',
    "passphrase: {}",
    '"private_key": "{}",',
    "SECRET_KEY='{}'",
    'TOKEN = "{}"',
    "Authorization: Bearer {}",
    "the password is {}",
    "postgres://admin:{}@db",
)
_SETTING_TEMPLATES = (
    "name = {}",
    "Note: {}",
    "version: {}",
    '"id": "{}",',
    "path={}",
    "class='{}'",
    "Contact: {}",
)
_PLAIN_TEMPLATES = ("{}", "{}", "{}.", "({})", '"{}"')

_PLACEHOLDERS = (
    "<your-key-here>",
    "${DB_PASSWORD}",
    "********",
    "[SECRET]",
    "{{vault.password}}",
    "os.environ[KEY]",
)
# Words commonly used in source code identifiers.
_CODE_WORDS = """
    account add build by client config create deploy find for get handler id in is key list message name network
    of on read report request server service set to update url user value
""".split()

_FINDING_SCHEMA = "struct<kind: string, before: string, candidate: string, after: string, is_secret: boolean>"


def generate_synthetic_findings(
    docs: DataFrame,
    *,
    examples: int = 12_000,
    max_texts: int = 300,
    text_col: str = "text",
) -> DataFrame:
    """Generate findings for ``fit_scanner`` from ``examples`` synthetic lines, built from up to ``max_texts`` texts.

    The output is deterministic for the same texts. If the corpus has no rows or no words, only built-in words are used.
    """
    sample = bounded_sample(
        docs.select(clean_text_column(text_col).alias("text"), F.lit(0).alias("label")),
        max_texts,
    )
    texts = sample.select("text").union(
        create_local_df(docs.sparkSession, [{"text": ""}], "text string")
    )
    examples_per_text = math.ceil(examples / texts.count())
    findings = map_values(
        lambda text: _generate_findings_from_text(text, examples_per_text),
        f"array<{_FINDING_SCHEMA}>",
        F.col("text"),
    )
    return materialize(
        texts.select(findings.alias("made")).select(F.inline("made")),
        "starter-findings",
    )


def _generate_findings_from_text(text: str, examples: int) -> list[tuple]:
    rng = random.Random(zlib.crc32(text.encode()))
    words = [
        word for word in text.split() if word.rstrip(".,!").isalpha()
    ] + _CODE_WORDS
    identifier_words = [
        word.lower()
        for word in words
        if word.isascii() and word.isalpha() and len(word) > 2
    ]
    findings = []
    for _ in range(examples):
        template, value, is_secret = _generate_example(
            rng, rng.choice([identifier_words, identifier_words, _CODE_WORDS])
        )
        prefix, suffix = template.split("{}")
        before = (
            " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 5, 5])))
            + rng.choice("  \n")
            + prefix
        )
        after = " ".join([suffix, *rng.choices(words, k=rng.choice([0, 2, 2, 2]))])
        data, start = as_ascii(before.lstrip() + value + after), len(before.lstrip())
        for span in find_spans(data):
            if span.start < start + len(value) and start < span.end:
                findings.append(
                    (
                        span.kind,
                        *(part.decode() for part in span.snippet(data)),
                        is_secret,
                    )
                )
    return findings


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, str, bool]:
    """Return a random (template, value, is_secret) tuple. A weak password is identifiable only by its template."""
    roll = rng.random()
    if roll < 0.25:
        prefix, alphabet, min_length, max_length = rng.choice(_KEY_FORMATS)
        key = prefix + "".join(
            rng.choices(alphabet, k=rng.randint(min_length, max_length))
        )
        return rng.choice(_SECRET_TEMPLATES + 2 * _PLAIN_TEMPLATES), key, True
    if roll < 0.38:
        weak_password = (
            rng.choice(words).title() + str(rng.randrange(10_000)) + rng.choice("!#$*")
        )
        random_password = "".join(
            rng.choices(_ALPHANUMERIC + "!#$%&*", k=rng.randint(8, 18))
        )
        return (
            rng.choice(_SECRET_TEMPLATES),
            rng.choice([weak_password, random_password]),
            True,
        )
    if roll < 0.44:
        return rng.choice(_SECRET_TEMPLATES), rng.choice(_PLACEHOLDERS), False
    template = rng.choice(
        [*_SETTING_TEMPLATES, *_PLAIN_TEMPLATES, rng.choice(words) + ": {}"]
    )
    return (
        template,
        _generate_hard_negative(rng, rng.choices(words, k=rng.randint(2, 5))),
        False,
    )


def _generate_hard_negative(rng: random.Random, words: list[str]) -> str:
    number = rng.randrange(10 ** rng.randint(1, 5))
    return rng.choice(
        [
            words[0],
            words[0].title(),
            words[0] + "".join(map(str.title, words[1:])),
            "".join(map(str.title, words)),
            "".join(map(str.title, words)) + str(number),
            "_".join(words).upper() + str(number),
            "".join(words) + str(number),
            "-".join(words) + f"-v{number}",
            "/".join(words) + f"{number}.html",
            f"https://www.{words[0]}.org/{words[1]}{number}",
            f"{words[0]}.{words[1]}{number}@example.com",
            f"{words[0]}.{words[1]}{number}@example.com".upper(),
            f"{words[0]}-{number % 20}.{number % 7}.{number % 3}-linux-x86_64",
            f"20{number % 30:02}-{number % 12 + 1:02}-{number % 28 + 1:02}T{number % 24:02}{number % 60:02}00Z",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            str(rng.randrange(10**10)),
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        ]
    )
