"""Rule-based quality filtering: threshold rules compiled into a single projection of built-in Spark functions.

Words are delimited by ASCII whitespace. Lines are split on line feeds and counted only if they contain a word.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.llm.frames import clean_text_column, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
OTHER_WHITESPACE = "\t\n\x0b\x0c\r"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Common function words in English, French, German, Spanish, Italian, Portuguese and Dutch, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or that the this to was we with you
    au avec ce dans de des du elle en est et il la le les mais ne ou par pas pour que qui se sur un une
    als auch auf das dem den der des die ein eine es für im in ist mit nicht sich sie und von zu
    al como con de del el en es la las lo los no para pero por que se su un una y
    che con da del della di e è il in la le non per si un una
    com da de do e em não o os para por que se um uma
    dat de die een en het in is met niet op te van voor zijn
    """.split())

# Measures available to rules, as (numerator, denominator) counts. A denominator of None means a raw count.
MEASURES = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """A quality rule that requires a measure to lie within an inclusive range."""

    name: str
    measure: str
    at_least: float = 0.0
    at_most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"rule {self.name}: {self.measure} is not one of {', '.join(MEASURES)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether a text with these counts violates the rule. A ratio of 0/0 is treated as 0."""
        numerator, denominator = MEASURES[self.measure]
        value = (
            counts[numerator] / F.greatest(counts[denominator], F.lit(1))
            if denominator
            else counts[numerator]
        )
        return ~value.between(self.at_least, self.at_most)


BASE_RULES = (
    Rule("too_short", "words", at_least=50),
    Rule("repetitive", "repeated_word_share", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "mean_word_length", at_least=3, at_most=12),
    Rule("many_symbols", "symbols_per_word", at_most=0.1),
    Rule("few_stop_words", "stop_word_share", at_least=0.02),
    Rule("repeated_lines", "repeated_line_share", at_most=0.5),
    Rule("mostly_bullets", "bullet_line_share", at_most=0.9),
    Rule("trailing_off", "ellipsis_line_share", at_most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the count columns named in ``MEASURES``, ``failed_rules`` (names in rule order) and ``kept``.

    Rows are evaluated independently with no shuffle, so duplicate rows get identical results and empty input produces
    empty output. A null or empty text has counts of 0. Texts are not truncated; the cost is O(n log n) in word count.
    Existing output columns are overwritten. Pass ``stop_words`` for languages that the default list does not cover.
    """
    return with_struct_fields(
        docs, compile_rules(clean_text_column(text_col), rules, stop_words)
    )


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``apply_rules`` marks as kept, without adding any columns."""
    return docs.filter(
        compile_rules(clean_text_column(text_col), rules, stop_words)["kept"]
    )


def compile_rules(
    text: Column, rules: Sequence[Rule], stop_words: Collection[str]
) -> Column:
    """Build a single struct expression that computes the text counts and evaluates the rules against them."""

    def evaluate_rules(counts: Column) -> Column:
        violations = [F.when(rule.is_broken(counts), rule.name) for rule in rules]
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return _let(
        _let(text, lambda bound_text: _compute_text_counts(bound_text, stop_words)),
        evaluate_rules,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def is_stop_word(word: Column) -> Column:
        """Match stop words case-insensitively, allowing a trailing comma or full stop."""
        max_bytes = (
            max((len(stop_word.encode()) for stop_word in stop_words), default=0) + 1
        )
        variants = [
            stop_word + suffix
            for stop_word in sorted(stop_words)
            for suffix in ("", ",", ".")
        ]
        return (F.octet_length(word) <= max_bytes) & F.lower(word).isin(variants)

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_word_count(words),
            "n_stop_words": F.size(F.filter(words, is_stop_word)),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    # Splitting on a single character takes a third as long as matching WORD_PATTERN.
    normalised = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        OTHER_WHITESPACE,
        text,
    )
    all_words = F.array_remove(F.split(normalised, " "), "")
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _repeated_word_count(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as 64-bit integers, with a hash in the upper half and the start index in the lower.
    Only those that share a hash are then compared word for word.
    """

    def ngram_positions(start: Column) -> list[Column]:
        return [start, *(start + offset for offset in range(1, REPEAT_WINDOW))]

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, pos) for pos in ngram_positions(start)]

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    packed_keys = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _items_with_duplicate_keys(
        packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
    )
    duplicates = _items_with_duplicate_keys(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )
    covered = F.transform(
        duplicates, lambda ngram: F.array(*ngram_positions(ngram["start"]))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return _let(F.sort_array(items), keep_adjacent_duplicates)
