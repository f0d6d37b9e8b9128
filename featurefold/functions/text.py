"""Text cleaning and surface statistics of pages, as Spark column expressions.

Patterns are Java regular expressions evaluated inside whole-stage codegen. ``SPACE`` matches
exactly the characters Python's ``str.split`` treats as white space, so word counts agree with a
whitespace split.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's str.split sees it, spelled out so Java and other regex engines agree.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
SPACE = f"[{WHITESPACE_CLASS}]"
SPACE_RUN = f"[{WHITESPACE_CLASS}]+"
WORD = f"[^{WHITESPACE_CLASS}]+"
DIGIT_RUN = r"(?U)\b\p{Nd}+\b"
DIGIT = r"\p{Nd}"
# Terms of the bag of words: runs of two or more letters, decimal digits or underscores.
TERM = r"[\p{L}\p{Nd}_]{2,}"
TERM_GAP = r"[^\p{L}\p{Nd}_]+"
# Terms made of non-space characters, for tag sequences.
NONSPACE_TERM = WORD
ASCII_PUNCT_RUN = r"[!-/:-@\[-`{-~]+"
URL = r"http\S+"
SMILE = r"[:;]-?\)"
# Japanese script: CJK ideographs (extension A, unified, compatibility), hiragana, katakana,
# full-width Latin letters and half-width katakana. The long-vowel mark U+30FC is excluded.
JAPANESE = (
    r"[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{3041}-\x{3093}\x{30A1}-\x{30F6}"
    r"\x{FF21}-\x{FF3A}\x{FF41}-\x{FF5A}\x{FF66}-\x{FF9F}]"
)
LATIN = r"[a-zA-Z]"
MARKUP = r"<[^>]+>|&([a-z0-9]+|#[0-9]{1,6}|#x[0-9a-f]{1,6});"
TAG_BODY = r"<([^>]*)>"
NON_MARKUP = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"

NULL_TEXT = "nan"

TextCleaner = Callable[[Column], Column]


def filled(text: Column, null_text: str = NULL_TEXT) -> Column:
    return F.coalesce(text, F.lit(null_text))


# ---------------------------------------------------------------- cleaning steps

def strip_html(text: Column) -> Column:
    """Delete tags and character entities, with no replacement; null stays null."""
    return F.regexp_replace(text, MARKUP, "")


def fill_missing(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def lowercase(text: Column) -> Column:
    return F.lower(text)


def blank_digits(text: Column) -> Column:
    """Each stand-alone run of decimal digits becomes one space; digits inside words stay."""
    return F.regexp_replace(text, DIGIT_RUN, " ")


def blank_punctuation(text: Column) -> Column:
    """Each run of ASCII punctuation becomes one space."""
    return F.regexp_replace(text, ASCII_PUNCT_RUN, " ")


def remove_urls(text: Column) -> Column:
    return F.regexp_replace(text, URL, " ")


def collapse_whitespace(text: Column) -> Column:
    """Runs of Unicode white space become one space; leading and trailing space is removed."""
    return F.trim(F.regexp_replace(text, SPACE_RUN, " "))


def normalize_text(text: Column) -> Column:
    """Fill, lower-case, blank stand-alone digits and punctuation, collapse white space."""
    return collapse_whitespace(blank_punctuation(blank_digits(lowercase(fill_missing(text)))))


def _prefix_tree(words: Sequence[str]) -> str:
    """An alternation of ``words`` that looks at each shared beginning once; longer words are tried first."""
    rest: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        if word:
            rest.setdefault(word[0], []).append(word[1:])
    branches = "|".join(re.escape(first) + _prefix_tree(tails) for first, tails in rest.items())
    return f"(?:{branches}{'|' if '' in words else ''})" if branches else ""


def stopword_pattern(words: Sequence[str]) -> str:
    """A case-sensitive, word-bounded alternation of ``words`` (longest first)."""
    # a word that starts with a letter can't start after one: this settles most places before the Unicode boundary is asked
    guard = "(?<![a-z])" if all(re.match("[A-Za-z]", w) for w in words) else ""
    return rf"(?U){guard}\b{_prefix_tree(words) or '(?:)'}\b"


def remove_stopwords(text: Column, words: Sequence[str]) -> Column:
    """Delete every whole word in ``words``; neighbouring characters stay."""
    return F.regexp_replace(text, stopword_pattern(words), "")


def tag_sequence(text: Column, null_text: str = NULL_TEXT) -> Column:
    """The inside of every tag, with all white space and digits removed, joined by spaces."""
    squeezed = F.regexp_replace(F.regexp_replace(filled(text, null_text), SPACE, ""), DIGIT, "")
    return F.array_join(F.regexp_extract_all(squeezed, F.lit(TAG_BODY), 1), " ")


# ---------------------------------------------------------------- statistics

def words(text: Column) -> Column:
    """Maximal runs of non-white-space, as an array."""
    return F.array_remove(F.split(text, SPACE_RUN), "")


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def count_characters(text: Column, kind: str) -> Column:
    """How many characters match ``kind``, a pattern of one character: what the text loses without them."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, f"{kind}+", ""))).cast("bigint")


TEXT_STAT_NAMES = [
    "num_chars", "num_exclamation_marks", "num_question_marks", "num_tag_marks", "num_punctuation",
    "num_symbols", "num_words", "num_unique_words", "num_smiles", "words_vs_unique", "words_vs_chars",
]


def text_stat_columns(text: Column, prefix: str, null_text: str = NULL_TEXT) -> dict[str, Column]:
    """Eleven surface statistics of a text, named ``{prefix}{stat}``; 0/0 ratios are null."""
    t = filled(text, null_text)
    w = words(t)
    chars = F.char_length(t).cast("bigint")
    n_words = F.size(w).cast("bigint")
    n_unique = F.size(F.array_distinct(w)).cast("bigint")
    return {
        f"{prefix}num_chars": chars,
        f"{prefix}num_exclamation_marks": count_characters(t, "!"),
        f"{prefix}num_question_marks": count_characters(t, r"\?"),
        f"{prefix}num_tag_marks": count_characters(t, "<"),
        f"{prefix}num_punctuation": count_characters(t, "[.,;:]"),
        f"{prefix}num_symbols": count_characters(t, r"[*&$%]"),
        f"{prefix}num_words": n_words,
        f"{prefix}num_unique_words": n_unique,
        f"{prefix}num_smiles": count_matches(t, SMILE),
        f"{prefix}words_vs_unique": F.try_divide(n_unique.cast("double"), n_words.cast("double")),
        f"{prefix}words_vs_chars": F.try_divide(n_words.cast("double"), chars.cast("double")),
    }


SCRIPT_STAT_NAMES = [
    "num_chars", "num_words", "num_unique_words", "num_en_chars", "num_ja_chars",
    "num_ja_chars_vs_chars", "num_en_chars_vs_chars",
]


def script_stat_columns(text: Column, prefix: str, null_text: str = NULL_TEXT) -> dict[str, Column]:
    """Latin and Japanese character counts and their shares of (chars + 1)."""
    t = filled(text, null_text)
    w = words(t)
    chars = F.char_length(t).cast("bigint")
    en = count_characters(t, LATIN)
    ja = count_characters(t, JAPANESE)
    return {
        f"{prefix}num_chars": chars,
        f"{prefix}num_words": F.size(w).cast("bigint"),
        f"{prefix}num_unique_words": F.size(F.array_distinct(w)).cast("bigint"),
        f"{prefix}num_en_chars": en,
        f"{prefix}num_ja_chars": ja,
        f"{prefix}num_ja_chars_vs_chars": ja.cast("double") / (chars.cast("double") + 1.0),
        f"{prefix}num_en_chars_vs_chars": en.cast("double") / (chars.cast("double") + 1.0),
    }


# Element kinds counted in a page, as (output name, tag name). Anchors are counted twice.
HTML_ELEMENTS = [
    ("links", "a"), ("divs", "div"), ("figs", "figure"), ("ps", "p"), ("as", "a"),
    ("brs", "br"), ("h1s", "h1"), ("figcaps", "figcaption"), ("lis", "li"), ("imgs", "img"),
]


def html_stat_columns(text: Column, prefix: str = "html__num_", null_text: str = NULL_TEXT) -> dict[str, Column]:
    """Opening-tag counts of ten element kinds outside comments, scripts and styles.

    ``ALL`` is their sum, ``MEAN`` the mean of the ten counts and ``ALL``, and ``STD`` the sample
    deviation of those eleven values and ``MEAN``.
    """
    markup = F.regexp_replace(filled(text, null_text), NON_MARKUP, "")
    counts = {name: count_matches(markup, f"(?i)<{tag}[{WHITESPACE_CLASS}/>]") for name, tag in HTML_ELEMENTS}
    total = sum(counts.values(), F.lit(0).cast("bigint"))
    mean = total.cast("double") * 2.0 / 11.0
    values = [c.cast("double") for c in counts.values()] + [total.cast("double"), mean]
    centre = sum(values, F.lit(0.0)) / 12.0
    var = sum([(v - centre) * (v - centre) for v in values], F.lit(0.0)) / 11.0
    out = {f"{prefix}{name}": c for name, c in counts.items()}
    out[f"{prefix}divs"] = out[f"{prefix}divs"].cast("double")
    out[f"{prefix}ALL"] = total
    out[f"{prefix}MEAN"] = mean
    out[f"{prefix}STD"] = F.sqrt(var)
    return out
