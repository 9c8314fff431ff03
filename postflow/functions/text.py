"""Text rules shared by the filters and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms the feed tracks unless a job is given others.
DEFAULT_TERMS = ("covid", "vaccine", "pcr")

# Prefix that marks a retweet; matched exactly, without trimming or case folding.
RETWEET_PREFIX = "RT @"

# A word character, for whole-word matching: a Unicode letter, digit or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"

# White space that separates words, as Python's str.split() sees it.
WHITESPACE_RUN = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+"


def java_regex_escape(literal: str) -> str:
    """Escape a literal for a Java regular expression.

    Every character that is not a letter or digit gets a backslash, which
    Java reads as that character itself.
    """
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in literal)


def normalize_terms(terms) -> list:
    """Lower-case and de-duplicate terms, keeping their first order."""
    seen, out = set(), []
    for t in terms:
        t = t.lower()
        if t and t not in seen:
            seen.add(t)
            out.append(t)
    return out


def whole_word_pattern(terms) -> str:
    """Regex matching any of `terms` with no word character on either side."""
    alternatives = "|".join(java_regex_escape(t) for t in normalize_terms(terms))
    return rf"(?<!{WORD_CHAR})(?:{alternatives})(?!{WORD_CHAR})"


def mentions_any(text: Column, terms) -> Column:
    """True when lower(text) contains one of `terms` as a whole word."""
    return F.lower(text).rlike(whole_word_pattern(terms))


def matched_terms(text: Column, terms) -> Column:
    """The distinct terms found in `text`, in the order of `terms`."""
    lowered = F.lower(text)
    hits = [F.when(lowered.rlike(whole_word_pattern([t])), F.lit(t)) for t in normalize_terms(terms)]
    return F.array_compact(F.array(*hits))


def is_retweet(text: Column) -> Column:
    return F.coalesce(text.startswith(RETWEET_PREFIX), F.lit(False))


def retweet_source(text: Column) -> Column:
    """Author named by a leading `RT @name`; empty when there is none."""
    return F.regexp_extract(text, r"^RT @([A-Za-z0-9_]*)", 1)


def mentions(text: Column) -> Column:
    """Names mentioned with @ in a post, skipping a leading `RT @name`."""
    # The name itself stays, so that an at-sign right behind it still follows a letter.
    body = F.regexp_replace(text, r"^RT @([A-Za-z0-9_]*)", "$1")
    return F.regexp_extract_all(body, F.lit(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"), F.lit(1))


def letter_words(text: Column) -> Column:
    """Maximal runs of Unicode letters in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def whitespace_words(text: Column) -> Column:
    """Lower-cased text split on runs of white space, empty pieces dropped."""
    return F.array_remove(F.split(F.lower(text), WHITESPACE_RUN), "")


def word_tokens(text: Column) -> Column:
    """Maximal runs of word characters in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_CHAR + "+"), F.lit(0))
