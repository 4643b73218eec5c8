"""Text rules: cleaning, word tokens, hashtags and link domains.

All of them are built-in Spark expressions (Java regular expressions), so they
run inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedpulse.functions import constants as C

# Whitespace that separates tokens: space, tab, LF, VT, FF, CR (Java's \s).
WHITESPACE = r"\s+"
# A whole token that contains "http" (a link and anything glued to it); the
# look-behind anchors each match at a token start, so long tokens stay linear.
LINK_TOKEN = r"(?<!\S)\S*http\S*"
# Every character that is neither a Unicode letter nor whitespace.
NON_LETTER = r"[^\p{L}\s]+"
# A hashtag: '#' then the longest run of letters, ASCII digits or '_'.
HASHTAG = r"#([\p{L}0-9_]+)"
# A link domain: what follows http:// or https:// up to '/' or whitespace.
DOMAIN = r"https?://([^/\s]+)"


def strip_nul(text: Column) -> Column:
    """The text with every U+0000 removed; nothing else changes, null stays null."""
    return F.replace(text, F.lit("\u0000"), F.lit(""))


def word_tokens(text: Column) -> Column:
    """Candidate words of a text, with repeats, before the length and stopword tests.

    Lower-cases the text, drops every whitespace-separated token that contains
    "http", then deletes every non-letter from the remaining tokens (so "don't"
    becomes "dont" and "#spark4" becomes "spark"). Tokens may come out empty.
    """
    lowered = F.lower(text)
    no_links = F.regexp_replace(lowered, F.lit(LINK_TOKEN), F.lit(""))
    letters_only = F.regexp_replace(no_links, F.lit(NON_LETTER), F.lit(""))
    return F.split(letters_only, WHITESPACE)


def is_counted_word(word: Column, min_len: int = C.MIN_WORD_LENGTH,
                    stopwords: tuple[str, ...] = C.STOPWORDS) -> Column:
    """True for a token that is long enough and not a stopword."""
    return (F.length(word) >= min_len) & ~word.isin(*stopwords)


def hashtag_matches(text: Column) -> Column:
    """Every '#'-run of the lower-cased text (without '#'), before the length test."""
    return F.regexp_extract_all(F.lower(text), F.lit(HASHTAG), 1)


def is_counted_hashtag(tag: Column, min_len: int = C.MIN_HASHTAG_LENGTH) -> Column:
    """True for a hashtag long enough to count."""
    return F.length(tag) >= min_len


def domain_matches(text: Column) -> Column:
    """Every link domain of the lower-cased text, before the length test."""
    return F.regexp_extract_all(F.lower(text), F.lit(DOMAIN), 1)


def is_counted_domain(domain: Column, min_len: int = C.MIN_DOMAIN_LENGTH) -> Column:
    """True for a link domain long enough to count."""
    return F.length(domain) >= min_len


# Per term kind: the raw candidates of a text and the test a candidate must pass.
TERM_RULES = {
    "word": (word_tokens, is_counted_word),
    "hashtag": (hashtag_matches, is_counted_hashtag),
    "domain": (domain_matches, is_counted_domain),
}


def domain_suffixes(domain: Column) -> Column:
    """The domain and every part of it after a '.', longest first.

    ``cdn.host.example`` gives ``cdn.host.example``, ``host.example``, ``example``.
    A blocklist entry hides a domain exactly when it equals one of these.
    """
    parts = F.split(domain, r"\.", -1)
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.array_join(F.slice(parts, i, n - i + 1), "."),
    )
