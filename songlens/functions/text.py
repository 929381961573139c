"""Text cleaning and key building as Spark column expressions.

Everything here is a JVM-side expression (regexp_replace, lower, split, ...), so
it runs inside whole-stage code generation with no Python in the hot path.

White space means Unicode white space plus the four separator controls
U+001C-U+001F, the set Python's ``str.isspace`` accepts; Java's Unicode ``\\s``
misses those four, so every class below adds them explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from songlens.config import SEED_SEPARATOR

WS = r"\s\x{1c}-\x{1f}"  # inside a character class, with the (?U) flag

# Section tags removed from lyrics: a bracket opening with one of these words,
# through the first closing bracket on the same line.
SECTION_WORDS = ["chorus", "verse", "bridge", "intro", "outro", "hook", "pre-chorus", "refrain"]
SECTION_TAG_RE = r"(?iu)\[(?:" + "|".join(SECTION_WORDS) + r")[^\]\n]*\]"
LINK_RE = r"(?U)(?:http|www\.)[^" + WS + r"]+"
NOT_IN_WORDS_RE = r"[^a-z']+"
WS_RUN_RE = r"(?U)[" + WS + r"]+"
EDGE_WS_RE = r"(?U)^[" + WS + r"]+|[" + WS + r"]+$"
BLANK_RE = r"(?U)^[" + WS + r"]*$"

# Words removed from a title when building the canonical key.
_TITLE_SPANS_RE = r"\([^)\n]*\)|\[[^\]\n]*\]"
_TITLE_DASH_RE = r"(?U)[" + WS + r"]*-[^\n]*$"
_TITLE_WORDS_RE = r"(?U)\b(?:remaster(?:ed)?|mix|version|edit|mono|stereo|live|feat|featuring)\b"
_ARTIST_FEAT_RE = r"(?U)\b(?:feat|featuring)\b.*$"
_NON_ALNUM_RE = r"(?U)[^a-z0-9" + WS + r"]"


def unicode_trim(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(col, EDGE_WS_RE, "")


def normalize_lyrics(col: Column) -> Column:
    """Steps 1-5 of lyric cleaning: drop section tags and links, keep a-z, ' and spaces."""
    text = F.regexp_replace(col, SECTION_TAG_RE, " ")
    text = F.lower(text)
    text = F.regexp_replace(text, LINK_RE, " ")
    return F.trim(F.regexp_replace(text, NOT_IN_WORDS_RE, " "))


def drop_stop_words(normalized: Column, stop_words: list[str]) -> Column:
    """Step 6: drop tokens that are stop words, keeping order and repeats.

    The stop list is a small fixed list, so it travels as a literal set (Spark
    turns a long ``isin`` into a hash-set lookup); the filter is a JVM lambda.
    """
    stops = sorted(set(stop_words))
    tokens = F.split(normalized, " ")
    if not stops:
        kept = F.filter(tokens, lambda t: t != "")
    else:
        kept = F.filter(tokens, lambda t: (t != "") & ~t.isin(stops))
    return F.array_join(kept, " ")


def clean_lyrics(col: Column, stop_words: list[str]) -> Column:
    """Full lyric cleaning: lower-case letters, apostrophes and single spaces, no stop words."""
    return drop_stop_words(normalize_lyrics(col), stop_words)


def seed_label(name: Column, artist: Column) -> Column:
    """Display label ``title — artist``; null when either part is null."""
    return F.concat(name, F.lit(SEED_SEPARATOR), artist)


def lookup_key_of(text: Column) -> Column:
    """Normalize a typed seed label the way lookup keys are built: trim, lower-case."""
    return F.lower(unicode_trim(text))


def lookup_key(name: Column, artist: Column) -> Column:
    """Exact lookup key: each side trimmed and lower-cased, joined by the separator."""
    return F.concat(F.lower(unicode_trim(name)), F.lit(SEED_SEPARATOR), F.lower(unicode_trim(artist)))


def canonical_title(name: Column) -> Column:
    t = unicode_trim(F.lower(name))
    t = F.regexp_replace(t, _TITLE_SPANS_RE, " ")
    t = F.regexp_replace(t, _TITLE_DASH_RE, " ")
    t = F.regexp_replace(t, _TITLE_WORDS_RE, " ")
    t = F.regexp_replace(t, _NON_ALNUM_RE, " ")
    return unicode_trim(F.regexp_replace(t, WS_RUN_RE, " "))


def canonical_artist(artist: Column) -> Column:
    a = unicode_trim(F.lower(artist))
    a = unicode_trim(F.regexp_replace(a, _ARTIST_FEAT_RE, " "))
    a = F.regexp_replace(a, _NON_ALNUM_RE, " ")
    return unicode_trim(F.regexp_replace(a, WS_RUN_RE, " "))


def canonical_key(name: Column, artist: Column) -> Column:
    """Key shared by remasters, live and featured versions: ``title|artist``."""
    return F.concat(canonical_title(name), F.lit("|"), canonical_artist(artist))


def whitespace_words(col: Column) -> Column:
    """Pieces of raw text split on Unicode white space (no empty pieces)."""
    return F.filter(F.split(col, WS_RUN_RE), lambda t: t != "")


def ngram_tokens(col: Column) -> Column:
    """Runs of two or more word characters (a-z, 0-9, underscore)."""
    return F.regexp_extract_all(col, F.lit(r"[a-z0-9_]{2,}"), 0)


def with_bigrams(tokens: Column) -> Column:
    """Tokens followed by the bigrams of neighbouring tokens."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(tokens, 1, n), F.slice(tokens, 2, n),
                         lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tokens, bigrams)


def space_tokens(col: Column) -> Column:
    """Non-empty pieces of cleaned text split on single spaces."""
    return F.filter(F.split(col, " "), lambda t: t != "")
