"""Tokenisers and text expressions, all built from Spark SQL built-ins.

Three tokenisations are used, because the jobs they serve define words
differently:

- :func:`ascii_terms`: feature terms. Lower-cased text split into runs of ASCII
  letters, digits and underscore (Java's ``\\w``), stop words removed. This is
  what ``RegexTokenizer(pattern="\\W")`` followed by ``StopWordsRemover``
  produces.
- :func:`unicode_words`: document words. Runs of Unicode letters, digits and
  underscore; combining marks separate runs.
- :func:`cloud_tokens`: word-cloud tokens. A word character followed by word
  characters or apostrophes, with a trailing "'s" stripped and all-digit
  tokens dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default English stop list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in the order Spark ships them.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don",
    "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd",
    "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't",
    "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's",
    "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
)

#: The stop list as a DuckDB list, for reference SQL.
STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

ASCII_TERM = r"[a-z0-9_]+"
UNICODE_WORD = r"[\p{L}\p{Nd}_]+"
CLOUD_TOKEN = r"[\p{L}\p{Nd}_][\p{L}\p{Nd}_']*"
ALL_DIGITS = r"^\p{Nd}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_stop_word(word: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Membership in the stop list; Catalyst turns the literal list into a hash-set lookup."""
    return word.isin(*stop_words)


def without_stop_words(tokens: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Remove stop words from an array of tokens, keeping order and repeats."""
    return F.filter(tokens, lambda t: ~is_stop_word(t, stop_words))


def regex_tokens(text, pattern: str) -> Column:
    """All matches of ``pattern`` in the lower-cased text (NULL text gives an empty array)."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0), F.array().cast("array<string>")
    )


def regex_tokenize(text) -> Column:
    """Lower-cased ASCII word runs, stop words kept (what ``RegexTokenizer(pattern="\\W")`` yields)."""
    return regex_tokens(text, ASCII_TERM)


def ascii_terms(text, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Feature terms: lower-cased ASCII word runs without stop words."""
    return without_stop_words(regex_tokens(text, ASCII_TERM), stop_words)


def unicode_words(text) -> Column:
    """Lower-cased runs of Unicode letters, digits and underscore."""
    return regex_tokens(text, UNICODE_WORD)


def normalize_text(text, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Unicode words without stop words and lone underscores, joined by single spaces."""
    words = F.filter(unicode_words(text), lambda w: ~is_stop_word(w, stop_words) & (w != "_"))
    return F.array_join(words, " ")


def split_words(normalized) -> Column:
    """Pieces between single spaces, empty pieces kept (an empty text is one empty word)."""
    return F.split(_col(normalized), " ")


def explode_words(normalized) -> Column:
    """One row per word piece of normalised text (a generator for ``select``)."""
    return F.explode(split_words(normalized))


def cloud_tokens(text) -> Column:
    """Word-cloud tokens: trailing "'s" stripped, all-digit tokens dropped (stop words kept)."""
    tokens = F.transform(regex_tokens(text, CLOUD_TOKEN), lambda t: F.regexp_replace(t, "'s$", ""))
    return F.filter(tokens, lambda t: ~t.rlike(ALL_DIGITS) & (t != ""))


def bigrams(tokens) -> Column:
    """Adjacent token pairs joined by one space; fewer than two tokens give none."""
    t = _col(tokens)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    return F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def token_pairs(tokens) -> Column:
    """Adjacent token pairs as structs ``(first, second)``."""
    t = _col(tokens)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    return F.zip_with(
        F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.struct(a.alias("first"), b.alias("second"))
    )
