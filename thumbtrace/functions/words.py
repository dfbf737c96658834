"""Tokenization and n-gram extraction for comments in any Unicode script."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

from thumbtrace.functions.text import ascii_lower
from thumbtrace.schemas import COMMENT_FIELDS

# A token is one character of a script written without spaces, a word in any other script, or a symbol such as an emoji.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_WORD = rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{N}}][\p{{L}}\p{{M}}\p{{N}}'&&[^{_UNSPACED_SCRIPTS}]]*+|\p{{So}}"


def comment_text() -> Column:
    """Concatenate a feedback row's two comments with a newline and lowercase ASCII letters."""
    return ascii_lower(concat_ws("\n", *COMMENT_FIELDS))


def words(text: Column | str) -> Column:
    """Tokenize text into an ordered array of words."""
    return regexp_extract_all(text, lit(_WORD), 0)


def words_with_separators(text: Column | str) -> Column:
    """Tokenize like `words`, keeping each token's leading spaces and punctuation so the text can be reconstructed."""
    return regexp_extract_all(text, lit(rf"(?s)\G.*?(?:{_WORD})"), 0)


def word_ngrams(words_column: str, n: Column | int) -> Column:
    """Return all word n-grams. Input with fewer than `n` words yields a single phrase."""
    starts = sequence(lit(1), greatest(size(words_column) - (n - 1), lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words_column, start, lit(n)), " ")
    )
