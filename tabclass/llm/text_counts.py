"""Word, line and character counts used by the text quality rules."""

import operator
import string
from collections import Counter
from itertools import islice

from pyspark.sql import Column

from tabclass.llm.batches import apply_per_text

REPEAT_WINDOW = 8

_COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_punctuation long, n_lines long, "
    "n_dup_lines long, n_repeat_words long, n_doubled_words long, n_upper_words long"
)
_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
# Whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def text_counts(text: Column) -> Column:
    """Return a struct of counts, all 0 for null text. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: words and the code points they contain.
    - `n_symbols`, `n_punctuation`: occurrences of `#*$%&|<>` and of any ASCII punctuation.
    - `n_lines`, `n_dup_lines`: non-blank lines and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by any repeated n-gram of `REPEAT_WINDOW` words.
    - `n_doubled_words`: words equal to the previous word.
    - `n_upper_words`: uppercase words.
    """
    return apply_per_text(_compute_counts, _COUNTS_SCHEMA, text)


def _compute_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _IGNORED_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(text) - len(text.translate(None, _PUNCTUATION)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_ngrams(words),
        sum(map(operator.eq, words, islice(words, 1, None))),
        sum(map(str.isupper, b" ".join(words).decode(errors="replace").split(" "))),
    )


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    def iter_ngrams() -> zip:
        return zip(
            *[islice(words, shift, None) for shift in range(REPEAT_WINDOW)],
            strict=False
        )

    if len(set(map(hash, iter_ngrams()))) > len(words) - REPEAT_WINDOW:
        return 0
    counts = Counter(iter_ngrams())
    n_covered = 0
    end = 0
    for start, ngram in enumerate(iter_ngrams()):
        if counts[ngram] > 1:
            n_covered += start + REPEAT_WINDOW - max(start, end)
            end = start + REPEAT_WINDOW
    return n_covered
