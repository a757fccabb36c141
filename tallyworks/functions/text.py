"""Unicode-aware expressions for extracting and matching words."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName

LETTER_RUN_PATTERN = r"\p{L}+"
ALPHANUMERIC_PATTERN = r"[\p{L}\p{Nd}]"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{Nd}]"


def extract_letter_runs(text: ColumnOrName) -> Column:
    """Extract maximal runs of letters, preserving order and case; null gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(LETTER_RUN_PATTERN), 0
    )


def whole_word_pattern(words: Iterable[str]) -> str:
    """Build a regex that captures any of ``words`` as a whole word in group 1, ignoring ASCII case."""
    alternation = "|".join(re.escape(word) for word in words)
    # Consume the preceding character, since Java's lookbehind misses letters beyond U+FFFF.
    return rf"(?:^|{NON_ALPHANUMERIC_PATTERN})((?i:{alternation}))(?!{ALPHANUMERIC_PATTERN})"
