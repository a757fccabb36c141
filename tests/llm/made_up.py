"""Synthetic texts for the corpus tests. Low-quality samples are deliberately corrupted."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "or", "ni", "pe", "zu", "al"]
STOP_WORDS = ["a", "of", "the", "in", "to", "and"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(STOP_WORDS) if rng.random() < 0.3 else word
        word = word.capitalize() if not parts or "." in parts[-1] else word
        is_last = i == n_words - 1
        parts.append(
            word + ("." if is_last else rng.choices([" ", ". ", ".\n"], [27, 2, 1])[0])
        )
    return "".join(parts)


def make_low_quality_text(seed: int, n_words: int = 120) -> str:
    """Generate text that is symbol-heavy, all uppercase, or a single repeated word."""
    text = prose(seed, n_words)
    variants = [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        " ".join(split_words(text)[:1] * n_words),
    ]
    return variants[seed % len(variants)]


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words with tokens unique to the seed and position."""
    words = split_words(text)
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "nul\x00inside \x1c\x1f and wide  spaces\u0085 　 here  too",
    "Ёлка İstanbul STRASSE ΟΔΟΣ, 😀 漢字。é ́x don't  it's 'll 12,5 a.b ..",
    "before  <|endoftext|> after<|startoftext|>",
    "x" * 70_000,
    "same line\nsame line\n\nsame line\r\n \n \nsame line",
    prose(1_000, 200_000),
]
# Edge-case texts, then a duplicate row, two rows with null IDs, and the min and max bigint IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    *[(7, prose(7))] * 2,
    (None, prose(8)),
    (None, None),
    (-(2**63), prose(9)),
    (2**63 - 1, prose(10)),
]
