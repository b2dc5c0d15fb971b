"""Label raw web pages from their body text using native column expressions.

No keyword lists or URL features are used, so a host's name cannot affect its reputation.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    when,
)

# HTML comments, code and boilerplate elements. An unclosed one extends to the end of the page.
_BOILERPLATE_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|title|nav|header|footer|aside)(?![\w-]).*?(?:</\1\s*+>|\z))"
_MARKUP_PATTERN = r"<[^<>]*+>|&#?\w++;"
_LINK_TEXT_PATTERN = r"(?i)<a\s[^<>]*+>([^<]*+)"
_SYMBOL_PATTERN = r"""[^\pL\pM\pN\s.,;:'"’“”„«»()。，、-]"""


@dataclass(frozen=True)
class JunkPageDetector:
    """Flags a page as junk if its visible text fails any check below. Pages under ``min_characters`` are unlabelled.

    - The letter ratio is at least ``min_letters``, and the symbol ratio (excluding common punctuation) is at most
      ``max_symbols``.
    - The uppercase ratio is at most ``max_capitals``, and the link text ratio is at most ``max_links``.
    - At least ``n ** min_variety`` of its ``n`` words are distinct, which separates prose from keyword stuffing.
    """

    min_characters: int = 40
    min_letters: float = 0.6
    max_symbols: float = 0.08
    max_capitals: float = 0.5
    max_links: float = 0.7
    min_variety: float = 0.65

    def outcome(self, html_col: str = "html") -> Column:
        """Return whether the page in ``html_col`` is junk, or NULL if the page is NULL or has too little text."""
        body = regexp_replace(html_col, _BOILERPLATE_PATTERN, " ")
        text = regexp_replace(body, _MARKUP_PATTERN, " ")
        num_chars = _length_without(text, r"\s++")
        words = regexp_extract_all(lower(text), lit(r"\S++"), 0)
        num_link_chars = _length_without(
            array_join(regexp_extract_all(body, lit(_LINK_TEXT_PATTERN)), ""), r"\s++"
        )
        max_violation = greatest(
            self.min_letters * num_chars - _length_without(text, r"[^\pL\pM]++"),
            regexp_count(text, lit(_SYMBOL_PATTERN)) - self.max_symbols * num_chars,
            _length_without(text, r"\P{Lu}++") - self.max_capitals * num_chars,
            num_link_chars - self.max_links * num_chars,
            F.pow(array_size(words), self.min_variety)
            - array_size(array_distinct(words)),
        )
        # Spark's subexpression elimination skips conditional branches, so propagate the NULL through addition.
        return max_violation + when(num_chars >= self.min_characters, 0) > 0


def _length_without(text: Column, pattern: str) -> Column:
    return length(regexp_replace(text, pattern, ""))
