"""Text expressions: line splitting, tokenisers and accent folding."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space in Java regex syntax: (?U) turns \s into the full property, which
# includes no-break spaces and the line and paragraph separators.
WHITESPACE_RUN = r"(?U)\s+"


def split_lines(text: Column) -> Column:
    """Lines of ``text`` cut at line feeds; n line feeds give n + 1 lines, empty ones kept."""
    return F.split(text, "\n", -1)


def tokens_by_space(text: Column, also_line_feed: bool = False) -> Column:
    """Tokens split at every single space. Empty tokens (doubled, leading or trailing spaces)
    are kept; with ``also_line_feed`` the text is first cut into lines at line feeds."""
    return F.split(text, "[ \n]" if also_line_feed else " ", -1)


def tokens_by_whitespace(text: Column) -> Column:
    """Tokens split at runs of Unicode whitespace, with no empty tokens."""
    return F.filter(F.split(text, WHITESPACE_RUN, -1), lambda t: t != F.lit(""))


def letter_runs(text: Column) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1)


def _build_accent_fold() -> tuple[str, str]:
    """Map every single Latin letter that carries a diacritic to its base letter.

    The rule is the Unicode character name: 'LATIN SMALL LETTER E WITH ACUTE' folds to 'e',
    'LATIN CAPITAL LETTER O WITH STROKE' to 'O'. Letters that are not one base letter plus
    marks (ligatures such as ae, and sharp s) are left alone here; sharp s is expanded to
    'ss' separately because it is the one fold that changes length.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        name = unicodedata.name(ch, "")
        for prefix, to_case in (("LATIN SMALL LETTER ", str.lower), ("LATIN CAPITAL LETTER ", str.upper)):
            if name.startswith(prefix) and " WITH " in name:
                base, marks = name[len(prefix):].split(" WITH ", 1)
                # one base letter plus marks only; digraphs such as D WITH SMALL LETTER Z stay
                if len(base) == 1 and base.isascii() and base.isalpha() and "LETTER" not in marks:
                    src.append(ch)
                    dst.append(to_case(base))
    return "".join(src), "".join(dst)


# Accented Latin letters and, position by position, the base letters they fold to.
ACCENT_FOLD_FROM, ACCENT_FOLD_TO = _build_accent_fold()


def fold_accents_expr(text: Column) -> Column:
    """Replace accented Latin letters by their base letter (case kept) and sharp s by 'ss'.

    One ``translate`` over a fixed character table plus one ``replace``; other characters,
    emoji included, pass through unchanged, and folding twice equals folding once.
    """
    folded = F.translate(text, ACCENT_FOLD_FROM, ACCENT_FOLD_TO)
    return F.replace(folded, F.lit("ß"), F.lit("ss"))
