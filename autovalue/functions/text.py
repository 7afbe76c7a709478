"""Text parsing expressions for raw listing fields.

All helpers return ``Column`` expressions built from ``pyspark.sql.functions``
so they run inside whole-stage code generation, never in Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from autovalue import params

# One or more ASCII digits and nothing else.  ``\z`` rather than ``$``: Java's
# ``$`` would also accept a trailing line break.
ASCII_DIGITS = r"^[0-9]+\z"

# The characters Python's ``str.split()`` treats as white space.
WHITESPACE = ("\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x85\xA0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
              + "\u2028\u2029\u202F\u205F\u3000")


def null_na(col: Column, tokens: Iterable[str] = params.NA_TOKENS) -> Column:
    """Null a value exactly equal to one of the NA words (case and blanks matter)."""
    return F.when(~col.isin(*tokens), col)


def parse_digits(text: Column, cast_to: str) -> Column:
    """The integer in ``text`` if it is ASCII digits only and fits ``cast_to``; else null."""
    return F.when(text.rlike(ASCII_DIGITS), text.try_cast(cast_to))


def parse_year(year: Column) -> Column:
    """Year text to int: digits only, leading zeros allowed, no range check."""
    return parse_digits(year, "int")


def parse_price(price: Column) -> Column:
    """Price text to whole rupees: every comma removed, then digits only."""
    return parse_digits(F.translate(price, ",", ""), "bigint")


def parse_kms(kms: Column) -> Column:
    """Distance text to km: the text before the first space, commas removed, digits only."""
    return parse_digits(F.translate(F.substring_index(kms, " ", 1), ",", ""), "bigint")


def truncate_title(name: Column, pieces: int = params.TITLE_TOKENS) -> Column:
    """The first ``pieces`` single-space separated pieces of a title (nulls stay null)."""
    return F.substring_index(name, " ", pieces)


def title_words(name: Column) -> Column:
    """Words of a title split at runs of white space, ends ignored.

    A pattern with spaces alone takes a fraction of the time of one with all kinds of white space.
    """
    return F.regexp_extract_all(F.translate(name, WHITESPACE, " " * len(WHITESPACE)), F.lit("[^ ]+"), 0)


def model_word(name: Column, company: Column,
               sub_brand_companies: Iterable[str] = params.SUB_BRAND_COMPANIES) -> Column:
    """Model word of a title.

    For a company with a sub-brand word and at least three words, the third
    word; otherwise the second word, or the only word.  A null or blank title
    gives null.
    """
    return model_from_words(title_words(name), company, sub_brand_companies)


def model_from_words(words: Column, company: Column,
                     sub_brand_companies: Iterable[str] = params.SUB_BRAND_COMPANIES) -> Column:
    """``model_word`` over an already split word array."""
    sub_brand = F.coalesce(company.isin(*sub_brand_companies), F.lit(False))
    return (
        F.when(sub_brand & (F.size(words) >= 3), F.get(words, 2))
        .otherwise(F.coalesce(F.get(words, 1), F.get(words, 0)))
    )
