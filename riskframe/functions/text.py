"""Normalize manually entered categorical values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    initcap,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    trim,
    upper,
    when,
)

# (pattern, replacement) pairs, applied in order to the lowercased loan type.
LOAN_TYPE_REWRITES = (
    (r"personal[^\n]*", "personal"),
    (r"home loan", "mortgage"),
    (r"credit ?card|cc", "credit_card"),
)

# Uppercase aliases for each canonical employment type.
EMPLOYMENT_TYPE_ALIASES = {
    "FULLTIME": ("FT", "FULL TIME", "FULL-TIME", "FULL_TIME"),
    "PARTTIME": ("PT", "PART TIME", "PART-TIME", "PART_TIME"),
    "SELFEMPLOYED": ("SELF EMP", "SELF EMPLOYED", "SELF-EMPLOYED", "SELF_EMPLOYED"),
}

MISSING_LOAN_TYPE = "nan"

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x10000))))

# Fast path: text that Spark's much cheaper built-in `initcap` capitalizes correctly.
_ASCII_WORDS_PATTERN = r"\A[A-Za-z ]*+\z"


def strip(text: Column) -> Column:
    """Strip surrounding Unicode whitespace. Spark's `trim` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(_WHITESPACE))


def title_case(text: Column) -> Column:
    """Strip `text` and capitalize each sequence of letters, as in "High-School"."""
    tokens = regexp_extract_all(strip(text), lit(r"\p{L}+|\P{L}+"), 0)
    title_cased = array_join(
        transform(
            tokens,
            lambda token: when(token.rlike(r"\p{L}"), _capitalize(token)).otherwise(
                token
            ),
        ),
        "",
    )
    return when(text.rlike(_ASCII_WORDS_PATTERN), initcap(trim(text))).otherwise(
        title_cased
    )


def loan_type(
    text: Column, rewrites: Sequence[tuple[str, str]] = LOAN_TYPE_REWRITES
) -> Column:
    """Normalize the loan type, never returning null. Rewrites apply even inside words."""
    result = strip(lower(coalesce(text, lit(MISSING_LOAN_TYPE))))
    for pattern, replacement in rewrites:
        result = regexp_replace(result, pattern, replacement)
    return result


def employment_type(text: Column) -> Column:
    """Normalize the employment type. Unrecognized values are uppercased but not trimmed."""
    result = uppercased = upper(text)
    for canonical, aliases in EMPLOYMENT_TYPE_ALIASES.items():
        result = when(uppercased.isin(*aliases), canonical).otherwise(result)
    return result


def _capitalize(word: Column) -> Column:
    return concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))


NORMALIZERS = {
    "employment_type": employment_type,
    "education": title_case,
    "marital_status": title_case,
    "loan_type": loan_type,
}
