"""Text column functions: Unicode normalisation, white space, keys and e-mail checks.

All of them are JVM expressions (no Python per row). Unicode normalisation
calls the ICU normaliser that ships with Spark through ``reflect``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (``(?U)`` makes ``\s`` match no-break spaces and the like).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfc(c: str | Column) -> Column:
    """Unicode NFC (canonical composition); null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)))


def nfd(c: str | Column) -> Column:
    """Unicode NFD (canonical decomposition); null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), c, F.lit(False)))


def strip_marks(c: str | Column) -> Column:
    """Remove combining marks (Unicode category M)."""
    return F.regexp_replace(_col(c), r"\p{M}+", "")


def unicode_trim(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def squeeze_space(c: str | Column) -> Column:
    """Trim, and turn every inner run of Unicode white space into one space."""
    return F.regexp_replace(unicode_trim(c), _INNER_SPACE, " ")


def name_key(c: str | Column) -> Column:
    """Matching key for person names: NFC, lower case, white space squeezed."""
    return squeeze_space(F.lower(nfc(c)))


def fold_category(c: str | Column) -> Column:
    """Folded form of a category: accents removed (NFD minus marks), lower case, trimmed."""
    return unicode_trim(F.lower(strip_marks(nfd(c))))


# Well-formed address: one @, something before it, a domain with an inner dot,
# and no white space anywhere.
_EMAIL = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"


def email_problem(c: str | Column) -> Column:
    """'missing' for null or blank, 'malformed' for a badly formed address, else null."""
    e = unicode_trim(_col(c))
    return (F.when(e.isNull() | (e == ""), F.lit("missing"))
            .when(~e.rlike(_EMAIL), F.lit("malformed")))


def normalized_email(c: str | Column) -> Column:
    """Trimmed, lower-cased address, or null when it is empty or has no @."""
    e = F.lower(unicode_trim(_col(c)))
    return F.when(e.contains("@"), e)
