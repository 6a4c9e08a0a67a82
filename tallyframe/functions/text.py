"""Text normalisation as JVM-side column expressions.

Codes arrive with stray white space, in other case, or with Hangul in
decomposed (NFD) form. Normalisation runs inside the JVM: Unicode forms are
computed by ICU (shipped with Spark) through ``reflect``, so no row leaves the
JVM for a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of codes and keys.
WHITESPACE = " \t\n\r\f\v\u00a0\u3000"

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim white space (not only blanks) from both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def nfc(c: Column | str) -> Column:
    """Unicode NFC form; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.reflect(F.lit(_ICU_NORMALIZER), F.lit("compose"), c, F.lit(False)))


def nfd(c: Column | str) -> Column:
    """Unicode NFD (canonical decomposition); null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.reflect(F.lit(_ICU_NORMALIZER), F.lit("decompose"), c, F.lit(False)))


def clean_code(c: Column | str) -> Column:
    """A code as the shop means it: trimmed and NFC-normalised."""
    return nfc(trim_ws(c))


def lower_code(c: Column | str) -> Column:
    """A case-insensitive code: trimmed and lower-cased."""
    return F.lower(trim_ws(c))


def upper_code(c: Column | str) -> Column:
    return F.upper(trim_ws(c))


def accent_free_key(c: Column | str) -> Column:
    """Grouping key that ignores case, accents and surrounding white space.

    The text is trimmed, canonically decomposed, stripped of combining marks
    and lower-cased, so 'Café X', 'CAFE X' and 'cafe x ' share one key.
    """
    return F.lower(F.regexp_replace(nfd(trim_ws(c)), r"\p{M}+", ""))


def email_key(c: Column | str) -> Column:
    """An address key: trimmed, NFC-normalised and lower-cased."""
    return F.lower(nfc(trim_ws(c)))
