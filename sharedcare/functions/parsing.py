"""Readers for the text measures of the raw inputs.

Every measure in the raw files arrives as text and a share of it is junk
(``NA``, ``1,204``, ``$1,200.00``, ``<11``, ``NaN`` ...).  The expressions here
turn such text into numbers with one fixed rule so that every job agrees:

* surrounding white space is ignored;
* the rest must be a plain decimal number, optionally signed, optionally with
  an exponent (``12``, ``-3.5``, ``.5``, ``1e2``, ``1.2E+5``);
* anything else, and anything that is not finite, reads as null;
* integer readings truncate toward zero and are null outside 32-bit range.

All are native Spark expressions, so they stay inside whole-stage codegen and
behave the same whether or not the session runs with ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with an optional exponent, and nothing else but surrounding white space.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Ten ASCII digits: the shape of a national provider identifier.
NPI_SHAPE = r"^[0-9]{10}\z"

# One enclosing pair of backticks, as the search form wraps specialty names.
BACKTICKED = r"(?s)^`(.*)`$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def number_text_readable(c: Column | str) -> Column:
    """True when the trimmed text is a finite decimal number; null for null."""
    return lenient_double(c).isNotNull()


def lenient_double(c: Column | str) -> Column:
    """Read text as a finite double, or null.

    The pattern admits only plain decimal text around which Spark's own cast
    ignores white space, so the cast needs no separate trim; an exponent too
    large for a double gives infinity, which is rejected.
    """
    t = _col(c)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_NUMBER) & (F.abs(d) < F.lit(float("inf"))), d)


def lenient_int(c: Column | str) -> Column:
    """Read text as a number truncated toward zero; null if unreadable or outside 32-bit range."""
    return lenient_double(c).try_cast("int")


def zip5(c: Column | str) -> Column:
    """First five characters of a postal code, with no padding or validation."""
    return F.substring(_col(c), 1, 5)


def cost_per_patient(allowed: Column | str, benes: Column | str, share: float = 0.2) -> Column:
    """Estimated out-of-pocket cost per patient.

    Both inputs are read as integers first, the quotient is taken in double
    precision, multiplied by the patient's share (20% by default) and
    truncated toward zero.  Null when either input is null or the number of
    beneficiaries is zero.
    """
    a = lenient_int(allowed)
    b = lenient_int(benes)
    return F.when(b != 0, a.cast("double") / b.cast("double") * F.lit(float(share))).try_cast("int")


def cost_per_bene(allowed: Column | str, benes: Column | str) -> Column:
    """Full allowed amount per beneficiary in double precision; null on a zero or null divisor."""
    a = _col(allowed).cast("double")
    b = _col(benes)
    return F.when(b != 0, a / b.cast("double"))


def clean_search(c: Column | str) -> Column:
    """Specialty as typed in the search form, reduced to a plain name.

    Surrounding white space goes, then one enclosing pair of backticks, then
    white space again.  Case is kept; null stays null.
    """
    return trim_ws(F.regexp_replace(trim_ws(c), BACKTICKED, "$1"))


def valid_npi(c: Column | str) -> Column:
    """True when the value is exactly ten ASCII digits (no trimming); false for null."""
    return F.coalesce(_col(c).rlike(NPI_SHAPE), F.lit(False))
