"""Column expressions for text cleaning.

Every helper takes and returns a ``Column`` built from Spark's built-in
functions, so all of them run inside whole-stage code generation on the JVM.
Trimming removes U+0020 spaces only (Spark's ``trim``); tabs, no-break spaces
and other white space are left in place on purpose, because the audits must
expose them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a person's name: ASCII letters, the Polish letters,
# the Latin-1 letter block U+00C0-U+00FF (which also holds the multiplication
# and division signs), apostrophe, space and hyphen.
NAME_ALLOWED_CLASS = "A-Za-zĄĆĘŁŃÓŚŹŻąćęłńóśźżÀ-ÿ' -"

# Whole-value e-mail shape accepted by the audits.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Polish postal code: two digits, hyphen, three digits, nothing else.
POSTAL_PATTERN = r"^[0-9]{2}-[0-9]{3}\z"

# Polish mobile number in canonical form.
PHONE_PATTERN = r"^\+48[0-9]{9}\z"

# Marker that the shop's export puts before the @ of a duplicate account.
ALIAS_MARKER = "_dup@"


def col_(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Value with leading and trailing U+0020 spaces removed."""
    return F.trim(col_(c))


def normal_form(c: str | Column) -> Column:
    """Trimmed and Unicode lower-cased; no accent or Unicode normalisation."""
    return F.lower(F.trim(col_(c)))


def is_blank(c: str | Column) -> Column:
    """Empty after trimming (NULL for NULL)."""
    return F.trim(col_(c)) == F.lit("")


def is_missing(c: str | Column) -> Column:
    """NULL or empty after trimming; never NULL itself."""
    c = col_(c)
    return c.isNull() | F.coalesce(F.trim(c) == F.lit(""), F.lit(False))


def is_padded(c: str | Column) -> Column:
    """Differs from its trimmed form (NULL for NULL)."""
    c = col_(c)
    return c != F.trim(c)


def digits_only(c: str | Column) -> Column:
    """Every character other than 0-9 removed."""
    return F.regexp_replace(col_(c), "[^0-9]", "")


def matches(c: str | Column, pattern: str) -> Column:
    """Java-regex search; anchor patterns with ^ and \\z for whole values."""
    return col_(c).rlike(pattern)


def utf8_hex(c: str | Column) -> Column:
    """UTF-8 bytes as lower-case hexadecimal, two digits per byte."""
    return F.lower(F.hex(F.encode(col_(c), "UTF-8")))


def strip_last_alias_marker(c: str | Column) -> Column:
    """Replace the last ``_dup@`` by ``@`` (one hop of an alias chain)."""
    return F.regexp_replace(col_(c), r"_dup@(?!.*_dup@)", "@")


def strip_all_alias_markers(c: str | Column) -> Column:
    """Remove every run of ``_dup`` that sits directly before the ``@``."""
    return F.regexp_replace(col_(c), r"(_dup)+@", "@")


def name_form(c: str | Column) -> Column:
    """Lower-cased, Unicode white-space runs collapsed to one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(col_(c)), r"(?U)\s+", " "))
