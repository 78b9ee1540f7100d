"""Text rules shared by the cleansing, conforming and merge operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an acceptable e-mail address: word runs joined by '.' or '-', an '@',
# more such runs, and a last label of 2 or 3 word characters. (?U) makes \w
# match Unicode letters and digits; \z anchors at the very end of the value.
EMAIL_PATTERN = r"(?U)^\w+(?:[.-]\w+)*@\w+(?:[.-]\w+)*\.\w{2,3}\z"

# Suffix appended to an address that fails the shape check.
EMAIL_ERROR_SUFFIX = " (error)"

# Suffix marking a dimension member that vanished from its source.
DELETED_MARK = " (Deleted)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Comparison form of text: case folded and trailing blanks removed.

    Two values that differ only in case or trailing blanks are the same value for
    matching and change detection; the stored text is never altered.
    """
    return F.lower(F.rtrim(col_(c)))


def email_is_valid(c: str | Column) -> Column:
    """True when the address has a valid shape, false otherwise (null counts as false)."""
    return F.coalesce(col_(c).rlike(EMAIL_PATTERN), F.lit(False))


def flag_email(c: str | Column) -> Column:
    """The address unchanged if valid, else with ' (error)' appended; null stays null."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        email_is_valid(c), c).otherwise(F.concat(c, F.lit(EMAIL_ERROR_SUFFIX)))


def full_name(first: str | Column, last: str | Column, width: int | None = None) -> Column:
    """First and last name joined by one blank; null if either part is null."""
    name = F.concat(col_(first), F.lit(" "), col_(last))
    return F.substring(name, 1, width) if width else name


def checked_state(c: str | Column) -> Column:
    """Trimmed state; a value longer than two characters is prefixed '(ERROR) '."""
    s = F.trim(col_(c))
    return F.when(F.length(s) > 2, F.concat(F.lit("(ERROR) "), s)).otherwise(s)


def mark_deleted(c: str | Column) -> Column:
    """Append ' (Deleted)' unless the text already holds '(Deleted)' in any case."""
    c = col_(c)
    return F.when(F.lower(c).contains("(deleted)"), c).otherwise(
        F.concat(c, F.lit(DELETED_MARK)))


def file_name(path: str | Column) -> Column:
    """Last segment of a '/'-separated path."""
    return F.substring_index(col_(path), "/", -1)


def parent_dir(path: str | Column) -> Column:
    """Name of the directory that holds the file, as written in the path ('' if none)."""
    p = col_(path)
    return F.when(F.instr(p, "/") > 0,
                  F.substring_index(F.substring_index(p, "/", -2), "/", 1)).otherwise(F.lit(""))


def feed_of(path: str | Column) -> Column:
    """Feed routed from characters 9-11 of the file name, case-sensitively.

    'New' is the new-patient feed, 'Vis' the visit feed; any other name is ignored
    (null).
    """
    tag = F.substring(file_name(path), 9, 3)
    return (F.when(tag == "New", F.lit("patients"))
            .when(tag == "Vis", F.lit("visits"))
            .otherwise(F.lit(None).cast("string")))


def file_date_text(path: str | Column) -> Column:
    """First eight characters of the file name (the drop date as yyyyMMdd text)."""
    return F.substring(file_name(path), 1, 8)
