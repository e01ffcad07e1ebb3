"""Normalisation of free text into comparable keys.

Extracts arrive with statuses, cuisines and vehicle types in other case or
padded with spaces, ratings as text, and contact details typed by hand.  These
expressions turn them into keys that compare equal when a person would say the
values are the same.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.schema import RATING


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: Column | str) -> Column:
    """Trimmed, lower-cased text; empty becomes null."""
    k = F.lower(F.trim(_col(c)))
    return F.when(k != "", k)


def status_key(c: Column | str = "order_status") -> Column:
    """Order status trimmed and lower-cased (null stays null)."""
    return F.lower(F.trim(_col(c)))


def is_cancelled(c: Column | str = "order_status") -> Column:
    return F.coalesce(status_key(c) == "cancelled", F.lit(False))


def is_delivered(c: Column | str = "order_status") -> Column:
    return F.coalesce(status_key(c) == "delivered", F.lit(False))


def not_cancelled(c: Column | str = "order_status") -> Column:
    """True for any status but cancelled; a null status counts as not cancelled."""
    return ~is_cancelled(c)


def empty_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != "", c)


# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_rating(c: Column | str) -> Column:
    """Rating text -> decimal(3,1), rounded half-up; null when empty or unreadable.

    Use ``rating_problem`` to tell an empty rating (null, fine) from one that is
    not a number or does not fit decimal(3,1).
    """
    t = F.trim(_col(c))
    wide = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("decimal(38,18)"))
    rounded = F.round(wide, 1)
    return F.when(F.abs(rounded) < 100, rounded.cast(RATING))


def rating_problem(c: Column | str) -> Column:
    """Why a rating text cannot be stored, or null when it can (empty is fine)."""
    raw = _col(c)
    t = F.trim(raw)
    return (
        F.when(raw.isNull() | (t == ""), F.lit(None).cast("string"))
        .when(~t.rlike(PLAIN_DECIMAL), F.lit("not a decimal number"))
        .when(parse_rating(raw).isNull(), F.lit("does not fit decimal(3,1)"))
    )


def email_key(c: Column | str = "customer_email") -> Column:
    """Email trimmed and lower-cased; null or empty gives no key."""
    return norm_key(c)


def phone_key(c: Column | str = "customer_phone") -> Column:
    """Digits of a phone number without extension, leading zeros or country 1.

    Everything from an extension marker ``x`` onward is dropped, then all but
    the digits; leading zeros go, and so does the leading 1 of an 11-digit
    number.  Fewer than seven digits remaining gives no key.
    """
    no_ext = F.regexp_replace(_col(c), r"[xX].*$", "")
    digits = F.regexp_replace(no_ext, r"[^0-9]", "")
    unpadded = F.regexp_replace(digits, r"^0+", "")
    national = F.when(
        (F.length(unpadded) == 11) & unpadded.startswith("1"), F.substring(unpadded, 2, 10)
    ).otherwise(unpadded)
    return F.when(F.length(national) >= 7, national)
