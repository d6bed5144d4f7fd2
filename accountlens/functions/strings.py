"""String helpers of identification and labels. All count characters, not bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.schemas import PLACEHOLDER_PREFIX, PROFILE_URL_PREFIX

# Profile links: host, then 'profiles' (numeric id) or 'id' (vanity name), then the token.
PROFILE_LINK_PATTERN = r"steamcommunity\.com/(profiles|id)/([A-Za-z0-9_]+)"

_ALL_DIGITS = r"\A[0-9]+\z"


def all_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else (NULL stays NULL)."""
    return c.rlike(_ALL_DIGITS)


def link_token(c: Column) -> Column:
    """The id or name of the leftmost profile link in the text; '' when there is none."""
    return F.regexp_extract(c, PROFILE_LINK_PATTERN, 2)


def last_chars(c: Column, n: int) -> Column:
    """The last ``n`` characters, or the whole text when it is shorter."""
    return F.right(c, F.lit(n))


def first_chars(c: Column, n: int) -> Column:
    return F.substring(c, 1, n)


def placeholder_name(account_id: Column) -> Column:
    """Name given to an account whose summary could not be fetched."""
    return F.concat(F.lit(PLACEHOLDER_PREFIX), last_chars(account_id, 8))


def profile_link(account_id: Column) -> Column:
    return F.concat(F.lit(PROFILE_URL_PREFIX), account_id)


def blank_to(c: Column, default: str) -> Column:
    """``c``, or ``default`` when it is NULL or ''."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))
