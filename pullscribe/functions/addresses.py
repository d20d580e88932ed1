"""Parse a pull request's owner, repo and number from a repository slug and a git ref.

These expressions never throw, with ANSI mode on or off. Missing components are returned as null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any two segments, then optional whitespace before the number in the third.
_PULL_NUMBER_PREFIX = r"^[^/]*+/[^/]*+/[\t-\r\p{Z}\uFEFF]*+"
_DECIMAL_PATTERN = _PULL_NUMBER_PREFIX + r"([+-]?(?!0[xX])[0-9]+)"
# More than eight significant hex digits would overflow 32 bits, so they do not match.
_HEX_PATTERN = _PULL_NUMBER_PREFIX + r"[+-]?0[xX]0*(\p{XDigit}{1,8})(?!\p{XDigit})"


def is_non_empty(text: Column) -> Column:
    """Return true if the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def extract_owner(repository: Column) -> Column:
    """Return the first ``/``-separated segment of a slug, unchanged and possibly empty."""
    return F.substring_index(repository, "/", 1)


def extract_repo(repository: Column) -> Column:
    """Return the second segment of a slug, or null if missing. Extra segments are ignored."""
    owner_and_repo = F.substring_index(repository, "/", 2)
    return F.when(repository.contains("/"), F.substring_index(owner_and_repo, "/", -1))


def build_slug(owner: Column | str, repo: Column | str) -> Column:
    """Return ``owner/repo``, or null if either part is null."""
    return F.concat(owner, F.lit("/"), repo)


def extract_pull_number(ref: Column) -> Column:
    """Return the leading integer of a ref's third segment, or null if missing or over 32 bits.

    Leading whitespace and a sign are allowed, and a ``0x`` prefix means hexadecimal. The first two
    segments are not validated, so ``refs/heads/12-fix`` resolves to pull request 12.
    """
    decimal = F.nullif(F.regexp_extract(ref, _DECIMAL_PATTERN, 1), F.lit(""))
    magnitude = F.conv(F.regexp_extract(ref, _HEX_PATTERN, 1), 16, 10).cast("bigint")
    sign = F.when(ref.rlike(_PULL_NUMBER_PREFIX + "-"), -1).otherwise(1)
    return F.coalesce(decimal.try_cast("int"), (magnitude * sign).try_cast("int"))


def classify_ref(ref: Column) -> Column:
    """Classify a ref as ``pull``, ``branch``, ``tag`` or ``other`` by case-sensitive prefix."""
    return (
        F.when(ref.startswith("refs/pull/"), "pull")
        .when(ref.startswith("refs/heads/"), "branch")
        .when(ref.startswith("refs/tags/"), "tag")
        .otherwise("other")
    )
