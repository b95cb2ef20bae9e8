"""Fuzzy matching without pairwise comparison: similar values share a match key and can be grouped on it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import match_form
from starforge.operators.lookups import balanced_join
from starforge.operators.ordering import top_per_group

# In shorter words, a single insertion or deletion usually produces a different word.
MIN_TYPO_WORD_LENGTH = 4


def typo_keys(word: Column, keep_ends: bool = False) -> Column:
    """Return hash keys that overlap for two alphanumeric words if and only if they are at most one edit apart.

    An edit is a deletion, insertion, substitution or adjacent transposition. Each key encodes the edit position,
    so words that need edits at two different positions share no key. With `keep_ends`, the first and last
    characters must match, which prevents Maria from matching Mario.
    """
    margin, length = int(keep_ends), F.length(word)

    def build_edit_keys(
        width: int, marker: Callable[[Column], Column], min_length: int
    ) -> Column:
        """Build one key per position, replacing `width` characters at that position with a marker."""
        positions = F.sequence(F.lit(1 + margin), length - margin - width + 1)
        keys = F.transform(
            positions, lambda pos: F.xxhash64(F.overlay(word, marker(pos), pos, width))
        )
        return F.when(length >= min_length, keys).otherwise(F.array())

    def build_transposition_marker(pos: Column) -> Column:
        pair = F.substr(word, pos, F.lit(2))
        return F.concat(F.lit("~"), F.least(pair, F.reverse(pair)))

    return F.concat(
        F.array(F.xxhash64(word)),
        build_edit_keys(1, lambda _: F.lit("?"), MIN_TYPO_WORD_LENGTH),
        build_edit_keys(0, lambda _: F.lit("?"), MIN_TYPO_WORD_LENGTH - 1),
        build_edit_keys(2, build_transposition_marker, MIN_TYPO_WORD_LENGTH),
    )


def normalize_street(address_line: Column) -> Column:
    """Normalize an address line with `match_form`, reducing a last word such as Lane or Ln. to its initial."""
    return match_form(
        F.regexp_replace(address_line, r"(\p{L}\S*\s+\p{L})\p{L}*[\s.]*\z", "$1")
    )


def with_most_common_spelling(
    df: DataFrame, spelling: Column, output_col: str
) -> DataFrame:
    """Add the most frequent case variant of `spelling` as `output_col`, or null if the spelling is null.

    Ties are broken by ascending code point order.
    """
    counts = (
        df.groupBy(spelling.alias(output_col))
        .count()
        .withColumn("_folded", F.lower(output_col))
    )
    canonical_df = top_per_group(
        counts, ["_folded"], [F.desc("count"), output_col], 1
    ).drop("count")
    keyed_df = df.withColumn("_folded", F.coalesce(F.lower(spelling), F.lit("")))
    return balanced_join(keyed_df, canonical_df, "_folded", "left").drop("_folded")
