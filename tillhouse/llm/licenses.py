"""Licence detection: passages are compared with templates by the Dice coefficient of their bigrams.

For sets of n and m bigrams with s in common, the coefficient is 2s / (n + m). Since s <= min(n, m),
a template can only reach a threshold t if t / (2 - t) <= m / n <= (2 - t) / t. This bound prunes
most templates before any set intersection and limits the size of a matching passage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_remove,
    ceil,
    concat,
    element_at,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import evaluate_once, text_or_empty
from tillhouse.llm.license_templates import TEMPLATES

# A copyright line names a holder and a year, which differ between copies of one licence.
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?m)^[^\w\n©]*+(?:copyright +(?:\(c\)|©|\d{4})|©).*?(?=all rights reserved|$)"
)
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"

_RECENT_BIGRAMS_TYPE = "array<struct<bigram: long, at: int, shared: boolean>>"
_MATCHES_TYPE = "array<struct<rank: double, id: string, first: int, last: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each document's `doc_id`, best `license`, its `dice` score and all `licenses`, sorted.

    `templates` holds (licence name, text) pairs. A passage is any run of consecutive words,
    regardless of line or paragraph breaks, and matches a template if its score reaches `threshold`.
    This finds licence files, comment headers and notices anywhere in texts of any length. Related
    licences share most of their words, so a match is dropped if better matches cover at least half
    of it. Matching ignores case, punctuation, copyright holders and the "licence"/"license"
    spelling. Ties are broken alphabetically by licence name.

    If nothing matches, as with null or empty text, `license` and `dice` are null and `licenses` is
    empty. Rows are scored independently, regardless of id, without a shuffle. Other columns are
    ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    template_bigrams = _hash_template_bigrams(
        docs.sparkSession, [text for _, text in templates]
    )
    if not template_bigrams or not all(template_bigrams):
        raise ValueError("there must be templates, each of at least two words")
    known_bigrams = sorted(set().union(*template_bigrams))
    template_array = array(
        *[
            struct(lit(name).alias("license"), _long_array(bigrams).alias("bigrams"))
            for (name, _), bigrams in zip(templates, template_bigrams)
        ]
    )

    def find_matches(bigrams: Column) -> Column:
        def filter_templates(matched_bigrams: Column) -> Column:
            def is_candidate(template: Column) -> Column:
                def can_reach_threshold(shared_count: Column) -> Column:
                    return (
                        _dice_coefficient(shared_count, shared_count, template)
                        >= threshold
                    )

                shared_count = F.size(
                    array_intersect(matched_bigrams, template["bigrams"])
                )
                return can_reach_threshold(
                    F.size(matched_bigrams)
                ) & can_reach_threshold(shared_count)

            return F.filter(template_array, is_candidate)

        matched_bigrams = array_distinct(
            F.filter(bigrams, lambda bigram: bigram.isin(known_bigrams))
        )
        template_matches = transform(
            evaluate_once(matched_bigrams, filter_templates),
            lambda template: _find_template_matches(bigrams, template, threshold),
        )
        return _suppress_overlapping_matches(flatten(template_matches))

    # A notice can follow a copyright holder on the same line, so also scan the unstripped text.
    text_variants = evaluate_once(
        _normalise_text(text_or_empty()),
        lambda text: array_distinct(array(text, _strip_copyright_holders(text))),
    )
    matches = flatten(transform(transform(text_variants, _hash_bigrams), find_matches))
    best_match = array_min("matches")
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        best_match["id"].alias("license"),
        (-best_match["rank"]).alias("dice"),
        sort_array(array_distinct("matches.id")).alias("licenses"),
    )


def _dice_coefficient(
    shared_count: Column, passage_size: Column, template: Column
) -> Column:
    return 2 * shared_count / (passage_size + F.size(template["bigrams"]))


def _find_template_matches(
    bigrams: Column, template: Column, threshold: float
) -> Column:
    """Return the best match for `template` ending at each position, if it reaches `threshold`.

    The best passage always starts and ends with a template bigram. A single pass tracks distinct
    bigrams, most recent first, so the first n entries are the bigram set of a passage of size n.
    """
    max_passage_size = ceil(F.size(template["bigrams"]) * ((2 - threshold) / threshold))
    max_passage_size = least(max_passage_size, F.size(bigrams)).cast("int")

    def annotate_bigram(bigram: Column, position: Column) -> Column:
        in_template = array_contains(template["bigrams"], bigram)
        return struct(
            bigram.alias("bigram"), position.alias("at"), in_template.alias("shared")
        )

    def find_best_passage(recent: Column) -> Column:
        def score_passage(size: Column, shared_index: Column) -> Column:
            return struct(
                (-_dice_coefficient(shared_index + 1, size, template)).alias("rank"),
                template["license"].alias("id"),
                element_at(recent, size)["at"].alias("first"),
                recent[0]["at"].alias("last"),
            )

        sizes = transform(recent, lambda start, index: when(start["shared"], index + 1))
        return array_min(
            transform(F.filter(sizes, lambda size: size.isNotNull()), score_passage)
        )

    def update_state(state: Column, current: Column) -> Column:
        def build_next_state(recent: Column) -> Column:
            new_matches = F.filter(
                array(find_best_passage(recent)),
                lambda match: -match["rank"] >= threshold,
            )
            matches = when(current["shared"], concat(state["found"], new_matches))
            return struct(
                recent.alias("recent"), matches.otherwise(state["found"]).alias("found")
            )

        other_bigrams = F.filter(
            state["recent"], lambda entry: entry["bigram"] != current["bigram"]
        )
        return evaluate_once(
            F.slice(concat(array(current), other_bigrams), 1, max_passage_size),
            build_next_state,
        )

    initial_state = struct(
        array().cast(_RECENT_BIGRAMS_TYPE).alias("recent"),
        array().cast(_MATCHES_TYPE).alias("found"),
    )
    return aggregate(transform(bigrams, annotate_bigram), initial_state, update_state)[
        "found"
    ]


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Return matches best first, dropping any at least half covered by those already accepted."""

    def accept_if_low_overlap(accepted: Column, match: Column) -> Column:
        def add_overlap(total: Column, other: Column) -> Column:
            start = greatest(match["first"], other["first"])
            return total + greatest(
                least(match["last"], other["last"]) - start + 1, lit(0)
            )

        has_low_overlap = (
            2 * aggregate(accepted, lit(0), add_overlap)
            <= match["last"] - match["first"]
        )
        return when(has_low_overlap, concat(accepted, array(match))).otherwise(accepted)

    return aggregate(
        sort_array(matches), array().cast(_MATCHES_TYPE), accept_if_low_overlap
    )


def _normalise_text(text: Column) -> Column:
    return replace(lower(text), lit("licence"), lit("license"))


def _strip_copyright_holders(text: Column) -> Column:
    return regexp_replace(text, _COPYRIGHT_HOLDER_PATTERN, ".")


def _hash_bigrams(text: Column) -> Column:
    """Return a 64-bit hash of each word bigram, in text order."""

    def hash_word_pairs(words: Column) -> Column:
        count = greatest(F.size(words) - 1, lit(0))
        left_words = F.slice(words, 1, count)
        right_words = F.slice(words, 2, count)
        return zip_with(left_words, right_words, lambda a, b: xxhash64(a, b))

    return evaluate_once(
        array_remove(split(text, _WORD_SEPARATOR_PATTERN), ""), hash_word_pairs
    )


def _hash_template_bigrams(
    spark: SparkSession, texts: Sequence[str]
) -> list[list[int]]:
    """Hash template bigrams with the same expressions used for documents, so the hashes agree."""
    bigram_sets = transform(
        lit(list(texts)).cast("array<string>"),
        lambda text: array_distinct(
            _hash_bigrams(_strip_copyright_holders(_normalise_text(text)))
        ),
    )
    return spark.range(0, 1, numPartitions=1).select(bigram_sets).first()[0]


def _long_array(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
