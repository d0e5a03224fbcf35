"""Probabilistic record linkage of customer accounts, tolerant of typos and changed details.

Pairs are scored with the Fellegi-Sunter model (1969): each field multiplies the match odds by the
likelihood ratio of its agreement level for matches versus non-matches. Comparisons run on profiles,
the distinct combinations of names, birth date and city, regardless of how many accounts share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add, mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    dayofmonth,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    overlay,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillhouse.entities import CUSTOMERS
from tillhouse.models.identity import normalize_personal_details
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans.views import open_views
from tillhouse.sources.scratch import materialize

_IDENTIFYING_FIELDS = ("first_name", "last_name", "birth_date")
_TEXT_FIELDS = ("first_name", "last_name", "city")

# Blocks with more profiles than this are split into buckets of about this size. Results are unaffected.
_LARGE_BLOCK_THRESHOLD = 32


class AgreementRates(NamedTuple):
    """Probabilities that a true match has the `same` or a `close` value (m-probabilities).

    `neighbours` is the ratio of close to exact agreement among non-matches.
    """

    same: float
    close: float
    neighbours: float


# Assumed rates: surnames and cities change, while first names and birth dates are only mistyped.
AGREEMENT_RATES = {
    "first_name": AgreementRates(same=0.97, close=0.029, neighbours=1),
    "last_name": AgreementRates(same=0.70, close=0.05, neighbours=1),
    "birth_date": AgreementRates(same=0.97, close=0.029, neighbours=100),
    "city": AgreementRates(same=0.40, close=0.02, neighbours=0.2),
}


def fuzzy_customer_matching(
    spark: SparkSession,
    folder: str,
    min_score: float = 0.5,
    duplicates_per_account: float = 0.2,
) -> DataFrame:
    """Return account pairs with the probability (`score`) that they belong to the same person.

    Each pair includes an agreement level per field (same, close, different or missing), taken from
    the two best-matching record versions. `duplicates_per_account` sets the prior: for a given
    account, the expected number of other accounts with the same owner.

    Two profiles are scored if one identifying field is the same, and either another is the same or
    close or the city is the same. Each accepted profile pair, and each accepted profile with
    multiple accounts, forms a group. Instead of emitting all pairs in a group, each account is
    paired with the other profile's first account. Two accounts therefore match if they appear in
    rows with overlapping `group_ids`.
    """
    details = normalize_personal_details(
        open_views(spark, folder).typed(CUSTOMERS)
    ).distinct()
    details = materialize(
        details.withColumn("profile", md5(to_json(struct(*AGREEMENT_RATES))))
    )
    prior = duplicates_per_account / max(
        details.select("customer_id").distinct().count(), 1
    )

    def compute_score(ratio: Column) -> Column:
        return 1 - 1 / (1 + ratio * prior)

    profiles = materialize(_build_profiles(details))
    self_pairs = profiles.filter("accounts > 1").select(
        "one", col("one").alias("other")
    )
    pairs = _generate_candidate_pairs(
        profiles, lambda ratio: compute_score(ratio) >= min_score
    ).union(self_pairs)
    levels = {f"{name}_match": _agreement_level(name) for name in AGREEMENT_RATES}
    # Unlike a projection, a generator stops Spark from inlining the levels into every condition.
    comparison_vector = array(
        struct(*[level.alias(name) for name, level in levels.items()])
    )
    scored_pairs = pairs.select("*", inline(comparison_vector)).withColumn(
        "score", compute_score(reduce(mul, map(_likelihood_ratio, AGREEMENT_RATES)))
    )
    matches = materialize(
        scored_pairs.filter(_is_comparable() & (col("score") >= min_score))
    )

    def build_link(source: str, target: str) -> Column:
        return struct(col(f"{source}.profile"), col(f"{target}.first_account"))

    group_id = md5(concat("one.profile", "other.profile")).alias("group_ids")
    links = inline(
        array_distinct(array(build_link("one", "other"), build_link("other", "one")))
    )
    members = skew_join(
        details, matches.select("score", *levels, group_id, links), ["profile"], "inner"
    )
    id_selectors = {"customer_id": least, "other_customer_id": greatest}
    account_pairs = members.filter("customer_id <> first_account").select(
        *[
            select_id("customer_id", "first_account").alias(name)
            for name, select_id in id_selectors.items()
        ],
        *["score", *levels, "group_ids"],
    )
    return latest_per_key(
        account_pairs,
        [*id_selectors],
        "score",
        group_ids=sort_array(collect_set("group_ids")),
    )


def _build_profiles(details: DataFrame) -> DataFrame:
    """Return each profile as a struct `one`, including each value's relative frequency among profiles.

    Each row also has a unique `number` and the stems of its text fields (see `_assign_stems`).
    """
    distinct_profiles = materialize(
        details.groupBy("profile", *AGREEMENT_RATES).agg(
            F.min("customer_id").alias("first_account"), count("*").alias("accounts")
        )
    )
    profiles = distinct_profiles
    profile_count = distinct_profiles.count()
    for name in AGREEMENT_RATES:
        frequencies = distinct_profiles.groupBy(name).agg(
            (count("*") / profile_count).alias(f"{name}_chance")
        )
        if name in _TEXT_FIELDS:
            frequencies = _assign_stems(
                materialize(frequencies.filter(isnotnull(name))), name
            )
        profiles = skew_join(profiles, frequencies, [name], "left")
    stem_cols = [f"{name}_stems" for name in _TEXT_FIELDS]
    profile_struct = struct(*profiles.drop(*stem_cols).columns)
    row_id = monotonically_increasing_id()
    return profiles.select(
        profile_struct.alias("one"), row_id.alias("number"), "accounts", *stem_cols
    )


def _assign_stems(frequencies: DataFrame, name: str) -> DataFrame:
    """Assign stems (blocking tokens) so that identical or close text values share at least one.

    A variant shared by several values maps to the most frequent of them. A name and its misspellings
    therefore usually have a single stem, rather than one variant per character.
    """
    frequency_col = f"{name}_chance"
    value_hash = xxhash64(name)
    values = frequencies.withColumn("one", struct(name))
    variants = values.select(
        name, frequency_col, explode(_variants(name, "one")).alias("variant")
    )
    variant_window = Window.partitionBy("variant")
    most_frequent = F.max(struct(frequency_col, value_hash.alias("stem"))).over(
        variant_window
    )["stem"]
    variant_stems = variants.withColumn(
        "stem", when(count("*").over(variant_window) > 1, most_frequent)
    )
    stems = when(count("stem") > 0, collect_set("stem")).otherwise(array(value_hash))
    return variant_stems.groupBy(name, frequency_col).agg(stems.alias(f"{name}_stems"))


def _generate_candidate_pairs(
    profiles: DataFrame, meets_threshold: Callable[[Column], Column]
) -> DataFrame:
    """Return all profile pairs (`one`, `other`) that share a blocking key."""
    block_size = count("*").over(Window.partitionBy("key"))
    members = (
        _assign_blocking_keys(profiles, meets_threshold)
        .withColumn("size", block_size)
        .filter("size > 1")
    )
    bucket_id = pmod(xxhash64("number"), ceil(col("size") / _LARGE_BLOCK_THRESHOLD))
    buckets = members.groupBy("key", bucket_id).agg(
        collect_list("number").alias("numbers")
    )
    buckets = materialize(buckets.select("key", "numbers"))
    pairs = (
        skew_join(buckets, buckets.toDF("key", "partners"), ["key"], "inner")
        .select(explode("numbers").alias("number"), "partners")
        .select("number", explode("partners").alias("partner"))
        .filter("number < partner")
    )
    profile_lookup = profiles.select("number", "one")
    pairs = skew_join(pairs.distinct(), profile_lookup, ["number"], "inner")
    pairs = skew_join(
        pairs, profile_lookup.toDF("partner", "other"), ["partner"], "inner"
    )
    return pairs.select(least("one", "other"), greatest("one", "other")).toDF(
        "one", "other"
    )


def _assign_blocking_keys(
    profiles: DataFrame, meets_threshold: Callable[[Column], Column]
) -> DataFrame:
    """Return a profile's `number` and blocking `key` per agreement pattern that could meet the threshold.

    A matching pair shares the block for exactly the fields it agrees on. A pattern meets the
    threshold only if it is rare among non-matches, so blocks stay small as the profile count grows.
    """
    members = profiles.select(
        "number", *[_blocking_tokens(name).alias(name) for name in AGREEMENT_RATES]
    )
    for name in AGREEMENT_RATES:
        members = members.withColumn(name, explode(name))
    max_ratio = reduce(mul, [col(f"{name}.ratio") for name in AGREEMENT_RATES])
    tokens = [col(f"{name}.token") for name in AGREEMENT_RATES]
    members = members.filter(
        (_count_true(map(isnotnull, tokens)) > 1) & meets_threshold(max_ratio)
    )
    return members.select(xxhash64(*tokens).alias("key"), "number")


def _blocking_tokens(name: str) -> Column:
    """Return each blocking `token` for a field of `one`, with an upper bound on its likelihood `ratio`.

    Includes a null token for the case where the field doesn't agree.
    """

    def build_entry(token: Column, ratio: Column) -> Column:
        return struct(token.alias("token"), ratio.alias("ratio"))

    def build_entries(values: Column, ratio: Column) -> Column:
        return transform(
            values, lambda value: build_entry(xxhash64(lit(name), value), ratio)
        )

    same_ratio, close_ratio = _agreement_likelihood_ratios(
        name, col(f"one.{name}_chance")
    )
    if name in _TEXT_FIELDS:
        token_arrays = [
            build_entries(col(f"{name}_stems"), greatest(same_ratio, close_ratio))
        ]
    else:
        token_arrays = [
            build_entries(array(f"one.{name}"), same_ratio),
            build_entries(_variants(name, "one"), close_ratio),
        ]
    null_token = array(build_entry(lit(None).cast("long"), lit(1.0)))
    return when(isnull(f"one.{name}"), null_token).otherwise(
        concat(null_token, *token_arrays)
    )


def _is_comparable() -> Column:
    """Check whether a pair is a self-pair or agrees on enough fields to be scored."""
    levels = [col(f"{name}_match") for name in _IDENTIFYING_FIELDS]
    agreement_flags = [
        *(level.isin("same", "close") for level in levels),
        col("city_match") == "same",
    ]
    is_self_pair = col("one.profile") == col("other.profile")
    return is_self_pair | (
        lit("same").isin(*levels) & (_count_true(agreement_flags) > 1)
    )


def _count_true(conditions: Iterable[Column]) -> Column:
    return reduce(add, [condition.cast("int") for condition in conditions])


def _variants(name: str, side: str) -> Column:
    """Generate fuzzy-match variants of a field. Values that share a variant are the same or close.

    Dates share a variant if they differ in at most one of year, month and day. Strings share one if
    they differ by at most one inserted, deleted, substituted or moved character.
    """
    value = col(f"{side}.{name}")
    if name == "birth_date":
        year = F.year(value) * 10_000
        month = F.month(value) * 100
        day = dayofmonth(value)
        return array(year + month, year + day, month + day)
    positions = sequence(lit(1), length(value) + 1)
    return array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(value, lit(""), pos, 1)))
    )


def _agreement_level(name: str) -> Column:
    left = col(f"one.{name}")
    right = col(f"other.{name}")
    return (
        when(left.isNull() | right.isNull(), "missing")
        .when(left == right, "same")
        .when(arrays_overlap(_variants(name, "one"), _variants(name, "other")), "close")
        .otherwise("different")
    )


def _agreement_likelihood_ratios(name: str, frequency: Column) -> tuple[Column, Column]:
    """Return the likelihood ratios for exact and close agreement. Rare values carry more weight."""
    rates = AGREEMENT_RATES[name]
    return rates.same / frequency, rates.close / least(
        frequency * rates.neighbours, lit(1.0)
    )


def _likelihood_ratio(name: str) -> Column:
    """Return a field's likelihood ratio, assuming the more frequent of two close values is correct."""
    rates = AGREEMENT_RATES[name]
    level = col(f"{name}_match")
    same_ratio, close_ratio = _agreement_likelihood_ratios(
        name, greatest(f"one.{name}_chance", f"other.{name}_chance")
    )
    return (
        when(level == "same", same_ratio)
        .when(level == "close", close_ratio)
        .when(level == "different", 1 - rates.same - rates.close)
        .otherwise(1.0)
    )
