"""Per-host line deduplication: remove boilerplate lines shared by many of a host's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import ROW_KEY, between, row_key, row_struct, text_or_empty
from tillhouse.llm.steps import stored
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import temporary_folder

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
_WHITESPACE = " \t\r\v\f"


def drop_boilerplate_lines(
    pages: DataFrame,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    id_column: str = "page_id",
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of the host's pages.

    Returns all input rows and columns plus `host`, `n_lines` and `n_dropped`, overwriting existing
    columns with those names. The host is extracted from `url` and lowercased. Lines are compared by
    64-bit hash after trimming ASCII whitespace. A line must also appear on at least `min_pages`
    pages, so small sites don't lose all their text. The default ratio is low because sites rotate
    dozens of menus.

    Blank lines and all lines of pages without a host are kept. Null text stays null and counts as
    a page with no lines. Rows with the same id, url and text count as one page. A ratio of exactly
    `max_ratio` is not boilerplate. Empty input produces an empty result.

    Only hashes and positions are grouped by host, after partial aggregation. Text is shuffled
    once, by page, so the cost stays linear even for very large sites or very long pages.
    """
    keyed_pages = pages.select(
        *row_key(id_column, "url"),
        row_struct(),
        _extract_host("url").alias("host"),
        split(text_or_empty(), "\n").alias("lines"),
    )
    with temporary_folder(pages.sparkSession) as temp_dir:
        lines = stored(_explode_and_hash_lines(keyed_pages), temp_dir)
        boilerplate = _find_boilerplate_lines(lines, max_ratio, min_pages)
        matches = skew_join(lines, boilerplate, ["host", "line"], "semi").groupBy(
            ROW_KEY
        )
        drop_positions = stored(
            matches.agg(sort_array(collect_set("position")).alias("dropped"))
        )

    positions = coalesce("dropped", array())
    end_positions = transform(positions, lambda position: position + 1)
    keep_mask = flatten(
        between(positions, end_positions, size("lines"), _build_keep_mask)
    )
    masked_lines = zip_with("lines", keep_mask, lambda line, keep: when(keep, line))
    text = col("row.text")
    cleaned_row = (
        col("row")
        .withField("text", when(text.isNotNull(), array_join(masked_lines, "\n")))
        .withField("host", col("host"))
        .withField("n_lines", when(text != "", size("lines")).otherwise(0).cast("long"))
        .withField("n_dropped", size(positions).cast("long"))
    )
    # The positions scale with page count but are much smaller than the text, so use a shuffle hash
    # join to avoid sorting the text.
    joined = keyed_pages.join(drop_positions.hint("shuffle_hash"), ROW_KEY, "left")
    return joined.select(cleaned_row.alias("row")).select("row.*")


def _build_keep_mask(_: Column, count: Column) -> Column:
    return array_append(array_repeat(lit(True), count), False)


def _extract_host(url: str) -> Column:
    return nullif(lower(regexp_extract(trim(url), _HOST_PATTERN, 1)), lit(""))


def _explode_and_hash_lines(pages: DataFrame) -> DataFrame:
    """Explode pages with a host into line hashes, at least one row each. Blank lines are null."""
    lines = pages.filter(col("host").isNotNull()).select(
        *ROW_KEY, "host", posexplode_outer("lines").alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(_WHITESPACE)))
    return lines.withColumn("line", when(col("line") != "", xxhash64("line")))


def _find_boilerplate_lines(
    lines: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    page_count = count_distinct(*ROW_KEY)
    pages_per_host = lines.groupBy("host").agg(page_count.alias("site_pages"))
    candidates = (
        lines.filter(col("line").isNotNull())
        .groupBy("host", "line")
        .agg(page_count.alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    is_frequent = col("pages") / col("site_pages") > max_ratio
    return skew_join(candidates, pages_per_host, ["host"], "semi", is_frequent).select(
        "host", "line"
    )
