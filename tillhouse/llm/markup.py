"""Extract visible text from HTML with a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    create_map,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

# Inline elements; every other tag is treated as a line break.
INLINE_TAGS = (
    "a|abbr|b|cite|code|em|font|i|img|mark|q|s|small|span|strong|sub|sup|time|u"
)

# The most common HTML entities and their decoded values.
ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "#39": "'",
    "nbsp": " ",
    "copy": "©",
    "middot": "·",
}

_INVISIBLE_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style)\b.*?(?:</\1\s*>|\z)"
    rf"|/?(?:{INLINE_TAGS})\b[^<>]*+>)"
)
_BLOCK_TAGS_PATTERN = r"<[a-zA-Z/!][^<>]*+>\s*+(?:<[a-zA-Z/!][^<>]*+>\s*+)*+"


def extract_visible_text(html: Column | str) -> Column:
    """Return the page text with one line per block, excluding comments, scripts and styles.

    Tags need not be balanced. Null input returns null, and unknown entities are left unchanged.
    """
    lines = regexp_replace(
        regexp_replace(html, _INVISIBLE_MARKUP_PATTERN, ""), _BLOCK_TAGS_PATTERN, "\n"
    )
    entity_map = create_map(
        *[lit(text) for entry in ENTITIES.items() for text in entry]
    )

    def decode_entity(part: Column, index: Column) -> Column:
        name = left(part, instr(part, ";") - 1)
        decoded = concat(
            try_element_at(entity_map, name), substr(part, length(name) + 2)
        )
        return when(index == 0, part).otherwise(
            coalesce(decoded, concat(lit("&"), part))
        )

    return array_join(transform(split(btrim(lines, lit("\n")), "&"), decode_entity), "")
