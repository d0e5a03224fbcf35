"""Derive the file name, batch and entity from a landing file's path."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    element_at,
    lit,
    lower,
    split,
    substring_index,
    when,
)

from tillhouse.entities import EntityRule

# Parent folder of the batch folders, and the fallback label for files outside a batch folder.
LANDING_MARKER = "/landing/"
UNKNOWN_BATCH = "unknown"


def file_name(path: Column) -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def extract_batch_label(path: Column, marker: str = LANDING_MARKER) -> Column:
    """Return the first folder after the last `marker`, or the first folder if there is no marker."""
    subpath = element_at(split(path, re.escape(marker)), -1)
    return when(subpath.contains("/"), substring_index(subpath, "/", 1)).otherwise(
        UNKNOWN_BATCH
    )


def resolve_entity(name: Column, rules: Sequence[EntityRule]) -> Column:
    """Return the entity of the first rule matching the file name, or null if none matches."""
    lowered = lower(name)
    matches = [
        when(lowered.contains(rule.name_contains.lower()), rule.entity)
        for rule in rules
    ]
    return coalesce(*matches, lit(None).cast("string"))
