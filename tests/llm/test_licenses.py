from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import pytest

from tests.llm.corpora import (
    row_counts,
    create_documents_df,
    edge_case_documents,
    random_text,
)
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.licenses import scan_licenses


def bigrams(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def brute_force_max_dice(text: str, template: str) -> float:
    """Return the maximum Dice coefficient between the template and any word span of the text."""
    text_bigrams = bigrams(text)
    template_bigrams = set(bigrams(template))
    max_dice = 0.0
    for start in (
        i for i, bigram in enumerate(text_bigrams) if bigram in template_bigrams
    ):
        overlap = 0
        for size, bigram in enumerate(dict.fromkeys(text_bigrams[start:]), 1):
            overlap += bigram in template_bigrams
            max_dice = max(max_dice, 2 * overlap / (size + len(template_bigrams)))
    return max_dice


def test_pruned_search_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [
        " ".join([word for word in text.split() if rng.random() >= drop_rate])
        + " "
        + random_text(1, extra_words)
        for _, text in TEMPLATES
        for drop_rate, extra_words in ((0, 0), (0.05, 1), (0.15, 0), (0, 2), (0, 30))
    ]
    expected = Counter()
    for doc_id, text in enumerate(texts):
        neg_dice, name = min(
            (-brute_force_max_dice(text, template), name)
            for name, template in TEMPLATES
        )
        expected[
            (doc_id, name, -neg_dice) if -neg_dice >= 0.8 else (doc_id, None, None)
        ] += 1
    matches_df = scan_licenses(create_documents_df(spark, enumerate(texts)))
    assert row_counts(matches_df, "doc_id", "license", "dice") == expected


def test_detects_license_files_headers_and_notices(spark):
    license_texts = dict(reversed(TEMPLATES))
    header = textwrap.indent(license_texts["Apache-2.0"], "# ", lambda line: True)
    # The copyright holders are fictional.
    texts = [
        "Copyright (c) 2020 Ann Example\n" + license_texts["BSD-3-Clause"],
        f"{header}\n\n{random_text(1, 500)}",
        f"{random_text(2, 30_000)}\nRELEASED under the MIT licence!\n© 2021 Bo. All rights reserved",
        "Nobody asked which license the MIT students released their work under.",
    ]
    rows = sorted(scan_licenses(create_documents_df(spark, enumerate(texts))).collect())
    assert [(row.licenses, row.dice) for row in rows] == [
        (["BSD-3-Clause"], 1.0),
        (["Apache-2.0"], 1.0),
        (["LicenseRef-All-Rights-Reserved", "MIT"], 1.0),
        ([], None),
    ]
    assert rows[2].license == "LicenseRef-All-Rights-Reserved"


def test_detects_licenses_embedded_in_long_text(spark):
    cases = [(name, text, sep) for name, text in TEMPLATES for sep in ("\n\n", " ")]
    texts = [
        sep.join([random_text(1, 400), text.strip(), random_text(2, 400)])
        for _, text, sep in cases
    ]
    rows = sorted(scan_licenses(create_documents_df(spark, enumerate(texts))).collect())
    assert [(row.licenses, row.dice) for row in rows] == [
        ([name], 1.0) for name, _, _ in cases
    ]


def test_adjacent_licenses_and_copyright_notices_do_not_affect_detection(spark):
    license_texts = dict(reversed(TEMPLATES))
    names = ["BSD-3-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-3.0", "MIT"]
    # The copyright holder is fictional.
    texts = [
        "\n".join(license_texts[name] for name in names),
        "Copyright (c) 2020 Ann Example " + " ".join(license_texts["MIT"].split()),
    ]
    rows = sorted(scan_licenses(create_documents_df(spark, enumerate(texts))).collect())
    assert [row.licenses for row in rows] == [sorted(set(names)), ["MIT"]]


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_license_is_null_when_no_template_matches(spark, rows):
    actual = row_counts(
        scan_licenses(create_documents_df(spark, rows)), "doc_id", "license"
    )
    assert actual == Counter((doc_id, None) for doc_id, _ in rows)


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(create_documents_df(spark, []), [("short", "word")])
