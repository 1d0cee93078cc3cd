"""Tests for license scanning. All notices and SPDX tags are synthetic test data and do not apply to this file."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    ASCII_LOWERCASE_MAP,
    collect_by_id,
    create_documents_df,
    read_sample_texts,
    write_corpus,
)
from tillhouse.llm.licenses import (
    COMMON_NOTICES,
    evaluate_restriction,
    scan_licenses,
    to_postfix,
)
from tillhouse.llm.queries import license_scan

SPDX_TAG = "SPDX-License-Identifier:"


def expected_common_notices(text):
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    matches = [
        (start, label)
        for start in range(len(tokens))
        for phrase, label in COMMON_NOTICES.items()
        if tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_common_notice_occurrences(spark, tmp_path, sample_dir):
    rng = random.Random(5)
    fragments = [
        *COMMON_NOTICES,
        "CC",
        "By",
        "MIT",
        "licenses",
        "nc",
        "é",
        "K",
        "2",
        "or",
        "(",
        ")",
        "with",
        SPDX_TAG,
    ]
    separators = [" ", " ", " ", "-", "_", "\n", ". ", "", " ", "\x00"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randrange(12))
        )
        for _ in range(1500)
    ]
    texts += [None, "cc by " * 3000, *read_sample_texts(sample_dir).values()]
    rows_by_id = collect_by_id(
        license_scan(spark, write_corpus(tmp_path, enumerate(texts)))
    )
    assert [rows_by_id[doc_id][1:6] for doc_id in range(len(texts))] == [
        expected_common_notices(text) for text in texts
    ]
    for row in rows_by_id.values():
        labels = row.labels.split(",")
        assert labels == sorted(set(labels)) and set(row.base_labels.split(",")) <= {
            *labels,
            "",
        }
        assert 0 <= row.score <= 1


def test_parses_spdx_tags_and_notices_into_expressions(spark):
    cases = {
        f"// {SPDX_TAG} GPL-3.0-or-later OR MIT\ncode": (
            "GPL-3.0-or-later OR MIT",
            0.2,
        ),
        f"/* {SPDX_TAG} (mit or GPL-2.0+) and MPL-2.0 */": (
            "(mit OR GPL-2.0+) AND MPL-2.0",
            0.4,
        ),
        f"é {SPDX_TAG} GPL-2.0 WITH Classpath-exception-2.0": (
            "GPL-2.0 WITH Classpath-exception-2.0",
            0.54,
        ),
        f"{SPDX_TAG} CC-BY-NC-4.0 OR CC0-1.0. Read on.": ("CC-BY-NC-4.0 OR CC0-1.0", 0),
        f"{SPDX_TAG} MIT OR (GPL-2.0": ("MIT AND GPL-2.0", 0.6),
        f"{SPDX_TAG} LicenseRef-Own": ("LicenseRef-Own", 0.8),
        f"{SPDX_TAG}\nMIT": ("unknown", 0.8),
        "Under CC BY-NC 4.0, yes, CC BY-NC.": ("cc-by-nc", 0.8),
        "Under the GNU General Public License or the MIT License.": ("gpl OR mit", 0.2),
        "GNU General Public License 2 or later; MIT License.": ("gpl AND mit", 0.6),
        f"All rights reserved.\n{SPDX_TAG} MIT OR ISC": (
            "proprietary AND (MIT OR ISC)",
            1,
        ),
    }
    rows_by_text = {
        row.text: row
        for row in scan_licenses(create_documents_df(spark, enumerate(cases))).collect()
    }
    assert {
        text: (row.expression, round(row.restriction, 6))
        for text, row in rows_by_text.items()
    } == cases
    assert [notice.label for notice in rows_by_text[next(iter(cases))].notices] == [
        "gpl",
        "mit",
    ]


def test_to_postfix_respects_operator_precedence():
    postfix = to_postfix("a OR b AND c WITH d OR ( e OR f ) AND g".split())
    assert " ".join(postfix) == "a b c d WITH AND OR e f OR g AND OR"


@pytest.mark.parametrize(
    "text", ["", "a b", "a OR", "OR a", "( a", "a )", "( )", "a ) OR ( b", "a ( b )"]
)
def test_to_postfix_rejects_malformed_expression(text):
    with pytest.raises(ValueError):
        to_postfix(text.split())


def combined(parts):
    return st.tuples(parts, st.sampled_from([("OR", min), ("AND", max)]), parts).map(
        lambda node: (
            f"( {node[0][0]} {node[1][0]} {node[2][0]} )",
            node[1][1](node[0][1], node[2][1]),
        )
    )


@given(
    st.recursive(
        st.sampled_from(
            [("CC0-1.0", 0), ("MIT", 0.2), ("LGPL-2.1+", 0.4), ("Own", 0.8)]
        ),
        combined,
    )
)
def test_evaluate_restriction_handles_nested_expressions(expression):
    assert evaluate_restriction(expression[0].split()) == expression[1]
