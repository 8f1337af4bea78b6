"""Test template matching against equivalent regular expressions, and license scanning on real license text."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.licenses import scan_licenses, standard_templates
from quotelake.llm.token_automaton import TokenAutomaton
from tests.llm.corpus import make_documents_df, make_edge_case_rows

ISC = """
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 *
 * The software is provided 'as is' and the Invented Widget Society disclaims all warranties with regard to this
 * software including all implied warranties of merchantability and fitness.
"""

# Generates (template markup, regex) pairs that are equivalent when every token is a single letter.
REGIONS = st.recursive(
    st.sampled_from(
        [
            ("a ", "a"),
            ("B, ", "b"),
            ("<<var;name=x;words=0-2>>", ".{0,2}"),
            ("<<var;name=x;words=2-3>>", ".{2,3}"),
            ("<<var;name=x;match=a|b c>>", "(?:a|bc)"),
        ]
    ),
    lambda children: st.one_of(
        st.tuples(children, children).map(lambda pair: tuple(map("".join, zip(*pair)))),
        children.map(
            lambda region: (
                f"<<beginOptional>>{region[0]}<<endOptional>>",
                f"(?:{region[1]})?",
            )
        ),
    ),
    max_leaves=8,
)


@settings(deadline=None, database=None, max_examples=300)
@given(REGIONS, st.text("abc", max_size=9))
def test_automaton_matches_equivalent_regex(region, letters):
    markup, pattern = region
    longest = max(
        (
            length
            for length in range(len(letters) + 1)
            if re.fullmatch(pattern, letters[:length])
        ),
        default=0,
    )
    assert (
        TokenAutomaton(markup).longest_match(letter.encode() for letter in letters)
        == longest
    )


@pytest.mark.parametrize(
    "markup",
    [
        "a b <<beginOptional>>",
        "a b <<endOptional>>",
        "a b <<var;name=x>>",
        "<<var;words=1-2>> a b",
        "a",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup).openings()


def test_scan_requires_mandatory_text_and_allows_variable_text(spark):
    expected = {
        ISC: ["isc"],
        ISC.replace("with or without fee", "without fee"): [],
        "See: licensed under CC BY-NC 4.0. ALL RIGHTS\nRESERVED!": [
            "all-rights-reserved",
            "cc-by-nc",
        ],
        "Released under the GNU Lesser General Public License v3": ["gpl", "lgpl"],
        "They submit licenses. A text may end with MIT": [],
        "License to kill, and mit licenseé": [],
    }
    result = (
        scan_licenses(make_documents_df(spark, list(enumerate(expected)), partitions=1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in result] == list(expected.values())
    assert 1 > result[0].score > result[2].score > result[1].score == 0
    assert [(match.label, match.start, match.end) for match in result[2].matches] == [
        ("cc-by-nc", 1, 8),
        ("all-rights-reserved", 8, 11),
    ]


def test_each_standard_template_matches_its_own_text(spark):
    templates = standard_templates()
    first_variants = (
        re.sub(r"<<var;[^>]*?match=([^|>]*)[^>]*>>", r" \1 ", template.markup)
        for template in templates
    )
    texts = [
        re.sub(r"<<\w+>>", " ", re.sub(r"<<var.*?>>", " someone ", text))
        for text in first_variants
    ]
    for row in scan_licenses(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect():
        assert (*templates[row.doc_id][:2], 0, row.n_words) in [
            match[:4] for match in row.matches
        ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (doc_id, text and f"{text} MIT license")
        for doc_id, text in make_edge_case_rows()
    ]
    result = scan_licenses(make_documents_df(spark, rows)).collect()
    assert [(row.doc_id, row.labels) for row in result] == [
        (doc_id, ["mit"] if text else []) for doc_id, text in rows
    ]
    assert [row.n_words for row in result[:5]] == [0, 0, 2, 6, 60_002]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
