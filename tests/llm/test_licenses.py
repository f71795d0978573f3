"""Tests for license templates and their automata. Copyright holder names are fictitious."""

from __future__ import annotations

import re
from itertools import product

import pytest

from lintel.errors import ParameterError
from lintel.llm.jobs import license_scan
from lintel.llm.licenses import find_licenses, summarize_licenses
from lintel.llm.templates import Template
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import documents, generate_fuzz_texts

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
ISC_LICENSE_TEXT = """Copyright (c) 2020 Ada Example

 * Permission to use, copy, modify, and/or distribute this software for any purpose with or without
 * fee is hereby granted, provided that the above copyright notice and this permission notice
 * appear in all copies.
 *
 * THE SOFTWARE IS PROVIDED "AS IS" AND ADA EXAMPLE & FRIENDS DISCLAIM ALL WARRANTIES WITH REGARD TO
 * THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
 * THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
 * WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
 * NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
 * OF THIS SOFTWARE."""


def reference_baseline_matches(text: str) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    ngrams = (
        (i, " ".join(words[i : i + n])) for i in range(len(words)) for n in (2, 3)
    )
    matches = {
        start: LICENSE_PHRASES[ngram]
        for start, ngram in ngrams
        if ngram in LICENSE_PHRASES
    }
    position_range = min(matches, default=None), max(matches, default=None)
    return (
        len(words),
        len(matches),
        *position_range,
        ",".join(sorted(set(matches.values()))),
    )


def test_baseline_phrases_match_reference(spark, corpus_dir, corpus_rows):
    rows = to_tuples(license_scan(spark, corpus_dir))
    expected = [
        (row[0], *reference_baseline_matches(row[1] or "")) for row in corpus_rows
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score < 1 and bool(labels) == bool(score)


def test_baseline_phrases_match_reference_on_fuzzed_texts(spark):
    fragments = ["MIT", "Apache ", "general public", "license", "LICENSE ", *"  _\né2"]
    texts = generate_fuzz_texts(fragments, 500, 30)
    rows = to_tuples(summarize_licenses(find_licenses(documents(spark, texts))))
    expected = [
        (doc_id, *reference_baseline_matches(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows([row[:6] for row in rows], expected)


def test_required_text_must_match_exactly(spark):
    expected = {
        ISC_LICENSE_TEXT: "isc",
        ISC_LICENSE_TEXT.replace("and/or", "and"): "isc",
        ISC_LICENSE_TEXT.replace("any purpose", "any noncommercial purpose"): "",
        ISC_LICENSE_TEXT.replace("ADA EXAMPLE", "many " * 20): "",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        ISC_LICENSE_TEXT.replace("IN NO EVENT", "IN ANY EVENT"): "",
        re.sub(r"(?s), provided that.*all copies", "", ISC_LICENSE_TEXT): "0bsd",
        "published under the MIT Press imprint": "",
        "Licensed under MIT.": "mit",
        "Apache License\n Version 2.0, January 2004\n\nTERMS": "apache,apache-2.0",
        "// SPDX-License-Identifier: LGPL-3.0-or-later": "lgpl-3",
        "# SPDX-License-Identifier: CC-BY-NC-SA-4.0": "cc-by-nc-sa",
        "released under the GPLv2, or available under GNU AGPL v3": "agpl-3,gpl-2",
        "licensed under the GNU General Public License, version 3": "gpl,gpl-3",
        "distributed under the GNU Lesser General Public License version 3": "gpl,lgpl-3",
        "Licensed under CC BY-NC 4.0. All rights reserved.": "all-rights-reserved,cc-by-nc",
        "available under a Creative Commons Attribution-ShareAlike licence": "cc-by-sa",
        "We talked about the MIT License.": "mit",
    }
    rows = (
        summarize_licenses(find_licenses(documents(spark, expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in rows] == list(expected.values())
    assert rows[0].score > rows[4].score > 0.5 > rows[-1].score > rows[2].score == 0


def test_automaton_matches_equivalent_regex():
    markup = """a <<beginOptional>> b <<beginOptional>> c <<endOptional>><<endOptional>>
        <<var;name="x";words="2">> c <<var;match="a b|b">>"""
    template = Template("test", markup)
    pattern = re.compile("a(bc?)?.{0,2}c(ab|b)$")
    for letters in product("abc", repeat=8):
        end_offsets = [
            match.end
            for match in template.matches([letter.encode() for letter in letters])
        ]
        assert end_offsets == [
            end for end in range(9) if pattern.search("".join(letters[:end]))
        ]


def test_template_variable_accepts_original_text():
    template = Template(
        "test", 'a <<var;original="b b b";words="1">> c <<var;match="(d|e)">> f'
    )
    expected = {
        "a b b b c d f": True,
        "a x c e f": True,
        "a b b c d f": False,
        "a c x f": False,
    }
    assert {
        text: any(template.matches(text.encode().split())) for text in expected
    } == expected


@pytest.mark.parametrize(
    "markup",
    ["a <<beginOptional>> b", "a <<endOptional>>", "a <<what>>", '<<var;name="x">>'],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ParameterError):
        Template("test", markup)


def test_empty_input(spark, empty_corpus_dir):
    assert license_scan(spark, empty_corpus_dir).collect() == []
