"""Test license detection against a brute-force comparison of templates and passages."""

import math
import random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    BLANK_TEXTS,
    documents,
    collect_sorted,
    random_text,
    random_words,
)
from tidecast.llm import queries
from tidecast.llm.license_templates import LICENSE_TEMPLATES
from tidecast.llm.licenses import min_lsh_bands, scan_licenses


def shingles(words):
    return set(zip(words, words[1:], words[2:], strict=False))


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.9])
def test_lsh_band_count_is_minimal_for_false_negative_bound(similarity):
    bands = min_lsh_bands(similarity, 2, 1e-4)
    assert (1 - similarity**2) ** bands <= 1e-4 < (1 - similarity**2) ** (bands - 1)


def test_detects_each_notice_at_every_offset_without_matching_similar_licenses(spark):
    cases = [
        (name, template, offset)
        for name, template in LICENSE_TEMPLATES
        for offset in range(17)
    ]
    suffix = random_text(1, 60)
    texts = [
        f"{random_text(offset, offset)} {template.upper()} {suffix}"
        for _, template, offset in cases
    ]
    actual = [
        row.licenses for row in collect_sorted(scan_licenses(documents(spark, texts)))
    ]
    assert [
        [(match.license, match.containment) for match in matches] for matches in actual
    ] == [[(name, 1.0)] for name, _, _ in cases]


def test_edited_templates_match_iff_containment_meets_threshold(spark):
    rng = random.Random(2)
    templates = {
        str(size): [f"t{size}w{n}" for n in range(size)] for size in (12, 30, 55, 200)
    }
    texts, expected = [], []
    for seed in range(300):
        name, words = rng.choice(list(templates.items()))
        edited = [word if rng.random() > 0.07 else "edit" for word in words]
        texts.append(
            " ".join(random_words(seed, seed) + edited + random_words(-seed, 300))
        )
        meets_threshold = len(shingles(edited) & shingles(words)) >= math.ceil(
            4 * len(shingles(words)) / 5
        )
        expected.append([name] * meets_threshold)
    template_pairs = [(name, " ".join(words)) for name, words in templates.items()]
    result_rows = collect_sorted(scan_licenses(documents(spark, texts), template_pairs))
    assert [
        [match.license for match in row.licenses] for row in result_rows
    ] == expected
    assert 50 < sum(map(len, expected)) < 250


def test_identifies_full_license_texts_and_spdx_identifiers(spark):
    # Acme is a fictional copyright holder.
    terms = """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution."""
    third_clause = """3. Neither the name of Acme nor the names of any of its staff may be used to endorse
        or promote products derived from this software without specific prior written permission."""
    disclaimer = """This software is provided by Acme "as is" and any express or implied warranties,
        including, but not limited to, the implied warranties of merchantability and fitness for a
        particular purpose are disclaimed. In no event shall Acme be liable for any direct,
        indirect, incidental, special, exemplary, or consequential damages (including, but not
        limited to, procurement of substitute goods or services; loss of use, data, or profits; or
        business interruption) however caused and on any theory of liability, whether in contract,
        strict liability, or tort (including negligence or otherwise) arising in any way out of the
        use of this software, even if advised of the possibility of such damage."""
    mit_text = max(
        (template for name, template in LICENSE_TEMPLATES if name == "MIT"), key=len
    )
    cases = {
        f"{terms} {disclaimer}": ["BSD-2-Clause"],
        f"{terms} {third_clause} {disclaimer}": ["BSD-3-Clause"],
        f"{mit_text} {terms} {disclaimer} {mit_text}": ["MIT", "BSD-2-Clause", "MIT"],
        f"{terms} {disclaimer} {terms} {third_clause} {disclaimer}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: LGPL-3.0-or-later": ["LGPL-3.0-or-later"],
        "Every file needs an SPDX-License-Identifier line.": [],
    }
    result_rows = collect_sorted(scan_licenses(documents(spark, cases)))
    assert [[match.license for match in row.licenses] for row in result_rows] == list(
        cases.values()
    )


def test_handles_edge_case_rows(spark):
    long_text = "é word " * 150_000 + "Released under the MIT License."
    rows = [*enumerate(BLANK_TEXTS), (3, long_text), *[(None, "CC BY 4.0")] * 2]
    docs = spark.createDataFrame(
        [(*row, 1) for row in rows], f"{DOCS_SCHEMA}, licenses int"
    )
    mit = [("MIT", len(long_text) - 22, len(long_text) - 1, 1.0)]
    cc = [("CC-BY-4.0", 0, 9, 1.0)]
    assert [row.licenses for row in collect_sorted(scan_licenses(docs))] == [
        [],
        [],
        [],
        mit,
        cc,
        cc,
    ]
    assert scan_licenses(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="shorter than a shingle"):
        scan_licenses(docs, [("MIT", "MIT")])


def test_query_detects_license_notices_in_corpus(spark, medium_data):
    keywords = {
        "Apache": "Apache-2.0",
        "BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU": "GPL-3.0-only",
    }
    keywords |= {
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    texts = (
        pq.read_table(f"{medium_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        ",".join(name for keyword, name in keywords.items() if keyword in text)
        for text in texts
    ]
    result_rows = collect_sorted(queries.license_notices(spark, medium_data))
    assert [row.licenses for row in result_rows] == expected
    assert any(expected)
