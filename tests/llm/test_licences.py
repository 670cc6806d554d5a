"""Tests that the licence scanner classifies unseen notices without flagging unrelated text."""

import re
import textwrap
from random import Random

import pyarrow as pa
import pytest

from carbon_ledger.llm import queries
from carbon_ledger.llm.licences import scan_licences, train_licence_model
from tests.llm.support import (
    documents,
    capture_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

# Synthetic notices written for these tests.
LICENCE_NOTICES = {
    "Our toolkit ships under the MIT license, enjoy!": "mit",
    "// spdx-license-identifier: Apache-2.0": "apache",
    "Use of this source code is governed by a BSD-style license that can be found in COPYING": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "you can redistribute it under the terms of the GNU General Public License as published": "gpl",
    "you can redistribute it under the terms of the GNU Lesser General Public License as published": "lgpl",
    "The server comes under the GNU Affero General Public License v3.": "agpl",
    "Photo by A. Person, shared under CC BY 4.0.": "cc-by",
    "Photo by A. Person, shared under CC BY-SA 3.0.": "cc-by-sa",
    "Photo by A. Person, shared under CC BY-NC-ND 2.5.": "cc-by-nc",
    "© 2031 Example GmbH. ALLE RECHTE VORBEHALTEN.": "proprietary",
}
NON_LICENCE_TEXTS = [
    "The general public needs a fishing license.",
    "MIT is under new management.",
    "All tables are reserved.",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    corpus = [
        (
            doc_id,
            f"{generate_text(rng, 30)}\n{generate_text(rng, 5)}\nAll rights reserved. {doc_id}",
        )
        for doc_id in range(200)
    ]
    return train_licence_model(
        with_conflicting_columns(documents(spark, [*corpus, (None, None)]))
    )


def test_classifies_unseen_notices_and_edge_cases(spark, model, capsys):
    filler = generate_text(Random(2), 40)
    cases = [
        (f"{filler}\n{filler} {notice}", family)
        for notice, family in LICENCE_NOTICES.items()
    ]
    cases += [
        (text, "unknown")
        for text in [None, "", "\n\n", filler, filler, *NON_LICENCE_TEXTS]
    ]
    scanned_df = scan_licences(
        with_conflicting_columns(documents(spark, [(None, text) for text, _ in cases])),
        model,
    )
    assert_rows(scanned_df.select("text", "licence"), cases)
    assert "Exchange" not in capture_plan(scanned_df, capsys)


def test_scans_every_paragraph_of_long_text(spark, model):
    lines = [generate_text(Random(seed), 20) for seed in range(10_000)]
    lines += [
        "Released under the MIT License.",
        "Released under the MIT License.",
        "License: CC0",
    ]
    row = scan_licences(documents(spark, [(1, "\n".join(lines))]), model).first()
    assert [finding.paragraph for finding in row.findings] == [10_000, 10_001, 10_002]
    assert (row.licence, row.licences) == ("mit", ["mit", "public-domain"])


def test_line_wrapped_notices_are_detected_once(spark, tmp_path):
    # Synthetic documents built around the standard licence wording.
    header = (
        "This Source Code Form is subject to the terms of the Mozilla Public",
        "License, v. 2.0.",
    )
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    filler = generate_text(Random(3), 12)
    cases = [
        (f"{filler}\n{separator.join(header)}\n{filler}", "mpl")
        for separator in ("\n", "\r\n * ")
    ]
    cases += [(textwrap.fill(grant, width), "mit") for width in (10, 25, 50)]
    cases += [(text, "") for text in ("\n\n".join(header), *header)]
    rows = [
        *enumerate(text for text, _ in cases),
        *((None, generate_text(Random(seed), 30)) for seed in range(200)),
    ]
    docs = documents(spark, rows).coalesce(1)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_rows = (
        queries.document_licences(spark, str(tmp_path))
        .filter("doc_id IS NOT NULL")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licences for row in result_rows] == [family for _, family in cases]
    findings = (
        scan_licences(docs.filter("doc_id = 0"), train_licence_model(docs))
        .first()
        .findings
    )
    assert [
        (finding.paragraph, finding.family, finding.confirmed) for finding in findings
    ] == [(1, "mpl", True)]


def test_detects_multiple_licences_in_one_paragraph(spark, model):
    text = "All rights reserved. Use it under the MIT License or, if you prefer, under the Apache License 2.0."
    assert scan_licences(documents(spark, [(1, text)]), model).first().licences == [
        "apache",
        "mit",
        "proprietary",
    ]


def test_partial_template_match_is_not_confirmed(spark, model):
    row = scan_licences(
        documents(spark, [(1, "Redistribution and use in source and binary form")]),
        model,
    ).first()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("bsd", False)
    ]
    assert row.licence == "unknown"


def test_non_licence_paragraphs_are_unknown_with_high_confidence(model):
    assert (
        model.probabilities(
            pa.array([generate_text(Random(seed), seed) for seed in range(100)])
        )[:, 0].min()
        > 0.95
    )


def test_matches_regex_search_on_generated_corpus(spark, generated_tables):
    patterns = {
        "apache": "Apache",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU",
        "mit": "MIT L",
        "proprietary": "All rights",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(
                family
                for family, pattern in patterns.items()
                if re.search(pattern, doc["text"])
            ),
        )
        for doc in read_table_rows(generated_tables, "documents")
    ]
    assert len({families for _, families in expected}) > 5
    assert_rows(
        queries.document_licences(spark, generated_tables).select("doc_id", "licences"),
        expected,
    )
