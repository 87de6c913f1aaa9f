"""Tests for license scanning on synthetic texts containing real and modified notices."""

import textwrap

import pytest
from pyspark.sql.functions import lit

from marginloom.llm.license_templates import TEMPLATES, Template
from marginloom.llm.licenses import scan_licenses
from marginloom.llm.queries import license_notices, load_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

MIT = " ".join(TEMPLATES[0].text.split())
GPL_2_ONLY = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License version 2 as published by the Free Software Foundation."
)


def run_license_scan(spark, texts, **options):
    return (
        scan_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_distinguishes_similar_license_templates(spark):
    comments = [
        textwrap.indent(textwrap.fill(template.text.upper(), 50), " * ")
        for template in TEMPLATES
    ]
    texts = [
        f"{prose(seed, 80)}\n{comment}\n{prose(-seed, 80)}"
        for seed, comment in enumerate(comments)
    ]
    results = run_license_scan(spark, [*texts, *comments, "\n".join(comments)])
    assert [row.licenses for row in results[:-1]] == [
        [template.license] for template in TEMPLATES
    ] * 2
    assert [notice.license for notice in results[-1].notices] == [
        template.license for template in TEMPLATES
    ]
    assert all(
        notice.saved_bytes > 0 and not notice.differences
        for row in results
        for notice in row.notices
    )


def test_confirmation_depends_on_wording_differences(spark):
    texts = [
        MIT.replace("any person", "any individual"),
        MIT.replace("is hereby granted", "is not granted"),
        "Licensed under the Apache License, Version 1.1.",
        "This is not released under the MIT License.",
        "She renewed her driving license under the new rules. Seats are reserved.",
    ]
    actual = [
        [(n.license, n.confirmed, n.differences) for n in row.notices]
        for row in run_license_scan(spark, texts)
    ]
    assert actual == [
        [("MIT", True, [("person", "individual")])],
        [("MIT", False, [("hereby", "not")])],
        [("Apache-2.0", False, [("2.0", "1.1")])],
        [("MIT", False, [])],
        [],
    ]


def test_mismatched_templates_that_compress_well_do_not_mask_notices(spark):
    texts = [f"{template.text} {GPL_2_ONLY}" for template in TEMPLATES]
    texts += [f"{GPL_2_ONLY} {template.text}" for template in TEMPLATES]
    header_row, *template_rows = run_license_scan(
        spark, [f"All rights reserved. {GPL_2_ONLY}", *texts]
    )
    assert [(n.license, n.confirmed, n.differences) for n in header_row.notices] == [
        ("LicenseRef-All-Rights-Reserved", True, []),
        ("GPL-2.0", False, [("under", "of")]),
    ]
    assert [row.licenses for row in template_rows] == [
        [template.license] for template in TEMPLATES
    ] * 2


def test_locates_notices_anywhere_in_long_texts(spark):
    text = "🙂 " + prose(1, 50_000) + "Shared under CC BY-SA 4.0; all rights reserved"
    trailing, repeated = run_license_scan(
        spark, [text, "Released under the MIT licence.\n" * 300]
    )
    assert [text[n.start : n.end] for n in trailing.notices] == [
        "under CC BY-SA 4.0",
        "all rights reserved",
    ]
    assert repeated.licenses == ["MIT"] and len(repeated.notices) == 300


def test_handles_edge_case_rows_and_custom_templates(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "All rights reserved"),
        (None, "All rights reserved"),
    ]
    results = scan_licenses(
        documents(spark, rows).withColumn("notices", lit(0))
    ).collect()
    assert sorted(len(row.licenses) for row in results) == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 1]
    assert scan_licenses(documents(spark, [])).collect() == []
    custom_templates = [Template("House", "For members of the guild alone")]
    assert run_license_scan(
        spark,
        ["for MEMBERS of the guild alone!"],
        templates=custom_templates,
        cues=["guild"],
    )[0].licenses == ["House"]
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(documents(spark, []), custom_templates)


def test_license_query_matches_literal_search(spark, sample_data):
    literals = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    rows = (
        license_notices(spark, sample_data)
        .join(load_table(spark, sample_data, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.licenses
        == [name for name, phrase in literals.items() if phrase in row.text]
        for row in rows
    )
    assert {name for row in rows for name in row.licenses} == set(literals)
