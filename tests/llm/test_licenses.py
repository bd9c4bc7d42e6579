"""Test licence detection. Copyright holders and years in the sample notices are fictional."""

from tallyhouse.llm import queries
from tallyhouse.llm.license_rules import (
    PERMISSIVE,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    generate_text,
    uses_python_udf,
    create_documents_with_ids,
)
from tests.support import collect_sorted_rows, run_sql

MIT = """# Copyright (c) 2020 Nobody
#
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
BSD_GRANT = """/* Copyright 2001 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Nobody nor the names of its contributors may be used to
 *    endorse or promote products derived from this software.
"""
BSD_DISCLAIMER = (
    ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS". */'
)
NON_COMMERCIAL_CLAUSE = " * Redistribution for profit is forbidden.\n"
GPL = """This program is free software: you can redistribute it and/or modify it under
the terms of the GNU General Public License as published by the Free Software
Foundation, either version 2 of the License, or any later version."""

CASES = {
    MIT: (["MIT"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE
    + BSD_DISCLAIMER: (["All-Rights-Reserved"], "restricted"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + NON_COMMERCIAL_CLAUSE
    + BSD_DISCLAIMER: (["All-Rights-Reserved"], "restricted"),
    GPL: (["GPL-2.0"], "copyleft"),
    GPL.replace("GNU", "GNU Lesser").replace("2", "2.1"): (["LGPL-2.1"], "copyleft"),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: Apache-2.0\nint x;": (["Apache-2.0"], "permissive"),
    "no full stop\nRELEASED  UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "Licensed under CC BY-NC-SA 4.0.": (["CC-BY-NC-SA"], "restricted"),
    "Licensed under CC BY 4.0\nLicense: GPLv3\nLicense: CC-BY": (
        ["CC-BY", "GPL-3.0"],
        "copyleft",
    ),
    "This is not released under the MIT License.": ([], None),
    "The MIT License is popular.": ([], None),
    "A licence was granted under mitigating circumstances.": ([], None),
    "They studied under the MIT professor.": ([], None),
}


def test_rules_require_sentences_in_order(spark):
    scanned_df = scan_licenses(documents(spark, CASES))
    actual = [
        row[1:]
        for row in collect_sorted_rows(scanned_df, "doc_id", "licenses", "terms")
    ]
    assert dict(zip(CASES, actual)) == CASES


def test_reports_known_and_unknown_sentences(spark):
    scanned_df = scan_licenses(
        documents(spark, [f"{MIT}\nPlain prose. Our own licence applies too."])
    )
    sentence_ids = ["copyright", "mit_grant", "mit_notice", "as_is", "unknown"]
    assert collect_sorted_rows(scanned_df, "sentences", "n_unknown") == [
        (sentence_ids, 1)
    ]


def test_rules_reference_known_patterns_and_can_be_overridden(spark):
    referenced_patterns = {
        step.rstrip("?") for rule in RULES for step in rule.sentences.split()
    }
    assert referenced_patterns <= set(SENTENCE_PATTERNS)
    custom_rules = [LicenseRule("House", PERMISSIVE, "use|copy thanks")]
    custom_patterns = {
        "use": "license to use",
        "copy": "license to copy",
        "thanks": "thank the licensor",
    }
    texts = ["A licence to copy. Prose. Thank the licensor!", "Thank the licensor."]
    scanned_df = scan_licenses(documents(spark, texts), custom_rules, custom_patterns)
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses") == [
        (0, ["House"]),
        (1, []),
    ]


def test_handles_edge_case_inputs(spark, capsys):
    long_text = f"{generate_text(200_000, 1)}\nReleased under the MIT License."
    rows = [(1, None), (2, ""), (3, long_text), (None, MIT), (None, MIT)]
    scanned_df = scan_licenses(
        with_conflicting_columns(create_documents_with_ids(spark, rows))
    )
    actual = [
        licenses
        for _, licenses in collect_sorted_rows(scanned_df, "doc_id", "licenses")
    ]
    assert actual == [[], [], ["MIT"], ["MIT"], ["MIT"]]
    assert scan_licenses(documents(spark, [])).collect() == []
    assert not uses_python_udf(scanned_df, capsys)


def test_detects_all_licenses_in_supplied_documents(spark, supplied):
    license_by_phrase = {
        "Licensed under CC BY-NC": "CC-BY-NC",
        "All rights reserved": "All-Rights-Reserved",
        "under the GNU General Public License, version 3": "GPL-3.0",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "under the MIT License": "MIT",
    }
    texts = dict(run_sql(supplied, "SELECT doc_id, text FROM documents").fetchall())
    actual = collect_sorted_rows(
        queries.license_scan(spark, supplied), "doc_id", "licenses"
    )
    assert {doc_id: set(licenses) for doc_id, licenses in actual} == {
        doc_id: {
            name
            for phrase, name in license_by_phrase.items()
            if phrase.lower() in text.lower()
        }
        for doc_id, text in texts.items()
    }
