"""Tests for license detection, using notices with fictional copyright holders."""

import re

from heatfeat.llm import queries
from heatfeat.llm.license_rules import PREAMBLE, RULES, SENTENCE_PATTERNS
from heatfeat.llm.licenses import with_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    prose,
    sample_folder,
    read_sample_rows,
    with_colliding_columns,
)

COPYRIGHT_HEADER = "/* Copyright (c) 2001 Made Up Works.\n * All rights reserved.\n *\n"
BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n * notice.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Made Up Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
MIT = """# Permission is hereby granted, free of charge, to any person\r
# obtaining a copy of this software, subject to the following conditions:\r
#\r
# The above copyright notice and this permission notice shall be included in all copies.\r
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
GPL = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or (at your option) any later one."""

NOTICES = {
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC"], "restricted"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "Released under the MIT License.": (["MIT"], "permissive"),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
}
CASES = NOTICES | {
    COPYRIGHT_HEADER
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    COPYRIGHT_HEADER
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: (["Unknown"], "unknown"),
    MIT: (["MIT"], "permissive"),
    MIT + GPL: (["MIT", "GPL-2.0"], "copyleft"),
    "// SPDX-License-Identifier: MIT\nint main() {}": (["MIT"], "permissive"),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Available under a Creative Commons Attribution-ShareAlike licence": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Licensed under the Made Up Community Licence.": (["Unknown"], "unknown"),
    "This is not licensed under the MIT License.": ([], "none"),
    "She studied at MIT and lost her license under the bridge.": ([], "none"),
    prose(1, 80_000) + "\nReleased under the MIT License.": (["MIT"], "permissive"),
    "All rights reserved. " * 3000: (["All-Rights-Reserved"], "proprietary"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}


def test_detects_licenses_by_sentence_content_and_order(spark):
    docs = with_colliding_columns(make_documents(spark, [*CASES, *CASES]))
    rows = with_licenses(docs).orderBy("doc_id").collect()
    assert [(row.licenses, row.license_family) for row in rows] == [*CASES.values()] * 2
    assert rows[6].license_sentences == [
        *PREAMBLE,
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]
    assert {row["row"] for row in rows} == {"extra"}


def test_report_matches_notices_in_sample_corpus(spark):
    report_df = queries.license_report(spark, sample_folder())
    actual = {
        row.doc_id: set(row.licenses.split(",")) - {""} for row in report_df.collect()
    }
    assert any(actual.values()) and actual == {
        row["doc_id"]: {
            names[0] for notice, (names, _) in NOTICES.items() if notice in row["text"]
        }
        for row in read_sample_rows("documents")
    }
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(report_df))


def test_rules_reference_only_known_sentence_patterns():
    assert {
        step.rstrip("?") for rule in RULES for step in rule.sequence.split()
    } <= set(SENTENCE_PATTERNS)


def test_empty_input_returns_no_rows(spark):
    assert with_licenses(make_documents(spark, [])).collect() == []
