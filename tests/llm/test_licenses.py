import pytest

from tallyworks.llm.license_rules import LICENSE_RULES, SENTENCE_PATTERNS
from tallyworks.llm.licenses import scan_licenses
from tests.llm.corpora import make_edge_case_documents, generate_text
from tests.support import to_multiset

# Synthetic notices built from abridged sentences of the public licenses.
BSD = """ * Copyright (c) 2001 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = " * 3. No name may be used to endorse or promote products derived from this software."
MIT_PERMISSION_CLAUSE = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies. "
CASES = {
    "Released under the MIT License.": ["MIT"],
    "LICENCED UNDER THE APACHE LICENCE, V. 2.0": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "# You can modify it under the terms of the GNU Lesser General\n# Public License as published"
    " by the Free Software Foundation; either version 2.1 of the License, or (at your option) any"
    " later version.": ["LGPL-2.1-or-later"],
    "Distributed under GPLv2+.": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "Published under CC0.": ["CC0-1.0"],
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": ["MIT", "GPL-3.0"],
    "SPDX-License-Identifier: (GPL-2.0-or-later OR MIT-0)": [
        "GPL-2.0-or-later",
        "MIT-0",
    ],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception OR BSL-1.0": [
        "Apache-2.0",
        "BSL-1.0",
    ],
    "Licensed under either of CC0-1.0, ISC or the EUPL 1.2.": [
        "CC0-1.0",
        "ISC",
        "EUPL-1.2",
    ],
    "Licensed under the GNU General Public License (GPL), version 2.": ["GPL-2.0"],
    "Released under the MIT License and tested with zlib.": ["MIT"],
    "This is not licensed under the MIT License or the GPL.": [],
    "You may copy and/or modify this document under the terms of the GNU Free Documentation"
    " License, Version 1.3 or any later version.": ["GFDL-1.3-or-later"],
    "Use is governed by the Business Source License 1.1.": ["BUSL-1.1"],
    "Permission is granted to anyone to use this software for any purpose: 1. The origin of this"
    " software must not be misrepresented.": ["Zlib"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    BSD: ["BSD-2-Clause"],
    BSD + ENDORSEMENT: ["BSD-3-Clause"],
    BSD + "Filler. " * 9 + ENDORSEMENT: ["BSD-2-Clause"],
    MIT_PERMISSION_CLAUSE + MIT_NOTICE_CLAUSE: ["MIT"],
    MIT_NOTICE_CLAUSE + MIT_PERMISSION_CLAUSE: ["Unknown"],
    "Licensed under the Example Company Terms.": ["Unknown"],
    "This file is not licensed under the MIT License.": [],
    "Er kam mit dem Zug. She studied at MIT and has a driving license.": [],
    f"{generate_text(0, 50_000)}\nAll rights reserved.": ["All-Rights-Reserved"],
}


def test_detects_license_notices(corpus):
    rows = scan_licenses(corpus(CASES)).orderBy("doc_id").collect()
    assert [row.licenses for row in rows] == list(CASES.values())


def test_most_restrictive_license_determines_category(corpus):
    text = "Released under the MIT License. Licensed under CC BY-NC 4.0. Released under MIT."
    assert tuple(scan_licenses(corpus([text])).first()) == (
        0,
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
        ["mit_grant", "cc_by_nc_grant", "mit_grant"],
    )


def test_last_license_in_long_spdx_expression_affects_category(corpus):
    text = "SPDX-License-Identifier: " + "MIT AND " * 5000 + "AGPL-3.0-only"
    row = scan_licenses(corpus([text])).first()
    assert (row.licenses, row.category) == (["MIT", "AGPL-3.0"], "copyleft")


@pytest.mark.parametrize("rule", LICENSE_RULES, ids=lambda rule: rule.name)
def test_rules_reference_defined_sentence_patterns(rule):
    assert {
        name.rstrip("?") for name in rule.sentences.split()
    } <= SENTENCE_PATTERNS.keys()


def test_handles_edge_case_documents_and_empty_table(odd_docs, no_docs):
    assert to_multiset(scan_licenses(odd_docs)) == to_multiset(
        (row[0], [], "none", []) for row in make_edge_case_documents()
    )
    assert scan_licenses(no_docs).isEmpty()
