"""Tests for license detection. The notices are abridged or synthetic."""

from __future__ import annotations

import re

from cityflow.llm import queries
from cityflow.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    collect_sorted_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

BSD_CLAUSES = [
    " * Copyright (c) 2020 Ashby Works. All rights reserved.\n"
    " * Redistribution and use in source and binary\n * forms are permitted if:\n",
    " * 1. Redistributions of source code must retain the above notice.\n",
    " * 2. Redistributions in binary form must reproduce the above notice.\n",
    " * 3. All advertising materials mentioning features or use of this software must say so.\n",
    " * 4. No name may be used to endorse or promote products derived\n * from this software.\n",
]
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in copies."
)
GPL_NOTICE = """# You can redistribute it and/or modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

LICENSE_CASES = {
    "Released under the MIT License.": ["MIT"],
    "no full stop\nLICENCED UNDER THE APACHE LICENCE, VERSION 2.0\nmore words": [
        "Apache-2.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
    "License: GPLv3+": ["GPL-3.0-or-later"],
    "Available under the GPL.": ["GPL"],
    "Licensed under MIT or Apache-2.0.": ["MIT", "Apache-2.0"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0. If not, ask.": [
        "MPL-2.0"
    ],
    "All rights reserved.": ["LicenseRef-AllRightsReserved"],
    GPL_NOTICE: ["GPL-2.0-or-later"],
    "".join(BSD_CLAUSES): ["BSD-4-Clause"],
    "".join(BSD_CLAUSES[:3] + BSD_CLAUSES[4:]): ["BSD-3-Clause"],
    "".join(BSD_CLAUSES[:3]): ["BSD-2-Clause"],
    "".join(BSD_CLAUSES[:0:-1]): [],
    MIT + MIT_NOTICE: ["MIT"],
    MIT + "Enjoy. " * 2 + MIT_NOTICE: ["MIT"],
    MIT + "Enjoy. " * 3 + MIT_NOTICE: [],
    MIT_NOTICE + " " + MIT: [],
    "This is not licensed under the MIT License.": [],
    "She studied under MIT professors, and has a license. Mit Freude.": [],
    "Released under the Apache License 2.5.": [],
}


def test_detects_expected_licenses(spark):
    detected = collect_sorted_by_id(
        scan_licenses(documents(spark, list(LICENSE_CASES))), "licenses"
    )
    assert dict(zip(LICENSE_CASES, detected)) == LICENSE_CASES


def test_handles_edge_case_texts_and_preserves_input_columns(spark):
    repeated_notice = "Released under the MIT License.\n" * 2
    long_text = (
        "Words under words. " * 50_000
        + repeated_notice
        + "See our Licence. Licensed under CC BY-ND."
    )
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", long_text]), "licenses", "rules"
    )
    result_df = scan_licenses(docs_df.union(docs_df))
    columns = "doc_id", "licenses", "license_kind", "license_sentences", "unrecognized"
    assert collect_sorted_rows(result_df, *columns)[::2] == [
        (0, [], None, [], 0),
        (1, [], None, [], 0),
        (2, ["MIT", "CC-BY-ND"], "restricted", ["MIT", "MIT", "CC-BY-ND"], 1),
    ]
    assert not re.search("Exchange|Python", get_physical_plan(result_df))
    assert_preserves_conflicting_columns(result_df)
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_recognizes_all_license_notices_in_sample_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    docs = read_sample_rows(data_dir, "documents")
    expected_ids = {
        row["doc_id"] for row in docs if re.search("(?i)licen|rights res", row["text"])
    }
    results = queries.document_licenses(spark, str(data_dir)).collect()
    assert {row.doc_id for row in results if row.licenses} == expected_ids != set()
    assert not any(row.unrecognized for row in results)
