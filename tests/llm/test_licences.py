"""Tests for licence detection. The licence notices are abridged or synthetic."""

from parcelstar.llm import queries
from parcelstar.llm.licence_rules import Rule
from parcelstar.llm.licences import scan_licences
from tests.building import get_executed_plan, collect_as_dict, rows_of
from tests.comparing import run_sql, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    get_preserved_columns,
    prose,
    with_conflicting_columns,
)

BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n *\n"
)
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = (
    " * 3. The name of Example Inc. may not be used to endorse or promote products.\n"
)
AS_IS = 'THIS SOFTWARE IS PROVIDED BY J. DOE "AS IS" AND ANY EXPRESS WARRANTIES ARE DISCLAIMED. '
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this. "
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies. "

NOTICES = {
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + AS_IS: ("BSD-3-Clause", "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + AS_IS: ("BSD-2-Clause", "permissive"),
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + AS_IS: ("", "unknown"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + "Never on Sundays. "
    + BSD_BINARY_CLAUSE
    + AS_IS: ("", "unknown"),
    MIT_GRANT + MIT_NOTICE_CLAUSE + AS_IS: ("MIT", "permissive"),
    MIT_GRANT + AS_IS: ("MIT-0", "permissive"),
    "THE!! MIT!! LICENCE.!! Released under the MIT License.": ("MIT", "permissive"),
    "# Licensed under the Apache License,\n# Version 2.0": ("Apache-2.0", "permissive"),
    "SPDX-License-Identifier: GPL-2.0-or-later": ("GPL-2.0-or-later", "copyleft"),
    "Under GPLv3.": ("GPL-3.0-only", "copyleft"),
    "Under the GNU GPL.": ("GPL", "copyleft"),
    (
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation; either version 2.1 of the License, or (at your option) any later "
        "version."
    ): ("LGPL-2.1-or-later", "copyleft"),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "Creative Commons Attribution-ShareAlike 4.0 International": (
        "CC-BY-SA-4.0",
        "copyleft",
    ),
    "Photos: CC BY-NC-ND\nCode: MIT License": ("CC-BY-NC-ND,MIT", "restricted"),
    "All rights reserved.": ("LicenseRef-all-rights-reserved", "reserved"),
    "All rights reserved. CC BY 4.0": (
        "LicenseRef-all-rights-reserved,CC-BY-4.0",
        "permissive",
    ),
    "This is not licensed under the MIT License.": ("", "unknown"),
    "It isn't licensed under the MIT or GPL v3 licenses.": ("", "unknown"),
    "Not licensed under these terms. Licensed under the GPL v3.": (
        "GPL-3.0-only",
        "copyleft",
    ),
    "This is not under the GPL v3; it is licensed under the MIT License.": (
        "MIT",
        "permissive",
    ),
    "The docs are not under the MIT License, but the code is under MIT.": (
        "MIT",
        "permissive",
    ),
    "Their rights are not under the law.": ("", "none"),
    "SPDX-License-Identifier: MIT OR Apache-2.0": ("MIT,Apache-2.0", "permissive"),
    "SPDX-License-Identifier: BSD-3-Clause AND MPL-2.0": (
        "BSD-3-Clause,MPL-2.0",
        "copyleft",
    ),
    "Dual licensed under the MIT and GPL licenses.": ("MIT,GPL", "copyleft"),
    "Under the terms of version 2 of the GNU General Public License.": (
        "GPL-2.0-only",
        "copyleft",
    ),
    "Released under the Apache Software License 2.0.": ("Apache-2.0", "permissive"),
    "See creativecommons.org/licenses/by-nc/4.0/": ("CC-BY-NC-4.0", "restricted"),
    "See creativecommons.org/publicdomain/zero/1.0/": ("CC0-1.0", "public_domain"),
    "See opensource.org/licenses/MIT": ("MIT", "permissive"),
    "The theme's colour is #cc0.": ("", "none"),
    "not under the " + "license or " * 2000: ("", "unknown"),
    "Licensed under the Example Licence.": ("", "unknown"),
    "They studied human rights at MIT and gave notice.": ("", "none"),
    prose(1, 200_000).replace(" ta", ". Ta") + "\nCC0": ("CC0-1.0", "public_domain"),
    "": ("", "none"),
    None: ("", "none"),
}


def test_classifies_notices_and_handles_edge_cases(spark):
    docs = with_conflicting_columns(
        documents(spark, [*NOTICES, None], doc_id=[None] * (len(NOTICES) + 1))
    )
    result_df = scan_licences(docs)
    assert get_preserved_columns(result_df) == set(CONFLICTING_COLUMNS) - {"licences"}
    rows = result_df.collect()
    assert len(rows) == len(NOTICES) + 1
    actual = [(",".join(row.licences), row.licence_family) for row in rows]
    assert actual == [NOTICES[row.text] for row in rows]
    assert rows[3].licence_sentences == [
        "BSD_GRANT",
        "BSD_SOURCE",
        "PROSE",
        "BSD_BINARY",
        "AS_IS",
    ]
    assert scan_licences(documents(spark, [])).isEmpty()


def test_applies_custom_rules_in_order(spark):
    sentences = {
        "SHARE": "permission to share",
        "ASK": "share only on request",
        "PAY": "small fee",
    }
    rules = [
        Rule("Strict", "restricted", "SHARE *? ASK|PAY"),
        Rule("Open", "permissive", "SHARE"),
    ]
    docs = documents(
        spark, ["Permission to share. Enjoy. A small fee.", "Permission to share"]
    )
    for ordered_rules, expected_licence in ((rules, "Strict"), (rules[::-1], "Open")):
        actual = rows_of(
            scan_licences(docs, sentences, ordered_rules, "share|fee"),
            "doc_id",
            "licences",
        )
        assert actual == [(0, [expected_licence]), (1, ["Open"])]


def test_sample_matches_substring_search_without_shuffle_or_python_udfs(
    spark, sample_dir
):
    notices = {
        "MIT": "mit license",
        "Apache-2.0": "apache license, version 2.0",
        "GPL-3.0-only": "general public license, version 3",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "LicenseRef-all-rights-reserved": "all rights reserved",
    }
    result_df = queries.licence_scan(spark, sample_dir)
    licences_by_doc = collect_as_dict(result_df, "doc_id", "licences")
    for doc_id, text in to_tuples(
        run_sql("SELECT doc_id, lower(text) FROM documents", sample_dir)
    ):
        expected = {name for name, phrase in notices.items() if phrase in text}
        assert set(licences_by_doc[doc_id].split(",")) - {""} == expected
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan and "Python" not in plan
