import hashlib
import textwrap
from collections import Counter

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    read_document_rows,
)
from tidemill.llm import queries
from tidemill.llm.known_licenses import RIGHTS_RESERVED, LICENSE_TEXTS
from tidemill.llm.licenses import read_licenses, scan_licenses

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": RIGHTS_RESERVED,
}


def test_license_scan_detects_notices_without_false_positives(spark, sample_tables):
    expected = {
        doc_id: sorted(
            {
                name
                for notice, name in NOTICES.items()
                if notice in (text or "").split("\n")
            }
        )
        for doc_id, text in read_document_rows(sample_tables)
    }
    assert (
        dict(
            queries.license_scan(spark, sample_tables)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )


def test_matching_ignores_formatting_and_spelling_variants_but_not_wording(spark):
    mit = LICENSE_TEXTS["MIT"][0]
    bsd = LICENSE_TEXTS["BSD-3-Clause"][0]
    renumbered = bsd.replace("1.", "*").replace("2.", "(b)")
    # The copyright holders are fictional.
    cases = [
        (
            f"MIT License\r\n\r\nCopyright (c) 2031 Nobody\r\n{mit.upper()}",
            ["MIT"],
            True,
        ),
        (
            "/* © 2031 Nobody\n"
            + textwrap.indent(textwrap.fill(mit, 23), " * ")
            + "\n */",
            ["MIT"],
            True,
        ),
        (
            mit.replace("sublicense", "sub-licence")
            .replace('"', "”")
            .replace(" and ", " & "),
            ["MIT"],
            True,
        ),
        (
            f"Copyright 2031 Nobody\nAll rights reserved.\n{renumbered}",
            ["BSD-3-Clause"],
            True,
        ),
        (bsd.replace("copyright holder", "copyright\nowner"), ["BSD-3-Clause"], True),
        (mit.replace("without restriction", "with restriction"), [], False),
        (f"{mit} Not for sale.".replace("\n\n", "\n"), [], False),
        (
            f"{prose(1)}\n\n{LICENSE_TEXTS['MPL-2.0'][0]}\n# SPDX-License-Identifier: ISC",
            ["ISC", "MPL-2.0"],
            False,
        ),
        (f"{prose(2)}\nLICENCED UNDER THE MIT LICENCE\n{prose(3)}", ["MIT"], False),
        ("Not released under the MIT License.", [], False),
    ]
    result_df = scan_licenses(
        create_documents_df(
            spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
        )
    ).orderBy("doc_id")
    assert [(row.licenses, row.is_license_text) for row in result_df.collect()] == [
        case[1:] for case in cases
    ]


def test_scan_handles_edge_cases_with_custom_license_directory(
    spark, tmp_path, without_broadcasts
):
    for name, text in {
        "Own-1.0": prose(5).title(),
        "Own-Copy": prose(5),
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    known_licenses = read_licenses(spark, str(tmp_path))
    results = scan_licenses(
        create_documents_df(spark, make_edge_case_rows()), known_licenses
    ).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in set(make_edge_case_rows())
    )
    assert {
        row.doc_id: row.licenses for row in results if row.licenses
    } == dict.fromkeys([5, 6], ["Own-1.0", "Own-Copy"])
    assert {row.canonical_sha256 for row in results if row.doc_id in (1, 2, 3)} == {
        hashlib.sha256().hexdigest()
    }
    assert scan_licenses(create_documents_df(spark, []), known_licenses).isEmpty()
