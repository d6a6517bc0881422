"""Licence scans of reworded and altered texts. The copyright holders here are made up."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from tests.llm.corpus import (
    to_sorted_tuples,
    frame,
    generate_text,
    with_conflicting_columns,
)
from unspent.llm import frames, queries
from unspent.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS_DIR,
    bundled_catalog,
    read_catalog,
)
from unspent.llm.licenses import scan_licenses

CATALOG_SCHEMA = "license string, text string"

# Location and file names of the full license texts on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
LONG_LICENSES = {
    **{
        name: name
        for name in ("Apache-2.0", "CC0-1.0", "GFDL-1.3", "MPL-1.1", "MPL-2.0")
    },
    **{name: f"{name}.0" for name in ("GPL-3", "LGPL-3")},
}

SAMPLE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def read_license_body(name):
    """Read a bundled license text without its copyright line."""
    return (LICENSE_TEXTS_DIR / f"{name}.txt").read_text().split("\n", 2)[2]


def test_query_detects_exactly_the_sample_notices(spark, corpus_source, corpus_rows):
    def get_expected_licenses(text):
        return sorted(
            {SAMPLE_NOTICES.get(line) for line in (text or "").split("\n")} - {None}
        )

    assert any(get_expected_licenses(row["text"]) for row in corpus_rows)
    assert to_sorted_tuples(
        queries.document_licenses(spark, corpus_source).select("doc_id", "licenses")
    ) == to_sorted_tuples(
        (row["doc_id"], get_expected_licenses(row["text"])) for row in corpus_rows
    )


def test_matching_tolerates_only_cosmetic_changes(spark):
    mit = read_license_body("MIT")
    bsd = read_license_body("BSD-3-Clause")
    rewrapped = textwrap.indent(textwrap.fill(mit, 31), " * ").replace("\n", "\r\n")
    respelled = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    reworded = bsd.replace("copyright holder", "copyright\nowner")
    header = (LICENSE_TEXTS_DIR / "MPL-2.0.txt").read_text()
    cases = [
        (f"MIT License\n\nCopyright (c) 2031 Ada Example\n\n{mit}", "MIT", ["MIT"]),
        (f"/* © Bo Example\r\n{rewrapped}\r\n */", "MIT", ["MIT"]),
        (respelled.upper(), "MIT", ["MIT"]),
        (
            f"Copyright 1999, Cy\nAll rights reserved.\n{reworded}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (read_license_body("BSD-2-Clause"), "BSD-2-Clause", ["BSD-2-Clause"]),
        (mit.replace("free of charge", "for a fee"), None, []),
        (f"{mit} No commercial use.", None, []),
        ("It is not released under the MIT License.", None, []),
        (
            f"{header}\n{generate_text(1, 50)}\n# SPDX-License-Identifier: ISC",
            None,
            ["ISC", "MPL-2.0"],
        ),
    ]
    docs = frame(spark, ((n, case[0]) for n, case in enumerate(cases)))
    actual = scan_licenses(docs, bundled_catalog(spark)).orderBy("doc_id").collect()
    assert [(row.license, row.licenses) for row in actual] == [
        case[1:] for case in cases
    ]
    assert actual[1].canonical_sha256 == actual[2].canonical_sha256


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_handles_edge_case_documents_and_catalog_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    catalog_rows = [("B", "Do as you like"), ("A", "do as you like!")]
    catalog_rows += [("C", None), ("D", "!"), (None, "x")]
    rows = [(1, "Do as you like.")] * 2 + [
        (None, "x\nDO AS YOU LIKE"),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    actual = scan_licenses(docs, frame(spark, catalog_rows, CATALOG_SCHEMA)).drop(
        "canonical_sha256"
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [(1, "A", ["A", "B"]), (None, None, ["A", "B"]), (2, None, []), (3, None, [])]
    )


def test_reads_catalog_from_directory_and_handles_empty_inputs(spark):
    docs = frame(spark, [(1, read_license_body("ISC"))])
    catalog = read_catalog(spark, str(LICENSE_TEXTS_DIR))
    assert scan_licenses(docs, catalog).first().license == "ISC"
    assert scan_licenses(docs, frame(spark, [], CATALOG_SCHEMA)).first().licenses == []
    assert scan_licenses(frame(spark, []), catalog).collect() == []


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system ships no licence texts"
)
def test_matches_long_licenses_by_full_text_digest(spark):
    texts = {
        name: (SYSTEM_LICENSES_DIR / file).read_text()
        for file, name in LONG_LICENSES.items()
    }
    apache = texts["Apache-2.0"]
    cases = [
        *texts.items(),
        ("GPL-3.0", textwrap.indent(texts["GPL-3.0"].upper(), "# ")),
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2031 Ada Example"),
        ),
        ("Apache-2.0", apache.partition("APPENDIX:")[0]),
        (None, apache.replace("royalty-free", "royalty-bearing")),
    ]
    docs = frame(spark, enumerate(text for _, text in cases))
    actual = scan_licenses(docs, bundled_catalog(spark)).orderBy("doc_id").collect()
    assert [row.license for row in actual] == [name for name, _ in cases]


def test_supports_digest_only_catalog(spark):
    catalog_rows = [
        ("A", hashlib.sha256(b"doasyoulike").hexdigest().upper()),
        ("B", None),
    ]
    catalog = frame(spark, catalog_rows, "license string, digest string")
    docs = frame(spark, [(1, "Do as you like."), (2, None)])
    assert to_sorted_tuples(
        scan_licenses(docs, catalog).select("doc_id", "license")
    ) == [(1, "A"), (2, None)]
    with pytest.raises(ValueError, match="text or digest"):
        scan_licenses(docs, catalog.drop("digest"))
