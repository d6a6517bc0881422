"""Catalogs of known licences, with columns `license` (SPDX identifier) and `text` or `digest`."""

import json
from collections.abc import Iterator
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit, regexp_replace

# The full text of each short licence, and the standard file header of each long one.
LICENSE_TEXTS_DIR = Path(__file__).with_name("license_texts")

# The `canonical_digest` of each long licence's published text. A second entry covers the text
# truncated after "END OF TERMS AND CONDITIONS", without the appendix on how to apply it.
LICENSE_DIGESTS = (
    ("Apache-2.0", "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6"),
    ("Apache-2.0", "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9"),
    (
        "Artistic-1.0-Perl",
        "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    ),
    ("CC0-1.0", "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336"),
    ("GFDL-1.2", "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de"),
    ("GFDL-1.3", "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723"),
    ("GPL-1.0", "d8785135070290aef41fd8427be4a7a38773acd88b7e9ccb7e93dc3af324d933"),
    ("GPL-1.0", "0fd74e6f24738ca0c19c7a9868b74d7ce88749df0e6c8637712f9464fa5bf2aa"),
    ("GPL-2.0", "d7d70a5bb547336d490619ac3c6e599c9833a73adf9df81d04b5aeb2e780a43f"),
    ("GPL-2.0", "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119"),
    ("GPL-3.0", "875df70df17167d49eb375b5d7eeec9a3f83e3c2b160e2349a2edf6879c38a64"),
    ("GPL-3.0", "45edc86f292eec71dbadca392f1f18bdfd5bb6a6282344d9638992b552d27a42"),
    ("LGPL-2.0", "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62"),
    ("LGPL-2.0", "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93"),
    ("LGPL-2.1", "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb"),
    ("LGPL-2.1", "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40"),
    ("LGPL-3.0", "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"),
    ("MPL-1.1", "0681c93d88621f00c0fd4af9e1a2cbc5561de76df757c144199d57a7baf7a2ce"),
    ("MPL-2.0", "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61"),
)

# Alternative names for each licence in one-line notices, besides its identifier.
LICENSE_ALIASES = {
    "0BSD": ("Zero-Clause BSD",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD",),
    "BSD-3-Clause": ("3-Clause BSD",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": (),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": (),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Zlib": (),
}

# One-line notices have the form: <subject> <verb> <article> <licence name> <suffix>.
NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
NOTICE_VERBS = ("licensed under", "released under", "distributed under")
NOTICE_ARTICLES = ("", "the", "a")
NOTICE_SUFFIXES = ("", "License")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def bundled_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog of the bundled texts and digests, plus notices for twenty common licences."""
    entries = [{"license": name, "text": text} for name, text in _bundled_entries()]
    entries += [{"license": name, "digest": digest} for name, digest in LICENSE_DIGESTS]
    schema = "array<struct<license: string, text: string, digest: string>>"
    rows = from_json(lit(json.dumps(entries)), schema)
    return spark.range(1, numPartitions=1).select(inline(rows))


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from a directory of `<identifier>.txt` files, e.g. the SPDX licence list."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    identifier = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(identifier.alias("license"), col("value").alias("text"))


def _bundled_entries() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for path in sorted(LICENSE_TEXTS_DIR.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        titles = (f"{path.stem} License", f"The {path.stem} License ({path.stem})")
        for title in ("", *titles, f"The {titles[0]}"):
            yield path.stem, f"{title}\n{text}"
    for identifier, aliases in LICENSE_ALIASES.items():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for parts in product(
            NOTICE_SUBJECTS,
            NOTICE_VERBS,
            NOTICE_ARTICLES,
            (identifier, *aliases),
            NOTICE_SUFFIXES,
        ):
            yield identifier, " ".join(parts)
