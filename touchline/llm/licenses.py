"""License detection by digest lookup of canonicalized text."""

from collections.abc import Iterator, Mapping
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lower

from touchline.llm.arrays import Batches
from touchline.llm.canonical import TEXT, canonical_digest, canonical_digests
from touchline.llm.texts import select_id_and_text, slice_batches
from touchline.sources.tables import literal_table

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names used in notices and titles, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPL v3",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPL v2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPL v3",
    ],
    "ISC": [],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}

# A one-line notice combines one entry from each list, with the license name inserted after the fourth.
_NOTICE_PARTS = (
    ["", "This work is", "This project is", "This software is", "This file is"],
    ["licensed", "released", "distributed", "available"],
    ["under", "under the terms of"],
    ["", "the", "a"],
    ["", "License"],
)

# Canonical digests of the official texts of long licenses, with and without the "how to apply" appendix.
_FULL_TEXT_DIGESTS = {
    "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2": "Apache-2.0",
    "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa": "Apache-2.0",
    "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf": "CC0-1.0",
    "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103": "GFDL-1.3",
    "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367": "GPL-2.0",
    "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370": "GPL-2.0",
    "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6": "GPL-3.0",
    "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0": "GPL-3.0",
    "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce": "LGPL-2.1",
    "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9": "LGPL-2.1",
    "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98": "LGPL-3.0",
    "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d": "MPL-2.0",
}


def load_license_digests(directory: str | Path) -> dict[bytes, str]:
    """Map the digests of ``<identifier>.txt`` and ``<identifier>.header.txt`` files to their identifiers.

    This is the layout of the SPDX license list. Each text is also hashed with the license name as a title,
    and collapsed onto one line, where list markers can no longer be distinguished from words.
    """
    licenses_by_digest = {}
    for path in sorted(Path(directory).glob("*.txt")):
        identifier = path.stem.removesuffix(".header")
        text = path.read_text(encoding="utf-8")
        titles = product(
            ["", "The"],
            [identifier, *LICENSE_NAMES.get(identifier, [])],
            ["", "License"],
        )
        for title, body in product(
            ["", *map(" ".join, titles)], [text, " ".join(text.split())]
        ):
            licenses_by_digest[canonical_digest(f"{title}\n{body}")] = identifier
    return licenses_by_digest


def get_builtin_license_digests() -> dict[bytes, str]:
    """Return the built-in digests of common licenses, their file headers, SPDX tags and one-line notices."""
    licenses_by_digest = {
        bytes.fromhex(digest): identifier
        for digest, identifier in _FULL_TEXT_DIGESTS.items()
    }
    licenses_by_digest[canonical_digest("All rights reserved")] = ALL_RIGHTS_RESERVED
    for identifier, names in LICENSE_NAMES.items():
        notices = map(
            " ".join,
            product(*_NOTICE_PARTS[:-1], [identifier, *names], _NOTICE_PARTS[-1]),
        )
        tags = (
            f"SPDX-License-Identifier: {identifier}{suffix}"
            for suffix in ("", "-only", "-or-later")
        )
        licenses_by_digest |= {
            canonical_digest(text): identifier for text in (*notices, *tags)
        }
    return licenses_by_digest | load_license_digests(
        Path(__file__).with_name("license_texts")
    )


def scan_licenses(
    documents: DataFrame, known: Mapping[bytes, str] | None = None
) -> DataFrame:
    """Detect licenses by joining the digest of each full ``text``, paragraph and line to ``known`` digests.

    ``known`` defaults to ``get_builtin_license_digests()``. It does not grow with the corpus and is broadcast
    to avoid a shuffle. Returns ``doc_id``, ``scope``, the first ``line`` of that scope, the hexadecimal
    ``digest`` and ``license``. Every document has one row with scope ``text``, with a null license if
    unmatched; a ``paragraph`` or ``line`` has a row only if it matches. Reworded licenses and mentions within
    a sentence do not match.

    Null text is treated as empty. Duplicate rows and null ids are scanned as usual, other columns are
    ignored, and empty input returns no rows.
    """
    rows = list((get_builtin_license_digests() if known is None else known).items())
    license_lookup = literal_table(
        documents.sparkSession, rows, "digest binary, license string"
    )
    digests = select_id_and_text(documents).mapInArrow(
        _digest_batches, "doc_id long, scope string, line int, digest binary"
    )
    joined = digests.join(broadcast(license_lookup), "digest", "left")
    results = joined.filter((col("scope") == TEXT) | col("license").isNotNull())
    return results.select(
        "doc_id", "scope", "line", lower(F.hex("digest")).alias("digest"), "license"
    )


def _digest_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        parts_by_doc = [
            list(canonical_digests(text)) for text in batch["text"].to_pylist()
        ]
        scopes, lines, digests = zip(
            *(part for parts in parts_by_doc for part in parts), strict=True
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(
                    np.repeat(
                        np.arange(len(batch)), [len(parts) for parts in parts_by_doc]
                    )
                ),
                "scope": pa.array(scopes, pa.string()),
                "line": pa.array(lines, pa.int32()),
                "digest": pa.array(digests, pa.binary()),
            }
        )
