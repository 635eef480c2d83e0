"""Licence phrases against plain Python over word lists; notices with edits."""

import random
import re

from basketry.llm.license_scan import NOTICES, PHRASES, scan_licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        its = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(its)] == its]
        places += found
        labels |= {label} if found else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_match_brute_force(documents):
    rng = random.Random(8)
    pieces = ["MIT", "License", "apache", "general", "public", "GNU", "mit license", "é", "x-y", "\n", "Apache-License"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(200)]
    texts += [None, "", "!!", "mitlicense", "mit", "license"]
    got = scan_licenses(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        assert tuple(row)[1:6] == plain(text), text
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1


def test_notices_survive_an_edit(documents):
    filler = [(i, f"plain words about software {i} and the use of a copy under any terms") for i in range(60)]
    whole = [(100 + i, f"Before it. {notice} after it") for i, (_, notice, _) in enumerate(NOTICES)]
    notice = NOTICES[0][1].replace("associated", "related")
    rows = [*filler, *whole, (200, notice), (201, notice.replace("free of charge", "for a fee"))]
    labels = {r["doc_id"]: r["labels"].split(",") for r in scan_licenses(documents(rows)).collect()}
    assert all(label in labels[100 + i] for i, (label, _, _) in enumerate(NOTICES))
    assert labels[200] == ["MIT"] and labels[201] == [""]
    assert all(labels[i] == [""] for i in range(60))


HEADER = """
 * This program is free software{mark} you can redistribute it and/or modify
 * it under the terms of the GNU {kind}General Public License as published by
 * the Free Software Foundation{then} {version} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {kind}General Public License for more details.
"""


def test_standard_gpl_headers(documents):
    rows = [
        (1, HEADER.format(mark=":", kind="", then=",", version="either version 3")),
        (2, HEADER.format(mark=";", kind="", then=";", version="either version 2")),
        (3, HEADER.format(mark=";", kind="", then=";", version="version 2")),
        (4, HEADER.format(mark=":", kind="Lesser ", then=",", version="either version 3")),
        (5, HEADER.format(mark=":", kind="Affero ", then=",", version="either version 3")),
    ]
    labels = {r["doc_id"]: r["labels"] for r in scan_licenses(documents(rows)).collect()}
    assert labels == {1: "GPL-3.0,gpl", 2: "GPL-2.0,gpl", 3: "GPL-2.0,gpl", 4: "LGPL-3.0,gpl", 5: "AGPL-3.0,gpl"}


def test_license_lines(documents):
    lines = {1: "// SPDX-License-Identifier: MIT", 2: "# SPDX-License-Identifier: GPL-2.0-only", 3: "SPDX-License-Identifier: LicenseRef-own"}
    labels = {r["doc_id"]: r["labels"] for r in scan_licenses(documents(list(lines.items()))).collect()}
    assert labels == {1: "MIT", 2: "GPL-2.0", 3: ""}


def test_empty_table(documents):
    assert scan_licenses(documents([])).count() == 0
