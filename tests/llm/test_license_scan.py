"""Licence notices against a direct comparison of every part with every passage."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from marquee.llm.license_scan import Templates, find_licenses, scan_licenses
from marquee.llm.license_texts import LICENSE_PASSAGES

MIT = LICENSE_PASSAGES["MIT"]


def bigrams(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return Counter(zip(words, words[1:]))


def direct(line):
    """The best licence for a single line."""
    best = (0.0, "")
    for name, texts in LICENSE_PASSAGES.items():
        for text in texts:
            a, b = bigrams(line), bigrams(text)
            dice = 2 * (a & b).total() / max(a.total() + b.total(), 1)
            if dice >= 0.8:
                best = min(best, (-dice, name))
    return best[1], -best[0]


def test_lines_equal_direct_comparison():
    rng = random.Random(4)
    notices = [t.replace(". ", " ") for texts in LICENSE_PASSAGES.values() for t in texts]
    lines = []
    for _ in range(600):
        words = re.sub("[;:!?.]", "", rng.choice(notices)).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["the", "License", "x"])
        lines.append(" ".join(words))
    found = {row: (name, round(dice, 9)) for row, name, dice, *_ in find_licenses(pa.array(lines), Templates(LICENSE_PASSAGES, 0.8))}
    wanted = {i: (name, round(dice, 9)) for i, (name, dice) in enumerate(map(direct, lines)) if name}
    assert found == wanted and 100 < len(wanted) < 600


def test_notices_within_texts(spark):
    wrapped = "é code\n\n# " + "\n# ".join(re.findall(r".{1,60}(?:\s|$)", MIT[2])) + "\n#\n# more words"
    rows = [(1, "Prose before. Released under the MIT License. Prose after it.", "x"), (2, wrapped, "x"), (3, None, "x"), (4, "", "x"),
            (5, "a licence is a permit, and the license is under the table", "x"), (None, "LICENSED UNDER CC BY-NC 4.0", "x"),
            (6, "word " * 200000 + "\nLicensed under the Apache License, Version 2.0.", "x"), (1, "MIT", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = {(r.doc_id, r.license): r for r in scan_licenses(df).collect()}
    assert set(found) == {(1, "MIT"), (2, "MIT"), (None, "CC-BY-NC-4.0"), (6, "Apache-2.0")}
    assert rows[0][1][found[1, "MIT"].start:found[1, "MIT"].end] == "Released under the MIT License"
    hit = found[2, "MIT"]
    assert wrapped[hit.start:hit.end].startswith("Permission") and wrapped[hit.start:hit.end].endswith("conditions")
    assert scan_licenses(df.limit(0)).count() == 0 and scan_licenses(df, passages={}).count() == 0


def test_common_notices_and_licence_bodies():
    texts = {
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "2. Grant of Copyright License. Subject to the terms and conditions of\n   this License, each Contributor hereby "
        "grants to You a perpetual,\n   worldwide, non-exclusive, no-charge, royalty-free, irrevocable\n   copyright license "
        "to reproduce, prepare Derivative Works of,\n   publicly display, publicly perform, sublicense, and distribute the\n"
        "   Work and such Derivative Works in Source or Object form.": "Apache-2.0",
        "Preamble\n\n  The GNU General Public License is a free, copyleft license for\nsoftware and other kinds of works.": "GPL-3.0",
    }
    found = find_licenses(pa.array([f"Some prose here.\n\n{t}" for t in texts]), Templates(LICENSE_PASSAGES, 0.8))
    assert [(row, name) for row, name, *_ in found] == list(enumerate(texts.values()))
