"""Licence notices against a search of every position."""

import re

from fleetpulse.llm.license_scan import TEMPLATES, Matcher, find_notices, license_bodies, licensed_documents


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text))


def runs(text, size=5):
    found = words(text)
    return [tuple(found[i:i + size]) for i in range(len(found) - size + 1)]


def holds(text, template, least=0.8):
    """Whether some stretch twice as long as the template holds enough of its runs."""
    length = min(5, len(words(template)))
    own, wanted = runs(text, length), set(runs(template, length))
    size = len(wanted)
    return any(len(wanted & set(own[i:i + size])) >= least * size for i in range(len(own)))


def test_notices_and_odd_rows(spark):
    mit = TEMPLATES[2][1]
    rows = [(1, "É x\nReleased under the MIT license."), (2, None), (3, ""), (4, "Released under the"),
            (5, "word " * 50_000 + mit.upper() + " more"), (6, mit.replace("charge", "cost")), (7, mit[:60] + " other " + mit[80:]),
            (None, "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0."), (8, "Released under"), (9, "the MIT License"),
            (1, "É x\nReleased under the MIT license.")]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, license string, start int").coalesce(1)
    got = sorted(((r.doc_id, r.license, r.start, r.end) for r in find_notices(docs).collect()), key=str)
    assert got == sorted([(1, "MIT", 4, 34), (1, "MIT", 4, 34), (5, "MIT", 250_000, 250_000 + len(mit)),
                          (None, "CC-BY-NC-4.0", 0, 27), (None, "CC-BY-NC-4.0", 29, 56)], key=str)
    assert find_notices(docs.limit(0)).count() == 0


def test_notices_are_whole_wherever_they_start():
    mit, matcher = TEMPLATES[2][1], Matcher(TEMPLATES)
    texts = ["word " * n + f"{mit}. {mit}\n{mit}" + " word" * (n % 7) for n in range(40)]
    together = matcher.find(texts, 0.8)
    for n, (text, found) in enumerate(zip(texts, together, strict=True)):
        starts = [5 * n + k * len(mit) + gap for k, gap in enumerate((0, 2, 3))]
        assert found == [("MIT", start, start + len(mit), 1.0) for start in starts]
        assert matcher.find([text], 0.8) == [found]


def test_whole_licences_with_edits():
    matcher, bodies = Matcher(TEMPLATES, license_bodies()), dict(license_bodies())
    assert len(bodies) >= 6
    for name, body in bodies.items():
        edited = " ".join(word if i % 60 else "changed" for i, word in enumerate(body.split(), 1))
        for text in (body, edited, "intro " * 30 + body.upper() + " outro" * 30):
            found = max(matcher.find([text], 0.8)[0], key=lambda m: m[2] - m[1])
            start = text.lower().index(body.split()[0].lower())
            assert found[0] == name and found[3] > 0.75, name
            assert found[1] - start < 300 and found[2] > start + min(0.8 * len(text.strip()), len(text.strip()) - 700), name
    apart = bodies["MIT"].split("\n\n")[-1]
    assert "MIT" in [x[0] for x in matcher.find([apart], 0.8)[0]]
    assert matcher.find(["The parties agree that the software is provided for a fee, and that no copies are made. " * 40], 0.8) == [[]]


def test_whole_table(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    want = {(r.doc_id, name) for r in rows if re.search("licen[sc]e|rights|under|gnu|public|creative", r.text or "", re.I)
            for name, text in TEMPLATES if holds(r.text, text)}
    got = {(r.doc_id, r.license) for r in licensed_documents(spark, sf_dir).collect()}
    assert len(want) > 20 and got == want


#: Notices as people write them, with what they state.
NOTICES = {
    "All rights reserved.": "All-Rights-Reserved", "Licensed under the MIT License": "MIT", "Released under the MIT License.": "MIT",
    "This project is available under the MIT license": "MIT", "SPDX-License-Identifier: MIT": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "distributed under the Apache 2.0 license": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "under the GNU Lesser General Public License, version 2.1": "LGPL-2.1", "GNU Affero General Public License v3.0": "AGPL-3.0",
    "Released under the BSD 2-Clause License": "BSD-2-Clause"}


def test_common_notices(spark, sf_dir):
    found = Matcher(TEMPLATES).find([f"x\n{notice}\ny" for notice in NOTICES], 0.8)
    for (notice, name), each in zip(NOTICES.items(), found, strict=True):
        assert [x[0] for x in each if x[3] == 1] == [name], notice
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    want = {(r.doc_id, name) for r in rows for notice, name in NOTICES.items() if notice in (r.text or "")}
    got = {(r.doc_id, r.license) for r in licensed_documents(spark, sf_dir).collect() if r.containment == 1}
    assert len({name for _, name in want}) > 4 and got == want
