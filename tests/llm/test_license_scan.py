from tallyhouse.llm import license_scan as ls


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1]


def test_alignment():
    notice = ls.words_of(ls.NOTICES["MIT-text"])
    changed = notice[:5] + ["extra"] + notice[5:12] + notice[14:]
    pairs = ls.align(changed, notice)
    assert len(pairs) == longest_common(changed, notice) == len(notice) - 2
    assert all(changed[i] == notice[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert ls.longest_ascending([(0, 3), (1, 1), (2, 2), (3, 0), (4, 5)]) == [(1, 1), (2, 2), (4, 5)]


def test_notices_in_documents(spark):
    mit, gpl = ls.NOTICES["MIT"], ls.NOTICES["GPL-3.0"]
    filler = "the license of words under the released version and " * 30
    texts = {1: mit, 2: f"{filler}\n{gpl} {filler}{mit}\n{mit}", 3: filler, 4: None, 5: "", 6: "released under mit", 7: "w " * 300_000 + mit.upper()}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, mit, "x")], "doc_id long, text string, licenses string")
    got = ls.scan_licenses(docs)
    assert got.columns == ["doc_id", "text", "licenses"]
    names = {r.doc_id: [x.name for x in r.licenses] for r in got.collect()}
    assert names == {1: ["MIT"], 2: ["GPL-3.0", "MIT", "MIT"], 3: [], 4: [], 5: [], 6: [], 7: ["MIT"]}
    assert got.where("doc_id = 1").first().licenses[0].coverage == 1.0
    assert ls.scan_licenses(docs.limit(0)).count() == 0


def test_notices_of_sibling_licenses(spark):
    texts = {"Released under the terms of the MIT License.": "MIT", "Released under the BSD License.": "BSD", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
             "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
             "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
             "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
             "Licensed under the Apache License, Version 1.1.": "Apache-1.1"}
    got = ls.scan_licenses(spark.createDataFrame(list(texts.items()), "text string, name string")).collect()
    for r in got:
        assert [x.name for x in r.licenses] == [r.name] * (r.name in ls.NOTICES), r.text


def test_whole_licenses_and_headers():
    known = {name: ls.words_of(text) for name, text in ls.NOTICES.items()}
    telling = {name: [ls.words_of(phrase) for phrase in own] for name, own in ls.TELLING.items()}
    around = ls.words_of("Copyright (c) 2020 the authors. All rights reserved. " * 3)
    assert {"ISC-text", "MPL-2.0-text", "CC0-1.0-text", "Unlicense-text", "BSD-2-Clause-text", "BSD-3-Clause-text", "GPL-2.0-header"} <= set(known)
    for name, words in known.items():
        found = ls.find_notices(around + words + around, known, 0.8, telling)
        assert [(f[0], f[1]) for f in found] == [(name, 1.0)], name
    opening = known["MIT-text"][:30]
    assert ls.find_notices(around + opening + around, known, 0.8, telling) == []


def test_usual_wordings_and_denials(spark):
    # Sentences made up for the test.
    texts = {"This project is licensed under the MIT License - see LICENSE.": ["MIT"],
             "Licensed under the Apache License 2.0": ["Apache-2.0-short"],
             "Licensed under the GNU General Public License v3.0": ["GPL-3.0-short"],
             "Licensed under the GNU Lesser General Public License v3.0": ["LGPL-3.0-short"],
             "# Name\n\nThe MIT License (MIT)\n\nCopyright 2020": ["MIT-title"],
             "MIT License": ["MIT-title"],
             "Many projects choose the MIT License because it is short.": [],
             "// SPDX-License-Identifier: GPL-2.0-only\nint main;": ["GPL-2.0-tag"],
             "Not released under the MIT License.": [],
             "This code isn't licensed under the MIT License.": [],
             "It is no longer released under the MIT License. It is released under the ISC License.": ["ISC"],
             "Released under the MIT License. Parts are released under the BSD License, others under none.": ["MIT", "BSD"]}
    rows = ls.scan_licenses(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    assert {r.text: [x.name for x in r.licenses] for r in rows} == texts
