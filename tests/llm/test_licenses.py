"""License notices: exact, changed and quoted in part; unrelated text has none."""

from ledgerline.llm.licenses import NOTICES, license_notices, notices_in, tags_in
from ledgerline.sources.tables import read_table

SCHEMA = "doc_id long, text string, license string, START int"


def test_every_notice_is_found_whole():
    for name, notices in NOTICES.items():
        for notice in notices:
            for text in (notice, f"Some words before. {notice.upper()} and after", notice.replace(" ", "%%% ")):
                [(found, share, _, _)] = notices_in(text.encode())
                assert (found, share) == (name, 1.0), text


def test_related_licenses_are_told_apart():
    program = NOTICES["GPL-3.0"][2]
    clauses = NOTICES["BSD-3-Clause"][0]
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        program.replace("GNU General", "GNU Lesser General"): ["LGPL-3.0"],
        program.replace("GNU General", "GNU Affero General"): ["AGPL-3.0"],
        program.replace("version 3", "version 2"): ["GPL-2.0"],
        program.replace("version 3", "version 7"): [],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Released under the Example License.": [],
        NOTICES["BSD-2-Clause"][0]: ["BSD-2-Clause"],
        clauses + " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS": ["BSD-3-Clause"],
        clauses.replace("the copyright holder nor", "Apache nor"): ["BSD-3-Clause"],
    }
    assert {text: [name for name, *_ in notices_in(text.encode())] for text in texts} == texts


def test_usual_phrasings_are_found():
    texts = {
        "licensed under the terms of the MIT license": "MIT",
        "This project is licensed under the MIT License - see the LICENSE file": "MIT",
        "Licensed under GPLv3": "GPL-3.0",
        "licensed under the GPL, version 2": "GPL-2.0",
        "Licensed under CC-BY-SA 4.0": "CC-BY-SA-4.0",
        "licensed under the Apache License 2.0": "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "GPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999": "LGPL-2.1",
    }
    assert {text: [name for name, *_ in notices_in(text.encode())] for text in texts} == {t: [n] for t, n in texts.items()}
    for text in ("Licensed under GPLv9", "licensed under the terms of the contract", "under the GPL", "Apache 2.0 is a version"):
        assert notices_in(text.encode()) == []


def test_tags_are_read_as_expressions(spark):
    texts = [
        ("/* é SPDX-License-Identifier: MIT */ int x;", "MIT"),
        ("# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0\nAND more", "GPL-2.0-only WITH Classpath-exception-2.0"),
        ("(SPDX-License-Identifier:\t(MIT OR  Apache-2.0) AND BSD-3-Clause).", "(MIT OR Apache-2.0) AND BSD-3-Clause"),
        ("SPDX-License-Identifier: ", None),
    ]
    for text, expression in texts:
        assert [name for name, _, _ in tags_in(text.encode())] == ([expression] if expression else [])
    docs = spark.createDataFrame([(0, texts[0][0] + " Released under the ISC License.", "x", 1)], SCHEMA)
    tag, notice = license_notices(docs).collect()
    assert (tag["license"], tag["coverage"], notice["license"]) == ("MIT", 1.0, "ISC")
    assert texts[0][0][tag["start"] : tag["end"]] == "SPDX-License-Identifier: MIT"


def test_changed_words_lower_the_coverage(spark):
    notice = NOTICES["MIT"][1]
    words = notice.split(" ")
    changed = " ".join(words[:9] + ["really"] + words[9:20] + words[22:])
    texts = [f"né. {changed}!", " ".join(words[:20]), None, "", "the license of the version", notice + "\n" + NOTICES["GPL-3.0"][0]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, NOTICES["MIT"][0], "x", 1)], SCHEMA)
    got = [tuple(r) for r in license_notices(docs).orderBy("doc_id", "start").collect()]
    assert [(r[0], r[1]) for r in got] == [(None, "MIT"), (0, "MIT"), (5, "MIT"), (5, "GPL-3.0")]
    assert got[1][2] == (len(words) - 2) / len(words)
    assert texts[0][got[1][3] : got[1][4]] == changed + "!"
    assert license_notices(docs.limit(0)).count() == 0


def test_all_license_lines_of_documents_are_found(spark, sf_medium):
    docs = read_table(spark, sf_medium, "documents")
    found = {r["doc_id"] for r in license_notices(docs).collect()}
    assert found == {r["doc_id"] for r in docs.where("text rlike '(?i)licen[sc]e'").collect()}
