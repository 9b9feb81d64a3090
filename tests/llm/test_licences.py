"""Licences found in whole texts and in notice lines."""

from __future__ import annotations

from pathlib import Path

from tesela.llm import licences

MIT = licences.LICENCE_TEXTS["MIT"]


def test_spelling_layout_and_copyright_lines_do_not_matter(table, spark):
    texts = {  # made up for the test
        1: (MIT, ["MIT"], True),
        2: ("The MIT Licence\n\nCopyright (c) 2020 Ann Example\n" + MIT.upper().replace("\n", "  \n "), ["MIT"], True),
        3: ("# " + MIT.replace("\n", "\n# ").replace("sublicense", "sub-license"), ["MIT"], True),
        4: (MIT.replace("free of charge", "for a fee"), [], False),
        5: ("Some words.\nLicensed under the Apache Licence, Version 2.0.", ["Apache-2.0"], False),
        6: ("SPDX-License-Identifier: GPL-3.0-or-later\nx\nReleased under the MIT License.\r\nReleased under the MIT License", ["GPL-3.0", "MIT"], False),
        7: ("We talked about the MIT License.", [], False),
        8: (licences.LICENCE_TEXTS["BSD-3-Clause"], ["BSD-3-Clause"], True),
        9: (None, [], False),
        10: ("", [], False),
        11: ("Copyright 2020 Ann Example", [], False),
        12: ("(c) 2021 Ann Example. All rights reserved.\n!!", [], False),
        None: (MIT, [], False),
    }
    docs = table([(i, t, "x") for i, (t, _, _) in texts.items()], "doc_id long, text string, licence string")
    got = licences.scan_licences(docs, licences.licence_digests(spark)).collect()
    assert {r.doc_id: (r.licences, r.is_licence) for r in got} == {i: (a, b) for i, (_, a, b) in texts.items()}


def test_long_licences_and_file_headers(table, spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    texts = {i: (folder.joinpath(f"{x}.txt").read_text(encoding="utf-8"), [x], True) for i, x in enumerate(licences.LONG_TEXTS)}
    apache = """# Copyright 2020 Ann Example
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0

x = 1
"""  # the author is made up for the test
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int x;
"""
    texts |= {20: (apache, ["Apache-2.0"], False), 21: (gpl, ["GPL-3.0"], False), 22: (gpl.replace("version 3", "version 2"), ["GPL-2.0"], False)}
    docs = table([(i, t) for i, (t, _, _) in texts.items()], "doc_id long, text string")
    got = licences.scan_licences(docs, licences.licence_digests(spark)).collect()
    found = {r.doc_id: (r.licences, r.is_licence) for r in got}
    assert {i: (set(want) <= set(found[i][0]), found[i][1]) for i, (_, want, _) in texts.items()} == {i: (True, c) for i, (_, _, c) in texts.items()}
    assert all(found[i][0] == texts[i][1] for i in (20, 21, 22))


def test_own_texts_can_be_looked_up(table, spark):
    digests = licences.licence_digests(spark, [("house", "Do what you like.")])
    docs = table([(1, "do WHAT you like!"), (1, "x"), (2, "do not")], "doc_id long, text string")
    got = sorted((r.doc_id, r.licences) for r in licences.scan_licences(docs, digests).collect())
    assert got == [(1, ["house"]), (1, ["house"]), (2, [])]


def test_known_texts_name_one_licence_each(spark):
    digests = licences.licence_digests(spark)
    assert digests.select("digest").distinct().count() == digests.count() < 5000


def test_empty_table_gives_no_rows(table, spark):
    assert licences.scan_licences(table([], "doc_id long, text string"), licences.licence_digests(spark)).collect() == []
