"""Standard notices whose single sentence holds several known phrases."""

from __future__ import annotations

import pytest

from intstats.llm import licenses

NOTICE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {name} as published by
# the Free Software Foundation, either version {version} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {name} for more details.
"""


@pytest.mark.parametrize(
    ("name", "version", "licence"),
    [
        ("General Public License", "3", "GPL-3.0-or-later"),
        ("General Public License", "2", "GPL-2.0-or-later"),
        ("Lesser General Public License", "3", "LGPL-3.0-or-later"),
        ("Lesser General Public License", "2.1", "LGPL-2.1-or-later"),
    ],
)
def test_gnu_notices(name, version, licence):
    text = NOTICE.format(name=name, version=version)
    assert [x for x, _, _ in licenses.match_licenses(licenses.known_sentences(text))] == [licence]


def test_a_sentence_may_name_two_licences():
    text = "The code is released under the MIT License, the data is licensed under the Apache License, Version 2.0, and the text is licensed under CC BY 4.0."
    assert [x for x, _, _ in licenses.match_licenses(licenses.known_sentences(text))] == ["MIT", "Apache-2.0", "CC-BY"]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
        ("This work is licensed under the Creative Commons Attribution 4.0 International License.", ["CC-BY"]),
        ("Content is licensed under CC BY 4.0 unless noted otherwise.", ["CC-BY"]),
        ("Content is licensed under CC BY-SA 4.0 unless noted otherwise.", ["CC-BY-SA"]),
        ("Content is licensed under CC BY-NC-ND 4.0.", []),
        ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
        ("# SPDX-License-Identifier: Apache-2.0 OR LGPL-3.0-or-later", ["Apache-2.0", "LGPL-3.0-or-later"]),
        ("This is not under the GNU Affero General Public License.", []),
        ("It is no longer licensed under the Apache License, Version 2.0.", []),
        ("It is not only licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("This is under the GNU Affero General Public License.", ["AGPL-3.0"]),
    ],
)
def test_common_notices(text, found):
    assert [x for x, _, _ in licenses.match_licenses(licenses.known_sentences(text))] == found


def test_empty_table_has_no_licences(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
