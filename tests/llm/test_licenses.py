"""Licences in their official texts and file headers, as published."""

from __future__ import annotations

from pathlib import Path

import pytest

from lendstar.llm import licenses

TEXTS = Path(__file__).parent / "license_texts"
# The full text, its licence, the first and last line of the header it asks for (None without one), and the header's licence.
PUBLISHED = [
    ("Apache-2.0", "Apache-2.0", "   Licensed under the Apache", "   limitations under the License.", "Apache-2.0"),
    ("GPL-2", "GPL-2.0", "    This program is free software;", "    51 Franklin", "GPL-2.0-or-later"),
    ("GPL-3", "GPL-3.0", "    This program is free software:", "    along with this program.", "GPL-3.0-or-later"),
    ("LGPL-2.1", "LGPL-2.1", "    This library is free software;", "    Foundation, Inc., 51", "LGPL-2.1-or-later"),
    ("LGPL-3", "LGPL-3.0", None, None, None),
    ("MPL-2.0", "MPL-2.0", "  This Source Code Form is subject", "  file, You can obtain one", "MPL-2.0"),
]


def header_of(text: str, first: str, last: str) -> list[str]:
    lines = text.splitlines()
    begin = max(i for i, line in enumerate(lines) if line.startswith(first))
    end = next(i for i in range(begin, len(lines)) if lines[i].startswith(last))
    indent = len(first) - len(first.lstrip())
    return [line[indent:] for line in lines[begin:end + 1]]


@pytest.fixture(scope="module")
def found(spark) -> dict[tuple[str, str], list[str]]:
    """The licences found in each text, and in its header plain, wrapped anew and as comments below a copyright line."""
    cases = {}
    for name, _, first, last, _ in PUBLISHED:
        text = (TEXTS / f"{name}.txt").read_text()
        cases[name, "text"] = text
        if first:
            lines = header_of(text, first, last)
            paragraphs = [" ".join(p.split()) for p in "\n".join(lines).split("\n\n")]
            cases[name, "plain"] = "\n".join(lines)
            cases[name, "one line a paragraph"] = "\n\n".join(paragraphs)
            cases[name, "one word a line"] = "\n\n".join(p.replace(" ", "\n") for p in paragraphs)
            for mark in ("#", "//", " *"):
                cases[name, mark] = "\n".join(f"{mark} {line}".rstrip() for line in ["Copyright 2020 A. Writer", "", *lines]) + "\n\ncode()"
    affero = "\n".join(header_of((TEXTS / "GPL-3.txt").read_text(), *PUBLISHED[2][2:4])).replace("GNU General", "GNU Affero General")
    cases["AGPL-3", "plain"] = affero
    docs = spark.createDataFrame(list(enumerate(cases.values())), "doc_id long, text string")
    matches = licenses.license_matches(docs).collect()
    return {case: [r.license for r in matches if r.doc_id == i] for i, case in enumerate(cases)}


@pytest.mark.parametrize("name, license", [row[:2] for row in PUBLISHED])
def test_full_texts(found, name, license):
    assert found[name, "text"] == [license]


@pytest.mark.parametrize("name, license", [(row[0], row[4]) for row in PUBLISHED if row[4]] + [("AGPL-3", "AGPL-3.0-or-later")])
def test_file_headers(found, name, license):
    headers = {form: licenses for (of, form), licenses in found.items() if of == name and form != "text"}
    assert headers == {form: [license] for form in headers}
