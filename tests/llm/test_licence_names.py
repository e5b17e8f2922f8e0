"""Licences by their short names, their versions and what is said of them."""

from __future__ import annotations

import time

import pytest

from quarry.llm.licences import SHORT_NAMES, VERSIONED_NAMES, licences, sentence_ids


def found(text: str) -> list[str]:
    return licences(sentence_ids(text))


@pytest.mark.parametrize(("text", "names"), [
    ("GNU General Public License version 3 or later", ["GPL-3.0-or-later"]),
    ("Licensed under the GNU General Public License, version 2, or (at your option) any later version.", ["GPL-2.0-or-later"]),
    ("License: GPLv3", ["GPL-3.0-only"]), ("License: Apache 2.0", ["Apache-2.0"]), ("MIT License", ["MIT"]), ("License: MIT", ["MIT"]),
    ("This is not released under the MIT license.", []), ("It is not a toy. It has the MIT license.", ["MIT"]),
    ("License: BSD-2-Clause", ["BSD-2-Clause"]), ("Under the new BSD license.", ["BSD-3-Clause"]),
    ("Released under the BSD license.", ["BSD"]), ("Lesser General Public License v2.1", ["LGPL-2.1-only"]),
    ("License: LGPLv3 or later", ["LGPL-3.0-or-later"]), ("GNU Library General Public License version 2", ["LGPL-2.0-only"]),
    ("License: AGPL-3.0", ["AGPL-3.0-only"]), ("GNU GPL version 3.0 or later, a free license", ["GPL-3.0-or-later"]),
    ("Boost Software License - Version 1.0", ["BSL-1.0"]), ("Eclipse Public License - v 2.0", ["EPL-2.0"]),
    ("Apache HTTP server 2.0 needs no permission.", []), ("Submit the license.", [])])
def test_names(text, names):
    assert found(text) == names


def test_every_versioned_name():
    for name, (words, version) in VERSIONED_NAMES.items():
        plain = words.replace("(?: software)?(?: licen[sc]e)?", " license").replace("[sc]", "s")
        assert found(f"Released under the {plain.title()}, Version {version}.") == [name]
    assert len(SHORT_NAMES) + len(VERSIONED_NAMES) >= 30


def test_a_long_holder_does_not_hide_the_third_clause():
    text = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:\n\nRedistributions of source code must retain the above copyright notice.\n\n"
            "Redistributions in binary form must reproduce the above copyright notice.\n\nNeither the name of " + "Long Name " * 60
            + "may be used to endorse or promote products derived from this software.")
    assert found(text) == ["BSD-3-Clause"]


def test_time_grows_with_the_text():
    sentences = "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of " \
                "this software and associated documentation files. "
    ids = sentence_ids(sentences) * 100_000
    start = time.process_time()
    assert licences(ids) == ["MIT"]
    assert time.process_time() - start < 5
