"""Licence texts and one-line notices that the licence scan knows."""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).parent / "licenses"

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""

LICENSE_TEXTS = [
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License\n" + _MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_DISCLAIMER}"),
    ("0BSD", f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

# Names by which one-line notices call a licence.
_NAMES = {
    "MIT": ["MIT", "Expat"],
    "ISC": ["ISC"],
    "0BSD": ["0BSD", "BSD Zero Clause"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "BSD-3-Clause"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0", "Apache 2"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0", "BSL-1.0"],
    "OFL-1.1": ["SIL Open Font License 1.1", "SIL Open Font License, Version 1.1", "OFL 1.1"],
    "Zlib": ["zlib"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0", "CC0"],
}
for _short, _long, _versions in [
    ("GPL", "General Public License", ["1.0", "2.0", "3.0"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3.0"]),
    ("LGPL", "Library General Public License", ["2.0"]),
    ("AGPL", "Affero General Public License", ["3.0"]),
    ("GFDL", "Free Documentation License", ["1.2", "1.3"]),
]:
    for _version in _versions:
        _NAMES[f"{_short}-{_version}"] = [
            f"{name}{between}{number}"
            for name in (f"GNU {_long}", f"GNU {_short}", _short)
            for between in (" ", " v", " version ", "v")
            for number in {_version, _version.removesuffix(".0")}
        ]
for _terms, _long in [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version in ("3.0", "4.0"):
        _NAMES[f"CC-{_terms}-{_version}"] = [f"CC {_terms} {_version}"] + [
            f"Creative Commons {_long} {_version}{kind}" for kind in ("", " International", " Unported")
        ]

_SUBJECTS = ["", *(f"This {thing} is " for thing in ("work", "project", "software", "program", "library", "package", "file", "code", "document"))]
_TITLES = {
    "MIT": ["The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License"],
    "Zlib": ["zlib License", "The zlib License"],
}
_END = "END OF TERMS AND CONDITIONS"
_APACHE_NOTICE = "Licensed under the Apache License, Version 2.0"


def _notices() -> list[tuple[str, str]]:
    found = []
    for license_, names in _NAMES.items():
        found += [(license_, f"SPDX-License-Identifier: {license_}{kind}") for kind in ("", "-only", "-or-later")]
        found += [
            (license_, f"{subject}{how} under {the}{name}{end}")
            for subject in _SUBJECTS
            for how in ("licensed", "released", "distributed", "available")
            for the in ("", "the ", "the terms of the ")
            for name in names
            for end in ("", " License")
        ]
    for version, short in (("2", "GPL-2.0"), ("3", "GPL-3.0")):
        found += [(short, _GPL_NOTICE.format(colon=colon, version=version)) for colon in (":", ";")]
    found += [("MPL-2.0", _MPL_NOTICE.format(http)) for http in ("http", "https")]
    return [*found, ("Apache-2.0", f'{_APACHE_NOTICE} (the "License");')]


_GPL_NOTICE = """This program is free software{colon} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at {}://mozilla.org/MPL/2.0/."""


def license_texts() -> list[tuple[str, str]]:
    """All known texts as (license, text): the files of ``licenses``, named by licence
    and, after "_", variant; the same without their appendix, with a usual title or
    with bullets for numbers; and notices."""
    texts = LICENSE_TEXTS + [(f.stem.split("_")[0], f.read_text("utf-8")) for f in sorted(_FOLDER.glob("*.txt"))]
    for license_, text in list(texts):
        if _END in text:
            terms = text.split(_END)[0]
            texts += [(license_, terms), (license_, terms + _END)]
        if license_ == "Apache-2.0" and _END in text:
            texts.append((license_, text[text.rindex(_APACHE_NOTICE) :]))
        if license_.startswith("BSD-"):
            texts.append((license_, re.sub(r"(?m)^\s*\d\. ", "* ", text)))
    texts += [(n, f"{title}\n{t}") for n, t in texts if len(t) > 200 for title in _TITLES.get(n, [])]
    return texts + _notices()
