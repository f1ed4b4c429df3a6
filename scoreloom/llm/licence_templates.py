"""Default licence texts and notices used by the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """A reference text for a licence. `licence` is the SPDX identifier, if one exists.

    A `notice` ends with the licence name, and its prefix alone does not identify a licence. A
    candidate passage is therefore extended to cover the words where the name is expected.
    """

    licence: str
    category: str
    text: str
    notice: bool = False


# Common prefixes of one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "Available under the terms of",
)

# SPDX identifier, category and the names used in notices.
_LICENCE_NAMES = (
    ("MIT", "permissive", ["the MIT License"]),
    ("ISC", "permissive", ["the ISC License"]),
    (
        "Apache-2.0",
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    ("BSD-2-Clause", "permissive", ["the BSD 2-Clause License"]),
    ("BSD-3-Clause", "permissive", ["the BSD 3-Clause License"]),
    ("BSL-1.0", "permissive", ["the Boost Software License, Version 1.0"]),
    ("MPL-2.0", "copyleft", ["the Mozilla Public License, Version 2.0"]),
    ("EPL-2.0", "copyleft", ["the Eclipse Public License, Version 2.0"]),
    (
        "GPL-2.0",
        "copyleft",
        ["the GNU General Public License, version 2", "the GNU GPL v2"],
    ),
    (
        "GPL-3.0",
        "copyleft",
        ["the GNU General Public License, version 3", "the GNU GPL v3"],
    ),
    ("LGPL-2.1", "copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    ("LGPL-3.0", "copyleft", ["the GNU Lesser General Public License, version 3"]),
    ("AGPL-3.0", "copyleft", ["the GNU Affero General Public License, version 3"]),
    ("GFDL-1.3", "copyleft", ["the GNU Free Documentation License, version 1.3"]),
    (
        "CC0-1.0",
        "public_domain",
        ["CC0 1.0", "the Creative Commons Zero 1.0 Universal License"],
    ),
)

# Unversioned notices, which would otherwise be misclassified as the first version listed.
_LICENCE_FAMILIES = (
    ("Apache", "permissive", "the Apache License"),
    ("BSD", "permissive", "the BSD License"),
    ("MPL", "copyleft", "the Mozilla Public License"),
    ("GPL", "copyleft", "the GNU General Public License"),
    ("GPL", "copyleft", "the GNU GPL"),
    ("LGPL", "copyleft", "the GNU Lesser General Public License"),
    ("AGPL", "copyleft", "the GNU Affero General Public License"),
)

# Creative Commons licences: abbreviation, category and full name.
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
)

# Full texts of short licences and standard file headers of long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {kind} Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def standard_templates() -> list[LicenceTemplate]:
    """Return full texts, file headers, one-line notices and SPDX tags for common licences."""
    licence_names = list(_LICENCE_NAMES)
    for abbreviation, category, full_name in _CREATIVE_COMMONS:
        for version, scope in (
            ("2.0", "Generic"),
            ("3.0", "Unported"),
            ("4.0", "International"),
        ):
            notice_name = f"a Creative Commons {full_name} {version} {scope} License"
            names = [f"CC {abbreviation} {version}", notice_name]
            licence_names.append((f"CC-{abbreviation}-{version}", category, names))
    templates = [
        LicenceTemplate("MIT", "permissive", MIT),
        LicenceTemplate("ISC", "permissive", _ISC),
        LicenceTemplate("BSD-2-Clause", "permissive", _BSD.format(third_clause="")),
        LicenceTemplate(
            "BSD-3-Clause", "permissive", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)
        ),
        LicenceTemplate("Apache-2.0", "permissive", _APACHE),
        LicenceTemplate(
            "GPL-2.0", "copyleft", _GNU.format(kind="General", version="2")
        ),
        LicenceTemplate(
            "GPL-3.0", "copyleft", _GNU.format(kind="General", version="3")
        ),
        LicenceTemplate(
            "LGPL-2.1", "copyleft", _GNU.format(kind="Lesser General", version="2.1")
        ),
        LicenceTemplate(
            "LGPL-3.0", "copyleft", _GNU.format(kind="Lesser General", version="3")
        ),
        LicenceTemplate(
            "AGPL-3.0", "copyleft", _GNU.format(kind="Affero General", version="3")
        ),
        LicenceTemplate("MPL-2.0", "copyleft", _MOZILLA),
        LicenceTemplate("Unlicense", "public_domain", _UNLICENSE),
        LicenceTemplate("All-Rights-Reserved", "restricted", "All rights reserved."),
    ]
    for licence, category, names in licence_names:
        notices = [f"{prefix} {name}." for prefix in _NOTICE_PREFIXES for name in names]
        notices.append(f"SPDX-License-Identifier: {licence}")
        templates += [
            LicenceTemplate(licence, category, text, notice=True) for text in notices
        ]
    for family, category, name in _LICENCE_FAMILIES:
        notices = [f"{prefix} {name}." for prefix in _NOTICE_PREFIXES]
        templates += [
            LicenceTemplate(family, category, text, notice=True) for text in notices
        ]
    return templates
