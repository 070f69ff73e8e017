"""Built-in licence catalogue: published licence texts, standard headers and short notices."""

from collections.abc import Iterator
from itertools import product

# Published text of short licences, excluding the title and copyright line.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

# Standard headers that longer licences ask authors to add to their work.
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

LICENCE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
    "GPL-2.0": _GPL_HEADER.format(version=2),
    "GPL-3.0": _GPL_HEADER.format(version=3),
    "MPL-2.0": _MPL_HEADER,
}

# Precomputed licence_digest values for long licences: first the full published text, then the
# common variants that omit the appendix on how to apply the licence.
LICENCE_DIGESTS = {
    "Apache-2.0": (
        "46c5873a18595cb4528bc1040715fdcb",
        "a113de1ddc235b81140ac33ceccc4edb",
        "ed7cd2d94d2445641bbe005972e8bd2c",
    ),
    "CC0-1.0": ("129a99e9c94021299646293a8de916a3",),
    "GFDL-1.2": ("eea2a1da26985138a19b7e8d5ee5367a",),
    "GFDL-1.3": ("ebf187a9833b6464c06bccceec25fa4c",),
    "GPL-2.0": ("26b2bfb32c731688a49c7316842df11c", "fd91d034b9fea937f46ffc879550d057"),
    "GPL-3.0": ("7312f3b25a2a7da9019786a88c0179ab", "712d9e349c0ef20d8fffb9ba6f19cdad"),
    "LGPL-2.0": (
        "a6c71e468cb3a74b32d790234a6b452d",
        "1fc26f8c34fe8d0366dbad7bd2b98085",
    ),
    "LGPL-2.1": (
        "86d8dfebdf105230da0149a95ab44835",
        "cec1622275ab5e49efbec66d4548c0d6",
    ),
    "LGPL-3.0": ("45ec14853d944805ef573d0b3a40cda3",),
    "MPL-1.1": ("b36c414fb2d754d12bfdf019d530f6f4",),
    "MPL-2.0": ("229c8893de543577d6e0e57223457445",),
}

# Maps each SPDX identifier to its licence category, followed by any aliases.
_LICENCES = {
    "MIT": ("permissive",),
    "ISC": ("permissive",),
    "0BSD": ("permissive", "BSD Zero Clause"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "CC0-1.0": ("permissive", "CC0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, Version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, Version 1.3"),
    "MPL-1.1": (
        "copyleft",
        "Mozilla Public License 1.1",
        "Mozilla Public License, Version 1.1",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ),
    "GPL-2.0": ("copyleft", "GPLv2", "GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "GPLv3", "GNU General Public License, version 3"),
    "LGPL-2.0": ("copyleft", "GNU Library General Public License, version 2"),
    "LGPL-2.1": (
        "copyleft",
        "LGPLv2.1",
        "GNU Lesser General Public License, version 2.1",
    ),
    "LGPL-3.0": ("copyleft", "LGPLv3", "GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License, version 3"),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
}

_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")


def iter_known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``licence, terms, text`` for each short notice and licence text, titled or untitled."""
    yield "All-Rights-Reserved", "restricted", "All rights reserved."
    for licence, (category, *aliases) in _LICENCES.items():
        names = [
            f"{name}{suffix}"
            for name in (licence, *aliases)
            for suffix in ("", " License")
        ]
        variants = [
            f"SPDX-License-Identifier: {licence}",
            *(f"License: {name}" for name in names),
        ]
        variants += map(
            " ".join, product(_NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, names)
        )
        if licence in LICENCE_TEXTS:
            titles = (
                "",
                *names,
                f"The {licence} License",
                f"The {licence} License ({licence})",
            )
            variants += (title + LICENCE_TEXTS[licence] for title in titles)
        for variant in variants:
            yield licence, category, variant


def iter_known_digests() -> Iterator[tuple[str, str, str]]:
    """Yield ``licence, terms, digest`` for each licence text too long to embed in this module."""
    for licence, digests in LICENCE_DIGESTS.items():
        for digest in digests:
            yield licence, _LICENCES[licence][0], digest
