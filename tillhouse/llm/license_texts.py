"""Built-in licence texts and notices, keyed by SPDX identifier.

For long licences, only the notices are included. To match them in full, pass a table of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# Standard texts of short licences and standard file headers of long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:"""
BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.""",
)
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""
GNU_LICENSES = {
    "GPL-2.0-or-later": ("General", "2"),
    "GPL-3.0-or-later": ("General", "3"),
    "LGPL-2.1-or-later": ("Lesser General", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General", "3"),
    "AGPL-3.0-or-later": ("Affero General", "3"),
}

LICENSE_TEXTS = {
    "MIT": MIT,
    "ISC": f"{ISC_GRANT}, {ISC_CONDITION}\n\n{ISC_DISCLAIMER}",
    "0BSD": f"{ISC_GRANT}.\n\n{ISC_DISCLAIMER}",
    "Zlib": ZLIB,
    "Apache-2.0": APACHE_HEADER,
    "MPL-2.0": MPL_HEADER,
    "LicenseRef-all-rights-reserved": "All rights reserved.",
}

# Licence names as they appear in titles and notices.
LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "Zlib": ["zlib License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2"],
    "GPL-3.0-only": ["GNU General Public License, version 3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
} | {
    f"CC-{terms}-4.0": [f"CC {terms} 4.0"]
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
}

# Opening phrases of one-line licence notices.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield `(license_id, text)` for each licence text (with and without a title), notice and SPDX tag."""
    for license_id, license_text in _iter_license_texts():
        yield from (
            (license_id, f"{title}\n{license_text}")
            for title in ("", *_get_titles(license_id))
        )
    for license_id in (*LICENSE_NAMES, *GNU_LICENSES):
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        yield from (
            (license_id, " ".join(notice))
            for notice in product(NOTICE_PREFIXES, _get_titles(license_id))
        )


def _get_titles(license_id: str) -> list[str]:
    return [
        article + name
        for name in LICENSE_NAMES.get(license_id, ())
        for article in ("", "the ")
    ]


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    yield from LICENSE_TEXTS.items()
    # In a source file, the first paragraph is enough to identify the header.
    yield "Apache-2.0", APACHE_HEADER.partition("\n\n")[0]
    for n_clauses, marker in product((2, 3), ("{}.", "*")):
        clauses = (
            f"{marker.format(number)} {clause}"
            for number, clause in enumerate(BSD_CLAUSES[:n_clauses], 1)
        )
        yield f"BSD-{n_clauses}-Clause", "\n".join(
            [BSD_GRANT, *clauses, BSD_DISCLAIMER]
        )
    for (license_id, (name, version)), work in product(
        GNU_LICENSES.items(), ("program", "library")
    ):
        yield license_id, GNU_HEADER.format(work=work, name=name, version=version)
