"""Text templates for detecting common licences, keyed by SPDX identifier.

Each licence has one-line notices generated from its names, plus its published header or text. Long
licences are represented by their title and standard header, both of which appear in the full text.
GNU headers are included both in full and as their first paragraph, which is often quoted alone.
"""

_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This text is available under the {}.",
    "This project is distributed under the terms of the {}.",
)

_LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "MPL 2.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "EPL 2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3", "GNU GPL v3"),
    "LGPL-2.1": (
        "GNU Lesser General Public License, version 2.1",
        "LGPLv2.1",
        "GNU LGPL v2.1",
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License, version 3",
        "LGPLv3",
        "GNU LGPL v3",
    ),
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "AGPLv3",
        "GNU AGPL v3",
    ),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0 Universal"),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_EPL = """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""

_GNU = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

_GNU_CLOSING = """This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for
more details.

You should have received a copy of the GNU {kind} Public License along with this {work}{source}"""

_GNU_SOURCES = (
    ". If not, see <https://www.gnu.org/licenses/>.",
    "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "; if not, write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
)

_UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""


def _build_gnu_headers(
    default_work_type: str, license_kind: str, version: str
) -> tuple[str, ...]:
    """Return the first paragraph of a GNU header, followed by every variant of the full header.

    Every licence gets every variant; otherwise a matching address would outweigh the licence name and version.
    """
    full_headers = (
        f"{_GNU.format(work_type, license_kind, version)}\n\n{_GNU_CLOSING.format(work=work_type, kind=license_kind, source=source)}"
        for work_type in ("program", "library")
        for source in _GNU_SOURCES
    )
    return (_GNU.format(default_work_type, license_kind, version), *full_headers)


PUBLISHED_TEXTS = {
    "MIT": (_MIT,),
    "ISC": (_ISC,),
    "BSD-2-Clause": (_BSD.format(""),),
    "BSD-3-Clause": (_BSD.format(_NO_ENDORSEMENT),),
    "Apache-2.0": (
        _APACHE,
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "MPL-2.0": (_MPL,),
    "EPL-2.0": (_EPL,),
    "GPL-2.0": (
        *_build_gnu_headers("program", "General", "2"),
        "GNU General Public License Version 2, June 1991",
    ),
    "GPL-3.0": (
        *_build_gnu_headers("program", "General", "3"),
        "GNU General Public License Version 3, 29 June 2007",
    ),
    "LGPL-2.1": (
        *_build_gnu_headers("library", "Lesser General", "2.1"),
        "GNU Lesser General Public License Version 2.1, February 1999",
    ),
    "LGPL-3.0": (
        *_build_gnu_headers("library", "Lesser General", "3"),
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ),
    "AGPL-3.0": (
        *_build_gnu_headers("program", "Affero General", "3"),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ),
    "Unlicense": (_UNLICENSE,),
    "CC0-1.0": ("CC0 1.0 Universal",),
}

TEMPLATES = {
    identifier: (
        *PUBLISHED_TEXTS.get(identifier, ()),
        f"SPDX-License-Identifier: {identifier}",
        *(notice.format(name) for name in names for notice in _NOTICE_TEMPLATES),
    )
    for identifier, names in _LICENSE_NAMES.items()
} | {"LicenseRef-All-Rights-Reserved": ("All rights reserved.",)}
