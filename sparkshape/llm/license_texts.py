"""Texts of common licences and the notices by which works name them, by SPDX identifier.

Long texts are files in ``known_licenses``, named by identifier. A GNU text alone
doesn't say whether later versions are allowed, so it has the identifier with "only".
"""

from __future__ import annotations

from importlib.resources import files

# Notices: sentences that put a work under a licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use '
        "this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
]

GNU_LICENSES = [
    ("GPL", "General", ("1", "2", "3")),
    ("LGPL", "Library General", ("2",)),
    ("LGPL", "Lesser General", ("2.1", "3")),
    ("AGPL", "Affero General", ("3",)),
]


def gnu_notices() -> list[tuple[str, str]]:
    """The sentence that puts a program under a GNU licence, for each licence, version and usual wording."""
    found = []
    for short, name, versions in GNU_LICENSES:
        for version in versions:
            number = version if "." in version else f"{version}.0"
            for work in ("program", "library", "file", "software"):
                start = (
                    f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
                    "Public License as published by the Free Software Foundation"
                )
                later = "(at your option) any later version."
                found += [
                    (f"{short}-{number}-or-later", f"{start}; either version {version} of the License, or {later}"),
                    (f"{short}-{number}-only", f"{start}; version {version} of the License."),
                    (f"{short}-{number}-only", f"{start}, version {version}."),
                ]
    return found


def beginnings(notice: str) -> list[str]:
    """A notice up to each of its sentence ends, since a line may end at any of them."""
    sentences = notice.split(". ")
    return [". ".join(sentences[:n]) for n in range(1, len(sentences) + 1)]


def known_licenses() -> list[tuple[str, str]]:
    """Every known text and notice with its identifier."""
    found = list(TEXTS)
    for file in sorted(files(__package__).joinpath("known_licenses").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        found.append((name, text))
        # Many copies end before the advice on how to apply the licence.
        end = "END OF TERMS AND CONDITIONS"
        if end in text:
            terms = text[: text.index(end)]
            found += [(name, terms), (name, terms + end)]
    identifiers = sorted({name for name, _ in [*found, *NOTICES, *gnu_notices()]})
    found += [(name, f"SPDX-License-Identifier: {name}") for name in identifiers]
    return found + [(name, part) for name, notice in [*NOTICES, *gnu_notices()] for part in beginnings(notice)]

WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""

MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""

ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

TEXTS = [
    ("MIT", MIT_GRANT + WARRANTY),
    ("MIT", "MIT License\n" + MIT_GRANT + WARRANTY),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.\n" + ISC_WARRANTY,
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted.\n" + ISC_WARRANTY,
    ),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_WARRANTY),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES + BSD_WARRANTY),
]

# Spellings that make no difference to a licence, each with the one to use instead.
EQUAL_SPELLINGS = [
    ("https", "http"),
    ("acknowledgement", "acknowledgment"), ("authorisation", "authorization"), ("authorised", "authorized"),
    ("cancelled", "canceled"), ("copyright owner", "copyright holder"), ("copyright owners", "copyright holders"),
    ("favour", "favor"), ("fulfil", "fulfill"), ("honour", "honor"), ("initialise", "initialize"),
    ("judgement", "judgment"), ("labour", "labor"), ("licence", "license"), ("licenced", "licensed"),
    ("non commercial", "noncommercial"), ("non infringement", "noninfringement"), ("organisation", "organization"),
    ("per cent", "percent"), ("programme", "program"), ("recognised", "recognized"), ("sub license", "sublicense"),
    ("sublicence", "sublicense"), ("utilise", "utilize"), ("whilst", "while"), ("wilful", "willful"),
]
