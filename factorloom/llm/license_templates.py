"""Standard notices and full texts of common licenses, keyed by SPDX identifier."""

from importlib.resources import files

# A text that reserves all rights and names no license.
PROPRIETARY = "LicenseRef-Proprietary"
# Terms that are declared but not recognized. They are inherited like any other license.
UNRECOGNIZED = "NOASSERTION"

# Keywords that identify a license family, and qualifiers that distinguish its variants.
FAMILY_WORDS = frozenset(
    "mit isc bsd apache mozilla mpl gnu gpl lgpl agpl eclipse epl artistic cc cc0 commons zlib unlicense".split()
)
QUALIFIERS = frozenset(
    "lesser affero documentation nc nd sa noncommercial noderivatives noderivs sharealike".split()
)
# Each of these licenses extends the previous one with an additional clause.
EXTENDED = ("BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause")

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions:"""
_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
    IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
    SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
    FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
    DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
    CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used
    to endorse or promote products derived from this software without specific prior written permission."""
_BSD_AUTHOR_ENDORSEMENT = """The name of the author may not be used to endorse or promote products derived from this
    software without specific prior written permission."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the organization."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
    ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _one_line_notices(*names: str) -> tuple[str, ...]:
    """Build the common one-line notices for each license name."""
    prefixes = (
        "",
        "License: ",
        "Licensed under the ",
        "Released under the ",
        "This work is licensed under the ",
    )
    return tuple(prefix + name for name in names for prefix in prefixes)


def _gnu_notices(name: str, acronym: str, version: str) -> tuple[str, ...]:
    header = f"""This program is free software: you can redistribute it and/or modify it under the terms of the
        {name} as published by the Free Software Foundation, either version {version} of the License, or (at your
        option) any later version."""
    return (
        *_one_line_notices(
            f"{name}, version {version}",
            f"{acronym} {version} License",
            f"GNU {acronym} {version}",
        ),
        header,
    )


def _creative_commons_notices(code: str, terms: str) -> tuple[str, ...]:
    return _one_line_notices(
        f"CC {code} 4.0", f"Creative Commons {terms} 4.0 International License"
    )


TEMPLATES = {
    "MIT": (*_one_line_notices("MIT License"), "License: MIT", _MIT_GRANT),
    "ISC": (*_one_line_notices("ISC License"), "License: ISC", _ISC_GRANT),
    "BSD-2-Clause": (
        *_one_line_notices("BSD 2-Clause License", "2-Clause BSD License"),
        _BSD_CONDITIONS,
    ),
    "BSD-3-Clause": (
        *_one_line_notices("BSD 3-Clause License", "3-Clause BSD License"),
        _BSD_ENDORSEMENT,
        _BSD_AUTHOR_ENDORSEMENT,
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    ),
    "BSD-4-Clause": (*_one_line_notices("BSD 4-Clause License"), _BSD_ADVERTISING),
    "Apache-2.0": (
        *_one_line_notices("Apache License, Version 2.0", "Apache 2.0 License"),
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    "MPL-1.1": _one_line_notices("Mozilla Public License, Version 1.1"),
    "MPL-2.0": (
        *_one_line_notices("Mozilla Public License, Version 2.0", "MPL 2.0 License"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL-1.0": _one_line_notices("Eclipse Public License 1.0"),
    "EPL-2.0": _one_line_notices("Eclipse Public License 2.0"),
    "GPL-1.0": _gnu_notices("GNU General Public License", "GPL", "1"),
    "GPL-2.0": _gnu_notices("GNU General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_notices("GNU General Public License", "GPL", "3"),
    "LGPL-2.0": _gnu_notices("GNU Library General Public License", "LGPL", "2"),
    "LGPL-2.1": _gnu_notices("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_notices("GNU Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": _gnu_notices("GNU Affero General Public License", "AGPL", "3"),
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": _one_line_notices("CC0 1.0 Universal"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    PROPRIETARY: ("All rights reserved.", "Copyright. All rights reserved."),
}


def load_full_texts() -> dict[str, str]:
    """Load the full text of each license. Long texts are stored in ``license_texts``, as published upstream."""
    text_files = (files("factorloom.llm") / "license_texts").iterdir()
    return {
        file.name.removesuffix(".txt"): file.read_text("utf-8") for file in text_files
    } | {
        "MIT": f"{_MIT_GRANT} {_MIT_CONDITIONS}",
        "ISC": f"{_ISC_GRANT} {_ISC_DISCLAIMER}",
        "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
        "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        "BSD-4-Clause": f"{_BSD_CONDITIONS} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    }
