"""Texts of well-known open licences, as their owners publish them, and the
short notices by which works name a licence.  Long texts are in ``texts``, one
file per licence identifier."""

import re
from importlib.resources import files

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
ZERO_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."""
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""



def _with_bullets(text: str) -> list[str]:
    """``text``, and the same with its numbered conditions as a plain list."""
    return [text, re.sub(r"(?m)^[0-9]\. ", "* ", text)]


SHORT = {
    "MIT": [MIT_GRANT],
    "ISC": [ISC_GRANT + "\n\n" + ISC_DISCLAIMER, ISC_GRANT.replace("and/or", "and") + "\n\n" + ISC_DISCLAIMER],
    "0BSD": [ZERO_GRANT + "\n\n" + ISC_DISCLAIMER],
    "BSD-2-Clause": _with_bullets(BSD_GRANT + "\n\n" + BSD_DISCLAIMER),
    "BSD-3-Clause": _with_bullets(BSD_GRANT + "\n\n" + BSD_NAMES + "\n\n" + BSD_DISCLAIMER),
    "Zlib": [ZLIB],
}

# Headings that stand before a text, or in place of its own.
HEADINGS = {
    "MIT": ["MIT", "MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "License", "(MIT)"],
    "ISC": ["ISC", "ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)", "License"],
    "0BSD": ["0BSD", "BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)", "License"],
    "BSD-2-Clause": [
        "BSD 2-Clause License", "The BSD 2-Clause License", "BSD-2-Clause", "Simplified BSD License", "FreeBSD License",
        'BSD 2-Clause "Simplified" License', "BSD License", "The BSD License", "License",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License", "The BSD 3-Clause License", "BSD-3-Clause", "New BSD License", "The New BSD License",
        'BSD 3-Clause "New" or "Revised" License', "Modified BSD License", "Revised BSD License", "BSD License",
        "The BSD License", "Software License Agreement (BSD License)", "License",
    ],
    "Zlib": ["zlib License", "The zlib License", "zlib/libpng License", "The zlib/libpng License", "License"],
    "Unlicense": ["The Unlicense", "Unlicense", "The Unlicense (Unlicense)"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    "OFL-1.1": [
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.\n"
        f"This license is copied below, and is also available with a FAQ at: {url}"
        for url in ("http://scripts.sil.org/OFL", "https://openfontlicense.org")
    ],
}

# Where long texts may end: with the terms, or with advice on their use.
ENDINGS = {
    "Apache-2.0": ["END OF TERMS AND CONDITIONS", "APPENDIX: How to apply"],
    "GPL-2.0": ["END OF TERMS AND CONDITIONS", "How to Apply These Terms"],
    "GPL-3.0": ["END OF TERMS AND CONDITIONS", "How to Apply These Terms"],
    "LGPL-2.1": ["END OF TERMS AND CONDITIONS", "How to Apply These Terms"],
}

# The names by which notices call a licence.
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
NAMES = {
    "MIT": ["MIT", "MIT License", "MIT License (MIT)"],
    "ISC": ["ISC", "ISC License"],
    "0BSD": ["0BSD", "BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD-2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD-3-Clause", "BSD-3-Clause License", "New BSD License", "Modified BSD License"],
    "Zlib": ["zlib", "zlib License"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["BSL-1.0", "Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "Apache-2.0": [
        "Apache-2.0", "Apache 2.0", "Apache 2", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License",
        "Apache License, Version 2.0", "Apache License v2.0", "Apache Software License 2.0", "Apache Software License, Version 2.0",
    ],
    "MPL-2.0": ["MPL-2.0", "MPL 2.0 License", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["CC0-1.0", "CC0", "CC0 1.0 Universal", "CC0 1.0 License", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    "OFL-1.1": ["OFL-1.1", "SIL Open Font License 1.1", "SIL Open Font License, Version 1.1"],
} | {
    f"{short}-{version}": [
        name for v in ([version, version[:-2]] if version.endswith(".0") else [version]) for name in (
            f"{short} {v}", f"{short}v{v}", f"{short} v{v}", f"{short}-{v} License", f"{short}v{v} License", f"{short} {v}-only", f"{short} {v}-or-later",
            *(f"{gnu}{title}{how}" for gnu in ("GNU ", "") for title in (long, f"{long} ({short})")
              for how in (f" {v}", f", version {v}", f" v{v}", f", version {v} or later", f", version {v} or any later version")),
        )
    ]
    for short, long in _GNU.items() for version in ("2.0", "2.1", "3.0")
    if (short, version) in {("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")}
} | {
    f"CC-{short}-{version}": [
        name + end for name in (
            f"CC {short} {version}", f"Creative Commons {short} {version}", f"Creative Commons {long} {version}",
            f"Creative Commons {long} {version} International", f"Creative Commons {long} {version} Unported",
            f"Creative Commons {long} {version} International (CC {short} {version})",
        ) for end in ("", " License")
    ]
    for short, long in _CC.items() for version in ("2.0", "2.5", "3.0", "4.0")
}


def _long_texts() -> dict[str, list[str]]:
    found = {}
    for file in files(__package__).joinpath("texts").iterdir():
        text = file.read_text("utf-8")
        licence = file.name.removesuffix(".txt")
        ends = [text.rindex(mark) for mark in ENDINGS.get(licence, [])]
        found[licence] = [text, *(text[:end] for end in ends)]
        if ends:
            found[licence].append(text[: ends[0]] + ENDINGS[licence][0])
        # Copies made from web pages have lost the letters of lists.
        found[licence] += [plain for t in found[licence] if (plain := re.sub(r"(?m)^( *)\([a-z]\) ", r"\1", t)) != t]
    return found


def known() -> list[tuple[str, str]]:
    """Licence identifier and text; one licence has several texts."""
    out = []
    for licence, texts in (SHORT | _long_texts()).items():
        heads = [way + head + "\n\n" for head in HEADINGS.get(licence, []) for way in ("", "Licensed under the ", "Released under the ", "This software is released under the ")]
        out += [(licence, head + text) for text in texts for head in ["", *heads]]
    return out + [(licence, f"Licensed under {name}") for licence, names in NAMES.items() for name in names]
