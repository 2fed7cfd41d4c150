"""Known licence texts and notices by SPDX identifier, as published.

Longer texts are files in ``spdx``, named by their identifier. The texts of a
GNU licence say nothing about later versions, so they count as ``-only``.
"""

import re
from collections.abc import Iterator
from importlib.resources import files

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_BOOST = """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
http://www.boost.org/LICENSE_1_0.txt)"""

#: Names that one-line notices use.
_NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "Apache-2.0": ["Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "MPL-2.0": ["MPL 2.0", "Mozilla Public 2.0"],
    "BSL-1.0": ["Boost Software"],
    "Zlib": ["zlib"],
}

_GNU = {
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _full_texts() -> Iterator[tuple[str, str]]:
    """Published texts, also without the advice that follows their terms, with bullets for numbers, and with a title."""
    for file in sorted(files(__package__).joinpath("spdx").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        yield name, text
        terms, end, advice = text.partition("END OF TERMS AND CONDITIONS")
        if advice:
            yield from ((name, terms), (name, terms + end))
        if name.startswith("BSD-"):
            for body in (text, re.sub(r"(?m)^ *\d\. ", "* ", text)):
                yield from ((name, body), (name, f"BSD {name[4]}-Clause License\n\n{body}"))
        if name == "Zlib":
            yield name, f"zlib License\n\n{text}"


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """The grant that source files carry, alone and with the paragraphs that usually follow it."""
    for short, (title, versions) in _GNU.items():
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            yield f"{name}-only", f"This work is licensed under the GNU {title}, version {version}."
            for work in ("program", "library", "software", "file"):
                start = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free Software Foundation"
                rest = (
                    f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                    f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {title} for more details."
                )
                copy = f"You should have received a copy of the GNU {title} along with this {work}"
                address = "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
                for suffix, grant in (
                    ("or-later", f"{start}, either version {version} of the License, or (at your option) any later version."),
                    ("or-later", f"{start}; either version {version} of the License, or any later version."),
                    ("only", f"{start}, version {version} of the License."),
                    ("only", f"{start}, version {version}."),
                ):
                    yield f"{name}-{suffix}", grant
                    yield f"{name}-{suffix}", f"{grant}\n{rest}"
                    for where in ("see <http://www.gnu.org/licenses/>", address):
                        yield f"{name}-{suffix}", f"{grant}\n{rest}\n{copy}. If not, {where}."


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, title in _CREATIVE_COMMONS.items():
        name = f"CC-{short}-4.0"
        yield name, f"Licensed under CC {short} 4.0."
        yield name, f"This work is licensed under CC {short} 4.0."
        for article in ("a", "the"):
            notice = f"This work is licensed under {article} Creative Commons {title} 4.0 International License."
            view = f"To view a copy of this license, visit http://creativecommons.org/licenses/{short.lower()}/4.0/"
            yield from ((name, notice), (name, f"{notice} {view}"), (name, f"{notice} {view}."))
            yield name, f"{notice} {view} or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."


def _all_texts() -> Iterator[tuple[str, str]]:
    for name, text in (("MIT", _MIT), ("ISC", _ISC)):
        yield name, text
        for title in (f"{name} License", f"The {name} License", f"The {name} License ({name})"):
            yield name, f"{title}\n\n{text}"
    free = _ISC.replace(", provided that the above copyright notice and this permission notice appear in all copies", "")
    yield from (("0BSD", free), ("0BSD", f"BSD Zero Clause License\n\n{free}"))
    yield from (("Apache-2.0", _APACHE), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."))
    yield from (("MPL-2.0", _MPL), ("BSL-1.0", _BOOST))
    for name, spoken in _NAMES.items():
        for verb in ("Released", "Licensed", "Distributed"):
            yield from ((name, f"{verb} under the {x} License.") for x in spoken)
    yield from _full_texts()
    yield from _gnu_notices()
    yield from _creative_commons_notices()


def _with_tags(texts: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The texts, and for each identifier the tag that source files carry."""
    return texts + [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in texts})]


LICENCE_TEXTS = _with_tags(list(dict.fromkeys(_all_texts())))
