"""Notices by which public licenses are recognised in text: SPDX ids, long wordings and short names."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the "
_FSF = "as published by the Free Software Foundation"
_GNU_NAMES = {"GPL-1.0": "GNU General Public License", "GPL-2.0": "GNU General Public License", "GPL-3.0": "GNU General Public License",
              "LGPL-2.0": "GNU Library General Public License", "LGPL-2.1": "GNU Lesser General Public License",
              "LGPL-3.0": "GNU Lesser General Public License", "AGPL-3.0": "GNU Affero General Public License"}


def _gnu_texts() -> Iterator[tuple[str, str]]:
    for license_id, name in _GNU_NAMES.items():
        number = license_id.split("-")[1].removesuffix(".0")
        yield f"{license_id}-or-later", f"{_GNU}[{name}] {_FSF}, either [version {number} of] the License, or (at your option) [any later version]."
        yield f"{license_id}-only", f"{_GNU}[{name}] {_FSF[:-10]}[Foundation, version {number} of] the License."
        yield f"{license_id}-only", f"{_GNU}[{name}, version {number}, as published] {_FSF[13:]}."


_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. [Redistributions in binary form] must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so"""

#: Words in square brackets tell a license from others of similar wording: a passage without them does not match.
LICENSE_TEXTS = (
    ("MIT", f"""{_MIT}, subject to the following conditions: The above copyright notice and this permission notice
[shall be included in] all copies or substantial portions of the Software."""),
    ("MIT-0", f"{_MIT}."),
    ("Apache-2.0", """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    *_gnu_texts(),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"""{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse or promote] products derived from this software without specific prior written permission."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, [provided that the above copyright notice] and this permission notice appear in all copies."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
[granted. The software is provided] "as is" and the author disclaims all warranties"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the [Eclipse Public License
2.0] which is available at http://www.eclipse.org/legal/epl-2.0"""),
    ("EPL-1.0", """All rights reserved. This program and the accompanying materials are made available under the terms of the
[Eclipse Public License v1.0] which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"""),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights
to this software to the public domain worldwide. This software is distributed without any warranty."""),
    ("CC0-1.0", "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means."""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions: The origin of this software must not be
misrepresented; you must not claim that you wrote the original software."""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software, and to prepare derivative works of the Software"""),
)

_GAP = r"[^0-9a-z\x80-\U0010ffff]"
_END = r"(?![0-9a-z\x80-\U0010ffff])"


def _pattern(text: str) -> re.Pattern:
    """A space stands for any characters between words, and ``~`` for those or none."""
    return re.compile(text.replace(" ", f"{_GAP}+").replace("~", f"{_GAP}*"), re.IGNORECASE)


_LICENSE = "(?: (?:public )?licen[sc]es?)?"
_VERSION = r"(?:~(?:version |v\.?~)?(?P<v>[1-9](?:\.[0-9])?)" + _END + ")?"
_LATER = r"(?P<later>\+|~ or(?: at your option)?(?: any)? (?:later|newer|higher)(?: versions?)?" + _END + ")?"


def _number(found: re.Match, group: str = "v") -> str | None:
    v = found[group]
    return v and (v if "." in v else f"{v}.0")


def _versioned(name: str) -> Callable[[re.Match], str]:
    """A license named without its version has no SPDX id of its own."""
    return lambda found: f"{name}-{_number(found)}" if found["v"] else f"LicenseRef-{name}"


def _gnu(found: re.Match) -> str:
    kind = (found["kind"] or found["short"] or "")[:1].lower()
    name = {"l": "LGPL", "a": "AGPL"}.get(kind, "GPL")
    number = _number(found) or _number(found, "before")
    if not number:  # without a version, any published one may be chosen
        return {"LGPL": "LGPL-2.0", "AGPL": "AGPL-3.0"}.get(name, "GPL-1.0") + "-or-later"
    return f"{name}-{number}-{'or-later' if found['later'] or found['sooner'] else 'only'}"


def _creative_commons(found: re.Match) -> str:
    terms = re.sub("[^a-z]", "", found["terms"].lower())
    name = "CC-BY" + "".join(f"-{code}" for code, word in (("NC", "noncommercial|nc"), ("SA", "sharealike|sa$"), ("ND", "noderiv|nd$")) if re.search(word, terms))
    return f"{name}-{_number(found)}" if found["v"] else f"LicenseRef-{name}"


#: Names of licenses and the SPDX id that each stands for; the first that fits counts.
LICENSE_NAMES = tuple((_pattern(text + _END), name if callable(name) else lambda found, name=name: name) for text, name in (
    (f"MIT(?: no attribution| 0){_LICENSE}", "MIT-0"),
    (f"(?:MIT(?: X11)?|Expat){_LICENSE}", "MIT"),
    (f"Apache(?: software)?{_LICENSE}{_VERSION}{_LICENSE}", _versioned("Apache")),
    (r"(?:version (?P<before>[1-9](?:\.[0-9])?)(?P<sooner> or(?: at your option)?(?: any)? later(?: version)?)? of the )?(?:GNU )?"
     r"(?:(?:(?P<kind>lesser|library|affero) )?general public licen[sc]e(?: [al]?gpl(?=[^a-z]|v[0-9]))?|(?P<short>[al]?gpl))"
     + _VERSION + r"(?: only)?" + _LATER + _LICENSE, _gnu),
    (f"(?:BSD 2 clause|2 clause BSD|two clause BSD|simplified BSD|FreeBSD)(?: \"?simplified\"?)?{_LICENSE}", "BSD-2-Clause"),
    (f"(?:BSD 3 clause|3 clause BSD|three clause BSD|(?:new|modified|revised) BSD)(?: \"?(?:new|revised)(?: or revised)?\"?)?{_LICENSE}", "BSD-3-Clause"),
    (f"(?:BSD 4 clause|4 clause BSD|original BSD){_LICENSE}", "BSD-4-Clause"),
    (f"(?:0BSD|(?:BSD )?zero clause(?: BSD)?){_LICENSE}", "0BSD"),
    (f"BSD{_LICENSE}", "LicenseRef-BSD"),
    (f"ISC{_LICENSE}", "ISC"),
    (f"(?:Mozilla public licen[sc]e|MPL){_VERSION}{_LICENSE}", _versioned("MPL")),
    (f"(?:Eclipse public licen[sc]e|EPL){_VERSION}{_LICENSE}", _versioned("EPL")),
    (f"(?:European union public licen[sc]e|EUPL){_VERSION}{_LICENSE}", _versioned("EUPL")),
    (f"(?:common development and distribution licen[sc]e|CDDL){_VERSION}{_LICENSE}", _versioned("CDDL")),
    (f"Artistic{_LICENSE}{_VERSION}", _versioned("Artistic")),
    (f"(?:Creative commons (?:zero|CC0)|CC0)(?: (?:version |v)?1\\.0)?(?: universal)?(?: public domain dedication)?{_LICENSE}", "CC0-1.0"),
    (r"(?:Creative commons|CC)(?P<terms> (?:attribution|by)(?: (?:non~commercial|nc))?(?: (?:share~alike|sa|no~deriv(?:ative)?s?(?: works)?|nd))?)"
     + _LICENSE + _VERSION + "(?: (?:international|unported|generic))?" + _LICENSE, _creative_commons),
    (f"Unlicense{_LICENSE}", "Unlicense"),
    (f"zlib{_LICENSE}", "Zlib"),
    (f"(?:Boost software licen[sc]e|BSL)(?: (?:version |v)?1\\.0)?{_LICENSE}", "BSL-1.0"),
    ("(?:WTFPL|do what the fuck you want to public licen[sc]e)", "WTFPL"),
))

#: Words after which a name is a notice and not just a mention.
_LEAD = _pattern(r"(?:(?:[a-z]+ )?under(?: (?:either|both)(?: of)?)?(?: (?:the|an?))?(?: (?:terms|conditions)(?: and conditions)? of(?: (?:the|an?|either|both))*)? "
                 r"|SPDX licen[sc]e identifier |licen[sc]e\s*[:=]~)")
_VERBS = re.compile(r"(?:(?:re|sub|dual|multi)?-?licen[sc](?:ed|able)|(?:re)?distribut(?:ed|able)|released|published|available|provided|covered|offered|shared|issued|"
                    r"open-?sourced|is|are|falls?|comes?)(?![a-z])", re.IGNORECASE)
_AND = _pattern(r" (?:and or|and|or)(?: (?:under|the|an?|terms of))* ")
#: The words, one of which every lead has, and how many words before and after it can belong to a notice.
LEAD_WORDS, BEFORE, AFTER = ("under", "identifier", "license", "licence"), 2, 40


def named_licenses(text: str, start: int) -> Iterator[tuple[str, int, int]]:
    """SPDX id, start and end of each license that a notice starting at ``start`` names."""
    lead = _LEAD.match(text, start)
    if not lead or ("under" in lead[0].lower() and not _VERBS.match(text, start)):
        return
    at = lead.end()
    while True:
        hit = next(((found, name) for pattern, name in LICENSE_NAMES if (found := pattern.match(text, at))), None)
        if not hit:
            return
        yield hit[1](hit[0]), start, hit[0].end()
        more = _AND.match(text, hit[0].end())
        if not more:
            return
        start = at = more.end()
