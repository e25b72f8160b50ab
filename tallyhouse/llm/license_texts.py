"""Texts by which licenses are known: short notices, file headers and whole licenses.

``NOTICES`` has them by name: ``MIT`` is a sentence that names the license, ``GPL-3.0-short`` a
shorter one, ``MIT-title`` its name alone, ``MIT-tag`` a tag for tools, ``MPL-2.0-header`` the
header of a file under it, ``MIT-text`` the license itself. ``TELLING`` has the phrases
that tell a text from those of other licenses.
"""

from __future__ import annotations

from importlib.resources import files

PUBLIC = "GNU {}General Public License"
GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the "
    "Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details."
)
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Name to the text and its telling phrases.
SENTENCES = {
    "MIT": ("Released under the MIT License.", "MIT License"),
    "BSD": ("Released under the BSD License.", "BSD License"),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", "BSD 2-Clause"),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", "BSD 3-Clause"),
    "ISC": ("Released under the ISC License.", "ISC License"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0"),
    "MPL-2.0": ("Licensed under the Mozilla Public License, Version 2.0.", "Mozilla Public License, Version 2.0"),
    "EPL-2.0": ("Licensed under the Eclipse Public License, Version 2.0.", "Eclipse Public License, Version 2.0"),
    **{name: (f"This work is licensed under the {PUBLIC.format(kind)}, version {version}.", PUBLIC.format(kind), f"version {version}")
       for name, (kind, version) in GNU.items()},
    **{f"CC-{kind}-4.0": (f"Licensed under CC {kind} 4.0.", f"CC {kind} 4.0") for kind in COMMONS},
}
#: The same without the word "version", as most readme files have it.
SHORT = {
    "Apache-2.0": ("Licensed under the Apache License 2.0.", "Apache License 2.0"),
    "MPL-2.0": ("Licensed under the Mozilla Public License 2.0.", "Mozilla Public License 2.0"),
    "EPL-2.0": ("Licensed under the Eclipse Public License 2.0.", "Eclipse Public License 2.0"),
    **{name: (f"Licensed under the {PUBLIC.format(kind)} v{version}.", f"{PUBLIC.format(kind)} v{version}") for name, (kind, version) in GNU.items()},
}
#: Titles that stand for the license on a line of their own.
BARE = {"MIT": "MIT License", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License",
        "Apache-2.0": "Apache License 2.0"}
HEADERS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.", "Apache License, Version 2.0"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", "Mozilla Public License, v. 2.0"),
    **{name: (GNU_HEADER.format(PUBLIC.format(kind), version), f"{PUBLIC.format(kind)} as published", f"version {version} of the License")
       for name, (kind, version) in GNU.items()},
    **{f"CC-{kind}-4.0": (f"This work is licensed under a Creative Commons {title} 4.0 International License.", f"Commons {title} 4.0")
       for kind, title in COMMONS.items()},
}
#: Whole licenses lie in ``licenses/``. Titles tell versions apart, and conditions the licenses without a title.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "Artistic-1.0": "The intent of this document is to state the conditions under which a Package may be copied",
    "BSD-2-Clause": "Redistributions in binary form must reproduce the above copyright notice",
    "BSD-3-Clause": "may be used to endorse or promote products derived from this software",
    "BSL-1.0": "Boost Software License",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International Public License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "ISC": "provided that the above copyright notice and this permission notice appear in all copies",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MIT": "The above copyright notice and this permission notice shall be included in all copies",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "NCSA": "may be used to endorse or promote products derived from this Software",
    "OFL-1.1": "SIL Open Font License Version 1.1",
    "Unlicense": "free and unencumbered software released into the public domain",
    "Zlib": "Altered source versions must be plainly marked as such",
}
TEXTS = {name: ((files(__package__) / "licenses" / f"{name}.txt").read_text(encoding="utf-8"), title) for name, title in TITLES.items()}

#: Tags by which tools know the license of a file.
TAGS = {name: (f"SPDX-License-Identifier: {name}", f"Identifier: {name}") for name in SENTENCES | TITLES if name != "BSD"}

KINDS = {"short": SHORT, "title": {name: (title, title) for name, title in BARE.items()}, "tag": TAGS, "header": HEADERS, "text": TEXTS}
KNOWN = SENTENCES | {f"{name}-{kind}": own for kind, notices in KINDS.items() for name, own in notices.items()}
NOTICES = {name: own[0] for name, own in KNOWN.items()}
TELLING = {name: own[1:] for name, own in KNOWN.items()}
