"""Text templates for detecting common licences. Add full licence texts through the ``templates`` parameter."""

from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"
PROPRIETARY = "LicenseRef-Proprietary"


class Template(NamedTuple):
    """An SPDX licence identifier and one reference text to match against."""

    license: str
    text: str


# Common licence names, keyed by SPDX identifier.
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "Artistic-1.0": ("Artistic License",),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "BUSL-1.1": ("Business Source License 1.1",),
    "CC-BY-3.0": ("Creative Commons Attribution 3.0 Unported License", "CC BY 3.0"),
    "CC-BY-4.0": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA-3.0": (
        "Creative Commons Attribution-ShareAlike 3.0 Unported License",
        "CC BY-SA 3.0",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "CDDL-1.0": ("Common Development and Distribution License, Version 1.0",),
    "EPL-1.0": ("Eclipse Public License v1.0",),
    "EPL-2.0": ("Eclipse Public License v2.0",),
    "EUPL-1.2": ("European Union Public Licence v1.2",),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-1.0": ("GNU General Public License, version 1",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License, version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, version 1.1",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "SSPL-1.0": ("Server Side Public License, version 1",),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
}

# Standard notices and grants, in their official wording.
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License,
or (at your option) any later version."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_ENDORSEMENT_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

NOTICES = (
    Template(
        "AGPL-3.0",
        GNU_NOTICE.format(name="GNU Affero General Public License", version="3"),
    ),
    Template("Apache-2.0", APACHE_NOTICE),
    Template("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    Template("BSD-3-Clause", BSD_CONDITIONS + BSD_ENDORSEMENT_CLAUSE + BSD_DISCLAIMER),
    Template(
        "GPL-2.0", GNU_NOTICE.format(name="GNU General Public License", version="2")
    ),
    Template(
        "GPL-3.0", GNU_NOTICE.format(name="GNU General Public License", version="3")
    ),
    Template("ISC", ISC_GRANT),
    Template(
        "LGPL-2.1",
        GNU_NOTICE.format(name="GNU Lesser General Public License", version="2.1"),
    ),
    Template(
        "LGPL-3.0",
        GNU_NOTICE.format(name="GNU Lesser General Public License", version="3"),
    ),
    Template("MIT", MIT_GRANT),
    Template("MPL-2.0", MPL_NOTICE),
    Template("Unlicense", UNLICENSE_GRANT),
)

# Titles of long licences, and distinctive paragraphs that identify short ones embedded in other text.
EXCERPTS = (
    Template(
        "AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"
    ),
    Template(
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    Template("Apache-2.0", "Apache License Version 2.0, January 2004"),
    Template("Artistic-1.0", 'The "Artistic License"'),
    Template("Artistic-2.0", "The Artistic License 2.0"),
    Template("BSD-2-Clause", BSD_DISCLAIMER),
    Template("BSD-3-Clause", BSD_ENDORSEMENT_CLAUSE),
    Template("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    Template("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    Template("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    Template("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    Template("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    Template("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    Template("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    Template(
        "LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"
    ),
    Template("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
)

TEMPLATES = (
    *NOTICES,
    *EXCERPTS,
    *(
        Template(identifier, f"{phrase} {name}")
        for identifier, names in NAMES.items()
        for name in names
        for phrase in ("This work is licensed under the", "Released under the")
    ),
    *(
        Template(identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in NAMES
    ),
    Template(ALL_RIGHTS_RESERVED, "All rights reserved."),
    Template(PROPRIETARY, "Proprietary and confidential."),
    Template(PROPRIETARY, "Confidential and proprietary."),
    Template(PROPRIETARY, "Unauthorized copying or distribution is prohibited."),
    Template(
        PROPRIETARY,
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
)
