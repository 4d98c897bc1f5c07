"""Standard notices and typical license statements for common licenses, keyed by SPDX identifier."""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_STATEMENT_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
)

# Creative Commons license variants: abbreviation -> full name.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licenses: SPDX identifier -> (name, abbreviation, version).
_GNU_LICENSES = {
    "GPL-1.0": ("General Public License", "GPL", "1"),
    "GPL-2.0": ("General Public License", "GPL", "2"),
    "GPL-3.0": ("General Public License", "GPL", "3"),
    "LGPL-2.0": ("Library General Public License", "LGPL", "2"),
    "LGPL-2.1": ("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": ("Affero General Public License", "AGPL", "3"),
}

_GFDL_VERSIONS = ("1.2", "1.3")

_LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "ISC": ("ISC License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "EPL-1.0": ("Eclipse Public License 1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "PSF-2.0": ("Python Software Foundation License Version 2",),
    **{
        f"GFDL-{version}": (f"GNU Free Documentation License, Version {version}",)
        for version in _GFDL_VERSIONS
    },
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    **{
        f"CC-{abbrev}-4.0": (
            f"CC {abbrev} 4.0",
            f"Creative Commons {name} 4.0 International License",
        )
        for abbrev, name in _CREATIVE_COMMONS_VARIANTS.items()
    },
    **{
        spdx: (f"GNU {name}, version {version}", f"GNU {abbrev}v{version}")
        for spdx, (name, abbrev, version) in _GNU_LICENSES.items()
    },
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission. """

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but without any warranty; without even the implied
warranty of merchantability or fitness for a particular purpose. See the GNU {0} for more details. You should have
received a copy of the GNU {0} along with this program."""

_GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version {} or any later version published by the Free Software Foundation; with no Invariant
Sections, no Front-Cover Texts, and no Back-Cover Texts. A copy of the license is included in the section entitled "GNU
Free Documentation License"."""

_LICENSE_NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or
copyright holders be liable for any claim, damages or other liability.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "as is"
basis, without warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. The software
is provided "as is" and the author disclaims all warranties with regard to this software including all implied
warranties of merchantability and fitness.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{spdx: _GNU_NOTICE.format(*details) for spdx, details in _GNU_LICENSES.items()},
    **{f"GFDL-{version}": _GFDL_NOTICE.format(version) for version in _GFDL_VERSIONS},
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# (SPDX identifier, template text) pairs. A license can have several templates.
LICENSE_TEMPLATES = (
    *_LICENSE_NOTICES.items(),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        (spdx, statement.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for statement in _STATEMENT_TEMPLATES
    ),
)
