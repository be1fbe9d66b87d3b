"""License templates keyed by SPDX identifier: short notices, file headers and full texts."""

import re
from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Identifier for a notice that matches no template.
UNKNOWN = "LicenseRef-Unknown"

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_APACHE_FOUNDATION_GRANT = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license
agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership.
The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_DISCLAIMER = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License."""

_GNU_ADDRESSES = (
    "see <https://www.gnu.org/licenses/>.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
)

# Some license variants differ in only a few clauses. Matching ignores word order, so those clauses are appended.
_GPL_ONLY = (
    r"(?s)To protect your rights, we need.*?(?=The precise terms)"
    r"|13\. Use with the GNU Affero.*?(?=14\. Revised)"
    r'|If the program does terminal interaction.*?"about box"\.'
    r"|The GNU General Public License does not permit incorporating.*"
)
_AFFERO_CLAUSES = """It is specifically designed to ensure cooperation with the community in the case of network server
software. Developers that use our General Public Licenses protect your rights with two steps: (1) assert copyright on
the software, and (2) offer you this License which gives you legal permission to copy, distribute and/or modify the
software. A secondary benefit of defending all users' freedom is that improvements made in alternate versions of the
program, if they receive widespread use, become available for other developers to incorporate. Many developers of free
software are heartened and encouraged by the resulting cooperation. However, in the case of software used on network
servers, this result may fail to come about. The GNU General Public License permits making a modified version and
letting the public access it on a server without ever releasing its source code to the public. The GNU Affero General
Public License is designed specifically to ensure that, in such cases, the modified source code becomes available to
the community. It requires the operator of a network server to provide the source code of the modified version running
there to the users of that server. Therefore, public use of a modified version, on a publicly accessible server, gives
the public access to the source code of the modified version. An older license, called the Affero General Public
License and published by Affero, was designed to accomplish similar goals. This is a different license, not a version
of the Affero GPL, but Affero has released a new version of the Affero GPL which permits relicensing under this license.
13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this
License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely
through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding
Source of your version by providing access to the Corresponding Source from a network server at no charge, through some
standard or customary means of facilitating copying of software. This Corresponding Source shall include the
Corresponding Source for any work covered by version 3 of the GNU General Public License that is incorporated pursuant
to the following paragraph. Notwithstanding any other provision of this License, you have permission to link or combine
any covered work with a work licensed under version 3 of the GNU General Public License into a single combined work,
and to convey the resulting work. The terms of this License will continue to apply to the part which is the covered
work, but the work with which it is combined will remain governed by version 3 of the GNU General Public License.
If your software can interact with users remotely through a computer network, you should also make sure that it
provides a way for users to get its source. For example, if your program is a web application, its interface could
display a "Source" link that leads users to an archive of the code. There are many ways you could offer source, and
different solutions will be better for different programs; see section 13 for the specific requirements."""
_SHARE_ALIKE_ONLY = (
    r"(?s)c\. BY-SA Compatible License means.*?(?=d\. Copyright)"
    r"|g\. License Elements means.*?(?=h\. Licensed)"
    r"|b\. Additional offer.*?(?=c\. No downstream)"
    r"|b\. ShareAlike\..*?(?=Section 4 --)"
)
_ELEMENT_CLAUSES = {
    "NC": """NonCommercial means not primarily intended for or directed towards commercial advantage or monetary
    compensation. For purposes of this Public License, the exchange of the Licensed Material for other material subject
    to Copyright and Similar Rights by digital file-sharing or similar means is NonCommercial provided there is no
    payment of monetary compensation in connection with the exchange. Reproduce and Share the Licensed Material, in
    whole or in part, for NonCommercial purposes only. The Licensor expressly reserves any right to collect such
    royalties, including when the Licensed Material is used other than for NonCommercial purposes.""",
    "ND": """Produce and reproduce, but not Share, Adapted Material. For the avoidance of doubt, You do not have
    permission under this Public License to Share Adapted Material. Share all or a substantial portion of the contents
    of the database, provided You do not Share Adapted Material.""",
}


def _read_license_text(spdx_id: str) -> str:
    return (
        files(__package__)
        .joinpath("license_texts", f"{spdx_id}.txt")
        .read_text(encoding="utf-8")
    )


def _build_notices(name: str) -> list[str]:
    return [
        f"Licensed under the {name}.",
        f"Released under the {name}.",
        f"This work is licensed under the {name}.",
    ]


def _affero_text() -> str:
    shared_text = re.sub(_GPL_ONLY, "", _read_license_text("GPL-3.0"))
    return re.sub(r"(?i)GNU(?=\s+General)", "GNU Affero", shared_text) + _AFFERO_CLAUSES


def _build_gnu_templates(name: str, version: str, full_text: str) -> list[str]:
    grant = f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
    later version."""
    header = f"""{grant} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more
    details. You should have received a copy of the {name} along with this program. If not,"""
    # Generate every header variant for each license, so that only the name and version distinguish licenses.
    headers = [
        f"{header.replace('program', work)} {address}"
        for work in ("program", "library")
        for address in _GNU_ADDRESSES
    ]
    return [
        *_build_notices(f"{name}, version {version}"),
        f"{name} Version {version}",
        grant,
        *headers,
        full_text,
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[str]:
    text = _read_license_text("CC-BY-SA-4.0")
    elements = code.split("-")
    if "SA" not in elements:
        text = re.sub(_SHARE_ALIKE_ONLY, "", text)
    text = text.replace("Attribution-ShareAlike", name).replace("BY-SA", code)
    text += "\n".join(
        clauses for element, clauses in _ELEMENT_CLAUSES.items() if element in elements
    )
    return [
        *_build_notices(f"CC {code} 4.0"),
        *_build_notices(f"Creative Commons {name} 4.0 International License"),
        text,
    ]


TEMPLATES = {
    "MIT": [
        *_build_notices("MIT License"),
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
        _read_license_text("MIT"),
    ],
    "ISC": [
        *_build_notices("ISC License"),
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        _read_license_text("ISC"),
    ],
    "BSD-2-Clause": [
        *_build_notices("BSD 2-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        *_build_notices("BSD 3-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "BSD-4-Clause": [
        *_build_notices("BSD 4-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "Apache-2.0": [
        *_build_notices("Apache License, Version 2.0"),
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        _APACHE_GRANT,
        f"{_APACHE_GRANT} {_APACHE_DISCLAIMER}",
        f"{_APACHE_FOUNDATION_GRANT} {_APACHE_DISCLAIMER}",
        _read_license_text("Apache-2.0"),
    ],
    "MPL-2.0": [
        *_build_notices("Mozilla Public License, Version 2.0"),
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        _read_license_text("MPL-2.0"),
    ],
    "GPL-2.0": _build_gnu_templates(
        "GNU General Public License", "2", _read_license_text("GPL-2.0")
    ),
    "GPL-3.0": _build_gnu_templates(
        "GNU General Public License", "3", _read_license_text("GPL-3.0")
    ),
    "LGPL-2.1": _build_gnu_templates(
        "GNU Lesser General Public License", "2.1", _read_license_text("LGPL-2.1")
    ),
    "LGPL-3.0": _build_gnu_templates(
        "GNU Lesser General Public License", "3", _read_license_text("LGPL-3.0")
    ),
    "AGPL-3.0": _build_gnu_templates(
        "GNU Affero General Public License", "3", _affero_text()
    ),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": [
        *_build_notices("CC0 1.0 Universal Public Domain Dedication"),
        _read_license_text("CC0-1.0"),
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        _read_license_text("Unlicense"),
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}
