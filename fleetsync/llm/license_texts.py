"""Licence texts and the notices by which works are put under a licence, with their SPDX identifiers.

Short licences are here as a whole. Long ones, which works name instead of quoting them, are here
with their standard notices and the passage that their own text opens with.
"""

from __future__ import annotations

MIT_GRANT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
MIT_CONDITION = ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
MIT_WARRANTY = (
    ' THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
    "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_CONDITIONS = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form "
    "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission."
)
BSD_WARRANTY = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE "
    "LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
ISC_WARRANTY = (
    ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY '
    "AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS "
    "OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
ZLIB = (
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of "
    "this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
    "subject to the following restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use "
    "this software in a product, an acknowledgment in the product documentation would be appreciated but is not required. Altered source versions must be plainly marked "
    "as such, and must not be misrepresented as being the original software. This notice may not be removed or altered from any source distribution."
)
BOOST = (
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license "
    '(the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit '
    "third-parties to whom the Software is furnished to do so, all subject to the following:"
)
UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
    "either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
)
APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at '
    'http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
    "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."
)

TEXTS = [
    ("MIT", MIT_GRANT + MIT_CONDITION + MIT_WARRANTY),
    ("MIT", MIT_GRANT + MIT_CONDITION),
    ("MIT", MIT_GRANT.split(", including")[0]),
    ("MIT-0", MIT_GRANT + "." + MIT_WARRANTY),
    ("BSD-2-Clause", BSD_GRANT + BSD_CONDITIONS + BSD_WARRANTY),
    ("BSD-3-Clause", BSD_GRANT + BSD_CONDITIONS + BSD_NAMES + BSD_WARRANTY),
    ("BSD-3-Clause", BSD_GRANT),
    ("ISC", ISC_GRANT + ISC_CONDITION + ISC_WARRANTY),
    ("ISC", ISC_GRANT + ISC_CONDITION),
    ("0BSD", ISC_GRANT + "." + ISC_WARRANTY),
    ("Zlib", ZLIB),
    ("BSL-1.0", BOOST),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", UNLICENSE),
    ("Apache-2.0", APACHE),
    ("Apache-2.0", APACHE.split(" You may obtain")[0]),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    *[(name, f"{how} under the {title} License.") for how in ("Released", "This project is licensed") for name, title in (("MIT", "MIT"), ("ISC", "ISC"))],
    *[(f"BSD-{n}-Clause", f"Licensed under the BSD {n}-Clause License.") for n in (2, 3)],
]

# The GNU licences: name, version, title and the date that their text opens with.
for _name, _version, _title, _date in (
    ("GPL-2.0", "2", "General", "June 1991"), ("GPL-3.0", "3", "General", "29 June 2007"), ("LGPL-2.0", "2", "Library General", "June 1991"),
    ("LGPL-2.1", "2.1", "Lesser General", "February 1999"), ("LGPL-3.0", "3", "Lesser General", "29 June 2007"), ("AGPL-3.0", "3", "Affero General", "19 November 2007"),
):
    _grant = f"is free software: you can redistribute it and/or modify it under the terms of the GNU {_title} Public License as published by the Free Software Foundation"
    TEXTS += [
        (f"{_name}-or-later", f"{_grant}, either version {_version} of the License, or (at your option) any later version."),
        (_name, f"{_grant}, version {_version} of the License."),
        (_name, f"This work is licensed under the GNU {_title} Public License, version {_version}."),
        (_name, f"licensed under the GNU {_title} Public License v{_version}"),
        (_name, f"GNU {_title} Public License Version {_version}, {_date} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."),
    ]

# The Creative Commons licences, by what they ask for.
for _short, _title in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _scope in (("3.0", "Unported"), ("4.0", "International")):
        TEXTS += [
            (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}."),
            (f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons {_title} {_version} {_scope} License."),
        ]
