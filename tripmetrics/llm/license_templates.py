"""Text templates for detecting common licences, keyed by SPDX identifier.

Each licence has its common short notices, its standard header or opening text, and its full text if
available in ``license_texts``. AGPL-3.0 and CC-BY-NC-4.0 have no bundled full text and are
distinguished from similar licences by their titles. To detect more licences, pass a larger template
set, such as the texts of the SPDX licence list.
"""

from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_NO_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and
    fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages."""


def _gnu_notices(name: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {name}, version {version}.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU {name} as published by the Free Software Foundation, either version {version} of
        the License, or (at your option) any later version. This program is distributed in the hope
        that it will be useful, but without any warranty; without even the implied warranty of
        merchantability or fitness for a particular purpose. See the GNU {name} for more
        details.""",
    )


def _creative_commons_notices(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"Creative Commons {name} 4.0 International Public License",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


def _read_full_text(spdx_id: str) -> tuple[str, ...]:
    file = files(__package__) / "license_texts" / f"{spdx_id}.txt"
    return (file.read_text(encoding="utf-8"),) if file.is_file() else ()


_NOTICES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": (
        "GNU Affero General Public License Version 3, 19 November 2007",
        *_gnu_notices("Affero General Public License", "3"),
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "as is" basis, without
        warranties or conditions of any kind, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0 Universal.",),
    "GPL-2.0": _gnu_notices("General Public License", "2"),
    "GPL-3.0": _gnu_notices("General Public License", "3"),
    "ISC": (
        "Licensed under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. The software is provided "as is" and the author disclaims all
        warranties with regard to this software including all implied warranties of merchantability
        and fitness.""",
    ),
    "LGPL-2.1": _gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_notices("Lesser General Public License", "3"),
    "MIT": (
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. The Software is provided "as is", without warranty of any kind,
        express or implied, including but not limited to the warranties of merchantability, fitness
        for a particular purpose and noninfringement.""",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
}

TEMPLATES = {
    spdx_id: (*_read_full_text(spdx_id), *notices)
    for spdx_id, notices in _NOTICES.items()
}
