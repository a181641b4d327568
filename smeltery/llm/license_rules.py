"""Licence detection rules, based on the notice text recommended by each licence's publisher."""

from dataclasses import dataclass

# Licence categories, from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
)
# Category for notices that grant no rights. Chosen only if a document declares no licence.
RESERVED = "reserved"


@dataclass(frozen=True)
class LicenseRule:
    """Assigns ``license`` to documents that contain every sentence of ``notice``, in order."""

    license: str
    category: str
    notice: str


_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software."
)
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_3 = (
    f"{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be "
    "used to endorse or promote products derived from this software without specific prior written "
    "permission."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission "
    "notice appear in all copies."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); '
    "you may not use this file except in compliance with the License."
)
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation{} either version {} "
    "of the License, or (at your option) any later version."
)
_CREATIVE_COMMONS = "Creative Commons Attribution{} 4.0 International License"

# Full notices. A notice that extends another must be listed before it.
_NOTICES = (
    LicenseRule("BSD-3-Clause", "permissive", _BSD_3),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_2),
    LicenseRule("MIT", "permissive", _MIT),
    LicenseRule("ISC", "permissive", _ISC),
    LicenseRule("Apache-2.0", "permissive", _APACHE),
    LicenseRule("MPL-2.0", "copyleft", _MOZILLA),
    LicenseRule(
        "AGPL-3.0-or-later", "copyleft", _GNU.format("Affero General", ",", "3")
    ),
    LicenseRule(
        "LGPL-3.0-or-later", "copyleft", _GNU.format("Lesser General", ",", "3")
    ),
    LicenseRule(
        "LGPL-2.1-or-later", "copyleft", _GNU.format("Lesser General", ";", "2.1")
    ),
    LicenseRule("GPL-3.0-or-later", "copyleft", _GNU.format("General", ",", "3")),
    LicenseRule("GPL-2.0-or-later", "copyleft", _GNU.format("General", ";", "2")),
    LicenseRule("Unlicense", "public_domain", _UNLICENSE),
)

# SPDX identifier, category, and any aliases accepted in one-line notices.
_LICENSE_NAMES = (
    ("MIT", "permissive", "MIT License"),
    ("Apache-2.0", "permissive", "Apache License, Version 2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", "permissive", "BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "BSD 3-Clause License"),
    ("ISC", "permissive", "ISC License"),
    ("MPL-2.0", "copyleft", "Mozilla Public License 2.0"),
    (
        "GPL-2.0-only",
        "copyleft",
        "GNU General Public License, version 2",
        "GPL-2.0",
        "GPLv2",
    ),
    ("GPL-2.0-or-later", "copyleft"),
    (
        "GPL-3.0-only",
        "copyleft",
        "GNU General Public License, version 3",
        "GPL-3.0",
        "GPLv3",
    ),
    ("GPL-3.0-or-later", "copyleft"),
    ("LGPL-2.1-only", "copyleft", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0-only", "copyleft", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "copyleft", "GNU Affero General Public License, version 3"),
    ("CC0-1.0", "public_domain", "CC0", "CC0 1.0 Universal"),
    ("Unlicense", "public_domain"),
    ("CC-BY-4.0", "permissive", _CREATIVE_COMMONS.format("")),
    ("CC-BY-SA-4.0", "copyleft", _CREATIVE_COMMONS.format("-ShareAlike")),
    ("CC-BY-ND-4.0", "no_derivatives", _CREATIVE_COMMONS.format("-NoDerivatives")),
    ("CC-BY-NC-4.0", "non_commercial", _CREATIVE_COMMONS.format("-NonCommercial")),
    (
        "CC-BY-NC-SA-4.0",
        "non_commercial",
        _CREATIVE_COMMONS.format("-NonCommercial-ShareAlike"),
    ),
    (
        "CC-BY-NC-ND-4.0",
        "non_commercial",
        _CREATIVE_COMMONS.format("-NonCommercial-NoDerivatives"),
    ),
)

LICENSE_RULES = (
    *_NOTICES,
    *(
        LicenseRule(spdx, category, f"Licensed under {name}.")
        for spdx, category, *aliases in _LICENSE_NAMES
        for name in (spdx, *aliases)
    ),
    *(
        LicenseRule(spdx, category, f"SPDX-License-Identifier: {spdx}")
        for spdx, category, *_ in _LICENSE_NAMES
    ),
    LicenseRule("All-Rights-Reserved", RESERVED, "All rights reserved."),
)
