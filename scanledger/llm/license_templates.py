"""Text templates for common licenses, as published by their stewards."""

from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = PERMISSIVE, COPYLEFT, RESTRICTED = (
    "permissive",
    "copyleft",
    "restricted",
)


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``license`` is the SPDX identifier where one exists."""

    license: str
    use: str
    text: str


_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MOZILLA_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU_NOTICE = """you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free
Software Foundation, either version {version} of the License"""

_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)

TEMPLATES = (
    LicenseTemplate("Apache-2.0", PERMISSIVE, "under the Apache License, Version 2.0"),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_CLAUSES),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("ISC", PERMISSIVE, _ISC_GRANT),
    LicenseTemplate("MIT", PERMISSIVE, "under the MIT License"),
    LicenseTemplate("MIT", PERMISSIVE, _MIT_GRANT),
    LicenseTemplate(
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MOZILLA_NOTICE),
    *(
        LicenseTemplate(license, COPYLEFT, notice.format(name=name, version=version))
        for license, name, version in _GNU_LICENSES
        for notice in ("under the GNU {name}, version {version}", _GNU_NOTICE)
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", category, notice)
        for code, name, category in _CREATIVE_COMMONS
        for notice in (
            f"under CC {code} 4.0",
            f"Creative Commons {name} 4.0 International",
        )
    ),
    LicenseTemplate("All-Rights-Reserved", RESTRICTED, "All rights reserved."),
)
