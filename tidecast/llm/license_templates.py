"""Templates for detecting common license declarations, notices and full license texts."""

from importlib.resources import files

# (SPDX identifier, template text) pairs: one-line declarations, then standard license notices.
_DECLARATIONS = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "under the MIT License"),
    ("ISC", "under the ISC License"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("GPL-2.0-only", "GNU General Public License, version 2"),
    ("GPL-3.0-only", "GNU General Public License, version 3"),
    ("LGPL-3.0-only", "Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "Affero General Public License, version 3"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "BSD-3-Clause",
        """Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.""",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "GPL-2.0-or-later",
        """you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or
        (at your option) any later version.""",
    ),
    (
        "GPL-3.0-or-later",
        """you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ),
    (
        "Unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
)

# Full license texts, each loaded from a file named after its SPDX identifier.
_LICENSE_TEXTS = sorted(
    (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
    for file in (files("tidecast.llm") / "license_texts").iterdir()
    if file.name.endswith(".txt")
)

# These two "or-later" identifiers need their own templates, or they would be matched as "only".
_SPDX_IDENTIFIERS = {name for name, _ in _DECLARATIONS} | {
    "LGPL-3.0-or-later",
    "AGPL-3.0-or-later",
}

LICENSE_TEMPLATES = (
    *_DECLARATIONS,
    *_LICENSE_TEXTS,
    *((name, f"SPDX-License-Identifier: {name}") for name in sorted(_SPDX_IDENTIFIERS)),
)
