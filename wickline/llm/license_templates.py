"""Name and standard notice templates for detecting common public licenses, keyed by SPDX identifier."""

_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_GNU_NOTICE_TEMPLATES = (
    "{name}, version {version}",
    "{name} v{version}",
    """free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free
    Software Foundation, either version {version} of the License, or (at your option) any later version.""",
)

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_LICENSE_TEXTS: dict[str, list[str]] = {
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", _BSD_CONDITIONS],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    ],
    "ISC": [
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        spdx_id: [
            template.format(name=name, version=version)
            for template in _GNU_NOTICE_TEMPLATES
        ]
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"Creative Commons {name} {version}",
        ]
        for code, name in _CREATIVE_COMMONS_NAMES.items()
        for version in ("3.0", "4.0")
    },
}

DEFAULT_TEMPLATES: dict[str, list[str]] = {
    **{
        spdx_id: [*texts, f"SPDX-License-Identifier: {spdx_id}"]
        for spdx_id, texts in _LICENSE_TEXTS.items()
    },
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}
