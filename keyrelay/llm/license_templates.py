"""Text templates for detecting license notices."""

from typing import NamedTuple


class Template(NamedTuple):
    license_id: str
    text: str


# License name variants used in one-line notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License", "the terms of the MIT License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
}
_VERBS = ("Licensed", "Released", "Distributed", "Available")

_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Grant clauses and standard headers, as published by the license stewards.
_LICENSE_NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

_CC_ACCEPTANCE = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the "
    "terms and conditions of this Creative Commons {} 4.0 International Public License"
)

# Excerpts from licenses that the notices above only reference. Each distinguishes its license from
# related licenses and earlier versions. Unlike the full text, excerpts also match abridged copies.
_LICENSE_TERMS = {
    "AGPL-3.0": (
        "The GNU Affero General Public License is designed specifically to ensure that, in such "
        "cases, the modified source code becomes available to the community."
    ),
    "Apache-2.0": (
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as '
        "defined by Sections 1 through 9 of this document."
    ),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a "
        "copy of the software and accompanying documentation covered by this license (the "
        '"Software") to use, reproduce, display, distribute, execute, and transmit the Software'
    ),
    "CC-BY-4.0": _CC_ACCEPTANCE.format("Attribution"),
    "CC-BY-NC-4.0": _CC_ACCEPTANCE.format("Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _CC_ACCEPTANCE.format("Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _CC_ACCEPTANCE.format("Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _CC_ACCEPTANCE.format("Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _CC_ACCEPTANCE.format("Attribution-ShareAlike"),
    "CC0-1.0": (
        "To the greatest extent permitted by, but not in contravention of, applicable law, "
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, "
        "abandons, and surrenders all of Affirmer's Copyright and Related Rights"
    ),
    "EPL-2.0": (
        '"Modified Works" shall mean any work in Source Code or other form that results from an '
        "addition to, deletion from, or modification of the contents of the Program, including, "
        "for purposes of clarity any new file in Source Code form"
    ),
    "GPL-2.0": (
        "The act of running the Program is not restricted, and the output from the Program is "
        "covered only if its contents constitute a work based on the Program (independent of "
        "having been made by running the Program)."
    ),
    "GPL-3.0": (
        "For the developers' and authors' protection, the GPL clearly explains that there is no "
        "warranty for this free software. For both users' and authors' sake, the GPL requires that "
        "modified versions be marked as changed"
    ),
    "LGPL-2.1": (
        "This license, the Lesser General Public License, applies to some specially designated "
        "software packages--typically libraries--of the Free Software Foundation and other authors "
        "who decide to use it."
    ),
    "LGPL-3.0": (
        "This version of the GNU Lesser General Public License incorporates the terms and "
        "conditions of version 3 of the GNU General Public License, supplemented by the additional "
        "permissions listed below."
    ),
    "MPL-2.0": (
        '"Covered Software" means Source Code Form to which the initial Contributor has attached '
        "the notice in Exhibit A, the Executable Form of such Source Code Form, and Modifications "
        "of such Source Code Form, in each case including portions thereof."
    ),
}

TEMPLATES = (
    *(Template(license_id, text) for license_id, text in _LICENSE_NOTICES.items()),
    *(Template(license_id, text) for license_id, text in _LICENSE_TERMS.items()),
    *(
        Template(license_id, f"{verb} under {name}")
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for verb in _VERBS
    ),
)
