"""Templates for detecting common licenses: titles, standard notices and the full text of short licenses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
any way out of the use of this software, even if advised of the possibility of such damage."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. The Software is provided "as is", without warranty of any kind, express or
implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other liability,
whether in an action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use
or other dealings in the Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_DISCLAIMER = """The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness. In no event shall the author be liable for any
special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or
profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection with the
use or performance of this software."""


def _gnu_templates(name: str, version: str, release_date: str) -> list[str]:
    return [
        f"Licensed under the {name}, version {version}.",
        f"{name} Version {version}, {release_date}",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
        published by the Free Software Foundation, either version {version} of the License, or (at your option) any
        later version.""",
    ]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"Creative Commons {name} 4.0 International Public License",
    ]


# Maps each SPDX identifier to the license's official or commonly used templates.
LICENSE_TEMPLATES = {
    "AGPL-3.0": _gnu_templates(
        "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        f"{_BSD_TERMS} {_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_TERMS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": [
        "CC0 1.0 Universal",
        "Creative Commons Legal Code CC0 1.0 Universal",
        "Dedicated to the public domain under CC0 1.0.",
    ],
    "GPL-2.0": _gnu_templates("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3", "29 June 2007"),
    "ISC": [
        "Licensed under the ISC License.",
        _ISC_GRANT,
        f"{_ISC_GRANT} {_ISC_DISCLAIMER}",
    ],
    "LGPL-2.0": _gnu_templates("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu_templates(
        "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _gnu_templates(
        "GNU Lesser General Public License", "3", "29 June 2007"
    ),
    "MIT": [
        "Licensed under the MIT License.",
        "The MIT License (MIT)",
        _MIT_GRANT,
        "This source code is licensed under the MIT license found in the LICENSE file in the root directory.",
        f"{_MIT_GRANT} {_MIT_CONDITIONS}",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}

# Licenses whose templates include the full text. Files for any other license are identified by their heading.
FULL_TEXT_LICENSES = {"BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", ALL_RIGHTS_RESERVED}


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Return ``license``, ``text``, ``grants`` and ``may_head`` for each built-in template and SPDX identifier."""
    rows = [
        struct(
            *map(
                lit,
                [
                    spdx_id,
                    text,
                    spdx_id != ALL_RIGHTS_RESERVED,
                    spdx_id not in FULL_TEXT_LICENSES,
                ],
            )
        )
        for spdx_id, templates in LICENSE_TEMPLATES.items()
        for text in [*templates, spdx_id]
    ]
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(array(*rows)))
        .toDF("license", "text", "grants", "may_head")
    )
