"""Short licence statements, and sentences that only mention a licence. All are made up for the tests, in common wording."""

from cinespark.llm import licences

STATED = {
    "MIT": ["This project is licensed under the MIT License.", "Licensed under the MIT License (see LICENSE).",
            "This project is licensed under the MIT License - see the LICENSE.md file for details.", "# SPDX-License-Identifier: MIT",
            "Copyright (c) 2020 Some Body. Released under the MIT License.", "Copyright 2020 Some Body, licensed under the MIT license",
            "The code in this repository is available under the terms of the MIT licence.", "widget is released under the\nMIT License.",
            "All source files are distributed under the MIT License"],
    "Apache-2.0": ["This software is licensed under the Apache License 2.0.", "// SPDX-License-Identifier: Apache-2.0",
                   "The library is licensed under Apache 2.0", "Licensed under the Apache License, Version 2.0.",
                   "This package is distributed under the terms and conditions of the Apache License, Version 2.0."],
    "GPL-2.0": ["This program is licensed under the GNU General Public License v2.0.", "/* SPDX-License-Identifier: GPL-2.0-only */",
                "The driver is released under GPLv2.", "You can redistribute it and/or modify\nit under the terms of the GNU General Public "
                "License as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any later version."],
    "GPL-3.0": ["This tool is licensed under the GPLv3.", "SPDX-License-Identifier: GPL-3.0-or-later",
                "Everything here is published under the GNU General Public License, version 3."],
    "LGPL-2.1": ["The library is licensed under the LGPL v2.1.", "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License v3.0.", "Licensed under LGPLv3."],
    "AGPL-3.0": ["The server is licensed under the GNU Affero General Public License v3.0.", "SPDX-License-Identifier: AGPL-3.0"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", "Licensed under the MPL 2.0.",
                "This add-on is licensed under the Mozilla Public License 2.0."],
    "BSD-2-Clause": ["This module is licensed under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["The project is licensed under the 3-Clause BSD License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "ISC": ["This package is licensed under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any\n"
            "purpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."],
    "CC0-1.0": ["The data is released under CC0 1.0.", "Some Body has waived all copyright and related or neighboring rights to Some Work."],
    "CC-BY-4.0": ["This text is available under the Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Our articles are published under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["The pictures are licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "This script is released under the Unlicense."],
}
MENTIONED = [
    "The MIT License is a short permissive licence.", "We compared the MIT License with the GPLv3.", "Which licence is better, MIT or Apache 2.0?",
    "This project is not licensed under the MIT License.", "If the code is licensed under the MIT License, you may copy it.",
    "She asked whether the tool is licensed under GPLv3.", "Libraries licensed under the MIT License can be used here.",
    "Code that is released under GPLv2 can't be linked.", "Most packages are licensed under the MIT License.",
    "Mit dem Zug nach Berlin.", "mit", "He studied at MIT.", "Apache 2.0 came out in 2004.", "The Mozilla Public License has two versions.",
    "Unless it is distributed under CC0, ask first.", "The bridge is under repair.", "A licence was granted under the old law.",
    "The GNU General Public License, version 3, took years to write.", "Our ISC meeting is on Monday.",
    "Other tools are available under the BSD 3-Clause License.", "No part is released under CC BY 4.0.",
]


def test_statements_are_told_from_mentions(spark):
    rows = [(t, [name]) for name, texts in STATED.items() for t in texts] + [(t, []) for t in MENTIONED]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(rows)], "doc_id long, text string")
    got = licences.recognise_licences(docs).orderBy("doc_id").collect()
    assert [(r["text"], r["licences"]) for r, (_, names) in zip(got, rows, strict=True) if r["licences"] != names] == []
