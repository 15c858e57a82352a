"""Text templates for detecting license statements."""

from typing import NamedTuple


class Template(NamedTuple):
    """License text to match. ``max_edit_share`` is the maximum word-level edit distance as a fraction of its length."""

    label: str
    wording: str
    max_edit_share: float = 0.0


# License family names.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Specific license names and versions. These can differ by a single word, so they require an exact match.
LICENSE_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "General Public License as published by the Free Software Foundation"
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# Standard notices and grants published with each license. Projects often modify them, so they use fuzzy matching.
NOTICES = tuple(
    Template(label, text, max_edit_share=0.2)
    for label, text in {
        "agpl": _GNU_NOTICE.format("Affero"),
        "apache-2.0": (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License. You may obtain a copy of the License at"
        ),
        "bsd-2-clause": _BSD_CLAUSES,
        "bsd-3-clause": (
            f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be "
            "used to endorse or promote products derived from this software without specific prior written permission."
        ),
        "gpl": _GNU_NOTICE.format(""),
        "isc": (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        ),
        "lgpl": _GNU_NOTICE.format("Lesser"),
        "mit": (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"
        ),
        "mpl": (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
            "was not distributed with this file, You can obtain one at"
        ),
        "unlicense": (
            "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
            "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
            "binary, for any purpose, commercial or non-commercial, and by any means."
        ),
    }.items()
)

TEMPLATES = FAMILY_NAMES + LICENSE_NAMES + NOTICES
