"""Default notice templates for the license scan."""

import re
import string
from dataclasses import dataclass

from fitloom.llm.words import WORD_PATTERN

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LicenseTemplate:
    """The standard text of a license notice, with required key phrases in braces. Matching uses only its words."""

    name: str
    label: str
    text: str

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(words for _, words in self.key_phrases):
            raise ValueError(
                f"Template {self.name} needs key phrases in braces, each of at least one word"
            )

    @property
    def words(self) -> list[str]:
        """All words in order, with ASCII letters lowercased."""
        return _words(self.text)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """A (word offset, words) pair for each key phrase."""
        matches = re.finditer(r"\{(.*?)\}", self.text, re.DOTALL)
        return [
            (len(_words(self.text[: match.start()])), _words(match[1]))
            for match in matches
        ]


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWERCASE_TABLE))


# (name, label, text) for the standard notices, grants and identifiers of widely used public licenses.
_TEMPLATE_DEFINITIONS = (
    ("mit-notice", "mit", "Released {under the MIT License}."),
    (
        "mit-grant",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), {to deal in the Software without restriction}',
    ),
    ("mit-identifier", "mit", "{SPDX-License-Identifier: MIT}"),
    ("apache-2-notice", "apache-2", "Licensed under the {Apache License, Version 2}.0"),
    ("apache-2-identifier", "apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    (
        "gpl-2-notice",
        "gpl-2",
        "Licensed under the {GNU General Public License, version 2}.",
    ),
    (
        "gpl-3-notice",
        "gpl-3",
        "Licensed under the {GNU General Public License, version 3}.",
    ),
    (
        "gpl-2-header",
        "gpl-2",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by "
        "the Free Software Foundation; either {version 2} of the License, or (at your option) any later version.",
    ),
    (
        "gpl-3-header",
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by "
        "the Free Software Foundation, either {version 3} of the License, or (at your option) any later version.",
    ),
    ("gpl-2-identifier", "gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    ("gpl-3-identifier", "gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    (
        "lgpl-notice",
        "lgpl",
        "under the terms of the {GNU Lesser General Public License}",
    ),
    ("lgpl-identifier", "lgpl", "{SPDX-License-Identifier: LGPL}"),
    (
        "agpl-notice",
        "agpl",
        "under the terms of the {GNU Affero General Public License}",
    ),
    ("agpl-identifier", "agpl", "{SPDX-License-Identifier: AGPL}"),
    ("gfdl-notice", "gfdl", "under the terms of the {GNU Free Documentation License}"),
    (
        "mpl-2-notice",
        "mpl-2",
        "Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}.",
    ),
    ("mpl-2-identifier", "mpl-2", "{SPDX-License-Identifier: MPL-2.0}"),
    (
        "epl-notice",
        "epl",
        "made available under the terms of the {Eclipse Public License}",
    ),
    (
        "bsd-grant",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided "
        "that the following conditions are met",
    ),
    ("bsd-identifier", "bsd", "{SPDX-License-Identifier: BSD}"),
    (
        "isc-grant",
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted, {provided that} the above copyright notice and this permission notice appear in all copies.",
    ),
    ("isc-identifier", "isc", "{SPDX-License-Identifier: ISC}"),
    (
        "unlicense-grant",
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}.",
    ),
    ("cc0-notice", "cc0", "Marked with {CC0 1.0} Universal."),
    ("cc-by-notice", "cc-by", "Licensed under {CC BY 4.0}."),
    ("cc-by-sa-notice", "cc-by-sa", "Licensed under {CC BY-SA} 4.0."),
    ("cc-by-nd-notice", "cc-by-nd", "Licensed under {CC BY-ND} 4.0."),
    ("cc-by-nc-notice", "cc-by-nc", "Licensed under {CC BY-NC} 4.0."),
    ("cc-by-nc-sa-notice", "cc-by-nc-sa", "Licensed under {CC BY-NC-SA} 4.0."),
    ("cc-by-nc-nd-notice", "cc-by-nc-nd", "Licensed under {CC BY-NC-ND} 4.0."),
    (
        "cc-by-name",
        "cc-by",
        "under a {Creative Commons Attribution 4.0} International License",
    ),
    (
        "cc-by-sa-name",
        "cc-by-sa",
        "under a {Creative Commons Attribution-ShareAlike} 4.0 International License",
    ),
    (
        "cc-by-nd-name",
        "cc-by-nd",
        "under a {Creative Commons Attribution-NoDerivatives} 4.0 International License",
    ),
    (
        "cc-by-nc-name",
        "cc-by-nc",
        "under a {Creative Commons Attribution-NonCommercial} 4.0 International License",
    ),
    ("reservation", "all-rights-reserved", "{All rights reserved}."),
)

TEMPLATES = tuple(LicenseTemplate(*definition) for definition in _TEMPLATE_DEFINITIONS)
