"""Notice templates for common licences."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits

# Listed individually because Java regexes use a lookup table for single characters but test
# ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if chr(code) not in digits + ascii_lowercase
)
# Matches a word in lowercased text: a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = f"[^{_SEPARATORS}]+"

_LOWER_CASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def _tokenise(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE_TABLE))


@dataclass(frozen=True)
class Notice:
    """A notice template for the licence `label`.

    A text matches if it contains every [bracketed] key phrase word for word, at the same relative
    offsets as in `wording`. The other words are optional and only raise the score. Matches of a
    `base` notice are also summarised by position.
    """

    label: str
    wording: str
    base: bool = False

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(self.key_phrases.values()):
            raise ValueError(f"A notice needs key phrases in brackets: {self.wording}")

    @cached_property
    def words(self) -> list[str]:
        return _tokenise(self.wording)

    @cached_property
    def key_phrases(self) -> dict[int, list[str]]:
        """The words of each key phrase, keyed by the phrase's word offset in the notice."""
        matches = re.finditer(r"\[(.*?)\]", self.wording)
        return {
            len(_tokenise(self.wording[: match.start()])): _tokenise(match[1])
            for match in matches
        }


def _build_gnu_notices(label: str, name: str, version: str) -> list[Notice]:
    return [
        Notice(label, f"This work is licensed under the [{name}, version {version}]"),
        Notice(label, f"Licensed under the [{name} v{version}]"),
        Notice(
            label,
            f"you can redistribute it and/or modify it under the terms of the [{name}] as published"
            f" by the Free Software Foundation, either [version {version} of the License]",
        ),
    ]


# Maps each label to its short identifier in the SPDX licence list.
_SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "cc0": "CC0-1.0",
    "epl-2": "EPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
}

# Official licence headers and common one-line declarations.
NOTICES = (
    Notice("mit", "Released [under the MIT License]", base=True),
    Notice("apache-2", "Licensed under the [Apache License, Version 2].0", base=True),
    Notice("cc-by-nc", "Licensed under [CC BY-NC] 4.0", base=True),
    Notice(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        " [software and associated documentation files]",
    ),
    Notice(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Notice(
        "isc",
        "[Permission to use, copy, modify, and/or distribute] this software for any purpose"
        " [with or without fee] is hereby granted",
    ),
    Notice("mpl-2", "is subject to the terms of the [Mozilla Public License, v. 2].0"),
    Notice("mpl-2", "Licensed under the [Mozilla Public License, Version 2].0"),
    Notice(
        "epl-2", "made available under the terms of the [Eclipse Public License 2].0"
    ),
    Notice(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
    Notice("cc0", "[CC0 1.0] Universal"),
    Notice("cc-by", "Licensed under [CC BY 4.0]"),
    Notice(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Notice("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    Notice(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike] 4.0"
    ),
    Notice(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial] 4.0"
    ),
    Notice("cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    Notice("all-rights-reserved", "[All rights reserved]"),
    *_build_gnu_notices("gpl-2", "GNU General Public License", "2"),
    *_build_gnu_notices("gpl-3", "GNU General Public License", "3"),
    *_build_gnu_notices("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_notices("lgpl-3", "GNU Lesser General Public License", "3"),
    *_build_gnu_notices("agpl-3", "GNU Affero General Public License", "3"),
    *(
        Notice(label, f"[SPDX-License-Identifier: {identifier}]")
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ),
)
