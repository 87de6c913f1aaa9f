"""Templates for common licence notices, labelled by SPDX identifier. A licence may have multiple templates."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a licence notice. Matching ignores case, punctuation and line breaks."""

    license: str
    text: str


_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License."""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

_GNU = """
    free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free
    Software Foundation, either version {version} of the License, or (at your option) any later version."""

_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    Template("MIT", _MIT),
    Template("MIT", "under the MIT License"),
    Template("ISC", _ISC),
    Template("Apache-2.0", _APACHE),
    Template("Apache-2.0", "under the Apache License, Version 2.0"),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE),
    Template("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    *(
        Template(f"{spdx}-or-later", _GNU.format(name=name, version=version))
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        Template(spdx, f"under the GNU {name}, version {version}")
        for spdx, name, version in _GNU_LICENSES
    ),
    *(Template(f"CC-{code}-4.0", f"under CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *(
        Template(f"CC-{code}-4.0", f"Creative Commons {name} 4.0")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    Template("CC0-1.0", "under CC0 1.0"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# Every template contains at least one of these words, so texts without any are skipped.
TRIGGER_WORDS = (
    "license",
    "licence",
    "copyright",
    "reserved",
    "commons",
    "cc",
    "cc0",
    "unencumbered",
)

# Adding or removing one of these words changes which licence a notice refers to, or invalidates the notice.
NEGATIONS = frozenset({"not", "no", "non", "never", "neither", "nor"})
CRITICAL_WORDS = NEGATIONS | {
    "only",
    "except",
    "without",
    "prohibited",
    "commercial",
    "noncommercial",
    "lesser",
    "affero",
    "later",
}
