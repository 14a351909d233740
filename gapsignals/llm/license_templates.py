"""Templates for common licence notices, named by their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One notice `form` for a `license`. Licences in the same `family` have near-identical text."""

    family: str
    license: str
    form: str
    text: str


# GNU licence titles and versions.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}

# Creative Commons terms, valid combinations and versions.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: 1. Redistributions
    of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""

# Maps (family, licence) to the notice text for each form.
_NOTICES = {
    ("MIT", "MIT"): {
        "mention": "under the MIT License",
        "grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of
            this software and associated documentation files (the "Software"), to deal in the
            Software without restriction, including without limitation the rights to use, copy,
            modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    },
    ("Apache", "Apache-2.0"): {
        "mention": "under the Apache License, Version 2.0",
        "grant": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
            this file except in compliance with the License. You may obtain a copy of the
            License""",
    },
    ("BSD", "BSD-2-Clause"): {
        "mention": "under the BSD 2-Clause License",
        "grant": _BSD_CONDITIONS,
    },
    ("BSD", "BSD-3-Clause"): {
        "mention": "under the BSD 3-Clause License",
        "grant": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of
            its contributors may be used to endorse or promote products derived from this software
            without specific prior written permission.""",
    },
    ("ISC", "ISC"): {
        "mention": "under the ISC License",
        "grant": """Permission to use, copy, modify, and/or distribute this software for any purpose
            with or without fee is hereby granted, provided that the above copyright notice and this
            permission notice appear in all copies.""",
    },
    ("MPL", "MPL-2.0"): {
        "mention": "under the Mozilla Public License, version 2.0",
        "grant": """This Source Code Form is subject to the terms of the Mozilla Public License,
            v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one""",
    },
    ("public domain", "Unlicense"): {
        "grant": "This is free and unencumbered software released into the public domain."
    },
    ("public domain", "CC0-1.0"): {"mention": "CC0 1.0 Universal"},
}


def _build_gnu_templates() -> list[LicenseTemplate]:
    templates = []
    for name, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            grant = f"""you can redistribute it and/or modify it under the terms of the {title} as
                published by the Free Software Foundation, either version {version} of the
                License"""
            forms = {"mention": f"{title}, version {version}", "grant": grant}
            license_id = f"{name}-{float(version)}"
            templates += [
                LicenseTemplate("GNU", license_id, *form) for form in forms.items()
            ]
    return templates


def _build_creative_commons_templates() -> list[LicenseTemplate]:
    templates = []
    for kind in _CC_KINDS:
        title = "-".join(_CC_TERMS[term] for term in kind.split("-"))
        for version in _CC_VERSIONS:
            forms = {
                "mention": f"CC {kind} {version}",
                "title": f"Commons {title} {version}",
            }
            templates += [
                LicenseTemplate("CC", f"CC-{kind}-{version}", *form)
                for form in forms.items()
            ]
    return templates


def build_standard_templates() -> list[LicenseTemplate]:
    """Mentions, grant paragraphs and SPDX tags of common licences, and "all rights reserved"."""
    notices = [
        LicenseTemplate(*key, *form)
        for key, forms in _NOTICES.items()
        for form in forms.items()
    ]
    notices += _build_gnu_templates()
    spdx_tags = [
        LicenseTemplate(family, name, "tag", f"License-Identifier: {name}")
        for family, name in dict.fromkeys((t.family, t.license) for t in notices)
    ]
    rights_reserved = LicenseTemplate(
        "reserved", "All-Rights-Reserved", "mention", "All rights reserved"
    )
    return [*notices, *spdx_tags, *_build_creative_commons_templates(), rights_reserved]
