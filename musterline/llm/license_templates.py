"""Text templates for detecting common licenses: short notices and opening passages."""

from __future__ import annotations

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    """A passage of three or more words that identifies a license, ignoring case and punctuation."""

    license: str
    category: str
    text: str


def _build_templates(
    license_id: str, category: str, *texts: str
) -> list[LicenseTemplate]:
    spdx_tag = f"SPDX-License-Identifier: {license_id}"
    return [LicenseTemplate(license_id, category, text) for text in (spdx_tag, *texts)]


def _build_gnu_templates(
    short_name: str, title: str, version: str
) -> list[LicenseTemplate]:
    # The header excerpt is sized so that a different title or version falls below 0.8 containment.
    return _build_templates(
        f"{short_name}-{float(version)}",
        COPYLEFT,
        f"GNU {title}, version {version}",
        f"under the terms of the GNU {title} as published by the Free Software Foundation, "
        f"either version {version} of the License",
    )


def _build_cc_templates(terms: str, title: str, category: str) -> list[LicenseTemplate]:
    texts = (f"CC {terms} 4.0", f"Creative Commons {title} 4.0")
    return [LicenseTemplate(f"CC-{terms}-4.0", category, text) for text in texts]


TEMPLATES = (
    *_build_templates(
        "MIT",
        PERMISSIVE,
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so",
    ),
    *_build_templates(
        "Apache-2.0",
        PERMISSIVE,
        "Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    *_build_templates(
        "BSD",
        PERMISSIVE,
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    *_build_templates(
        "ISC",
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    *_build_templates(
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain",
    ),
    *_build_templates("CC0-1.0", PERMISSIVE, "CC0 1.0 Universal"),
    *_build_templates(
        "MPL-2.0",
        COPYLEFT,
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    *_build_gnu_templates("GPL", "General Public License", "2"),
    *_build_gnu_templates("GPL", "General Public License", "3"),
    *_build_gnu_templates("LGPL", "Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL", "Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL", "Affero General Public License", "3"),
    *_build_cc_templates("BY", "Attribution", PERMISSIVE),
    *_build_cc_templates("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    *_build_cc_templates("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    *_build_cc_templates("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    *_build_cc_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED
    ),
    *_build_cc_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED
    ),
    LicenseTemplate("All-Rights-Reserved", RESTRICTED, "All rights reserved"),
)
