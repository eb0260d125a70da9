"""Notice templates for common licenses, labeled with their SPDX identifiers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice template. A match must align all `marks`, the keywords that distinguish similar licenses.

    The first keyword is used to prefilter texts, so it should be rare in ordinary prose.
    """

    license: str
    marks: str
    text: str


def _build_short_notice_templates(
    license_id: str, keywords: str, name: str
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(license_id, keywords, f"{verb} under {name}")
        for verb in ("Licensed", "Released", "Distributed")
    ]


def _build_gnu_templates(
    license_id: str, variant: str, version: str
) -> list[LicenseTemplate]:
    name = f"the GNU {variant} General Public License"
    keywords = f"gnu {variant} {version}"
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of {name} "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    return [
        LicenseTemplate(license_id, keywords, header),
        *_build_short_notice_templates(
            license_id, keywords, f"{name}, version {version}"
        ),
    ]


def _build_creative_commons_templates(terms: str) -> list[LicenseTemplate]:
    term_names = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    license_id = f"CC-{terms}-4.0"
    title = "-".join(term_names[term] for term in terms.split("-"))
    return [
        LicenseTemplate(
            license_id,
            f"{title} 4",
            f"licensed under a Creative Commons {title} 4.0 International License",
        ),
        *_build_short_notice_templates(license_id, f"cc {terms} 4", f"CC {terms} 4.0"),
    ]


_BSD_2_CLAUSE_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

COMMON_LICENSES = (
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved rights all", "All rights reserved"
    ),
    *_build_short_notice_templates("MIT", "license mit", "the MIT License"),
    LicenseTemplate(
        "MIT",
        "sublicense",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions",
    ),
    *_build_short_notice_templates(
        "Apache-2.0", "apache 2", "the Apache License, Version 2.0"
    ),
    LicenseTemplate("BSD-2-Clause", "redistribution", _BSD_2_CLAUSE_TEXT),
    LicenseTemplate(
        "BSD-3-Clause",
        "endorse",
        f"{_BSD_2_CLAUSE_TEXT} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    LicenseTemplate(
        "ISC",
        "hereby fee appear",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "mozilla 2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_build_gnu_templates("GPL-2.0", "", "2"),
    *_build_gnu_templates("GPL-3.0", "", "3"),
    *_build_gnu_templates("LGPL-2.1", "Lesser", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "Lesser", "3"),
    *_build_gnu_templates("AGPL-3.0", "Affero", "3"),
    *_build_short_notice_templates("CC0-1.0", "cc0", "CC0 1.0"),
    *(
        template
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for template in _build_creative_commons_templates(terms)
    ),
)
