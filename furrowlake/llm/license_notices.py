"""Standard notice texts for common licenses."""

from dataclasses import dataclass

# License usage categories, ordered from least to most restrictive.
USAGES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


@dataclass(frozen=True)
class License:
    """A license's name (its SPDX identifier, if any), usage category from ``USAGES`` and notice texts."""

    name: str
    usage: str
    notices: tuple[str, ...]

    def __post_init__(self):
        if self.usage not in USAGES:
            raise ValueError(
                f"usage must be one of {', '.join(USAGES)}, not {self.usage!r}"
            )


def _build_gnu_license(name: str, title: str, version: str) -> License:
    notices = (
        f"This work is licensed under the GNU {title}, version {version}.",
        f"You can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free Software"
        f" Foundation, either version {version} of the License, or (at your option) any later version.",
    )
    return License(name, "copyleft", notices)


def _build_cc_licenses(terms: str, title: str, usage: str) -> list[License]:
    def build_notices(version: str, scope: str) -> tuple[str, ...]:
        full_notice = (
            f"Licensed under a Creative Commons {title} {version} {scope} License."
        )
        return f"Licensed under CC {terms} {version}.", full_notice

    scopes = {"3.0": "Unported", "4.0": "International"}
    return [
        License(f"CC-{terms}-{version}", usage, build_notices(version, scope))
        for version, scope in scopes.items()
    ]


# Each notice is either the publisher's official or recommended wording, or the common one-line form.
COMMON_LICENSES = (
    License(
        "MIT",
        "permissive",
        (
            "Released under the MIT License.",
            "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            ' associated documentation files (the "Software"), to deal in the Software without restriction',
        ),
    ),
    License(
        "Apache-2.0",
        "permissive",
        (
            "Licensed under the Apache License, Version 2.0.",
            'Under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with'
            " the License. You may obtain a copy of the License at",
        ),
    ),
    License(
        "BSD",
        "permissive",
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met",
        ),
    ),
    License(
        "ISC",
        "permissive",
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted, provided that the above copyright notice and this permission notice appear in all"
            " copies.",
        ),
    ),
    License(
        "MPL-2.0",
        "copyleft",
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    _build_gnu_license("GPL-2.0", "General Public License", "2"),
    _build_gnu_license("GPL-3.0", "General Public License", "3"),
    _build_gnu_license("LGPL-2.1", "Lesser General Public License", "2.1"),
    _build_gnu_license("LGPL-3.0", "Lesser General Public License", "3"),
    _build_gnu_license("AGPL-3.0", "Affero General Public License", "3"),
    *_build_cc_licenses("BY", "Attribution", "permissive"),
    *_build_cc_licenses("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_cc_licenses("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    *_build_cc_licenses("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    *_build_cc_licenses(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    *_build_cc_licenses(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"
    ),
    License(
        "CC0-1.0", "public_domain", ("This work is marked with CC0 1.0 Universal.",)
    ),
    License(
        "Unlicense",
        "public_domain",
        ("This is free and unencumbered software released into the public domain.",),
    ),
    License("All-Rights-Reserved", "reserved", ("All rights reserved.",)),
)
