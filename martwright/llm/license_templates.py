"""Text templates for common license notices."""

from dataclasses import dataclass

# License categories, ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "share_alike", "non_commercial", "reserved")


@dataclass(frozen=True)
class License:
    """A license's name (its SPDX identifier, if any), ``TERMS`` category and notice templates."""

    name: str
    terms: str
    templates: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.terms not in TERMS:
            raise ValueError(
                f"the terms of {self.name} must be one of {', '.join(TERMS)}"
            )


def _build_gnu_license(name: str, title: str, version: str) -> License:
    notice = f"licensed under the GNU {title}, version {version}"
    header = f"""under the terms of the GNU {title} as published by the Free Software Foundation,
        either version {version} of the License"""
    return License(name, "share_alike", (notice, header))


def _build_creative_commons_license(elements: str, title: str, terms: str) -> License:
    short_notice = f"Licensed under CC {elements} 4.0"
    full_notice = f"Creative Commons {title} 4.0 International License"
    return License(f"CC-{elements}-4.0", terms, (short_notice, full_notice))


# Templates are short notices or the opening words of official license texts and standard headers.
COMMON_LICENSES = (
    License(
        "CC0-1.0", "public_domain", ("CC0 1.0 Universal Public Domain Dedication",)
    ),
    License(
        "Unlicense",
        "public_domain",
        ("This is free and unencumbered software released into the public domain",),
    ),
    License(
        "MIT",
        "permissive",
        (
            "Released under the MIT License",
            """Permission is hereby granted, free of charge, to any person obtaining a copy of this
            software and associated documentation files (the "Software"), to deal in the Software
            without restriction""",
        ),
    ),
    License(
        "Apache-2.0",
        "permissive",
        (
            "Licensed under the Apache License, Version 2.0",
            "Apache License Version 2.0, January 2004",
        ),
    ),
    License(
        "BSD",
        "permissive",
        (
            """Redistribution and use in source and binary forms, with or without modification, are
            permitted provided that the following conditions are met""",
        ),
    ),
    License(
        "ISC",
        "permissive",
        (
            """Permission to use, copy, modify, and/or distribute this software for any purpose with
            or without fee is hereby granted""",
        ),
    ),
    License(
        "MPL-2.0",
        "share_alike",
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    _build_gnu_license("GPL-2.0", "General Public License", "2"),
    _build_gnu_license("GPL-3.0", "General Public License", "3"),
    _build_gnu_license("LGPL-3.0", "Lesser General Public License", "3"),
    _build_gnu_license("AGPL-3.0", "Affero General Public License", "3"),
    _build_creative_commons_license("BY", "Attribution", "permissive"),
    _build_creative_commons_license("BY-SA", "Attribution-ShareAlike", "share_alike"),
    _build_creative_commons_license(
        "BY-NC", "Attribution-NonCommercial", "non_commercial"
    ),
    _build_creative_commons_license(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    _build_creative_commons_license("BY-ND", "Attribution-NoDerivatives", "reserved"),
    _build_creative_commons_license(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "reserved"
    ),
    License("All-Rights-Reserved", "reserved", ("All rights reserved",)),
)
