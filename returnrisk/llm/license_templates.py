"""Text templates for common licences, labelled with lower-case SPDX ids."""

from typing import NamedTuple


class Template(NamedTuple):
    """Licence text and the key phrases a match must contain. ``|`` separates phrase variants."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# One-line notice formats with a placeholder for the licence name.
NOTICE_FORMATS = (
    "licensed under the {}",
    "released under the {}",
    "distributed under the terms of the {}",
)

# Each licence's name, split into an ordered sequence of key phrases.
LICENSE_NAMES = {
    "agpl-3.0": ("GNU Affero General Public License", "version 3|v3"),
    "apache-2.0": ("Apache License", "version 2.0|license 2.0|v2"),
    "bsd-2-clause": ("BSD 2-Clause|2-Clause BSD", "License"),
    "bsd-3-clause": ("BSD 3-Clause|3-Clause BSD", "License"),
    "cc0-1.0": ("CC0 1.0",),
    "epl-2.0": ("Eclipse Public License", "2.0"),
    "gfdl-1.3": ("GNU Free Documentation License", "version 1.3|v1.3"),
    "gpl-2.0": ("GNU General Public License", "version 2|v2"),
    "gpl-3.0": ("GNU General Public License", "version 3|v3"),
    "isc": ("ISC License",),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1|v2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "version 3|v3"),
    "mit": ("MIT License|MIT Licence",),
    "mpl-2.0": ("Mozilla Public License", "version 2.0|v. 2.0|license 2.0"),
}

# Creative Commons licence abbreviations and their full names.
CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution ShareAlike",
    "by-nd": "Attribution NoDerivatives",
    "by-nc": "Attribution NonCommercial",
    "by-nc-sa": "Attribution NonCommercial ShareAlike",
    "by-nc-nd": "Attribution NonCommercial NoDerivatives",
}

_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as"
    " published by the Free Software Foundation, either {} of the License"
)
# Opening text of licences that are usually included verbatim, often without the licence name.
GRANT_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)


def standard_templates() -> list[Template]:
    """Return the built-in templates: notices, SPDX tags, GNU file headers and verbatim grants."""
    names = list(LICENSE_NAMES.items())
    for abbreviation, full_name in CREATIVE_COMMONS_TERMS.items():
        for version in ("3.0", "4.0"):
            variants = (
                f"CC {abbreviation} {version}",
                f"Creative Commons {full_name} {version}",
            )
            names += [
                (f"cc-{abbreviation}-{version}", (variant,)) for variant in variants
            ]

    templates = list(GRANT_TEMPLATES)
    for label, phrases in names:
        canonical = [phrase.partition("|")[0] for phrase in phrases]
        templates += [
            Template(label, notice.format(" ".join(canonical)), phrases)
            for notice in NOTICE_FORMATS
        ]
        if "gpl" in label:
            templates.append(Template(label, _GNU_HEADER.format(*canonical), phrases))
    spdx_tags = {label: f"SPDX-License-Identifier: {label}" for label, _ in names}
    return templates + [
        Template(label, tag, (tag,)) for label, tag in spdx_tags.items()
    ]
