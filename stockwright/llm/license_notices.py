"""Default notices and phrases for the license scan."""

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A reference sentence that identifies a license.

    Notices can differ by only a few words, so a block is assigned the `label` only if it contains all
    of the `key_words`, and only the best-matching notice in each `family` is used.
    """

    label: str
    text: str
    key_words: str = ""
    family: str | None = None


# Exact phrases, matched anywhere in a document, mapped to their license labels.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# GNU license labels mapped to the words that distinguish each variant.
_GNU_VARIANTS = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
# Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard short notices and opening sentences of public licenses.
LICENSE_NOTICES = (
    LicenseNotice("mit", "Licensed under the MIT License.", "mit"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
    ),
    LicenseNotice(
        "apache-2", "Licensed under the Apache License, Version 2.0.", "apache 2"
    ),
    LicenseNotice("bsd", "Licensed under the BSD License.", "bsd"),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met.",
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "fee",
    ),
    LicenseNotice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "mozilla",
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseNotice("cc0", "This work is marked with CC0 1.0 Universal.", "cc0"),
    LicenseNotice("all-rights-reserved", "All rights reserved."),
    *(
        LicenseNotice(label, text, f"GNU {name}", "gnu")
        for label, name in _GNU_VARIANTS.items()
        for text in (
            f"Licensed under the GNU {name} Public License.",
            f"You can redistribute it and/or modify it under the terms of the GNU {name} Public License as "
            "published by the Free Software Foundation.",
        )
    ),
    *(
        LicenseNotice(f"cc-{abbreviation.lower()}", text, key_words, "creative commons")
        for abbreviation, name in _CREATIVE_COMMONS_VARIANTS.items()
        for text, key_words in (
            (f"Licensed under CC {abbreviation} 4.0.", f"CC {abbreviation}"),
            (
                f"Licensed under a Creative Commons {name} License.",
                f"Creative Commons {name}",
            ),
        )
    ),
)
