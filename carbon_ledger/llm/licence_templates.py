"""Names and standard wording of common licences, used to train the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceFamily:
    """A group of versions of the same licence.

    Attributes:
        names: Common names for the licence. Each is substituted into all `GRANT_TEMPLATES` and `MENTION_TEMPLATES`.
        identifiers: SPDX identifiers.
        clauses: Phrases from the licence text that identify it without naming it.
    """

    names: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    clauses: tuple[str, ...] = ()


FAMILIES = {
    "mit": LicenceFamily(
        ("MIT License", "MIT Licence", "Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy",
        ),
    ),
    "apache": LicenceFamily(
        ("Apache License", "Apache Licence", "Apache Software License", "Apache 2.0"),
        ("Apache-2.0",),
        ("Licensed to the Apache Software Foundation (ASF) under one",),
    ),
    "bsd": LicenceFamily(
        (
            "BSD License",
            "BSD-style license",
            "BSD 2-Clause",
            "BSD 3-Clause",
            "New BSD",
            "Simplified BSD",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        ("Redistribution and use in source and binary forms, with or without",),
    ),
    "isc": LicenceFamily(
        ("ISC License",),
        ("ISC",),
        ("Permission to use, copy, modify, and/or distribute this software for any",),
    ),
    "mpl": LicenceFamily(("Mozilla Public License", "MPL 2.0"), ("MPL-1.1", "MPL-2.0")),
    "gpl": LicenceFamily(
        ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
        ("GPL-2.0", "GPL-3.0"),
    ),
    "lgpl": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL",
        ),
        ("LGPL-2.1", "LGPL-3.0"),
    ),
    "agpl": LicenceFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL"), ("AGPL-3.0",)
    ),
    "gfdl": LicenceFamily(
        ("GNU Free Documentation License", "GFDL"), ("GFDL-1.2", "GFDL-1.3")
    ),
    "cc-by": LicenceFamily(
        (
            "CC BY 3.0",
            "CC BY 4.0",
            "CC BY license",
            "Creative Commons Attribution 4.0",
            "Creative Commons Attribution License",
        ),
        ("CC-BY-3.0", "CC-BY-4.0"),
    ),
    "cc-by-sa": LicenceFamily(
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"), ("CC-BY-SA",)
    ),
    "cc-by-nc": LicenceFamily(
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        ),
        ("CC-BY-NC",),
    ),
    "cc-by-nd": LicenceFamily(
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"), ("CC-BY-ND",)
    ),
    "public-domain": LicenceFamily(
        ("CC0", "Unlicense"),
        ("CC0-1.0", "Unlicense"),
        ("released into the public domain", "dedicated to the public domain"),
    ),
    "proprietary": LicenceFamily(
        ("proprietary license", "commercial license"),
        clauses=(
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced",
        ),
    ),
}

# Templates for licence grants, and the prefixes and suffixes that commonly surround them.
GRANT_TEMPLATES = (
    "under {}",
    "under the {}",
    "under a {}",
    "the terms of the {}",
    "governed by a {}",
    "License: {}",
)
NOTICE_PREFIXES = (
    "",
    "Licensed",
    "Released",
    "Distributed",
    "This work is licensed",
    "Text is available",
    "Copyright 2020",
)
NOTICE_SUFFIXES = (
    "",
    "version 2",
    "version 3",
    "Version 2.0",
    "4.0 International",
    "See the LICENSE file for details",
)

# Negative examples that mention a licence, or share vocabulary with one, without granting it.
MENTION_TEMPLATES = (
    "A short history of the {}",
    "Is the {} right for you?",
    "They compared the {} with others",
)
HARD_NEGATIVES = (
    "She studied at MIT",
    "The Apache web server was released in the same year",
    "You need a license to drive",
    "The park is open to the general public",
    "All seats are reserved",
    "He was released under the terms of a treaty",
    "Human rights apply to all",
    "Permission is granted to any person who asks",
    "The domain was released to the public",
    "Commons are a source of creative work",
)
