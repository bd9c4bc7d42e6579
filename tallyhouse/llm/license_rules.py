"""Default sentence patterns and rules for licence detection."""

from __future__ import annotations

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# Ordered from least to most restrictive.
TERMS = (PERMISSIVE, COPYLEFT, RESTRICTED)


class LicenseRule(NamedTuple):
    """A licence and the sequence of sentence ids that identifies it.

    ``sentences`` is a space-separated sequence of ids. ``a|b`` matches either id, and a trailing
    ``?`` makes a step optional.
    """

    license: str
    terms: str
    sentences: str


# Only sentences containing one of these stems are classified; the rest are skipped as ordinary prose.
LEGAL_STEMS = (
    "licens",
    "licenc",
    "copyright",
    "©",
    "rights reserved",
    "warrant",
    "permission",
    "redistribut",
    "public domain",
    "creative commons",
    "liable",
    "endorse",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

_GRANT = r"(?:under|spdx license identifier|^license)(?: the terms of)?(?: the| an?)?"
_COMMONS = rf"{_GRANT} (?:cc by|creative commons attribution)"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w+)"
_VERSION = "(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| )"
_GPL = rf"{_GRANT} (?:gnu )?(?:general public license|gpl)"
_LGPL = rf"{_GRANT} (?:gnu )?(?:(?:lesser|library) general public license|lgpl)"

# Maps each sentence id to a regex over normalised text. The first match takes precedence.
SENTENCE_PATTERNS = {
    "denial": r"(?:not|never|no longer) (?:be )?(?:licensed|released|distributed|available) under",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorse": "be used to endorse or promote products derived from this software",
    "apache_grant": rf"{_GRANT} apache(?: software)?(?: license)?{_VERSION}2",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "unless required by applicable law or agreed to in writing software",
    "apache_see": "see the license for the specific language governing permissions",
    "agpl3_grant": rf"{_GRANT} (?:gnu )?(?:affero general public license|agpl){_VERSION}3",
    "lgpl21_grant": rf"{_LGPL}{_VERSION}2 1",
    "lgpl3_grant": rf"{_LGPL}{_VERSION}3",
    "gpl2_grant": rf"{_GPL}{_VERSION}2",
    "gpl3_grant": rf"{_GPL}{_VERSION}3",
    "gpl_grant": _GPL,
    "gnu_as_is": "is distributed in the hope that it will be useful but without any warranty",
    "gnu_see": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu_copy": r"you should have received a copy of the gnu (?:\w+ )?general public license",
    "mpl2_grant": rf"(?:{_GRANT}|terms of the) (?:mozilla public license|mpl){_VERSION}2",
    "epl2_grant": rf"{_GRANT} (?:eclipse public license|epl){_VERSION}2",
    "mit_named": rf"{_GRANT} mit",
    "isc_named": rf"{_GRANT} isc",
    "bsd3_named": rf"{_GRANT} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd2_named": rf"{_GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "cc_by_nc_sa": f"{_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "cc_by_nc_nd": f"{_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    "cc_by_nc": f"{_COMMONS} {_NON_COMMERCIAL}",
    "cc_by_nd": f"{_COMMONS} {_NO_DERIVATIVES}",
    "cc_by_sa": f"{_COMMONS} {_SHARE_ALIKE}",
    "cc_by": _COMMONS,
    "cc0": rf"{_GRANT} (?:cc0|creative commons (?:cc0|zero))",
    "unlicense": rf"{_GRANT} unlicense|free and unencumbered software released into the public",
    "dedication": "(?:released into|placed in|dedicated to|work is in) the public domain",
    "as_is": "software is provided (?:by .{1,80} )?as is",
    "no_liability": "in no event shall .{1,80} be liable",
    "reserved": "all rights reserved",
    "copyright": r"copyright (?:copyright )?\d{4}",
}

_GNU_TAIL = "gnu_as_is? gnu_see? gnu_copy?"
_BSD_HEAD = "reserved? bsd_grant bsd_source bsd_binary"
_DISCLAIMER = "as_is? no_liability?"

# Each rule consumes the sentences it matches, so longer rules come first. "All rights reserved"
# is treated as boilerplate directly before a grant, and as a restriction anywhere else.
RULES = (
    LicenseRule("BSD-3-Clause", PERMISSIVE, f"{_BSD_HEAD} bsd_endorse {_DISCLAIMER}"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, f"{_BSD_HEAD} as_is no_liability?"),
    LicenseRule("MIT", PERMISSIVE, f"reserved? mit_grant mit_notice {_DISCLAIMER}"),
    LicenseRule("ISC", PERMISSIVE, "reserved? isc_grant as_is no_liability?"),
    LicenseRule(
        "Apache-2.0",
        PERMISSIVE,
        "reserved? apache_grant apache_copy? apache_as_is? apache_see?",
    ),
    LicenseRule("AGPL-3.0", COPYLEFT, f"reserved? agpl3_grant {_GNU_TAIL}"),
    LicenseRule("LGPL-2.1", COPYLEFT, f"reserved? lgpl21_grant {_GNU_TAIL}"),
    LicenseRule("LGPL-3.0", COPYLEFT, f"reserved? lgpl3_grant {_GNU_TAIL}"),
    LicenseRule("GPL-2.0", COPYLEFT, f"reserved? gpl2_grant {_GNU_TAIL}"),
    LicenseRule("GPL-3.0", COPYLEFT, f"reserved? gpl3_grant {_GNU_TAIL}"),
    LicenseRule("GPL", COPYLEFT, f"reserved? gpl_grant {_GNU_TAIL}"),
    LicenseRule("MPL-2.0", COPYLEFT, "reserved? mpl2_grant"),
    LicenseRule("EPL-2.0", COPYLEFT, "reserved? epl2_grant"),
    LicenseRule("MIT", PERMISSIVE, "reserved? mit_named"),
    LicenseRule("ISC", PERMISSIVE, "reserved? isc_named"),
    LicenseRule("BSD-3-Clause", PERMISSIVE, "reserved? bsd3_named"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "reserved? bsd2_named"),
    LicenseRule("CC-BY-NC-SA", RESTRICTED, "cc_by_nc_sa"),
    LicenseRule("CC-BY-NC-ND", RESTRICTED, "cc_by_nc_nd"),
    LicenseRule("CC-BY-NC", RESTRICTED, "cc_by_nc"),
    LicenseRule("CC-BY-ND", RESTRICTED, "cc_by_nd"),
    LicenseRule("CC-BY-SA", COPYLEFT, "cc_by_sa"),
    LicenseRule("CC-BY", PERMISSIVE, "cc_by"),
    LicenseRule("CC0-1.0", PERMISSIVE, "cc0"),
    LicenseRule("Unlicense", PERMISSIVE, "unlicense"),
    LicenseRule("Public-Domain", PERMISSIVE, "dedication"),
    LicenseRule("All-Rights-Reserved", RESTRICTED, "reserved"),
)
