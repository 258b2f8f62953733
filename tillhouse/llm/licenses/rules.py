"""License detection rules, based on the official license texts and names.

A rule consists of a label, keywords and a regular expression. Keywords and patterns match whole words in normalized
text: lowercase, with all ASCII punctuation replaced by single spaces, so "v2.0" becomes "v2 0" and "and/or" becomes
"and or". Keywords are pipe-separated words or phrases used as a prefilter. The pattern only runs on texts that contain
one of them, so every match must contain one. Labels are lowercase SPDX identifiers where available.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. A rule without a ``label`` is not reported and only suppresses overlapping matches."""

    label: str | None
    keywords: str
    pattern: str
    priority: int
    confidence: float


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = "(?:or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?)"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_GPL = f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}"
_LGPL = (
    f"(?:gnu )?lesser general public {_LICENSE} (?:lgpl )?{_BY_FSF}{_VERSION_PREFIX}"
)
_AGPL = (
    f"(?:gnu )?affero general public {_LICENSE} (?:agpl )?{_BY_FSF}{_VERSION_PREFIX}"
)
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_BSD = "redistribution and use in source and binary forms with or without modification are permitted"
_MIT = "permission is hereby granted free of charge to any person obtaining a copy"
_ISC = "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"


def _gap_pattern(max_words: int) -> str:
    """Return a pattern matching up to ``max_words`` words. Bounding the gap keeps matching linear in text length."""
    return f"(?:[^ ]+ ){{0,{max_words}}}?"


# Statements that mention a license without granting it.
_NEGATION_RULES = [
    (
        None,
        "under",
        "(?:not|no longer|never) (?:licen[sc]ed|released|distributed|available) under (?:the |an? )?[^ ]+",
    ),
    (None, "covered by", "not covered by (?:the |an? )?[^ ]+"),
    (
        None,
        "compatible with|incompatible with",
        "(?:in)?compatible with (?:the )?[^ ]+",
    ),
    (None, "gpl compatible|gpl incompatible", "gpl (?:in)?compatible"),
    (None, "public domain", "not (?:yet )?(?:in the )?public domain"),
]

# Excerpts from licenses that extend the text of another license.
_EXTENDED_TEXT_RULES = [
    (
        "bsd-4-clause",
        "advertising materials",
        f"{_BSD} {_gap_pattern(90)}all advertising materials mentioning features",
    ),
    (
        "bsd-3-clause-clear",
        "patent rights are granted",
        f"{_BSD} {_gap_pattern(130)}patent rights are granted by this license",
    ),
    (
        "x11",
        "x consortium",
        f"{_MIT} {_gap_pattern(190)}name of the x consortium shall not be used",
    ),
    (
        "json",
        "good not evil",
        f"(?:{_MIT} {_gap_pattern(100)})?software shall be used for good not evil",
    ),
    (
        "ncsa",
        "deal with the software",
        f"{_MIT} {_gap_pattern(12)}to deal with the software without restriction",
    ),
]

_TEXT_RULES = [
    ("mit", "hereby granted", f"{_MIT} of this software"),
    (
        "mit",
        "substantial portions",
        "permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsd-3-clause",
        "endorse or promote",
        f"{_BSD} {_gap_pattern(100)}to endorse or promote products",
    ),
    ("bsd-2-clause", "binary forms", _BSD),
    (
        "isc",
        "without fee",
        f"{_ISC} is hereby granted provided that the above copyright notice",
    ),
    ("0bsd", "without fee", f"{_ISC} is hereby granted the software is provided"),
    (
        "apache-2.0",
        "this file except",
        "apache license version 2 0 the license you may not use this file except",
    ),
    (
        "apache-2.0",
        "use reproduction and",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "apache software foundation",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "gpl-3.0",
        "copyleft license",
        "gnu general public license is a free copyleft license for software",
    ),
    ("gpl-2.0", "june 1991", "gnu general public license version 2 june 1991"),
    (
        "lgpl-2.1",
        "february 1999",
        "gnu lesser general public license version 2 1 february 1999",
    ),
    (
        "agpl-3.0",
        "network server software",
        "cooperation with the community in the case of network server software",
    ),
    (
        "mpl-2.0",
        "source code form",
        "source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "or organization",
        "granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "postgresql",
        "written agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    ("ofl-1.1", "font software", "to any person obtaining a copy of the font software"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "openssl",
        "openssl project",
        "this product includes software developed by the openssl project",
    ),
    (
        "fsfap",
        "without royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited permission",
        "free software foundation gives unlimited permission to copy",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "hpnd",
        "supporting",
        "copyright notice and this permission notice appear in supporting documentation",
    ),
    (
        "cc0-1.0",
        "waived all copyright",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("gfdl", "invariant sections", "with no invariant sections no front cover texts"),
    ("pdm-1.0", "known restrictions", "free of known restrictions under copyright law"),
]

# URLs where licenses are published.
_URL_RULES = [
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("mit", "opensource org", "opensource org licenses? mit"),
    ("bsd-3-clause", "opensource org", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource org", "opensource org licenses? isc"),
    ("gpl", "gnu org", "gnu org (?:licenses|copyleft) gpl(?! [123] )"),
    ("lgpl", "gnu org", "gnu org (?:licenses lgpl|copyleft lesser)(?! [23] )"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse org", "eclipse org legal epl v10"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("ofl-1.1", "sil org", "scripts sil org ofl"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("pdm-1.0", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
]

# License names and identifiers with a version.
_VERSION_RULES = [
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}2(?: 0|(?= {_LICENSE}))",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("gpl-1.0", "general public", f"{_GPL}1"),
    ("gpl-2.0", "general public", f"{_GPL}2"),
    ("gpl-3.0", "general public", f"{_GPL}3"),
    (
        "gpl-2.0-or-later",
        "general public",
        f"{_GPL}2 (?:0 )?(?:of the license )?{_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general public",
        f"{_GPL}3 (?:0 )?(?:of the license )?{_OR_LATER}",
    ),
    ("gpl-2.0", "gpl|gpl2|gplv2", f"(?:gpl {_VERSION_PREFIX}|gplv?)2"),
    ("gpl-3.0", "gpl|gpl3|gplv3", f"(?:gpl {_VERSION_PREFIX}|gplv?)3"),
    (
        "gpl-2.0-or-later",
        "gpl|gpl2|gplv2",
        f"(?:gpl {_VERSION_PREFIX}|gplv?)2 (?:0 )?{_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gpl|gpl3|gplv3",
        f"(?:gpl {_VERSION_PREFIX}|gplv?)3 (?:0 )?{_OR_LATER}",
    ),
    (
        "lgpl-2.0",
        "library general",
        f"(?:gnu )?library general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}2",
    ),
    ("lgpl-2.1", "lesser general", f"{_LGPL}2 1"),
    ("lgpl-3.0", "lesser general", f"{_LGPL}3"),
    (
        "lgpl-2.1-or-later",
        "lesser general",
        f"{_LGPL}2 1 (?:of the license )?{_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser general",
        f"{_LGPL}3 (?:0 )?(?:of the license )?{_OR_LATER}",
    ),
    ("lgpl-2.1", "lgpl|lgpl2|lgplv2", f"(?:lgpl {_VERSION_PREFIX}|lgplv?)2 1"),
    ("lgpl-3.0", "lgpl|lgpl3|lgplv3", f"(?:lgpl {_VERSION_PREFIX}|lgplv?)3"),
    ("agpl-1.0", "affero", f"{_AGPL}1"),
    ("agpl-3.0", "affero", f"{_AGPL}3"),
    ("agpl-3.0-or-later", "affero", f"{_AGPL}3 (?:0 )?(?:of the license )?{_OR_LATER}"),
    ("agpl-3.0", "agpl|agpl3|agplv3", f"(?:agpl {_VERSION_PREFIX}|agplv?)3"),
    (
        "gfdl-1.1",
        "free documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    (
        "gfdl-1.2",
        "free documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "free documentation",
        f"free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    (
        "mpl-1.0",
        "mozilla|mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 0",
    ),
    (
        "mpl-1.1",
        "mozilla|mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    ("mpl-2.0", "mozilla|mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2"),
    (
        "epl-1.0",
        "eclipse|epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse|epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    (
        "cddl-1.0",
        "cddl|common development",
        f"(?:common development and distribution license|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "cddl|common development",
        f"(?:common development and distribution license|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.1",
        "eupl|union public",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "eupl|union public",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    (
        "afl-2.1",
        "academic free|afl",
        f"(?:academic free {_LICENSE} {_VERSION_PREFIX}|afl )2 1",
    ),
    (
        "afl-3.0",
        "academic free|afl",
        f"(?:academic free {_LICENSE} {_VERSION_PREFIX}|afl )3 0",
    ),
    (
        "osl-3.0",
        "open software|osl",
        f"(?:open software {_LICENSE} {_VERSION_PREFIX}|osl )3 0",
    ),
    (
        "ecl-2.0",
        "educational community",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    (
        "lppl-1.3c",
        "latex project|lppl",
        f"(?:latex project public {_LICENSE}|lppl) (?:either )?{_VERSION_PREFIX}1 3c?",
    ),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("zpl-2.1", "zope|zpl", f"(?:zope public {_LICENSE}|zpl) {_VERSION_PREFIX}2 1"),
    (
        "apsl-2.0",
        "apple public|apsl",
        f"(?:apple public source {_LICENSE}|apsl) {_VERSION_PREFIX}2 0",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "mulanpsl-2.0",
        "mulan|mulanpsl",
        f"mulan(?: ?psl| permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd {_LICENSE}",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd {_LICENSE}",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("0bsd", "0bsd|zero clause", "0bsd|zero clause bsd|bsd zero clause"),
    ("mit-0", "mit no|mit 0", f"mit no attribution|mit 0 {_LICENSE}|identifier mit 0"),
    ("cc-by-2.0", "cc by|creative commons", f"(?:cc by|{_CC}) 2 0"),
    ("cc-by-2.5", "cc by|creative commons", f"(?:cc by|{_CC}) 2 5"),
    ("cc-by-3.0", "cc by|creative commons", f"(?:cc by|{_CC}) 3 0"),
    ("cc-by-4.0", "cc by|creative commons", f"(?:cc by|{_CC}) 4 0"),
    ("cc-by-sa-2.0", "cc by|creative commons", f"(?:cc by sa|{_CC} {_SA}) 2 0"),
    ("cc-by-sa-2.5", "cc by|creative commons", f"(?:cc by sa|{_CC} {_SA}) 2 5"),
    (
        "cc-by-sa-3.0",
        "cc by|creative commons",
        f"(?:cc by sa|{_CC} {_SA}) (?:{_LICENSE} )?3 0",
    ),
    (
        "cc-by-sa-4.0",
        "cc by|creative commons",
        f"(?:cc by sa|{_CC} {_SA}) (?:{_LICENSE} )?4 0",
    ),
    ("cc-by-nd-3.0", "cc by|creative commons", f"(?:cc by nd|{_CC} {_ND}) 3 0"),
    ("cc-by-nd-4.0", "cc by|creative commons", f"(?:cc by nd|{_CC} {_ND}) 4 0"),
    ("cc-by-nc-2.0", "cc by|creative commons", f"(?:cc by nc|{_CC} {_NC}) 2 0"),
    ("cc-by-nc-3.0", "cc by|creative commons", f"(?:cc by nc|{_CC} {_NC}) 3 0"),
    ("cc-by-nc-4.0", "cc by|creative commons", f"(?:cc by nc|{_CC} {_NC}) 4 0"),
    (
        "cc-by-nc-sa-2.0",
        "cc by|creative commons",
        f"(?:cc by nc sa|{_CC} {_NC} {_SA}) 2 0",
    ),
    (
        "cc-by-nc-sa-3.0",
        "cc by|creative commons",
        f"(?:cc by nc sa|{_CC} {_NC} {_SA}) 3 0",
    ),
    (
        "cc-by-nc-sa-4.0",
        "cc by|creative commons",
        f"(?:cc by nc sa|{_CC} {_NC} {_SA}) 4 0",
    ),
    (
        "cc-by-nc-nd-2.0",
        "cc by|creative commons",
        f"(?:cc by nc nd|{_CC} {_NC} {_ND}) 2 0",
    ),
    (
        "cc-by-nc-nd-3.0",
        "cc by|creative commons",
        f"(?:cc by nc nd|{_CC} {_NC} {_ND}) 3 0",
    ),
    (
        "cc-by-nc-nd-4.0",
        "cc by|creative commons",
        f"(?:cc by nc nd|{_CC} {_NC} {_ND}) 4 0",
    ),
]

# License names without a version.
_NAME_RULES = [
    (
        "mit",
        "mit license|mit licence|mit licensed|mit lizenz",
        "mit (?:licen[sc]e|licensed|lizenz)",
    ),
    (
        "mit",
        "license mit|licence mit|licencia mit|licenza mit",
        "licen(?:se|ce|cia|za) mit",
    ),
    (
        "mit",
        "under mit|under the mit",
        "(?:licen[sc]ed|released|distributed|available) under (?:the )?mit",
    ),
    ("mit", "spdx", "spdx license identifier mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    (
        "apache",
        "apache",
        f"apache (?:software )?(?:{_LICENSE}|lizenz)|licen(?:ce|cia|za) apache",
    ),
    ("gpl", "general public", f"general public {_LICENSE}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under (?:the )?gpl"),
    ("gpl", "publique générale", "licence publique générale gnu"),
    ("gpl", "pública general", "licencia pública general (?:de )?gnu"),
    ("lgpl", "general public", f"(?:lesser|library) general public {_LICENSE}"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "affero", f"affero (?:general public {_LICENSE}|gpl)"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "free documentation|gfdl", f"gnu free documentation {_LICENSE}|gfdl"),
    ("bsd", "bsd", f"bsd (?:style |like )?(?:{_LICENSE}d?|lizenz)"),
    ("isc", "isc", f"isc {_LICENSE}|identifier isc"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("cpl-1.0", "common public", f"common public {_LICENSE}"),
    ("cpal-1.0", "common public", f"common public attribution {_LICENSE}"),
    (
        "cddl",
        "cddl|common development",
        "common development and distribution license|cddl",
    ),
    ("eupl", "eupl|union public", f"european union public {_LICENSE}|eupl"),
    ("artistic", "artistic", f"(?:perl|under the|terms of the) artistic {_LICENSE}"),
    ("artistic", "perl itself", "under the same terms as perl itself"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|identifier zlib"),
    ("bsl-1.0", "boost software|bsl 1", f"boost software {_LICENSE}|bsl 1 0"),
    ("busl-1.1", "business source|busl", f"business source {_LICENSE}|busl 1 1"),
    ("sspl-1.0", "server side|sspl", f"server side public {_LICENSE}|sspl"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE}"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    (
        "psf-2.0",
        "python software|psf",
        f"(?:python software foundation|psf) {_LICENSE}",
    ),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("ms-pl", "microsoft public", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("upl-1.0", "universal permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0.0", "blue oak", f"blue oak model {_LICENSE}"),
    ("ofl-1.1", "open font", f"open font {_LICENSE}"),
    ("qpl-1.0", "q public", f"q public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("polyform-noncommercial-1.0.0", "polyform", f"polyform {_NC}"),
    ("odbl-1.0", "open database|odbl", f"open database {_LICENSE}|odbl"),
    (
        "odc-by-1.0",
        "data commons|odc by",
        f"open data commons attribution {_LICENSE}|odc by",
    ),
    (
        "pddl-1.0",
        "domain dedication|pddl 1",
        f"public domain dedication (?:and )?{_LICENSE}|pddl 1 0",
    ),
    (
        "cdla-permissive",
        "community data|cdla",
        "(?:community data license agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "community data|cdla",
        "(?:community data license agreement|cdla) sharing",
    ),
    ("ogl", "open government", f"open government {_LICENSE}"),
    ("etalab-2.0", "licence ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("cc0-1.0", "cc0|commons zero", "cc0|creative commons zero"),
    ("cc", "creative commons", "creative commons"),
    (
        "cc-by",
        "cc by|creative commons",
        "cc by|creative commons (?:attribution|namensnennung|atribución|paternité)",
    ),
    ("cc-by-sa", "cc by|creative commons", f"cc by sa|{_CC} {_SA}"),
    ("cc-by-nd", "cc by|creative commons", f"cc by nd|{_CC} {_ND}"),
    ("cc-by-nc", "cc by|creative commons", f"cc by nc|{_CC} {_NC}"),
    ("cc-by-nc-sa", "cc by|creative commons", f"cc by nc sa|{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "cc by|creative commons", f"cc by nc nd|{_CC} {_NC} {_ND}"),
]

# Notices that reserve or waive rights without naming a license.
_NOTICE_RULES = [
    ("all-rights-reserved", "rights", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("public-domain", "public domain", "(?:in|into|to) the public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "user license|user licence", f"end user {_LICENSE} agreement"),
    (
        "no-redistribution",
        "be reproduced",
        f"no part of this {_gap_pattern(4)}may be reproduced",
    ),
    (
        "no-redistribution",
        "may not be",
        f"may not be (?:copied|reproduced|redistributed) {_gap_pattern(16)}permission",
    ),
    (
        "no-redistribution",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction|distribution) {_gap_pattern(10)}prohibited",
    ),
    (
        "non-commercial",
        "commercial|noncommercial",
        f"for (?:personal )?{_NC} (?:use|purposes) only",
    ),
    (
        "research-only",
        "purposes only",
        "for (?:academic|research|educational) purposes only",
    ),
    (
        "no-data-mining",
        "data mining",
        f"rights {_gap_pattern(4)}for text and data mining",
    ),
    (
        "no-data-mining",
        "be used",
        "not be used (?:to train|for training) (?:ai|machine learning|language models)",
    ),
]

# (rules, confidence) pairs in ascending order of priority.
_RULE_TIERS = [
    (_NOTICE_RULES, 0.5),
    (_NAME_RULES, 0.7),
    (_VERSION_RULES, 0.9),
    (_URL_RULES, 0.9),
    (_TEXT_RULES, 1.0),
    (_EXTENDED_TEXT_RULES, 1.0),
    (_NEGATION_RULES, 0.0),
]

RULES = [
    Rule(*rule, priority, confidence)
    for priority, (rules, confidence) in enumerate(_RULE_TIERS)
    for rule in rules
]
