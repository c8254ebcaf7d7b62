"""Templates for common licenses and notices, written in SPDX license list markup."""

from __future__ import annotations

from starcart.llm.automata import Template

# Phrases that identify a license family anywhere in a text.
PHRASE_TEMPLATES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _wildcard(name: str) -> str:
    return f'<<var;name="{name}";words="1,">>'


def _one_of(name: str, *alternatives: str) -> str:
    return f'<<var;name="{name}";match="{"|".join(alternatives)}">>'


_GRANT = (
    f"{_one_of('verb', 'licensed', 'released', 'distributed', 'published', 'available')} under "
    f"{_optional('the terms of')} {_optional(_one_of('article', 'the', 'a', 'an'))}"
)
_LICENSE = _one_of("license", "license", "licence")

_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of {_wildcard("work")} to deal
    in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
    is furnished to do so, subject to the following conditions: The above copyright notice and this permission
    notice {_optional("(including the next paragraph)")} shall be included in all copies or substantial portions of
    the Software.
"""
_ISC = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
# A list marker is at most one word. Anything longer would be an extra clause, and therefore a different license.
_BULLET = '<<var;name="bullet";words="0,1">>'
_BSD_CLAUSES = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: {_BULLET} Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. {_BULLET} Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_wildcard("holder")} nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED BY {_wildcard("holder")} "AS IS"'

# Creative Commons license conditions keyed by code, and GNU licenses keyed by short name.
_CREATIVE_COMMONS_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_LICENSES = {
    "gpl": ("General Public", ("2.0", "3.0")),
    "lgpl": ("Lesser General Public", ("2.1", "3.0")),
    "agpl": ("Affero General Public", ("3.0",)),
}


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    major_pattern = _one_of(
        "version", f"version {major}", f"v {major}", f"v{major}", major
    )
    return f"{major_pattern}.{_optional(minor) if minor == '0' else minor}"


def _gnu_notice(short_name: str, title: str, version: str) -> Template:
    publisher = _optional(
        f"as published by the Free Software Foundation, {_optional('either')}"
    )
    name = _one_of("name", f"{title} License", f"{title} Licence", short_name)
    return Template(
        f"{short_name}-{version}", f"GNU {name} {publisher} {_version_pattern(version)}"
    )


def _creative_commons_notice(code: str, title: str) -> Template:
    """Build the template for a Creative Commons notice.

    A version or the word "license" must follow the name, or Attribution would also match its stricter variants.
    """
    name = _one_of("name", f"CC {code}", f"Creative Commons {title}")
    return Template(
        f"cc-{code}",
        f"{name} {_one_of('end', '1.0', '2.0', '2.5', '3.0', '4.0', 'license', 'licence')}",
    )


NOTICE_TEMPLATES = (
    Template("mit", _MIT),
    Template("mit", f"{_GRANT} MIT {_LICENSE}"),
    Template("isc", _ISC),
    Template("isc", f"{_GRANT} ISC {_LICENSE}"),
    Template("bsd-2-clause", _BSD_CLAUSES + _BSD_DISCLAIMER),
    Template("bsd-3-clause", _BSD_CLAUSES + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    *(
        Template(f"bsd-{clauses}-clause", f"{_GRANT} BSD {clauses}-Clause {_LICENSE}")
        for clauses in (2, 3)
    ),
    Template(
        "apache-2.0",
        f"{_optional(_GRANT)} Apache {_optional('Software')} {_LICENSE}, {_version_pattern('2.0')}",
    ),
    Template(
        "mpl-2.0",
        f"{_optional('subject to the terms of the')} Mozilla Public {_LICENSE}, {_version_pattern('2.0')}",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("cc0-1.0", f"CC0 1.0 {_optional('Universal')}"),
    *(
        _gnu_notice(short_name, title, version)
        for short_name, (title, versions) in _GNU_LICENSES.items()
        for version in versions
    ),
    *(
        _creative_commons_notice(code, title)
        for code, title in _CREATIVE_COMMONS_LICENSES.items()
    ),
)
