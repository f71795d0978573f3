"""Labeled templates for matching common public license texts and notices."""

from __future__ import annotations


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;match="{"|".join(alternatives)}">>'


def _version_markup(version: str) -> str:
    """Build markup that matches a version written as "version 2.0", "v. 2.0", "v2" or "2"."""
    version = version.removesuffix(".0").replace(".", " ")
    return _one_of(*(f"{prefix}{version}" for prefix in ("version ", "v ", "v", "")))


_HOLDER_VAR = '<<var;name="holder">>'
_UNDER_TERMS = f"under {_optional('the terms of')} {_one_of('the', 'a', '')}"
_LICENSED_UNDER = f"{_one_of('licensed', 'licenced')} {_UNDER_TERMS}"
_RELEASED_UNDER = f"""{_one_of("licensed", "licenced", "released", "distributed", "published", "available")}
    {_UNDER_TERMS}"""
_LICENSE_WORD = _one_of("license", "licence")

# Any mention of these phrases is reported, regardless of context.
BASE_PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of
    this software and associated documentation files (the "Software"), to deal in the Software
    without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
    whom the Software is furnished to do so"""
_MIT_CONDITION = f"""subject to the following conditions: The above copyright notice and this
    permission notice {_optional("(including the next paragraph)")} shall be included in all copies
    or substantial portions of the Software."""
_MIT_DISCLAIMER = f"""The software is provided "as is", without warranty of any kind, express or
    implied, including but not limited to the warranties of merchantability, fitness for a
    particular purpose and {_one_of("noninfringement", "non-infringement")}. In no event shall
    {_HOLDER_VAR} be liable for any claim, damages or other liability, whether in an action of contract,
    tort or otherwise, arising from, out of or in connection with the software or the use or other
    dealings in the software."""

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: {_optional("1.")}
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. {_optional("2.")} Redistributions in binary form must reproduce
    the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = f"""{_optional("3.")} Neither the name of {_HOLDER_VAR} nor the names of
    {_optional("its")} contributors may be used to endorse or promote products derived from this
    software without specific prior written permission."""
_BSD_SOLE_ENDORSEMENT = f"""{_optional("3.")} The name of {_HOLDER_VAR} may not be used to endorse or
    promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""This software is provided by {_HOLDER_VAR} "as is" and any
    {_one_of("express", "expressed")} or implied warranties, including, but not limited to, the
    implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no
    event shall {_HOLDER_VAR} be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""

_ISC_GRANT = f"""Permission to use, copy, modify, and {_optional("or")} distribute this software for
    any purpose with or without fee is hereby granted"""
_ISC_CONDITION = """provided that the above copyright notice and this permission notice appear in
    all copies."""
_ISC_DISCLAIMER = f"""The software is provided "as is" and {_HOLDER_VAR}
    {_one_of("disclaims", "disclaim")} all warranties with regard to this software including all
    implied warranties of merchantability and fitness. In no event shall {_HOLDER_VAR} be liable for any
    special, direct, indirect, or consequential damages or any damages whatsoever resulting from
    loss of use, data or profits, whether in an action of contract, negligence or other tortious
    action, arising out of or in connection with the use or performance of this software."""

_UNLICENSE_DEDICATION = """This is free and unencumbered software released into the public domain. Anyone is
    free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
    code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
    means. In jurisdictions that recognize copyright laws, the author or authors of this software
    dedicate any and all copyright interest in the software to the public domain. We make this
    dedication for the benefit of the public at large and to the detriment of our heirs and
    successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
    present and future rights to this software under copyright law."""

_ZLIB_TEXT = f"""This software is provided 'as-is', without any express or implied warranty. In no event
    will {_HOLDER_VAR} be held liable for any damages arising from the use of this software. Permission is
    granted to anyone to use this software for any purpose, including commercial applications, and
    to alter it and redistribute it freely, subject to the following restrictions: {_optional("1.")}
    The origin of this software must not be misrepresented; you must not claim that you wrote the
    original software. If you use this software in a product, an
    {_one_of("acknowledgment", "acknowledgement")} in the product documentation would be appreciated
    but is not required. {_optional("2.")} Altered source versions must be plainly marked as such,
    and must not be misrepresented as being the original software. {_optional("3.")} This notice may
    not be removed or altered from any source distribution."""

# Short licenses are matched on their full text.
_FULL_TEXT_TEMPLATES = (
    ("mit", f"{_MIT_GRANT}, {_MIT_CONDITION} {_MIT_DISCLAIMER}"),
    ("mit-0", f"{_MIT_GRANT}. {_MIT_DISCLAIMER}"),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_SOLE_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("isc", f"{_ISC_GRANT}, {_ISC_CONDITION} {_ISC_DISCLAIMER}"),
    ("0bsd", f"{_ISC_GRANT}. {_ISC_DISCLAIMER}"),
    ("unlicense", f"{_UNLICENSE_DEDICATION} {_MIT_DISCLAIMER}"),
    ("zlib", _ZLIB_TEXT),
)

# Long licenses are identified by their dated headings.
_HEADING_TEMPLATES = (
    ("apache-2.0", "Apache License, Version 2.0, January 2004"),
    ("gpl-2", "GNU General Public License, Version 2, June 1991"),
    ("gpl-3", "GNU General Public License, Version 3, 29 June 2007"),
    ("lgpl-2", "GNU Library General Public License, Version 2, June 1991"),
    ("lgpl-2", "GNU Lesser General Public License, Version 2.1, February 1999"),
    ("lgpl-3", "GNU Lesser General Public License, Version 3, 29 June 2007"),
    ("agpl-3", "GNU Affero General Public License, Version 3, 19 November 2007"),
)

_APACHE_TERMS = f"""{_optional("0")} (the "License"); you may not use this
    {_one_of("file", "work", "software")} except in compliance with the License."""
_APACHE_NOTICE = f"Apache {_optional(_LICENSE_WORD)} {_version_markup('2.0')} {_optional(_APACHE_TERMS)}"
_MPL_NOTICE = f"Mozilla Public License, {_version_markup('2.0')}"
_PUBLISHED_BY_FSF = _optional(
    f"as published by the Free Software Foundation, {_optional('either')}"
)
_GNU_NOTICE_PREFIX = (
    "is free software: you can redistribute it and/or modify it under the terms of the"
)

# Label, title and versions of the GNU licenses.
_GNU_LICENSES = (
    ("gpl", "GNU General Public", ("1", "2", "3")),
    ("lgpl", f"GNU {_one_of('Lesser', 'Library')} General Public", ("2", "3")),
    ("agpl", "GNU Affero General Public", ("3",)),
)

# Creative Commons license variants and the accepted spellings of each condition.
_CC_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_CONDITIONS = {
    "by": _one_of("by", "attribution"),
    "sa": _one_of("sa", "sharealike", "share alike"),
    "nd": _one_of("nd", "noderivatives", "noderivs", "no derivatives"),
    "nc": _one_of("nc", "noncommercial", "non-commercial"),
}
_CC_VERSION = _one_of("1 0", "2 0", "2 5", "3 0", "4 0", "license", "licence")

# Notices that apply a license by reference, without including its full text.
_NOTICE_TEMPLATES = (
    ("mit", f"{_RELEASED_UNDER} MIT {_LICENSE_WORD}"),
    ("mit", f"{_LICENSED_UNDER} MIT"),
    ("apache-2.0", f"{_RELEASED_UNDER} {_APACHE_NOTICE}"),
    ("apache-2.0", f"licenses this file to you under the {_APACHE_NOTICE}"),
    ("mpl-2.0", f"This Source Code Form is subject to the terms of the {_MPL_NOTICE}"),
    ("mpl-2.0", f"{_RELEASED_UNDER} {_MPL_NOTICE}"),
    *(
        (f"{label}-{version}", notice)
        for label, title, versions in _GNU_LICENSES
        for version in versions
        for notice in (
            f"{_RELEASED_UNDER} {title} {_LICENSE_WORD} {_PUBLISHED_BY_FSF} {_version_markup(version)}",
            f"{_GNU_NOTICE_PREFIX} {title} {_LICENSE_WORD} {_PUBLISHED_BY_FSF} {_version_markup(version)}",
            f"{_RELEASED_UNDER} {_optional('GNU')} {label} {_version_markup(version)}",
            f"{_RELEASED_UNDER} {_optional('GNU')} {label}v{version}",
        )
    ),
    *(
        (
            f"cc-{variant}",
            f"""{_RELEASED_UNDER} {_one_of("CC", "Creative Commons")}
            {" ".join(_CC_CONDITIONS[condition] for condition in variant.split("-"))} {_CC_VERSION}""",
        )
        for variant in _CC_VARIANTS
    ),
    ("cc0", f"{_RELEASED_UNDER} {_one_of('CC0', 'Creative Commons Zero')}"),
)

# SPDX tags in source files. Requiring a version stops CC-BY from matching a prefix of CC-BY-NC.
_SPDX_TEMPLATES = tuple(
    (
        label,
        f"SPDX-License-Identifier: {label} {_CC_VERSION if label.startswith('cc-') else ''}",
    )
    for label in dict((*_FULL_TEXT_TEMPLATES, *_NOTICE_TEMPLATES))
)

TEMPLATES = (
    *_FULL_TEXT_TEMPLATES,
    *_HEADING_TEMPLATES,
    *_NOTICE_TEMPLATES,
    *_SPDX_TEMPLATES,
    ("all-rights-reserved", "All rights reserved."),
)
