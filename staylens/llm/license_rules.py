"""Signatures of common licences.

A signature is a regular expression over lower-case words with one space between
them.  The word in braces is its keyword: only texts with that word are tried.
``NAMES`` says how each licence is called, ``FORMS`` in which phrases a licence is
granted or mentioned; every name is looked for in every form.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """A phrase that points to a licence.

    Of overlapping finds, one that lies within another goes if its ``priority``
    number is not lower.  ``strength`` (0 to 1) says how sure the phrase is.
    """

    label: str
    phrase: str
    priority: int
    strength: float


_V = "(?:version |v |release )?"
_ONLY = "(?: only| or later| or any later version| or newer)?"

#: Licence label, and what its name looks like.
NAMES = [
    ("apache-1.1", f"{{apache}} (?:software )?(?:license |licence )?{_V}v?1 1"),
    ("apache-2", f"{{apache}} (?:software )?(?:license |licence )?{_V}v?2(?: 0)?"),
    ("apache", "{apache} (?:software )?(?:license|licence|lizenz)"),
    ("mit", "(?:expat |x11 )?{mit} (?:open source )?(?:license|licence|lizenz)"),
    ("mit-0", "{mit} (?:0|no attribution)"),
    ("gpl-1", f"(?:gnu )?general {{public}} (?:license|licence) {_V}v?1(?: 0)?{_ONLY}"),
    ("gpl-1", f"(?:gnu )?{{gpl}} {_V}v?1(?: 0)?{_ONLY}"),
    ("gpl-2", f"(?:gnu )?general {{public}} (?:license|licence) {_V}v?2(?: 0)?{_ONLY}"),
    ("gpl-2", f"(?:gnu )?{{gpl}} {_V}v?2(?: 0)?{_ONLY}"),
    ("gpl-2", "{gplv2}"),
    ("gpl-3", f"(?:gnu )?general {{public}} (?:license|licence) {_V}v?3(?: 0)?{_ONLY}"),
    ("gpl-3", f"(?:gnu )?{{gpl}} {_V}v?3(?: 0)?{_ONLY}"),
    ("gpl-3", "{gplv3}"),
    ("gpl", "gnu general {public} (?:license|licence)"),
    ("lgpl-2.1", f"(?:gnu )?(?:lesser|library) general {{public}} (?:license|licence) {_V}v?2(?: 0| 1)?{_ONLY}"),
    ("lgpl-2.1", f"(?:gnu )?{{lgpl}} {_V}v?2(?: 0| 1)?{_ONLY}"),
    ("lgpl-3", f"(?:gnu )?lesser general {{public}} (?:license|licence) {_V}v?3(?: 0)?{_ONLY}"),
    ("lgpl-3", f"(?:gnu )?{{lgpl}} {_V}v?3(?: 0)?{_ONLY}"),
    ("lgpl", "(?:gnu )?lesser general {public} (?:license|licence)"),
    ("agpl-3", f"(?:gnu )?{{affero}} (?:gpl|general public (?:license|licence)) {_V}v?3(?: 0)?{_ONLY}"),
    ("agpl-3", f"(?:gnu )?{{agpl}} {_V}v?3(?: 0)?{_ONLY}"),
    ("agpl", "(?:gnu )?{affero} general public (?:license|licence)"),
    ("gfdl", "(?:gnu )?free {documentation} (?:license|licence)(?: version 1 [123])?"),
    ("bsd-2", "(?:2 clause|two clause|simplified|freebsd) {bsd}(?: license| licence)?"),
    ("bsd-2", "{bsd} 2 clause(?: license| licence)?"),
    ("bsd-3", "(?:3 clause|three clause|new|revised|modified) {bsd}(?: license| licence)?"),
    ("bsd-3", "{bsd} 3 clause(?: license| licence)?"),
    ("bsd-4", "(?:4 clause|four clause|original) {bsd}(?: license| licence)?"),
    ("bsd", "{bsd} (?:license|licence|lizenz)"),
    ("isc", "{isc} (?:license|licence)"),
    ("mpl-1.1", f"{{mozilla}} public (?:license|licence) {_V}v?1 1"),
    ("mpl-2", f"{{mozilla}} public (?:license|licence) {_V}v?2(?: 0)?"),
    ("mpl-2", f"{{mpl}} {_V}v?2(?: 0)?"),
    ("epl-1", f"{{eclipse}} public (?:license|licence) {_V}v?1(?: 0)?"),
    ("epl-2", f"{{eclipse}} public (?:license|licence) {_V}v?2(?: 0)?"),
    ("cddl-1", "common {development} and distribution (?:license|licence)(?: version)?(?: 1(?: [01])?)?"),
    ("eupl-1.2", f"{{eupl}} {_V}v?1 2"),
    ("eupl-1.2", f"{{european}} union public (?:license|licence) {_V}v?1 2"),
    ("artistic-2", f"{{artistic}} (?:license|licence) {_V}2(?: 0)?"),
    ("artistic-1", "perl {artistic} (?:license|licence)"),
    ("boost-1", f"{{boost}} software (?:license|licence)(?: {_V}1(?: 0)?)?"),
    ("zlib", "{zlib} (?:libpng )?(?:license|licence)"),
    ("psf", "{python} software foundation (?:license|licence)(?: version 2)?"),
    ("php-3", f"{{php}} (?:license|licence) {_V}3(?: 0| 01)?"),
    ("ruby", "{ruby} (?:license|licence)"),
    ("openssl", "{openssl} (?:license|licence)"),
    ("unlicense", "{unlicense}"),
    ("wtfpl", "{wtfpl}"),
    ("ofl-1.1", f"(?:sil )?open {{font}} (?:license|licence)(?: {_V}1 1)?"),
    ("odbl-1", "open {database} (?:license|licence)(?: odbl)?(?: v?1 0)?"),
    ("odbl-1", "{odbl} v?1 0"),
    ("odc-by", "open data {commons} attribution (?:license|licence)"),
    ("cc0", "{cc0}(?: 1 0)?(?: universal)?"),
    ("cc0", "creative {commons} (?:zero|0)(?: 1 0)?"),
    ("cc-by", "{cc} by(?: [1-4] [05])?"),
    ("cc-by-sa", "{cc} by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "{cc} by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "{cc} by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "{cc} by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "{cc} by nc nd(?: [1-4] [05])?"),
    ("cc-by", "creative {commons} attribution(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-sa", "creative {commons} attribution share ?alike(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc", "creative {commons} attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nd", "creative {commons} attribution no ?deriv(?:s|ative|atives)(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-sa", "creative {commons} attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-nd", "creative {commons} attribution non ?commercial no ?deriv(?:s|ative|atives)(?: [1-4] [05])?(?: international| unported)?"),
    ("public-domain", "(?:in |into )?(?:the )?public {domain}"),
    ("all-rights-reserved", "all {rights} reserved"),
]

_GRANTED = "(?:licen[sc]ed|released|distributed|redistributed|published|available|provided|offered|shared)"
_END = "(?: license| licence)?"

#: What stands before and after a licence's name, priority and strength.
FORMS = [
    ("spdx license identifier ", "", 1, 1.0),
    (f"{_GRANTED} under (?:the )?(?:terms (?:and conditions )?of )?(?:the |a |an )?", _END, 2, 0.95),
    ("(?:lizenziert|veröffentlicht|steht) unter (?:der |einer )?(?:lizenz )?", "", 2, 0.95),
    ("(?:sous|selon) (?:la |les termes de la )?licence ", "", 2, 0.95),
    ("bajo (?:la |los términos de la )?licencia ", "", 2, 0.95),
    ("", "", 3, 0.6),
]

SIGNATURES = [Signature(label, before + name + after, priority, strength)
              for before, after, priority, strength in FORMS for label, name in NAMES]
