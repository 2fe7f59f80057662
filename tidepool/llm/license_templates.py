"""Licence notices by SPDX identifier, as their authors ask to have them stated.

Every version and variant has wording of its own, so that the most similar
template names the right one.  ``GPL``, ``LGPL`` and ``AGPL`` stand for notices
that name no version.
"""

from __future__ import annotations

MIT_TEXT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_TEXT = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
BSD_2_TEXT = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_3_TEXT = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
UNLICENSE_TEXT = """\
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means. In
jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more
information, please refer to <http://unlicense.org/>
"""
GNU_HEADER = (
    "{0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} "
    "as published by the Free Software Foundation{3} version {4} of the License{5}.")
GNU_WARRANTY = (
    " {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details.")
CC_LETTER = (" To view a copy of this license, visit http://creativecommons.org/licenses/{}/{}/ or send a "
             "letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.")
GNU = {"GPL": ("General Public License", "This program", ("2", "3")),
       "LGPL": ("Lesser General Public License", "This library", ("2.1", "3")),
       "AGPL": ("Affero General Public License", "This program", ("3",))}
CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
      "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
      "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CC0_TEXT = ("To the extent possible under law, the author has waived all copyright and related or neighboring "
            "rights to this work.")
NAMES = {"CC0-1.0": ["CC0 1.0 Universal License", "CC0 License"], "MIT": ["MIT License"], "ISC": ["ISC License"], "Unlicense": ["Unlicense"],
         "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
         "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"],
         "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"]}


def _stated(name: str) -> list[str]:
    return [*(f"{verb} under the {name}." for verb in ("Released", "Licensed", "Distributed", "Available")),
            f"This work is licensed under the {name}.", f"This project is licensed under the {name}.",
            f"is licensed under the {name}.", f"The source code is licensed under the {name}.",
            f"This project is licensed under the {name} - see the LICENSE file for details.",
            f"This project is licensed under the {name} - see the [LICENSE](LICENSE) file for details."]


def _tagged(key: str) -> list[str]:
    """The machine-readable tag of source files."""
    endings = ("", "-only", "-or-later") if "GPL" in key else ("",)
    return [f"SPDX-License-Identifier: {key}{ending}" for ending in endings]


def _article(name: str, *short: str) -> list[str]:
    """What journals print on open-access articles."""
    terms = f"distributed under the terms of the Creative Commons {name}"
    use = ("which permits unrestricted use, distribution, and reproduction in any medium, provided the "
           "original work is properly cited.")
    return [f"This is an open access article {terms} {label}, {use}" for label in (
        "License", *(f"{s}License" for s in short), *(f"License ({s.strip()})" for s in short))]


def _gnu(name: str, subject: str, version: str) -> list[str]:
    """The headers for one version, and for it or any later one."""
    headers = [GNU_HEADER.format(subject, sign, name, *rest) for sign in (":", ";") for rest in (
        ("; either", version, ", or (at your option) any later version"), (",", version, ""))]
    return [*headers, *(h + GNU_WARRANTY.format(subject, name) for h in headers)]


def all_templates() -> dict[str, list[str]]:
    found = {key: [text for name in names for text in _stated(name)] for key, names in NAMES.items()}
    found["MIT"] += [MIT_TEXT, MIT_TEXT[:MIT_TEXT.index("conditions:") + 11]]
    found["ISC"] += [ISC_TEXT]
    found["Unlicense"] += [UNLICENSE_TEXT, UNLICENSE_TEXT[:UNLICENSE_TEXT.index("domain.") + 7]]
    found["BSD-2-Clause"] += [BSD_2_TEXT]
    # Without what follows, the opening does not tell the two apart.
    found["BSD-3-Clause"] += [BSD_3_TEXT, BSD_3_TEXT[:BSD_3_TEXT.index("met:") + 4]]
    header = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
              "except in compliance with the License. You may obtain a copy of the License at")
    found["Apache-2.0"] += [header, header + (
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License.")]
    header = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    found["MPL-2.0"] += [header, header + (
        " If a copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.")]
    for key, (name, subject, versions) in GNU.items():
        found[key] = [text for text in _stated(f"GNU {name}")]
        for version in versions:
            found[f"{key}-{version if '.' in version else version + '.0'}"] = [
                *_stated(f"GNU {name}, version {version}"), f"This library is licensed under the GNU {name}, "
                f"version {version}.", *_gnu(name, subject, version)]
    for key, name in CC.items():
        for version, place in (("4.0", "International"), ("3.0", "Unported")):
            notice = f"This work is licensed under a Creative Commons {name} {version} {place} License."
            found[f"CC-{key}-{version}"] = [
                f"Licensed under CC {key} {version}.", f"This work is licensed under CC {key} {version}.",
                notice, notice + CC_LETTER.format(key.lower(), version)]
    found["CC-BY-4.0"] += _article("Attribution", "4.0 International ", "CC BY 4.0 ")
    found["CC0-1.0"] += [CC0_TEXT, "This work is marked with CC0 1.0 Universal.",
                         "Dedicated to the public domain under CC0 1.0 Universal."]
    return {key: texts + _tagged(key) for key, texts in found.items()}
