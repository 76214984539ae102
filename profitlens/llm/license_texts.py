"""Texts of well-known licences, and the names by which notices refer to licences."""

PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

FREE_USE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted"""

ANY_PURPOSE_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""

HOLDERS_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING
IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

#: SPDX identifier and text.
TEXTS = (
    ("MIT", PERMISSION),
    ("ISC", FREE_USE + """, provided that the above copyright notice and this permission notice appear
in all copies.\n""" + ANY_PURPOSE_DISCLAIMER),
    ("0BSD", FREE_USE + ".\n" + ANY_PURPOSE_DISCLAIMER),
    ("BSD-2-Clause", REDISTRIBUTION + "\n" + HOLDERS_DISCLAIMER),
    ("BSD-3-Clause", REDISTRIBUTION + "\n" + ENDORSEMENT + "\n" + HOLDERS_DISCLAIMER),
    ("Apache-2.0", APACHE_HEADER),
)

#: Titles that the texts may stand under, by SPDX identifier.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License",
                     'BSD 2-Clause "Simplified" License', "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "Modified BSD License",
                     'BSD 3-Clause "New" or "Revised" License', "BSD License"),
}

#: SPDX identifier and the names used in notices such as "Licensed under the MIT License".
NAMES = (
    ("MIT", ("MIT License", "MIT")),
    ("ISC", ("ISC License",)),
    ("Apache-2.0", ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0")),
    ("BSD-2-Clause", ("BSD 2-Clause License", "Simplified BSD License")),
    ("BSD-3-Clause", ("BSD 3-Clause License", "New BSD License")),
    ("GPL-2.0", ("GNU General Public License, version 2", "GPL v2", "GPLv2")),
    ("GPL-3.0", ("GNU General Public License, version 3", "GPL v3", "GPLv3")),
    ("LGPL-3.0", ("GNU Lesser General Public License, version 3", "LGPL v3", "LGPLv3")),
    ("AGPL-3.0", ("GNU Affero General Public License, version 3", "AGPL v3", "AGPLv3")),
    ("MPL-2.0", ("Mozilla Public License, version 2.0", "MPL 2.0")),
    ("CC0-1.0", ("CC0 1.0",)),
    ("CC-BY-4.0", ("CC BY 4.0", "Creative Commons Attribution 4.0 International License")),
    ("CC-BY-SA-4.0", ("CC BY-SA 4.0",
                      "Creative Commons Attribution-ShareAlike 4.0 International License")),
    ("CC-BY-NC-4.0", ("CC BY-NC 4.0",
                      "Creative Commons Attribution-NonCommercial 4.0 International License")),
)

#: SPDX identifier and SHA-256 digest of the canonical form of whole licences too long to keep here. Those
#: with an appendix on how to apply them stand here with and without it.
DIGESTS = (
    ("Apache-2.0", "20f5667a41c2fac79e927531a822a8d1108b2bcaa42ec90d0c8faa2643ee4abd"),
    ("Apache-2.0", "10b2a1ed5a6d251d9ac51dc2ec21676b2ecd06c4992a0d6df932d58850598e23"),
    ("Artistic-1.0-Perl", "d1ce9579b2c8d32b706b421d9c42208152298e00849e57ce7da8e906ed3802f2"),
    ("CC-BY-SA-4.0", "e01678c438f1bdf8dd99829435fb29f713686b47d448322ae6479dee6550b44e"),
    ("CC0-1.0", "891968ade68c0a40cc2b1974e64ce18e87b058a90c18b0d9449bbd898d172b1d"),
    ("GFDL-1.2", "02395196a0b448e79d55b684797cc614bb5f6ca535df9d119f57d6bd1f2ab275"),
    ("GFDL-1.3", "2dd934911295aa8195b884dd01372eeaa8e5c10687179e66d244a6af1be4b4fe"),
    ("GPL-1.0", "714cb1b4d974d453c093b9dc20bb357ea3bdc52e54ca4499e4156c23e110d029"),
    ("GPL-1.0", "963b9b23d902faa9dd56dc7957524612c96bb74ac77d9d351e0cc81ee693b725"),
    ("GPL-2.0", "e390c1dfd2eb05d6031d675ce5eea9d124887764f58c73216b5cc536bfb9f451"),
    ("GPL-2.0", "8fca74341977f457e4d85e6c3caa95aba964f5a430eb9de55e765cb0f61999e3"),
    ("GPL-3.0", "388a643e6fbbd1f8b6c82d2a64f55e79e7a471223e299e683ae03b569bfcbdc4"),
    ("GPL-3.0", "5a281f634db6b415a4491779bb7121c752940f250ef622ab9ab829920e8cfbb6"),
    ("LGPL-2.0", "5679a81e90738aab88f5ef47da99571ef03be690ca9618270d240cba3bf3b259"),
    ("LGPL-2.0", "8c4b794cd3cf52d3595a71939d4d324657876144bfa57c0bb7a574e67e548abb"),
    ("LGPL-2.1", "d5f72928ba77a545e3ca3e5c427988986d6a5acec36f74be0cd89e1b0ee1e917"),
    ("LGPL-2.1", "1608a3cd75c87a1ccf2f88e3fb48c8596d5c190dada5cdd7cf048d3bafd6f0d3"),
    ("LGPL-3.0", "dd538d15d532339d4a394323937d54825be6b2224b8e1985cf9c9e707c966d9c"),
    ("MPL-1.1", "7944ee53b06529b4de04a794276979df99b7bf218016d3f40cc7b7112ed5734b"),
    ("MPL-2.0", "6fedd8db6adb0e102fc0f69b9e1501d2edaf25940e34910831cab46f9f5d4e4d"),
)

#: Families whose identifiers also tell whether later versions may be chosen.
GNU = ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "GFDL-1.2", "GFDL-1.3")
