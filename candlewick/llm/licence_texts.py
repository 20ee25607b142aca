"""Texts of common licences and the notices that point to one, by SPDX identifier."""

_MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Whole licence texts, without title and copyright lines.
LICENCES = [
    ("MIT", _MIT_TERMS),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n"
            f"{_ISC_WARRANTY}"),
    ("0BSD", f"{_ISC_GRANT}.\n\n{_ISC_WARRANTY}"),
    ("BSD-2-Clause", f"{_BSD_TERMS}\n\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{_BSD_TERMS}\n\n{_BSD_NAMES}\n\n{_BSD_WARRANTY}"),
]

#: SHA-256 of the canonical form of longer licences: of the whole text and, where it has
#: a part on how to apply it, of the terms without that part, with and without their end line.
DIGESTS = [
    ("Apache-2.0", "36c0a9e8ac92490618d52318c82788203b4d7fa8353e88e7ae8f6ba0f2b2d4b9"),
    ("Apache-2.0", "c03b7044eb4c6fbc3653ef1dc9ed2ff08e45eef1a6cd8539c8c504cde397a402"),
    ("Apache-2.0", "448a7fe1a77c81eb8d6b9e2ed70746ee03a1a07ca6973af02f496c763e798728"),
    ("Artistic-1.0-Perl", "f4554184f195278030234ebdb49d2e09b0a835e0bc4a53104bd15c99b92cd596"),
    ("BSD-3-Clause", "3259882597da34a31141ea86fb9134ffaa9af2089572cbb4b7ff246edd2744ca"),
    ("CC0-1.0", "b9fc28e8ca13a3aae35ad2486235a720a7e90d7c556a7fd0ce5c18f7ea5dcd87"),
    ("GFDL-1.2", "3c03735eef96f4fe84e0b94ff2a4afa778ebe15633ec36e82b6da946f2fbf6ce"),
    ("GFDL-1.2", "3b4d45c8ee76887a60b0564bd09f953bc618c4ac7033afc94406f573df158659"),
    ("GFDL-1.3", "be2138991b31a41d33cd31623dc41d51d3d6e99ccb6a512f63e8a8f807bbc2ee"),
    ("GFDL-1.3", "6b0276dcf71b4b3ebd4812afc4c70d4a9caa1dd193585bb5c5f39ae742249b75"),
    ("GPL-1.0", "0746dab15541ad4b1f8b5aa304257e015570912b360a727a4d19bb0dde53385e"),
    ("GPL-1.0", "1507449c179260d4766ec114e323c552b6ec1e914d9ad64bf6e1a552e7f8382c"),
    ("GPL-1.0", "a247344208fb03b3d11347c9b0743191c9721469eb07ce86197932012f9db0c0"),
    ("GPL-2.0", "b48717b77f57ada78e41200ac88a04d9bf24992ddc9c1855c26a286c0e6a4fb5"),
    ("GPL-2.0", "fff8c73f16773f3c1b04c8185d2318486126396ee5c37d7ce70ab3eec6ec48b8"),
    ("GPL-2.0", "8d86652e4d7ffd8310ade6832c2fcf43c572705b4bd603591ce996f5e70ca719"),
    ("GPL-3.0", "47ab09d9e9bec9cbb00be45949d7fd843a10122df431f9f588b796c2f9bc229d"),
    ("GPL-3.0", "a9b44dae68e431b2044362cf2dc604f91e7dcb72c1f3328ca73309445dc8aefc"),
    ("GPL-3.0", "6ebcf43bbc8483a7adb11933ed22522aa37eaa33b35300fbeaf51b59b8c49542"),
    ("LGPL-2.0", "440a8eaee64a5dee5c454b8ab7659a7f4ba67e5e4941d68254905b604b0ff4b2"),
    ("LGPL-2.0", "5fcab8bc9308ff9e67428fbbc36c1a0f24e4be7d3e93beeef786779db6eb7cd7"),
    ("LGPL-2.0", "c9ba0e679963f1f84aa88e7f298391138cb01a443d74128d5c2c666fea19be95"),
    ("LGPL-2.1", "609a592825f43100d4599bcb6cd93c42cd77d774d6ff3036e2e088473bead308"),
    ("LGPL-2.1", "18bea8623d12ac38625a4bb77ef9848bd93de89fb6120330b302511f5f3cca44"),
    ("LGPL-2.1", "e6e993f22e8ddcadcf4387e1ff4f64cbf6835f03fabe0c2309b73167070626ab"),
    ("LGPL-3.0", "953d151f8b38f6d4858052821ee2d72f4a390b6547127cc3c1d515d84659e4f7"),
    ("MPL-1.1", "8ed87531f38b48c2a6be8ff32446971ac965315d6f77bc95df297336c700421e"),
    ("MPL-2.0", "8f9100a0f3263a08c395ec7d2deee9a2588b7d3f9510021635e8d453aabb08bd"),
    ("MPL-2.0", "81b60900720490598001d9dd57d3672aa98a857225929d9ad0eb1a7e57147e3f"),
]

#: Titles that may stand above a licence text.
TITLES = ["MIT License", "The MIT License", "The MIT License (MIT)", "ISC License", "BSD Zero Clause License",
          "BSD 2-Clause License", "BSD 3-Clause License"]

#: What notices call a licence.
NAMES = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
]

#: How a notice begins.
NOTICES = ["", "Licensed under", "Licensed under the", "Released under", "Released under the", "Distributed under the",
           "Published under the", "This work is licensed under", "This work is licensed under the",
           "This file is licensed under the", "This project is licensed under the", "This software is licensed under the",
           "SPDX-License-Identifier:"]

#: Spellings that mean the same, as canonical words.
SPELLINGS = [("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sublicence", "sublicense"),
             ("organisation", "organization"), ("merchantibility", "merchantability"), ("non infringement", "noninfringement"),
             ("and or", "or"), ("v2", "version 2"), ("v3", "version 3"), ("https", "http")]
