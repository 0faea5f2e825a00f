"""One real wording for each sentence by which licences are known."""

import re

from flowlake.llm import licenses

WORDINGS = """
academic-3.0: Licensed to you under the Academic Free License.
agpl: You should have received a copy of the GNU Affero General Public License along with this program.
agpl: ... if you modify the Program, your modified version must prominently offer all users interacting with it remotely
agpl-3.0: The GNU Affero General Public License is a free, copyleft license for software and other kinds of works.
apache-1.1: "This product includes software developed by the Apache Software Foundation (http://www.apache.org/)."
apache-2.0: you may not use this file except in compliance with the License.
apache-2.0: Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS
apache-2.0: TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
apache-2.0: each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge
apple-2.0: subject to the Apple Public Source License
artistic-1.0: The intent of this document is to state the conditions under which a Package may be copied
artistic-2.0: This license establishes the terms under which a given free software Package may be copied, modified
beerware: "THE BEER-WARE LICENSE" (Revision 42):
blueoak-1.0.0: # Blue Oak Model License
bsd: Redistributions of source code must retain the above copyright notice, this list of conditions
bsd: Redistributions in binary form must reproduce the above copyright notice
bsd: THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
bsd-3-clause: Neither the name of the copyright holder nor the names of its contributors may be used
bsd-4-clause: All advertising materials mentioning features or use of this software must display the following acknowledgement
bsl-1.0: The copyright notices in the Software and this entire statement, including the above license grant
busl-1.1: The Licensor hereby grants you the right to copy, modify, create derivative works, redistribute
busl-1.1: Effective on the Change Date, or the fourth anniversary of the first publicly available distribution
cc-by: You must give appropriate credit, provide a link to the license, and indicate if changes were made.
cc-by-nc: You may not use the material for commercial purposes.
cc-by-nd: If you remix, transform, or build upon the material, you may not distribute the modified material.
cc-by-sa: If you remix, transform, or build upon the material, you must distribute your contributions under the same license
cc0-1.0: The person who associated a work with this deed has dedicated the work to the public domain
cc0-1.0: To the extent possible under law, the author has waived all copyright
cddl-1.0: The contents of this file are subject to the terms of the Common Development and Distribution License
cddl-1.0: When distributing Covered Code, include this CDDL HEADER in each file
cdla: Community Data License Agreement - Permissive - Version 2.0
cecill: governed by the CeCILL license under French law
commons-clause: The Software is provided to you by the Licensor under the License, as defined below
cpal-1.0: the Common Public Attribution License
cpl-1.0: THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS COMMON PUBLIC LICENSE
ecl-2.0: the Educational Community License
elastic-2.0: Elastic License 2.0
elastic-2.0: You may not provide the software to third parties as a hosted or managed service
epl: THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE
epl: This program and the accompanying materials are made available under the terms of
eupl-1.2: You may not use this work except in compliance with the Licence.
free-art: Copyleft: this is a free work under the Free Art License
freetype: The FreeType Project LICENSE; see the FreeType Project License
freetype: Portions of this software are copyright © 2006 The FreeType Project
fsf-all-permissive: Copying and distribution of this file, with or without modification, are permitted in any medium
gfdl: Permission is granted to copy, distribute and/or modify this document under the terms
gfdl: with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.
gpl: This program is free software; you can redistribute it and/or modify it under the terms
gpl: This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY
gpl: You should have received a copy of the GNU General Public License along with this program.
gpl: Everyone is permitted to copy and distribute verbatim copies of this license document
gpl-2.0: either version 2 of the License, or (at your option) any later version.
gpl-2.0: The licenses for most software are designed to take away your freedom to share and change it.
gpl-3.0: either version 3 of the License, or (at your option) any later version.
gpl-3.0: The GNU General Public License is a free, copyleft license for software
hippocratic: Hippocratic License
ibm-1.0: IBM Public License
ijg: this software is based in part on the work of the Independent JPEG Group
isc: provided that the above copyright notice and this permission notice appear in all copies.
isc: THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
json: The Software shall be used for Good, not Evil.
latex: under the conditions of the LaTeX Project Public License
latex: This work may be distributed and/or modified under the conditions of the LaTeX Project
lgpl: This library is free software; you can redistribute it and/or modify it
lgpl: This library is distributed in the hope that it will be useful
lgpl: You should have received a copy of the GNU Lesser General Public License along with this library
lgpl-2.0: You should have received a copy of the GNU Library General Public License
lgpl-2.1: either version 2.1 of the License, or (at your option) any later version.
lgpl-3.0: This version of the GNU Lesser General Public License incorporates the terms
llama: Llama 3.1 Community License Agreement
microsoft-public: Microsoft Public License (Ms-PL)
microsoft-reciprocal: Microsoft Reciprocal License (Ms-RL)
mit: The above copyright notice and this permission notice shall be included in all copies or substantial portions
mit: THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND
mpl-1.1: The contents of this file are subject to the Mozilla Public License Version 1.1
mpl-2.0: This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
mpl-2.0: If a copy of the MPL was not distributed with this file, You can obtain one
mulan-2.0: Mulan Permissive Software License
mulan-2.0: You can use this software according to the terms and conditions of the Mulan PSL v2.
nasa-1.3: NASA OPEN SOURCE AGREEMENT VERSION 1.3
ncsa: University of Illinois/NCSA Open Source License
odbl-1.0: This list of places is made available under the Open Database License
odbl-1.0: Any rights in individual contents of the database are licensed under the Database Contents License
odc-by-1.0: Open Data Commons Attribution License
ofl-1.1: with Reserved Font Name "Sample"
ofl-1.1: Neither the Font Software nor any of its individual components, in Original or Modified Versions
open-government: Contains public sector information under the Open Government Licence v3.0.
openrail: CreativeML Open RAIL-M
openssl: This product includes software developed by the OpenSSL Project
openssl: This product includes cryptographic software written by Eric Young
osl-3.0: Licensed to you under the Open Software License
pddl-1.0: Public Domain Dedication and License
php-3.01: Products derived from this software may not be called "PHP"
php-3.01: This product includes PHP software, freely available from
polyform: # PolyForm Noncommercial License 1.0.0
postgresql: Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee
postgresql: IN NO EVENT SHALL THE UNIVERSITY OF CALIFORNIA BE LIABLE TO ANY PARTY
proprietary: This software is proprietary and confidential.
proprietary: Unauthorized copying of this file, via any medium is strictly prohibited
proprietary: This software is the confidential and proprietary information of its owner
python-2.0: This LICENSE AGREEMENT is between the Python Software Foundation ("PSF")
python-2.0: PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license
qpl-1.0: The Q Public License
reserved: No part of this publication may be reproduced, stored or transmitted
reserved: Reproduction without permission is prohibited.
reserved: This material may not be published, broadcast, rewritten, or redistributed.
rpl-1.5: Reciprocal Public License
sleepycat: The Sleepycat License
sspl-1.0: Server Side Public License
unicode: UNICODE LICENSE AGREEMENT - DATA FILES AND SOFTWARE
unlicense: Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software
unlicense: We make this dedication for the benefit of the public at large
upl-1.0: The Universal Permissive License (UPL)
vim: VIM LICENSE
w3c: W3C SOFTWARE NOTICE AND LICENSE
x11: Except as contained in this notice, the name of the X Consortium shall not be used
zlib: Permission is granted to anyone to use this software for any purpose, including commercial applications
zlib: The origin of this software must not be misrepresented
zlib: Altered source versions must be plainly marked as such
zlib: This notice may not be removed or altered from any source distribution.
zpl-2.1: Zope Public License (ZPL)
"""
ROWS = [line.split(": ", 1) for line in WORDINGS.strip().splitlines()]


def words(text):
    return " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))


def test_every_wording_gets_its_label(spark):
    found = licenses.find_licenses(spark.createDataFrame(ROWS, "label string, text string"))
    missed = [(r.doc.label, r.doc.text, r.detections) for r in found.collect() if r.doc.label not in {d.label for d in r.detections}]
    assert not missed


def test_every_sentence_has_a_wording():
    for label, sentences in licenses.SENTENCES.items():
        for sentence in sentences:
            assert any(re.search(f"(^| ){sentence}( |$)", words(text)) for known, text in ROWS if known == label), sentence


def test_sentences_leave_plain_prose_alone(spark):
    """Made-up prose that begins like some sentences."""
    texts = ["This program is free on Sundays.", "You may not use the stairs.", "The software is ready, and the contents of this box are fragile.", "Neither the name nor the age is known."]
    found = licenses.find_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert all(not r.detections and not r.phrases for r in found)
