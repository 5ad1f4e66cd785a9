"""Wordings by which texts name or grant a license.

Each entry is a pattern over the lower-case words of a text, parted by single spaces, and begins with a
plain word, its keyword. Patterns are tried at their keyword only, so a wording that opens with a very
common word is entered from its first telling word on. Where two patterns cover the same words, the one
that stands first here counts, so exact versions come before families.

``NOTICES`` are sentences of the licenses' own texts, ``NAMES`` are names, short forms and addresses,
and ``HINTS`` say that rights are held or given without saying which. Of each license identifier
(``SHORT_IDS``) the words after "SPDX license identifier" are a pattern too.
"""

from __future__ import annotations

NOTICES = """
mit: permission is hereby granted free of charge to any person obtaining
mit: permission to use copy modify merge publish distribute sublicense
isc: permission to use copy modify and or distribute this software
isc: permission to use copy modify and distribute this software for any
bsd: redistribution and use in source and binary forms
bsd: redistributions of source code must retain the above copyright notice
bsd: redistributions in binary form must reproduce the above copyright notice
bsd-3-clause: neither the name of .{1,60} nor the names of its contributors
bsd-4-clause: advertising materials mentioning features or use of this software must
gpl: redistribute it and or modify it under the terms of the gnu
gpl: everyone is permitted to copy and distribute verbatim copies of this
gpl: warranty without even the implied warranty of merchantability or fitness for a
apache-2.0: licensed under the apache license version 2 0
apache-2.0: compliance with the license you may obtain a copy of the license
apache-2.0: distributed under the license is distributed on an as is basis
mpl-2.0: subject to the terms of the mozilla public license v 2 0
mpl-1.1: contents of this file are subject to the mozilla public license
mpl-1.1: contents of this file are used with permission or under the
epl: accompanying materials are made available under the terms of the eclipse
zlib: altered source versions must be plainly marked as such
zlib: origin of this software must not be misrepresented
unlicense: unencumbered software released into the public domain
bsl-1.0: permission is hereby granted free of charge to any person or organization
ofl-1.1: font software is licensed under the sil open font license
wtfpl: do what the fuck you want to
cc0-1.0: waived all copyright and related or neighboring rights
cc-by: free to share copy and redistribute the material in any medium
gfdl: permission is granted to copy distribute and or modify this document under
beerware: buy me a beer in return
postgresql: permission to use copy modify and distribute this software and its documentation
json: software shall be used for good not evil
ms-pl: license governs use of the accompanying software if you use the software
"""

NAMES = """
agpl-3.0: gnu affero general public licen[cs]e (version |v ?)?3( 0)?
agpl-3.0: agpl (version |v ?)?3( 0)?
agpl-3.0: agplv3
agpl: gnu affero general public licen[cs]e
agpl: gnu agpl
agpl: affero general public licen[cs]e
lgpl-3.0: gnu (lesser|library) general public licen[cs]e (version |v ?)?3( 0)?
lgpl-2.1: gnu (lesser|library) general public licen[cs]e (version |v ?)?2 1
lgpl-2.0: gnu (lesser|library) general public licen[cs]e (version |v ?)?2( 0)?
lgpl-3.0: lgpl (version |v ?)?3( 0)?
lgpl-3.0: lgplv3
lgpl-2.1: lgpl (version |v ?)?2 1
lgpl-2.1: lgplv2 1
lgpl-2.0: lgplv2
lgpl: gnu (lesser|library) general public licen[cs]e
lgpl: gnu lgpl
lgpl: lesser general public licen[cs]e
gpl-3.0: gnu general public licen[cs]e (version |v ?)?3( 0)?( or (any )?later)?
gpl-3.0: gnu gpl (version |v ?)?3( 0)?
gpl-3.0: gpl (version |v ?)?3( 0)?
gpl-3.0: gplv3
gpl-2.0: gnu general public licen[cs]e (version |v ?)?2( 0)?( or (any )?later)?
gpl-2.0: gnu gpl (version |v ?)?2( 0)?
gpl-2.0: gpl (version |v ?)?2( 0)?
gpl-2.0: gplv2
gpl: gnu general public licen[cs]e
gpl: gnu gpl
gpl: gpl licen[cs]ed?
gpl: copying gpl
gpl: gnu org licenses gpl
lgpl: gnu org licenses lgpl
agpl: gnu org licenses agpl
gfdl-1.3: gnu free documentation licen[cs]e (version |v ?)?1 3
gfdl-1.2: gnu free documentation licen[cs]e (version |v ?)?1 2
gfdl: gnu free documentation licen[cs]e
gfdl: gfdl
gfdl: gnu org licenses fdl
apache-2.0: apache (software |public )?licen[cs]e (version |v ?)?2( 0)?
apache-2.0: apache org licenses license 2 0
apache-2.0: apache 2( 0)? licen[cs]ed?
apache-2.0: asl 2 0
apache-2.0: apache2 licen[cs]ed?
apache-1.1: apache (software )?licen[cs]e (version |v ?)?1 1
apache: apache (software |public )?licen[cs]e
apache: apache licen[cs]ed
mit-0: mit no attribution( licen[cs]e)?
mit: mit licen[cs]ed?
mit: mit lizenz
mit: mit x11 licen[cs]e
mit: mit style licen[cs]e
mit: mit open source licen[cs]e
mit: expat licen[cs]e
mit: opensource org licenses mit
mit: licence mit
x11: x11 licen[cs]e
isc: isc licen[cs]ed?
isc: opensource org licenses isc
0bsd: bsd (0|zero) clause( licen[cs]e)?
0bsd: 0bsd
bsd-2-clause: bsd (2|two) clause( licen[cs]e)?
bsd-2-clause: simplified bsd( licen[cs]e)?
bsd-2-clause: freebsd licen[cs]e
bsd-2-clause: opensource org licenses bsd 2 clause
bsd-3-clause: bsd (3|three) clause( licen[cs]e)?
bsd-3-clause: revised bsd( licen[cs]e)?
bsd-3-clause: modified bsd( licen[cs]e)?
bsd-3-clause: opensource org licenses bsd 3 clause
bsd-4-clause: bsd (4|four) clause( licen[cs]e)?
bsd-4-clause: original bsd licen[cs]e
bsd: bsd (style )?licen[cs]ed?
bsd: bsd lizenz
mpl-2.0: mozilla public licen[cs]e (version |v ?)?2( 0)?
mpl-2.0: mozilla org mpl 2 0
mpl-2.0: mpl (version |v ?)?2( 0)?
mpl-1.1: mozilla public licen[cs]e (version |v ?)?1 1
mpl-1.1: mpl (version |v ?)?1 1
mpl: mozilla public licen[cs]e
mpl: mozilla org mpl
npl: netscape public licen[cs]e
epl-2.0: eclipse public licen[cs]e (version |v ?)?2( 0)?
epl-2.0: eclipse org legal epl 2 0
epl-2.0: epl 2 0
epl-1.0: eclipse public licen[cs]e (version |v ?)?1( 0)?
epl-1.0: eclipse org legal epl v10
epl-1.0: epl 1 0
epl: eclipse public licen[cs]e
edl-1.0: eclipse distribution licen[cs]e
cddl-1.1: common development and distribution licen[cs]e (version |v ?)?1 1
cddl-1.0: common development and distribution licen[cs]e (version |v ?)?1( 0)?
cddl: common development and distribution licen[cs]e
cddl: cddl
cpl-1.0: common public licen[cs]e
cpal-1.0: common public attribution licen[cs]e
ipl-1.0: ibm public licen[cs]e
eupl-1.2: european union public licen[cs]e (version |v ?)?1 2
eupl-1.2: eupl (version |v ?)?1 2
eupl-1.1: european union public licen[cs]e (version |v ?)?1 1
eupl: european union public licen[cs]e
eupl: eupl
osl-3.0: open software licen[cs]e (version |v ?)?3( 0)?
osl: open software licen[cs]e
afl-3.0: academic free licen[cs]e (version |v ?)?3( 0)?
afl: academic free licen[cs]e
artistic-2.0: artistic licen[cs]e (version |v ?)?2( 0)?
artistic-1.0: artistic licen[cs]e (version |v ?)?1( 0)?
artistic: artistic licen[cs]e
artistic: perl artistic
perl: perl 5 licen[cs]e
psf-2.0: python software foundation licen[cs]e
psf-2.0: psf licen[cs]e
python: python licen[cs]e
ruby: ruby licen[cs]e
php: php licen[cs]e (version |v ?)?3( 01)?
php: php licen[cs]e
zlib: zlib licen[cs]e
zlib: zlib libpng licen[cs]e
libpng: libpng licen[cs]e
bsl-1.0: boost software licen[cs]e
bsl-1.0: boost org license 1 0
unlicense: unlicense
unlicense: unlicense org
wtfpl: wtfpl
cc0-1.0: cc0
cc0-1.0: creative commons (zero|cc0)
cc0-1.0: creativecommons org publicdomain zero
cc-pdm: creativecommons org publicdomain mark
cc-by-nc-nd: cc by nc nd( [1-4] [05])?
cc-by-nc-nd: creativecommons org licenses by nc nd( [1-4] [05])?
cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(ative)?s?
cc-by-nc-sa: cc by nc sa( [1-4] [05])?
cc-by-nc-sa: creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike
cc-by-nc: cc by nc( [1-4] [05])?
cc-by-nc: creativecommons org licenses by nc( [1-4] [05])?
cc-by-nc: creative commons attribution non ?commercial
cc-by-nd: cc by nd( [1-4] [05])?
cc-by-nd: creativecommons org licenses by nd( [1-4] [05])?
cc-by-nd: creative commons attribution no ?deriv(ative)?s?
cc-by-sa: cc by sa( [1-4] [05])?
cc-by-sa: creativecommons org licenses by sa( [1-4] [05])?
cc-by-sa: creative commons attribution share ?alike
cc-by-4.0: cc by 4 0
cc-by-4.0: creativecommons org licenses by 4 0
cc-by-4.0: creative commons attribution 4 0
cc-by-3.0: cc by 3 0
cc-by-3.0: creativecommons org licenses by 3 0
cc-by-3.0: creative commons attribution 3 0
cc-by: cc by
cc-by: creativecommons org licenses by
cc-by: creative commons (attribution|namensnennung|reconocimiento|paternité)
cc: creative commons( public)? licen[cs]e
cc: creative commons lizenz
cc: creative commons
ofl-1.1: sil open font licen[cs]e
ofl-1.1: open font licen[cs]e
ofl-1.1: scripts sil org ofl
ufl-1.0: ubuntu font licen[cs]e
icu: icu licen[cs]e
unicode: unicode licen[cs]e
w3c: w3c software (notice and )?(and document )?licen[cs]e
openssl: openssl licen[cs]e
openssl: ssleay licen[cs]e
curl: curl licen[cs]e
ncsa: ncsa open source licen[cs]e
ncsa: illinois ncsa open source
postgresql: postgresql licen[cs]e
json: json licen[cs]e
beerware: beer ware licen[cs]e
beerware: beerware
vim: vim licen[cs]e
zpl-2.1: zope public licen[cs]e
tcl: tcl tk licen[cs]e
sleepycat: sleepycat licen[cs]e
sspl-1.0: server side public licen[cs]e
sspl-1.0: sspl
busl-1.1: business source licen[cs]e
busl-1.1: busl 1 1
elastic-2.0: elastic licen[cs]e
commons-clause: commons clause
polyform: polyform (noncommercial|small business|strict|shield|perimeter|internal use) licen[cs]e
ms-pl: microsoft public licen[cs]e
ms-rl: microsoft reciprocal licen[cs]e
ms-limited: microsoft limited public licen[cs]e
odbl-1.0: open database licen[cs]e
odbl-1.0: odbl
odbl-1.0: opendatacommons org licenses odbl
odc-by-1.0: open data commons attribution licen[cs]e
odc-by-1.0: opendatacommons org licenses by
pddl-1.0: open data commons public domain dedication
pddl-1.0: opendatacommons org licenses pddl
ogl-uk-3.0: open government licen[cs]e (version |v ?)?3( 0)?
ogl-uk: open government licen[cs]e
etalab-2.0: licence ouverte
dl-de-by-2.0: datenlizenz deutschland namensnennung
dl-de-zero-2.0: datenlizenz deutschland zero
cdla-permissive: community data license agreement permissive
cdla-sharing: community data license agreement sharing
cecill-2.1: cecill (version |v ?)?2 1
cecill-b: cecill b
cecill-c: cecill c
cecill: cecill
lppl: latex project public licen[cs]e
qpl-1.0: q public licen[cs]e
apsl-2.0: apple public source licen[cs]e
watcom-1.0: sybase open watcom public licen[cs]e
upl-1.0: universal permissive licen[cs]e
oracle-bcl: oracle binary code licen[cs]e
nvidia: nvidia software licen[cs]e
intel: intel open source licen[cs]e
mulanpsl-2.0: mulan (permissive software|psl)
hippocratic: hippocratic licen[cs]e
openrail-m: open rail m
openrail-m: openrail( m)?
openrail-m: creativeml openrail m
rail: bigscience rail
rail: responsible ai licen[cs]e
gutenberg: project gutenberg licen[cs]e
free-art: free art licen[cs]e
free-art: licence art libre
"""

HINTS = """
reserved: rights reserved
reserved: alle rechte vorbehalten
reserved: droits réservés
reserved: derechos reservados
public-domain: dedicated to the public domain
public-domain: public domain dedication
proprietary: proprietary and confidential
proprietary: confidential and proprietary
proprietary: unauthorized copying of this file
proprietary: end user licen[cs]e agreement
proprietary: eula
permissive: reproduced with permission
permissive: reprinted with permission
"""

SHORT_IDS = """
0bsd afl-3.0 agpl-3.0 apache-1.1 apache-2.0 apsl-2.0 artistic-1.0 artistic-2.0 bsd-2-clause bsd-3-clause
bsd-4-clause bsl-1.0 busl-1.1 cc-by-3.0 cc-by-4.0 cc-by-nc-4.0 cc-by-nc-nd-4.0 cc-by-nc-sa-4.0 cc-by-nd-4.0
cc-by-sa-3.0 cc-by-sa-4.0 cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1 cpl-1.0 curl elastic-2.0 epl-1.0 epl-2.0
eupl-1.1 eupl-1.2 gfdl-1.3 gpl-1.0 gpl-2.0 gpl-3.0 isc json lgpl-2.0 lgpl-2.1 lgpl-3.0 mit mit-0 mpl-1.1
mpl-2.0 ms-pl ms-rl ncsa odbl-1.0 ofl-1.1 openssl osl-3.0 postgresql psf-2.0 python-2.0 ruby sspl-1.0
unlicense upl-1.0 vim w3c wtfpl x11 zlib zpl-2.1
"""
