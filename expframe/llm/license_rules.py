"""Signatures of licences, as they read once a text is cut into lower-case words with one space between them.

Each line is ``label | regular expression``. The sections and the lines in them
are in order of precedence. An expression starts with a plain word, its keyword,
and matches at most ``LONGEST`` words. ``2.0`` reads ``2 0`` and ``CC-BY`` reads ``cc by``.
"""

LONGEST = 24

# Places that look like a licence but grant none; they have no label and silence what lies inside them.
DISCLAIMED = r"""
- | not (?:be )?(?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?(?:\S+ ){1,6}?licen[cs]e
- | incompatible with (?:the )?(?:\S+ ){1,6}?licen[cs]e
- | mit (?:press|technology review|media lab|open ?courseware|sloan)
- | apache (?:helicopter|county|tribe|nation)
- | creative commons (?:search|summit|blog|newsletter)
- | driving licen[cs]e
- | driver s? ?licen[cs]e
- | fishing licen[cs]e
- | marriage licen[cs]e
"""

# Identifiers that tools write and read.
IDENTIFIERS = r"""
mit-0 | spdx license identifier mit 0
mit | spdx license identifier mit
apache-2 | spdx license identifier apache 2 0
gpl-2-or-later | spdx license identifier gpl 2 0 or later
gpl-3-or-later | spdx license identifier gpl 3 0 or later
gpl-2 | spdx license identifier gpl 2 0(?: only)?
gpl-3 | spdx license identifier gpl 3 0(?: only)?
lgpl-2.1-or-later | spdx license identifier lgpl 2 1 or later
lgpl-3-or-later | spdx license identifier lgpl 3 0 or later
lgpl-2.1 | spdx license identifier lgpl 2 1(?: only)?
lgpl-3 | spdx license identifier lgpl 3 0(?: only)?
agpl-3 | spdx license identifier agpl 3 0(?: only| or later)?
bsd-2-clause | spdx license identifier bsd 2 clause(?: patent)?
bsd-3-clause | spdx license identifier bsd 3 clause(?: clear)?
0bsd | spdx license identifier 0bsd
isc | spdx license identifier isc
mpl-2 | spdx license identifier mpl 2 0
epl-2 | spdx license identifier epl 2 0
cddl-1 | spdx license identifier cddl 1 [01]
bsl-1 | spdx license identifier bsl 1 0
unlicense | spdx license identifier unlicense
cc0 | spdx license identifier cc0 1 0
zlib | spdx license identifier zlib
cc-by-nc-nd | creativecommons org licenses by nc nd
cc-by-nc-sa | creativecommons org licenses by nc sa
cc-by-nc | creativecommons org licenses by nc
cc-by-nd | creativecommons org licenses by nd
cc-by-sa | creativecommons org licenses by sa
cc-by | creativecommons org licenses by
cc0 | creativecommons org publicdomain zero
public-domain | creativecommons org publicdomain mark
apache-2 | apache org licenses license 2 0
gpl-2 | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3 | gnu org licenses gpl(?: 3 0)?
lgpl-2.1 | gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3 | gnu org licenses lgpl(?: 3 0)?
agpl-3 | gnu org licenses agpl(?: 3 0)?
fdl | gnu org licenses fdl(?: 1 [123])?
mit | opensource org licenses? mit(?: license)?
bsd-2-clause | opensource org licenses? bsd 2 clause
bsd-3-clause | opensource org licenses? bsd 3 clause
isc | opensource org licenses? isc(?: license)?
mpl-2 | mozilla org mpl 2 0
epl-2 | eclipse org legal epl (?:2 0|v20)
unlicense | unlicense org
wtfpl | wtfpl net
odbl | opendatacommons org licenses odbl
odc-by | opendatacommons org licenses by
pddl | opendatacommons org licenses pddl
"""

# Sentences by which a text or a program grants its licence.
NOTICES = r"""
mit | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
boost-1 | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
isc | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided
0bsd | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
hpnd | permission to use copy modify and distribute this software and its documentation for any purpose
fdl | permission is granted to copy distribute and(?: or)? modify this document under the terms of the gnu free documentation licen[cs]e
zlib | permission is granted to anyone to use this software for any purpose including commercial applications
verbatim | permission is granted to make and distribute verbatim copies
bsd | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | neither the name of (?:\S+ ){1,10}?may be used to endorse or promote products derived from
bsd-4-clause | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
lgpl | redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[cs]e
agpl-3 | redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e
gpl | redistribute it and or modify it under the terms of the gnu general public licen[cs]e
mpl-2 | subject to the terms of the mozilla public licen[cs]e v(?:ersion)? ?2(?: 0)?
mpl-1.1 | subject to the mozilla public licen[cs]e version 1 1
epl-1 | made available under the terms of the eclipse public licen[cs]e v(?:ersion)? ?1(?: 0)?
epl-2 | made available under the terms of the eclipse public licen[cs]e v(?:ersion)? ?2(?: 0)?
cddl-1 | subject to the terms of the common development and distribution licen[cs]e
boost-1 | distributed under the boost software licen[cs]e(?: version 1 0)?
unlicense | free and unencumbered software released into the public domain
public-domain | released into the public domain
public-domain | dedicated to the public domain
public-domain | hereby (?:placed|placed in|released into|dedicated to|dedicate \S+ to) the public domain
wtfpl | you just do what the fuck you want to
beerware | you can buy me a beer in return
json | software shall be used for good not evil
apache-2 | licensed under the apache licen[cs]e(?: version)? 2(?: 0)?
apache | licensed to the apache software foundation asf under one or more contributor licen[cs]e agreements
mit | licensed under (?:the )?(?:terms of the )?mit(?: licen[cs]e)?
mit | released under (?:the )?(?:terms of the )?mit(?: licen[cs]e)?
mit | distributed under (?:the )?(?:terms of the )?mit(?: licen[cs]e)?
mit | under the (?:terms of the )?mit licen[cs]e
bsd | licensed under (?:the )?(?:terms of (?:the|a) )?bsd(?: style)?(?: licen[cs]e)?
bsd | released under (?:the |a )?bsd(?: style)?(?: licen[cs]e)?
gpl | licensed under (?:the )?(?:terms of the )?(?:gnu )?gpl
gpl | released under (?:the )?(?:terms of the )?(?:gnu )?gpl
proprietary | all rights reserved
proprietary | no part of this (?:publication|book|work|document|website|site|article) may be reproduced
proprietary | reproduction (?:in whole or in part )?without (?:written |prior |prior written )?permission is (?:strictly )?(?:prohibited|forbidden)
proprietary | unauthorized (?:copying|reproduction|distribution|use)(?: or distribution)?(?: of this \S+)? is (?:strictly )?prohibited
proprietary | unauthorised (?:copying|reproduction|distribution|use)(?: or distribution)?(?: of this \S+)? is (?:strictly )?prohibited
proprietary | confidential and proprietary
proprietary | may not be (?:published broadcast rewritten or redistributed|reproduced without)
non-commercial | noncommercial (?:use|purposes) only
non-commercial | non commercial (?:use|purposes) only
non-commercial | academic (?:use|purposes) only
non-commercial | research (?:use|purposes) only
non-commercial | educational (?:use|purposes) only
no-derivatives | no derivative works? (?:may be|are) (?:made|permitted|allowed)
ogl | contains public sector information licensed under the open government licen[cs]e
"""

# Names of licences, the longer and more exact ones first.
NAMES = r"""
lgpl-2.1-or-later | gnu (?:lesser|library) general public licen[cs]e (?:version |v ?)2 1 or (?:any )?later
lgpl-3-or-later | gnu lesser general public licen[cs]e (?:version |v ?)3(?: 0)? or (?:any )?later
lgpl-2.1 | gnu lesser general public licen[cs]e (?:version |v ?)2 1
lgpl-2 | gnu library general public licen[cs]e(?: (?:version |v ?)2(?: 0)?)?
lgpl-3 | gnu lesser general public licen[cs]e (?:version |v ?)3(?: 0)?
lgpl | gnu lesser general public licen[cs]e
agpl-3 | gnu affero general public licen[cs]e(?: (?:version |v ?)3(?: 0)?)?
gpl-2-or-later | gnu general public licen[cs]e (?:version |v ?)2(?: 0)? or (?:\S+ ){0,4}?later
gpl-3-or-later | gnu general public licen[cs]e (?:version |v ?)3(?: 0)? or (?:\S+ ){0,4}?later
gpl-2 | gnu general public licen[cs]e (?:version |v ?)2(?: 0)?
gpl-3 | gnu general public licen[cs]e (?:version |v ?)3(?: 0)?
gpl | gnu general public licen[cs]e
fdl | gnu free documentation licen[cs]e(?: version 1 [123])?
agpl-3 | affero general public licen[cs]e
lgpl | lesser general public licen[cs]e
gpl | general public licen[cs]e
gpl-2-or-later | gplv2 or (?:any )?later
gpl-3-or-later | gplv3 or (?:any )?later
gpl-2 | gplv2
gpl-3 | gplv3
gpl-2 | gpl (?:version |v ?)?2(?: 0)?
gpl-3 | gpl (?:version |v ?)?3(?: 0)?
gpl | gpl licen[cs]ed?
lgpl-2.1 | lgplv2 1
lgpl-3 | lgplv3
lgpl-2.1 | lgpl (?:version |v ?)?2 1
lgpl-3 | lgpl (?:version |v ?)?3(?: 0)?
lgpl | lgpl
agpl-3 | agplv3
agpl-3 | agpl(?: (?:version |v ?)?3(?: 0)?)?
apache-2 | apache (?:software )?licen[cs]e(?: version| v)? 2(?: 0)?
apache-2 | apache (?:software )?licen[cs]e v2(?: 0)?
apache-2 | apache 2(?: 0)? licen[cs]ed?
apache-1.1 | apache (?:software )?licen[cs]e(?: version)? 1 1
apache | apache (?:software )?licen[cs]e
mit-0 | mit no attribution(?: licen[cs]e)?
mit | mit (?:x11 )?licen[cs]ed?
mit | expat licen[cs]e
x11 | x11 licen[cs]e
bsd-2-clause | bsd 2 clause(?: licen[cs]e)?
bsd-3-clause | bsd 3 clause(?: licen[cs]e)?
bsd-4-clause | bsd 4 clause(?: licen[cs]e)?
bsd-2-clause | simplified bsd(?: licen[cs]e)?
bsd-2-clause | freebsd licen[cs]e
bsd-3-clause | modified bsd(?: licen[cs]e)?
bsd-3-clause | revised bsd(?: licen[cs]e)?
bsd | bsd (?:style )?licen[cs]ed?
isc | isc licen[cs]ed?
mpl-2 | mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?
mpl-1.1 | mozilla public licen[cs]e(?: version| v)? ?1 1
mpl | mozilla public licen[cs]e
epl-2 | eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?
epl-1 | eclipse public licen[cs]e(?: (?:version |v ?)?1(?: 0)?)?
cddl-1 | common development and distribution licen[cs]e
cpl-1 | common public licen[cs]e
boost-1 | boost software licen[cs]e
artistic-2 | artistic licen[cs]e (?:version )?2(?: 0)?
artistic-1 | artistic licen[cs]e
python-2 | python software foundation licen[cs]e
php-3 | php licen[cs]e
ruby | ruby licen[cs]e
eupl-1.2 | european union public licen[cs]e
cecill-2 | cecill(?: free software)? licen[cs]e
ms-pl | microsoft public licen[cs]e
ms-rl | microsoft reciprocal licen[cs]e
ofl-1.1 | sil open font licen[cs]e
bsl-1.1 | business source licen[cs]e
sspl-1 | server side public licen[cs]e
elastic-2 | elastic licen[cs]e
openrail | openrail(?: m)?(?: licen[cs]e)?
odbl | open database licen[cs]e
odc-by | open data commons attribution licen[cs]e
ogl | open government licen[cs]e
zlib | zlib (?:libpng )?licen[cs]e
cc-by-nc-nd | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc by nc(?: [1-4] [05])?
cc-by-nd | cc by nd(?: [1-4] [05])?
cc-by-sa | cc by sa(?: [1-4] [05])?
cc-by | cc by [1-4] [05]
cc0 | cc0(?: 1 0)?
cc-by-nc-nd | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
cc-by-nc-sa | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative commons attribution non ?commercial
cc-by-nd | creative commons attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-sa | creative commons attribution share ?alike
cc-by | creative commons attribution
cc0 | creative commons zero
cc | creative commons licen[cs]ed?
"""
