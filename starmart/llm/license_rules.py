"""Signatures of licenses: ``label | keywords | pattern``, from the most to the least specific.

Patterns run over a text's lower-case words joined by single spaces, so
"version 2.0" reads "version 2 0".  A rule is tried only where one of its
keywords, separated by commas, occurs.
"""

RULES = r"""
mit | hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software( and associated documentation files( the software)?)? to deal in the software without restriction
isc | purpose with or without fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0bsd | purpose with or without fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-4-clause | redistribution and use | redistribution and use in source and binary forms.{0,900}all advertising materials mentioning features
bsd-3-clause | redistribution and use | redistribution and use in source and binary forms.{0,900}neither the names? of
bsd-2-clause | redistribution and use | redistribution and use in source and binary forms( with or without modification)?( are permitted)?
zlib | origin of this software | this software is provided as is without any express or implied warranty.{0,600}the origin of this software must not be misrepresented
bsl-1.0 | boost software license | permission is hereby granted free of charge to any person or organization obtaining a copy of the software.{0,200}boost software license
unlicense | released into the public domain | this is free and unencumbered software released into the public domain
wtfpl | do what the fuck | (you just )?do what the fuck you want to( public license)?
apache-2 | apache | licensed under the apache license( version)? v?2( 0)?( the license)?
apache-2 | apache org licenses | apache org licenses license 2 0
apache-2 | apache | (the )?apache( software)? license( version)? v?2( 0)?
apache-2 | apache 2 | spdx license identifier apache 2 0|\bapache 2( 0)? licen[sc]ed?
apache-1.1 | apache | (the )?apache( software)? license( version)? 1 1|spdx license identifier apache 1 1
apache-1.0 | apache | (the )?apache( software)? license( version)? 1 0|spdx license identifier apache 1 0
agpl-3.0-only | affero, agpl | gnu affero general public license version 3( of the license)? only|agpl 3 0 only
agpl-3.0-or-later | affero | gnu affero general public license.{0,120}version 3( of the license)? or( at your option)? any later version
agpl-3.0-or-later | agpl | spdx license identifier agpl 3 0 or later
agpl-3.0 | affero | gnu affero general public license( v3| version 3( 0)?)?
agpl-3.0 | agpl | agpl( ?v?3( 0)?)?( licen[sc]ed?)
agpl-1.0 | affero | affero general public license( version)? 1( 0)?
lgpl-2.1-or-later | lesser | gnu lesser general public license.{0,120}version 2 1( of the license)? or( at your option)? any later version
lgpl-3.0-or-later | lesser | gnu lesser general public license.{0,120}version 3( of the license)? or( at your option)? any later version
lgpl-2.1 | lesser | gnu lesser general public license( version| v)? ?2 1
lgpl-3.0 | lesser | gnu lesser general public license( version| v)? ?3( 0)?
lgpl-2.0-or-later | library general | gnu library general public license.{0,120}version 2( of the license)? or( at your option)? any later version
lgpl-2.0 | library general | gnu library general public license( version| v)? ?2( 0)?
lgpl-2.1 | lgpl | spdx license identifier lgpl 2 1( only| or later)?|\blgpl ?v?2 1\b
lgpl-3.0 | lgpl | spdx license identifier lgpl 3 0( only| or later)?|\blgpl ?v?3( 0)?\b
lgpl | lesser | gnu lesser general public license
lgpl | lgpl | \blgpl licen[sc]ed?|under the( gnu)? lgpl
gpl-2.0-or-later | general public | gnu general public license.{0,120}version 2( of the license)? or( at your option)? any later version
gpl-3.0-or-later | general public | gnu general public license.{0,120}version 3( of the license)? or( at your option)? any later version
gpl-2.0 | general public | gnu general public license( as published by the free software foundation)?( version| v) ?2( 0)?
gpl-3.0 | general public | gnu general public license( as published by the free software foundation)?( version| v) ?3( 0)?
gpl-1.0 | general public | gnu general public license( version| v) ?1( 0)?
gpl-2.0 | gpl | spdx license identifier gpl 2 0( only| or later)?|\bgpl ?v?2( 0)?\b
gpl-3.0 | gpl | spdx license identifier gpl 3 0( only| or later)?|\bgpl ?v?3( 0)?\b
gpl | general public | gnu general public license
gpl | gpl | under the( gnu)? gpl|\bgpl licen[sc]ed?
gfdl-1.1 | free documentation | gnu free documentation license( version| v)? ?1 1
gfdl-1.2 | free documentation | gnu free documentation license( version| v)? ?1 2
gfdl-1.3 | free documentation | gnu free documentation license( version| v)? ?1 3
gfdl | free documentation | gnu free documentation license
mpl-2.0 | mozilla public | (subject to the terms of the )?mozilla public license( version| v)? ?2( 0)?
mpl-1.1 | mozilla public | mozilla public license( version| v)? ?1 1
mpl-1.0 | mozilla public | mozilla public license( version| v)? ?1 0
mpl | mozilla public | mozilla public license
mpl-2.0 | mpl 2 | \bmpl 2 0( no copyleft exception)?\b
mpl-1.1 | mpl 1 | \bmpl 1 1\b
npl-1.1 | netscape public | netscape public license( version| v)? ?1 1
npl-1.0 | netscape public | netscape public license
epl-2.0 | eclipse public | eclipse public license( version| v)?( 2( 0)?)
epl-1.0 | eclipse public | eclipse public license( version| v)?( 1( 0)?)
epl | eclipse public | eclipse public license
epl-2.0 | epl 2 | \bepl 2 0\b
epl-1.0 | epl 1 | \bepl 1 0\b
edl-1.0 | eclipse distribution | eclipse distribution license( version| v)?( 1( 0)?)?
cpl-1.0 | common public | common public license( version| v)?( 1( 0)?)?
ipl-1.0 | ibm public | ibm public license( version| v)?( 1( 0)?)?
cddl-1.1 | common development and distribution | common development and distribution license( cddl)?( version| v)? ?1 1
cddl-1.0 | common development and distribution | common development and distribution license
cddl | cddl | \bcddl( 1 [01])?\b
cpal-1.0 | common public attribution | common public attribution license
eupl-1.2 | european union public | european union public licen[sc]e( eupl)?( version| v)? ?1 2
eupl-1.1 | european union public | european union public licen[sc]e( eupl)?( version| v)? ?1 1
eupl | european union public | european union public licen[sc]e
eupl | eupl | \beupl( ?v?1 [012])?\b
cecill-2.1 | cecill | cecill( free software)?( license)?( agreement)?( version| v)? ?2 1
cecill-b | cecill b | \bcecill b\b
cecill-c | cecill c | \bcecill c\b
cecill | cecill | \bcecill\b
nposl-3.0 | non profit open | non profit open software license
osl-3.0 | open software license | open software license( version| v)? ?3( 0)?
osl-2.1 | open software license | open software license( version| v)? ?2 1
osl | open software license | open software license
afl-3.0 | academic free | academic free license( version| v)? ?3( 0)?
afl-2.1 | academic free | academic free license( version| v)? ?2 1
afl | academic free | academic free license
artistic-2.0 | artistic | (the )?artistic license( version| v)? ?2( 0)?
artistic-1.0 | artistic | (the )?artistic license( version| v)? ?1( 0)?|clarified artistic license
artistic | artistic | under the( perl)? artistic license
perl | same terms as perl | under the same terms as perl( 5)?( itself)?
python-2.0 | python software foundation | python software foundation license( version| v)?( 2( 0)?)?
psf-2.0 | psf license | \bpsf license( agreement)?
cnri-python | cnri | cnri( open source)? license agreement
php-3.01 | php license | php license( version| v)? ?3 01
php-3.0 | php license | php license( version| v)? ?3 0
php | php license | under the php license
ruby | ruby license | under the( terms of the)? ruby license
zend-2.0 | zend | zend( engine)? license( version| v)?( 2( 0)?)?
zpl-2.1 | zope public | zope public license( zpl)?( version| v)? ?2 1
zpl | zope public | zope public license
w3c | w3c software | w3c software( and document)?( notice and)? license
openssl | openssl | openssl license|(the )?openssl project for use in the openssl toolkit
ssleay | ssleay | original ssleay license
openldap | openldap public | openldap public license( version| v)?( 2 8)?
postgresql | postgresql license | postgresql license( tpl)?
sleepycat | sleepycat | sleepycat( public)? license
tcl | tcl | tcl( tk)? license
vim | vim license | vim license
x11 | x11 license | (mit )?x11 license
xfree86-1.1 | xfree86 | xfree86 license( 1 1)?
curl | curl | curl license|spdx license identifier curl
libpng | libpng, png reference | libpng license|png reference library license
libtiff | libtiff | libtiff license
ijg | independent jpeg | independent jpeg group( s)?( software| license)
info-zip | info zip | info zip license
bzip2 | bzip2 license | bzip2( and libbzip2)? license
ftl | freetype | freetype( project)? license
icu | icu license | icu license
unicode | unicode | unicode( inc)? license( agreement)?( v3)?
ofl-1.1 | open font license | (sil )?open font license( version| v)?( 1 1)?
ofl-1.1 | ofl 1 | \bofl 1 1\b
ubuntu-font-1.0 | ubuntu font | ubuntu font licen[sc]e
bitstream-vera | bitstream vera | bitstream vera( fonts)? (license|copyright)
lppl-1.3c | latex project public | latex project public license( version| v)? ?1 3c?
lppl | latex project public | latex project public license
knuth-ctan | knuth ctan | knuth ctan license
ms-pl | microsoft public | microsoft public license( ms pl)?
ms-rl | microsoft reciprocal | microsoft reciprocal license( ms rl)?
ms-lpl | microsoft limited public | microsoft limited public license
apsl-2.0 | apple public source | apple public source license( version| v)?( 2( 0)?)?
aml | apple mit | apple mit license
intel | intel open source | intel open source license
nokia | nokia open source | nokia open source license
sissl | sun industry standards | sun industry standards source license
spl-1.0 | sun public | sun public license
oracle-bcl | oracle binary code | oracle binary code license( agreement)?
qpl-1.0 | q public | q public license( version| v)?( 1( 0)?)?
watcom-1.0 | sybase open watcom | sybase open watcom public license
interbase-1.0 | interbase public | interbase public license
erlpl-1.1 | erlang public | erlang public license
motosoto | motosoto | motosoto open source license
ncsa | ncsa, university of illinois | university of illinois( ncsa)? open source license|(the )?ncsa( open source)? license
ecl-2.0 | educational community | educational community license( version| v)?( 2( 0)?)?
upl-1.0 | universal permissive | universal permissive license( version| v)?( 1( 0)?)?
rpl-1.5 | reciprocal public | reciprocal public license( version| v)?( 1 5)?
rpsl-1.0 | realnetworks public | realnetworks public source license
sgi-b-2.0 | sgi free software | sgi free software license b( version 2 0)?
simpl-2.0 | simple public license | simple public license( 2 0)?
beerware | beer | beer ware license|you can buy me a beer in return
json | good not evil | the software shall be used for good not evil
jasper | jasper | jasper( license)? version 2 0
hpnd | historical permission | historical permission notice and disclaimer
naumen | naumen public | naumen public license
oclc-2.0 | oclc research | oclc research public license
oset-pl-2.1 | oset | oset( foundation)? public license
lucent-1.02 | lucent public | lucent public license
miros | miros | miros licen[sc]e
mulan-psl-2.0 | mulan | mulan permissive software license( v2)?|mulan psl v2
mulan-psl-1.0 | mulan | mulan psl v1
blueoak-1.0.0 | blue oak | blue oak model license( 1 0 0)?
parity-7.0.0 | parity public | parity public license
polyform-noncommercial | polyform | polyform noncommercial license
polyform-small-business | polyform | polyform small business license
busl-1.1 | business source | business source license( 1 1)?
sspl-1.0 | server side public | server side public license( version| v)?( 1)?
elastic-2.0 | elastic license | elastic license( version| v)?( 2( 0)?)?
commons-clause | commons clause | commons clause( license condition)?( version| v)?( 1 0)?
confluent-community | confluent community | confluent community license
timescale | timescale license | timescale license( agreement)?
cal-1.0 | cryptographic autonomy | cryptographic autonomy license
hippocratic | hippocratic | hippocratic license( version| v)?( [23] [01])?
anti-996 | anti 996 | anti 996 license
bsl-1.0 | boost software | boost software license( version| v)?( 1( 0)?)?
wtfpl | wtfpl | \bwtfpl\b
unlicense | unlicense | (under )?the unlicense|unlicense org
zlib | zlib | zlib( libpng)? license
isc | isc license | (the )?isc license
bsd-4-clause | bsd | (4 clause|four clause|original) bsd license|bsd 4 clause
bsd-3-clause | bsd | (3 clause|three clause|new|modified|revised) bsd license|bsd 3 clause
bsd-2-clause | bsd | (2 clause|two clause|simplified) bsd license|freebsd license|bsd 2 clause
0bsd | bsd | (0 clause|zero clause) bsd|\b0bsd\b
bsd | bsd | (under (the |a )?)?bsd( style)? licen[sc]ed?
mit-0 | mit | mit no attribution|spdx license identifier mit 0
mit | mit | licensed under the( terms of the)? mit licen[sc]e
mit | mit | (the )?mit licen[sc]ed?|spdx license identifier mit|licenses mit
cc0-1.0 | cc0 | \bcc0( 1 0)?( universal)?\b
cc0-1.0 | publicdomain zero | creativecommons org publicdomain zero 1 0
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( [1-4] [05])?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc | creative commons | creative commons attribution non ?commercial( [1-4] [05])?
cc-by-nd | creative commons | creative commons attribution no ?deriv(ative)?s?( works)?( [1-4] [05])?
cc-by-sa | creative commons | creative commons attribution share ?alike( [1-4] [05])?
cc-by | creative commons | creative commons attribution( [1-4] [05])?
cc-by-nc-nd | by nc nd | (cc|licenses) by nc nd( [1-4] [05])?
cc-by-nc-sa | by nc sa | (cc|licenses) by nc sa( [1-4] [05])?
cc-by-nc | by nc | (licensed under )?(cc|licenses) by nc( [1-4] [05])?
cc-by-nd | by nd | (cc|licenses) by nd( [1-4] [05])?
cc-by-sa | by sa | (cc|licenses) by sa( [1-4] [05])?
cc-by | by | \b(cc|licenses) by( [1-4] [05])\b
creative-commons | creative commons | under( a| the)? creative commons licen[sc]e
odbl-1.0 | open database | open database license( odbl)?( version| v)?( 1( 0)?)?
odc-by-1.0 | open data commons | open data commons attribution license
pddl-1.0 | public domain dedication | public domain dedication and licen[sc]e
ogl-uk-3.0 | open government | open government licen[sc]e( for public sector information)?( version| v)?( [123]( 0)?)?
etalab-2.0 | etalab, licence ouverte | licence ouverte( open licence)?|etalab( open licen[sc]e)?( 2 0)?
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland( namensnennung)?( version)?( 2 0)?
cdla-permissive | community data license | community data license agreement permissive( version)?( [12] 0)?
cdla-sharing | community data license | community data license agreement sharing( version)?( 1 0)?
openrail | openrail, open rail | (bigscience |creativeml )?open ?rail( [ms])?( license)?
llama-community | llama | llama [234]( [0-9])? community license( agreement)?
gemma | gemma terms | gemma terms of use
free-art-1.3 | free art, licence art | free art license( 1 3)?|licence art libre
against-drm | against drm | against drm license
open-game-1.0a | open game | open game license( version| v)?( 1 0a)?
public-domain | public domain | (released|placed|dedicated|is) (in|into|to) the public domain
proprietary | all rights reserved | (copyright|c|\(c\)).{0,80}all rights reserved
proprietary | confidential | proprietary and confidential
commercial | commercial license | under a commercial license
"""
