"""Signature rules for licence notices.

One rule a line: label, level, keywords and regular expression, separated by ``|`` with the
expression last. Expressions see lower-case words separated by single spaces, so "Version 2.0"
reads ``version 2 0``. Every match contains one of the keywords, separated by commas, as a whole
word. Level 1 names a licence and its version, level 2 a licence family, level 3 is a general clue.
"""

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

RULES = r"""
apache-2.0|1|apache|apache (?:software )?licen[sc]e,? (?:version |v )?2(?: 0)?
apache-2.0|1|apache|apache 2(?: 0)? licen[sc]e
apache-2.0|1|apache|licen[sc]es? apache 2 0
apache-1.1|1|apache|apache (?:software )?licen[sc]e (?:version |v )?1 1
apache-1.0|1|apache|apache (?:software )?licen[sc]e (?:version |v )?1 0
apache|2|apache|apache (?:software )?licen[sc]e
apache|3|apache|apache software foundation
mit|1|mit|(?:the )?mit licen[sc]e
mit|1|mit|licen[sc]ed? (?:under|mit|is) (?:the )?mit
mit|1|charge|permission is hereby granted free of charge to any person obtaining a copy of this software
mit-0|1|mit|mit no attribution(?: licen[sc]e)?
mit-0|1|mit|mit 0 licen[sc]e
expat|2|expat|expat licen[sc]e
x11|1|x11|x11 licen[sc]e
bsd-2-clause|1|bsd|bsd 2 clause(?: licen[sc]e)?
bsd-2-clause|1|bsd|2 clause bsd(?: licen[sc]e)?
bsd-2-clause|2|simplified|simplified bsd licen[sc]e
bsd-2-clause|2|freebsd|freebsd licen[sc]e
bsd-3-clause|1|bsd|bsd 3 clause(?: licen[sc]e)?
bsd-3-clause|1|bsd|3 clause bsd(?: licen[sc]e)?
bsd-3-clause|2|modified|modified bsd licen[sc]e
bsd-3-clause|2|revised|revised bsd licen[sc]e
bsd-4-clause|1|bsd|bsd 4 clause(?: licen[sc]e)?
bsd-4-clause|2|original|original bsd licen[sc]e
bsd-0-clause|1|0bsd|0bsd(?: licen[sc]e)?
bsd-0-clause|1|bsd|zero clause bsd(?: licen[sc]e)?
bsd|2|bsd|(?:new )?bsd (?:style )?licen[sc]e
bsd|3|redistributions|redistributions of source code must retain the above copyright notice
bsd|3|redistributions|redistributions in binary form must reproduce the above copyright notice
bsd|3|endorse|may be used to endorse or promote products derived from this software
isc|1|isc|isc licen[sc]e
isc|1|fee|permission to use copy modify and or distribute this software for any purpose with or without fee
gpl-3.0|1|gpl,gpl3,gplv,gplversion|gpl ?(?:version |v )?3(?: 0)?(?: or later| only)?
gpl-3.0|1|gplv3|gplv3
gpl-3.0|1|general|gnu general public licen[sc]e version 3(?: or (?:any )?later)?
gpl-3.0|1|general|general public licen[sc]e (?:version |v )3
gpl-2.0|1|gpl,gpl2,gplv,gplversion|gpl ?(?:version |v )?2(?: 0)?(?: or later| only)?
gpl-2.0|1|gplv2|gplv2
gpl-2.0|1|general|gnu general public licen[sc]e version 2(?: or (?:any )?later)?
gpl-2.0|1|general|general public licen[sc]e (?:version |v )2
gpl-1.0|1|general|general public licen[sc]e (?:version |v )1
gpl|2|gnu|gnu gpl
gpl|2|gnu|gnu general public licen[sc]e
gpl|3|gpl|licen[sc]ed? under (?:the )?gpl
gpl|3|fsf|published by the fsf
gpl|3|foundation|published by the free software foundation
lgpl-3.0|1|lgpl,lgpl3,lgplv,lgplversion|lgpl ?(?:version |v )?3(?: 0)?(?: or later| only)?
lgpl-3.0|1|lgplv3|lgplv3
lgpl-3.0|1|lesser|gnu lesser general public licen[sc]e version 3
lgpl-2.1|1|lgpl,lgpl2,lgplv,lgplversion|lgpl ?(?:version |v )?2 1(?: or later| only)?
lgpl-2.1|1|lesser|gnu lesser general public licen[sc]e version 2 1
lgpl-2.0|1|lgpl,lgpl2,lgplv,lgplversion|lgpl ?(?:version |v )?2 0(?: or later| only)?
lgpl-2.0|1|library|gnu library general public licen[sc]e(?: version 2)?
lgpl|2|lesser|(?:gnu )?lesser general public licen[sc]e
lgpl|2|lgpl|gnu lgpl
agpl-3.0|1|agpl,agpl3,agplv,agplversion|agpl ?(?:version |v )?3(?: 0)?(?: or later| only)?
agpl-3.0|1|agplv3|agplv3
agpl-3.0|1|affero|gnu affero general public licen[sc]e version 3
agpl|2|affero|(?:gnu )?affero general public licen[sc]e
agpl|2|agpl|gnu agpl
gfdl-1.3|1|documentation|gnu free documentation licen[sc]e version 1 3
gfdl-1.2|1|documentation|gnu free documentation licen[sc]e version 1 2
gfdl-1.1|1|documentation|gnu free documentation licen[sc]e version 1 1
gfdl|2|documentation|(?:gnu )?free documentation licen[sc]e
gfdl|2|gfdl|gfdl
mpl-2.0|1|mozilla|mozilla public licen[sc]e (?:version |v )?2(?: 0)?
mpl-2.0|1|mpl|mpl (?:version |v )?2 0
mpl-1.1|1|mozilla|mozilla public licen[sc]e (?:version |v )?1 1
mpl-1.1|1|mpl|mpl (?:version |v )?1 1
mpl-1.0|1|mozilla|mozilla public licen[sc]e (?:version |v )?1 0
mpl|2|mozilla|mozilla public licen[sc]e
epl-2.0|1|eclipse|eclipse public licen[sc]e (?:version |v )?2(?: 0)?
epl-2.0|1|epl|epl 2 0
epl-1.0|1|eclipse|eclipse public licen[sc]e (?:version |v )?1(?: 0)?
epl-1.0|1|epl|epl 1 0
epl|2|eclipse|eclipse public licen[sc]e
edl-1.0|1|eclipse|eclipse distribution licen[sc]e(?: version| v)? 1 0
eupl-1.2|1|eupl|eupl (?:version |v )?1 2
eupl-1.1|1|eupl|eupl (?:version |v )?1 1
eupl|2|european|european union public licen[sc]e
eupl|3|eupl|licen[sc]ed under the eupl
cddl-1.1|1|cddl|cddl (?:version |v )?1 1
cddl-1.0|1|cddl|cddl (?:version |v )?1 0
cddl|2|distribution|common development and distribution licen[sc]e
cpl-1.0|1|common|common public licen[sc]e(?: version| v)? 1 0
cpl|2|common|common public licen[sc]e
ipl-1.0|1|ibm|ibm public licen[sc]e(?: version| v)? 1 0
ms-pl|1|microsoft|microsoft public licen[sc]e
ms-pl|1|ms|ms pl
ms-rl|1|reciprocal|microsoft reciprocal licen[sc]e
ms-rl|1|ms|ms rl
artistic-2.0|1|artistic|artistic licen[sc]e(?: version| v)? 2(?: 0)?
artistic-1.0|1|artistic|artistic licen[sc]e(?: version| v)? 1(?: 0)?
artistic|2|artistic|artistic licen[sc]e
perl|2|perl|same terms as perl itself
python-2.0|1|python|python software foundation licen[sc]e(?: version| v)? 2
python|2|python|python software foundation licen[sc]e
python|2|psf|psf licen[sc]e
php-3.01|1|php|php licen[sc]e(?: version| v)? 3 01
php|2|php|php licen[sc]e
ruby|2|ruby|ruby licen[sc]e
zlib|1|zlib|zlib(?: libpng)? licen[sc]e
libpng|2|libpng|libpng licen[sc]e
openssl|2|openssl|openssl licen[sc]e
ssleay|2|ssleay|ssleay licen[sc]e
curl|2|curl|curl licen[sc]e
boost-1.0|1|boost|boost software licen[sc]e(?: version| v)? 1 0
boost|2|boost|boost software licen[sc]e
wtfpl|1|wtfpl|wtfpl
wtfpl|1|want|do what the (?:fuck|f) you want to public licen[sc]e
unlicense|1|unlicense|(?:the )?unlicense
unlicense|1|unencumbered|free and unencumbered software released into the public domain
beerware|1|beerware|beerware(?: licen[sc]e)?
beerware|1|beer|beer ware licen[sc]e
upl-1.0|1|universal|universal permissive licen[sc]e(?: version| v)? 1 0
upl|2|universal|universal permissive licen[sc]e
ncsa|2|ncsa|(?:university of illinois )?ncsa open source licen[sc]e
afl-3.0|1|academic|academic free licen[sc]e(?: version| v)? 3 0
afl|2|academic|academic free licen[sc]e
osl-3.0|1|osl|osl 3 0
osl-3.0|1|open|open software licen[sc]e(?: version| v)? 3 0
osl|2|open|open software licen[sc]e
ecl-2.0|1|educational|educational community licen[sc]e(?: version| v)? 2 0
ecl|2|educational|educational community licen[sc]e
qpl|2|q|q public licen[sc]e
sleepycat|2|sleepycat|sleepycat licen[sc]e
vim|2|vim|vim licen[sc]e
w3c|2|w3c|w3c (?:software )?(?:notice and )?licen[sc]e
ofl-1.1|1|sil|sil open font licen[sc]e(?: version| v)? 1 1
ofl|2|font|(?:sil )?open font licen[sc]e
postgresql|2|postgresql|postgresql licen[sc]e
unicode|2|unicode|unicode (?:inc )?licen[sc]e(?: agreement)?
icu|2|icu|icu licen[sc]e
blueoak-1.0.0|1|oak|blue oak model licen[sc]e(?: 1 0 0)?
mulan-2.0|1|mulan|mulan psl v2
mulan|2|mulan|mulan permissive software licen[sc]e
cecill-2.1|1|cecill|cecill (?:version |v )?2 1
cecill-b|1|cecill|cecill b
cecill-c|1|cecill|cecill c
cecill|2|cecill|cecill
sspl-1.0|1|server|server side public licen[sc]e(?: version| v)? 1
sspl|2|sspl|sspl
busl-1.1|1|business|business source licen[sc]e(?: version| v)? 1 1
busl|2|business|business source licen[sc]e
elastic-2.0|1|elastic|elastic licen[sc]e(?: version| v)? 2 0
elastic|2|elastic|elastic licen[sc]e
commons-clause|2|clause|commons clause licen[sc]e condition
polyform|2|polyform|polyform (?:noncommercial|small business|shield|strict) licen[sc]e
cc0-1.0|1|cc0|cc0 (?:version )?1 0(?: universal)?
cc0|2|cc0|cc0
cc-by-nc-nd-4.0|1|cc|cc by nc nd 4 0
cc-by-nc-nd-3.0|1|cc|cc by nc nd 3 0
cc-by-nc-nd|2|cc|cc by nc nd
cc-by-nc-sa-4.0|1|cc|cc by nc sa 4 0
cc-by-nc-sa-3.0|1|cc|cc by nc sa 3 0
cc-by-nc-sa-2.5|1|cc|cc by nc sa 2 5
cc-by-nc-sa|2|cc|cc by nc sa
cc-by-nc-4.0|1|cc|cc by nc 4 0
cc-by-nc-3.0|1|cc|cc by nc 3 0
cc-by-nc-2.0|1|cc|cc by nc 2 0
cc-by-nc|2|cc|cc by nc
cc-by-sa-4.0|1|cc|cc by sa 4 0
cc-by-sa-3.0|1|cc|cc by sa 3 0
cc-by-sa-2.5|1|cc|cc by sa 2 5
cc-by-sa-2.0|1|cc|cc by sa 2 0
cc-by-sa|2|cc|cc by sa
cc-by-nd-4.0|1|cc|cc by nd 4 0
cc-by-nd-3.0|1|cc|cc by nd 3 0
cc-by-nd|2|cc|cc by nd
cc-by-4.0|1|cc|cc by 4 0
cc-by-3.0|1|cc|cc by 3 0
cc-by-2.5|1|cc|cc by 2 5
cc-by-2.0|1|cc|cc by 2 0
cc-by-nc-nd|2|noderivatives,derivatives|(?:creative commons )?attribution non ?commercial no ?derivatives
cc-by-nc-nd|2|noderivs,derivs|(?:creative commons )?attribution non ?commercial no ?derivs
cc-by-nc-sa|2|sharealike|(?:creative commons )?attribution non ?commercial sharealike
cc-by-nc-sa|2|share|(?:creative commons )?attribution non ?commercial share alike
cc-by-sa|2|sharealike|(?:creative commons )?attribution sharealike
cc-by-sa|2|share|(?:creative commons )?attribution share alike
cc-by-nc|2|noncommercial|(?:creative commons )?attribution noncommercial
cc-by-nc|2|commercial|(?:creative commons )?attribution non commercial
cc-by-nd|2|noderivatives|(?:creative commons )?attribution noderivatives
cc-by|2|attribution|creative commons attribution(?: \d \d)?(?: international| unported| generic)?(?: licen[sc]e)?
cc-by|2|creativecommons|creativecommons org licenses by
cc-by-sa|2|creativecommons|creativecommons org licenses by sa
cc-by-nc|2|creativecommons|creativecommons org licenses by nc
cc0|2|creativecommons|creativecommons org publicdomain zero
creative-commons|3|creative|creative commons(?: licen[sc]e)?
odbl-1.0|1|database|open database licen[sc]e(?: version| v)? 1 0
odbl|2|database|open database licen[sc]e
odbl|2|odbl|odbl
odc-by|2|odc|odc by
odc-by|2|commons|open data commons attribution licen[sc]e
pddl|2|pddl|pddl
pddl|2|dedication|public domain dedication and licen[sc]e
ogl-3.0|1|government|open government licen[sc]e(?: version| v)? 3 0
ogl-2.0|1|government|open government licen[sc]e(?: version| v)? 2 0
ogl|2|government|open government licen[sc]e
cdla-permissive-2.0|1|cdla|cdla permissive 2 0
cdla-sharing-1.0|1|cdla|cdla sharing 1 0
cdla|2|community|community data licen[sc]e agreement
openrail|2|openrail,rail|(?:creativeml )?open ?rail(?: m)?
openrail|2|responsible|responsible ai licen[sc]e
llama|2|llama|llama \d? ?community licen[sc]e
public-domain|2|domain|(?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain|3|domain|public domain
proprietary|2|proprietary|proprietary and confidential
proprietary|3|proprietary|proprietary (?:software )?licen[sc]e
proprietary|3|unauthorized|unauthorized (?:copying|reproduction|distribution|use)
eula|2|eula|eula
eula|2|user|end user licen[sc]e agreement
permission|3|permission|used (?:with|by) permission
permission|3|permission|(?:reproduced|reprinted) (?:with|by) permission
permission|3|written|without (?:the )?(?:prior )?written (?:permission|consent)
copyright|3|copyright|copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)\d\d)?
copyright|3|copyrighted|copyrighted (?:material|work)
no-warranty|3|warranty|without warranty of any kind
no-warranty|3|warranties|without warranties or conditions of any kind
no-warranty|3|warranty|without any warranty
spdx|3|spdx|spdx licen[sc]e identifier
licensed|3|licensed|licensed under (?:the )?(?:terms|following)
licensed|3|license|see (?:the )?license (?:file )?for (?:details|more)
licensed|3|license|distributed under the (?:terms of the )?license
"""
