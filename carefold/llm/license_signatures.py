"""Signature rules for detecting license notices, in descending order of confidence.

Patterns match whole lowercase words joined by single spaces, with punctuation removed, so
"CC BY-NC 4.0" becomes "cc by nc 4 0". Each line has a label, a keyword and a pattern. Every match
must contain the keyword as a whole word, because the pattern is skipped for texts without it.
Labels use SPDX identifiers where available. The label "-" only suppresses detections within its
match.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A license detection rule. Rules earlier in the list have higher priority."""

    label: str | None
    keyword: str
    pattern: str
    score: float


_PATTERN_MACROS = {
    "<lic>": "licen[cs]e",
    "<v>": "(?:version |ver |v |v)?",
    "<gpl>": "general public licen[cs]e",
    "<by-fsf>": "(?:as published by the free software foundation )?(?:either )?",
    "<later>": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?later(?: version)?",
    "<spdx>": "spdx license identifier",
    "<cc>": "creative commons attribution",
    "<cc-site>": "creativecommons org licenses",
    "<osi-site>": "opensource org licenses?",
    "<gnu-site>": "gnu org licenses (?:old licenses )?",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
    "<known>": "(?:the |a |an )?(?:gnu )?(?:mit|apache|bsd|[al]?gpl|general public)"
    "(?: licen[cs]e)?(?: (?:version |v)?[0-9](?: [0-9])?)?",
}

_NEGATION_RULES = """
-  licensed     (?:not|never|no longer) licensed under <known>
-  released     (?:not|never|no longer) released under <known>
-  distributed  (?:not|never|no longer) distributed under <known>
-  covered      (?:not|no longer) covered by <known>
-  compatible   compatible with <known>
-  incompatible incompatible with <known>
-  domain       (?:not|never) (?:yet )?in the public domain
"""

_SPDX_TAG_RULES = """
mit-0              spdx  <spdx> mit 0
mit                spdx  <spdx> mit
apache-2.0         spdx  <spdx> apache 2 0
agpl-3.0-or-later  spdx  <spdx> agpl 3 0 or later
agpl-3.0           spdx  <spdx> agpl 3 0(?: only)?
lgpl-3.0-or-later  spdx  <spdx> lgpl 3 0 or later
lgpl-3.0           spdx  <spdx> lgpl 3 0(?: only)?
lgpl-2.1-or-later  spdx  <spdx> lgpl 2 1 or later
lgpl-2.1           spdx  <spdx> lgpl 2 1(?: only)?
gpl-3.0-or-later   spdx  <spdx> gpl 3 0 or later
gpl-3.0            spdx  <spdx> gpl 3 0(?: only)?
gpl-2.0-or-later   spdx  <spdx> gpl 2 0 or later
gpl-2.0            spdx  <spdx> gpl 2 0(?: only)?
bsd-4-clause       spdx  <spdx> bsd 4 clause
bsd-3-clause       spdx  <spdx> bsd 3 clause
bsd-2-clause       spdx  <spdx> bsd 2 clause
0bsd               spdx  <spdx> 0bsd
isc                spdx  <spdx> isc
mpl-2.0            spdx  <spdx> mpl 2 0
epl-2.0            spdx  <spdx> epl 2 0
eupl-1.2           spdx  <spdx> eupl 1 2
bsl-1.0            spdx  <spdx> bsl 1 0
busl-1.1           spdx  <spdx> busl 1 1
cc0-1.0            spdx  <spdx> cc0 1 0
unlicense          spdx  <spdx> unlicense
zlib               spdx  <spdx> zlib
proprietary        spdx  <spdx> (?:unlicensed|licenseref proprietary)
"""

_URL_RULES = """
cc-by-nc-nd    creativecommons   <cc-site> by nc nd
cc-by-nc-sa    creativecommons   <cc-site> by nc sa
cc-by-nc       creativecommons   <cc-site> by nc
cc-by-nd       creativecommons   <cc-site> by nd
cc-by-sa       creativecommons   <cc-site> by sa
cc-by          creativecommons   <cc-site> by
cc0-1.0        creativecommons   creativecommons org publicdomain zero
public-domain  creativecommons   creativecommons org publicdomain mark
apache-2.0     apache            apache org licenses license 2 0
apache-1.1     apache            apache org licenses license 1 1
agpl-3.0       gnu               <gnu-site>agpl(?: 3 0)?
lgpl-3.0       gnu               <gnu-site>lgpl 3 0
lgpl-2.1       gnu               <gnu-site>lgpl 2 1
gpl-3.0        gnu               <gnu-site>gpl 3 0
gpl-2.0        gnu               <gnu-site>gpl 2 0
gfdl           gnu               gnu org (?:licenses|copyleft) fdl
mit            opensource        <osi-site> mit(?: license)?
bsd-3-clause   opensource        <osi-site> bsd 3 clause
bsd-2-clause   opensource        <osi-site> bsd 2 clause
isc            opensource        <osi-site> isc
mpl-2.0        mozilla           mozilla org (?:en us )?mpl 2 0
epl-2.0        eclipse           eclipse org legal epl (?:2 0|v20)
epl-1.0        eclipse           eclipse org legal epl v10
bsl-1.0        boost             boost org license 1 0
unlicense      unlicense         unlicense org
odbl-1.0       opendatacommons   opendatacommons org licenses odbl
odc-by-1.0     opendatacommons   opendatacommons org licenses by
pddl-1.0       opendatacommons   opendatacommons org licenses pddl
ofl            sil               scripts sil org ofl
ogl-uk         nationalarchives  nationalarchives gov uk doc open government licence
"""

# Phrases that identify a license's text even when the license is not named.
_LICENSE_TEXT_RULES = """
bsl-1.0       hereby           hereby granted free of charge to any person or organization
ofl           font             to any person obtaining a copy of the font software
ncsa          deal             to deal with the software without restriction
mit           hereby           hereby granted free of charge to any person obtaining a copy
isc           hereby           for any purpose with or without fee is hereby granted provided
0bsd          hereby           with or without fee is hereby granted the software is provided
postgresql    hereby           without fee and without a written agreement is hereby granted
hpnd          hereby           documentation for any purpose and without fee is hereby granted
bsd-4-clause  advertising      all advertising materials mentioning features or use of this
bsd-3-clause  endorse          be used to endorse or promote products derived from this software
bsd           redistribution   redistribution and use in source and binary forms
apache-2.0    asf              licensed to the apache software foundation asf under one or more
apache-2.0    compliance       you may not use this file except in compliance with the license
zlib          misrepresented   the origin of this software must not be misrepresented
unlicense     unencumbered     free and unencumbered software released into the public domain
mpl-2.0       mpl              if a copy of the mpl was not distributed with this file
gpl-3.0       copyleft         is a free copyleft license for software and other kinds of works
agpl-3.0      cooperation      cooperation with the community in the case of network server
gfdl          invariant        with no invariant sections no front cover texts
cc0-1.0       waived           has waived all copyright and related or neighbou?ring rights
beerware      beer             you can buy me a beer in return
json          evil             the software shall be used for good not evil
fsfap         royalty          are permitted in any medium without royalty provided the copyright
fsful         unlimited        gives unlimited permission to copy (?:and or )?distribute
artistic      perl             under the same terms as (?:the )?perl(?: 5)?(?: itself)?
cecill        cecill           governed by the cecill license under french law
"""

_VERSIONED_NAME_RULES = """
agpl-3.0-or-later  affero     (?:gnu )?affero <gpl> <by-fsf><v>3(?: 0)? <later>
agpl-3.0           affero     (?:gnu )?affero <gpl> <by-fsf><v>3(?: 0)?
lgpl-3.0-or-later  lesser     (?:gnu )?lesser <gpl> <by-fsf><v>3(?: 0)? <later>
lgpl-3.0           lesser     (?:gnu )?lesser <gpl> <by-fsf><v>3(?: 0)?
lgpl-2.1-or-later  lesser     (?:gnu )?lesser <gpl> <by-fsf><v>2 1 <later>
lgpl-2.1           lesser     (?:gnu )?lesser <gpl> <by-fsf><v>2 1
lgpl-2.0           gnu        gnu library <gpl> <by-fsf><v>2(?: 0)?(?: <later>)?
gpl-3.0-or-later   gnu        gnu <gpl> <by-fsf><v>3(?: 0)? <later>
gpl-3.0            gnu        gnu <gpl> <by-fsf><v>3(?: 0)?
gpl-2.0-or-later   gnu        gnu <gpl> <by-fsf><v>2(?: 0)? <later>
gpl-2.0            gnu        gnu <gpl> <by-fsf><v>2(?: 0)?
gpl-1.0            gnu        gnu <gpl> <by-fsf><v>1(?: 0)?
gpl-3.0            gnu        version 3 of the gnu <gpl>
gpl-2.0            gnu        version 2 of the gnu <gpl>
gfdl-1.3           gnu        gnu free documentation <lic> <v>1 3
gfdl-1.2           gnu        gnu free documentation <lic> <v>1 2
agpl-3.0           agpl       (?:gnu )?agpl <v>3(?: 0)?
agpl-3.0           agplv3     agplv3
lgpl-3.0           lgpl       (?:gnu )?lgpl <v>3(?: 0)?
lgpl-3.0           lgplv3     lgplv3
lgpl-2.1           lgpl       (?:gnu )?lgpl <v>2 1
lgpl-2.1           lgplv2     lgplv2 1
gpl-3.0-or-later   gpl        (?:gnu )?gpl <v>3(?: 0)? <later>
gpl-3.0-or-later   gplv3      gplv3 <later>
gpl-3.0            gpl        (?:gnu )?gpl <v>3(?: 0)?
gpl-3.0            gplv3      gplv3
gpl-2.0-or-later   gpl        (?:gnu )?gpl <v>2(?: 0)? <later>
gpl-2.0-or-later   gplv2      gplv2 <later>
gpl-2.0            gpl        (?:gnu )?gpl <v>2(?: 0)?
gpl-2.0            gplv2      gplv2
apache-2.0         apache     apache (?:software )?<lic> <v>2(?: 0)?
apache-2.0         apache     apache <v>2(?: 0)? <lic>d?
apache-2.0         apache     (?:under|<lic>|licencia|lizenz) apache <v>2(?: 0)?
apache-1.1         apache     apache (?:software )?<lic> <v>1 1
apache-1.0         apache     apache (?:software )?<lic> <v>1 0
mpl-2.0            mozilla    mozilla public <lic> <v>2 0
mpl-1.1            mozilla    mozilla public <lic> <v>1 1
mpl-2.0            mpl        mpl <v>2(?: 0)?
mpl-1.1            mpl        mpl <v>1 1
epl-2.0            eclipse    eclipse public <lic> <v>2 0
epl-1.0            eclipse    eclipse public <lic> <v>1 0
eupl-1.2           eupl       eupl <v>1 2
eupl-1.1           eupl       eupl <v>1 1
cddl-1.1           cddl       cddl <v>1 1
cddl-1.0           cddl       cddl <v>1 0
artistic-2.0       artistic   artistic <lic> <v>2(?: 0)?
artistic-1.0       artistic   artistic <lic> <v>1(?: 0)?
ofl-1.1            font       (?:sil )?open font <lic> <v>1 1
lppl-1.3           latex      latex project public <lic> (?:either )?<v>1 3[abc]?
afl-3.0            academic   academic free <lic> <v>3 0
cecill-2.1         cecill     (?:<lic> )?cecill <v>2 1
cecill-b           cecill     (?:<lic> )?cecill b
cecill-c           cecill     (?:<lic> )?cecill c
etalab-2.0         ouverte    licence ouverte (?:open licence )?<v>2 0
dl-de-by-2.0       datenlizenz  datenlizenz deutschland namensnennung <v>2 0
dl-de-zero-2.0     datenlizenz  datenlizenz deutschland zero <v>2 0
bsd-4-clause       bsd        (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: <lic>)?
bsd-3-clause       bsd        (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <lic>)?
bsd-2-clause       bsd        (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: <lic>)?
0bsd               bsd        (?:bsd zero clause|zero clause bsd)(?: <lic>)?
bsd-3-clause       bsd        (?:new|revised|modified) bsd <lic>
bsd-2-clause       bsd        simplified bsd <lic>
bsd-4-clause       bsd        (?:original|old) bsd <lic>
mit-0              attribution  mit no attribution(?: <lic>)?
cc-by-nc-nd        commons    <cc> <nc> <nd>
cc-by-nc-sa        commons    <cc> <nc> <sa>
cc-by-nc           commons    <cc> <nc>
cc-by-nd           commons    <cc> <nd>
cc-by-sa           commons    <cc> <sa>
cc-by-nc           commons    <cc> pas d.utilisation commerciale
cc-by-nd           commons    <cc> pas de modification
cc-by-sa           commons    <cc> partage dans les mêmes conditions
cc-by              commons    <cc>
cc-by-nc           namensnennung  (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nd           namensnennung  (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-sa           namensnennung  (?:creative commons )?namensnennung weitergabe unter gleichen
cc-by              namensnennung  creative commons namensnennung
cc-by-nc           commons    creative commons (?:atribución|reconocimiento) no ?comercial
cc-by-nd           commons    creative commons (?:atribución|reconocimiento) sin ?derivadas
cc-by-sa           commons    creative commons (?:atribución|reconocimiento) compartir ?igual
cc-by              commons    creative commons (?:atribución|reconocimiento)
cc-by-nc-nd        cc         cc by nc nd
cc-by-nc-sa        cc         cc by nc sa
cc-by-nc           cc         cc by nc
cc-by-nd           cc         cc by nd
cc-by-sa           cc         cc by sa
cc-by              cc         cc by (?:[1-4] [05]|<lic>)
cc0-1.0            cc0        (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc0-1.0            commons    creative commons zero
"""

_LICENSE_NAME_RULES = """
agpl             affero        (?:gnu )?affero (?:<gpl>|gpl)
lgpl             lesser        (?:gnu )?lesser (?:<gpl>|gpl)
lgpl             gnu           gnu (?:library <gpl>|lgpl)
gfdl             gnu           gnu (?:free documentation <lic>|fdl)
gpl              gnu           gnu (?:<gpl>|public <lic>|gpl)
gpl              gpl           under (?:the )?gpl|gpl <lic>d?
gpl              gnu           licence publique générale gnu
gpl              gnu           licencia pública general (?:de )?gnu
apache           apache        apache (?:software )?<lic>d?
apache           apache        (?:licence|licencia) apache|apache lizenz
mit              license       (?:mit|expat) (?:style )?license|license mit
mit              licence       mit licence|licence mit
mit              licensed      mit licensed|licensed under (?:the )?mit
mit              licencia      licencia mit
mit              lizenz        (?:der|die) mit lizenz
x11              x11           (?:mit )?x11 <lic>
bsd-2-clause     freebsd       freebsd <lic>
bsd              bsd           bsd (?:style )?<lic>d?
isc              isc           isc <lic>d?
mpl              mozilla       mozilla public <lic>
npl              netscape      netscape public <lic>
epl              eclipse       eclipse public <lic>
bsd-3-clause     eclipse       eclipse distribution <lic>
eupl             european      european union public <lic>
cddl             license       common development and distribution license
cpl              license       common public license
cpal             attribution   common public attribution <lic>
ipl              ibm           ibm public <lic>
apsl             apple         apple public source <lic>
ms-pl            microsoft     microsoft public <lic>
ms-rl            reciprocal    microsoft reciprocal <lic>
rpl              reciprocal    reciprocal public <lic>
osl              license       open software license
afl              academic      academic free <lic>
ecl              educational   educational community <lic>
upl-1.0          permissive    universal permissive <lic>
mulanpsl         mulan         mulan (?:psl|permissive software <lic>)
blueoak-1.0.0    oak           blue oak model <lic>
bsl-1.0          boost         boost software <lic>
zlib             zlib          zlib (?:libpng )?<lic>
openssl          openssl       openssl <lic>
oldap            openldap      openldap public <lic>
postgresql       postgresql    postgresql <lic>
psf-2.0          python        python software foundation <lic>
php              php           php <lic>
ruby             ruby          ruby (?:s )?<lic>
vim              vim           vim <lic>
zpl              zope          zope public <lic>
ncsa             ncsa          ncsa open source <lic>
sleepycat        sleepycat     sleepycat (?:public )?<lic>
w3c              w3c           w3c (?:software|document) (?:notice and )?<lic>
unicode          unicode       unicode (?:inc )?<lic>
nasa-1.3         nasa          nasa open source agreement
lppl             latex         latex project public <lic>
artistic         artistic      (?:perl|clarified|under the) artistic <lic>
ofl              font          (?:sil )?open font <lic>
ufl-1.0          ubuntu        ubuntu font <lic>
unlicense        unlicense     the unlicense
wtfpl            wtfpl         wtfpl
cecill           cecill        <lic> cecill|cecill <lic>
lal              licence       licence art libre
etalab           etalab        licence (?:ouverte )?etalab
odbl-1.0         database      open database <lic>
odbl-1.0         odbl          odbl
odc-by-1.0       commons       open data commons attribution <lic>
pddl-1.0         dedication    public domain dedication (?:and )?<lic>
cdla-permissive  permissive    (?:cdla|community data <lic> agreement) permissive
cdla-sharing     sharing       (?:cdla|community data <lic> agreement) sharing
ogl-canada       licence       open government licence canada
ogl-uk           licence       open government licence
opl              publication   open publication <lic>
openrail         openrail      openrail(?: m)?
sspl-1.0         license       server side public license
busl-1.1         license       business source license
elastic          elastic       elastic <lic>
polyform-nc      polyform      polyform <nc> <lic>
commons-clause   commons       commons clause
cc               commons       creative commons (?:<lic>|lizenz)|licenc(?:e|ia) creative commons
"""

_STATEMENT_RULES = """
public-domain        domain        (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain        domain        (?:work|file|code|software|text|image) is in the public domain
public-domain        domaine       (?:est|placée?|versée?) dans le domaine public
public-domain        dominio       (?:es de|está en el) dominio público
public-domain        gemeinfrei    (?:ist|sind) gemeinfrei
proprietary          proprietary   proprietary and confidential|confidential and proprietary
proprietary          agreement     end user <lic> agreement
proprietary          prohibited    unauthori[sz]ed (?:copying|use)(?: [^ ]+){0,9} prohibited
proprietary          reproduced    no part of this [^ ]+ may be reproduced
proprietary          interdite     reproduction (?:même partielle )?(?:est )?interdite
non-commercial       commercial    for (?:personal (?:and )?)?non commercial (?:use|purposes) only
no-text-mining       mining        text and data mining (?:is |are )?(?:prohibited|reserved)
all-rights-reserved  reserved      all rights reserved
all-rights-reserved  réservés      tous droits réservés
all-rights-reserved  vorbehalten   alle rechte vorbehalten
all-rights-reserved  reservados    todos (?:los derechos|os direitos) reservados
all-rights-reserved  riservati     tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
"""


def _parse_signatures(table: str, score: float) -> list[Signature]:
    for macro, pattern in _PATTERN_MACROS.items():
        table = table.replace(macro, pattern)
    lines = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Signature(None if label == "-" else label, keyword, pattern, score)
        for label, keyword, pattern in lines
    ]


SIGNATURES = (
    *_parse_signatures(_NEGATION_RULES, 0.0),
    *_parse_signatures(_SPDX_TAG_RULES, 1.0),
    *_parse_signatures(_URL_RULES, 0.95),
    *_parse_signatures(_LICENSE_TEXT_RULES, 0.9),
    *_parse_signatures(_VERSIONED_NAME_RULES, 0.85),
    *_parse_signatures(_LICENSE_NAME_RULES, 0.7),
    *_parse_signatures(_STATEMENT_RULES, 0.5),
)
