"""Detection rules for licenses and other rights statements.

Each rule is a line with three columns: a label, keywords, and a regular expression. The regex is
matched against whole lowercase words separated by single spaces, so "GPL-2.0+" is normalized to
"gpl 2 0". Every match must contain one of the comma-separated keywords. Placeholders such as
``{lic}`` expand to the macros below, and an indented line continues the regex. Specific rules
precede general ones, because the earlier rule takes precedence when spans are equal.
"""

import re
from typing import NamedTuple


class EvidenceType(NamedTuple):
    """A category of license evidence. ``priority`` is used to resolve overlapping matches."""

    name: str
    priority: int
    confidence: float


class LicenseRule(NamedTuple):
    """A rule whose ``pattern`` runs only on texts containing one of ``keywords`` as a word."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    evidence: EvidenceType


DENIAL = EvidenceType("denial", 7, 0.5)
TAG = EvidenceType("tag", 6, 1.0)
LICENSE_TEXT = EvidenceType("wording", 5, 0.95)
LICENSE_URL = EvidenceType("address", 4, 0.9)
TITLE = EvidenceType("title", 3, 0.85)
NOTICE = EvidenceType("notice", 2, 0.7)
MENTION = EvidenceType("mention", 1, 0.5)

_PATTERN_MACROS = {
    "{lic}": "licen[cs]e",
    "{v}": "(?:version |v ?)?",
    "{under}": "(?:licen[cs]ed|released|distributed|published|available) under(?: the terms of)?"
    "(?: the| an?)?",
    "{gpl}": "general public licen[cs]e",
    "{fsf}": "(?:as published by the free software foundation )?(?:either )?",
    "{later}": "or(?: at your option)?(?: any)? (?:later|newer)(?: version)?",
    "{cc}": "creative commons attribution",
    "{nc}": "non ?commercial",
    "{nd}": "no ?deriv(?:s|atives|ative works)",
    "{sa}": "share ?alike",
    "{n}": "(?: [1-4] [05])?",
    "{spdx}": "spdx licen[cs]e identifier",
    "{osi}": "opensource org licen[cs]es?",
    "{ccorg}": "creativecommons org licenses",
    "{gnuorg}": "gnu org (?:licenses|copyleft)(?: old licenses)?",
}


def parse_rules(evidence: EvidenceType, table: str) -> list[LicenseRule]:
    """Parse a rule table in the format described in the module docstring."""
    rules = []
    for line in re.sub(r"\n +", " ", table).strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        pattern = re.sub(
            r"\{[a-z]+\}", lambda match: _PATTERN_MACROS[match[0]], pattern
        )
        rules.append(LicenseRule(label, tuple(keywords.split(",")), pattern, evidence))
    return rules


_DENIAL_RULES = """
denied  mit          (?:not|never|no longer) {under} mit(?: {lic})?
denied  apache       (?:not|never|no longer) {under} apache(?: {lic})?
denied  gpl,general  (?:not|never|no longer) {under}(?: gnu)? (?:gpl|{gpl})
denied  bsd          (?:not|never|no longer) {under} bsd(?: {lic})?
denied  cc,commons   (?:not|never|no longer) {under} (?:cc by|creative commons)
"""

_TAG_RULES = """
mit-0         spdx  {spdx} mit 0
mit           spdx  {spdx} mit
apache-2.0    spdx  {spdx} apache 2 0
apache-1.1    spdx  {spdx} apache 1 1
gpl-3.0+      spdx  {spdx} gpl 3 0 or later
gpl-2.0+      spdx  {spdx} gpl 2 0 or later
gpl-3.0       spdx  {spdx} gpl 3 0(?: only)?
gpl-2.0       spdx  {spdx} gpl 2 0(?: only)?
lgpl-3.0      spdx  {spdx} lgpl 3 0
lgpl-2.1      spdx  {spdx} lgpl 2 1
lgpl-2.0      spdx  {spdx} lgpl 2 0
agpl-3.0      spdx  {spdx} agpl 3 0
bsd-2-clause  spdx  {spdx} bsd 2 clause
bsd-3-clause  spdx  {spdx} bsd 3 clause
bsd-4-clause  spdx  {spdx} bsd 4 clause
0bsd          spdx  {spdx} 0bsd
isc           spdx  {spdx} isc
mpl-2.0       spdx  {spdx} mpl 2 0
epl-2.0       spdx  {spdx} epl 2 0
epl-1.0       spdx  {spdx} epl 1 0
bsl-1.0       spdx  {spdx} bsl 1 0
zlib          spdx  {spdx} zlib
unlicense     spdx  {spdx} unlicense
cc0           spdx  {spdx} cc0 1 0
custom        spdx  {spdx} licenseref [^ ]+
"""

# Excerpts from the license texts and their standard headers.
_LICENSE_TEXT_RULES = """
mit            hereby  permission is hereby granted free of charge to any person obtaining a copy
               of this software
mit            substantial  this permission notice shall be included in all copies or substantial
               portions of the software
bsl-1.0        hereby  permission is hereby granted free of charge to any person or organization
               obtaining a copy of the software
ofl            font  permission is hereby granted free of charge to any person obtaining a copy of
               the font software
unicode        unicode  to any person obtaining a copy of the unicode data files
ncsa           restriction  to deal with the software without restriction
isc            fee  permission to use copy modify and(?: or)? distribute this software for any
               purpose with or without fee is hereby granted provided that
0bsd           fee  for any purpose with or without fee is hereby granted the software is provided
postgresql     fee  for any purpose without fee and without a written agreement is hereby granted
hpnd           supporting  both that copyright notice and this permission notice appear in
               supporting documentation
bsd            redistribution  redistribution and use in source and binary forms with or without
               modification are permitted
bsd-3-clause   endorse  neither the name of(?: [^ ]+){1,12} may be used to endorse or promote
               products
bsd-3-clause   endorse  the names? of(?: [^ ]+){1,12} may not be used to endorse or promote products
bsd-2-clause   materials  other materials provided with the distribution this software is provided
bsd-4-clause   advertising  all advertising materials mentioning features or use of this software
               must display
apache-2.0     compliance  apache {lic} {v}2 0 the {lic} you may not use this file except in
               compliance with the {lic}
apache-2.0     asf  licensed to the apache software foundation asf under one or more contributor
               license agreements
apache-2.0     reproduction  terms and conditions for use reproduction and distribution
apache-1.1     apache  this product includes software developed by the apache software foundation
gpl-3.0        copyleft  the gnu {gpl} is a free copyleft license for software and other kinds of
               works
agpl-3.0       cooperation  specifically designed to ensure cooperation with the community in the
               case of network server software
gfdl           invariant  with no invariant sections no front cover texts and no back cover texts
fsfap          royalty  copying and distribution of this file with or without modification are
               permitted in any medium without royalty
fsful          unlimited  gives unlimited permission to copy(?: and or)? distribute
mpl-2.0        mozilla  this source code form is subject to the terms of the mozilla public {lic}
               {v}2 0
mpl-1.1        mozilla  the contents of this file are subject to the mozilla public {lic} {v}1 1
zlib           misrepresented  the origin of this software must not be misrepresented
unlicense      unencumbered  this is free and unencumbered software released into the public domain
cc0            waived  has waived all copyright and related or neighbou?ring rights
wtfpl          fuck  you just do what the fuck you want to
beerware       beer  you can buy me a beer in return
json           evil  the software shall be used for good not evil
blessing       blessing  in place of a legal notice here is a blessing
openssl        openssl  this product includes software developed by the openssl project
artistic       perl  under the same terms as perl(?: 5)? itself
artistic       semblance  the copyright holder maintains some semblance of artistic control
cnri-python    cnri,cnri’s  cnri(?: s|’s)? python 1 6(?: 1)? {lic}
ruby           ruby  under the same terms as ruby(?: itself)?
psf            psf  this license agreement is between the python software foundation psf
ms-pl          governs  this license governs use of the accompanying software
ogl            sector  contains public sector information licensed under the open government {lic}
classpath      independent  give you permission to link this library with independent modules
"""

_LICENSE_URL_RULES = """
apache-2.0     apache           apache org licenses license 2 0
apache-1.1     apache           apache org licenses license 1 1
agpl-3.0       gnu              {gnuorg} agpl(?: 3 0)?
lgpl-3.0       gnu              {gnuorg} lgpl 3 0
lgpl-2.1       gnu              {gnuorg} lgpl 2 1
lgpl           gnu              {gnuorg} (?:lgpl|lesser)
gpl-3.0        gnu              {gnuorg} gpl 3 0
gpl-2.0        gnu              {gnuorg} gpl 2 0
gpl            gnu              {gnuorg} gpl
gfdl           gnu              {gnuorg} fdl
mit            opensource       {osi} mit(?: license)?
mit            mit              mit license org
bsd-3-clause   opensource       {osi} bsd 3 clause
bsd-2-clause   opensource       {osi} bsd (?:2 clause|license)
apache-2.0     opensource       {osi} apache ?2 0
isc            opensource       {osi} isc
zlib           opensource       {osi} zlib
ms-pl          opensource       {osi} ms pl
mpl-2.0        mozilla          mozilla org(?: en us)? mpl 2 0
mpl-1.1        mozilla          mozilla org(?: en us)? mpl(?: mpl)? 1 1
epl-2.0        eclipse          eclipse org legal epl (?:2 0|v20)
epl-1.0        eclipse          eclipse org legal epl v10
bsl-1.0        boost            boost org license 1 0
cc-by-nc-nd    creativecommons  {ccorg} by nc nd{n}
cc-by-nc-sa    creativecommons  {ccorg} by nc sa{n}
cc-by-nc       creativecommons  {ccorg} by nc{n}
cc-by-nd       creativecommons  {ccorg} by nd{n}
cc-by-sa       creativecommons  {ccorg} by sa{n}
cc-by          creativecommons  {ccorg} by{n}
cc0            creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
odbl           opendatacommons  opendatacommons org licenses odbl
odc-by         opendatacommons  opendatacommons org licenses by
pddl           opendatacommons  opendatacommons org licenses pddl
unlicense      unlicense        unlicense org
wtfpl          wtfpl            wtfpl net
ofl            sil              scripts sil org ofl
lppl           lppl             latex project org lppl
php            php              php net license 3 01?
artistic-2.0   perlfoundation   perlfoundation org artistic license 2 ?0
ogl            nationalarchives  nationalarchives gov uk doc open government licence
w3c            w3               w3 org consortium legal(?: [0-9]+)? copyright software
"""

_TITLE_RULES = """
mit-0          mit          mit no attribution(?: {lic})?
mit            mit          {under} mit(?: {lic})?
mit            mit          mit (?:licen[cs]ed|style {lic}|expat {lic}|licence)
mit            expat        expat {lic}
x11            x11          (?:mit )?x11 {lic}
apache-2.0     apache       apache(?: software)?(?: {lic})? {v}2 0(?: {lic})?
apache-2.0     apache       apache (?:{lic} {v}2|{v}2 {lic})
apache-1.1     apache       apache(?: software)? {lic} {v}1 1
apache-1.0     apache       apache(?: software)? {lic} {v}1 0
apache         apache       apache (?:software {lic}|licen[cs]ed|licence)
agpl-3.0       affero       (?:gnu )?affero {gpl} {fsf}{v}3(?: 0)?
agpl           affero       (?:gnu )?affero (?:{gpl}|gpl)
agpl-3.0       agpl,agplv3  agplv3|agpl {v}3(?: 0)?
lgpl-3.0       lesser       (?:gnu )?lesser {gpl} {fsf}{v}3(?: 0)?
lgpl-2.1       lesser       (?:gnu )?lesser {gpl} {fsf}{v}2 1
lgpl-2.0       library      (?:gnu )?library {gpl} {fsf}{v}2(?: 0)?
lgpl           lesser,library  (?:gnu )?(?:lesser|library) (?:{gpl}|gpl)
lgpl-3.0       lgpl,lgplv3  lgplv3|lgpl {v}3(?: 0)?
lgpl-2.1       lgpl,lgplv2  lgplv2 1|lgpl {v}2 1
gpl-3.0+       gnu          gnu {gpl} {fsf}{v}3(?: 0)?(?: of the {lic})? {later}
gpl-2.0+       gnu          gnu {gpl} {fsf}{v}2(?: 0)?(?: of the {lic})? {later}
gpl-3.0        general      (?:gnu )?{gpl} {fsf}{v}3(?: 0)?
gpl-2.0        general      (?:gnu )?{gpl} {fsf}{v}2(?: 0)?
gpl-1.0        general      (?:gnu )?{gpl} {fsf}version 1(?: 0)?
gpl-3.0        gnu          version 3 of the gnu {gpl}
gpl-2.0        gnu          version 2 of the gnu {gpl}
gpl-3.0+       gpl,gplv3    (?:gplv3|gpl {v}3(?: 0)?) {later}
gpl-2.0+       gpl,gplv2    (?:gplv2|gpl {v}2(?: 0)?) {later}
gpl-3.0        gpl,gplv3    gplv3|gpl {v}3(?: 0)?
gpl-2.0        gpl,gplv2    gplv2|gpl {v}2(?: 0)?
gfdl           documentation  (?:gnu )?free documentation {lic}
classpath      classpath    classpath exception
gcc-exception  gcc          gcc runtime library exception
llvm-exception  llvm        llvm exceptions?
bsd-4-clause   bsd          bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {lic}
bsd-3-clause   bsd          bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause   bsd          (?:new|modified|revised) bsd {lic}
bsd-2-clause   bsd          bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause   bsd,freebsd  (?:simplified bsd|freebsd) {lic}
bsd-patent     bsd          bsd(?: 2 clause)?(?: plus)? patent {lic}
bsd-clear      bsd          clear bsd {lic}|bsd 3 clause clear
0bsd           bsd,0bsd     0bsd|bsd zero clause|zero clause bsd
isc            isc          isc {lic}|{under} isc
mpl-2.0        mozilla,mpl  (?:mozilla public {lic}|mpl) {v}2(?: 0)?
mpl-1.1        mozilla,mpl  (?:mozilla public {lic}|mpl) {v}1 1
mpl            mozilla      mozilla public {lic}
npl            netscape     netscape public {lic}
epl-2.0        eclipse,epl  (?:eclipse public {lic}|epl) {v}2 0
epl-1.0        eclipse,epl  (?:eclipse public {lic}|epl) {v}1 0
epl            eclipse      eclipse public {lic}
edl            eclipse      eclipse distribution {lic}
cpl            common       common public {lic}
cpal           attribution  common public attribution {lic}
ipl            ibm          ibm public {lic}
cddl           distribution  common development and distribution {lic}
cddl           cddl         cddl {v}1 [01]|{under} cddl
eupl           european     european union public {lic}
eupl           eupl         eupl {v}1 [0-2]|{under} eupl
cecill-b       cecill       cecill b
cecill-c       cecill       cecill c
cecill         cecill       cecill (?:{lic}|{v}[12])|{lic} cecill(?! [bc](?: |$))
artistic-2.0   artistic     artistic {lic} {v}2(?: 0)?
artistic       artistic     (?:perl|clarified) artistic {lic}|artistic {lic} {v}1 0
afl            academic     academic free {lic}
osl            software     open software {lic}
ecl            educational  educational community {lic}
bsl-1.0        boost        boost software {lic}
busl           business     business source {lic}
sspl           server,sspl  server side public {lic}|sspl {v}1
elastic        elastic      elastic {lic}
commons-clause  commons     commons clause(?: {lic})?
polyform-nc    polyform     polyform {nc}
polyform       polyform     polyform (?:shield|strict|perimeter|small business|free trial)
fsl            functional   functional source {lic}
prosperity     prosperity   prosperity public {lic}
parity         parity       parity public {lic}
hippocratic    hippocratic  hippocratic {lic}
blue-oak       oak          blue oak model {lic}
upl            permissive   universal permissive {lic}
ms-pl          microsoft    microsoft (?:public|permissive) {lic}
ms-rl          microsoft    microsoft reciprocal {lic}
ms-rsl         microsoft    microsoft reference source {lic}
apsl           apple        apple public source {lic}
spl            sun          sun public {lic}
sissl          sun          sun industry standards source {lic}
qpl            q            q public {lic}
rpl            reciprocal   reciprocal public {lic}
lpl            lucent       lucent public {lic}
nasa           nasa         nasa open source agreement
ncsa           ncsa         ncsa(?: open source)? {lic}
zlib           zlib         zlib(?: libpng)? {lic}
libpng         libpng       libpng {lic}
zpl            zope         zope public {lic}
psf            python,psf   (?:python software foundation|psf) {lic}
php            php          php {lic}
ruby           ruby         ruby {lic}
postgresql     postgresql   postgresql {lic}
openssl        openssl      openssl {lic}
openldap       openldap     openldap public {lic}
sleepycat      sleepycat    sleepycat {lic}
vim            vim          vim {lic}
curl           curl         curl {lic}
ftl            freetype     freetype(?: project)? {lic}
imagemagick    imagemagick  imagemagick {lic}
wxwindows      wxwindows    wxwindows(?: library)? {lic}
erlang         erlang       erlang public {lic}
lppl           latex        latex project public {lic}
ofl            font         (?:sil )?open font {lic}
ufl            ubuntu       ubuntu font {lic}
ipa            ipa          ipa font {lic}
w3c            w3c          w3c (?:software|document)(?: notice and| and document)? {lic}
unicode        unicode      unicode(?: data files and software)? {lic}
mulan          mulan        mulan (?:permissive software {lic}|psl)
unlicense      unlicense    the unlicense|{under} unlicense
wtfpl          wtfpl,fuck   wtfpl|do what the fuck you want to public {lic}
beerware       beerware,beer  beer ?ware {lic}
cc-by-nc-nd    commons      {cc} {nc} {nd}{n}
cc-by-nc-sa    commons      {cc} {nc} {sa}{n}
cc-by-nc       commons      {cc} {nc}{n}
cc-by-nd       commons      {cc} {nd}{n}
cc-by-sa       commons      {cc} {sa}{n}
cc-by          commons      {cc}{n}
cc-by-nc-nd    cc           cc by nc nd{n}
cc-by-nc-sa    cc           cc by nc sa{n}
cc-by-nc       cc           cc by nc{n}
cc-by-nd       cc           cc by nd{n}
cc-by-sa       cc           cc by sa{n}
cc-by          cc           cc by (?:[1-4] [05]|{lic})
cc0            cc0,zero     cc0(?: 1 0)?|(?:creative commons|cc) zero
cc-by-nc       namensnennung  namensnennung nicht ?kommerziell
cc-by-sa       namensnennung  namensnennung weitergabe unter gleichen bedingungen
cc-by-nc       commerciale  attribution pas d(?: |’)utilisation commerciale
cc-by-sa       partage      attribution partage dans les mêmes conditions
cc-by-nc       atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial
cc-by-sa       atribución,reconocimiento  (?:atribución|reconocimiento) compartir ?igual
odbl           database,odbl  open database {lic}|odbl
odc-by         commons,odc  open data commons attribution {lic}|odc by
pddl           dedication   public domain dedication and {lic}
cdla-sharing   community,cdla  (?:community data {lic} agreement|cdla) sharing
cdla-permissive  community,cdla  (?:community data {lic} agreement|cdla) permissive
ogl            government   open government {lic}
etalab         ouverte      licence ouverte
dl-de          datenlizenz  datenlizenz deutschland
free-art       art          free art {lic}|licence art libre
opl            publication  open publication {lic}
open-game      game         open game {lic}
openrail       openrail,rail  open ?rail (?:m|{lic})
"""

_NOTICE_RULES = """
gpl                  gpl          {under}(?: gnu)? gpl|gpl licen[cs]ed?|gnu gpl
lgpl                 lgpl         {under}(?: gnu)? lgpl|lgpl licen[cs]ed?|gnu lgpl
agpl                 agpl         {under}(?: gnu)? agpl|agpl licen[cs]ed?|gnu agpl
gfdl                 gfdl,fdl     gfdl|gnu fdl
bsd                  bsd          {under} bsd|bsd(?: style)? licen[cs]ed?
mit                  mit          licence mit|mit lizenz|licencia mit
cc-by                cc           {under} cc by
creative-commons     commons      {under} creative commons|creative commons {lic}
public-domain        domain       (?:released|placed|dedicated|is) (?:in|into|to) the public domain
public-domain        gemeinfrei   gemeinfrei
public-domain        domaine      dans le domaine public
public-domain        dominio      (?:de|en el) dominio público
public-domain        restrictions  no known copyright restrictions
all-rights-reserved  reserved     all rights reserved
all-rights-reserved  vorbehalten  alle rechte vorbehalten
all-rights-reserved  droits       tous droits r[ée]serv[ée]s
all-rights-reserved  derechos     todos los derechos reservados
all-rights-reserved  direitos     todos os direitos reservados
all-rights-reserved  diritti      tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
some-rights-reserved  reserved    some rights reserved
proprietary          proprietary  proprietary and confidential|confidential and proprietary
proprietary          prohibited   unauthori[sz]ed
                     (?:copying|reproduction|distribution)(?: [^ ]+){0,10} prohibited
proprietary          reproduced   no part of this [^ ]+ may be reproduced
proprietary          redistributed  may not be published broadcast rewritten or redistributed
eula                 agreement    end user {lic} agreement
non-commercial       only         for(?: personal)?(?: and)? {nc} (?:use|purposes) only
research-only        only         for (?:academic|research) (?:use|purposes) only
no-ai-training       train,training  (?:may|must|shall) not be used (?:to train|for training)
                     (?:ai|artificial intelligence|machine learning|(?:large )?language models)
no-ai-training       mining       (?:including those for|rights for) text and data mining
copyright            copyright    copyright(?: c| ©)? (?:19|20)[0-9][0-9]
"""

_MENTION_RULES = """
mit     mit      mit license
apache  apache   apache license
gpl     general  general public license
"""

RULES = (
    *parse_rules(DENIAL, _DENIAL_RULES),
    *parse_rules(TAG, _TAG_RULES),
    *parse_rules(LICENSE_TEXT, _LICENSE_TEXT_RULES),
    *parse_rules(LICENSE_URL, _LICENSE_URL_RULES),
    *parse_rules(TITLE, _TITLE_RULES),
    *parse_rules(NOTICE, _NOTICE_RULES),
    *parse_rules(MENTION, _MENTION_RULES),
)
