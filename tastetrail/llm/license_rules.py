"""Hand-written rules for detecting licences and rights statements, in descending order of priority.

Patterns match whole words in normalized text (lower-case words separated by single spaces), so ``Apache-2.0``
becomes ``apache 2 0``. Each line of a rule table has a label, comma-separated keywords, and a regex pattern. Every
match of the pattern must contain one of the keywords. Labels use SPDX identifiers where available.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence detection rule. Detections from a ``protected`` rule are never suppressed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    protected: bool = False


# Macros expanded in patterns: version prefixes, "or later" clauses, and long licence names.
PATTERN_MACROS = {
    "<gpl>": "(?:gnu )?(?:general public licen[sc]e(?: gpl)?|gpl)<fsf>",
    "<lgpl>": "(?:gnu )?(?:(?:lesser|library) (?:gnu )?(?:general public licen[sc]e|gpl)(?: lgpl)?|lgpl)<fsf>",
    "<agpl>": "(?:gnu )?(?:affero (?:gnu )?(?:general public licen[sc]e|gpl)(?: agpl)?|agpl)<fsf>",
    "<fsf>": "(?: as published by the free software foundation)?(?: either)?",
    "<later>": "(?: of the licen[sc]e)? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "<v>": "(?: version | ver | v | v?)",
    "<glued v>": "(?: version | ver | v | ?v?)",
    "<cc>": "(?:cc|creative commons|creativecommons org licenses) (?:by|attribution)",
    "<nc>": "(?:nc|non ?commercial)",
    "<nd>": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "<sa>": "(?:sa|share ?alike)",
    "<l>": "licen[sc]e",
}

# Sentences from the body of a licence.
LICENSE_TEXT_RULES = r"""
mit-0           ; no attribution        ; mit no attribution(?: <l>)?
mit             ; hereby granted        ; permission is hereby granted free of charge to any person obtaining a copy of this software
mit             ; substantial portions  ; this permission notice shall be included in all copies or substantial portions
x11             ; x consortium          ; the name of the x consortium shall not be used in advertising
isc             ; without fee           ; distribute this software for any purpose with or without fee is hereby granted provided that
0bsd            ; without fee           ; for any purpose with or without fee is hereby granted the software is provided
hpnd            ; without fee           ; this software and its documentation for any purpose and without fee is hereby granted
bsd-4-clause    ; advertising materials ; all advertising materials mentioning features or use of this software must display
bsd-3-clause-clear ; patent rights      ; no express or implied licenses to any party s patent rights are granted
bsd-3-clause    ; endorse or promote    ; be used to endorse or promote products derived from this software without specific prior
bsd             ; binary forms          ; redistribution and use in source and binary forms with or without modification are permitted
apache-2.0      ; apache                ; apache <l> version 2 0 the <l> you may not use this file except in compliance
apache-2.0      ; apache                ; licensed to the apache software foundation asf under one or more contributor
apache-1.1      ; apache                ; products derived from this software may not be called apache
mpl-2.0         ; mozilla               ; this source code form is subject to the terms of the mozilla public <l> v 2 0
mpl-1.1         ; mozilla               ; contents of this file are subject to the mozilla public <l> version 1 1
gpl-3.0         ; copyleft              ; the gnu general public <l> is a free copyleft <l> for software
gpl-2.0         ; your freedom          ; the gnu general public <l> is intended to guarantee your freedom to share and change free software
agpl-3.0        ; network server        ; designed to ensure cooperation with the community in the case of network server software
lgpl-2.1        ; specially designated  ; the lesser general public <l> applies to some specially designated software
lgpl-3.0        ; incorporates          ; lesser general public <l> incorporates the terms and conditions of version 3 of the <gpl>
gfdl            ; invariant sections    ; with no invariant sections (?:with )?no front cover texts
zlib            ; misrepresented        ; the origin of this software must not be misrepresented
bsl-1.0         ; or organization       ; to any person or organization obtaining a copy of the software and accompanying documentation
unlicense       ; unencumbered          ; this is free and unencumbered software released into the public domain
cc0-1.0         ; waived                ; ha(?:s|ve) waived all copyright and related or neighbou?ring rights
cc0-1.0         ; dedicated             ; dedicated all copyright and related and neighbou?ring rights to this \S+ to the public domain
ofl-1.1         ; font software         ; to any person obtaining a copy of the font software
ncsa            ; to deal with          ; to deal with the software without restriction
postgresql      ; written agreement     ; for any purpose without fee and without a written agreement is hereby granted
json            ; not evil              ; the software shall be used for good not evil
beerware        ; beer                  ; you can buy (?:me|us) a beer in return
blessing        ; blessing              ; in place of a legal notice here is a blessing
fsfap           ; without royalty       ; are permitted in any medium without royalty provided the copyright notice
fsful           ; unlimited permission  ; gives unlimited permission to copy (?:and or )?distribute
fair            ; this instrument       ; usage of the works is permitted provided that this instrument is retained
artistic-1.0    ; artistic control      ; maintains some semblance of artistic control over the development
artistic-1.0    ; perl itself           ; under the same terms as perl itself
unicode         ; unicode data files    ; to any person obtaining a copy of the unicode data files
openssl         ; openssl               ; this product includes software developed by the openssl project
ijg             ; jpeg group            ; based in part on the work of the independent jpeg group
cc-by           ; any medium            ; permits unrestricted use distribution and reproduction in any medium provided the original
cc-by-nc        ; any medium            ; permits (?:unrestricted )?non ?commercial use distribution and reproduction in any medium
"""

# Licence names or identifiers with a version.
VERSIONED_NAME_RULES = r"""
agpl-3.0-or-later ; affero,agpl,agpl3,agplv3    ; <agpl><glued v>3(?: 0)?<later>
agpl-3.0        ; affero,agpl,agpl3,agplv3      ; <agpl><glued v>3(?: 0)?
agpl-1.0        ; affero,agpl,agpl1,agplv1      ; <agpl><glued v>1(?: 0)?
lgpl-3.0-or-later ; general public,gpl,gpl3,gplv3,lgpl,lgpl3,lgplv3 ; <lgpl><glued v>3(?: 0)?<later>
lgpl-2.1-or-later ; general public,gpl,gpl2,gplv2,lgpl,lgpl2,lgplv2 ; <lgpl><glued v>2 1<later>
lgpl-2.0-or-later ; general public,gpl,gpl2,gplv2,lgpl,lgpl2,lgplv2 ; <lgpl><glued v>2(?: 0)?<later>
lgpl-3.0        ; general public,gpl,gpl3,gplv3,lgpl,lgpl3,lgplv3   ; <lgpl><glued v>3(?: 0)?
lgpl-2.1        ; general public,gpl,gpl2,gplv2,lgpl,lgpl2,lgplv2   ; <lgpl><glued v>2 1
lgpl-2.0        ; general public,gpl,gpl2,gplv2,lgpl,lgpl2,lgplv2   ; <lgpl><glued v>2(?: 0)?
gpl-3.0-or-later ; general public,gpl,gpl3,gplv3 ; <gpl><glued v>3(?: 0)?<later>
gpl-2.0-or-later ; general public,gpl,gpl2,gplv2 ; <gpl><glued v>2(?: 0)?<later>
gpl-1.0-or-later ; general public,gpl,gpl1,gplv1 ; <gpl><glued v>1(?: 0)?<later>
gpl-3.0         ; general public,gpl,gpl3,gplv3 ; <gpl><glued v>3(?: 0)?|version 3 of the <gpl>
gpl-2.0         ; general public,gpl,gpl2,gplv2 ; <gpl><glued v>2(?: 0)?|version 2 of the <gpl>
gpl-1.0         ; general public,gpl,gpl1,gplv1 ; <gpl><glued v>1(?: 0)?
gfdl-1.3        ; free documentation,gfdl       ; (?:gnu )?free documentation <l><v>1 3|gfdl v?1 3
gfdl-1.2        ; free documentation,gfdl       ; (?:gnu )?free documentation <l><v>1 2|gfdl v?1 2
gfdl-1.1        ; free documentation,gfdl       ; (?:gnu )?free documentation <l><v>1 1|gfdl v?1 1
apache-2.0      ; apache                ; apache (?:software |public )?<l><v>2(?: 0)?|apache v?2 0(?! [0-9])(?: <l>)?
apache-2.0      ; apache org            ; apache org licenses license 2 0
apache-1.1      ; apache                ; apache (?:software )?<l><v>1 1|apache 1 1 <l>
mpl-2.0         ; mozilla,mpl           ; mozilla public <l><v>2(?: 0)?|mpl v?2 0
mpl-1.1         ; mozilla,mpl           ; mozilla public <l><v>1 1|mpl v?1 1
mpl-1.0         ; mozilla,mpl           ; mozilla public <l><v>1 0|mpl v?1 0
epl-2.0         ; eclipse,epl           ; eclipse public <l><v>2 0|epl v?2 0
epl-1.0         ; eclipse,epl           ; eclipse public <l><v>1 0|epl (?:1 0|v10)
cpl-1.0         ; common public,cpl     ; common public <l><v>1 0|cpl 1 0
cddl-1.1        ; common development,cddl ; common development and distribution <l><v>1 1|cddl 1 1
cddl-1.0        ; common development,cddl ; common development and distribution <l><v>1 0|cddl 1 0
eupl-1.2        ; union public,eupl     ; european union public <l><v>1 2|eupl (?:version |v ?)?1 2
eupl-1.1        ; union public,eupl     ; european union public <l><v>1 1|eupl (?:version |v ?)?1 1
artistic-2.0    ; artistic              ; artistic <l><v>2 0|artistic 2 0
artistic-1.0    ; artistic              ; artistic <l><v>1 0|artistic 1 0
bsd-4-clause    ; bsd                   ; (?:bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd)(?: <l>)?
bsd-3-clause-clear ; bsd                ; bsd 3 clause clear(?: <l>)?|clear bsd <l>
bsd-3-clause    ; bsd                   ; (?:bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd)(?: <l>)?
bsd-2-clause-patent ; bsd               ; bsd 2 clause (?:plus )?patent(?: <l>)?
bsd-2-clause    ; bsd                   ; (?:bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd)(?: <l>)?
0bsd            ; bsd,0bsd              ; (?:0bsd|bsd zero clause|zero clause bsd)(?: <l>)?
mit-0           ; mit 0                 ; identifier mit 0|mit 0 <l>
afl-3.0         ; academic free,afl     ; academic free <l><v>3 0|afl 3 0
afl-2.1         ; academic free,afl     ; academic free <l><v>2 1|afl 2 1
osl-3.0         ; open software,osl     ; open software <l><v>3 0|osl 3 0
osl-2.1         ; open software,osl     ; open software <l><v>2 1|osl 2 1
ecl-2.0         ; educational community,ecl ; educational community <l><v>2 0|ecl 2 0
bsl-1.0         ; boost,bsl             ; boost software <l>(?:<v>1 0)?|bsl 1 0
busl-1.1        ; business source,busl  ; business source <l>(?:<v>1 1)?|busl 1 1
sspl-1.0        ; side public,sspl      ; server side public <l>(?:<v>1)?|sspl (?:1 0|v1)
elastic-2.0     ; elastic,elv2          ; elastic <l><v>2(?: 0)?|elv2
ofl-1.1         ; open font,ofl         ; (?:sil )?open font <l><v>1 1|ofl 1 1
lppl-1.3c       ; latex,lppl            ; latex project public <l>(?: either)?<v>1 3c?|lppl 1 3c?
cecill-2.1      ; cecill                ; cecill (?:<l> )?(?:version |v)?2 1
cecill-b        ; cecill b              ; cecill b(?: <l>)?
cecill-c        ; cecill c              ; cecill c(?: <l>)?
php-3.01        ; php                   ; version 3 01 of the php <l>|php <l><v>3 01
python-2.0      ; python,psf            ; python software foundation <l>(?:<v>2)?|psf (?:2 0|<l>)
zpl-2.1         ; zope,zpl              ; zope public <l><v>2 1|zpl 2 1
apsl-2.0        ; apple,apsl            ; apple public source <l><v>2 0|apsl 2 0
upl-1.0         ; universal permissive,upl ; universal permissive <l>(?:<v>1 0)?|upl 1 0
mulanpsl-2.0    ; mulan,mulanpsl        ; mulan (?:psl|permissive software <l>)<v>2|mulanpsl 2 0
blueoak-1.0.0   ; blue oak,blueoak      ; blue oak model <l>|blueoak 1 0 0
odbl-1.0        ; open database,odbl    ; open database <l>(?:<v>1 0)?|odbl(?: 1 0)?
odc-by-1.0      ; data commons,odc by   ; open data commons attribution <l>|odc by(?: 1 0)?
pddl-1.0        ; dedication and,pddl   ; public domain dedication and <l>|pddl 1 0
cdla-permissive ; community data,cdla   ; (?:community data <l> agreement|cdla) permissive
cdla-sharing    ; community data,cdla   ; (?:community data <l> agreement|cdla) sharing
ogl-uk-3.0      ; open government,ogl   ; open government <l><v>3(?: 0)?|ogl (?:uk 3 0|v3)
ogl-uk-2.0      ; open government,ogl   ; open government <l><v>2(?: 0)?|ogl (?:uk 2 0|v2)
ogl-canada      ; open government,gouvernement ouvert ; (?:open government <l>|licence du gouvernement ouvert) (?:– )?canada
etalab-2.0      ; licence ouverte,etalab ; licence ouverte(?: open licence)?<v>2 0|etalab 2 0
dl-de-by-2.0    ; datenlizenz,dl de     ; datenlizenz deutschland (?:– )?namensnennung|dl de by 2 0
dl-de-zero-2.0  ; datenlizenz,dl de     ; datenlizenz deutschland (?:– )?zero|dl de zero 2 0
cern-ohl-2.0    ; cern                  ; cern (?:open hardware <l><v>2|ohl [psw] v?2)
cc-by-nc-nd-4.0 ; cc,commons,creativecommons ; <cc> <nc> <nd> 4 0
cc-by-nc-nd-3.0 ; cc,commons,creativecommons ; <cc> <nc> <nd> 3 0
cc-by-nc-sa-4.0 ; cc,commons,creativecommons ; <cc> <nc> <sa> 4 0
cc-by-nc-sa-3.0 ; cc,commons,creativecommons ; <cc> <nc> <sa> 3 0
cc-by-nc-4.0    ; cc,commons,creativecommons ; <cc> <nc> 4 0
cc-by-nc-3.0    ; cc,commons,creativecommons ; <cc> <nc> 3 0
cc-by-nd-4.0    ; cc,commons,creativecommons ; <cc> <nd> 4 0
cc-by-nd-3.0    ; cc,commons,creativecommons ; <cc> <nd> 3 0
cc-by-sa-4.0    ; cc,commons,creativecommons ; <cc> <sa> 4 0
cc-by-sa-3.0    ; cc,commons,creativecommons ; <cc> <sa> 3 0
cc-by-sa-2.5    ; cc,commons,creativecommons ; <cc> <sa> 2 5
cc-by-sa-2.0    ; cc,commons,creativecommons ; <cc> <sa> 2 0
cc-by-4.0       ; cc,commons,creativecommons ; <cc> 4 0
cc-by-3.0       ; cc,commons,creativecommons ; <cc> 3 0
cc-by-2.5       ; cc,commons,creativecommons ; <cc> 2 5
cc-by-2.0       ; cc,commons,creativecommons ; <cc> 2 0
cc0-1.0         ; cc0,zero              ; cc0(?: 1 0)?|(?:cc|creative commons|creativecommons org publicdomain) zero
"""

# Licence names without a version.
NAME_RULES = r"""
cc-by-nc-nd     ; cc,commons,creativecommons ; <cc> <nc> <nd>
cc-by-nc-sa     ; cc,commons,creativecommons ; <cc> <nc> <sa>
cc-by-nc        ; cc,commons,creativecommons ; <cc> <nc>
cc-by-nd        ; cc,commons,creativecommons ; <cc> <nd>
cc-by-sa        ; cc,commons,creativecommons ; <cc> <sa>
cc-by           ; commons,creativecommons ; creative commons attribution|creativecommons org licenses by
cc-by-nc        ; namensnennung         ; namensnennung (?:– )?(?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-nd        ; namensnennung         ; namensnennung (?:– )?keine ?bearbeitung(?:en)?
cc-by-sa        ; namensnennung         ; namensnennung (?:– )?weitergabe unter gleichen bedingungen
cc-by-nc        ; commerciale           ; (?:attribution|paternité) pas d[ ’]utilisation commerciale
cc-by-nd        ; pas de modification   ; (?:attribution|paternité) pas de modification
cc-by-sa        ; partage               ; (?:attribution|paternité) partage (?:dans les mêmes conditions|à l[ ’]identique)
cc-by-nc        ; atribución,reconocimiento ; (?:atribución|reconocimiento) no ?comercial
cc-by-nd        ; atribución,reconocimiento ; (?:atribución|reconocimiento) sin ?(?:derivadas|obra ?derivada)
cc-by-sa        ; atribución,reconocimiento ; (?:atribución|reconocimiento) compartir ?igual
cc-pdm          ; domain mark,publicdomain ; public domain mark|creativecommons org publicdomain mark
agpl            ; affero,agpl           ; <agpl>
lgpl            ; general public,gpl,lgpl ; <lgpl>
gpl             ; general public,gpl    ; gnu general public <l>|general public licence|(?:gnu|under the) gpl|gpl <l>d?
gpl             ; publique générale     ; licence publique générale(?: gnu)?
gpl             ; pública general       ; licencia pública general(?: de gnu| gnu)?
gfdl            ; free documentation,gfdl,fdl ; (?:gnu )?free documentation <l>|gfdl|gnu fdl
mit             ; mit                   ; mit (?:x11 |expat |style )?<l>d?
mit             ; mit                   ; (?:<l>|identifier|licenses|licen[sc]ed under(?: the)?|licencia) mit
mit             ; expat                 ; expat <l>
x11             ; x11                   ; x11 <l>
isc             ; isc                   ; isc <l>|(?:<l>|identifier) isc
bsd             ; bsd,freebsd           ; (?:free)?bsd (?:style |like )?<l>d?|<l> bsd
apache          ; apache                ; apache (?:software )?<l>d?
mpl             ; mozilla               ; mozilla public <l>
npl             ; netscape              ; netscape public <l>
epl             ; eclipse               ; eclipse public <l>
edl             ; eclipse               ; eclipse distribution <l>
cpl             ; common public         ; common public <l>
cpal            ; common public         ; common public attribution <l>
cddl            ; common development,cddl ; common development and distribution <l>|cddl <l>
eupl            ; union public,eupl     ; european union public <l>|eupl
artistic        ; artistic              ; (?:perl|clarified|under the) artistic <l>
afl             ; academic free         ; academic free <l>
osl             ; open software         ; open software <l>
ecl             ; educational community ; educational community <l>
ofl             ; open font             ; (?:sil )?open font <l>
ubuntu-font     ; ubuntu font           ; ubuntu font <l>
ipa             ; ipa font              ; ipa font <l>
lppl            ; latex                 ; latex project public <l>
cecill          ; cecill                ; cecill
php             ; php                   ; php <l>
ruby            ; ruby                  ; ruby (?:s )?<l>
vim             ; vim                   ; vim <l>
zpl             ; zope                  ; zope public <l>
apsl            ; apple                 ; apple public source <l>
ms-pl           ; microsoft,ms pl       ; microsoft (?:public|permissive) <l>|ms pl
ms-rl           ; microsoft,ms rl       ; microsoft reciprocal <l>|ms rl
ms-rsl          ; microsoft             ; microsoft reference source <l>
ipl             ; ibm                   ; ibm public <l>
spl             ; sun public            ; sun public <l>
sissl           ; sun industry          ; sun industry standards source <l>
qpl             ; q public              ; q public <l>
rpl             ; reciprocal public     ; reciprocal public <l>
lpl             ; lucent                ; lucent public <l>
nasa            ; nasa                  ; nasa open source agreement
ncsa            ; ncsa                  ; ncsa (?:open source )?<l>
zlib            ; zlib                  ; zlib (?:libpng )?<l>|identifier zlib
libpng          ; libpng                ; libpng <l>
openssl         ; openssl,ssleay        ; (?:openssl|ssleay) <l>
openldap        ; openldap              ; openldap public <l>
postgresql      ; postgresql            ; postgresql <l>
sleepycat       ; sleepycat             ; sleepycat (?:public )?<l>
curl            ; curl                  ; curl <l>
ftl             ; freetype              ; freetype (?:project )?<l>
imagemagick     ; imagemagick           ; imagemagick <l>
wxwindows       ; wxwindows             ; wxwindows (?:library )?<l>
erlang          ; erlang                ; erlang public <l>
w3c             ; w3c                   ; w3c (?:software and document|software|document) (?:notice and )?<l>
unicode         ; unicode               ; unicode (?:inc )?<l>
unlicense       ; unlicense             ; (?:the|identifier) unlicense|unlicense org
wtfpl           ; wtfpl                 ; wtfpl
beerware        ; beerware,beer ware    ; beer ?ware <l>
hippocratic     ; hippocratic           ; hippocratic <l>
polyform-noncommercial ; polyform       ; polyform non ?commercial
polyform-small-business ; polyform      ; polyform small business
polyform-shield ; polyform              ; polyform shield
commons-clause  ; commons clause        ; commons clause
fsl             ; functional source     ; functional source <l>
elastic         ; elastic               ; elastic <l>
confluent       ; confluent             ; confluent community <l>
rsal            ; redis                 ; redis source available <l>
openrail        ; openrail,rail         ; (?:creativeml|bigscience|bigcode) (?:open ?)?rail|openrail
llama           ; llama                 ; llama(?: [0-9]){1,2} community <l>
free-art        ; free art,art libre    ; free art <l>|licence art libre
opl             ; open publication      ; open publication <l>
open-game       ; open game             ; open game <l>
ogl             ; open government       ; open government <l>
open-parliament ; open parliament       ; open parliament <l>
nlod            ; norwegian             ; norwegian <l> for open government data
iodl            ; italian               ; italian open data <l>
classpath-exception ; classpath         ; classpath exception
llvm-exception  ; llvm                  ; llvm exceptions?
gcc-exception   ; gcc                   ; gcc runtime library exception
"""

# Statements that reserve or waive rights without naming a licence.
STATEMENT_RULES = r"""
no-ai-training  ; data mining           ; (?:rights|those) for text and data mining|text and data mining (?:is prohibited|rights are reserved)
no-ai-training  ; not be used           ; not be used (?:to train|for training|for the training of) (?:ai|artificial intelligence|machine learning)
no-ai-training  ; noai,noimageai        ; noai|noimageai
non-commercial  ; only                  ; for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
non-commercial  ; commercial            ; not (?:be used )?for (?:any )?commercial (?:use|purposes?)
personal-use    ; personal use          ; for (?:your )?personal use only
research-only   ; only                  ; for (?:academic|research|educational) (?:use|purposes) only
no-redistribution ; not be              ; (?:may|must|shall) not be (?:copied|reproduced|redistributed|republished)
no-redistribution ; no part             ; no part of this \S+ may be (?:reproduced|copied)
no-redistribution ; prohibited          ; unauthori[sz]ed (?:copying|reproduction|distribution)(?: \S+){0,8} prohibited
no-redistribution ; interdite           ; reproduction(?: \S+){0,4} interdite
no-redistribution ; nachdruck           ; nachdruck (?:verboten|nur mit genehmigung)
no-redistribution ; prohibida           ; prohibida (?:su|la) reproducción
proprietary     ; proprietary           ; proprietary and confidential|confidential and proprietary
proprietary     ; end user              ; end user <l> agreement
public-domain   ; public domain         ; (?:released|placed|dedicated|is) (?:in|into|to) the public domain
public-domain   ; no known              ; no known copyright restrictions
public-domain   ; no rights             ; no rights reserved
public-domain   ; states government     ; is a work of the united states government
public-domain   ; gemeinfrei            ; ist gemeinfrei
public-domain   ; domaine public        ; (?:est|placée?) dans le domaine public
public-domain   ; dominio público       ; (?:está|se encuentra) en el dominio público
crown-copyright ; crown copyright       ; crown copyright
creative-commons ; commons              ; creative commons (?:<l>|lizenz)|(?:licence|licencia) creative commons
some-reserved   ; some rights           ; some rights reserved
reserved        ; are reserved          ; all (?:other )?rights are reserved
reserved        ; vorbehalten           ; alle rechte vorbehalten
reserved        ; tous droits           ; tous droits r[eéÉ]serv[eéÉ]s
reserved        ; reservados            ; todos (?:los derechos|os direitos) reservados
reserved        ; riservati             ; tutti i diritti (?:sono )?riservati
reserved        ; voorbehouden          ; alle rechten voorbehouden
reserved        ; zastrzeżone           ; wszelkie prawa zastrzeżone
reserved        ; защищены              ; [вВ]се права защищены
"""

# Literal phrases that are always reported, even inside a longer detection.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def parse_rules(table: str, confidence: float) -> list[Rule]:
    """Expand the macros in a rule table and parse each line into a rule with the given confidence."""
    for macro, expansion in PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    rows = (
        [field.strip() for field in line.split(";", 2)]
        for line in table.strip().splitlines()
    )
    return [
        Rule(label, tuple(keywords.split(",")), pattern, confidence)
        for label, keywords, pattern in rows
    ]


RULES = (
    *parse_rules(LICENSE_TEXT_RULES, 0.99),
    *parse_rules(VERSIONED_NAME_RULES, 0.95),
    *parse_rules(NAME_RULES, 0.85),
    *parse_rules(STATEMENT_RULES, 0.7),
    *(
        Rule(label, (phrase,), phrase, 0.7, protected=True)
        for phrase, label in BASE_PHRASES.items()
    ),
)
