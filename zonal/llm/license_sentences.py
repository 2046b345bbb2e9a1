"""Sentences by which a license text is known without its name.

Patterns over lower-case words that single blanks part.  Wordings that several licenses
share are left out, or run on to the words that tell them apart.
"""

from __future__ import annotations

import re

FEW_WORDS = "(?:[^ ]+ ){1,12}"
SENTENCES = {
    "agpl": (
        "the gnu affero general public license is a free copyleft license for software and other kinds of works",
        "specifically designed to ensure cooperation with the community in the case of network server software",
        "you should have received a copy of the gnu affero general public license along with this program",
    ),
    "lgpl": (
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license",
        "you should have received a copy of the gnu lesser general public license along with this (?:library|program)",
        "this license the lesser general public license applies to some specially designated software packages",
        "this version of the gnu lesser general public license incorporates the terms and conditions of version 3",
    ),
    "lgpl-library": ("you should have received a copy of the gnu library general public license along with this library",),
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
        "fitness for a particular purpose see the gnu general public license for more details",
        "you should have received a copy of the gnu general public license along with this program",
        "the gnu general public license is a free copyleft license for software and other kinds of works",
        "by contrast the gnu general public license is intended to guarantee your freedom to share and change",
        "general public license does not permit incorporating your program into proprietary programs",
    ),
    "gfdl": (
        "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
        "the purpose of this license is to make a manual textbook or other functional and useful document free in the sense of freedom",
    ),
    "apache": (
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        "software distributed under the license is distributed on an as is basis without warranties or conditions of any kind",
        "see the license for the specific language governing permissions and limitations under the license",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license",
        "licensed to the apache software foundation (?:asf )?under one or more contributor license agreements",
    ),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "in no event shall the authors or copyright holders be liable for any claim damages or other liability",
    ),
    "json": ("permission notice shall be included in all copies or substantial portions of the software the software shall be used for good not evil",),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer",
        f"neither the name of {FEW_WORDS}nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        "all advertising materials mentioning features or use of this software must display the following acknowledgement",
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties",
        "for any purpose with or without fee is hereby granted the software is provided as is and the author disclaims all warranties",
    ),
    "isc": ("permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice",),
    "hpnd": ("permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted",),
    "postgresql": ("this software and its documentation for any purpose without fee and without a written agreement is hereby granted",),
    "zlib": (
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely",
        "in no event will the authors be held liable for any damages arising from the use of this software",
        "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
        "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
    ),
    "boost": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "derivative works are solely in the form of machine executable object code generated by a source language processor",
    ),
    "mpl": (
        "this source code form is subject to the terms of the mozilla public license",
        "if a copy of the mpl was not distributed with this file you can obtain one at",
        "the contents of this file are subject to the mozilla public license version",
    ),
    "epl": (
        "the accompanying program is provided under the terms of this eclipse public license",
        "this program and the accompanying materials are made available under the terms of the eclipse public license",
    ),
    "cpl": ("the accompanying program is provided under the terms of this common public license",),
    "cddl": (
        "the contents of this file are subject to the terms of the common development and distribution license",
        "when distributing covered (?:code|software) include this cddl header",
    ),
    "eupl": ("this european union public licence the eupl applies to the work",),
    "ms-pl": ("this license governs use of the accompanying software if you use the software you accept this license",),
    "artistic": (
        "the copyright holder maintains some semblance of artistic control over the development of the package",
        "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed",
    ),
    "unlicense": (
        "this is free and unencumbered software released into the public domain",
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary",
        "in jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all copyright interest",
    ),
    "wtfpl": ("everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed",),
    "openssl": ("this product includes software developed by the openssl project for use in the openssl toolkit",),
    "php": ("this product includes php software freely available from",),
    "python": ("this license agreement is between the python software foundation (?:psf )?and the individual or organization licensee",),
    "ofl": (
        "permission is hereby granted free of charge to any person obtaining a copy of the font software",
        "neither the font software nor any of its individual components in original or modified versions may be sold by itself",
    ),
    "odbl": ("is a license agreement intended to allow users to freely share modify and use this database",),
    "cc0": (
        "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
        "irrevocably and unconditionally waives abandons and surrenders all of affirmer s copyright and related rights",
    ),
    "cc": (
        "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons",
        "you must give appropriate credit provide a link to the license and indicate if changes were made",
        "build upon the material you must distribute your contributions under the same license as the original",
    ),
    "sspl": ("if you make the functionality of the program or a modified version available to third parties as a service you must make the service source code available",),
    "busl": ("the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work",),
    "commons-clause": ("the grant of rights under the license will not include and the license does not grant to you the right to sell the software",),
    "beerware": ("as long as you retain this notice you can do whatever you want with this stuff",),
    "public-domain": ("i the copyright holder of this work release this work into the public domain",),
    "proprietary": (
        "unauthorized copying of this file via any medium is strictly prohibited",
        "this software is the confidential and proprietary information of",
        "no part of this (?:publication|book) may be reproduced",
    ),
}


def keyword(pattern: str) -> str:
    """The longest word that every match of ``pattern`` holds."""
    return max(re.sub(r"\([^)]*\)(\?|\{[^}]*\})?", " ", pattern).split(), key=len)
