"""Recognise licences by the sentences they are made of.

A text is cut into sentences, each is normalised (lower case, anything but
letters and digits is one blank) and looked up among known licence sentences.
What remains of a text is the sequence of their identifiers.  Licences are
rules: ordered sequences of identifiers.  The longest rules are matched first
and consume what they match, so a full licence text is not also reported as
the shorter licence that it contains.

The tables are part of the plan, so every document is judged where it is
read, with DataFrame functions only and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifier: sentence as published, normalised on use.  Several sentences may share an identifier.
SENTENCES = [
    ("MitGrant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MitNotice", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MitWarranty", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."),
    ("MitLiability", "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("MitRef", "Released under the MIT License."),
    ("MitRef", "Licensed under the MIT License."),
    ("MitRef", "This project is licensed under the MIT License."),
    ("IscGrant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("IscWarranty", "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."),
    ("BsdGrant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BsdSource", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("BsdBinary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BsdNames", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ApacheRef", "Licensed under the Apache License, Version 2.0."),
    ("ApacheGrant", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("ApacheCopy", "You may obtain a copy of the License at"),
    ("GplRef3", "This work is licensed under the GNU General Public License, version 3."),
    ("GplRef3", "Licensed under the GNU General Public License, version 3."),
    ("GplRef2", "Licensed under the GNU General Public License, version 2."),
    ("GplLater3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GplLater2", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GplWarranty", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
    ("MplRef2", "This Source Code Form is subject to the terms of the Mozilla Public License, v."),
    ("CcByNc4", "Licensed under CC BY-NC 4.0."),
    ("CcBy4", "Licensed under CC BY 4.0."),
    ("CcBySa4", "Licensed under CC BY-SA 4.0."),
    ("CcBy4", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CcBySa4", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CcByNc4", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("ApacheText", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GplText3", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GplText2", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LgplText3", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LgplText21", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AgplText3", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("LgplLater21", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LgplLater3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LgplWarranty", "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
    ("AgplLater3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("Epl2", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Epl1", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("MplText2", "Mozilla Public License Version 2.0"),
    ("Boost1", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("ZlibWarranty", "This software is provided 'as-is', without any express or implied warranty."),
    ("ZlibLiability", "In no event will the authors be held liable for any damages arising from the use of this software."),
    ("ZeroGrant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
]

# Licence: identifiers that follow one another.
RULES = [
    ("MIT", ["MitGrant", "MitNotice", "MitWarranty", "MitLiability"]),
    ("MIT", ["MitGrant", "MitNotice", "MitWarranty"]),
    ("MIT", ["MitRef"]),
    ("ISC", ["IscGrant", "IscWarranty"]),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdNames"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("Apache-2.0", ["ApacheGrant", "ApacheCopy"]),
    ("Apache-2.0", ["ApacheGrant"]),
    ("Apache-2.0", ["ApacheRef"]),
    ("GPL-3.0-or-later", ["GplLater3", "GplWarranty"]),
    ("GPL-3.0-or-later", ["GplLater3"]),
    ("GPL-2.0-or-later", ["GplLater2", "GplWarranty"]),
    ("GPL-2.0-or-later", ["GplLater2"]),
    ("GPL-3.0-only", ["GplRef3"]),
    ("GPL-2.0-only", ["GplRef2"]),
    ("MPL-2.0", ["MplRef2"]),
    ("CC-BY-NC-4.0", ["CcByNc4"]),
    ("CC-BY-4.0", ["CcBy4"]),
    ("CC-BY-SA-4.0", ["CcBySa4"]),
    ("CC0-1.0", ["Cc0"]),
    ("Unlicense", ["Unlicense"]),
    ("Apache-2.0", ["ApacheText"]),
    # full texts end with the notice that a program would carry
    ("GPL-3.0-only", ["GplText3", "GplLater3", "GplWarranty"]),
    ("GPL-3.0-only", ["GplText3"]),
    ("GPL-2.0-only", ["GplText2", "GplLater2", "GplWarranty"]),
    ("GPL-2.0-only", ["GplText2"]),
    ("LGPL-3.0-only", ["LgplText3"]),
    ("LGPL-2.1-only", ["LgplText21", "LgplLater21", "LgplWarranty"]),
    ("LGPL-2.1-only", ["LgplText21"]),
    ("AGPL-3.0-only", ["AgplText3", "AgplLater3", "GplWarranty"]),
    ("AGPL-3.0-only", ["AgplText3"]),
    ("LGPL-2.1-or-later", ["LgplLater21", "LgplWarranty"]),
    ("LGPL-2.1-or-later", ["LgplLater21"]),
    ("LGPL-3.0-or-later", ["LgplLater3", "GplWarranty"]),
    ("LGPL-3.0-or-later", ["LgplLater3"]),
    ("AGPL-3.0-or-later", ["AgplLater3", "GplWarranty"]),
    ("AGPL-3.0-or-later", ["AgplLater3"]),
    ("EPL-2.0", ["Epl2"]),
    ("EPL-1.0", ["Epl1"]),
    ("MPL-2.0", ["MplText2"]),
    ("BSL-1.0", ["Boost1"]),
    ("Zlib", ["ZlibWarranty", "ZlibLiability"]),
    ("0BSD", ["ZeroGrant", "IscWarranty"]),
]

# Every licence above can also be named by a tag on a line of its own.
TAG = "SPDX-License-Identifier: "
NAMES = sorted({name for name, _ in RULES})
SENTENCES += [(f"Tag:{name}", TAG + name) for name in NAMES]
RULES += [(name, [f"Tag:{name}"]) for name in NAMES]

# Every known sentence contains one of these; texts without any are not cut up.
HINTS = ["licen", "permi", "redistribut", "warrant", "copyright", "copies", "public domain"]
# A sentence ends at a mark, at a colon that ends its line, or at an empty line.
SENTENCE_END = r"(?<=[.!?])\s+|:[ \t]*\n\s*|\n\s*\n\s*"
LINE_END = r"\n"


def _normal(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def sentence_ids(text: Column, end: str) -> Column:
    """Identifiers of the known licence sentences in a text that is cut at ``end``, in order."""
    known = F.create_map(*[x for name, sentence in SENTENCES for x in (_normal(F.lit(sentence)), F.lit(name))])
    return F.filter(F.transform(F.split(text, end), lambda s: F.try_element_at(known, _normal(s))),
                    lambda i: i.isNotNull())


def match_rules(ids: Column) -> Column:
    """Licences whose identifier sequences occur in ``ids``, the longest sequences first."""
    ordered = sorted(RULES, key=lambda rule: -len(rule[1]))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f" {i} " for i in seq)).alias("ids")) for name, seq in ordered])
    # each identifier has blanks of its own, so taking one sequence out leaves its neighbours whole
    start = F.struct(F.array_join(F.transform(ids, lambda i: F.concat(F.lit(" "), i, F.lit(" "))), "").alias("rest"),
                     F.array().cast("array<string>").alias("found"))
    end = F.aggregate(rules, start, lambda s, rule: F.when(
        s["rest"].contains(rule["ids"]),
        F.struct(F.replace(s["rest"], rule["ids"], F.lit(" - ")).alias("rest"),
                 F.array_append(s["found"], rule["name"]).alias("found"))).otherwise(s))
    return end["found"]


def recognise(docs: DataFrame, text: str = "text", out: str = "licence") -> DataFrame:
    """``docs`` with a struct ``out``: ``sentences`` (identifiers in order) and ``licences`` (sorted names).

    A notice may run over several lines or stand on a line of its own after a
    line without a full stop, so the text is cut both by sentence and by
    line.  Texts without licence sentences, null and empty ones have empty
    lists.  A column named ``out`` is replaced.
    """
    hinted = F.lit(False)
    for hint in HINTS:
        hinted = hinted | F.col("__low").contains(hint)
    none = F.array().cast("array<string>")
    cut = docs.withColumn("__low", F.lower(F.col(text))).withColumns({
        "__sentences": F.when(hinted, sentence_ids(F.col(text), SENTENCE_END)).otherwise(none),
        "__lines": F.when(hinted, sentence_ids(F.col(text), LINE_END)).otherwise(none)})
    found = F.array_sort(F.array_union(match_rules(F.col("__sentences")), match_rules(F.col("__lines"))))
    longer = F.when(F.size("__lines") > F.size("__sentences"), F.col("__lines")).otherwise(F.col("__sentences"))
    return (cut.withColumn(out, F.struct(longer.alias("sentences"), found.alias("licences")))
            .drop("__low", "__sentences", "__lines"))
