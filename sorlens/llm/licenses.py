"""Find the licence of every file in a tree.

Each line and paragraph of a file is compared with licence notices by the cosine
of sparse TF-IDF vectors. A file without a notice of its own takes the licence of
the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sorlens.operators.lookup import bounded_broadcast
from sorlens.session import materialize

# Licence notices as projects usually write them: SPDX identifier and text.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal, Public Domain Dedication."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
]
# Titles of whole licence texts. They outrank notices, which such texts quote as examples.
TITLES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
]
# The opening that BSD licences share: it decides only where no further clause is found.
OPENINGS = [("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:")]
SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9.+-]*[A-Za-z0-9+]\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9.+-]*[A-Za-z0-9+]\)*)*)"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([-_.].*)?$"


def terms(text: Column) -> Column:
    """Distinct lower-case words and numbers of a text."""
    return F.array_distinct(F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda term: term != ""))


def notice_weights(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """(term, idf, holders): the TF-IDF weight of each term, and the notices with it, their vectors of length one."""
    rows = F.from_json(F.lit(json.dumps([{"notice": k, "licence": n, "text": t} for k, (n, t) in enumerate(notices)])), "array<struct<notice int, licence string, text string>>")
    found = spark.range(1).select(F.inline(rows)).select("notice", "licence", F.explode(terms(F.col("text"))).alias("term"))
    idf = found.groupBy("term").agg((F.log(F.lit(1.0 + len(notices)) / (1 + F.count(F.lit(1)))) + 1).alias("idf"))
    lengths = found.join(idf, "term").groupBy("notice").agg(F.sqrt(F.sum(F.col("idf") * F.col("idf"))).alias("length"))
    held = found.join(idf, "term").join(lengths, "notice")
    holders = F.collect_list(F.struct("notice", "licence", (F.col("idf") / F.col("length")).alias("weight")))
    return held.groupBy("term").agg(F.first("idf").alias("idf"), holders.alias("holders"))


def own_licences(files: DataFrame, notices: list[tuple[str, str]], least: float) -> DataFrame:
    """(path, own, likeness) of the files with a line or paragraph at least ``least`` like a notice; the best match counts.

    An SPDX line is taken at its word, whichever licence it names. Lines without
    letters and digits separate paragraphs, so those of comments are found too.
    """
    first_title, first_opening = len(notices), len(notices) + len(TITLES)
    notices = [*notices, *TITLES, *OPENINGS]
    weights = materialize(notice_weights(files.sparkSession, notices), "notice-weights")
    known = [row["term"] for row in weights.select("term").orderBy("term").collect()]
    unseen = F.lit(weights.agg(F.max("idf")).first()[0])  # weight of a term that no notice has
    parts = F.concat(F.split("text", "\n"), F.filter(F.split("text", r"\n[^\p{L}\p{N}]*\n"), lambda part: part.contains("\n")))
    units = files.select("path", F.posexplode(parts).alias("place", "part"))
    # A term outside the notices weighs as much as any, so a part with too many of them can't come near one.
    units = units.withColumn("terms", terms(F.col("part"))).withColumn("shared", F.array_intersect("terms", F.from_json(F.lit(json.dumps(known)), "array<string>")))
    others = F.size("terms") - F.size("shared")
    near = units.where((F.size("shared") > 0) & (others * least * least <= F.size("shared"))).select("path", "place", others.alias("others"), F.explode("shared").alias("term"))
    sized = near.join(bounded_broadcast(weights), "term")
    lengths = F.sum(F.col("idf") * F.col("idf")) + F.first("others") * unseen * unseen
    measured = sized.groupBy("path", "place").agg(F.sqrt(lengths).alias("length"), F.flatten(F.collect_list(F.transform("holders", lambda h: F.struct(h["notice"].alias("notice"), h["licence"].alias("licence"), (h["weight"] * F.col("idf")).alias("product"))))).alias("products"))
    cosines = measured.select("path", "place", "length", F.inline("products")).groupBy("path", "place", "notice", "licence").agg((F.sum("product") / F.first("length")).alias("likeness"))
    rank = F.when(F.col("notice") >= first_opening, 0).when(F.col("notice") >= first_title, 2).otherwise(1)
    matches = cosines.where(F.col("likeness") >= least).select("path", rank.alias("rank"), "likeness", F.negative("notice").alias("order"), "licence")
    spdx = files.select("path", F.lit(3).alias("rank"), F.lit(1.0).alias("likeness"), F.lit(0).alias("order"), F.regexp_extract("text", SPDX, 1).alias("licence"))
    best = F.max(F.struct("rank", "likeness", "order", "licence"))
    found = matches.unionByName(spdx.where("licence != ''")).groupBy("path").agg(best.alias("best"))
    return found.select("path", F.col("best.licence").alias("own"), F.col("best.likeness").alias("likeness"))


def scan_licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """The licence of every file: path, own, likeness, licence and licensed_by.

    ``own`` is the licence of the file's own notice. Otherwise the nearest
    directory above with a recognised licence file gives ``licence``, and
    ``licensed_by`` names that directory. Files without either have null. ``files`` has path and
    text; null texts have no notice, and rows that repeat a path are scanned as one file.
    """
    own = materialize(own_licences(files, notices, least), "own-licences")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    named = own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE))
    folders = named.groupBy(folder.alias("above")).agg(F.max_by("own", F.struct("likeness", "path")).alias("inherited"))
    # Inheritance is settled once per directory: each is joined with all directories above it, itself included.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    every = files.select(folder.alias("folder")).distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = every.join(folders, "above").groupBy("folder").agg(F.max_by(F.struct("above", "inherited"), F.length("above")).alias("nearest"))
    nearest = materialize(nearest, "folder-licences")
    rows = files.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    by = F.when(F.col("own").isNull(), F.col("nearest.above"))
    return rows.select("path", "own", "likeness", F.coalesce("own", "nearest.inherited").alias("licence"), by.alias("licensed_by"))
