"""Licence scan: which licence each file of a tree carries or inherits.

Notices in files are compared with template texts of common licences by the cosine of their TF-IDF vectors, whose
document frequencies come from all notices found. Licence files and comments are also compared as wholes with the full
texts in ``licence_texts``, and a match there counts before any shorter one. Where a file holds several licences, the
one that makes up most of it counts. A file without a notice of its own takes the licence of the nearest
directory above it that has a licence file. Everything is built-in Spark functions.

Equal notices are compared once, however many files carry them, and inheritance is worked out per directory. A null or
empty text has no notice; a null path has no directory to inherit from. Rows that share a path are one file with all
their texts. Extra columns make no difference, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices and opening passages of common licences, as their publishers state them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or any later version."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met. Licensed under the 3-Clause BSD License."),
    ("LGPL-2.1", "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version."),
    ("LGPL-2.0", "You can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or any later version."),
    ("GPL-1.0", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1 of the License, or any later version."),
    ("AGPL-3.0", "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation; either version 3 of the License, or any later version."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1; you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("PSF-2.0", "This LICENSE AGREEMENT is between the Python Software Foundation (\"PSF\"), and the Individual or Organization (\"Licensee\") accessing and otherwise using this software (\"Python\") in source or binary form and its associated documentation."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
#: Words that a full text of these licences holds; close relatives differ in little else.
TITLES = {
    "Apache-2.0": "apache license version 2 0",
    "Artistic-1.0": "the artistic license",
    "CC0-1.0": "cc0 1 0 universal",
    "GFDL-1.2": "gnu free documentation license version 1 2",
    "GFDL-1.3": "gnu free documentation license version 1 3",
    "GPL-1.0": "gnu general public license version 1",
    "GPL-2.0": "gnu general public license version 2",
    "GPL-3.0": "gnu general public license version 3",
    "LGPL-2.0": "gnu library general public license version 2",
    "LGPL-2.1": "gnu lesser general public license version 2 1",
    "LGPL-3.0": "gnu lesser general public license version 3",
    "MPL-1.1": "mozilla public license version 1 1",
    "MPL-2.0": "mozilla public license version 2 0",
}
#: A line with none of these words is not a licence notice.
NOTICE = r"(?i)licen[cs]e|copyright|copyleft|permission is hereby|redistribut|public domain|spdx"
#: An SPDX tag names its licence itself; whether later versions are allowed makes no difference here.
SPDX = r"(?i)spdx-license-identifier:[ \t]*\(?([a-z0-9.+-]+(?:[ \t]+(?:and|or|with)[ \t]+[a-z0-9.+-]+)*)"
LATER = r"(?i)(-only|-or-later|\+)(?![a-z0-9.+-])"
#: Lines without a letter or digit, such as empty ones and bare comment marks, part a text into passages.
PARTING = r"\r?\n(?:[^\p{L}\p{N}\r\n]*+\r?\n)++"
#: Neighbouring comment lines, which may have code right below them.
COMMENT = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%)[^\n]*+(?:\n|\z))++"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)"
#: Who holds the copyright says nothing about the licence.
HOLDER = r"(?im)^\W*copyright\s+(?:\(c\)|©|<|\d)[^\n]*"
LEAST_LIKENESS = 0.6
LEAST_WHOLE = 0.85


@cache
def full_texts() -> list[tuple[str, str]]:
    """Licence names and their texts as published."""
    found = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in resources(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return sorted(found)


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def closest_templates(notices: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """``notice, licence, score`` for the distinct ``notice, text`` rows whose text is like a template; the best one counts.

    ``notice`` is a short id: it takes part in every join in place of the text.
    """
    total = notices.agg((F.count("*") + len(templates)).alias("total"))
    templates = notices.sparkSession.range(1).select(F.posexplode(F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in templates])).alias("template", "t")).select("template", "t.*")
    own = notices.select("notice", F.explode(_terms(F.col("text"))).alias("term")).groupBy("notice", "term").agg(F.count("*").alias("n"))
    theirs = templates.select("template", "licence", F.explode(_terms(F.col("text"))).alias("term")).groupBy("template", "licence", "term").agg(F.count("*").alias("n"))
    seen = own.select("term").unionAll(theirs.select("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.col("n") * F.log(1 + F.col("total") / F.col("df"))
    rarity = seen.crossJoin(total)  # one row
    own = own.join(rarity, "term").select("notice", "term", weight.alias("w"))
    theirs = theirs.join(rarity, "term").select("template", "licence", "term", weight.alias("v"))
    lengths = own.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("w_length"))
    their_lengths = theirs.groupBy("template").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("v_length"))
    dots = own.join(theirs, "term").groupBy("notice", "template", "licence").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    scores = dots.join(lengths, "notice").join(their_lengths, "template").withColumn("score", F.col("dot") / (F.col("w_length") * F.col("v_length")))
    best = scores.filter(F.col("score") >= least).groupBy("notice").agg(F.max(F.struct("score", F.negative("template").alias("t"), "licence")).alias("b"))
    return best.select("notice", "b.licence", "b.score")


def matched_notices(notices: DataFrame) -> DataFrame:
    """``notice, licence, score`` for the distinct ``notice, text`` rows like a short template. An SPDX tag counts as an exact match."""
    tag = F.regexp_replace(F.regexp_extract("text", SPDX, 1), LATER, "")
    known = F.create_map(*[F.lit(x) for name in sorted({name for name, _ in TEMPLATES + full_texts()}) for x in (name.lower(), name)])
    tagged = notices.filter(tag != "").select("notice", F.coalesce(F.try_element_at(known, F.lower(tag)), tag).alias("licence"), F.lit(1.0).alias("score"))
    return closest_templates(notices.filter(F.coalesce(tag, F.lit("")) == ""), TEMPLATES, LEAST_LIKENESS).unionAll(tagged)


def matched_texts(texts: DataFrame) -> DataFrame:
    """``notice, licence, score`` for the distinct ``notice, text`` rows that hold the full text of a licence, its title included."""
    templates = [(name, re.sub(HOLDER, "", text)) for name, text in full_texts()]
    bare = texts.select("notice", F.regexp_replace("text", HOLDER, "").alias("text"))
    titles = F.create_map(*[F.lit(x) for pair in TITLES.items() for x in pair])
    words = F.array_join(_terms(F.col("text")), " ")
    found = closest_templates(bare, templates, LEAST_WHOLE).join(bare, "notice")
    return found.filter(words.contains(F.coalesce(F.try_element_at(titles, F.col("licence")), F.lit("")))).select("notice", "licence", "score")


def file_licences(files: DataFrame) -> DataFrame:
    """``path, licence, score, found_in`` per distinct path of ``files (path, text)``.

    ``found_in`` is the path itself for a notice of its own, the directory for an inherited licence, or null where
    there is none. Notices are looked for line by line, as headers are often one line among others, and in whole
    passages and comments, as they are often wrapped. Comments and licence files may also hold a licence's full text.
    """
    directory, name = F.regexp_replace("path", "[^/]*$", ""), F.regexp_extract("path", "[^/]*$", 0)
    comments = F.regexp_extract_all("text", F.lit(COMMENT), F.lit(0))
    passages = F.flatten(F.transform(F.concat(F.array("text"), comments), lambda part: F.split(part, PARTING)))
    wholes = F.concat(comments, F.when(name.rlike(LICENCE_FILE), F.array("text")).otherwise(F.array().cast("array<string>")))

    def notices(parts: Column, whole: bool) -> Column:
        return F.transform(F.array_distinct(F.filter(parts, lambda part: part.rlike(NOTICE))), lambda part: F.struct(F.lit(whole).alias("whole"), part.alias("text")))

    found = files.select(F.col("path").cast("string"), F.col("text").cast("string")).filter(F.col("text").rlike(NOTICE))
    found = found.select("path", F.inline(F.concat(notices(F.concat(F.split("text", r"\r?\n"), passages), False), notices(wholes, True))))
    carried = found.withColumn("notice", F.xxhash64("text")).checkpoint()
    distinct = carried.groupBy("whole", "notice").agg(F.first("text").alias("text")).checkpoint()
    matched = matched_notices(distinct.filter("not whole")).withColumn("whole", F.lit(False)).unionByName(matched_texts(distinct.filter("whole")).withColumn("whole", F.lit(True)))
    own = carried.select("path", "whole", "notice").join(matched, ["whole", "notice"]).groupBy("path").agg(F.max(F.struct("whole", "score", "licence")).alias("own")).checkpoint()
    paths = files.select(F.col("path").cast("string")).distinct().withColumn("directory", directory)

    licensed = own.filter(name.rlike(LICENCE_FILE)).groupBy(directory.alias("above")).agg(F.max("own").alias("given"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.concat(F.array_join(F.slice(parts, F.lit(1), n - 1), "/"), F.when(n > 1, "/").otherwise("")).alias("above")))
    nearest = (paths.filter("directory is not null").select("directory").distinct().select("directory", F.inline(above))
               .join(licensed, "above").groupBy("directory").agg(F.max(F.struct("depth", "above", "given")).alias("near")))
    return paths.join(own, "path", "left").join(nearest, "directory", "left").select(
        "path", F.coalesce("own.licence", "near.given.licence").alias("licence"), F.coalesce("own.score", "near.given.score").alias("score"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("found_in"))
