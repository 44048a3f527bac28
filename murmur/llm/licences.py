"""Licences of files in directory trees.

A file's header comment, each of its lines that may be a licence notice and, if its name is that of a
licence file, its whole text are compared with licence templates by the cosine of their TF-IDF vectors.
The templates are whole licence texts, the headers that go with them and one-line notices. A file
without a notice of its own takes the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.staging import staged

#: Many open licences hold the line of this one too, so it counts only where no other notice does.
RESERVED = "LicenseRef-proprietary"
#: Usual one-line notices and the first lines of licence files, by SPDX identifier.
LINES = [
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT license."), ("MIT", "The MIT License (MIT)"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."), ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."), ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), (RESERVED, "All rights reserved."),
]
#: Every template holds one of these, and so does any notice that is close to one.
SIGNS = r"(?i)licen[cs]e|all rights reserved|permission is hereby granted|permission to use"
LICENCE_FILES = r"(?i)^(licen[cs]e|copying)(\..*)?$"
SPDX = r"SPDX-License-Identifier:\s*([\w.+-]+(?: (?:AND|OR|WITH) [\w.+-]+)*)"
#: How block comments open and close, and what begins a line that is a comment or empty.
BLOCKS = [("/*", "*/"), ("<!--", "-->")]
COMMENT_LINE = r"^\s*(#|//|--|;|%|$)"
SPLIT = r"[^a-z0-9.-]+|[.-]+(?=[^a-z0-9]|$)"


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), SPLIT), "")


def templates() -> list[tuple[str, str]]:
    """Licences and their texts: those in ``licence_texts``, each with its header where it has one, and ``LINES``."""
    files = sorted((resources.files("murmur.llm") / "licence_texts").iterdir(), key=lambda f: f.name)
    return LINES + [(f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8")) for f in files]


def _header(text: Column) -> Column:
    """The comment that a text begins with; empty if it begins with anything else."""
    text = F.ltrim(text)
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(COMMENT_LINE)), False)
    header = F.when(text.rlike(COMMENT_LINE), F.array_join(F.slice(lines, 1, F.when(code > 0, code - 1).otherwise(F.size(lines)).cast("int")), "\n"))
    for start, end in BLOCKS:
        header = F.when(text.startswith(start), F.substring_index(text, end, 1)).otherwise(header)
    return F.coalesce(header, F.lit(""))


def notices(files: DataFrame, least: float = 0.8, licence_names: str = LICENCE_FILES) -> DataFrame:
    """``path, licence, similarity`` of each file with a notice whose cosine to a template is at least ``least``.

    A line with an SPDX identifier declares that licence, with similarity 1. A file with several notices has the
    most similar, then the last by name. Null paths and texts have none.
    """
    spark = files.sparkSession
    whole = F.when(F.regexp_extract("path", r"([^/]*)$", 1).rlike(licence_names), F.col("text"))
    parts = F.concat(F.split("text", "\n"), F.array(_header(F.col("text")), whole))
    lines = files.filter("path IS NOT NULL").select("path", F.explode(parts).alias("line")).filter(F.col("line").rlike(SIGNS))
    lines = lines.withColumn("notice", F.md5("line"))
    # The texts are read once; all that follows rereads only these few notices.
    lines = staged(lines, "licence-notices")
    # Each distinct notice is compared once, however many files repeat it.
    distinct = lines.groupBy("notice").agg(F.count("*").alias("n"), F.first("line").alias("line"))
    known = [(i, *template) for i, template in enumerate(templates())]
    patterns = spark.createDataFrame(known, "template int, licence string, line string")
    words = distinct.select("n", F.explode(F.array_distinct(_terms(F.col("line")))).alias("term"))
    template_words = patterns.select(F.explode(F.array_distinct(_terms(F.col("line")))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    # A term's weight falls with the number of notices, among the templates and in the files, that hold it.
    total = distinct.agg(F.coalesce(F.sum("n"), F.lit(0)) + len(known)).first()[0]
    seen = words.select("term", "n").union(template_words).groupBy("term").agg(F.sum("n").alias("n"))
    weights = seen.select("term", (F.log(F.lit(float(total)) / F.col("n")) + 1).alias("weight"))

    def vectors(df: DataFrame, *keys: str) -> DataFrame:
        counted = df.select(*keys, F.explode(_terms(F.col("line"))).alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("times"))
        scaled = counted.join(weights, "term").withColumn("part", F.col("times") * F.col("weight"))
        length = F.sqrt(F.sum(F.col("part") ** 2).over(Window.partitionBy(*keys)))
        return scaled.select(*keys, "term", (F.col("part") / length).alias("part"))

    theirs = F.broadcast(vectors(patterns.select("template", "licence", "line"), "template", "licence").withColumnRenamed("part", "other"))
    close = (vectors(distinct, "notice").join(theirs, "term").groupBy("notice", "template", "licence")
             .agg(F.sum(F.col("part") * F.col("other")).alias("similarity")).filter(F.col("similarity") >= least))
    best = lambda: F.max_by(F.struct("licence", "similarity"), F.struct("similarity", -F.col("template")))
    declared = F.regexp_extract("line", SPDX, 1)
    by_line = (close.groupBy("notice").agg(best().alias("best")).select("notice", "best.*")
               .union(distinct.filter(declared != "").select("notice", declared, F.lit(1.0))))
    named = F.col("licence") != RESERVED
    return (lines.select("path", "notice").join(by_line, "notice").groupBy("path")
            .agg(F.max_by(F.struct("licence", "similarity"), F.struct(named, "similarity", "licence")).alias("best")).select("path", "best.*"))


def scan(files: DataFrame, licence_names: str = LICENCE_FILES) -> DataFrame:
    """``path``, ``licence``, ``similarity`` and ``inherited_from`` for every row of ``files(path, text)``.

    ``inherited_from`` names the directory whose licence file gave the licence; it is null for a notice of the
    file's own. Files without either have a null licence, and so have null paths. Rows that repeat a path
    share its result. Other columns are kept unless their names clash with the added ones.
    """
    own = notices(files, licence_names=licence_names)
    directory = F.regexp_extract("path", r"^(.*/)?[^/]*$", 1)
    roots = (own.filter(F.regexp_extract("path", r"([^/]*)$", 1).rlike(licence_names))
             .groupBy(directory.alias("above")).agg(F.min("licence").alias("given")))
    # Each directory is looked up once: joined with all directories above it, it takes the deepest that has a licence.
    directories = files.filter("path IS NOT NULL").select(directory.alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)),
                        lambda n: F.concat(F.array_join(F.slice(parts, 1, n - 1), "/"), F.when(n > 1, F.lit("/")).otherwise("")))
    nearest = (directories.select("directory", F.explode(above).alias("above")).join(roots, "above").groupBy("directory")
               .agg(F.max_by(F.struct(F.col("above").alias("inherited_from"), "given"), F.length("above")).alias("near")))
    rows = files.drop("text", "licence", "similarity", "inherited_from").withColumn("directory", directory)
    found = rows.join(own, "path", "left").join(nearest, "directory", "left")
    return found.select(*[F.col(f"`{c}`") for c in rows.columns if c != "directory"],
                        F.coalesce("licence", "near.given").alias("licence"), "similarity",
                        F.when(F.col("licence").isNull(), F.col("near.inherited_from")).alias("inherited_from"))
