"""Boilerplate lines: those that many of a site's pages repeat.

A short line can recur by chance, so a large share of the pages must hold it. For lines of several
words a small share is enough, and for long ones a smaller one. Copies of a whole page repeat all
of its lines, though, and must not lose them: below the large share, a page counts only if at least
as many of its lines are its own as recur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerank.llm.stored import stored

#: A line goes when more than this share of its site's pages hold it, and at least so many pages.
RATIO = 0.1
LEAST_PAGES = 3
#: The same for lines of five words or 40 bytes, and for those of 150 bytes.
WORDS_RATIO = 0.005
LONG_RATIO = 0.001
#: Pages of a site that one task cleans.
PART_PAGES = 10_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _digest(line: Column) -> Column:
    """Of a line without blanks around it, its last two bits for the line's length; NULL for a blank one, which never counts."""
    trimmed = F.btrim(line, F.lit(" \t\r\v\f"))
    size = F.octet_length(trimmed)
    length = F.when(size >= 150, 2).when((size >= 40) | trimmed.rlike(r"^(?:\S+\s+){4}\S"), 1).otherwise(0)
    return F.when(trimmed != "", F.xxhash64(trimmed).bitwiseAND(F.lit(-4)).bitwiseOR(length.cast("long")))


def _share(line: Column, ratio: float) -> Column:
    """The share of pages that must hold a line, by the length in its digest."""
    length = line.bitwiseAND(F.lit(3))
    return F.when(length == 2, min(ratio, LONG_RATIO)).when(length == 1, min(ratio, WORDS_RATIO)).otherwise(ratio)


def boilerplate(pages: DataFrame, site: str, text: str, ratio: float = RATIO, least: int = LEAST_PAGES) -> DataFrame:
    """Per site, the digests of its boilerplate lines. Their number is bounded by its lines per page over the ratios."""
    lines = F.array_compact(F.array_distinct(F.transform(_lines(F.col(text).cast("string")), _digest)))
    own = pages.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), lines.alias("lines"))
    totals = own.groupBy("site").agg(F.count("*").alias("pages"))
    enough = (F.col("n") >= least) & (F.col("n") > _share(F.col("line"), ratio) * F.col("pages"))
    counts = own.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    common = F.col("n") > F.lit(ratio) * F.col("pages")
    recurring = counts.join(totals, "site").filter(enough).groupBy("site", "pages").agg(F.collect_set(F.when(common, F.col("line"))).alias("common"), F.collect_set(F.when(~common, F.col("line"))).alias("rarer"))
    held = own.join(stored(recurring, "lines"), "site").select(
        "site",
        "pages",
        F.size("lines").alias("n_lines"),
        F.array_intersect("lines", "common").alias("common"),
        F.array_intersect("lines", "rarer").alias("rarer"),
    )
    original = F.col("n_lines") - F.size("common") - F.size("rarer") >= F.size("rarer")
    shown = held.select("site", "pages", F.explode(F.when(original, F.concat("common", "rarer")).otherwise(F.col("common"))).alias("line"))
    return shown.groupBy("site", "pages", "line").agg(F.count("*").alias("n")).filter(enough).groupBy("site").agg(F.collect_set("line").alias("boilerplate"))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO, least: int = LEAST_PAGES) -> DataFrame:
    """All pages with their boilerplate lines removed from the text; two columns say how many lines there were and went.

    Pages count towards a line once, however often they repeat it. Blank lines stay, and lines are
    compared without blanks around them. Pages without a site share one. A NULL text stays NULL
    with 0 lines; a text that is boilerplate alone becomes empty. Repeated rows count as pages
    each. Columns named n_lines and n_dropped are replaced; all others are kept.
    """
    own = pages.select(F.struct("*").alias("page"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.monotonically_increasing_id().alias("place"))
    # Pages of a large site are dealt over several tasks, each with a copy of the site's list.
    parts = own.groupBy("site").agg(F.ceil(F.count("*") / PART_PAGES).cast("int").alias("parts")).filter("parts > 1")
    # Small tables are written first: Spark then knows their size, and sends them to the pages if it can.
    parts = stored(parts, "parts")
    known = boilerplate(pages, site, text, ratio, least).join(parts, "site", "left")
    known = known.select("site", "boilerplate", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    known = stored(known, "lines")
    dealt = own.join(parts, "site", "left").withColumn("part", F.pmod("place", F.coalesce("parts", F.lit(1))).cast("int"))

    whole = F.col("page").getField(text)
    lines = _lines(whole.cast("string"))
    gone = dealt.join(known, ["site", "part"], "left").select("page", F.array_intersect(F.transform(lines, _digest), F.coalesce("boilerplate", F.array().cast("array<bigint>"))).alias("gone"))
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("gone", _digest(line)), F.lit(False)))
    some = F.coalesce(F.size("gone") > 0, F.lit(False))
    n_lines = F.when(whole.isNull(), 0).otherwise(F.size(lines))
    cleaned = F.when(some, F.array_join(kept, "\n")).otherwise(whole)
    rest = (cleaned.alias(c) if c == text else F.col("page").getField(c).alias(c) for c in pages.columns if c not in ("n_lines", "n_dropped"))
    return gone.select(*rest, n_lines.alias("n_lines"), F.when(some, n_lines - F.size(kept)).otherwise(0).alias("n_dropped"))
