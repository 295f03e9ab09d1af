"""Licence texts and notices in documents, found by comparing windows of words with templates."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsync.session import fence

from .license_texts import TEXTS

DICE = 0.8
STRETCH = 1.25  # longest window, in lengths of the template
# Words that tell licences of nearly the same text apart, as version numbers do.
VARIANTS = frozenset("lesser library affero later sa nc nd sharealike noncommercial noderivatives noderivs endorse included appear".split())
TEMPLATE = "array<struct<license: string, pairs: array<string>, telling: array<string>, least: int, width: int>>"


def words(text: Column | str) -> Column:
    """Runs of letters and digits in lower case; the v of a version is a word of its own."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(v(?=\p{N})|[\p{L}\p{N}]+)"))


def template(license: str, text: str, dice: float) -> dict:
    """A text's distinct pairs of neighbouring words, those that must agree, and how many a window must share at least."""
    found = re.findall(r"v(?=\d)|[^\W_]+", text.lower())
    pairs = list(dict.fromkeys(map(" ".join, zip(found, found[1:]))))
    telling = [pair for pair in pairs if (last := pair.split()[1]) in VARIANTS or len(last) == 1 and last.isdigit()]
    return {"license": license, "pairs": pairs, "telling": telling, "least": ceil(len(pairs) * dice / (2 - dice) - 1e-9), "width": len(found) - 1}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def license_notices(documents: DataFrame, texts=TEXTS, dice: float = DICE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, license, dice, n_lines`` for each licence that passages of a document put it under.

    A passage and a template of m and n distinct word pairs, c of them in common, match if
    2c / (m + n) is ``dice`` or more, the passage has each pair of the template that ends in a
    version number or in one of ``VARIANTS``, and none of those words besides. Passages run across
    line breaks, begin and end with a shared pair and are up to ``STRETCH`` times as long as the
    template. Of passages that overlap, the one with most pairs in common counts. ``n_lines``
    counts the lines on which passages of a licence begin. Null and empty texts have none.
    """
    templates = [template(license, own, dice) for license, own in texts]
    known = F.from_json(F.lit(json.dumps(templates)), TEMPLATE)
    listed = ", ".join(f"'{pair}'" for pair in sorted({pair for t in templates for pair in t["pairs"]}))
    fewest = min(t["least"] for t in templates)

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), words(text).alias("words"))
    rows = rows.withColumn("pairs", F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b)))
    hits = F.expr(f"filter(transform(pairs, (pair, at) -> IF(pair IN ({listed}), struct(at, pair), NULL)), hit -> hit IS NOT NULL)")
    rows = fence(rows.select("doc_id", "text", "pairs", hits.alias("hits"))).where(F.size("hits") >= fewest)
    # A template can only match where the document has enough of its pairs anywhere.
    rows = rows.withColumn("distinct", F.array_distinct("hits.pair"))
    possible = F.filter(known, lambda t: F.size(F.array_intersect("distinct", t["pairs"])) >= t["least"])
    rows = fence(rows.select("doc_id", "text", "pairs", "hits", possible.alias("possible"))).where(F.size("possible") > 0)

    def passage(t: Column, own: Column) -> Column:
        """The passage of these hits, or null if it doesn't match."""
        first, last = own[0]["at"], F.element_at(own, -1)["at"]
        span = F.array_distinct(F.slice("pairs", first + 1, last - first + 1))
        common = F.array_distinct(own["pair"])
        score = 2 * F.size(common) / (F.size(span) + F.size(t["pairs"]))
        others = F.exists(F.array_except(span, t["pairs"]), lambda p: F.substring_index(p, " ", -1).isin(*VARIANTS) & ~F.array_contains(F.transform(t["telling"], lambda x: F.substring_index(x, " ", -1)), F.substring_index(p, " ", -1)))
        agrees = (F.size(F.array_except(t["telling"], common)) == 0) & ~others
        return F.when((score >= dice) & agrees, F.struct(F.size(common).alias("common"), score.alias("dice"), t["license"].alias("license"), first.alias("first"), last.alias("last")))

    def passages(t: Column) -> Column:
        """Matches of one template among all windows that begin with one of its pairs."""

        def of_hits(own: Column) -> Column:
            def windows(stretch: float) -> Column:
                width = F.ceil(t["width"] * stretch)
                full = lambda hit, i: F.coalesce(F.get(own, (i + t["least"] - 1).cast("int"))["at"] - hit["at"] < width, F.lit(False))
                within = lambda hit, i: F.when(full(hit, i), passage_of(F.filter(F.slice(own, i + 1, width.cast("int")), lambda h: h["at"] - hit["at"] < width)))
                return F.transform(own, within)

            passage_of = lambda chosen: _let(chosen, lambda c: passage(t, c))
            return F.filter(F.concat(windows(1.0), windows(STRETCH)), lambda m: m.isNotNull())

        return _let(F.filter("hits", lambda hit: F.array_contains(t["pairs"], hit["pair"])), of_hits)

    rows = fence(rows.select("doc_id", "text", F.flatten(F.transform("possible", passages)).alias("matches"))).where(F.size("matches") > 0)
    kind = "array<struct<common: int, dice: double, license: string, first: int, last: int>>"
    apart = lambda kept, m: F.when(F.exists(kept, lambda k: (k["first"] <= m["last"]) & (m["first"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(m)))
    best = F.aggregate(F.sort_array(F.col("matches").cast(kind), asc=False), F.array().cast(kind), apart)
    line_of_word = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.array_repeat(i, F.size(words(line)))))
    found = rows.select("doc_id", line_of_word.alias("lines"), F.explode(best).alias("m")).select("doc_id", "m.license", "m.dice", F.get("lines", F.col("m.first")).alias("line"))
    return found.groupBy("doc_id", "license").agg(F.max("dice").alias("dice"), F.countDistinct("line").alias("n_lines"))
