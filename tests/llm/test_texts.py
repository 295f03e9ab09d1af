"""Encoding, page text, licences, languages, quality and fingerprints. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from fleetsync.llm import bpe, html_text, language_id, licenses, line_quality, lz_fingerprint
from fleetsync.session import read_table

ODD = [None, "", " ", "\n\n  x  y ", "<|endoftext|>", "É½ 12³", "a" * 4000 + " " * 500 + "ab" * 900, "it's we'LL 'd", "\U0001f600‍\U0001f600"]


def test_ids_are_those_of_tiktoken_and_decode_to_the_text(spark, ranks):
    import tiktoken

    own = bpe.Vocabulary(ranks)
    peer = tiktoken.Encoding("peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("abeèst 'T1.\n漢 ") for _ in range(rng.randrange(80))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, text string").select("n", bpe.encode("text", ranks).alias("ids"))
    for n, ids, decoded in rows.withColumn("back", bpe.decode("ids", ranks)).collect():
        assert ids == peer.encode_ordinary(texts[n] or "")
        assert bytes(decoded) == (texts[n] or "").encode()


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
<nav><ul><li><a href=1>Home</a></ul></nav><div class="cookie-notice">We use cookies for this long list of reasons.</div>
<div id="content"><article><header><h1>The &amp; title</h1></header><p>First <b>bold</b>\n words of a text<p>Short.
<div class="ad">Buy this</div><p class="notice">Gone<p>Last&nbsp;one, with some more words.<script>x("<p>no</p>")</script></article></div>
<section id="comments"><p>A reader says that this comment isn't part of it.</p></section><aside>More</aside>
<form><p>Name</p></form><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<nav>only a menu</nav>"), (5, "<p>cut &am")], "id int, html string")
    texts = {r.id: r.text for r in pages.select("id", html_text.extract_text("html").alias("text")).collect()}
    assert texts[1] == "The & title First bold words of a text Short. Last one, with some more words."
    assert texts[2] == texts[3] == texts[4] == "" and texts[5].startswith("cut")


def test_dense_lines_are_kept_where_there_is_no_article():
    body = "<p>" + "Many words of running text stand here. " * 6 + "</p>"
    links = "".join(f"<div><a href={i}>x{i}</a> <a href={i}>y</a></div>" for i in range(12))
    text = html_text.main_text(f"<body>{links}{body}{body}{links}</body>")
    assert text.count("running") == 12 and "x0" not in text and "x11" not in text


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body>{}</body></html>",
        "<html><head><title>T</title>{}</html>",
        "<body><form action=/><input type=hidden>{}</form></body>",
        "<body><div class='page with-sidebar'>{}</div></body>",
        "<body class=x><div class='has-comments'>{}<div class=comments><p>A reader says that this isn't part of it.</p></div></div></body>",
        "<body><div id=widget><p>Hi.</p>{}</div></body>",
    ],
)
def test_wrappers_and_open_heads_keep_their_text(page):
    long = "<p>" + "Many words of running text stand here. " * 6 + "</p>"
    text = html_text.main_text(page.format(f"{long}<p>7</p>{long}"))
    assert text.count("running") == 12 and "here. 7 Many" in text and "reader" not in text and "T " not in text


@pytest.mark.parametrize("element", ["article", "main"])
@pytest.mark.parametrize("beside", ["div class='cookie-notice'", "div id=sidebar", "form action=/", "section class=comments", "div id=comments><article", "div class=ad"])
def test_short_articles_stand_alone(element, beside):
    long, tag = "<p>" + "Many words of running text stand here. " * 20 + "</p>", beside.split()[0]
    around = f"<{beside}>{long}{long}</{tag}>"
    article = f"<{element}><h1>A title</h1><p>One short sentence about something.</p></{element}>"
    for body in (around + article, article + around, f"<div class=page>{article}{around}</div>"):
        assert html_text.main_text(f"<html><body>{body}</body></html>") == "A title One short sentence about something."


def test_license_notices(spark):
    texts = [
        "One line.\nReleased under the MIT license\nLicensed under the Apache License, version 2.0.\nreleased under the MIT License!",
        "Nothing is licensed here, under no license at all that anyone knows of.", None, "", "MIT",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license, r.n_lines) for r in licenses.license_notices(rows).collect()}
    assert found == {(0, "MIT", 2), (0, "Apache-2.0", 1)}


def test_licenses_across_lines_within_paragraphs_and_by_variant(spark):
    import textwrap

    from fleetsync.llm import license_texts as own

    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = own.BSD_GRANT + " 1." + own.BSD_CONDITIONS.replace(". Redis", ". 2. Redis")
    cases = [
        ("Copyright 2020 A. Person\n\n" + own.MIT_GRANT + own.MIT_CONDITION + own.MIT_WARRANTY, {"MIT"}),
        (gnu.format("General", 3), {"GPL-3.0-or-later"}),
        (gnu.format("General", 2), {"GPL-2.0-or-later"}),
        (gnu.format("Lesser General", 3), {"LGPL-3.0-or-later"}),
        (bsd + own.BSD_WARRANTY, {"BSD-2-Clause"}),
        (bsd + own.BSD_NAMES + own.BSD_WARRANTY, {"BSD-3-Clause"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", {"LGPL-3.0"}),
        ("This work is licensed under the GNU General Public License, version 7.", set()),
        ("We wrote this over many years and for many people. It is released under the MIT License. We hope that it helps others as well.", {"MIT"}),
        ("Licensed under CC BY-NC-SA 4.0.", {"CC-BY-NC-SA-4.0"}),
    ]
    rows = [(i, textwrap.fill(text, 70) if len(text) > 200 else text) for i, (text, _) in enumerate(cases)]
    found = {i: set() for i, _ in rows}
    for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r.doc_id].add(r.license)
        assert r.n_lines == 1
    assert found == {i: expected for i, (_, expected) in enumerate(cases)}


def test_languages_of_held_out_documents(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.01", "documents").withColumn("new", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language_id.fit_on(rows.where("NOT new"), per_language=60)
    found = rows.where("new").select("lang", language_id.identify("text", model).alias("f")).select("lang", "f.*").collect()
    assert sum(r.lang == r.language for r in found) >= 0.97 * len(found)
    assert sum(not r.accepted for r in found) <= 0.01 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 %",)], "text string").select(language_id.identify("text", model).alias("f")).collect()
    assert [tuple(r.f) for r in odd] == [("und", 0.0, False)] * 3


def test_texts_in_other_languages_are_rejected(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.1", "documents").where("lang IS NOT NULL AND length(text) > 200")
    rows = [(r.text, r.lang) for r in rows.where(F.crc32(F.col("doc_id").cast("string")) % 8 == 0).select("text", "lang").collect()]
    for other in sorted({lang for _, lang in rows}):
        model = language_id.fit([row for row in rows[::2] if row[1] != other])
        unknown = [model.identified(text)[2] for text, lang in rows[1::2] if lang == other]
        known = [model.identified(text)[2] for text, lang in rows[1::2] if lang != other]
        assert sum(unknown) <= 0.2 * len(unknown) and sum(known) >= 0.99 * len(known), (other, sum(unknown), len(unknown), sum(known), len(known))


def test_quality_of_held_out_documents(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    rows = read_table(spark, base, "documents").join(read_table(spark, base, "labels"), "doc_id").withColumn("new", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = line_quality.fit_on(rows.where("NOT new"), per_label=300)
    found = rows.where("new").select("quality", line_quality.quality("text", model).alias("score")).collect()
    assert sum((r.score >= line_quality.GOOD) == r.quality for r in found) >= 0.97 * len(found)
    assert max(model.score(text) for text in (None, "", " \n ")) < 0.1


def test_marginals_are_those_of_all_labellings():
    import itertools
    from math import exp

    import numpy as np

    text = "A first line.\nNOISE ### !!!\nand more\nA first line."
    rows, _ = line_quality.features(text)
    rng = random.Random(2)
    model = line_quality.QualityModel(tuple(rng.uniform(-1, 1) for _ in range(rows.shape[1])), ((0.7, -0.4), (0.2, 1.1)), 1.0, 0.0)
    odds, total, good = rows @ np.array(model.weights), 0.0, np.zeros(4)
    for labels in itertools.product((0, 1), repeat=4):
        weight = exp(sum(o * y for o, y in zip(odds, labels)) + sum(model.same[a][b] for a, b in zip(labels, labels[1:])))
        total, good = total + weight, good + weight * np.array(labels)
    assert model.good_lines(text)[0] == pytest.approx((good / total).tolist())


def test_models_of_empty_samples():
    assert language_id.fit([]).languages == ("und",)
    assert 0 <= line_quality.fit([]).score("text") <= 1


def test_fingerprints(spark):
    words = [f"word{i % 97}x{i % 31}" for i in range(900)]
    same, half, other = " ".join(words), " ".join(words[:450] + [f"Z{i}" for i in range(450)]), " ".join(f"#{i * i}" for i in range(900))
    near = lambda a, b: spark.createDataFrame([(a, b)], "a string, b string").select(
        lz_fingerprint.likeness(lz_fingerprint.fingerprint("a"), lz_fingerprint.fingerprint("b"))
    ).first()[0]
    assert near(same, same) == near(None, "") == 1.0
    assert near(same, other) < near(same, half) < 1.0
