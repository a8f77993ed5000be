import random
import re

from laneflow.llm import licences
from tests.llm.rows import SCHEMA


def bigrams(text):
    tokens = re.findall(r"[a-z0-9]+", text.lower())
    return list(zip(tokens, tokens[1:]))


def test_planted_licences_are_found(spark):
    rng = random.Random(1)
    noise = ["lorem", "ipsum", "the", "License", "under", "of", "copy"]
    rows, expected = [], {}
    for name, texts in licences.TEMPLATES.items():
        for text in texts:
            before = " ".join(rng.choices(noise, k=rng.choice([0, 3, 300])))
            after = " ".join(rng.choices(noise, k=rng.choice([0, 50])))
            rows.append((len(rows), f"{before}\n{text.upper()}\n{after}", None, None, 0))
            expected[len(rows) - 1] = name
    rows += [(900 + i, t, None, None, 0) for i, t in enumerate([None, "", "License", "the licence of the copy " * 99])]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as licence")
    found = licences.licences(df).collect()
    best = {r.doc_id: r for r in sorted(found, key=lambda r: r.n_words)}
    assert {i: r.licence for i, r in best.items()} == expected


def test_dice_matches_a_plain_comparison(spark):
    text = "We say: this work is licensed under a GNU General Public License, version 3, and no more"
    row, = licences.licences(spark.createDataFrame([(1, text, None, None, 0)], SCHEMA)).collect()
    template = set(bigrams("This work is licensed under the GNU General Public License, version 3."))
    tokens = re.findall(r"[a-z0-9]+", text.lower())
    passage = set(bigrams(" ".join(tokens[row.first_word:row.first_word + row.n_words])))
    dice = 2 * len(template & passage) / (len(template) + len(passage))
    assert row.dice < 1 and abs(row.dice - dice) < 1e-9


def test_no_licence_gets_the_name_of_a_relative(spark):
    texts = {"Licensed under the Apache License, Version 1.1.": ["Apache-1.1"],
             "Licensed under the Eclipse Public License, version 3.0.": [],
             "Licensed under the Mozilla Public License, Version 2.0.": ["MPL-2.0"],
             "SPDX-License-Identifier: MIT": ["MIT"],
             "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
             "SPDX-License-Identifier: Made-Up": [],
             "This work is licensed under the GNU Free Documentation License, version 1.2.": ["GFDL-1.2"],
             "This work is licensed under the GNU General Public License, version 7.": []}
    df = spark.createDataFrame([(i, text, None, None, 0) for i, text in enumerate(texts)], SCHEMA)
    found = licences.licences(df).collect()
    assert [[r.licence for r in found if r.doc_id == i] for i in range(len(texts))] == list(texts.values())


def test_notice_with_a_changed_word_is_still_found(spark):
    text = licences.TEMPLATES["MIT"][-1].replace("hereby", "herewith")
    row, = licences.licences(spark.createDataFrame([(1, text, None, None, 0)], SCHEMA)).collect()
    assert row.licence == "MIT" and 0.9 < row.dice < 1


def test_every_passage_of_a_text_is_found(spark):
    mit, bsd, gpl = (licences.TEMPLATES[name][-1] for name in ("MIT", "BSD-2-Clause", "GPL-2.0"))
    parts = [("MIT", mit), ("BSD-2-Clause", bsd), ("MIT", mit), ("GPL-2.0", gpl), ("MIT", mit), ("MIT", mit)]
    text = "\n".join(f"Part {i} of this made-up product\n{part}" for i, (_, part) in enumerate(parts))
    found = licences.licences(spark.createDataFrame([(1, text, None, None, 0)], SCHEMA)).collect()
    assert [r.licence for r in sorted(found, key=lambda r: r.first_word)] == [name for name, _ in parts]


def test_versions_and_relatives_are_told_apart(spark):
    texts = {"GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
             "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
             "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
             "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
             "CC-BY-3.0": "Licensed under CC BY 3.0."}
    df = spark.createDataFrame([(i, text, None, None, 0) for i, text in enumerate(texts.values())], SCHEMA)
    found = licences.licences(df).collect()
    assert [r.licence for r in sorted(found, key=lambda r: r.doc_id)] == list(texts)


def test_own_templates(spark):
    df = spark.createDataFrame([(1, "Use it as the house rules say, dear guest", None, None, 0)], SCHEMA)
    row, = licences.licences(df, {"house": ["Use it as the house rules say"]}).collect()
    assert (row.licence, row.dice, row.first_word, row.n_words) == ("house", 1.0, 0, 7)


def test_empty_table(spark):
    assert licences.licences(spark.createDataFrame([], SCHEMA)).collect() == []
