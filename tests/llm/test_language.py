import random

import numpy as np

from laneflow.llm import language
from tests.llm.rows import SCHEMA

# Invented languages: words are built from the syllables of each.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "öd", "tz"], "cc": ["ción", "ado", "ll", "ez"]}


def sentence(lang, rng, n=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)).capitalize()


def labelled(rng, n=60):
    return [(i, sentence(lang := rng.choice(list(SYLLABLES)), rng), lang, None, 0) for i in range(n)]


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(5)
    parsers = language.learn(spark.createDataFrame(labelled(rng), SCHEMA))
    tests = [(i, sentence(lang, rng, n), lang, None, 0)
             for i, (lang, n) in enumerate((lang, n) for lang in SYLLABLES for n in (5, 40, 900))]
    odd = [(100, None, "aa", None, 0), (101, "", "aa", None, 0), (102, "12 !? 3", "aa", None, 0)]
    df = spark.createDataFrame(tests + odd, SCHEMA).selectExpr("*", "'mine' as score")
    got = {r.doc_id: r for r in language.identify(df, parsers).collect()}
    assert len(got) == len(tests) + len(odd)
    for doc_id, _, lang, *_ in tests:
        assert got[doc_id].lang_pred == lang
        assert 0 < got[doc_id].score <= 1
    assert {(got[i].lang_pred, got[i].score) for i in (100, 101, 102)} == {("und", 0.0)}


def test_without_labels_everything_is_unknown(spark):
    df = spark.createDataFrame([(1, "some text", None, None, 0)], SCHEMA)
    parsers = language.learn(df)
    assert [r.lang_pred for r in language.identify(df, parsers).collect()] == ["und"]
    assert language.identify(df.limit(0), parsers).collect() == []


def test_labels_of_tiny_texts_do_not_win(spark):
    rng = random.Random(8)
    rare = [(900, "", "a0", None, 0), (901, "12 !", "a1", None, 0), (902, "Ok", "a2", None, 0),
            (903, "", "und", None, 0), (904, "tu", "und", None, 0)]
    parsers = language.learn(spark.createDataFrame(labelled(rng) + rare, SCHEMA))
    tests = [(i, sentence(lang, rng, 20), lang, None, 0) for i, lang in enumerate(list(SYLLABLES) * 5)]
    found = language.identify(spark.createDataFrame(tests, SCHEMA), parsers).collect()
    assert [(r.doc_id, r.lang_pred) for r in found] == [(r.doc_id, r.lang) for r in found]


def test_every_language_is_learned_in_groups(spark, monkeypatch):
    rng = random.Random(4)
    rows = labelled(rng)
    tests = [(i, sentence(lang, rng, 20), None, None, 0) for i, lang in enumerate(list(SYLLABLES) * 3)]
    tests.append((99, "12 !", None, None, 0))
    parsers = language.stored(language.learn(spark.createDataFrame(rows, SCHEMA)), "parsers")
    df = spark.createDataFrame(tests, SCHEMA)
    at_once = sorted(language.identify(df, parsers).collect())
    assert [r.lang_pred for r in at_once] == list(SYLLABLES) * 3 + ["und"]
    for size in (1, 2):
        monkeypatch.setattr(language, "GROUP", size)
        assert sorted(language.identify(df, parsers).collect()) == at_once


def test_more_languages_than_a_group_holds(spark):
    letters = [chr(0x4E00 + i) for i in range(70)]
    df = spark.createDataFrame([(i, f"{c}{c} {c}", f"l{i:02}", None, 0) for i, c in enumerate(letters)], SCHEMA)
    found = language.identify(df, language.learn(df)).collect()
    assert len(found) == 70 and all(r.lang_pred == r.lang for r in found)


def greedy_phrases(sample, text):
    """Phrases of the longest-match parsing, by substring search."""
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        phrases, at = phrases + 1, end
    return phrases


def test_phrases_match_substring_search():
    import pandas as pd

    rng = random.Random(2)
    for _ in range(30):
        sample = "".join(rng.choices("abc ", k=rng.randint(1, 60)))
        row = language._learn(pd.DataFrame({"lang": ["x"], "rank": [1], "text": [sample]})).iloc[0]
        parser = language._Parser(*row)
        folded = "".join(chr(c) if c else " " for c in np.append(language.letters(sample), 0))
        text = "".join(rng.choices("abcd ", k=rng.randint(1, 80)))
        codes = "".join(chr(c) if c else " " for c in language.letters(text))
        blocks, lengths, owner, _ = language._cut([text])
        assert parser.phrases(blocks, lengths)[0].sum() == greedy_phrases(folded, codes)


def test_sampled_texts_are_learned_whole(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(language, "SAMPLE_LETTERS", 12)
    texts = ["abcdefgh", "ijklmnop", "qrs", "t" * 40]
    sample = pd.DataFrame({"lang": "x", "rank": range(4), "text": texts})
    assert language._learn(sample).iloc[0].letters == len("abcdefgh ")
    assert language._learn(sample[1:]).iloc[0].letters == len("ijklmnop ")
    assert language._learn(sample[3:]).iloc[0].letters == 41
