from collections import Counter

from laneflow.llm import quality_rules
from tests.llm.rows import SCHEMA, documents, words


def repeat_words(tokens, n=8):
    windows = [tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(n)})


def test_measurements_match_plain_python(spark):
    data = documents(n=150)
    # Texts made up to repeat themselves: overlapping, touching and separate repeats.
    loop = " ".join(f"w{i}" for i in range(11))
    texts = ["x " * 50, f"{loop} {loop}", f"{loop} # {loop} a b {loop}", f"{loop}\n\n{loop}\n{loop} \n \n",
             "<a> $5 | 3% #* &", "NO!! WAY!! " * 12]
    data += [(1000 + i, t, None, None, 0) for i, t in enumerate(texts)]
    text_of = {d[0]: d[1] or "" for d in data}
    got = quality_rules.ledger(spark.createDataFrame(data, SCHEMA)).collect()
    assert len(got) == len(data)
    for row in got:
        text, tokens = text_of[row.doc_id], words(text_of[row.doc_id])
        lines = [line for line in text.split("\n") if words(line)]
        assert row.n_words == len(tokens)
        assert row.word_chars == sum(map(len, tokens))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == repeat_words(tokens), text[:200]
        assert bool(row.failed & 1) == (len(tokens) < 20)
        assert bool(row.failed & 2) == (100 * row.n_repeat_words > 30 * len(tokens))


def test_ablation_counts_match_the_ledger(spark):
    rows = quality_rules.ledger(spark.createDataFrame(documents(n=150), SCHEMA)).cache()
    failed = [r.failed for r in rows.collect()]
    for policy, names in quality_rules.POLICIES.items():
        mask = quality_rules.mask(policy)
        got = {r.rule: (r.failing, r.removed_alone) for r in quality_rules.ablation(rows, policy).collect()}
        bits = {name: 1 << i for i, (name, _) in enumerate(quality_rules.RULES) if name in names}
        assert got == {name: (sum(bool(f & bit) for f in failed), sum(f & mask == bit for f in failed))
                       for name, bit in bits.items()}
        assert rows.where(quality_rules.passes(policy)).count() == sum(f & mask == 0 for f in failed)


def test_empty_table(spark):
    assert quality_rules.ledger(spark.createDataFrame([], SCHEMA)).collect() == []
