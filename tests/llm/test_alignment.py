import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from laneflow.llm import alignment
from tests.llm.rows import documents

DOCS = "doc_id long, text string, links int"
ODD = ["it's 12 o'clock  \n\n x\t", "<|endoftext|></s><s> <unk>", "▁ looks like a space", "ﬁ é é ½²　\xa0 \x85",
       "🙂🙂 汉字かな", "\x00\x01", " ", "   ", "a", "z" * 3000, " \n" * 500]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def spans(pieces):
    """Begin and end byte of every token."""
    at, found = 0, []
    for piece in pieces:
        found.append((at, at + len(piece)))
        at += len(piece)
    return found


def expected(rows, folder):
    """Alignment in plain Python, with all overlaps found by comparing spans."""
    a = Tokenizer.from_file(f"{folder}/{alignment.BYTE_BPE}")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECES}")
    byte_pieces = alignment.byte_tokenizer(f"{folder}/{alignment.BYTE_BPE}").pieces.to_pylist()
    found, counts = [], Counter()
    for doc_id, text, _ in rows:
        whole = b" " + (text or "").encode()
        ids_a = a.encode(whole.decode(), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        pieces_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                    for i, p in zip(ids_b, map(b.id_to_piece, ids_b))]
        pieces_a = [byte_pieces[i] for i in ids_a]
        if b"".join(pieces_a) != whole or b"".join(pieces_b) != whole:
            found.append((doc_id, [], [], [], []))
            continue
        spans_a, spans_b = spans(pieces_a), spans(pieces_b)
        links, first = [], 0
        for i, (begin, end) in enumerate(spans_a):
            while spans_b[first][1] <= begin:
                first += 1
            j = first
            while j < len(spans_b) and spans_b[j][0] < end:
                links.append((ids_a[i], ids_b[j]))
                j += 1
        common = sorted({end for _, end in spans_a} & {end for _, end in spans_b})
        groups, start = [], 0
        for stop in common:
            sides = [",".join(str(i) for i, (begin, _) in zip(ids, places) if start <= begin < stop)
                     for ids, places in ((ids_a, spans_a), (ids_b, spans_b))]
            groups.append("|".join(sides))
            start = stop
        counts.update(links)
        found.append((doc_id, ids_a, ids_b, groups, links))
    best = Counter()
    for (_, id_b), n in counts.items():
        best[id_b] = max(best[id_b], n)
    return Counter((doc_id, len(ids_a), len(ids_b), len(groups), len(links),
                    sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                   for doc_id, ids_a, ids_b, groups, links in found)


@pytest.mark.parametrize("block_bytes", [alignment.BLOCK_BYTES, 2000])
def test_equals_plain_python(spark, folder, block_bytes):
    texts = [text for _, text, *_ in documents(8, 60)] + ODD + ODD[:3]
    rows = [(i // 2 if i > 5 else None, text, 0) for i, text in enumerate(texts)]
    found = alignment.align(spark.createDataFrame(rows, DOCS).repartition(3), block_bytes=block_bytes)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    found = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert Counter(map(tuple, found.collect())) == expected(rows, folder)


def test_byte_pieces_match_the_tokenizer_file(folder):
    tokenizer = Tokenizer.from_file(f"{folder}/{alignment.BYTE_BPE}")
    pieces = alignment.byte_tokenizer(f"{folder}/{alignment.BYTE_BPE}").pieces.to_pylist()
    plain = [i for i, piece in enumerate(pieces) if piece.isascii()]
    assert len(plain) > 40_000
    assert all(ByteLevel().decode([tokenizer.id_to_token(i)]) == pieces[i].decode() for i in plain)


def test_no_documents(spark):
    assert alignment.align(spark.createDataFrame([], DOCS)).collect() == []
    rows = alignment.align(spark.createDataFrame([(1, None, 0), (2, "", 0)], DOCS)).collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 0, 0, 0, "", 0, 0), (2, 0, 0, 0, 0, "", 0, 0)]
