import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from skyfold.llm import tokens
from skyfold.llm.packing import _cut, encode_documents, pack_documents, plan_packing
from tests.llm.rows import documents, odd_rows, prose


def test_every_token_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    rows = [r for r in odd_rows() if r[0] != 5] + [(100 + i, prose(i, 20 + 37 * i % 700)) for i in range(150)]
    pieces = pack_documents(encode_documents(documents(spark, rows))).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], dtype="<u4") for r in rows}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert by_doc.keys() == ids.keys()
    for doc_id, own in by_doc.items():
        at = 0
        for p in sorted(own, key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids[doc_id])
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[doc_id][p["start"] : at].tobytes())
        assert at == len(ids[doc_id])
    padded = 0
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 2048
        padded += at if at & (at - 1) == 0 else 2048
    assert padded <= 1.05 * sum(map(len, ids.values()))


def test_plan_covers_each_piece_once():
    plan = plan_packing({700: 10, 1200: 7, 1024: 3, 5: 90, 2047: 1, 0: 4})
    assert all(sum(k for _, k, _ in plan.pieces(n)) == n for n in (1, 5, 700, 2048, 5000))
    ranks = defaultdict(int)
    for size, first, end, each, _ in plan.slots:
        assert first == ranks[size] and (end - first) % each == 0
        ranks[size] = end


def test_cutting_frees_the_encoders():
    tokens.text_encoder(tokens.tokenizer_file())
    assert list(_cut(plan_packing({5: 1}))(iter([]))) == []
    assert not tokens._LOADED


def test_encoder_keeps_only_words_that_texts_share():
    texts = [f"common words and rare{'abcdefghij'[i]}{prose(i, 30)[:9]}x" for i in range(10)]
    encoder = tokens.TextEncoder(tokens.tokenizer_file(), cache_size=3)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, encoder.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(encoder.cache) == 3 and not any("rare" in word for word in encoder.cache)


def test_encoder_keeps_words_that_come_again_in_a_later_call():
    encoder = tokens.TextEncoder(tokens.tokenizer_file())
    for i, rare in enumerate(("abc", "def", "ghi")):
        encoder.encode([f"A recurring rare{rare} word."])
        assert (" recurring" in encoder.cache) == (i > 0)
    assert not any("rare" in word for word in encoder.cache)
