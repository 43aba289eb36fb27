import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyfold.llm.token_files import EliasFano, read_token_index, write_token_files
from skyfold.llm.tokens import text_encoder, tokenizer_file
from tests.llm.rows import documents, odd_rows, prose


@given(st.lists(st.integers(0, 5000), max_size=300))
def test_boundaries_come_back_whole_and_one_by_one(steps):
    values = np.cumsum(np.array(steps, dtype=np.int64))
    coded = EliasFano.encode(values)
    assert coded.decode().tolist() == values.tolist()
    assert [coded.select(i) for i in range(len(values))] == values.tolist()


@settings(deadline=None)  # the first call loads the tokenizer
@given(st.text(max_size=200))
def test_cached_pieces_give_the_tokenizer_s_own_ids(text):
    encoder = text_encoder(tokenizer_file())
    ids = np.frombuffer(encoder.encode([text])[0], dtype=encoder.dtype).tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_special_tokens_in_a_text_keep_their_ids():
    encoder = text_encoder(tokenizer_file())
    for text in ("<|endoftext|>", "a word.<|endoftext|> More, of<|endoftext|>it\n<|endoftext|>\nend <|endoftext|>"):
        ids = np.frombuffer(encoder.encode([text])[0], dtype=encoder.dtype).tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.count(encoder.tokenizer.token_to_id("<|endoftext|>")) == text.count("<|endoftext|>")


def test_files_hold_every_document_in_order(spark, tmp_path):
    rows = [r for r in odd_rows() if r[0] != 5] + [(50 - i, prose(i) + " <|endoftext|>") for i in range(20)]
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, rows), path, block_tokens=2000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_index(spark, path).collect())) == expected
