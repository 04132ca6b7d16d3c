import io
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from carelens.llm import token_files
from carelens.llm.jobs import tokenizer_json
from llm.corpus import SCHEMA, clashing, corpus


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = np.frombuffer(token_files.pack(ids, bits), np.uint8)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, 1001, bits) == ids).all()


def test_random_access(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, 5000, n).astype(np.uint32) for n in (0, 1, 250, 99, 1, 0, 730, 20)]
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, 13)
    for i, ids in enumerate(docs):
        writer.add(10 * i, ids)
    writer.close()
    (tmp_path / "x.tokens").write_bytes(out.getvalue())
    file = token_files.TokenFile(str(tmp_path / "x.tokens"))
    for i in (6, 0, 2, 7, 5, 1, 3, 4):
        assert (file.document(i) == docs[i]).all()
    assert (file.ids(120, 555) == np.concatenate(docs)[120:555]).all()


def test_files_hold_the_ids_of_whole_texts(spark):
    rows = corpus() + [(9999, "A|b | C|D ΣΑΣ ΣΑΣ, don't", "", ""),
                      (9998, "a <|EndOfText|> b <|endoftext|> c<|endoftext|>d", "", ""), (1, "first", "", "")]
    docs = clashing(spark.createDataFrame(rows, SCHEMA)).repartition(4)
    definition = tokenizer_json()
    tokenizer, start = Tokenizer.from_str(definition), 0
    want = {}
    for doc, body, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array(tokenizer.encode(body or "", add_special_tokens=False).ids + [1], "<u4")
        want[doc] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for by_word in (False, True):
        found = token_files.read_tokens(token_files.write_tokens(docs, definition, 1, by_word))
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == want
    none = token_files.write_tokens(docs.limit(0), definition, 1)
    assert token_files.read_tokens(none).count() == 0
