"""Token files: exact round trip against direct encoding."""

from __future__ import annotations

import os
import struct
import zlib

from tokenizers import Tokenizer

from starload.llm import token_files
from starload.session import new_work_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(rows, special_tokens=True):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = not special_tokens
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        out.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    return out


def written(spark, rows, **options):
    path = new_work_dir(spark, "tokens")
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, start string")
    token_files.write_token_files(docs.repartition(5), path, FILE, **options)
    return path


def test_round_trip_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 2_000)
    rows = [(i, f"text number {i} <|endoftext|> é😀\n\n" * (i % 40)) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "long " * 100_000), (None, "no id")]
    path = written(spark, rows)
    got = sorted(map(tuple, token_files.read_token_files(spark, path).collect()), key=lambda r: r[1])
    assert got == expected(rows)
    one = token_files.read_token_files(spark, path, doc_id=77).collect()
    assert [tuple(r) for r in one] == [r for r in got if r[0] == 77]


def test_words_encoded_alone_give_the_ids_of_whole_texts():
    with open(FILE, encoding="utf-8") as f:
        definition = f.read()
    texts = ["a  b", " a   b ", "x \n y\n\n  z", "\u00a0 a\u3000 b \u3000c", "it's  'll <|endoftext|> <|endoftext|>", "1 2  \t3", " ", "",
             "\x1c a\x1c \x85 b", "w" * 100 + " é é  é", "a\r\n b \r\n"]
    whole = token_files._encoded(texts, definition, "<u2")
    assert token_files._serialised(texts, definition, "<u2") == [ids + b"\0\0" for ids in whole]


def test_empty_and_tiny_tables(spark):
    assert token_files.read_token_files(spark, written(spark, [])).count() == 0
    assert [tuple(r) for r in token_files.read_token_files(spark, written(spark, [(5, None)])).collect()] == expected([(5, None)])


def test_names_of_special_tokens_can_be_ordinary_text(spark):
    rows = [(1, "a <|endoftext|> b"), (2, "<|endoftext|>c")]
    got = token_files.read_token_files(spark, written(spark, rows, special_tokens=False)).orderBy("start").collect()
    assert [tuple(r) for r in got] == expected(rows, special_tokens=False) != expected(rows)


def test_stored_order_follows_order_by(spark):
    got = token_files.read_token_files(spark, written(spark, [(1, "c"), (2, "a"), (3, "b")], order_by=["text"]))
    assert [r["doc_id"] for r in got.orderBy("start").collect()] == [2, 3, 1]
