"""Texts encoded part by part give the IDs of whole texts, and parts are learned once."""

from __future__ import annotations

import os

import pytest

from starload.llm import packing, token_files

# Made up: white space, punctuation, marks and letters that tokenizers treat in special ways.
ODD = ["a,b.\nC", "it's,'s 'll, don't.", "x̸≠,y é. á,b", "İ. Σ, ß;ß µ½²", "a\r\n\r\n b\t\tc \v d\f", "  ,　.  x",
       "\x01 a\x01,b \x1c,\x1c \x00", "1,234.5 a1-b2_c3", "<|endoftext|>,a <|endoftext|>.b", "—,a“b”…c", "", " ", "\n", "a  b   c  "]


@pytest.mark.parametrize(("encoder", "file", "kind"), [(packing.WordEncoder, "word_bpe_49k.json", "<u4"),
                                                       (token_files.WordIds, "byte_bpe_50k.json", "<u2")])
def test_parts_are_learned_once_and_give_the_ids_of_whole_texts(encoder, file, kind):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        definition = f.read()
    words = encoder(definition)
    assert words.encode(ODD) == token_files._encoded(ODD, definition, kind)
    words.encode(["so alpha, beta. gamma"])
    known = len(words.known)
    again = ["so beta, gamma. alpha, beta"]
    assert words.encode(again) == token_files._encoded(again, definition, kind)
    assert len(words.known) == known
