"""Stored tokens and packed pieces against whole-text encoding; all texts are made up for the test."""

import zlib
from array import array

from tokenizers import Tokenizer

from tickloom.llm import packing, token_files
from tickloom.llm.tokens import tokenizer_path

TEXTS = ["Two words", None, "", "HEPSİ, İ.", "  x y\n  z", "a <|endoftext|> b", "one two\n" * 90, "tab\there  twice", "Two words"]


def encoded(name, end_id):
    whole = Tokenizer.from_file(tokenizer_path(name))
    return [array("I", [*whole.encode(t or "", add_special_tokens=False).ids, end_id]) for t in TEXTS]


def test_stored_tokens_equal_whole_text_encoding(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    token_files.write_tokens(docs, tokenizer_path("word_bpe_49k.json"), str(tmp_path / "tokens"))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_documents(spark, str(tmp_path / "tokens")).collect()}
    start, want = 0, {}
    for k, ids in enumerate(encoded("word_bpe_49k.json", 2)):
        want[k] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == want


def test_pieces_equal_cuts_of_whole_text_encoding(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    got = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packing.packed_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=50).collect()}
    want = {}
    for k, ids in enumerate(encoded("byte_bpe_50k.json", 0)):
        start, piece = 0, 0
        while start < len(ids):
            length = (len(ids) - start) % 50 or 50  # only the first piece may be short
            want[k, piece] = (start, length, zlib.crc32(ids[start : start + length].tobytes()))
            start, piece = start + length, piece + 1
    assert got == want and max(piece for _, piece in got) > 2
