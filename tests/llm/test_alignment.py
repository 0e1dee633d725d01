"""Token correspondence against a version that follows the definition; all texts are made up for the test."""

import hashlib
import random
from collections import Counter

import pytest

from tickloom.llm import alignment
from tickloom.llm.tokens import tokenizer_path

PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def expected(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left, right = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    left.encode_special_tokens = True
    docs, holds = [], Counter()
    for text in texts:
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        a_bytes = [alignment.byte_level_bytes(left.id_to_token(i)) for i in a]
        b_bytes = [alignment.piece_bytes(right.id_to_piece(i)) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            docs.append(([], []))
            continue
        a_ends = [sum(map(len, a_bytes[: k + 1])) for k in range(len(a))]
        b_ends = [sum(map(len, b_bytes[: k + 1])) for k in range(len(b))]
        cuts, groups, low = sorted(set(a_ends) & set(b_ends)), [], 0
        for high in cuts:
            groups.append(([i for i, e in zip(a, a_ends) if low < e <= high], [i for i, e in zip(b, b_ends) if low < e <= high]))
            low = high
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        holds.update(set(links))
        docs.append((groups, links))
    best = Counter()
    for (x, _), n in holds.items():
        best[x] = max(best[x], n)
    out = []
    for groups, links in docs:
        said = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in groups)
        out.append((
            sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), len(links),
            sum(holds[link] == best[link[0]] for link in links), sum(holds[link] for link in links), hashlib.sha256(said.encode()).hexdigest() if groups else "",
        ))
    return out


@pytest.fixture(scope="module")
def made():
    rng = random.Random(3)
    parts = [" ", " ", " ", " ", "\n", "\t", " ", "the", "house", "Unglaublichkeit", "tokenisation", "aaaa", "=====", "中文", "été", "é", "\U0001f600", "12345", "don't", "<|endoftext|>", "<s>", "<0x41>", "½", "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)]
    plain = [" ".join(rng.choices(parts[7:], k=rng.randint(1, 60))) for _ in range(150)]
    return [*texts, *plain, plain[0], plain[0], None, "", " ", "\n", "a▁b", "x" * 5_000, "word " * 4_000, "one\ntwo\nthree four"]


@pytest.mark.parametrize("chunk", [alignment.CHUNK, 500])
def test_alignment_matches_the_definition(spark, made, chunk):
    docs = spark.createDataFrame([(k, t, -1) for k, t in enumerate(made)], "doc_id long, text string, chunk int").repartition(3)
    got = alignment.token_alignment(docs, *PATHS, chunk).collect()
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got}
    assert found == dict(enumerate(expected(made))) and len(got) == len(made)


def test_no_documents(spark):
    assert alignment.token_alignment(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0


def test_texts_without_links(spark):
    got = alignment.token_alignment(spark.createDataFrame([(1, None), (1, ""), (None, "one")], "doc_id long, text string"), *PATHS).collect()
    assert sorted((r.doc_id or 0, r.n_links) for r in got) == [(0, 1), (1, 0), (1, 0)]
