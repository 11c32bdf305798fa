import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from seasonflow.llm.token_counts import ChunkCounter, count_tokens


@pytest.fixture(scope="module")
def model(tokenizers):
    return os.path.join(tokenizers, "piece_bpe_32k.model")


def test_chunks_count_like_the_whole_text(model):
    whole = SentencePieceProcessor(model_file=model)
    rnd = random.Random(5)
    texts = ["x" * 5000, "日本語のテキスト" * 300, "🙂é" * 700, " " * 3000, "aa aaa" * 900, "=-" * 2500, "\n\n \t" * 800]
    texts += ["".join(rnd.choices(pool, k=4000)) for pool in ("ab ▁\n\0é🙂", "abcdefgh", "the in on at . ,", "0123456789")]
    for chunk, overlap in ((300, 8), (64, 3), (1000, 100)):
        counter = ChunkCounter(model, chunk, overlap)
        for text in texts:
            assert counter.count(text) == len(whole.encode(text)), (text[:20], chunk)


def test_counts_by_document(documents, model):
    docs = documents((1, "Hello </s> world"), (2, None), (3, ""), (3, "é"), (4, "word " * 5000))
    got = {(r.doc_id, r.n_bytes): (r.n_tokens, r.over_limit) for r in count_tokens(docs, model).collect()}
    whole = SentencePieceProcessor(model_file=model)
    n = lambda text: len(whole.encode(text))
    long = n("word " * 5000)
    assert got == {
        (1, 16): (n("Hello </s> world"), False),
        (2, 0): (0, False),
        (3, 0): (0, False),
        (3, 2): (n("é"), False),
        (4, 25000): (long, long > 4096),
    }
    assert count_tokens(docs.filter("false"), model).count() == 0
