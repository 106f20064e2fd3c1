import os
import random

import numpy as np
import tiktoken

from roadpulse.llm import byte_bpe, token_counts


def reference():
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    return tokens, tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_tiktoken():
    tokens, expected = reference()
    encoder, pick = byte_bpe.Encoder(tokens), random.Random(3)
    letters = [*"abcdeinorst", *" \n\t'.,-0179", *"éßñ漢あ🎉", "\u00a0", "\u2003", "\x85", "\x1c"]
    for _ in range(3000):
        text = "".join(pick.choices(letters, k=pick.randint(0, 40)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected.encode_ordinary(text), repr(text)


def test_decoding_returns_the_bytes_of_every_text(odd_docs, no_docs):
    rows = byte_bpe.decode(byte_bpe.encode(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)
    assert byte_bpe.encode(no_docs).columns == ["doc_id", "text", "lang", "score", "root", "token_ids"]
    assert byte_bpe.decode(byte_bpe.encode(no_docs)).count() == 0


def test_line_counts_add_up_to_the_whole_text(odd_docs, no_docs):
    whole = {r.doc_id: len(r.token_ids) // 4 for r in byte_bpe.encode(odd_docs).collect()}
    lines = token_counts.count_by_line(odd_docs.dropDuplicates(["doc_id"])).collect()
    counted = {i: sum(r.n_tokens for r in lines if r.doc_id == i) for i in whole}
    assert counted == whole
    assert token_counts.count_by_line(no_docs).count() == 0


def test_crossing_tokens_go_to_the_larger_part_and_to_the_first_of_equal_ones():
    section, crossing = token_counts.attribute(np.array([0, 2, 5, 7, 9]), np.array([0, 3, 6, 9]))
    assert section.tolist() == [0, 1, 1, 2]
    assert crossing.tolist() == [False, True, True, False]


def test_one_pass_equals_two(odd_docs):
    one = byte_bpe.encode_and_decode(odd_docs)
    two = byte_bpe.decode(byte_bpe.encode(odd_docs))
    assert one.columns == two.columns
    assert sorted(map(str, one.collect())) == sorted(map(str, two.collect()))
