"""Test the transducer against the SentencePiece library, and encode/decode round trips in Spark."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stayweave.llm.tokens import DEFAULT_MODEL, decode, encode
from stayweave.llm.transducer import Transducer
from tests.llm.support import generate_words, table, text
from tests.support import plan_of, collect_sorted_rows

TEXT_WITHOUT_SPACES = st.text("aest ", min_size=70, max_size=200).map(
    lambda value: value.replace(" ", "in")
)
TEXTS = st.lists(
    st.text(max_size=40)
    | st.text("aeinst  \n.é▁日本😀1", max_size=60)
    | TEXT_WITHOUT_SPACES,
    max_size=5,
)

# Synthetic user-defined symbols: one is a prefix of another, two overlap, and normalisation would rewrite most.
SYMBOLS = ["<Turn>", "<Turn>Ａ", "\n\n", "aeaA", "Aea", "▁▁▁ﬁ", f"<{'Long' * 20}>"]
NORMALISATION_FRAGMENTS = [
    *"aeAＡﬁ①½¨İß㍿ｶﾞ\u0301\u0323\u1100\u1161\u11a8\u200b\u3000\0\x01\t\n ▁",
    "  ",
    "the",
    *SYMBOLS,
]
UNNORMALISED_TEXTS = st.lists(
    st.lists(st.sampled_from(NORMALISATION_FRAGMENTS), max_size=30).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def both(model):
    return Transducer(model), SentencePieceProcessor(model_proto=model)


@given(texts=TEXTS)
def test_encode_and_decode_match_sentencepiece(both, texts):
    transducer, reference = both
    ids = transducer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference.encode, texts))
    assert transducer.decode(ids).to_pylist() == list(
        map(reference.decode, ids.to_pylist())
    )


@pytest.fixture(
    scope="module",
    params=[
        ("nmt_nfkc", True, []),
        ("nfkc", False, SYMBOLS),
        ("nmt_nfkc_cf", True, SYMBOLS),
    ],
    ids=lambda variant: variant[0],
)
def both_with_rules(model, request):
    rule_name, collapse_whitespace, symbols = request.param
    model_proto = ModelProto.FromString(model)
    normaliser_proto = ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
    )
    model_proto.normalizer_spec.precompiled_charsmap = (
        normaliser_proto.normalizer_spec.precompiled_charsmap
    )
    model_proto.normalizer_spec.remove_extra_whitespaces = collapse_whitespace
    for symbol in symbols:
        model_proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    serialised = model_proto.SerializeToString()
    return Transducer(serialised), SentencePieceProcessor(model_proto=serialised)


@given(texts=UNNORMALISED_TEXTS | TEXTS)
def test_normalisation_rules_and_user_defined_symbols_match_sentencepiece(
    both_with_rules, texts
):
    transducer, reference = both_with_rules
    assert reference.encode("ﬁ①") == reference.encode("fi1")
    ids = transducer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference.encode, texts))
    assert transducer.decode(ids).to_pylist() == list(
        map(reference.decode, ids.to_pylist())
    )


def test_unigram_model_picks_most_likely_segmentation_and_collapses_whitespace(model):
    # The pieces and their scores are synthetic.
    unigram = ModelProto.FromString(model)
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    unigram.normalizer_spec.remove_extra_whitespaces = True
    del unigram.pieces[259:]
    scores = {
        "▁": -2,
        "a": -3.1,
        "b": -3.3,
        "c": -7,
        "ab": -4,
        "bc": -4.5,
        "abc": -12,
        "▁a": -9,
    }
    for piece, score in scores.items():
        unigram.pieces.add(piece=piece, score=score)
    texts = ["abc", "  ab   abcab c ", "aébc", "abc" * 50, " ", ""]
    serialised = unigram.SerializeToString()
    reference = SentencePieceProcessor(model_proto=serialised)
    assert reference.encode("abc", out_type=str) == ["▁", "a", "bc"]
    assert Transducer(serialised).encode(
        pa.array(texts)
    ).to_pylist() == reference.encode(texts)


def test_rejects_model_without_byte_fallback(model):
    unsupported_model = ModelProto.FromString(model)
    unsupported_model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        Transducer(unsupported_model.SerializeToString())


def test_decode_skips_control_ids_and_replaces_invalid_bytes(both):
    ids = pa.array(
        [[1, *both[1].encode("so"), None, 2], [3 + 0xFF], [], None],
        pa.list_(pa.int32()),
    )
    assert both[0].decode(ids).to_pylist() == ["so", "�", "", None]


def test_edge_case_rows_round_trip_without_shuffle(spark, both):
    texts = [
        None,
        "",
        " ",
        "<s> twice",
        "<s> twice",
        " " * 3000,
        text(generate_words(1, 300_000)),
        "a\0\r\n𠀀",
        "a▁b",
    ]
    documents = table(spark, [(None, value) for value in texts]).withColumnRenamed(
        "count", "token_ids"
    )
    encoded = encode(documents, verify=True)
    assert "Exchange" not in plan_of(encoded) and encode(documents.limit(0)).isEmpty()
    rows = encoded.collect()
    assert sorted(str(row.text) for row in rows) == sorted(map(str, texts))
    for row in rows:
        assert row.token_ids == (None if row.text is None else both[1].encode(row.text))
        assert (row.n_tokens, row.round_trip) == (
            len(row.token_ids or []),
            row.text != "a▁b",
        )
    assert collect_sorted_rows(decode(encoded), "text") == collect_sorted_rows(
        documents.select("text").replace("a▁b", "a b")
    )
