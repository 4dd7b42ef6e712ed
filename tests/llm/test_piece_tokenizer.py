import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from wickline.llm.piece_model import build_tables
from wickline.llm.piece_tokenizer import PieceCodec, PieceTokenizer

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  ",
    "▁",
    "a▁▁b",
    "\n",
    "\0",
    "<s>",
    "<0x41>",
    "\ufffd",
    "😀𐍈",
    "e\u0301",
]


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(build_tables(model_path.read_bytes()))


def assert_matches_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()), add_marks=False)
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        library.decode(sequence) for sequence in ids.to_pylist()
    ]


def test_merge_tie_breaking_matches_sentencepiece(codec, library):
    runs = [
        unit * count
        for unit in (" ", "a", "-", "=", ".", "ab", " \n")
        for count in range(70)
    ]
    assert_matches_sentencepiece(
        codec, library, [*runs, *(f"x{run}the" for run in runs)]
    )


def test_vocabulary_and_random_piece_sequences_match_sentencepiece(codec, library):
    rng = random.Random(1)
    pieces = library.id_to_piece(list(range(library.vocab_size())))
    texts = ["".join(rng.choices(pieces, k=8)) for _ in range(30_000)]
    texts_without_spaces = [text.replace("▁", "") for text in texts]
    assert_matches_sentencepiece(
        codec, library, [*pieces, *texts, *texts_without_spaces]
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab ▁é\r"), min_size=1, max_size=30))
def test_arbitrary_texts_match_sentencepiece(codec, library, texts):
    assert_matches_sentencepiece(codec, library, texts)


@settings(deadline=None)
@given(st.lists(st.just(0) | st.integers(3, 300) | st.integers(3, 31_999)))
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, ids):
    ids = [1, *ids, 2]
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids)]


def test_encodes_and_decodes_columns_with_edge_case_and_long_texts(
    spark, model_path, library
):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(1, 200_000),
        "a" * 200_000,
    ]
    documents = with_conflicting_columns(
        spark.createDataFrame([(None, t) for t in texts], DOCUMENT_SCHEMA)
    )
    tokenizer = PieceTokenizer(spark, model_path)
    encoded_df = documents.select(tokenizer.encode(col("text")).alias("ids"))
    round_trip_df = encoded_df.select("ids", tokenizer.decode(col("ids")))
    expected = library.encode(
        [text or "" for text in texts], add_bos=True, add_eos=True
    )
    assert round_trip_df.collect() == [(ids, library.decode(ids)) for ids in expected]
    assert get_physical_plan(round_trip_df).count("with_codec(") == 1
    assert round_trip_df.where("false").collect() == []


def test_rejects_model_that_normalizes_whitespace(model_path):
    # The model's second-to-last field controls whether consecutive spaces are collapsed.
    model_bytes = model_path.read_bytes()
    with pytest.raises(ValueError, match="keep runs of spaces"):
        build_tables(model_bytes[:-3] + b"\x01" + model_bytes[-2:])
