"""Test piece encoding against the sentencepiece library, using the provided model and variants of its settings."""

import random
from collections import Counter
from importlib import resources
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from meterline.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from meterline.llm.queries import SENTENCEPIECE_MODEL_FILE, tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text

# Whitespace variants, unknown characters, and characters that normalization composes, expands or folds.
FRAGMENTS = [*"ab  ▁\n\téﬁＡ😀漢​\x00　¨각", "é", "ｶﾞ", "a\x01", "<s>", "the", "12"]


def _write_model_variant(
    output_dir: Path,
    use_character_map: bool,
    remove_extra_whitespaces: bool,
    byte_fallback: bool,
) -> str:
    model = ModelProto.FromString(
        Path(tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    )
    if use_character_map:
        character_map_path = (
            resources.files("sentencepiece") / "package_data" / "nmt_nfkc.bin"
        )
        model.normalizer_spec.precompiled_charsmap = character_map_path.read_bytes()
    model.normalizer_spec.remove_extra_whitespaces = remove_extra_whitespaces
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
        model.pieces.add(piece="Ａb", type=ModelProto.SentencePiece.USER_DEFINED)
    (output_dir / "variant.model").write_bytes(model.SerializeToString())
    return str(output_dir / "variant.model")


@pytest.mark.parametrize(
    "rules",
    [
        (False, False, True),
        (False, True, True),
        (True, False, True),
        (True, True, True),
        (True, True, False),
    ],
)
def test_ids_spans_and_decoded_text_match_sentencepiece(tmp_path, rules):
    rng = random.Random(0)
    path = _write_model_variant(tmp_path, *rules)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1_000)]
    model = SentencePieceModel(path)
    reference = SentencePieceProcessor(model_file=path)
    encoded = model.encode(pa.array(texts), with_marks=False)
    for text, encoding, decoded in zip(
        texts, encoded.to_pylist(), model.decode(encoded.field("ids")).to_pylist()
    ):
        assert list(zip(*encoding.values())) == [
            (p.id, p.begin, p.end) for p in reference.encode_as_proto(text).pieces
        ]
        assert decoded == reference.decode(encoding["ids"])


def test_spans_refer_to_original_text_after_normalization(tmp_path):
    text = "  ﬁrst 　 Ｔｈｅ  "
    (encoding,) = (
        SentencePieceModel(_write_model_variant(tmp_path, True, True, True))
        .encode(pa.array([text]))
        .to_pylist()
    )
    source_spans = [
        text.encode()[begin:end].decode()
        for begin, end in zip(encoding["begins"], encoding["ends"])
    ]
    assert source_spans == ["", "ﬁrst", " 　 Ｔｈｅ", ""]


def test_edge_case_and_long_documents_round_trip(spark):
    path = tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    model = SentencePieceModel(path)
    reference = SentencePieceProcessor(model_file=path)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text(random.Random(0), 100_000)),
        (2, "x" * 50_000),
    ]
    actual = decode_pieces(
        encode_pieces(create_documents_df(spark, rows), model), model
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        text = row.text or ""
        assert row.pieces.ids == reference.encode(text, add_bos=True, add_eos=True)
        assert row.decoded == text.replace("▁", " ")
        assert row.pieces.begins == [0, *row.pieces.ends[:-1]] and row.pieces.ends[
            -1
        ] == len(text.encode())
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_decode_handles_null_and_out_of_range_ids():
    model = SentencePieceModel(tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    decoded = model.decode(
        pa.array([None, [], [0], [None], [-5], [10**6]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == ["", "", *[" ⁇ "] * 4]
