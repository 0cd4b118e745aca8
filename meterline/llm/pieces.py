"""SentencePiece encoding and decoding, with byte offsets that map each encoded piece to the original text.

Texts are normalised here with the model's precompiled character map, tracking the source offset of each byte. The
sentencepiece package only splits normalised words into pieces, once per distinct word. Piece lengths are then
mapped through the alignment to byte spans in the original text.
"""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from meterline.llm.arrays import binary_array, list_array, lengths_to_offsets
from meterline.llm.normalizer import (
    BEGIN,
    END,
    SPACE,
    SPACE_SYMBOL,
    CharacterMap,
    Normalizer,
)
from meterline.llm.tasks import ship_package, apply_text_udf
from meterline.llm.words import WordCache

_PIECES_SCHEMA = "struct<ids: array<int>, begins: array<int>, ends: array<int>>"
_Kind = ModelProto.SentencePiece


class SentencePieceModel:
    """A SentencePiece model that is read from file once and then broadcast. Its size scales with the vocabulary."""

    def __init__(self, path: str):
        self._serialized = Path(path).read_bytes()
        model = ModelProto.FromString(self._serialized)
        spec = model.normalizer_spec
        if model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError(
                f"{path}: only models that mark the start of words with {SPACE_SYMBOL} are supported"
            )
        verbatim_symbols = [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == _Kind.USER_DEFINED
        ]
        character_map = (
            CharacterMap(spec.precompiled_charsmap, verbatim_symbols)
            if spec.precompiled_charsmap
            else None
        )
        self._normalizer = Normalizer(
            character_map, spec.add_dummy_prefix, spec.remove_extra_whitespaces
        )

        piece_texts = [
            "?" if p.type == _Kind.BYTE else p.piece.replace(SPACE_SYMBOL, " ")
            for p in model.pieces
        ]
        self._piece_sizes = np.array(
            [len(piece_text.encode()) for piece_text in piece_texts], np.int32
        )
        has_multiword_pieces = any(
            " " in piece_text.lstrip(" ") for piece_text in piece_texts
        )
        self._splits_by_word = (
            model.trainer_spec.model_type == TrainerSpec.BPE
            and not has_multiword_pieces
        )

        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        self._without_rules = model.SerializeToString()

    def encode(self, texts: pa.Array, with_marks: bool = True) -> pa.StructArray:
        """Return the token ids and byte spans of each text, including the BOS and EOS ids if ``with_marks`` is set."""
        data, origin = self._normalizer.normalize(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_sentinel = data >= BEGIN
        is_space = (data == SPACE) & self._splits_by_word
        is_boundary[1:-1] = (
            is_sentinel[1:] | is_sentinel[:-1] | (is_space[1:] & ~is_space[:-1])
        )
        words = binary_array(np.flatnonzero(is_boundary), data).dictionary_encode()
        ids, sizes = (
            self._cache.look_up(words.dictionary)
            .take(words.indices)
            .flatten()
            .to_numpy()
            .reshape(-1, 2)
            .T
        )

        piece_starts = lengths_to_offsets(sizes)[:-1]
        sentinel_indices = np.searchsorted(piece_starts, np.flatnonzero(is_sentinel))
        begins = origin[piece_starts]
        ends = np.roll(begins, -1)
        ends[sentinel_indices] = begins[sentinel_indices]
        drop_indices = (
            sentinel_indices[ids[sentinel_indices] < 0]
            if with_marks
            else sentinel_indices
        )
        offsets = np.append(sentinel_indices[::2], len(ids))
        offsets -= np.searchsorted(drop_indices, offsets)
        columns = [
            list_array(offsets, np.delete(values, drop_indices))
            for values in (ids, begins, ends)
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "begins", "ends"])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Null lists are treated as empty; null and out-of-vocabulary ids map to UNK."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._piece_sizes)),
            flat_ids,
            self._decoder.unk_id(),
        )
        id_lists = np.split(
            flat_ids,
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())[1:],
        )[:-1]
        return pa.array(
            [
                self._decoder.decode(row_ids.tolist()) if len(row_ids) else ""
                for row_ids in id_lists
            ],
            pa.string(),
        )

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _splitter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._without_rules)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._split)

    def _split(self, words: pa.Array) -> pa.ListArray:
        """Split each normalised word into pieces and return their ids and byte sizes, interleaved."""
        splitter = self._splitter
        sentinel_ids = {
            bytes([BEGIN]): splitter.bos_id(),
            bytes([END]): splitter.eos_id(),
        }
        words = words.to_numpy(zero_copy_only=False).tolist()
        decoded_words = [
            "" if word in sentinel_ids else word.decode() for word in words
        ]
        ids_per_word = (
            splitter.encode(decoded_words, num_threads=1) if decoded_words else []
        )
        sentinel_indices = [
            words.index(sentinel) for sentinel in sentinel_ids if sentinel in words
        ]
        for word_idx in sentinel_indices:
            ids_per_word[word_idx] = [sentinel_ids[words[word_idx]]]
        id_lists = pa.array(ids_per_word, pa.list_(pa.int32()))
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        sizes = self._piece_sizes[ids]
        sizes[offsets[sentinel_indices]] = 1
        # An UNK piece takes the byte size of the text it replaces.
        for word_idx in np.unique(
            np.searchsorted(
                offsets, np.flatnonzero(ids == splitter.unk_id()), side="right"
            )
            - 1
        ):
            pieces = splitter.encode_as_pieces(decoded_words[word_idx])
            sizes[offsets[word_idx] : offsets[word_idx + 1]] = [
                len(p.replace(SPACE_SYMBOL, " ").encode()) for p in pieces
            ]
        return list_array(2 * offsets, np.column_stack([ids, sizes]).ravel())


def encode_pieces(
    docs_df: DataFrame, model: SentencePieceModel, with_marks: bool = True
) -> DataFrame:
    """Add a ``pieces`` struct with the token ``ids`` and the ``begins`` and ``ends`` of their UTF-8 byte spans.

    The ids match those of the sentencepiece package. Spans are contiguous and non-overlapping. If one character
    produces several pieces, the last gets its span and the others get empty spans, as do BOS and EOS. A null or
    empty text yields only the BOS and EOS ids, or no ids if ``with_marks`` is False.
    """
    ship_package(docs_df.sparkSession)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return docs_df.withColumn(
        "pieces",
        apply_text_udf(
            lambda texts: broadcast_model.value.encode(texts, with_marks),
            _PIECES_SCHEMA,
        ),
    )


def decode_pieces(
    df: DataFrame, model: SentencePieceModel, ids_col: str = "pieces.ids"
) -> DataFrame:
    """Add a ``decoded`` text column by applying ``SentencePieceModel.decode`` to the id lists in ``ids_col``."""
    ship_package(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_model.value.decode, batches)

    return df.withColumn("decoded", arrow_udf(decode, "string")(ids_col))
