"""Array-based SentencePiece BPE model for vectorized encoding and decoding of text batches.

Based on Kudo and Richardson, "SentencePiece: A simple and language independent subword tokenizer and detokenizer for
Neural Text Processing" (2018). The ``sentencepiece`` package is only used to parse the model file and to apply the
model's text normalization rules, if any.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from barloom.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    changes,
    flatten_to_bytes,
    counts_to_offsets,
    ranges,
)
from barloom.llm.piece_merges import MergeTable

SPACE_MARK = "▁"

_NUM_CODE_POINTS = 0x110000
# Python's surrogateescape decodes invalid UTF-8 bytes to these surrogates, whereas SentencePiece emits U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


def _read_model(model_file: str) -> ModelProto:
    model = ModelProto.FromString(Path(model_file).read_bytes())
    unsupported = {
        "another type than BPE": model.trainer_spec.model_type != TrainerSpec.BPE,
        "rules for decoded texts": model.denormalizer_spec.precompiled_charsmap,
        "unescaped spaces": not model.normalizer_spec.escape_whitespaces,
        "spaces as suffixes": model.trainer_spec.treat_whitespace_as_suffix,
        "unused pieces": any(piece.type == piece.UNUSED for piece in model.pieces),
    }
    if found := [feature for feature, is_present in unsupported.items() if is_present]:
        raise ValueError(
            f"the model in {model_file} is not supported: it has {', '.join(found)}"
        )
    return model


@dataclass(frozen=True)
class PieceEncoder:
    """Encodes texts as token ids.

    ``symbols`` maps each code point to its piece id or, if it has none, to the code point plus ``vocabulary_size``.
    A *word* is a span whose boundaries no piece can cross. Text is split into words wherever two adjacent characters
    are not adjacent in any piece, according to the adjacency matrix ``joins``, which is indexed through ``letters``.

    User-defined pieces, such as infilling sentinels, are never split or merged. ``stand_ins`` maps each one to a
    placeholder code point outside the Unicode range that never merges. ``byte_ids`` is None if byte fallback is
    disabled, and ``normalizer`` is None if the model has no normalization rules.
    """

    merges: MergeTable
    symbols: np.ndarray
    letters: np.ndarray
    joins: np.ndarray
    stand_ins: dict[str, int]
    byte_ids: np.ndarray | None
    normalizer: SentencePieceProcessor | None
    vocabulary_size: int
    adds_space: bool
    begin_id: int
    end_id: int
    unknown_id: int

    @classmethod
    def load(cls, model_file: str) -> PieceEncoder:
        model = _read_model(model_file)
        pieces = list(model.pieces)
        trainer_spec = model.trainer_spec
        all_ids = {piece.piece: piece_id for piece_id, piece in enumerate(pieces)}
        normal_ids = {
            piece.piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.type == piece.NORMAL
        }
        ranks = np.unique([-piece.score for piece in pieces], return_inverse=True)[
            1
        ].tolist()
        merges = [
            (
                normal_ids[text[:split]],
                normal_ids[text[split:]],
                ranks[piece_id],
                piece_id,
            )
            for text, piece_id in normal_ids.items()
            for split in range(1, len(text))
            if text[:split] in normal_ids and text[split:] in normal_ids
        ]
        char_pairs = {pair for text in normal_ids for pair in pairwise(text)}
        alphabet = sorted({character for pair in char_pairs for character in pair})
        if not normal_ids.keys() >= set(alphabet):
            raise ValueError(
                f"the model in {model_file} has pieces whose characters are no pieces"
            )

        user_pieces = sorted(
            (p.piece for p in pieces if p.type == p.USER_DEFINED), key=len, reverse=True
        )
        placeholders = {
            text: code_point
            for code_point, text in enumerate(user_pieces, _NUM_CODE_POINTS)
        }
        symbols = np.arange(_NUM_CODE_POINTS + len(placeholders), dtype=np.int32) + len(
            pieces
        )
        char_ids = {
            ord(text): piece_id
            for text, piece_id in normal_ids.items()
            if len(text) == 1
        }
        char_ids |= {
            code_point: all_ids[text] for text, code_point in placeholders.items()
        }
        symbols[list(char_ids)] = list(char_ids.values())
        char_indices = np.zeros(len(symbols), np.uint16)
        char_indices[list(map(ord, alphabet))] = np.arange(len(alphabet)) + 1
        adjacency = np.zeros((len(alphabet) + 1,) * 2, bool)
        for left, right in char_pairs:
            adjacency[char_indices[ord(left)], char_indices[ord(right)]] = True
        for table in (symbols, char_indices):
            table[ord(" ")] = table[ord(SPACE_MARK)]
        byte_ids = (
            np.int32([all_ids[f"<0x{byte:02X}>"] for byte in range(256)])
            if trainer_spec.byte_fallback
            else None
        )
        norm_spec = model.normalizer_spec
        needs_normalizer = (
            norm_spec.precompiled_charsmap or norm_spec.remove_extra_whitespaces
        )
        normalizer = (
            SentencePieceProcessor(model_proto=model.SerializeToString())
            if needs_normalizer
            else None
        )
        config = (
            len(pieces),
            norm_spec.add_dummy_prefix,
            trainer_spec.bos_id,
            trainer_spec.eos_id,
            trainer_spec.unk_id,
        )
        return cls(
            MergeTable.of(merges),
            symbols,
            char_indices,
            adjacency,
            placeholders,
            byte_ids,
            normalizer,
            *config,
        )

    def encode(
        self, texts: pa.Array, with_ends: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets. Nulls are treated as empty."""
        code_points, text_offsets = self._code_points(texts)
        is_boundary = np.ones(len(code_points) + 1, bool)
        char_indices = self.letters[code_points]
        is_boundary[1:-1] = ~self.joins[char_indices[:-1], char_indices[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        blocks = [
            *np.flatnonzero(changes(word_offsets[:-1] // (4 * CHUNK_BYTES))),
            len(word_offsets) - 1,
        ]
        chunks = [
            self._encode_words(code_points, word_offsets[start : stop + 1])
            for start, stop in pairwise(blocks)
        ]
        words = pa.chunked_array(chunks, pa.large_list(pa.int32())).combine_chunks()

        ids = words.values.to_numpy()
        offsets = words.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        if self.byte_ids is None:
            # Collapse consecutive unknown characters within a text into a single unknown token.
            keep_mask = np.append((ids != self.unknown_id) | changes(ids), True)
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = counts_to_offsets(keep_mask)[offsets]
        if not with_ends:
            return ids, offsets
        bos_eos_ids = np.tile([self.begin_id, self.end_id], len(texts))
        return np.insert(
            ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids
        ), offsets + 2 * np.arange(len(offsets))

    def _code_points(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Normalize ``texts`` and return their code points, including placeholders, and the per-text offsets."""
        if self.normalizer is not None:
            texts = pa.array(
                map(self.normalizer.normalize, texts.fill_null("").to_pylist()),
                pa.large_string(),
            )
        data, byte_offsets = flatten_to_bytes(texts)
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        if self.adds_space and self.normalizer is None:
            data = np.insert(data, byte_offsets[:-1][lengths > 0], ord(" "))
            lengths = lengths + (lengths > 0)
        joined = str(data, "utf-8")
        text_offsets = counts_to_offsets(lengths)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        if not self.stand_ins:
            return code_points, text_offsets

        pattern = re.compile("|".join(map(re.escape, self.stand_ins)))
        joined = joined.replace(" ", SPACE_MARK)
        code_points, keep_mask = code_points.copy(), np.ones(len(code_points), bool)
        for start, stop in pairwise(text_offsets.tolist()):
            for match in pattern.finditer(joined, start, stop):
                code_points[match.start()] = self.stand_ins[match[0]]
                keep_mask[match.start() + 1 : match.end()] = False
        return code_points[keep_mask], counts_to_offsets(keep_mask)[text_offsets]

    def _encode_words(self, chars: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return the token ids of each word delimited by ``bounds``, running BPE merges once per distinct word."""
        words = to_binary_array(
            chars[bounds[0] : bounds[-1]], chars.itemsize * (bounds - bounds[0])
        ).dictionary_encode()
        data, offsets = flatten_to_bytes(words.dictionary)
        tokens, offsets = self.merges.merge(
            self.symbols[data.view(chars.dtype)], offsets // chars.itemsize
        )

        if self.byte_ids is None:
            ids = np.where(tokens < self.vocabulary_size, tokens, self.unknown_id)
            return pa.LargeListArray.from_arrays(offsets, ids).take(words.indices)

        # Byte fallback: encode out-of-vocabulary (OOV) characters as their UTF-8 bytes.
        is_oov = tokens >= self.vocabulary_size
        id_counts = np.ones(len(tokens), np.int64)
        oov_chars = (tokens[is_oov] - self.vocabulary_size).astype(chars.dtype)
        id_counts[is_oov] += np.searchsorted([0x80, 0x800, 0x10000], oov_chars, "right")
        ids = np.repeat(tokens, id_counts)
        ids[ids >= self.vocabulary_size] = self.byte_ids[
            np.frombuffer(str(oov_chars, "utf-32-le").encode(), np.uint8)
        ]
        return pa.LargeListArray.from_arrays(
            counts_to_offsets(id_counts)[offsets], ids
        ).take(words.indices)


@dataclass(frozen=True)
class PieceDecoder:
    """Decodes token ids to texts.

    ``surfaces`` holds the bytes of each id, followed by a second set of entries used at the start of a text.
    ``is_blank`` flags the ids skipped when locating that start: control ids and spaces that the model trims.
    """

    surfaces: pa.Array
    is_blank: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> PieceDecoder:
        model = _read_model(model_file)

        def get_surface(piece: ModelProto.SentencePiece, prefix: str) -> bytes:
            if piece.type == piece.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            if piece.type in (piece.NORMAL, piece.USER_DEFINED):
                return (
                    piece.piece.removeprefix(prefix).replace(SPACE_MARK, " ").encode()
                )
            return (
                model.trainer_spec.unk_surface.encode()
                if piece.type == piece.UNKNOWN
                else b""
            )

        trim_spaces = model.normalizer_spec.remove_extra_whitespaces
        dummy_prefix = (
            SPACE_MARK if model.normalizer_spec.add_dummy_prefix or trim_spaces else ""
        )
        surfaces = [
            get_surface(piece, prefix)
            for prefix in ("", dummy_prefix)
            for piece in model.pieces
        ]
        is_blank = [
            piece.type == piece.CONTROL or (trim_spaces and piece.piece == SPACE_MARK)
            for piece in model.pieces
        ]
        return cls(pa.array(surfaces, pa.large_binary()), np.array(is_blank))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by ``offsets``. Sequences with an out-of-vocabulary id yield null."""
        is_oov = ids >= len(self.is_blank)
        indices = np.where(is_oov, 0, ids)
        non_blank = np.append(np.flatnonzero(~self.is_blank[indices]), len(ids))
        text_starts = non_blank[np.searchsorted(non_blank, offsets[:-1])]
        indices[
            ranges(
                offsets[:-1], np.minimum(text_starts + 1, offsets[1:]) - offsets[:-1]
            )
        ] += len(self.is_blank)
        data, byte_offsets = flatten_to_bytes(self.surfaces.take(indices))
        raw_texts = to_binary_array(data, byte_offsets[offsets])
        try:
            texts = raw_texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(
                text.as_py()
                .decode(errors="surrogateescape")
                .translate(_INVALID_BYTE_REPLACEMENTS)
                for text in raw_texts
            )
        return pc.if_else(
            np.diff(np.searchsorted(np.flatnonzero(is_oov), offsets)) == 0, texts, None
        )
