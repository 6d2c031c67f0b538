"""A SentencePiece model implemented as weighted finite-state transducers over the tropical semiring (min, +).

The input is composed with three automata, and the output labels of the shortest path are its token ids:

- the normaliser, which reads the output of the model's character map (see ``character_map``), adds the dummy prefix
  and replaces spaces with the word boundary marker;
- the lexicon, a trie whose accepting states emit a piece and return to the root. For an out-of-vocabulary symbol it
  emits the UTF-8 bytes, or the unknown id if the model has no byte fallback;
- for BPE models, the merge order: an acceptor whose state is the previous piece.

A unigram model weights each piece by its negative score. BPE scores are merge priorities, so the segmentation cannot be
found by summing them. However, a sequence of pieces is the BPE segmentation if and only if BPE would keep every
adjacent pair separate (Berglund et al. 2024, "Constructing a BPE Tokenization DFA"), so the acceptor gives those
transitions weight 0 and all others infinity. Composition is lazy: only states that the input reaches with a finite
weight are built.
"""

import re
from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from math import inf

import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2

from docketry.llm.character_map import longest_match_pattern
from docketry.llm.stretches import TEXT_START, split_into_segments

WORD_BOUNDARY_MARKER = "▁"

_TEXT_START = TEXT_START.decode(errors="surrogateescape")
_FALLBACK_PENALTY = 10.0
_USER_PIECE_SCORE = -0.1
_MAX_CACHED_ARCS = 1_000_000


@dataclass(frozen=True)
class SentencePieceModel:
    """A parsed model file: piece and byte ids, the decoded form of each id, and normalisation settings.

    Only learned pieces have ``scores``; the remaining ``ids`` are ``user_pieces``. ``byte_ids`` is empty without byte
    fallback, and ``character_map`` is empty for identity normalisation.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    unknown_id: int
    character_map: bytes
    is_bpe: bool
    dummy_prefix: bool
    squeeze_spaces: bool

    @property
    def user_pieces(self) -> list[str]:
        """User-defined pieces, such as special markers. They are neither normalised nor merged."""
        return [piece for piece in self.ids if piece not in self.scores]


def parse_model(model_bytes: bytes) -> SentencePieceModel:
    """Parse a BPE or unigram model. Raise ``ValueError`` if encoding would not match the SentencePiece library."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    trainer = proto.trainer_spec
    normaliser = proto.normalizer_spec
    piece_types = proto.SentencePiece
    unsupported = {
        "a type other than BPE or unigram": trainer.model_type
        not in (trainer.BPE, trainer.UNIGRAM),
        "no mark before words": trainer.treat_whitespace_as_suffix
        or not normaliser.escape_whitespaces,
        "a character map for decoding": proto.denormalizer_spec.precompiled_charsmap,
        "unused pieces": any(
            entry.type == piece_types.UNUSED for entry in proto.pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"Models with {' and '.join(reasons)} are not supported.")
    ids, byte_ids, surfaces = {}, {}, []
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type in (piece_types.NORMAL, piece_types.USER_DEFINED):
            ids[entry.piece] = piece_id
            surfaces.append(entry.piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
        elif entry.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(entry.piece[3:-1]))
            byte_ids[ord(surfaces[-1])] = piece_id
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
    return SentencePieceModel(
        ids=ids,
        scores={
            entry.piece: entry.score
            for entry in proto.pieces
            if entry.type == piece_types.NORMAL
        },
        byte_ids=byte_ids,
        surfaces=surfaces,
        unknown_id=[entry.type for entry in proto.pieces].index(piece_types.UNKNOWN),
        character_map=normaliser.precompiled_charsmap,
        is_bpe=trainer.model_type == trainer.BPE,
        dummy_prefix=normaliser.add_dummy_prefix,
        squeeze_spaces=normaliser.remove_extra_whitespaces,
    )


class Normaliser:
    """A deterministic transducer. Each state has one arc for a space and one that copies any other symbol."""

    _START, _WORD, _GAP = range(3)

    def __init__(self, model: SentencePieceModel) -> None:
        prefix = WORD_BOUNDARY_MARKER if model.dummy_prefix else ""
        self.before_symbol = {
            self._START: prefix,
            self._WORD: "",
            self._GAP: WORD_BOUNDARY_MARKER,
        }
        if model.squeeze_spaces:
            self.on_space = {
                self._START: ("", self._START),
                self._WORD: ("", self._GAP),
                self._GAP: ("", self._GAP),
            }
        else:
            self.on_space = {
                self._START: (prefix + WORD_BOUNDARY_MARKER, self._WORD),
                self._WORD: (WORD_BOUNDARY_MARKER, self._WORD),
            }

    def compose(self, segment: str) -> str:
        """Return the normalised form of a text segment. Every segment except a text's first follows a word."""
        state = self._START if segment.startswith(_TEXT_START) else self._WORD
        output = []
        for symbol in segment.removeprefix(_TEXT_START):
            emitted, state = (
                self.on_space[state]
                if symbol == " "
                else (self.before_symbol[state] + symbol, self._WORD)
            )
            output.append(emitted)
        return "".join(output)


class BpeAcceptor:
    """Accepts the piece sequences that BPE can produce. ``arcs`` caches the weights computed so far."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.scores, self.remembered = scores, 0
        self.arcs: dict[str, dict[str, float]] = {}
        self.histories: dict[str, list[tuple[float, str, str]]] = {}

    def weigh(self, prev_piece: str, piece: str) -> float:
        """Compute and cache the weight of ``piece`` after ``prev_piece``, which is empty at the start of the input."""
        if self.remembered == _MAX_CACHED_ARCS:
            self.arcs.clear()
            self.remembered = 0
        is_reachable = self._history(piece)[-1][1] == piece
        weight = (
            0.0
            if is_reachable and (not prev_piece or self._stay_apart(prev_piece, piece))
            else inf
        )
        self.arcs.setdefault(prev_piece, {})[piece] = weight
        self.remembered += 1
        return weight

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return a piece's merge history: per step, the next merge's score and the first and last parts before it."""
        if piece not in self.histories:
            parts, steps = list(piece), []
            while True:
                scores = [
                    self.scores.get(left + right, -inf)
                    for left, right in pairwise(parts)
                ]
                steps.append(
                    (best_score := max(scores, default=-inf), parts[0], parts[-1])
                )
                if best_score == -inf:
                    break
                index = scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self.histories[piece] = steps
        return self.histories[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both merge histories and check that no merge crosses the boundary. Ties go to the leftmost merge."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_score, _, left_suffix), (right_score, right_prefix, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self.scores.get(left_suffix + right_prefix, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_score, _, left_suffix = next(left_steps)
            else:
                right_score, right_prefix, _ = next(right_steps)


class Transducer:
    """The compiled transducer cascade. Each lexicon state is a list of [arcs by symbol, accepted piece, weight]."""

    def __init__(self, model: SentencePieceModel) -> None:
        self.model = model
        self.normaliser = Normaliser(model)
        self.merge_order = BpeAcceptor(model.scores)
        self.longest = max(map(len, model.ids))
        self.fallback_weight = (
            0.0 if model.is_bpe else _FALLBACK_PENALTY - min(model.scores.values())
        )
        # BPE splits out user-defined pieces before merging. Unigram models add them to the trie with near-zero weight.
        presplit_pieces, trie_pieces = (
            (model.user_pieces, []) if model.is_bpe else ([], model.user_pieces)
        )
        self.set_aside = (
            re.compile(f"({longest_match_pattern(presplit_pieces)})")
            if presplit_pieces
            else None
        )
        self.root: dict[str, list] = {}
        for piece, score in (
            model.scores | dict.fromkeys(trie_pieces, _USER_PIECE_SCORE)
        ).items():
            state = [self.root]
            for symbol in piece:
                state = state[0].setdefault(symbol, [{}, None, inf])
            state[1:] = piece, 0.0 if model.is_bpe else -score

    @property
    def joins_words(self) -> bool:
        """Whether any piece spans a boundary at which texts are split into segments."""
        segments, _ = split_into_segments(
            pa.array(
                [piece.replace(WORD_BOUNDARY_MARKER, " ") for piece in self.model.ids]
            )
        )
        return len(segments) > len(self.model.ids)

    def encode(self, segment: bytes) -> bytes:
        """Return the token ids of a text segment, packed as native 32-bit integers."""
        ids, output = self.model.ids, array("i")
        for piece in self.segment(
            self.normaliser.compose(segment.decode(errors="surrogateescape"))
        ):
            if piece in ids:
                output.append(ids[piece])
            elif self.model.byte_ids:
                output.extend(self.model.byte_ids[byte] for byte in piece.encode())
            else:
                output.append(self.model.unknown_id)
        return output.tobytes()

    def segment(self, symbols: str) -> list[str]:
        """Split out user-defined pieces (BPE only), then split the text between them into pieces by shortest path."""
        if self.set_aside is None:
            return self.shortest_path(symbols)
        parts = enumerate(self.set_aside.split(symbols))
        return [
            piece
            for index, part in parts
            for piece in ([part] if index % 2 else self.shortest_path(part))
        ]

    def shortest_path(self, symbols: str) -> list[str]:
        """Return the pieces and fallback symbols on the minimum-weight path, in time linear in the input length.

        The composition is acyclic, so its states are relaxed from left to right. One state per position is enough:
        unigram weights ignore the previous piece, and the BPE acceptor accepts exactly one segmentation of any prefix.
        Ties go to the path with the longest last piece.
        """
        root = self.root
        ids = self.model.ids
        arc_cache = self.merge_order.arcs
        compute_weight = self.merge_order.weigh
        default_weight = None if self.model.is_bpe else 0.0
        distances = [0.0] + [inf] * len(symbols)
        last_pieces = [""] * (len(symbols) + 1)
        for start, first_symbol in enumerate(symbols):
            distance = distances[start]
            prev_piece = last_pieces[start]
            arcs = root
            end = start
            cached_weights = arc_cache.get(prev_piece) or {}
            if first_symbol not in ids:
                arcs = {
                    first_symbol: [
                        root[first_symbol][0] if first_symbol in root else {},
                        first_symbol,
                        self.fallback_weight,
                    ]
                }
            for symbol in symbols[start : start + self.longest]:
                if symbol not in arcs:
                    break
                arcs, piece, weight = arcs[symbol]
                end += 1
                if distance + weight < distances[end]:
                    arc_weight = cached_weights.get(piece, default_weight)
                    new_distance = (
                        distance
                        + weight
                        + (
                            compute_weight(prev_piece, piece)
                            if arc_weight is None
                            else arc_weight
                        )
                    )
                    if new_distance < distances[end]:
                        distances[end], last_pieces[end] = new_distance, piece
        path, end = [], len(symbols)
        while end:
            path.append(last_pieces[end])
            end -= len(path[-1])
        return path[::-1]
