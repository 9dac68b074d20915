"""Byte-level BPE vocabulary loaded from a ranks file."""

import base64
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path


class Vocabulary:
    """BPE tokens ordered by rank, where a token's rank is also its ID.

    ``merges`` maps a pair of token IDs to the ID of the merged token. Every byte must be a token, and
    every longer token must be reachable through lower-ranked merges, as in any trained BPE vocabulary.
    """

    def __init__(self, pieces: Sequence[bytes]) -> None:
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a piece for each of the 256 bytes."
            )
        self.pieces = list(pieces)
        self.byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self.merges = {
            _find_merge_pair(piece, ranks): rank
            for piece, rank in ranks.items()
            if len(piece) > 1
        }


@cache
def read_ranks(path: str) -> Vocabulary:
    """Load a vocabulary from a local file with one Base64-encoded token and its rank per line."""
    pieces = {
        int(rank): base64.b64decode(piece)
        for piece, rank in map(str.split, Path(path).read_text().splitlines())
    }
    if pieces.keys() != set(range(len(pieces))):
        raise ValueError(f"The ranks in {path} don't run from 0 without gaps.")
    return Vocabulary([pieces[rank] for rank in range(len(pieces))])


def _find_merge_pair(piece: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the two token IDs that remain after applying all lower-ranked merges to ``piece``."""
    piece_rank = ranks[piece]
    parts = [bytes([byte]) for byte in piece]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, piece_rank), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= piece_rank:
            raise ValueError(f"No merges of lower rank lead to the piece {piece!r}.")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]
