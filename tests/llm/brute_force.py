"""Brute-force reference implementations of the corpus operators, in plain Python."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import xxhash
from tokenizers import Tokenizer

from dexloom.llm import queries
from dexloom.llm.tokenizing import resolve_tokenizer_path


def multiset_hash(text: str | None) -> list[int]:
    """Compute the 64-lane multiset hash of a text's non-empty lines."""
    digests = [
        hashlib.sha512(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    # Each four-byte word is read least significant byte first.
    return [
        sum(2 * digest[lane ^ 3] - 255 for digest in digests) % 2**32
        for lane in range(64)
    ]


def reference_simhash(text: str | None) -> int:
    """Compute a text's SimHash as an unsigned integer."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_close_pairs(fingerprints, budget: int) -> list[tuple[int, int]]:
    """Return all fingerprint pairs with a Hamming distance of at most `budget`."""
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= budget
    ]


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def expected_pieces(rows: list[dict], capacity: int) -> list[dict]:
    """Encode each full text with the `tokenizers` library and split its token ids into pieces."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    pieces = []
    for row in rows:
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            0,
        ]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            checksum = zlib.crc32(np.array(token_ids[start:end], "<u4").tobytes())
            span = {"start": start, "length": end - start, "ids_crc32": checksum}
            pieces.append({"doc_id": row["doc_id"], "piece": piece_index, **span})
    return pieces


def count_gapless_sequences(packed_pieces: list[dict], capacity: int) -> int:
    """Assert that no sequence has gaps or exceeds `capacity`, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
