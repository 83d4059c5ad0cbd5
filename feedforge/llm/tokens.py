"""Token counts of whole texts, without keeping the tokens.

Each Arrow batch is cut into work lists of about equal bytes, so that a few long
texts never meet in one encoder call, and a long text is encoded piece by piece.
A piece ends only between two characters that no vocabulary entry holds side by
side: no merge can cross such a place, so the pieces' counts add up exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.store import computed, others_of, packed

#: Bytes handed to the encoder at once, and the length at which a text is cut.
BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 16
#: A character that no vocabulary entry joins with another; it shields a piece's first character.
SHIELD = "\n"


def load_encoder(model: bytes):
    """The encoder, the character pairs its vocabulary joins, and the tokens of a lone shield."""
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (encoder.id_to_piece(i) for i in range(encoder.get_piece_size()) if encoder.is_unused(i) is False)
    joined = frozenset(a + b for piece in pieces for a, b in zip(piece, piece[1:]))
    if any(SHIELD in pair for pair in joined) or encoder.encode("ﬁ", out_type=str)[-1:] == ["fi"]:
        raise ValueError("texts can be cut exactly only for models that keep line feeds and characters as they are")
    return encoder, joined, len(encoder.encode(SHIELD))


def pieces(text: str, joined: frozenset[str], limit: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` about every ``limit`` characters, each time at the next place no vocabulary entry spans."""
    start = 0
    while len(text) - start > limit:
        cut = start + limit
        while cut < len(text) and text[cut - 1 : cut + 1].replace(" ", "▁") in joined:
            cut += 1
        yield text[start:cut]
        start = cut
    if start < len(text) or not text:
        yield text[start:]


def count_tokens(texts: list[str], loaded: tuple, limit: int = PIECE_CHARS) -> list[int]:
    """The number of tokens of each text, as encoding it whole gives. ``loaded`` comes from load_encoder."""
    encoder, joined, shield = loaded
    counts, batch, owners, held = [0] * len(texts), [], [], 0

    def encode() -> None:
        for owner, tokens in zip(owners, encoder.encode(batch, num_threads=1)):
            counts[owner] += len(tokens)
        batch.clear(), owners.clear()

    for i, text in enumerate(texts):
        for k, piece in enumerate(pieces(text, joined, limit)):
            if k:  # the encoder puts a space before each call's text; the shield takes it
                piece, counts[i] = SHIELD + piece, counts[i] - shield
            batch.append(piece)
            owners.append(i)
            held += len(piece)
            if held >= BATCH_BYTES:
                encode()
                held = 0
    encode()
    return counts


def with_token_counts(docs: DataFrame, text: str, model_file: str, into: str = "n_tokens") -> DataFrame:
    """``docs`` without the text, plus the number of tokens of ``text``; NULL and '' have none.

    ``model_file`` is a SentencePiece model readable where the job is built; its
    bytes travel with the tasks (half a megabyte), so executors need no such file.
    All columns but ``text`` are kept; one named like ``into`` is replaced.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        loaded = load_encoder(model)
        return lambda texts: [pa.array(count_tokens([x or "" for x in texts.to_pylist()], loaded), pa.int64())]

    return computed(packed(docs, text), {"_n": "long"}, start).select(*others_of(docs, into, text=text), F.col("_n").alias(into))
