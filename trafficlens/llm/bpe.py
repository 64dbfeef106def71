"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How text is split before merging: contractions, letters, digits, other symbols, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of the pattern reaches over a place where a space or line break follows another character.
SAFE = re.compile(r"(?<=\S)(?=[ \n])")
#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 16
#: White space as the pattern sees it, in a run so long that the library's pattern matching would give up on it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % PART_CHARS)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file's content, read once on the driver; tasks get the bytes and need no file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tuple[tiktoken.Encoding, list[bytes], list[str]]:
    """The encoder, each id's bytes, and each id as decimal text."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    tokens = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        tokens[rank] = token
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), tokens, [str(i) for i in range(len(tokens))]


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at safe places into parts of at least ``size`` characters; together they are the text."""
    start = 0
    while len(text) - start > size and (cut := SAFE.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(coder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of the whole text, special tokens treated as ordinary text.

    A long run of white space is one match of the pattern, save for its last character if text follows, which goes
    with that text. It is merged as it stands.
    """
    if len(text) <= PART_CHARS:
        return coder.encode_ordinary(text)
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [i for part in parts(text[start : run.start()]) for i in coder.encode_ordinary(part)]
        ids += coder._encode_single_piece(text[run.start() : end])
        start = end
    return ids + [i for part in parts(text[start:]) for i in coder.encode_ordinary(part)]


def tokenize(documents: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to every document; a null text is encoded as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, _, _ = encoding(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                ids = pa.array((encode(coder, x.as_py() or "") for x in rows[text]), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, ids], [*rows.schema.names, "token_ids"])

    kept = documents.drop("token_ids")
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def token_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every text, decode the ids to raw bytes, and return digests of both instead of the ids.

    Takes doc_id and text; null texts count as empty. Returns doc_id, n_tokens, ids_sha256 (of the decimal ids
    joined by one space) and decoded_sha256.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, tokens, names = encoding(ranks)
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for text in batch["text"]:
                ids = encode(coder, text.as_py() or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest())
                decoded_sha.append(hashlib.sha256(b"".join(map(tokens.__getitem__, ids))).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
