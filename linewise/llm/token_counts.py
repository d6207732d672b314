"""Count the tokens of every document without tokenizing any of them whole.

A byte-level tokenizer first cuts a text into pre-tokens and never merges across their
borders. So each distinct pre-token of the table is encoded once, and a document's tokens
are its pre-token frequencies times those piece counts.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.term_matrix import Shard, by_shard, row_sums, term_matrix, term_values

#: How byte-level BPE tokenizers of this family cut a text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class PreTokenizer:
    """Cuts texts into pre-tokens and counts the pieces of each.

    Added tokens such as end marks are cut out first, as the library does, and count as one.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)
        described = json.loads(self.encoder.to_str())
        cutter = described["pre_tokenizer"] or {}
        added = described["added_tokens"]
        if (cutter.get("type") != "ByteLevel" or not cutter["use_regex"] or cutter["add_prefix_space"]
                or described["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.encoder.no_truncation()
        self.encoder.no_padding()
        marks = sorted((regex.escape(token["content"]) for token in added), key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(marks)})") if marks else None
        self.cut = regex.compile(PRE_TOKEN).findall

    def _segment(self, text: str) -> list[str]:
        if text.isascii() or not any(unicodedata.category(letter) == "Cn" for letter in set(text)):
            return self.cut(text)
        # Unicode versions differ on characters this new, so the library itself decides about them.
        return [text[at:to] for _, (at, to) in self.encoder.pre_tokenizer.pre_tokenize_str(text)]

    def split(self, data: bytes) -> list[str]:
        text = data.decode()
        parts = self.marks.split(text) if self.marks else [text]
        if len(parts) == 1:
            return self._segment(text)
        return [found for i, part in enumerate(parts) for found in ([part] if i % 2 else self._segment(part))]

    def pieces(self, terms: list[bytes]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        found = np.zeros(len(terms), np.int64)
        for at in range(0, len(terms), 4096):
            part = [term.decode() for term in terms[at:at + 4096]]
            words = self.encoder.encode(part, is_pretokenized=True, add_special_tokens=False).word_ids
            found[at:at + len(part)] = np.bincount(np.array(words, np.int64), minlength=len(part))
        return found


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of each row of ``documents(doc_id, text)``.

    ``tokenizer`` is a byte-level BPE file that every executor can read. Tokens count as the
    library counts them for the whole text, without begin or end tokens; special strings in
    a text are one token. Null and empty texts have none. Repeated rows and rows without an
    id each keep their row; other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text")
    matrix = term_matrix(texts, lambda: PreTokenizer(tokenizer).split)
    pieces = term_values(matrix, lambda: PreTokenizer(tokenizer).pieces)

    def tokens(shard: Shard) -> dict[str, np.ndarray]:
        return {"n_tokens": row_sums(shard.starts, shard.values * shard.counts)}

    counted = by_shard(matrix, pieces, tokens, "n_tokens BIGINT")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
