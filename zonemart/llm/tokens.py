"""Count the tokens of every document under a unigram language model of subwords."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zonemart.context import table_path
from zonemart.llm.texts import slices

# The mark that stands for the space before a word.
WORD_START = "▁"
# Nodes of the trie that a task keeps; it starts anew beyond this many.
MAX_NODES = 500_000


def piece_path() -> str:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unigram_scores(path: str) -> dict[str, float]:
    """Log-probability of each piece of a vocabulary that lists pieces by falling frequency.

    The file holds ranks, not counts; by Zipf's law the n-th piece has a probability
    in proportion to 1/n.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    plain.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / n for n in range(1, len(plain) + 1)))
    return {model.id_to_piece(i): -math.log(n) - total for n, i in enumerate(plain, 1)}


class ScoredTrie:
    """A trie of pre-tokens; each node holds the best segmentation of its prefix.

    A node's forward score depends only on the characters above it, so words with a
    common beginning share the work. A character outside the vocabulary counts as
    one token for each of its UTF-8 bytes, scored below every piece.
    """

    def __init__(self, scores: dict[str, float]):
        # Ends of pieces that are no pieces themselves score -inf; at a string that is missing, no longer one can fit.
        self.scores = {piece[k:]: -math.inf for piece in scores for k in range(len(piece))} | scores
        self.unknown = min(scores.values(), default=0.0) - 10
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best, self.tokens = [0.0], [0]

    def count(self, word: str) -> int:
        """Insert ``word`` and return the number of tokens at its last node."""
        node, path = 0, [0]
        for end, char in enumerate(word, 1):
            child = self.children.get((node, char))
            if child is None:
                child = self.children[node, char] = self._score(word, end, path)
            node = child
            path.append(node)
        return self.tokens[node]

    def _score(self, word: str, end: int, path: list[int]) -> int:
        before, size = path[-1], len(word[end - 1].encode())
        best, tokens = self.best[before] + size * self.unknown, self.tokens[before] + size
        for start in range(end - 1, -1, -1):
            score = self.scores.get(word[start:end])
            if score is None:
                break
            if self.best[path[start]] + score >= best:
                best, tokens = self.best[path[start]] + score, self.tokens[path[start]] + 1
        self.best.append(best)
        self.tokens.append(tokens)
        return len(self.best) - 1


def token_counts(docs: DataFrame, vocabulary: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (``key``, n_words, n_tokens) for each row of ``docs``.

    Pre-tokens are the runs between ASCII white space, each with a leading space mark.
    A null or empty text has no tokens. Each task scores a distinct word once; nothing
    is shuffled.
    """
    path = vocabulary or piece_path()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = ScoredTrie(unigram_scores(path)), {}
        for batch in batches:
            n_words, n_tokens = [], []
            for _, data, offsets in slices(batch.column(1)):
                if len(trie.best) > MAX_NODES:
                    trie.clear()
                    known.clear()
                whole = data.tobytes()
                for a, b in zip(offsets[:-1], offsets[1:]):
                    words = whole[a:b].split()
                    for word in set(words).difference(known):
                        known[word] = trie.count(WORD_START + word.decode())
                    n_words.append(len(words))
                    n_tokens.append(sum([known[w] for w in words]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], [key, "n_words", "n_tokens"]
            )

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, n_tokens long"
    return docs.select(key, text).mapInArrow(count, schema)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document, to size a training run."""
    return token_counts(spark.read.parquet(table_path(root, "documents")))
