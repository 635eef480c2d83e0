"""Byte-pair encoding of documents to token ids, and back.

A text is split into words, and each word's bytes are merged pair by pair: always
the leftmost pair of lowest rank, until no pair of the vocabulary is left.  A
segment tree over the ranks of neighbouring tokens holds that pair at its root; a
merge changes three leaves and the nodes above them.  The trees of many words are
rows of one array, so one step merges a pair in each of them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm import tables
from basketry.llm.text_bytes import row_blocks, runs, text_buffer

VOCABULARY_FILE = "byte_bpe_50k.json"

#: How a text is split into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Letters and numbers that Unicode got after version 16; the vocabulary's split takes them as symbols.
LATER_LETTERS = re.compile(
    "[՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢꟱꭬꭭"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    "\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    "\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
SYMBOL = "¤"
#: Places where a word always ends, so that a long text can be split piece by piece: before white space, and after common letters.
WORD_END = regex.compile(r"(?<=\S)(?=\s)|(?<=[A-Za-zÀ-ÖØ-öø-ɏА-яぁ-ゖ一-鿿가-힣])(?=\P{L})")

#: Text that is split at once, and words that wait for their tokens.
BLOCK = 4 << 20
MOST_WAITING = 1 << 18
#: Words whose tokens a task remembers.
MOST_WORDS = 1 << 18
#: Leaves of all trees that are built at once.
LEAVES = 1 << 18
NO_PAIR = np.int64(2**62)


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary file: itself if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b if b in prints else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens and merges of a byte-level vocabulary; a few megabytes, whatever the corpus."""

    def __init__(self, text: str):
        model, added = json.loads(text)["model"], json.loads(text)["added_tokens"]
        if any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in added):
            raise ValueError("special tokens that take in their surroundings are not supported")
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        ids = model["vocab"]
        self.special = {token["content"]: token["id"] for token in added}
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        spelled |= {i: content.encode() for content, i in self.special.items()}
        self.size = max(spelled) + 1
        parts = [spelled.get(i, b"") for i in range(self.size)]
        self.lengths = np.array([len(part) for part in parts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.byte_ids = np.array([ids[c] for c in byte_characters()])
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs])
        self.merged = np.array([ids[a + b] for a, b in pairs])
        self.ranks = np.argsort(keys)
        self.pairs = keys[self.ranks]
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_split = regex.compile("|".join(map(regex.escape, longest_first))) if self.special else None
        self.known = KnownWords(self)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of token ids, NO_PAIR where the two do not merge."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_PAIR)

    def merge(self, tokens: np.ndarray) -> np.ndarray:
        """Merge each row's tokens as far as possible; -1 fills a row's end and the places that merges free.

        A leaf holds ``rank * width + place`` of the pair that begins there, so the
        smallest leaf is the leftmost of the pairs with the lowest rank.
        """
        rows, width = tokens.shape
        after = np.tile(np.arange(1, width + 1), (rows, 1))
        before = after - 2
        tree = np.full((rows, 2 * width), NO_PAIR)
        at, place = np.nonzero(tokens[:, 1:] >= 0)
        rank = self.pair_ranks(tokens[at, place], tokens[at, place + 1])
        tree[at, width + place] = np.where(rank < NO_PAIR, rank * width + place, NO_PAIR)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level].reshape(rows, level, 2).min(axis=2)
        row = np.arange(rows)
        while True:
            row = row[tree[row, 1] < NO_PAIR]
            if not len(row):
                return tokens
            best = tree[row, 1]
            place = best % width
            gone = after[row, place]
            tokens[row, place] = self.merged[best // width]
            tokens[row, gone] = -1
            follows = after[row, place] = after[row, gone]
            precedes = before[row, place]
            more = (follows < width) & (tokens[row, np.minimum(follows, width - 1)] >= 0)
            before[row[more], follows[more]] = place[more]
            tree[row, width + gone] = tree[row, width + place] = NO_PAIR
            # the pairs that the merged token forms with its neighbours
            less = precedes >= 0
            at = np.concatenate((row[more], row[less]))
            left = np.concatenate((place[more], precedes[less]))
            right = np.concatenate((follows[more], place[less]))
            rank = self.pair_ranks(tokens[at, left], tokens[at, right])
            tree[at, width + left] = np.where(rank < NO_PAIR, rank * width + left, NO_PAIR)
            at = np.concatenate((row, row, row[less]))
            node = (width + np.concatenate((place, gone, precedes[less]))) // 2
            while node[0]:
                tree[at, node] = np.minimum(tree[at, 2 * node], tree[at, 2 * node + 1])
                node //= 2

    def word_tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after another, and each word's number of tokens."""
        coded = [word.encode() for word in words]
        lengths = np.array([len(word) for word in coded], np.int64)
        starts = np.cumsum(lengths) - lengths
        tokens = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        width = 2
        while len(words) and width < 2 * lengths.max():
            fits = np.flatnonzero((lengths > width // 2) & (lengths <= width))
            for part in np.split(fits, range(0, len(fits), max(1, LEAVES // width))[1:]):
                if len(part):
                    places = starts[part, None] + np.arange(width)
                    inside = np.arange(width) < lengths[part, None]
                    merged = self.merge(np.where(inside, tokens[np.minimum(places, len(tokens) - 1)], -1))
                    tokens[places[inside]] = merged[inside]
            width *= 2
        left = tokens >= 0
        return tokens[left], np.add.reduceat(left, starts, dtype=np.int64) if len(words) else lengths

    def text_words(self, text: str) -> Iterator[list[str]]:
        """The words and special tokens of a text, a bounded part of the text at a time."""
        at = 0
        while at < len(text):
            special = self.special_split.search(text, at) if self.special else None
            end = special.start() if special else len(text)
            while at < end:
                cut = WORD_END.search(text, min(at + BLOCK, end), end)
                until = cut.start() if cut else end
                yield split_words(text[at:until])
                at = until
            if special:
                yield [special[0]]
                at = special.end()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and each text's number of tokens."""
        ids, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        waiting: list[str] = []
        owners: list[tuple[int, int]] = []

        def flush() -> None:
            word = self.known.places(waiting)
            starts, sizes = self.known.starts[word], self.known.sizes[word]
            ids.append(self.known.tokens[runs(starts, sizes)])
            ends = np.concatenate(([0], np.cumsum(sizes)))
            first = 0
            for text, words in owners:
                counts[text] += ends[first + words] - ends[first]
                first += words
            waiting.clear()
            owners.clear()

        for number, text in enumerate(texts):
            for words in self.text_words(text):
                waiting += words
                owners.append((number, len(words)))
                if len(waiting) >= MOST_WAITING:
                    flush()
        flush()
        return np.concatenate(ids), counts

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens; ids outside the vocabulary stand for nothing."""
        ids = ids[(ids >= 0) & (ids < self.size)]
        return self.bytes[runs(self.starts[ids], self.lengths[ids])].tobytes()


class KnownWords:
    """Tokens of the words met so far; begins anew where they grow past MOST_WORDS."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.begin()

    def begin(self) -> None:
        special = self.vocabulary.special
        self.index = dict(zip(special, range(len(special)), strict=True))
        self.tokens = np.array(list(special.values()), np.int32)
        self.starts, self.sizes = np.arange(len(special)), np.ones(len(special), np.int64)

    def places(self, words: list[str]) -> np.ndarray:
        """Each word's row in `starts` and `sizes`; new words are merged first."""
        if len(self.index) > MOST_WORDS:
            self.begin()
        new = [word for word in dict.fromkeys(words) if word not in self.index]
        tokens, sizes = self.vocabulary.word_tokens(new)
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
        self.starts = np.concatenate((self.starts, len(self.tokens) + np.cumsum(sizes) - sizes))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.tokens = np.concatenate((self.tokens, tokens.astype(np.int32)))
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))


def _has_later_letters(text: str) -> bool:
    try:
        text.encode("latin-1")  # much faster than the search, and enough for most texts
    except UnicodeEncodeError:
        return bool(LATER_LETTERS.search(text))
    return False


def split_words(text: str) -> list[str]:
    if not _has_later_letters(text):
        return WORDS.findall(text)
    ends = np.cumsum([len(word) for word in WORDS.findall(LATER_LETTERS.sub(SYMBOL, text))]).tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc, ids) for every document: its columns but the text, and the text's token ids.

    Special tokens in a text get their own id.  A null or empty text has no ids, an
    empty table gives an empty result, and repeated rows are coded like any others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, _ = text_buffer(batch.column("text"))
            for first, last in row_blocks(offsets, BLOCK):
                part = batch.slice(first, last - first)
                ids, counts = shared.value.encode([text or "" for text in part.column("text").to_pylist()])
                ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.ListArray.from_arrays(ends, ids)], ["doc", "ids"])

    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc")
    docs = docs.select(rest, "text")
    return docs.mapInArrow(encode, T.StructType([docs.schema["doc"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_documents(coded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``coded`` with the text that its ``ids`` spell; bytes that are no UTF-8 become U+FFFD, null ids an empty text."""
    shared = coded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def spell(ids: pa.Array) -> pa.Array:
        tokens, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy()).tolist()
        return pa.array([shared.value.decode(tokens[a:b]).decode(errors="replace") for a, b in zip([0, *ends], ends, strict=False)], pa.string())

    return coded.withColumn("text", spell("ids"))


def token_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that they spell.

    ``tokenizers`` is the folder of the vocabulary file, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    coded = encode_documents(tables.read(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return decode_documents(coded, vocabulary).select(
        "doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
