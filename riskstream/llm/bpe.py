"""Byte-pair encoding by a deterministic automaton over tokens.

A list of merges decides which tokens may follow each other. The automaton states
exactly that: from the state a token leads to, an arc exists for every token that may
come next. It is built by going through the merges in order and adding one gadget for
each. The gadget of the merge (u, v) -> uv

- gives uv an arc wherever u has one, leading to the state that v leads to now, and
- takes the arc of v from the state that u leads to, since u before v is now uv.

A word has exactly one path through the finished automaton, and the labels of its arcs
are the word's tokens. Encoding finds that path by table look-ups, left to right, for all
words at once that a block of text brings new; decoding writes the labels of the arcs one
after another.

An arc uv copies the arc of u when the gadget is added, so taking v away at some merge
also keeps out every token that is made from v later, but none made from it before. With
tokens numbered so that those beginning with the same part stand together, latest merge
first, these are neighbours: each gadget takes one interval of numbers from one state.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.tables import read_table, whole_text

#: How byte-level vocabularies split a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Where a space doesn't stand alone, white space has to be split as a run.
SPACE_RUN = regex.compile(r" \s")

#: Distinct words whose tokens a task remembers before it forgets the latest; bounds its memory.
REMEMBERED_WORDS = 300_000

#: Characters of the texts whose new words are encoded together.
BLOCK_CHARACTERS = 1 << 20

#: Texts whose ids, or ids whose texts, a task gives back at a time.
ARRAY_ROWS = 500

#: Bits for a token's number, and for a byte or the end of a word, in combined keys.
TOKEN_BITS, BYTE_BITS = 24, 9
WORD_END = 256


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """Encodes and decodes texts; holds only tables, so it can be sent to executors.

    `vocabulary` maps each token's bytes to its id, `merges` lists the pairs of parts in
    order of priority, and `added` maps texts that are always one token of their own.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], added: dict[str, int]):
        self.ids = dict(vocabulary)
        self.added = dict(added)
        self.labels = {i: token for token, i in vocabulary.items()} | {i: text.encode() for text, i in added.items()}
        self._number_tokens(merges)
        self._add_gadgets(merges)
        self._tabulate()
        self._start()

    def _number_tokens(self, merges: list[tuple[bytes, bytes]]) -> None:
        """Number tokens so that those that begin with the same part are neighbours."""
        longer: dict[bytes, list[tuple[int, bytes]]] = {}
        made = set()
        for rank, (left, right) in enumerate(merges):
            if left + right in made or left + right not in self.ids:
                raise ValueError(f"merge {rank} doesn't make a new token of the vocabulary")
            made.add(left + right)
            longer.setdefault(left, []).append((rank, left + right))
        self.place, self.last, self._longer = {}, {}, longer
        stack = [(token, False) for token in self.ids if token not in made]
        while stack:
            token, left = stack.pop()
            if left:
                self.last[token] = len(self.place) - 1
                continue
            self.place[token] = len(self.place)
            stack.append((token, True))
            stack += [(child, False) for _, child in longer.get(token, [])]  # popped latest merge first

    def _barred(self, token: bytes, rank: int) -> tuple[int, int]:
        """The numbers of `token` and of all that is made from it at `rank` or later."""
        end = self.place[token]
        for made_at, child in self._longer.get(token, []):
            if made_at >= rank:
                end = self.last[child]
                break
        return self.place[token], end

    def _add_gadgets(self, merges: list[tuple[bytes, bytes]]) -> None:
        """`state` is the newest gadget that each token's state has seen; `gadgets` link to older ones."""
        self.gadgets: list[tuple[int, int, int]] = [(-1, 0, -1)]
        self.state = dict.fromkeys(self.ids, 0)
        for rank, (left, right) in enumerate(merges):
            self.state[left + right] = self.state[right]
            self.gadgets.append((self.state[left], *self._barred(right, rank)))
            self.state[left] = len(self.gadgets) - 1
        del self._longer, self.last

    def _missing_arcs(self, token: bytes) -> list[list[int]]:
        """First and last numbers of the intervals without an arc in the state after `token`, in order."""
        found, gadget = [], self.state[token]
        while gadget:
            gadget, first, last = self.gadgets[gadget]
            found.append((first, last))
        intervals: list[list[int]] = []
        for first, last in sorted(found):
            if intervals and first <= intervals[-1][1]:
                intervals[-1][1] = max(intervals[-1][1], last)
            else:
                intervals.append([first, last])
        return intervals

    def _tabulate(self) -> None:
        """The automaton as numpy tables by number of token, and a trie of the tokens' bytes."""
        tokens = list(self.place)  # in order of number
        self.numbered_ids = np.array([self.ids[x] for x in tokens], "<u4")
        self.sizes = np.array([len(x) for x in tokens], np.int64)
        self.shorter = np.array([next((self.place[x[:n]] for n in range(len(x) - 1, 0, -1) if x[:n] in self.ids), -1) for x in tokens])
        missing = [(k << TOKEN_BITS | first, last) for k, token in enumerate(tokens) for first, last in self._missing_arcs(token)]
        self.barred_from, self.barred_to = np.array(missing, np.int64).reshape(-1, 2).T.copy()
        nodes, edges = {b"": 0}, []
        for token in tokens:
            for n in range(1, len(token) + 1):
                if token[:n] not in nodes:
                    nodes[token[:n]] = len(nodes)
                    edges.append((nodes[token[: n - 1]] << BYTE_BITS | token[n - 1], nodes[token[:n]]))
        self.edges, self.children = np.array(sorted(edges), np.int32).reshape(-1, 2).T.copy()
        self.token_at = np.array([self.place.get(x, -1) for x in nodes])
        del self.ids, self.place, self.state, self.gadgets

    def _start(self) -> None:
        """What can't be sent to executors, and the words met so far, with and without a space before them."""
        self._split = regex.compile(WORD_PATTERN).findall
        self._apart = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self._words: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _longest_tokens(self, text: np.ndarray) -> np.ndarray:
        """The number of the longest token that begins at each place."""
        longest = np.full(len(text), -1)
        places, nodes, depth = np.arange(len(text)), np.zeros(len(text), np.int32), 0
        while len(places):
            keys = nodes << BYTE_BITS | text[places + depth]
            found = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
            goes_on = self.edges[found] == keys
            places, nodes = places[goes_on], self.children[found[goes_on]]
            tokens = self.token_at[nodes]
            longest[places[tokens >= 0]] = tokens[tokens >= 0]
            depth += 1
        return longest

    def _follow(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether the state after each token `before` has an arc for the token beside it; all follow a word's start, -1."""
        k = np.searchsorted(self.barred_from, before << TOKEN_BITS | tokens, "right") - 1
        return (before < 0) | (k < 0) | (self.barred_from[k] >> TOKEN_BITS != before) | (self.barred_to[k] < tokens)

    def encode_words(self, words: list[str]) -> tuple[bytes, np.ndarray]:
        """The ids on the one path that spells each word, one word after another, and where each word's ids end.

        All words take a step at a time, along the longest arc first. Places from which no
        path goes on are marked, so that none is left twice. Words mustn't be empty.
        """
        if not words:
            return b"", np.zeros(0, np.int64)
        words = [x.encode("utf-8", "replace") for x in words]
        text = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.int32)
        ends = np.cumsum([len(x) + 1 for x in words]) - 1
        text[ends] = WORD_END
        starts = np.concatenate([[0], ends[:-1] + 1])
        longest = self._longest_tokens(text)
        path, came_from, dead = np.full(len(text), -1), np.full(len(text), -1), np.zeros(len(text), bool)
        at, before, token = starts, np.full(len(words), -1), longest[starts]
        while len(at):
            stuck = token < 0
            if stuck.any():  # no arc from here: go back by one
                dead[at[stuck]] = True
                back = came_from[at[stuck]]
                if (back < 0).any():
                    raise ValueError("the vocabulary has no token for some byte")
                at[stuck], token[stuck] = back, self.shorter[path[back]]
                before[stuck] = np.where(came_from[back] < 0, -1, path[came_from[back]])
                stuck = token < 0
            end = at + self.sizes[token]
            end[stuck] = at[stuck]
            goes_on = ~stuck & ~dead[end]
            goes_on[goes_on] = self._follow(before[goes_on], token[goes_on])
            path[at[goes_on]], came_from[end[goes_on]] = token[goes_on], at[goes_on]
            before = np.where(goes_on, token, before)
            at = np.where(goes_on, end, at)
            token = np.where(goes_on, longest[end], np.where(stuck, -1, self.shorter[token]))
            left = text[at] != WORD_END
            at, before, token = at[left], before[left], token[left]
        on_path, at = np.zeros(len(text), bool), starts
        while len(at):
            on_path[at] = True
            at = at + self.sizes[path[at]]
            at = at[text[at] != WORD_END]
        return self.numbered_ids[path[on_path]].tobytes(), np.cumsum(on_path)[ends] * 4

    def _learn(self, words: set[str], chunks: set[str]) -> None:
        """Remember the ids of these words, and of chunks: a space and what follows it up to the next."""
        words = [x for x in words if x not in self._words]
        self._remember(self._words, words, words, range(len(words)))
        chunks = [x for x in chunks if x not in self._chunks]
        plain = [x for x in chunks if x and x.isprintable()]  # no white space, so the next chunk's space begins a word
        parts = self._split(" " + " ".join(plain)) if plain else []
        self._remember(self._chunks, plain, parts, [k for k, part in enumerate(parts) if part[0] == " "])
        others = [x for x in chunks if not (x and x.isprintable())]
        parts = [self._split(" " + x) for x in others]
        firsts = np.cumsum([0, *map(len, parts)])[:-1]
        self._remember(self._chunks, others, [x for found in parts for x in found], firsts)

    def _remember(self, known: dict[str, bytes], texts: list[str], words: list[str], firsts: Iterable[int]) -> None:
        """Add the ids of texts to `known`; `words` has their words, and `firsts` where those of each text begin."""
        ids, ends = self.encode_words(words)
        starts = np.concatenate([[0], ends])[[*firsts, len(words)]].tolist()
        known.update((text, ids[a:b]) for text, a, b in zip(texts, starts, starts[1:]))

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text; texts are taken in blocks, whose new words are encoded together."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARACTERS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> Iterator[bytes]:
        """Encode texts, each as a list of added tokens and of what stands between them.

        No word goes on after a space, so where single spaces stand between other characters
        the text is looked up in chunks from one space to the next.
        """
        if len(self._chunks) + len(self._words) > REMEMBERED_WORDS:
            for known in (self._chunks, self._words):  # the most frequent are met first, and stay
                for word in [*known][REMEMBERED_WORDS // 3 :]:
                    del known[word]
        parted, words, chunks = [], set(), set()
        for text in texts:
            parts = self._apart.split(text) if self._apart and any(x in text for x in self.added) else [text]
            for k, part in enumerate(parts):
                if k % 2:
                    parts[k] = self.added[part].to_bytes(4, "little")
                    continue
                first, *rest = (part,) if SPACE_RUN.search(part) else part.split(" ")
                parts[k] = self._split(first), rest
                words.update(parts[k][0])
                chunks.update(rest)
            parted.append(parts)
        self._learn(words, chunks)
        word_ids, chunk_ids = self._words.__getitem__, self._chunks.__getitem__
        for parts in parted:
            yield b"".join([part if k % 2 else b"".join([*map(word_ids, part[0]), *map(chunk_ids, part[1])]) for k, part in enumerate(parts)])

    def decode(self, ids: bytes) -> str:
        """The text whose tokens have these ids."""
        return joined_labels(self.labels, ids)


def joined_labels(labels: dict[int, bytes], ids: bytes) -> str:
    """The labels of these ids one after another as text; bytes that aren't UTF-8 become U+FFFD."""
    return b"".join(map(labels.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def read_tokenizer(path: str) -> TokenAutomaton:
    """Compile a byte-level BPE vocabulary file (JSON with `model` and `added_tokens`)."""
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    table = byte_characters()
    as_bytes = lambda token: bytes(map(table.__getitem__, token))
    added = {x["content"]: x["id"] for x in stated["added_tokens"]}
    merges = [tuple(map(as_bytes, m.split(" ") if isinstance(m, str) else m)) for m in stated["model"]["merges"]]
    vocabulary = {as_bytes(token): i for token, i in stated["model"]["vocab"].items() if token not in added}
    return TokenAutomaton(vocabulary, merges, added)


def _arrays(values: Iterator, kind: pa.DataType) -> Iterator[pa.Array]:
    """The values in arrays of bounded length, so that those of a whole batch are never held at once."""
    while part := list(islice(values, ARRAY_ROWS)):
        yield pa.array(part, kind)


def encode_texts(docs: DataFrame, automaton: TokenAutomaton, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: `id_col`, `ids` (binary, little-endian unsigned 32-bit), `n_tokens`.

    Null and empty texts have no tokens. The vocabulary is of fixed size and is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _arrays(shared.value.encode_all(x.as_py() for x in texts), pa.binary())

    return docs.select(id_col, encode(whole_text(text_col)).alias("ids")).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long")
    )


def decode_ids(encoded: DataFrame, automaton: TokenAutomaton) -> DataFrame:
    """Add `decoded`, the text that the column `ids` stands for."""
    shared = encoded.sparkSession.sparkContext.broadcast(automaton.labels)  # without the tables that only encoding needs

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from _arrays((joined_labels(shared.value, x.as_py()) for x in ids), pa.string())

    return encoded.withColumn("decoded", decode("ids"))


def default_tokenizer() -> TokenAutomaton:
    """The 50k byte-level vocabulary of the folder that TOKENIZER_DIR names."""
    import os

    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of both directions, one row per document."""
    automaton = default_tokenizer()
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), automaton), automaton)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
