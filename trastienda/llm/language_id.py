"""Language identification by Ziv-Merhav cross parsing against a sample of each language.

A text is greedily parsed into phrases: the longest substrings that occur in a language's sample.
The phrase count times the bits needed to reference the sample estimates the cross entropy (Ziv and
Merhav, "A measure of relative entropy between individual sequences with application to universal
classification", 1993). A suffix automaton of the sample finds phrases in one transition per byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm.hashing import normalize_words

UNDETERMINED = "und"

_PASSAGE_CHARS = 256
# Texts are split into chunks of this many bytes, which are parsed in vectorised batches.
_CHUNK_SIZE = 256
_CHUNK_BATCH_SIZE = 8192
# This byte never occurs in UTF-8, so it can safely pad a text's last chunk.
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton whose paths from state 0 correspond to the substrings of a sample."""

    n_states: int
    edges: np.ndarray
    bits_per_phrase: float

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        """Build the automaton online, with at most two states per byte (Blumer et al., 1985)."""
        transitions: list[dict[int, int]] = [{}]
        links, depths, last = [-1], [0], 0

        def add_state(depth: int, link: int, outgoing: dict[int, int]) -> int:
            transitions.append(outgoing)
            links.append(link)
            depths.append(depth)
            return len(transitions) - 1

        for byte in sample:
            state, last = last, add_state(depths[last] + 1, 0, {})
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = links[state]
            if state < 0:
                continue
            links[last] = target = transitions[state][byte]
            if depths[target] > depths[state] + 1:
                clone = add_state(
                    depths[state] + 1, links[target], dict(transitions[target])
                )
                links[target] = links[last] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = links[state]

        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        # Encoding a phrase takes an offset into the sample plus one byte for its length.
        bits_per_phrase = math.log2(len(sample) + 1) + 8
        return cls(
            len(transitions), np.array(edges, np.int32).reshape(-1, 3), bits_per_phrase
        )

    def count_phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the greedy longest matches in each chunk. An unknown byte counts as one phrase."""
        byte_to_column, table, start_offset = self._parser()
        counts = np.zeros(len(chunks), np.int32)
        for batch_start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _CHUNK_BATCH_SIZE)
            state = np.full(len(counts[batch]), start_offset, np.int32)
            for symbols in byte_to_column[np.ascontiguousarray(chunks[batch].T)]:
                transition = table.take(state + symbols)
                counts[batch] += transition & 1
                state = transition >> 1
        return counts

    def _parser(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the byte-to-column lookup, flattened transition table and start row offset.

        Each transition packs the next state's row offset with a low bit that flags a new phrase.
        An extra state with no edges is used at the start of the text and after an unknown byte.
        """
        sources, labels, targets = self.edges.T
        alphabet = np.unique(labels)
        unknown_col = len(alphabet)
        padding_col = len(alphabet) + 1
        width = len(alphabet) + 2
        byte_to_column = np.full(256, unknown_col, np.uint8)
        byte_to_column[alphabet], byte_to_column[_PADDING_BYTE] = (
            np.arange(len(alphabet)),
            padding_col,
        )

        restart_states = np.full(width, self.n_states, np.int32)
        restart_states[byte_to_column[labels[sources == 0]]] = targets[sources == 0]
        table = np.tile(restart_states * width * 2 + 1, (self.n_states + 1, 1))
        table[sources, byte_to_column[labels]] = targets * width * 2
        table[:, padding_col] = 0
        return byte_to_column, table.ravel(), self.n_states * width


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and `bits_per_byte` for each row of `docs`.

        The only input is the full text, ignoring case and punctuation. `score` is the predicted
        language's share of the total odds, where each extra phrase halves a language's odds. Ties
        go to the first language by name. Texts that are null or have no letters get `und`, a score
        of 0 and null `bits_per_byte`, as do all texts if the model has no languages.
        """
        types = (pa.string(), pa.float64(), pa.float64())

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                predictions = self._verdicts(
                    [_normalize_text(text.as_py()) for text in batch["text"]]
                )
                columns = [batch["doc_id"], *map(pa.array, zip(*predictions), types)]
                yield pa.record_batch(
                    columns, ["doc_id", "lang_pred", "score", "bits_per_byte"]
                )

        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
        return texts.mapInArrow(predict_batches, schema)

    def _verdicts(
        self, texts: Sequence[bytes]
    ) -> list[tuple[str, float, float | None]]:
        predictions = [(UNDETERMINED, 0.0, None)] * len(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        nonempty_idx = np.flatnonzero(lengths)
        if not self.automata or not len(nonempty_idx):
            return predictions

        padded = b"".join(
            text + bytes([_PADDING_BYTE]) * (-len(text) % _CHUNK_SIZE) for text in texts
        )
        chunks = np.frombuffer(padded, np.uint8).reshape(-1, _CHUNK_SIZE)
        n_chunks = -(-lengths[nonempty_idx] // _CHUNK_SIZE)
        chunk_offsets = np.cumsum(n_chunks) - n_chunks
        bits_per_phrase = np.array(
            [automaton.bits_per_phrase for automaton in self.automata.values()]
        )
        phrases_per_chunk = (
            automaton.count_phrases(chunks) for automaton in self.automata.values()
        )
        phrases_per_text = [
            np.add.reduceat(counts, chunk_offsets) for counts in phrases_per_chunk
        ]

        bits = np.array(phrases_per_text) * bits_per_phrase[:, None]
        best_langs = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        scores = 1 / np.exp2((min_bits - bits) / bits_per_phrase[best_langs]).sum(
            axis=0
        )
        languages = list(self.automata)
        for text_idx, lang_idx, score, total_bits in zip(
            nonempty_idx, best_langs, scores, min_bits
        ):
            predictions[text_idx] = (
                languages[lang_idx],
                float(score),
                float(total_bits / lengths[text_idx]),
            )
        return predictions


def fit_language_identifier(
    labelled_docs: DataFrame, sample_chars: int = 65_536, max_languages: int = 256
) -> LanguageIdentifier:
    """Fit a model on `text` and `lang`, skipping rows with a null language or no letters.

    Each language is represented by at most `sample_chars` characters, chosen by hash-sampling
    documents and then passages from anywhere in them. Duplicate texts count once. More than
    `max_languages` languages raise a ValueError, so these two parameters bound the model size.
    """
    valid_docs = labelled_docs.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    texts = valid_docs.select("lang", F.xxhash64("text").alias("lot"), "text")
    n_passages = max(sample_chars // _PASSAGE_CHARS, 1)
    if labelled_docs.select("lang").dropna().distinct().count() > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    sampled_keys = _sample_per_language(texts, "lot", 4 * n_passages)
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    sampled = texts.join(F.broadcast(sampled_keys), ["lang", "lot"], "left_semi")
    selected = _sample_per_language(
        sampled.select("lang", F.explode(passages).alias("passage")),
        "passage",
        n_passages,
    )
    samples = selected.groupBy("lang").agg(
        F.concat_ws(" ", F.sort_array(F.collect_list("passage")))
    )
    automata = {
        lang: SuffixAutomaton.of(_normalize_text(text))
        for lang, text in sorted(samples.collect())
    }
    return LanguageIdentifier(automata)


def _sample_per_language(df: DataFrame, column: str, max_samples: int) -> DataFrame:
    """Sample `column` per language, keeping the value with the lowest hash in each hash bucket.

    Unlike taking the lowest hashes overall, this avoids shuffling a whole language into one task.
    """
    value_hash = F.xxhash64(column)
    buckets = df.groupBy("lang", F.pmod(value_hash, F.lit(max_samples)))
    return buckets.agg(F.min_by(column, value_hash).alias(column)).select(
        "lang", column
    )


def _normalize_text(text: str | None) -> bytes:
    """Join and surround normalised words with single spaces. Text with no letters becomes empty."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" ".join([b"", *normalize_words(text), b""])
