"""Exact next-symbol counts for every context in a corpus, converted to odds for the bit predictors.

The odds grow with the corpus, so they are kept in a table keyed by the full context. A bounded
number of the most frequent slots are looked up in memory in each task. The remaining slots are
joined to the texts that need them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode_outer, expr, lit, xxhash64

from auditloom.llm import arrays
from auditloom.llm.bit_predictors import (
    BRANCHES,
    N_MATCHES,
    NIBBLES,
    Contexts,
    OddsTable,
    Prediction,
    MatchModel,
    compute_branch_odds,
    split_nibbles,
    iter_segments,
)
from auditloom.llm.counting import (
    Batches,
    as_binary,
    frequency_bin,
    hint_hash_join_if_small,
    sum_counts,
    sum_by_key,
)
from auditloom.llm.documents import map_texts, sanitized_text
from auditloom.workspace import materialize_as_parquet, releasing_shuffles

_CHUNK_BYTES = 1 << 20
# Sized so that a batch's arrays fit in the CPU cache.
_BATCH_BYTES = 1 << 15
_SORT_BUFFER_BYTES = 4 << 20
_SPREAD_BATCHES = 32
_MAX_BUFFERED_NGRAMS = 1 << 20
_RARE_ROW_BYTES = 96
# A list of rare slots is serialized as a contiguous sequence of these records.
_RECORD = np.dtype([("slot", "<i8"), ("odds", f"V{BRANCHES}")])


@dataclass(frozen=True)
class CorpusOdds:
    """Slot odds, split into an in-memory ``frequent`` table and an optional ``rare`` DataFrame.

    Every frequent slot has a higher count than any rare slot.
    """

    contexts: Contexts
    frequent: OddsTable
    rare: DataFrame | None

    def predict(self, windows: np.ndarray) -> Prediction:
        """Predict one segment on the driver. Fetching its rare slots triggers a Spark job."""
        rare_odds = None
        if self.rare is not None:
            slots = np.unique(self.contexts.missing(self.frequent, windows)[1])
            if len(slots):
                slots = self.rare.sparkSession.createDataFrame(
                    pa.table({"slot": slots})
                )
                rare_odds = OddsTable(
                    self.rare.join(broadcast(slots), "slot", "semi").toArrow()
                )
        return self.contexts.predict(self.frequent, rare_odds, windows)

    def with_rare(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, a serialized list of each text's rare slots and their odds."""
        if self.rare is None:
            return docs.withColumn(output_col, lit(None).cast("binary"))
        # Hash collisions are harmless: the texts just share a longer list. Duplicate texts skew the
        # join key, but Spark can split the skewed partitions because the lists are materialized.
        join_key = xxhash64(col("text").cast("string"))
        with releasing_shuffles(docs.sparkSession):
            slots_df = docs.select(
                join_key.alias("key"), self._missing().alias("slots")
            ).distinct()
            slots_df = slots_df.select("key", explode_outer("slots").alias("slot"))
            # A text's slots are spread across all partitions, so repartition before building lists.
            joined = (
                slots_df.join(self.rare, "slot")
                .repartition("key")
                .sortWithinPartitions("key")
            )
            lists_df = joined.mapInArrow(
                _group_records_by_key, "key bigint, records binary"
            )
            lists_df = materialize_as_parquet(lists_df).toDF("key", output_col)
        return docs.join(lists_df, join_key == lists_df["key"], "left").drop(
            lists_df["key"]
        )

    def rare_by_lot(self, ngrams: DataFrame) -> DataFrame:
        """Return each rare ``slot`` of the n-grams with its ``odds`` and bucket id (``lot``).

        ``ngrams`` must have ``lot`` and ``ngram`` columns.
        """
        contexts, frequent = self.contexts, self.frequent

        def find_missing_slots(batches: Batches) -> Batches:
            for batch in batches:
                windows = batch["ngram"].to_numpy().view(np.uint64)
                positions, slots = contexts.missing(frequent, windows)
                yield pa.record_batch(
                    {"lot": batch["lot"].take(positions), "slot": slots}
                )

        slots_df = ngrams.select("lot", "ngram").mapInArrow(
            find_missing_slots, "lot bigint, slot bigint"
        )
        if self.rare is None:
            return slots_df.limit(0).withColumn("odds", lit(b""))
        return slots_df.join(self.rare, "slot").select("lot", "slot", "odds")

    def _missing(self) -> Column:
        """Return a column listing each text's distinct slots that are not in the frequent table."""
        contexts, frequent = self.contexts, self.frequent

        def find_missing_slots(texts: pa.Array) -> pa.Array:
            pairs = []
            for text_ids, offsets, windows in _batch_segments(texts):
                positions, slots = contexts.missing(frequent, windows)
                row_ids = np.take(
                    text_ids, offsets.searchsorted(positions, "right") - 1
                )
                pairs.append(_distinct_pairs(row_ids, slots))
            row_ids, slots = _distinct_pairs(*np.hstack(pairs))
            return pa.ListArray.from_arrays(
                row_ids.searchsorted(np.arange(len(texts) + 1)), slots
            )

        return map_texts(find_missing_slots, "array<bigint>", _CHUNK_BYTES)


def build_distinct_odds_table(rows: pa.Table) -> OddsTable:
    """Build an odds table from joined rows, deduplicating by slot."""
    return OddsTable(rows.take(_unique_slot_indices(rows["slot"].to_numpy())))


def build_odds_table_from_lists(slot_lists: pa.Array) -> OddsTable:
    """Build a deduplicated odds table from the lists produced by :meth:`CorpusOdds.with_rare`."""
    records = arrays.flatten(slot_lists.drop_null())[0].view(_RECORD)
    records = records.take(_unique_slot_indices(records["slot"]))
    odds = as_binary(records["odds"].copy(), np.arange(len(records) + 1))
    return OddsTable(pa.table({"slot": records["slot"].copy(), "odds": odds}))


def count_ngrams(docs: DataFrame, contexts: Contexts) -> DataFrame:
    """Count the occurrences ``n`` of each combination of ``ngram`` and ``match`` code.

    These are the only per-byte features the predictors use, so training can use the counts in place
    of the texts.
    """

    def count_partition(batches: Batches) -> Batches:
        totals = empty_totals = [
            (np.empty(0, np.int64), np.empty(0, np.int64))
        ] * N_MATCHES
        for by_match in _group_ngrams_by_match(
            (text for batch in batches for text in batch["text"]), contexts
        ):
            totals = [
                _merge_counts(*acc, np.concatenate(new))
                for acc, new in zip(totals, by_match)
            ]
            if sum(len(counts) for _, counts in totals) >= _MAX_BUFFERED_NGRAMS:
                yield to_record_batch(totals)
                totals = empty_totals
        yield to_record_batch(totals)

    def to_record_batch(totals: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ngrams, counts = map(np.concatenate, zip(*totals))
        matches = np.arange(N_MATCHES, dtype=np.int8).repeat(
            [len(group) for group, _ in totals]
        )
        return pa.record_batch({"ngram": ngrams, "match": matches, "n": counts})

    def extract_context(counts: pa.RecordBatch) -> np.ndarray:
        return counts["ngram"].to_numpy().view(np.uint64) << 8 >> 8

    texts = docs.select(sanitized_text().alias("text"))
    keys = {"ngram": "bigint", "match": "tinyint"}
    return materialize_as_parquet(
        sum_counts(texts, count_partition, keys, extract_context)
    )


def count_contexts(
    ngrams: DataFrame, contexts: Contexts, max_frequent: int
) -> list[CorpusOdds]:
    """Return the odds for scoring new texts and the leave-one-out odds for the given ``ngrams``."""
    odds_df = materialize_as_parquet(_compute_slot_odds(ngrams, contexts))
    freq_bin = frequency_bin()
    n_slots, max_rare_bin = 0, 0
    for bin_id, bin_size in sorted(
        odds_df.groupBy(freq_bin).count().collect(), reverse=True
    ):
        if (n_slots := n_slots + bin_size) > max_frequent:
            max_rare_bin = max(max_rare_bin, bin_id)

    def split_by_frequency(odds_col: str) -> CorpusOdds:
        frequent, rare = (
            odds_df.where(condition).select("slot", col(odds_col).alias("odds"))
            for condition in (freq_bin > max_rare_bin, freq_bin <= max_rare_bin)
        )
        # Sorting improves memory locality for the short contexts, which are looked up most often.
        frequent_table = OddsTable(frequent.toArrow().sort_by("slot"))
        rare = hint_hash_join_if_small(
            rare, (n_slots - len(frequent_table.rows)) * _RARE_ROW_BYTES
        )
        return CorpusOdds(contexts, frequent_table, rare if max_rare_bin else None)

    return [split_by_frequency("odds"), split_by_frequency("unseen_odds")]


def _compute_slot_odds(ngrams: DataFrame, contexts: Contexts) -> DataFrame:
    """Compute the count ``n``, ``odds`` and leave-one-out ``unseen_odds`` for each ``slot``.

    N-grams are aggregated before being expanded into slots, so a frequent context costs little
    more than a rare one.
    """

    def expand_to_slots(batches: Batches) -> Batches:
        for chunk in map(pa.concat_batches, batched(batches, _SPREAD_BATCHES)):
            ngrams = chunk["ngram"].to_numpy().view(np.uint64)
            nibble_counts = {
                "nibble": split_nibbles(ngrams),
                "n": chunk["n"].to_numpy().repeat(2),
            }
            for slots in contexts.slots(ngrams):
                slot_counts = pa.table({"slot": slots} | nibble_counts)
                yield from sum_by_key([slot_counts], ["slot", "nibble"]).to_batches()

    def counts_to_odds(batches: Batches) -> Batches:
        for batch in batches:
            counts = np.column_stack(batch.columns[1:])
            odds = {
                "odds": compute_branch_odds(counts),
                "unseen_odds": compute_branch_odds(counts, left_out=1),
            }
            yield pa.record_batch(
                {"slot": batch["slot"], "n": counts.sum(axis=1)} | odds
            )

    counts_df = ngrams.mapInArrow(
        expand_to_slots, "slot bigint, nibble tinyint, n bigint"
    )
    nibble_sums = (expr(f"sum(if(nibble = {i}, n, 0)) AS n{i}") for i in range(NIBBLES))
    schema = "slot bigint, n bigint, odds binary, unseen_odds binary"
    return (
        counts_df.groupBy("slot").agg(*nibble_sums).mapInArrow(counts_to_odds, schema)
    )


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Add ``new_keys`` to the running counts and return the sorted distinct keys and counts."""
    if not len(new_keys):
        return keys, counts
    unique_keys, new_counts = np.unique(new_keys, return_counts=True)
    keys = np.append(keys, unique_keys)
    counts = np.append(counts, new_counts)
    order = keys.argsort(kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _group_records_by_key(batches: Batches) -> Batches:
    """Pack the records for each ``key`` into one binary value. Input must be sorted by key."""

    def pack_records(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        keys = combined["key"].to_numpy()
        records = np.empty(len(combined), _RECORD)
        records["slot"] = combined["slot"]
        records["odds"] = arrays.flatten(combined["odds"])[0].view(_RECORD["odds"])
        offsets = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        return pa.record_batch(
            {"key": keys[offsets[:-1]], "records": as_binary(records, offsets)}
        )

    # Buffer the rows for each batch's last key, since that key may continue in the next batch.
    buffer = []
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        if last_key_start := int(keys.searchsorted(keys[-1])):
            yield pack_records([*buffer, batch[:last_key_start]])
            buffer = []
        buffer.append(batch[last_key_start:])
    if buffer:
        yield pack_records(buffer)


def _unique_slot_indices(slots: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each distinct slot."""
    order = slots.argsort()
    return order[np.diff(slots[order], prepend=0) != 0]


def _distinct_pairs(row_ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Deduplicate (row id, slot) pairs and return them as a 2 x N array sorted by row id."""
    codes, unique_slots = pd.factorize(slots)
    packed = np.sort(row_ids << 32 | codes)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return np.stack([packed >> 32, unique_slots.take(packed & 0xFFFFFFFF)])


def _group_ngrams_by_match(
    texts: Iterable[pa.Scalar], contexts: Contexts
) -> Iterator[list[tuple]]:
    """Yield n-gram arrays grouped by match code, buffering a bounded number of input bytes."""
    buffer, n_buffered = [], 0
    for windows, matches in _iter_window_matches(texts):
        order = matches.argsort(kind="stable")
        split_points = matches.searchsorted(
            np.arange(1, N_MATCHES, dtype=np.int8), sorter=order
        )
        buffer.append(
            np.split(contexts.ngrams(windows).view(np.int64).take(order), split_points)
        )
        if (n_buffered := n_buffered + len(windows)) >= _SORT_BUFFER_BYTES:
            yield list(zip(*buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield list(zip(*buffer))


def _iter_window_matches(
    texts: Iterable[pa.Scalar],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's windows and match codes, resetting the match model for every text."""
    current_id, match_model = 0, MatchModel()
    for text_ids, offsets, windows in _batch_segments(texts):
        matches = np.empty(len(windows), np.int8)
        for text_id, start, end in zip(text_ids, offsets, offsets[1:]):
            if text_id != current_id:
                current_id, match_model = text_id, MatchModel()
            matches[start:end] = match_model.matches(windows[start:end])
        yield windows, matches


def _batch_segments(
    texts: Iterable[pa.Scalar],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Group segments into size-bounded batches of (text indices, segment offsets, windows)."""
    text_ids, segments, offsets = [], [], [0]
    for text_id, text in enumerate(texts):
        for windows in iter_segments(text.as_buffer().to_pybytes()):
            text_ids.append(text_id)
            segments.append(windows)
            offsets.append(offsets[-1] + len(windows))
            if offsets[-1] >= _BATCH_BYTES:
                yield text_ids, np.array(offsets), np.concatenate(segments)
                text_ids, segments, offsets = [], [], [0]
    if segments:
        yield text_ids, np.array(offsets), np.concatenate(segments)
