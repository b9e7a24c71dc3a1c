"""A word bigram model with interpolated modified Kneser-Ney smoothing, trained on a full corpus.

Each bigram is keyed by a reversible hash of its two word hashes. The model is a table of shards, each
holding a sorted array of keys and their counts. It grows with the corpus and is never collected:
scoring shuffles each text's keys to the shards. Per-word statistics are also aggregated by partition,
and each shard receives only those for its own words. The word hash width can therefore scale with
the corpus, and only the smoothing parameters are needed globally.

The model scores its own training corpus, so scoring is leave-one-out: each bigram is predicted with
that occurrence removed from the counts. Singleton bigrams are then equivalent to unseen ones and need
not be stored. To avoid fitting noise in the corpus, words containing any of ``SYMBOLS`` are mapped to
a single unknown token, whose probability is spread uniformly over ``POSSIBLE_WORDS``.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from formguide.llm.batches import (
    run_starts,
    configure_arrow_batch_size,
    rebatch_by_text_size,
    utf8_texts,
)
from formguide.llm.sparse import (
    FAN_OUT,
    PACKET_SCHEMA,
    ShuffleStage,
    gather,
    pack,
    pack_sorted,
    shuffle_in_stages,
    plan_shuffle_stages,
    scatter,
    sum_by_key,
    shuffle_and_sum,
    unpack,
    unpack_sorted,
)
from formguide.session import register_pickle_by_value
from formguide.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
POSSIBLE_WORDS = 2**22
# Bytes of text per word hash bucket. Linear scaling makes the hash space grow faster than the vocabulary.
BYTES_PER_WORD_HASH = 256
WORD_BITS = range(22, 32)
SHARD_BYTES = 24 * 2**20
SCORING_PASSES = 3
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_TEXT_START, _UNKNOWN = 0, 1
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Surprisals are summed as fixed-point integers so results do not depend on summation order.
_UNITS_PER_NAT = 1024
# Per word: total bigrams starting with it; distinct ones seen 1, 2 and 3+ times; distinct bigrams ending with it.
_NUM_WORD_STATS = 5
_KEY_BATCH_SIZE = 2**18
# Word statistics are keyed by (word, shard) for aggregation, then by (shard, word) for the shuffle back.
_SHARD_BITS, _HASH_BITS = 24, 32
_SUMMARY_SCHEMA = (
    f"total BIGINT, tally ARRAY<BIGINT>, sent ARRAY<STRUCT<{PACKET_SCHEMA}>>"
)
_REQUEST_SCHEMA = "part BIGINT, lane BIGINT, keys BINARY, doc_ids BINARY, owners BINARY"


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the number of n-grams seen 1, 2, 3 and 4 times."""
    n = counts_of_counts.astype(float)
    if n.all():
        counts = np.arange(1, 4)
        discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (discounts > 0).all():
            return np.append(0.0, discounts)
    return np.array(FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class BigramPartitioner:
    """Hashes bigrams and range-partitions the keys into shards. ``fan_out`` limits the destinations per task."""

    word_bits: int
    shards: int
    fan_out: int = FAN_OUT

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the key of the bigram ending at each word, and the word count of each text."""
        hashes = [self._of_words(text) for text in utf8_texts(texts)]
        words, lengths = np.concatenate(hashes), np.array(
            [len(words) for words in hashes]
        )
        previous = np.roll(words, 1)
        previous[(lengths.cumsum() - lengths)[lengths > 0]] = _TEXT_START
        return (
            self._times(previous << self.word_bits | words, _HASH_MULTIPLIER),
            lengths,
        )

    def words(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode each key into its first and second word hashes."""
        pairs = self._times(keys.view(np.uint64), pow(_HASH_MULTIPLIER, -1, 2**64))
        return pairs >> self.word_bits, pairs & (2**self.word_bits - 1)

    def shard(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id for each key."""
        return keys // -(-(4**self.word_bits) // self.shards)

    def word_part(self, composite_keys: np.ndarray) -> np.ndarray:
        """Return the partition that aggregates word statistics for each (word hash, shard) key."""
        return (composite_keys >> _SHARD_BITS) * self.shards >> self.word_bits

    def document_part(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the partition that sums each document's scores. Consecutive ids are colocated to compress well."""
        return (
            ((doc_ids >> 10).view(np.uint64) * np.uint64(_HASH_MULTIPLIER) >> 32)
            % self.shards
        ).view(np.int64)

    def _of_words(self, text: bytes) -> np.ndarray:
        words = text.split()
        hashes = hash_words(words) % (2**self.word_bits - 2) + 2
        if text.translate(None, SYMBOLS) != text:
            hashes[[word.translate(None, SYMBOLS) != word for word in words]] = _UNKNOWN
        return hashes

    def _times(self, values: np.ndarray, factor: int) -> np.ndarray:
        return (values * np.uint64(factor) & np.uint64(4**self.word_bits - 1)).view(
            np.int64
        )


@dataclass(frozen=True)
class SmoothingParams:
    """Bigram and unigram discounts, plus the total continuation count and discount mass of the unigram model."""

    bigram_discounts: np.ndarray
    word_discounts: np.ndarray
    distinct_bigrams: int
    word_reserve: float


@dataclass(frozen=True)
class BigramModel:
    """A sharded bigram model.

    ``shards`` holds packets of non-singleton bigram counts and of word statistics (flagged by ``of_words``).
    ``lanes`` maps each shard skewed by a hot bigram to the number of tasks that split its load.
    """

    keys: BigramPartitioner
    shards: DataFrame
    smoothing: SmoothingParams
    lanes: dict[int, int]


def count_bigrams(
    texts: DataFrame,
    word_bits: int | None = None,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> BigramModel:
    """Build a bigram model from the non-null ``text`` column, with one shard per ``shard_bytes`` of text.

    Words are hashed to ``word_bits`` bits, by default the smallest of ``WORD_BITS`` that suits the corpus size.
    """
    if word_bits not in (None, *WORD_BITS):
        raise ValueError(f"word_bits must be in {WORD_BITS}")
    configure_arrow_batch_size(texts.sparkSession)
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    word_bits = word_bits or next(
        (bits for bits in WORD_BITS if 2**bits * BYTES_PER_WORD_HASH >= corpus_bytes),
        WORD_BITS[-1],
    )
    partitioner = BigramPartitioner(
        word_bits, math.ceil(corpus_bytes / shard_bytes), fan_out
    )
    stages = plan_shuffle_stages(partitioner.shards, fan_out)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            bigrams, counts = np.unique(
                partitioner.of_texts(batch["text"])[0], return_counts=True
            )
            yield from scatter(
                partitioner.shard(bigrams), bigrams, counts[None], stages[0]
            ).to_batches()

    def build_shard(packets: pa.Table) -> pa.Table:
        shard_id, (bigrams, (counts,)) = packets["part"][0].as_py(), gather(packets)
        words, stats = _compute_word_stats(partitioner, bigrams, counts)
        composite_keys = words << _SHARD_BITS | shard_id
        non_singletons = {
            "keys": pack_sorted(bigrams[counts > 1]),
            "values": pack(counts[counts > 1]),
        }
        return _summarise_counts(
            counts,
            scatter(
                partitioner.word_part(composite_keys), composite_keys, stats, stages[0]
            ),
            part=shard_id,
            **non_singletons,
        )

    def aggregate_word_stats(packets: pa.Table) -> pa.Table:
        composite_keys, stats = gather(packets, _NUM_WORD_STATS)
        words = composite_keys >> _SHARD_BITS
        shard_ids = composite_keys % 2**_SHARD_BITS
        starts = run_starts(words)
        order = np.argsort(shard_ids, kind="stable")
        totals = np.add.reduceat(stats, starts, axis=1)
        # A shard only needs a word's first- or second-position statistics if it has the word in that position.
        required_stats = np.repeat(
            totals, np.diff(starts, append=len(words)), axis=1
        ) * (stats[[0, 0, 0, 0, 4]] > 0)
        word_stats = scatter(
            shard_ids[order],
            (shard_ids << _HASH_BITS | words)[order],
            required_stats[:, order],
            stages[0],
        )
        return _summarise_counts(totals[4], word_stats)

    packets = shuffle_and_sum(
        texts.select("text").mapInArrow(count_partition, PACKET_SCHEMA),
        stages,
        partitioner.shard,
        1,
    )
    with _shuffle_cleanup(texts.sparkSession):
        shards = packets.groupBy("part").applyInArrow(
            build_shard, f"part BIGINT, keys BINARY, values BINARY, {_SUMMARY_SCHEMA}"
        )
        shards = materialize(shards)
        partial_stats = shuffle_and_sum(
            shards.select(F.inline("sent")),
            stages,
            partitioner.word_part,
            _NUM_WORD_STATS,
        )
        vocabulary = materialize(
            partial_stats.groupBy("part").applyInArrow(
                aggregate_word_stats, _SUMMARY_SCHEMA
            )
        )
    word_stats = vocabulary.select(F.inline("sent"))
    word_stats = shuffle_and_sum(
        word_stats,
        stages,
        lambda composite_keys: composite_keys >> _HASH_BITS,
        _NUM_WORD_STATS,
    )
    (total_bigrams, *bigram_histogram), (distinct_bigrams, *word_histogram) = (
        _aggregate_summaries(shards),
        _aggregate_summaries(vocabulary),
    )
    word_discounts = estimate_discounts(np.array(word_histogram[:4]))
    word_discount_mass = word_discounts[[1, 2, 3, 3, 3]] @ word_histogram
    smoothing = SmoothingParams(
        estimate_discounts(np.array(bigram_histogram[:4])),
        word_discounts,
        distinct_bigrams,
        word_discount_mass,
    )
    salt_counts = shards.select(
        "part",
        F.floor(F.col("total") / max(total_bigrams / partitioner.shards, 1)).alias(
            "lanes"
        ),
    )
    model_packets = shards.selectExpr("part", "keys", "values", "false AS of_words")
    model_packets = model_packets.union(
        word_stats.selectExpr("part", "keys", "values", "true")
    )
    return BigramModel(
        partitioner,
        model_packets,
        smoothing,
        dict(salt_counts.filter("lanes > 1").collect()),
    )


def _summarise_counts(
    counts: np.ndarray, packets: pa.Table, **own: int | bytes
) -> pa.Table:
    """Build a one-row summary of ``counts``, with any extra columns given in ``own``.

    ``total`` is their sum, ``tally`` is a histogram over 1, 2, 3, 4 and 5+, and ``sent`` holds the outgoing ``packets``.
    """
    stats = {
        "total": int(counts.sum()),
        "tally": np.bincount(np.minimum(counts, 5), minlength=6)[1:].tolist(),
    }
    nested_packets = pa.array(
        [packets.to_pylist()], pa.list_(pa.struct(packets.schema))
    )
    return pa.Table.from_pylist([own | stats]).append_column("sent", nested_packets)


def _aggregate_summaries(summaries: DataFrame) -> list[int]:
    sums = summaries.agg(
        F.sum("total"), *(F.sum(F.col("tally")[index]) for index in range(5))
    )
    return [value or 0 for value in sums.first()]


def log_perplexities(
    texts: DataFrame, model: BigramModel, waves: int = SCORING_PASSES
) -> DataFrame:
    """Compute the mean per-word surprisal in nats for each ``doc_id`` with at least one word.

    ``log_perplexity`` uses the full model and ``word_log_perplexity`` uses only the unigram model.
    ``texts`` must be the model's training texts, with non-null ids. Rows sharing an id are aggregated.
    Scoring runs in ``waves`` passes, each of which frees its shuffle files before the next starts.
    """
    pass_id = F.pmod(F.xxhash64("doc_id"), F.lit(waves))
    with _shuffle_cleanup(texts.sparkSession):
        scores = [
            materialize(_score_texts(texts.filter(pass_id == index), model))
            for index in range(waves)
        ]
    return reduce(DataFrame.union, scores)


def _score_texts(texts: DataFrame, model: BigramModel) -> DataFrame:
    partitioner = model.keys
    smoothing = model.smoothing
    salt_counts = model.lanes
    request_stages = plan_shuffle_stages(
        partitioner.shards, partitioner.fan_out, salt_counts
    )
    response_stages = plan_shuffle_stages(partitioner.shards, partitioner.fan_out)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            bigrams, lengths = partitioner.of_texts(batch["text"])
            doc_ids, doc_indices = np.unique(
                batch["doc_id"].to_numpy(), return_inverse=True
            )
            yield from _build_requests(
                bigrams,
                doc_ids,
                np.repeat(doc_indices, lengths),
                partitioner,
                request_stages[0],
            ).to_batches()

    def forward_requests(requests: pa.Table, stage: ShuffleStage) -> pa.Table:
        bigrams, request_doc_ids = zip(
            *(
                (bigrams, doc_ids[doc_indices])
                for bigrams, doc_ids, doc_indices in _unpack_requests(requests)
            )
        )
        return _build_requests(
            np.hstack(bigrams),
            *np.unique(np.hstack(request_doc_ids), return_inverse=True),
            partitioner,
            stage,
        )

    def score_requests(requests: pa.Table, packets: pa.Table) -> pa.Table:
        shard = _Shard(packets, partitioner, smoothing)
        doc_ids = [np.empty(0, np.int64)]
        sums = [np.empty((3, 0), np.int64)]
        for bigrams, request_doc_ids, doc_indices in _unpack_requests(requests):
            probs = shard.chances(bigrams)
            surprisals = [
                np.bincount(doc_indices, np.rint(-np.log(order_probs) * _UNITS_PER_NAT))
                for order_probs in probs
            ]
            doc_ids.append(request_doc_ids)
            sums.append(
                np.stack([np.bincount(doc_indices), *surprisals]).astype(np.int64)
            )
        doc_ids, sums = sum_by_key(np.hstack(doc_ids), np.hstack(sums))
        return scatter(
            partitioner.document_part(doc_ids), doc_ids, sums, response_stages[0]
        )

    def average_scores(packets: pa.Table) -> pa.Table:
        doc_ids, sums = gather(packets, measures=3)
        bigram_scores, unigram_scores = sums[1:] / sums[0] / _UNITS_PER_NAT
        return pa.table(
            {
                "doc_id": doc_ids,
                "log_perplexity": bigram_scores,
                "word_log_perplexity": unigram_scores,
            }
        )

    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    ).cast("map<long, long>")
    salt = F.explode(
        F.sequence(
            F.lit(0), F.coalesce(F.try_element_at(salt_count_map, "part"), F.lit(1)) - 1
        )
    )
    requests = shuffle_in_stages(
        texts.select("doc_id", "text").mapInArrow(emit_requests, _REQUEST_SCHEMA),
        request_stages,
        forward_requests,
    )
    cogrouped = requests.groupBy("part", "lane").cogroup(
        model.shards.withColumn("lane", salt).groupBy("part", "lane")
    )
    sums = shuffle_and_sum(
        cogrouped.applyInArrow(score_requests, PACKET_SCHEMA),
        response_stages,
        partitioner.document_part,
        3,
    ).groupBy("part")
    return sums.applyInArrow(
        average_scores,
        "doc_id BIGINT, log_perplexity DOUBLE, word_log_perplexity DOUBLE",
    )


def _build_requests(
    bigrams: np.ndarray,
    doc_ids: np.ndarray,
    doc_indices: np.ndarray,
    keys: BigramPartitioner,
    stage: ShuffleStage,
) -> pa.Table:
    """Build one request per destination, containing its sorted ``bigrams`` and each one's index into ``doc_ids``."""
    order, requests = np.argsort(bigrams), []
    bigrams = bigrams[order]
    doc_indices = doc_indices[order]
    for address, selection in stage.addresses(
        keys.shard(bigrams), np.append(doc_ids, len(bigrams))
    ):
        is_present = np.bincount(doc_indices[selection], minlength=len(doc_ids)) > 0
        doc_fields = {
            "doc_ids": pack_sorted(doc_ids[is_present]),
            "owners": pack((is_present.cumsum() - 1)[doc_indices[selection]]),
        }
        requests.append(
            address | {"keys": pack_sorted(bigrams[selection])} | doc_fields
        )
    return pa.Table.from_pylist(requests)


def _unpack_requests(
    requests: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for request in requests.to_pylist():
        yield unpack_sorted(request["keys"]), unpack_sorted(request["doc_ids"]), unpack(
            request["owners"]
        )


def _compute_word_stats(
    keys: BigramPartitioner, bigrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes in the given distinct bigrams, and the partial statistics for each word."""
    chunks = [
        slice(start, start + _KEY_BATCH_SIZE)
        for start in range(0, len(bigrams), _KEY_BATCH_SIZE)
    ]
    words = np.sort(
        np.hstack(
            [np.hstack(keys.words(bigrams[chunk])).astype(np.int32) for chunk in chunks]
        )
    )
    words = words[run_starts(words)]
    stats = np.zeros((_NUM_WORD_STATS, len(words)), np.int64)
    for chunk in chunks:
        first_indices, second_indices = (
            words.searchsorted(hashes.astype(np.int32))
            for hashes in keys.words(bigrams[chunk])
        )
        np.add.at(stats[0], first_indices, counts[chunk])
        np.add.at(stats, (np.minimum(counts[chunk], 3), first_indices), 1)
        np.add.at(stats[4], second_indices, 1)
    return words.astype(np.int64), stats


class _Shard:
    """A single model shard, held in memory by one task."""

    def __init__(
        self, packets: pa.Table, keys: BigramPartitioner, smoothing: SmoothingParams
    ):
        self._keys = keys
        self._smoothing = smoothing
        is_word_stats = np.asarray(packets["of_words"])
        composite_keys, stats = gather(packets.filter(is_word_stats), _NUM_WORD_STATS)
        self._words = composite_keys.astype(np.int32)
        self._uses = stats[0].copy()
        self._contexts = stats[4].copy()
        self._reserves = smoothing.bigram_discounts[1:] @ stats[1:4]
        bigrams, (counts,) = gather(packets.filter(~is_word_stats))
        self._listed = np.append(bigrams, np.iinfo(np.int64).max)
        self._counts = np.append(counts, 1)

    def chances(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the leave-one-out bigram and unigram probabilities of each bigram's second word."""
        smoothing = self._smoothing
        indices = self._listed.searchsorted(bigrams)
        uniform_prob = 1 / POSSIBLE_WORDS
        counts = np.where(self._listed[indices] == bigrams, self._counts[indices], 1)
        hashes = self._keys.words(bigrams)
        first_indices, second_indices = (
            self._words.searchsorted(word_hashes.astype(np.int32))
            for word_hashes in hashes
        )
        continuation_counts = self._contexts[second_indices]
        unigram_totals = (smoothing.distinct_bigrams, smoothing.word_reserve)
        unigram_probs = _interpolate(
            continuation_counts,
            continuation_counts - (counts == 1),
            *unigram_totals,
            smoothing.word_discounts,
            uniform_prob,
        )
        bigram_totals = self._uses[first_indices], self._reserves[first_indices]
        bigram_probs = _interpolate(
            counts,
            counts - 1,
            *bigram_totals,
            smoothing.bigram_discounts,
            unigram_probs,
        )
        return np.stack([bigram_probs, unigram_probs]) * np.where(
            hashes[1] == _UNKNOWN, uniform_prob, 1
        )


def _interpolate(
    counts, adjusted_counts, total, discount_mass, discounts, lower_order_probs
):
    """Compute interpolated probabilities for one n-gram order after reducing ``counts`` to ``adjusted_counts``.

    ``total`` is the sum of the counts in the same context, and ``discount_mass`` is the sum of their discounts.
    """
    discount = discounts[np.minimum(adjusted_counts, 3)]
    total = total - (counts - adjusted_counts)
    discount_mass = discount_mass - discounts[np.minimum(counts, 3)] + discount
    return np.where(
        total > 0,
        (adjusted_counts - discount + discount_mass * lower_order_probs)
        / np.maximum(total, 1),
        lower_order_probs,
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup, so Spark deletes shuffle files as soon as each enclosed write finishes."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


register_pickle_by_value(__name__)
