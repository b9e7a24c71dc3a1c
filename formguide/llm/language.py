"""Compression-based language identification: assign each text the language whose dictionary compresses it best."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.llm.batches import rebatch_by_text_size, utf8_texts
from formguide.llm.tables import top_n_per_label, select_id_and_text, sample_per_label
from formguide.session import register_pickle_by_value

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 1000
DICTIONARY_WORDS = 8000
MIN_MARGIN = 0.02

# Longer runs of letters, as in scripts without spaces, are split into multiple dictionary words.
_DICTIONARY_WORD = r"[\p{L}\p{M}]{1,24}"
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
# Compress in frames of this size; otherwise a long text would match against itself instead of the dictionary.
_FRAME_BYTES = 4096
# Padding, because zstd does not search a frame's last bytes for matches and stores barely compressible frames raw.
_FRAME_END = bytes(32)
_RESULT_SCHEMA = "doc_id BIGINT, language STRING, best_language STRING, margin DOUBLE"


def fit_dictionaries(
    examples: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_words: int = DICTIONARY_WORDS,
) -> dict[str, bytes]:
    """Build a raw-content compression dictionary for each ``lang`` from up to ``sample_documents`` of its texts.

    Each dictionary holds the words with the highest document frequency, with the most frequent last,
    where matches are cheapest to encode. Ties are broken by word hash. Rows with no language or no
    letters are ignored.
    """
    sample = sample_per_label(
        examples.filter(F.col("text").rlike(r"\p{L}")), "lang", sample_documents
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_DICTIONARY_WORD), 0)
    )
    doc_frequencies = (
        sample.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    top_words = top_n_per_label(
        doc_frequencies, "lang", [F.desc("count"), F.xxhash64("word")], dictionary_words
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("place", "word")), asc=False)[
        "word"
    ]
    contents = top_words.groupBy("lang").agg(F.array_join(rarest_first, " ")).collect()
    return {language: f" {content} ".encode() for language, content in contents}


def identify_languages(
    documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Identify the language of each ``text``, returning ``doc_id``, ``language``, ``best_language`` and ``margin``.

    ``best_language`` is the language whose dictionary compresses the lowercased words to the fewest
    bytes. ``margin`` is the fraction of bytes saved relative to the runner-up, or 1 if there is only one
    dictionary. ``language`` equals ``best_language``, or 'und' if the margin is below ``min_margin``.

    Null texts and texts with no letters get 'und' in both columns with margin 0, as do all texts if
    there are no dictionaries. Ties go to the language that sorts first, with margin 0. Texts are never
    truncated, duplicate rows and null ids are preserved, and empty input yields no rows. Extra columns
    are ignored regardless of their names.
    """
    languages = sorted(dictionaries)
    broadcast_dictionaries = documents.sparkSession.sparkContext.broadcast(
        [dictionaries[language] for language in languages]
    )

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressors = [
            _build_compressor(content) for content in broadcast_dictionaries.value
        ]
        for batch in rebatch_by_text_size(batches):
            letter_mask = pc.match_substring_regex(batch["text"], r"\pL").to_pylist()
            texts = utf8_texts(pc.utf8_lower(batch["text"]))
            candidates_per_text = (
                compressors if has_letter else [] for has_letter in letter_mask
            )
            predictions = [
                _best(text, languages, candidates)
                for text, candidates in zip(texts, candidates_per_text)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "language": [
                        best if margin >= min_margin else UNDETERMINED
                        for best, margin in predictions
                    ],
                    "best_language": [best for best, _ in predictions],
                    "margin": [margin for _, margin in predictions],
                }
            )

    return select_id_and_text(documents).mapInArrow(classify_partition, _RESULT_SCHEMA)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=3,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _best(
    text: bytes, languages: list[str], compressors: list[zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if len(compressors) < 2:
        return (languages[0], 1.0) if compressors else (UNDETERMINED, 0.0)
    words = b" ".join([b"", *text.translate(_TO_SPACES).split(), b""])
    frames = [
        words[start : start + _FRAME_BYTES] + _FRAME_END
        for start in range(0, len(words), _FRAME_BYTES)
    ]
    sizes = [
        sum(len(compressor.compress(frame)) for frame in frames)
        for compressor in compressors
    ]
    best, second_best = np.argsort(sizes, kind="stable")[:2]
    return languages[best], 1 - sizes[best] / sizes[second_best]


register_pickle_by_value(__name__)
