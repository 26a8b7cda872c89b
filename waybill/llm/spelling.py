"""Group spelling variants using an asymmetric similarity join of chunks and positional n-grams.

Two words are neighbours if they differ by one code point insertion, deletion or substitution. One
word is split into two disjoint chunks. The edit affects at most one chunk, so the other word contains
the unchanged chunk as an n-gram, shifted by at most one position. Joining chunks to these n-grams
produces candidate pairs, which are then verified by edit distance.

Many words can share a chunk, and pairing them all would be quadratic. Since they can differ only in
the rest of the word, oversized buckets are split recursively on that remainder without losing any matches.
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.resources import shuffles_freed
from waybill.session import materialize, scratch_scope

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class VariantSettings:
    """Thresholds for word length, word count and the frequency ratio of a canonical form to its variant.

    A bucket is split when its chunk and n-gram counts both exceed `bucket_words`. This does not affect the result.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5
    bucket_words: int = 16

    def __post_init__(self) -> None:
        if self.dominance <= 1:
            raise ValueError(
                "A form must be commoner than its variant, or forms could lead in a circle"
            )


def extract_word_occurrences(
    documents: DataFrame, pattern: str = WORD_PATTERN
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each match of `pattern` in the full `text`, after lowercasing A to Z."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select(
        "doc_id", F.explode(F.regexp_extract_all(text, F.lit(pattern), 0)).alias("word")
    )


def _split_into_chunk_buckets(entries: DataFrame) -> DataFrame:
    """Split each entry's unmatched span into two chunks and emit a `bucket` join key for each possible intact chunk.

    An entry is a `word` that may differ from its match between `start` and `stop`. Positions refer to the
    chunked word, which has `size` code points. The other word's n-grams after the edit are offset by `shift`.
    """
    start, stop = F.col("start"), F.col("stop")
    middle = F.shiftright(start + stop, 1)
    halves = F.array(
        F.struct(start, middle.alias("stop")), F.struct(middle.alias("start"), stop)
    )
    shift = F.length("word") - F.col("size")
    # Hash collisions only add candidate pairs to verify.
    bucket = F.xxhash64(
        "size",
        "start",
        "stop",
        F.left("word", start),
        F.substr("word", stop + shift + 1),
    )
    return entries.select("word", "is_chunked", "size", F.inline(halves)).withColumn(
        "bucket", bucket
    )


def generate_candidate_pairs(words: DataFrame, bucket_words: int) -> DataFrame:
    """Pair each `word` with every `other` containing its intact chunks as n-grams. Neighbours appear in both orders.

    Only positional n-grams within one position of a chunk can match, so no others are generated.
    """
    length = F.length("word")
    is_chunked = F.col("is_chunked")
    sides = [(True, length), *((False, length - shift) for shift in (-1, 0, 1))]
    sides = F.array(
        *(
            F.struct(F.lit(chunked).alias("is_chunked"), size.alias("size"))
            for chunked, size in sides
        )
    )
    entries = words.select("word", F.inline(sides)).withColumns(
        {"start": F.lit(0), "stop": F.col("size")}
    )

    smaller_side_count = F.least(F.count_if(is_chunked), F.count_if(~is_chunked))
    # With one unmatched code point left, a bucket's chunk count is bounded by the alphabet size.
    is_oversized = (smaller_side_count > bucket_words) & (
        F.max(F.col("stop") - F.col("start")) > 1
    )
    final_entries = []
    while True:
        entries = _split_into_chunk_buckets(entries)
        bucket_flags = entries.groupBy("bucket").agg(is_oversized.alias("is_crowded"))
        oversized_buckets = materialize(
            bucket_flags.filter(F.col("is_crowded")).select("bucket")
        )
        final_entries.append(entries.join(oversized_buckets, "bucket", "left_anti"))
        if oversized_buckets.isEmpty():
            break
        entries = materialize(
            entries.join(oversized_buckets, "bucket", "left_semi").drop("bucket")
        )

    entries = reduce(DataFrame.unionByName, final_entries)
    ngrams = entries.filter(~is_chunked).select("bucket", F.col("word").alias("other"))
    return entries.filter(is_chunked).join(ngrams, "bucket").select("word", "other")


def find_one_edit_pairs(
    words: DataFrame, bucket_words: int = VariantSettings.bucket_words
) -> DataFrame:
    """Return the distinct (`word`, `other`) pairs with a Levenshtein distance of exactly 1."""
    return (
        generate_candidate_pairs(words, bucket_words)
        .filter(F.levenshtein("word", "other", 1) == 1)
        .distinct()
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each `word` that has a `form` to its `root` by pointer jumping, doubling the hops with each join."""
    roots = forms.select("word", F.col("form").alias("root")).dropna()
    while True:
        joined = materialize(roots.join(roots.toDF("root", "further"), "root", "left"))
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter(F.isnotnull("further")).isEmpty():
            return roots


def group_variants(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Count each `word` in `occurrences` and map rare spellings to their canonical form.

    Returns one row per word meeting `min_length` and `min_count`: its count `n`, its neighbour count
    `n_near`, its `form` with count `form_n`, and the `root` of its chain of forms (the word itself if it
    has no form). The form is the most frequent neighbour, with ties broken by code point order, provided
    it is at least `dominance` times as frequent as the word. Otherwise it is null.

    Null words are ignored, and null or empty texts produce no words. Long words are not truncated,
    and duplicate rows are all counted. Other columns are ignored. Empty input returns no rows.
    """
    spark = occurrences.sparkSession
    long_words = occurrences.filter(F.length("word") >= settings.min_length)
    word_counts = (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= settings.min_count)
    )
    with scratch_scope(spark) as materialize_output, shuffles_freed(spark):
        words = materialize_output(word_counts)
        most_frequent = F.min(F.struct(F.negative("other_n").alias("minus_n"), "other"))
        is_dominant = F.max("other_n") >= F.col("n") * settings.dominance
        forms = materialize(
            find_one_edit_pairs(words, settings.bucket_words)
            .join(words.toDF("other", "other_n"), "other")
            .join(words, "word")
            .groupBy("word", "n")
            .agg(
                F.when(is_dominant, most_frequent["other"]).alias("form"),
                F.when(is_dominant, F.max("other_n")).alias("form_n"),
                F.count("*").alias("n_near"),
            )
        )
        forms_with_roots = materialize_output(
            forms.drop("n").join(_resolve_roots(forms), "word", "left")
        )
    root = F.coalesce("root", "word").alias("root")
    n_near = F.coalesce("n_near", F.lit(0)).alias("n_near")
    return words.join(forms_with_roots, "word", "left").select(
        "word", "form", root, "n", n_near, "form_n"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word with at least six letters and five occurrences, along with its canonical spelling."""
    return group_variants(
        extract_word_occurrences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
